"""Nearest neighbours with a forest of random-projection trees.

Each tree splits vectors at the median of their projection on a random
difference of two of them.  A query searches all trees through one priority
queue, which holds for every open node how far the query lies on the wrong side
of the planes above it.  It visits as many leaves as a sample needed to reach the
wanted recall.  All vectors of a visited leaf are then compared exactly.

The trees are fitted on a bounded sample; every vector is filed in them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from augury.llm.batches import drawn
from augury.session import run_dir

TREES = 3
# Vectors that one task compares with at once.
LEAF_ROWS = 2_000
LEAST_SAMPLE_LEAF = 20


@dataclass
class Tree:
    """Inner nodes with plane and threshold; a child below 0 is leaf ``-1 - child``."""

    normals: np.ndarray
    thresholds: np.ndarray
    children: list[tuple[int, int]]
    leaves: int

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        if not self.children:
            return np.zeros(len(vectors), np.int64)
        above = vectors @ self.normals.T > self.thresholds
        at, child = np.zeros(len(vectors), np.int64), np.array(self.children)
        while (at >= 0).any():
            here = np.flatnonzero(at >= 0)
            at[here] = child[at[here], above[here, at[here]].astype(int)]
        return -1 - at


def grow(sample: np.ndarray, leaves: int, rng: np.random.Generator) -> Tree:
    """Split the largest node until there are ``leaves``, or nothing more to tell apart."""
    normals, thresholds, children = [], [], []
    open_ = [(-len(sample), 0, None, np.arange(len(sample)))]
    done, serial = [], 0
    while open_ and len(open_) + len(done) < leaves:
        _, _, above, rows = heapq.heappop(open_)
        a, b = sample[rng.choice(rows, 2)] if len(rows) > LEAST_SAMPLE_LEAF else (sample[0], sample[0])
        length = np.linalg.norm(a - b)
        if not length:
            done.append((above, rows))
            continue
        normal = (a - b) / length
        along = sample[rows] @ normal
        threshold = float(np.median(along))
        if above:
            children[above[0]][above[1]] = len(children)
        me = len(children)
        normals.append(normal)
        thresholds.append(threshold)
        children.append([0, 0])
        for side, part in enumerate((rows[along <= threshold], rows[along > threshold])):
            serial += 1
            heapq.heappush(open_, (-len(part), serial, (me, side), part))
    ends = [(above, rows) for *_, above, rows in open_] + done
    for leaf, (above, _) in enumerate(ends):
        if above:
            children[above[0]][above[1]] = -1 - leaf
    shape = (len(normals), sample.shape[1])
    return Tree(np.array(normals).reshape(shape), np.array(thresholds), [tuple(c) for c in children], len(ends))


def visit(query: np.ndarray, trees: list[Tree]) -> Iterator[tuple[int, int]]:
    """(tree, leaf), nearest first, over all trees."""
    margins = [t.normals @ query - t.thresholds for t in trees]
    queue = [(0.0, i, 0 if t.children else -1) for i, t in enumerate(trees)]
    while queue:
        off, i, node = heapq.heappop(queue)
        if node < 0:
            yield i, -1 - node
            continue
        margin = float(margins[i][node])
        low, high = trees[i].children[node]
        heapq.heappush(queue, (off + max(margin, 0.0) ** 2, i, low))
        heapq.heappush(queue, (off + max(-margin, 0.0) ** 2, i, high))


def visits_needed(sample: np.ndarray, trees: list[Tree], k: int, recall: float, probes: int = 200) -> int:
    """How many leaves a query must visit so that the sample's own neighbours are found with ``recall``."""
    filed = np.array([t.file(sample) for t in trees])
    squares, found = (sample**2).sum(1), []
    for q in range(min(probes, len(sample))):
        off = squares - 2 * sample @ sample[q]
        off[q] = np.inf
        near = np.argsort(off, kind="stable")[: min(k, len(sample) - 1)]
        turn = np.full((len(trees), max(t.leaves for t in trees)), 1 << 30)
        for n, at in enumerate(visit(sample[q], trees), 1):
            turn[at] = n
        found += np.min([turn[i][filed[i][near]] for i in range(len(trees))], axis=0).tolist()
    return sorted(found)[math.ceil(recall * len(found)) - 1] if found else 1


def _closest(k: int, fields: pa.Schema):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if queries.num_rows and vectors.num_rows:
            a, b = (_matrix(t.column("vector").combine_chunks()) for t in (queries, vectors))
            ids = vectors.column("id").to_numpy()
            for query, own in zip(queries.column("id").to_pylist(), a):
                # Products choose, with room for their rounding; differences decide.
                rough = (b**2).sum(1) - 2 * b @ own
                rough[ids == query] = np.inf
                last = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
                near = np.flatnonzero((rough <= last + 1e-9 * (1 + abs(last))) & (ids != query)) if last < np.inf else np.flatnonzero(ids != query)
                exact = np.sqrt(((b[near] - own) ** 2).sum(1))
                best = np.lexsort((ids[near], exact))[:k]
                out += zip([query] * len(best), ids[near][best].tolist(), exact[best].tolist())
        columns = list(zip(*out)) or [[]] * 3
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return run


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _filed(rows: DataFrame, place, schema: str) -> DataFrame:
    """(tree, leaf, id, vector) rows; ``place(matrix)`` gives the index of a row, its tree and its leaf."""
    names = ["tree", "leaf", "id", "vector"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                row, tree, leaf = place(_matrix(part.column(1)))
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(tree, pa.int32()), pa.array(leaf, pa.int32()), *taken.columns], names)

    return rows.mapInArrow(run, schema)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = 0.96,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    max_sample: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by Euclidean distance.

    ``is_query`` picks the queries among the rows; all other rows are candidates for
    each.  Returns (query_id, rank from 1, vec_id, score), nearest first, ties to the
    smaller id, with exact distances.  Rows without an id take no part, nor do
    vectors that are null, zero, hold null or non-finite parts, or have another
    length than most.  An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    kind = "array<double>" if "double" in vectors.schema[vector_col].dataType.simpleString() else "array<float>"
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast(kind).alias("vector"), is_query.alias("query"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & sound)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    out = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], out)
    rows = rows.where(F.size("vector") == lengths["length"])

    # Of equal vectors, only the k + 1 smallest ids can be among the nearest of anything.
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    path = run_dir(spark, "neighbours")
    rows.select("id", "vector").withColumn("copy", order).where(F.col("copy") <= k + 1).drop("copy").write.parquet(path)
    filed = spark.read.parquet(path)
    n = filed.count()
    sample = np.array([r.vector for r in drawn(filed, "id", n, max_sample).collect()], float)

    rng = np.random.default_rng(11)
    wanted = min(max(8, n // LEAF_ROWS), max(1, len(sample) // LEAST_SAMPLE_LEAF))
    trees = [grow(sample, wanted, rng) for _ in range(TREES)]
    visits = visits_needed(sample, trees, k, recall)
    # Where the sample is too small for leaves of the wanted size, each is compared in several parts.
    parts = max(1, round(n / LEAF_ROWS / min(t.leaves for t in trees)))

    def file(matrix: np.ndarray) -> tuple:
        return np.tile(np.arange(len(matrix)), len(trees)), np.repeat(np.arange(len(trees)), len(matrix)), np.concatenate([t.file(matrix) for t in trees])

    def search(matrix: np.ndarray) -> tuple:
        places = [(i, *at) for i, q in enumerate(matrix) for at, _ in zip(visit(q, trees), range(visits))]
        return tuple(np.array(places).T)

    schema = f"tree int, leaf int, id long, vector {kind}"
    held = _filed(filed, file, schema).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    asked = _filed(rows.where("query").select("id", "vector"), search, schema)
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    key = ["tree", "leaf", "part"]
    fields = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    near = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(_closest(k, fields), "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = near.distinct().withColumn("rank", best).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

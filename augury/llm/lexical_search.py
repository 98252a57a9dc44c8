"""Ranked search for many short items in a corpus, by the terms that they share.

Each task takes its documents in blocks.  For an item, bitmaps of its terms over the
block give each document a mask of the terms that it holds.  All documents with the
same mask share an upper bound of their score.  Masks are evaluated from the highest
bound down, until no other mask can reach the item's best documents so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from augury.session import run_dir

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Characters of items that are searched for in one pass, and cells (terms x documents) of one block.
ITEM_CHARS = 200_000
CELLS = 4_000_000
# Stands for a missing id: such documents come last among equal scores.
NO_ID = 2**63 - 1


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, with repeats."""
    return text.translate(_TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): each document's number of terms, and how often it holds those of the vocabulary."""
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    fields = pa.schema(list(zip(["doc_id", "n", "terms", "counts"], kinds)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = terms(text or b"")
                own = [(vocabulary[t], c) for t, c in Counter(found).items() if t in vocabulary]
                rows.append((doc_id, len(found), [t for t, _ in own], [c for _, c in own]))
            columns = list(zip(*rows)) or [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema=fields)

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


class Ranking:
    """The best documents of each item among those seen so far."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, documents: int, total: int, top: int):
        self.items, self.weights, self.documents, self.total, self.top = items, weights, documents, total, top
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]  # scores and document ids

    def add(self, ids: np.ndarray, n: np.ndarray, rows: np.ndarray, found: np.ndarray, counts: np.ndarray) -> None:
        """Take in a block: ids and lengths of documents, and (row, term, count) of the terms in them."""
        length = 50 + 50 * n * self.documents // self.total
        points = np.zeros((len(self.weights), len(ids)), np.int64)
        points[found, rows] = self.weights[found] * (1_000_000_000 * counts // (1000 * counts + 20 * length[rows]))
        present = points > 0
        highest = points.max(axis=1)
        for i, own in enumerate(self.items):
            self._rank(i, ids, points, present[own], highest[own], own)

    def _rank(self, i: int, ids: np.ndarray, points: np.ndarray, present: np.ndarray, highest: np.ndarray, own: np.ndarray) -> None:
        bits = np.packbits(present, axis=0)
        padded = np.zeros((present.shape[1], -(-len(bits) // 8) * 8), np.uint8)
        padded[:, : len(bits)] = bits.T
        words = padded.view(np.uint64)
        keys = words[:, 0] if words.shape[1] == 1 else padded.view(f"V{padded.shape[1]}")[:, 0]
        _, first, mask_of = np.unique(keys, return_index=True, return_inverse=True)
        bounds = highest @ present[:, first]
        order = np.argsort(-bounds, kind="stable")
        by_mask = np.argsort(mask_of, kind="stable")
        ends = np.cumsum(np.bincount(mask_of))
        at, step = 0, self.top
        while at < len(order):
            scores, found = self.best[i]
            # An equal score may still win by its smaller id.
            least = max(1, scores[-1] if len(scores) == self.top else 1)
            masks = order[at : at + step]
            masks = masks[bounds[masks] >= least]
            if not len(masks):
                break
            members = np.concatenate([by_mask[ends[m - 1] if m else 0 : ends[m]] for m in masks])
            new = points[np.ix_(own, members)].sum(axis=0)
            members, new = members[new >= least], new[new >= least]
            scores, found = np.concatenate([scores, new]), np.concatenate([found, ids[members]])
            keep = np.lexsort((found, -scores))[: self.top]
            self.best[i] = scores[keep], found[keep]
            at, step = at + step, step * 2


def _ranked_in_tasks(counted: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, total: int, top: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each item within each task's share."""
    kinds = [pa.int32(), pa.int64(), pa.int64()]
    fields = pa.schema(list(zip(["item", "doc_id", "score"], kinds)))
    width = max(1, CELLS // len(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(items, weights, documents, total, top)
        for batch in batches:
            for start in range(0, batch.num_rows, width):
                ids, n, found, counts = batch.slice(start, width).columns
                rows = np.repeat(np.arange(len(ids)), found.value_lengths().to_numpy())
                ranking.add(ids.to_numpy(), n.to_numpy(), rows, found.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64))
        for i, (scores, ids) in enumerate(ranking.best):
            columns = [np.full(len(ids), i), ids, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema=fields)

    return counted.mapInArrow(run, "item int, doc_id long, score long")


def _search(docs: DataFrame, items: list, top: int, folder: str) -> DataFrame:
    spark = docs.sparkSession
    own = [sorted(set(terms(i.text.encode()))) for i in items]
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*own)))}
    term_counts(docs, vocabulary).write.parquet(folder)
    counted = spark.read.parquet(folder)
    documents, total = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(max(1, len(vocabulary)), np.int64)
    for term, df in holding:
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    numbers = [np.array([vocabulary[t] for t in o], np.int64) for o in own]
    some = counted.where(F.size("terms") > 0).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    near = _ranked_in_tasks(some, numbers, weights, documents, max(1, total), top)
    # First within each part of the tasks, then among the parts, so that no task gets the rows of all.
    near = near.withColumn("part", F.floor(F.sqrt(F.spark_partition_id())))
    order = [F.desc("score"), F.asc("doc_id")]
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("item", "part").orderBy(*order))).where(F.col("place") <= top)
    place = F.row_number().over(Window.partitionBy("item").orderBy(*order))
    ranked = near.drop("part").withColumn("rank", place).where(F.col("rank") <= top)
    names = spark.createDataFrame([(k, i.item_id) for k, i in enumerate(items)], "item int, item_id long")
    found = ranked.join(F.broadcast(names), "item")
    return found.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Rank documents for each item: (item_id, rank int, doc_id, score long), the ``top`` highest scores above 0.

    Rare terms and repeated ones count more, long documents less; all arithmetic but
    the logarithm in a term's weight is whole.  Equal scores go by ascending id.
    Repeated documents are ranked each on their own, those without an id last among
    equal scores.  Repeated item rows count once.  Null texts and texts without terms
    find nothing and are not found.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "lexical_search")
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").cast("binary").alias("text"))
    wanted = items.select(items[item_id_col].cast("long").alias("item_id"), items[item_text_col].cast("string").alias("text"))
    wanted = wanted.where(F.length("text") > 0).distinct()
    blocks = -(-(wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS)
    found = []
    for block in range(blocks):
        own = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        if own:
            found.append(_search(texts, own, top, f"{folder}/{block}"))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")

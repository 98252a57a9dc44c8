"""Centroid clustering of integer vectors with a distance matrix that is kept, not recomputed.

The squared distance of a vector to a centroid is ``|x|^2 - 2 x.c + |c|^2``.  Each
vector keeps its exact dot products with all centroids.  When centroids move, the
products change only by the components that did, so a round costs less the more the
centroids have settled.  All numbers are whole, so nothing drifts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augury.session import run_dir

# Squared distances of vectors within this size fit into 64 bits, up to 256 components.
LARGEST = 1 << 26
STATE = "id long, x array<int>, norm long, dots array<long>, cluster int, distance long"
FIELDS = pa.schema(
    [("id", pa.int64()), ("x", pa.list_(pa.int32())), ("norm", pa.int64()), ("dots", pa.list_(pa.int64())), ("cluster", pa.int32()), ("distance", pa.int64())]
)


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, components: int, scale: int) -> DataFrame:
    """(id, x, norm): ``floor(scale * component)`` of the vectors that have all ``components``, each a number."""
    vectors = df.select(df[id_col].cast("long").alias("id"), df[vector_col].cast("array<double>").alias("v"))

    def usable(c):
        return F.coalesce((F.abs(c * scale) < LARGEST) & ~F.isnan(c), F.lit(False))

    kept = vectors.where((F.size("v") == components) & F.forall("v", usable))
    whole = kept.select("id", F.transform("v", lambda c: F.floor(c * scale).cast("int")).alias("x"))
    return whole.withColumn("norm", F.aggregate("x", F.lit(0).cast("long"), lambda s, c: s + c.cast("long") * c))


def _moved(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """Update the dot products by the components in which centroids changed, and assign all vectors anew."""
    change, norms = new - old, (new * new).sum(axis=1)
    moves = [(k, at, change[k, at]) for k in range(len(new)) if len(at := np.flatnonzero(change[k]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, xs, norm, held = batch.columns[:4]
            x = xs.flatten().to_numpy().reshape(len(ids), -1).astype(np.int64)
            dots = held.flatten().to_numpy().reshape(len(ids), -1).copy()
            for k, at, by in moves:
                dots[:, k] += x[:, at] @ by
            distances = norm.to_numpy()[:, None] - 2 * dots + norms
            cluster = distances.argmin(axis=1)  # the smallest number among equally near ones
            ends = np.arange(len(ids) + 1, dtype=np.int32) * len(new)
            columns = [
                ids,
                xs,
                norm,
                pa.ListArray.from_arrays(pa.array(ends), pa.array(dots.ravel())),
                pa.array(cluster.astype(np.int32)),
                pa.array(distances[np.arange(len(ids)), cluster]),
            ]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, FIELDS)], schema=FIELDS)

    return state.mapInArrow(run, STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The componentwise floor of each cluster's mean; a centroid without vectors stays."""
    sums = [F.sum(F.col("x")[i].cast("long")) for i in range(centroids.shape[1])]
    out = centroids.copy()
    for cluster, n, *total in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        out[cluster] = [t // n for t in total]
    return out


def cluster_vectors(
    df: DataFrame,
    k: int = 16,
    rounds: int = 3,
    components: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """Assign each vector to the nearest of ``k`` centroids, after ``rounds`` rounds of moving them.

    Returns (id, cluster int, distance long) and the centroids, in units of
    ``1 / scale``.  The first centroids are the vectors with the smallest digests of
    seed and id; if fewer than ``k`` vectors have an id, there are fewer centroids.
    Ties go to the smaller cluster number.  Vectors that are null, have another
    number of components, or hold one that is null, not finite or beyond 2^26 /
    ``scale`` take no part.  Repeated rows each count; a vector without an id is
    assigned, but starts no cluster.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "centroids")
    vectors = whole_vectors(df, id_col, vector_col, components, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = vectors.where("id is not null").orderBy(draw, "x").limit(k).collect()
    if not starts:
        return spark.createDataFrame([], "id long, cluster int, distance long"), []
    centroids = np.array([s.x for s in starts], np.int64)
    state = vectors.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(starts)))
    before = np.zeros_like(centroids)
    for i in range(rounds + 1):
        _moved(state, before, centroids).write.parquet(f"{folder}/{i}")
        state = spark.read.schema(STATE).parquet(f"{folder}/{i}")
        before = centroids
        if i == rounds or (centroids := _means(state, before)).tolist() == before.tolist():
            break
    return state.select("id", "cluster", "distance"), before.tolist()

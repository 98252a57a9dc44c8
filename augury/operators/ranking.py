"""Exact global and per-group ranks without single-partition windows.

A ``row_number()`` over a whole table, or over one hot group, sorts all of it in
one task.  Instead rows are split into buckets that are monotone in the sort
order (a hash prefix for random orders, quantile ranges for value orders); each
bucket is ranked in its own task and shifted by the number of rows in earlier
buckets.  Only the bucket counts (one row per bucket) are combined centrally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OCCURRENCE = "__occurrence"
BUCKET = "__bucket"

# Rows per bucket that one task sorts comfortably in memory.
ROWS_PER_BUCKET = 500_000


def bucket_count(df: DataFrame, n_rows: int | None = None) -> int:
    """Enough buckets to keep every task busy and every bucket small."""
    if n_rows is None:
        n_rows = df.count()
    parallel = df.sparkSession.sparkContext.defaultParallelism
    return int(max(parallel, math.ceil(n_rows / ROWS_PER_BUCKET)))


def with_occurrence(df: DataFrame) -> DataFrame:
    """Number the copies of identical rows 1..c in ``__occurrence``.

    Identical rows cannot be told apart, so the number is all that separates
    them.  Counting them is a partial aggregation (hot rows are combined map
    side, so a frequent row never gathers in one task); the copies are then
    re-created by a streaming generator and spread out again by the next
    shuffle, which hashes the occurrence number too.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    return counted.withColumn(OCCURRENCE, F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies")))).drop(
        "__copies"
    )


def hash_bucket(u: Column, n_buckets: int) -> Column:
    """Bucket of a uniform number: monotone in ``u``."""
    return F.least(F.floor(u * n_buckets), F.lit(n_buckets - 1)).cast("long")


def range_bucket(df: DataFrame, value: str, n_buckets: int, out: str = BUCKET) -> DataFrame:
    """Bucket rows by approximate quantile ranges of the numeric column ``value``.

    Equal values always share a bucket, so any order that starts with ``value``
    is monotone in the bucket.
    """
    if n_buckets <= 1:
        return df.withColumn(out, F.lit(0).cast("long"))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.agg(F.percentile_approx(F.col(value).cast("double"), probs, 10000).alias("q")).first()["q"]
    splits = [-math.inf] + sorted({float(b) for b in (bounds or []) if b is not None}) + [math.inf]
    tmp = f"{out}__v"
    staged = df.withColumn(tmp, F.coalesce(F.col(value).cast("double"), F.lit(-math.inf)))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(staged)
    return bucketed.withColumn(out, F.col(out).cast("long")).drop(tmp)


def ranked(
    df: DataFrame,
    bucket: Column | str,
    order: Sequence[Column | str],
    partition_cols: Sequence[str] = (),
    out: str = "__rank",
) -> DataFrame:
    """Add a 0-based rank in ``order`` within ``partition_cols``.

    ``bucket`` must be monotone in ``order``: a row in a lower bucket always
    sorts before a row in a higher one.
    """
    b = df.withColumn(BUCKET, F.col(bucket) if isinstance(bucket, str) else bucket)
    keys = [*partition_cols, BUCKET]
    counts = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*partition_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    if not partition_cols:
        offsets = F.broadcast(offsets)
    cond = [b[k].eqNullSafe(offsets[k]) for k in keys]
    joined = b.join(offsets, cond, "inner").select(b["*"], offsets["__offset"])
    inside = Window.partitionBy(*keys).orderBy(*order)
    return joined.withColumn(out, F.col("__offset") + F.row_number().over(inside) - 1).drop("__offset", BUCKET)

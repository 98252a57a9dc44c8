"""Placing records in weighted shards by rendezvous hashing.

Every record draws one number per shard from a hash of its key and the shard,
and goes to the shard with the highest draw.  The draws for old shards don't
change when one is added, so the new shard only takes records into itself, and
its share follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from augury.operators.ranking import ranked
from augury.session import run_dir

TWO_POW_53 = float(2**53)


def _draw(key: Column, shard: int, weight: float) -> Column:
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / TWO_POW_53
    return F.lit(-float(weight)) / F.log(u)


def _highest(key: Column, weights: Sequence[float]) -> Column:
    """(draw, shard) of the shard that ``key`` goes to."""
    draws = [F.struct(_draw(key, i, w).alias("draw"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w > 0]
    return F.array_max(F.array(*draws))


def assign_shards(
    docs: DataFrame,
    weights: Sequence[float] = (1.0,) * 24,
    added_weight: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Give each record its shard, and a place in it without gaps.

    Returns (doc_id, size, text_crc32, shard, slot, grown_shard), one row per
    input row.  ``size`` is the text's UTF-8 bytes plus 8 for the id,
    ``grown_shard`` the shard if there were one more of ``added_weight``.  The
    key alone decides the shard: repeated keys meet in one, and so do rows
    without a key.  Shards of weight 0 get nothing.  Null texts count as empty.
    """
    if not any(w > 0 for w in weights) or min(*weights, added_weight, 0) < 0:
        raise ValueError("weights must not be negative, and one must be above 0")
    n = len(weights)
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    placed = (
        docs.select(docs[id_col].cast("long").alias("doc_id"), text.alias("text"))
        .select(
            "doc_id",
            (F.octet_length("text") + 8).cast("long").alias("size"),
            F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
            _highest(F.col("doc_id"), weights).alias("top"),
            F.monotonically_increasing_id().alias("row"),
        )
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.col("top.shard").alias("shard"),
            F.when(_draw(F.col("doc_id"), n, added_weight) > F.col("top.draw"), n).otherwise(F.col("top.shard"))
            .cast("int").alias("grown_shard"),
            "row",
        )
    )
    # Row numbers must not change between counting and numbering, so they are written first.
    spark = docs.sparkSession
    path = run_dir(spark, "shards")
    placed.write.parquet(path)
    written = spark.read.parquet(path)
    # The upper bits of a row number are its partition: a bounded share of any shard, however many rows a key has.
    numbered = ranked(written, F.shiftright("row", 33), ["row"], ["shard"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")

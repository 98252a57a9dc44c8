"""Removing passages that repeat anywhere in a corpus, with distributed suffix arrays.

Every string of ``length`` bytes is dealt out by its anchor, the smallest hash of
the 32-byte grams in it, so equal strings meet wherever they come from.
Neighbouring strings mostly share their anchor and travel as one segment.  Most
anchors occur once in the corpus and are done; equal segments are counted by
digest.  Only segments that partly agree with others are left.  Their bytes are
gathered into shards, and a suffix array with its common prefixes shows which of
their strings repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augury.llm.batches import id_and_text, slices
from augury.llm.suffix_array import common_prefixes_reach, suffix_array
from augury.session import run_dir

# Long enough that grams hardly ever repeat by chance, even in text of few syllables.
GRAM = 32
SHARD_BYTES = 2_000_000
# No UTF-8 text holds this byte.
SEPARATOR = b"\xff"
DOC = ["doc_id", "text_hash"]


def _grams(b: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each position on."""
    x = b.astype(np.uint64)
    for i in (1, 2, 4):
        x = x[:-i] | (x[i:] << np.uint64(8 * i))
    for i, factor in ((8, 0x9E3779B97F4A7C15), (16, 0xC2B2AE3D27D4EB4F)):
        x = (x ^ (x >> np.uint64(29))) * np.uint64(factor)
        x = x[:-i] + (x[i:] ^ (x[i:] >> np.uint64(31)))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done :]) if done < width else x


def segments(data: bytes, length: int) -> list[tuple[int, int, int, int, bool]]:
    """Cut the starts of ``length``-byte strings into runs that share an anchor.

    Each run is (start, number of strings, anchor, digest of its bytes, whether its
    anchor occurs in it more than once, so that it may repeat itself).
    """
    if len(data) < length:
        return []
    grams = _grams(np.frombuffer(data, np.uint8))
    low = _lowest(grams, length - GRAM + 1)
    cuts = [0, *(np.flatnonzero(low[1:] != low[:-1]) + 1).tolist(), len(low)]
    anchors = low.view(np.int64)
    out = []
    for a, b in zip(cuts, cuts[1:]):
        digest = xxhash.xxh3_64_intdigest(data[a : b - 1 + length]) - 2**63
        several = int(np.count_nonzero(grams[a : b + length - GRAM] == low[a])) > 1
        out.append((a, b - a, int(anchors[a]), digest, several))
    return out


def _list_segments(texts: DataFrame, length: int) -> DataFrame:
    """All segments of (doc_id, text_hash, text)."""
    names = [*DOC, "start", "n", "anchor", "digest", "several"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
    fields = pa.schema(list(zip(names, kinds)))

    def run(batches):
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for own, part in slices(keys, batch.column(2).to_pylist()):
                rows = [(*key, *s) for key, text in zip(own, part) for s in segments(text.encode(), length)]
                columns = list(zip(*rows)) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema=fields)

    schema = "doc_id long, text_hash long, start int, n int, anchor long, digest long, several boolean"
    return texts.mapInArrow(run, schema)


def _pieces(wanted: DataFrame, length: int, shards: int) -> DataFrame:
    """Cut the wanted segments out of their texts and deal them into shards.

    ``wanted``: (doc_id, text_hash, text, segments), with several parts for an
    anchor that has more bytes than a shard should hold.  Equal strings have their
    anchor at the same offset, which decides the part.
    """
    names = ["shard", *DOC, "start", "known", "piece"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
    fields = pa.schema(list(zip(names, kinds)))
    width = length - GRAM + 1

    def cut(data: bytes, s: dict):
        whole = data[s["start"] : s["start"] + s["n"] - 1 + length]
        bounds, part = [0, s["n"]], np.zeros(1, np.int64)
        if s["parts"] > 1:
            at = np.flatnonzero(_grams(np.frombuffer(whole, np.uint8)).view(np.int64) == s["anchor"])
            starts = np.arange(s["n"])
            part = (at[np.searchsorted(at, starts)] - starts) * s["parts"] // width
            bounds = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), s["n"]]
        for a, b in zip(bounds, bounds[1:]):
            shard = xxhash.xxh64_intdigest(f"{s['anchor']} {part[a]}") % shards
            yield shard, s["start"] + a, s["known"], whole[a : b - 1 + length]

    def run(batches):
        last = None
        for batch in batches:
            for doc_id, text_hash, text, own in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if last == (doc_id, text_hash):
                    continue  # a repeated row; its segments are there
                last, data = (doc_id, text_hash), text.encode()
                rows = [(shard, doc_id, text_hash, *rest) for s in own for shard, *rest in cut(data, s)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema=fields)

    # With the unused id, the texts have the columns of the last join, and Spark shuffles them only once for both.
    return wanted.select("id", *DOC, "text", "segments").mapInArrow(run, "shard long, doc_id long, text_hash long, start int, known boolean, piece binary")


def _repeated_in_shard(length: int):
    fields = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])

    def run(table: pa.Table) -> pa.Table:
        pieces = table.column("piece").to_pylist()
        data = np.frombuffer(SEPARATOR.join(pieces) + SEPARATOR, np.uint8)
        again = common_prefixes_reach(data, suffix_array(data, length), length)
        rows, at = [], 0
        docs = zip(*(table.column(c).to_pylist() for c in (*DOC, "start", "known")))
        for piece, (doc_id, text_hash, start, known) in zip(pieces, docs):
            if not known:
                # Strings that start in the piece and end in it; others hold a separator and match nothing.
                own = np.flatnonzero(np.diff(again[at : at + len(piece) - length + 1], prepend=False, append=False))
                rows += [(doc_id, text_hash, start + a, start + b - 1 + length) for a, b in own.reshape(-1, 2).tolist()]
            at += len(piece) + 1
        columns = list(zip(*rows)) or [[]] * 4
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return run


def _keep(data: bytes, ranges: list[dict]) -> tuple[bytes, list[dict]]:
    """The bytes outside the ranges, and the ranges merged."""
    merged: list[dict] = []
    for r in sorted(ranges, key=lambda r: r["start"]):
        if merged and r["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], r["end"])
        else:
            merged.append(dict(r))
    ends = [0, *(m["end"] for m in merged)]
    return b"".join(data[a:b] for a, b in zip(ends, [*(m["start"] for m in merged), len(data)])), merged


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that starts anywhere else too.

    Texts are taken as UTF-8.  Strings are judged on the input and don't cross
    documents; overlapping ones count, and so do repeats within a document.
    Returns (doc_id, kept binary, removed array<struct<start, end>>), one row per
    input row.  Null and empty texts keep nothing and lose nothing.  All copies of a
    repeated row of ``length`` bytes or more lose everything.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    spark = docs.sparkSession
    folder = run_dir(spark, "repeats")
    # Id and hash only have to name a text, so rows without an id may share one.
    texts = id_and_text(docs, id_col, text_col)
    texts = texts.select(F.col("doc_id").alias("id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    _list_segments(texts.select(*DOC, "text"), length).write.parquet(f"{folder}/segments")
    every = spark.read.parquet(f"{folder}/segments")

    # Anchors that occur once are done.
    anchors = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses"), F.max("several").alias("loops"))
    anchors = anchors.where("uses > 1 or loops").select("anchor")
    every.join(anchors, "anchor").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    first = F.min(F.struct(*DOC, "start", "n")).alias("first")
    kinds = shared.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("uses"), F.max("several").alias("several"), first)
    kinds.select("anchor", "digest", "uses", "several", "first.*").write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    whole = kinds.where("uses > 1").select("anchor", "digest")
    whole = shared.join(whole, ["anchor", "digest"]).select(*DOC, "start", (F.col("start") + F.col("n") - 1 + length).alias("end"))

    # Segments that occur once, under an anchor that others have too, or that may repeat themselves.
    size = F.sum(F.col("n").cast("long") + length)
    open_ = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("uses").alias("least"), F.max(F.col("several") & (F.col("uses") == 1)).alias("loops"), size.alias("size"))
    open_ = open_.where("kinds > 1 and least = 1 or loops")
    parts = F.least(F.lit(length - GRAM + 1), F.ceil(F.col("size") / SHARD_BYTES)).cast("int").alias("parts")
    sources = kinds.join(open_.select("anchor", parts, "size"), "anchor")
    total = sources.agg(F.sum(F.col("n").cast("long") + length)).first()[0] or 0
    shards = -(-total // SHARD_BYTES) + 1
    one = F.struct("start", "n", "anchor", "parts", (F.col("uses") > 1).alias("known"))
    wanted = sources.groupBy(*DOC).agg(F.collect_list(one).alias("segments"))
    partly = _pieces(texts.join(wanted, DOC), length, shards).groupBy("shard").applyInArrow(
        _repeated_in_shard(length), "doc_id long, text_hash long, start int, end int"
    )

    ranges = whole.union(partly).groupBy(*DOC).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    found = texts.join(ranges, DOC, "left").select("id", "text", "ranges")
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    fields = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("removed", pa.list_(span))])

    def run(batches):
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), *(c.to_pylist() for c in batch.columns[1:]))
            out = [(i, *_keep(text.encode(), own or [])) for i, text, own in rows]
            columns = list(zip(*out)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return found.mapInArrow(run, "doc_id long, kept binary, removed array<struct<start: int, end: int>>")

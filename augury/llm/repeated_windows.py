"""Removing word windows that an earlier document holds too, by minimisers.

A window's minimiser is the smallest hash of the eight-word grams in it, so equal
windows share it.  Neighbouring windows mostly share theirs as well and travel as one
packed string to the bucket of the minimiser, where sorting brings equal windows
together.  Before that, strings are left out whose minimiser no other document has,
and equal strings are counted by digest and travel once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augury.session import run_dir

GRAM = 8
# Words that one bucket sorts.  A minimiser with more of them has its windows counted one by one.
BUCKET_WORDS = 400_000
# Different words whose hashes a task remembers.
KNOWN_WORDS = 1_000_000
DOC = ["doc", "text_hash"]
STRING = ["minimiser", "digest"]
# Stands for a missing id: such documents come after all others.
NO_ID = 2**63 - 1


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _minimisers(words: list[bytes], length: int, hashes: _Hashes) -> np.ndarray:
    """The smallest gram hash in the window that starts at each word."""
    x = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    step = 1
    while step < GRAM:
        x = (x[:-step] ^ (x[:-step] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + x[step:]
        step *= 2
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.lib.stride_tricks.sliding_window_view(x ^ (x >> np.uint64(32)), length - GRAM + 1).min(axis=1)


def packed_strings(text: bytes, length: int, hashes: _Hashes) -> Iterator[tuple[int, int, int, int]]:
    """The runs of windows with one minimiser: (start, number of windows, minimiser, digest of the run's words)."""
    words = text.split()
    if len(words) < length:
        return
    low = _minimisers(words, length, hashes).view(np.int64)
    cuts = [0, *(np.flatnonzero(low[1:] != low[:-1]) + 1).tolist(), len(low)]
    for a, b in zip(cuts, cuts[1:]):
        yield a, b - a, int(low[a]), xxhash.xxh3_64_intdigest(b" ".join(words[a : b - 1 + length])) - 2**63


def _batch(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)


def _list_strings(texts: DataFrame, length: int) -> DataFrame:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    fields = pa.schema(list(zip([*DOC, "start", "n", *STRING], kinds)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
                yield _batch([(*key, *s) for s in packed_strings(text, length, hashes)], fields)

    return texts.mapInArrow(run, "doc long, text_hash long, start int, n int, minimiser long, digest long")


def _pack(wanted: DataFrame, length: int) -> DataFrame:
    """Cut the wanted strings out of their texts; of crowded minimisers, each window's digest instead."""
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    fields = pa.schema(list(zip([*STRING, "first", "at", "packed", "window"], kinds)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for doc, text_hash, text, own in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if last == (doc, text_hash):
                    continue  # a repeated row; its strings are there
                last, words, rows = (doc, text_hash), text.split(), []
                for s in own:
                    head, a, n = (s["minimiser"], s["digest"], doc), s["start"], s["n"]
                    if s["crowded"]:
                        windows = (b" ".join(words[i : i + length]) for i in range(a, a + n))
                        rows += [(*head, i, None, xxhash.xxh3_128_digest(w)) for i, w in enumerate(windows)]
                    else:
                        rows.append((*head, 0, b" ".join(words[a : a + n - 1 + length]), None))
                yield _batch(rows, fields)

    # With the unused id, the texts have the columns of the last join, and Spark shuffles them only once for both.
    wanted = wanted.select("id", *DOC, "text", "strings")
    return wanted.mapInArrow(run, "minimiser long, digest long, first long, at int, packed binary, window binary")


def _names_of_windows(words: np.ndarray, length: int) -> np.ndarray:
    """A number for the window at each place, equal for equal windows, by sorting pairs of shorter names."""
    names, size = words, 1
    while size < length:
        step = min(size, length - size)
        pairs = names[:-step] * (len(words) + 1) + names[step:]
        names, size = np.unique(pairs, return_inverse=True)[1].astype(np.int64), size + step
    return names


def _earlier_in_bucket(length: int):
    """For the strings of one bucket: the windows that a string of an earlier document has too."""
    fields = pa.schema([("minimiser", pa.int64()), ("digest", pa.int64()), ("since", pa.int64()), ("a", pa.int32()), ("b", pa.int32())])

    def run(table: pa.Table) -> pa.Table:
        strings = [p.split() for p in table.column("packed").to_pylist()]
        numbers: dict[bytes, int] = {}
        words = np.array([numbers.setdefault(w, len(numbers)) for s in strings for w in s], np.int64)
        ends = np.cumsum([len(s) for s in strings])
        first = np.repeat(table.column("first").to_numpy(), [len(s) for s in strings])
        names = _names_of_windows(words, length)
        inside = np.ones(len(words), bool)
        for end in ends.tolist():
            inside[end - length + 1 : end] = False  # windows that would reach into the next string
        places = np.flatnonzero(inside[: len(names)])
        earliest = np.full(names.max() + 1, NO_ID)
        np.minimum.at(earliest, names[places], first[places])
        again = np.zeros(len(words) + 1, bool)
        again[places] = earliest[names[places]] < first[places]
        rows = []
        for s, minimiser, digest, doc, end in zip(strings, *(table.column(c).to_pylist() for c in (*STRING, "first")), ends.tolist()):
            own = np.flatnonzero(np.diff(again[end - len(s) : end], prepend=False, append=False))
            rows += [(minimiser, digest, doc, a, b) for a, b in own.reshape(-1, 2).tolist()]
        return pa.Table.from_batches([_batch(rows, fields)])

    return run


def _merged(ranges: list[dict], length: int) -> list[dict]:
    """Word ranges that the windows starting in ``ranges`` cover."""
    out: list[dict] = []
    for r in sorted(ranges, key=lambda r: r["start"]):
        end = r["end"] - 1 + length
        if out and r["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": r["start"], "end": end})
    return out


def remove_earlier_windows(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by ``length`` consecutive words that also stand in a document with a smaller id.

    Words are what white space (ASCII) parts; windows don't cross documents and are
    judged on the input.  Returns (doc_id, n_words long, kept string, removed
    array<struct<start, end>>), one row per input row: the words that stay, joined by
    one blank, and the ranges of word numbers that go.  Null and blank texts have no
    words.  Rows with the same id take nothing from each other.  Rows without an id
    come after all others, and take nothing from each other.
    """
    if length <= GRAM:
        raise ValueError(f"length must be above {GRAM}")
    spark = docs.sparkSession
    folder = run_dir(spark, "windows")
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    texts = docs.select(docs[id_col].cast("long").alias("id"), text.cast("binary").alias("text"))
    texts = texts.select("id", F.coalesce("id", F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("text_hash"), "text")

    def written(df: DataFrame, name: str) -> DataFrame:
        # Joins with written tables can split a key that very many rows have; joins with an aggregation can't.
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    every = written(_list_strings(texts.select(*DOC, "text"), length), "strings")
    shared = every.groupBy("minimiser").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    uses = written(every.join(written(shared.select("minimiser"), "shared"), "minimiser"), "uses")

    first = F.min(F.struct(*DOC, "start", "n")).alias("first")
    kinds = written(uses.groupBy(*STRING).agg(first, F.max("doc").alias("most")).select(*STRING, "most", "first.*"), "kinds")
    # A string that documents share: all but the first lose all of its windows.
    later = kinds.where("doc < most").select(*STRING, (F.col("doc") + 1).alias("since"), F.lit(0).alias("a"), F.col("n").alias("b"))

    # Different strings under one minimiser may share some windows.
    size = F.sum(F.col("n").cast("long") + length - 1).alias("size")
    several = written(kinds.groupBy("minimiser").agg(F.count(F.lit(1)).alias("kinds"), size).where("kinds > 1"), "several")
    sources = kinds.join(several.select("minimiser", (F.col("size") > BUCKET_WORDS).alias("crowded")), "minimiser")
    wanted = sources.groupBy(*DOC).agg(F.collect_list(F.struct(*STRING, "start", "n", "crowded")).alias("strings"))
    packed = written(_pack(texts.join(wanted, DOC), length), "packed")
    words = several.where(F.col("size") <= BUCKET_WORDS).agg(F.sum("size")).first()[0] or 0
    bucket = F.pmod("minimiser", F.lit(-(-2 * words // BUCKET_WORDS) + 1))
    sorted_out = packed.where("packed is not null").groupBy(bucket.alias("bucket")).applyInArrow(
        _earlier_in_bucket(length), "minimiser long, digest long, since long, a int, b int"
    )
    windows = packed.where("window is not null").select(*STRING, "first", "at", "window")
    owners = written(windows.groupBy("window").agg(F.min("first").alias("owner")), "owners")
    one_by_one = windows.join(owners, "window").where("owner < first").select(*STRING, F.col("first").alias("since"), F.col("at").alias("a"), (F.col("at") + 1).alias("b"))

    lost = uses.join(later.union(sorted_out).union(one_by_one), STRING).where("doc >= since")
    lost = lost.select(*DOC, (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b")).alias("end"))
    ranges = lost.groupBy(*DOC).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    found = texts.join(ranges, DOC, "left").select("id", "text", "ranges")
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    fields = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("kept", pa.string()), ("removed", pa.list_(span))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(*(c.to_pylist() for c in batch.columns)):
                every, gone = text.split(), _merged(own or [], length)
                bounds = zip([0, *(g["end"] for g in gone)], [*(g["start"] for g in gone), len(every)])
                kept = b" ".join(w for a, b in bounds for w in every[a:b])
                rows.append((doc_id, len(every), kept.decode(), gone))
            yield _batch(rows, fields)

    return found.mapInArrow(run, "doc_id long, n_words long, kept string, removed array<struct<start: int, end: int>>")

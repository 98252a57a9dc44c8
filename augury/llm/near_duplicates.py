"""Joining documents whose sets of five-word shingles overlap by a Jaccard similarity of 0.8 or more.

Documents with equal shingle sets form one class and are treated as one.  The
others are compared only where minimum hashes suggest it: documents that agree in
all hashes of a band are candidates.  Bands are as long as finding pairs at the
threshold with the wanted recall allows.

Candidates are never listed as pairs.  They are linked to one member of their
band, the connected groups are cut into blocks, and all pairs within and between
blocks are compared exactly, tile by tile, as matrix products of shingle presence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augury.llm.batches import id_and_text, map_texts
from augury.llm.components import connected_components
from augury.session import run_dir

SHINGLE = 5
TREES = 16
LONGEST_PREFIX = 8
# A task holds the shingles of two blocks of about so many documents and characters.  Larger blocks move texts
# less often, as each block meets every other of its group.
BLOCK_ROWS = 4_000
BLOCK_CHARS = 32_000_000
# Documents and shingles of a tile, of which two are compared at a time.
TILE_ROWS = 1_000
TILE_SHINGLES = 1_500_000
COLUMNS = 4_096


def prefix_length(threshold: float, recall: float, trees: int = TREES, longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix by which the forest finds pairs at ``threshold`` with at least ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words, or of all words if there are fewer; none without words."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = {w: xxhash.xxh64_intdigest(w) for w in set(words)}
    codes = np.array([hashes[w] for w in words], np.uint64)
    n = max(1, len(codes) - SHINGLE + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(codes))):
        out = _mix(out + codes[i : i + n])
    return np.unique(out)


def _seeds(n: int) -> tuple[np.ndarray, np.ndarray]:
    r = np.random.default_rng(7).integers(0, 2**63, (2, n), dtype=np.uint64)
    return r[0] | np.uint64(1), r[1]


def tree_prefixes(found: np.ndarray, length: int, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """One number per tree: a hash of the first ``length`` minimum hashes of the set."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), 2048):
        low = np.minimum(low, (found[i : i + 2048, None] * factors + terms).min(0))
    keys = np.arange(1, len(factors) // length + 1, dtype=np.uint64)
    for column in low.reshape(-1, length).T:
        keys = _mix(keys + column)
    return keys.view(np.int64)


def signatures(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, chars, digest of the shingle set, prefixes) of (doc_id, text); the last two are null without words."""
    factors, terms = _seeds(TREES * length)
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
    fields = pa.schema(list(zip(["doc_id", "chars", "digest", "prefixes"], kinds)))

    def one(i: int, text: str) -> tuple:
        found = shingles(text)
        if not len(found):
            return i, len(text), None, None
        return i, len(text), xxhash.xxh3_128_digest(found.tobytes()), tree_prefixes(found, length, factors, terms)

    def run(ids: list, batch: list[str]) -> list[list]:
        return [list(c) for c in zip(*map(one, ids, batch))]

    return map_texts(texts, run, "doc_id long, chars long, digest binary, prefixes array<long>", fields)


def linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets reach the threshold, exactly."""
    sizes = np.array([len(s) for s in sets], float)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = times[column] > 1
    place = np.cumsum(times > 1) - 1
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    out = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(out, False)
    return out


def _roots(links: np.ndarray) -> np.ndarray:
    """The smallest index that each row is connected to."""
    roots = np.arange(len(links))
    while True:
        low = np.minimum(roots, np.where(links, roots, len(links)).min(1))
        low = low[low]
        if (low == roots).all():
            return roots
        roots = low


def tiles(members: list[tuple]) -> list[list[tuple]]:
    """Consecutive parts of (rep, shingles, copies) rows that can be compared at a time."""
    out, size = [], 0
    for m in members:
        if not out or len(out[-1]) >= TILE_ROWS or size + len(m[1]) > TILE_SHINGLES:
            out.append([])
            size = 0
        out[-1].append(m)
        size += len(m[1])
    return out


def compare_blocks(rows: DataFrame, threshold: float) -> DataFrame:
    """Compare documents within a block, or across two blocks of a group.

    ``rows``: (root, i, j, block, rep, copies, text), where i and j are the two
    blocks.  Returns (rep, links, near): how many rows each document is similar to,
    and one document that it is connected to.
    """
    fields = pa.schema([("rep", pa.int64()), ("links", pa.int64()), ("near", pa.int64())])

    def compared(key: tuple, held: dict) -> Iterator[pa.RecordBatch]:
        i, j = (tiles([(rep, found, copies) for rep, (found, block, copies) in held.items() if block == b]) for b in key[1:])
        for a, b in combinations_with_replacement(i, 2) if key[1] == key[2] else product(i, j):
            reps, found, copies = zip(*(a if a is b else a + b))
            links = linked(found, threshold)
            if a is not b:
                first = np.arange(len(reps)) < len(a)
                links &= first[:, None] != first
            reps = np.array(reps, np.int64)
            columns = [reps, links @ np.array(copies, np.int64), reps[_roots(links)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, {}
        for batch in batches:
            for *key, block, rep, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    if len(held) > 1:
                        yield from compared(last, held)
                    last, held = key, {}
                if rep not in held:
                    held[rep] = shingles(text), block, copies
        if len(held) > 1:
            yield from compared(last, held)

    dealt = rows.select("root", "i", "j", "block", "rep", "copies", "text").repartition("root", "i", "j")
    return dealt.sortWithinPartitions("root", "i", "j").mapInArrow(run, "rep long, links long, near long")


def numbered(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with a number of its own for each row in ``__row``, written, as numbers could differ if computed again."""
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def similar_rows(rows: DataFrame, threshold: float, recall: float, text_col: str, folder: str) -> DataFrame:
    """The rows that are similar to others: (__row, class_row, links), for :func:`numbered` rows.

    ``class_row`` is the smallest number that the row is connected to.  What is to be
    compared is settled and written without texts first, so that each text moves
    once, to the blocks that need it, and most texts not at all where Spark finds the
    written table small enough to broadcast.
    """
    spark = rows.sparkSession
    texts = id_and_text(rows, "__row", text_col)
    signatures(texts, prefix_length(threshold, recall)).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    # The first row of each shingle set stands for its copies.
    first = F.min(F.struct(F.col("doc_id").alias("rep"), "chars", "prefixes")).alias("first")
    sets = signed.where("digest is not null").groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), first)
    sets.select("digest", "copies", "first.*").write.parquet(f"{folder}/sets")
    reps = spark.read.parquet(f"{folder}/sets")

    nodes = reps.select("rep", F.explode("prefixes").alias("node"))
    centres = nodes.groupBy("node").agg(F.min("rep").alias("centre"), F.max("rep").alias("last")).where("centre < last")
    stars = nodes.join(centres, "node").where("rep != centre").select(F.col("rep").alias("a"), F.col("centre").alias("b"))
    groups = connected_components(stars).withColumnRenamed("node", "rep")

    # Large groups are cut into blocks, and each block meets every other.
    members = groups.join(reps.select("rep", "copies", "chars"), "rep")
    blocks = F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("chars") / BLOCK_CHARS)
    sizes = members.groupBy("root").agg(F.ceil(blocks).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int").alias("block")
    members.join(sizes, "root").select("root", "rep", "copies", "blocks", block).write.parquet(f"{folder}/members")
    members = texts.join(spark.read.parquet(f"{folder}/members"), F.col("doc_id") == F.col("rep"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = members.select("*", others).withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    compare_blocks(paired, threshold).where("links > 0").write.parquet(f"{folder}/links")

    links = spark.read.parquet(f"{folder}/links")
    classes = connected_components(links.select(F.col("rep").alias("a"), F.col("near").alias("b")))
    counted = links.groupBy("rep").agg(F.sum("links").alias("near"))
    by_set = reps.select("rep", "digest", "copies").join(classes.withColumnRenamed("node", "rep"), "rep", "left").join(counted, "rep", "left")
    by_set = by_set.where("copies > 1 or near > 0").select(
        "digest",
        F.coalesce("root", "rep").alias("class_row"),
        (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).cast("long").alias("links"),
    )
    similar = signed.select(F.col("doc_id").alias("__row"), "digest").join(by_set, "digest").drop("digest")
    similar.write.parquet(f"{folder}/similar")
    return spark.read.parquet(f"{folder}/similar")


def similarity_classes(
    docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Join documents with others whose shingle sets are at least ``threshold`` similar.

    Returns (doc_id, class_id, links), one row per input row.  ``links`` counts
    the other rows that the document is similar to, copies included, and
    ``class_id`` is the smallest id that it is connected to by such links; null
    only if none of them has an id.
    Documents without words (null and empty texts) are similar to none, and
    stand for themselves; so do all others without a link.
    """
    folder = run_dir(docs.sparkSession, "near-duplicates")
    rows = numbered(id_and_text(docs, id_col, text_col), f"{folder}/rows")
    similar = similar_rows(rows, threshold, recall, "text", folder)
    ids = rows.select("__row", "doc_id")
    lowest = similar.join(ids, "__row").groupBy("class_row").agg(F.min("doc_id").alias("class_id"))
    found = ids.join(similar, "__row", "left").join(lowest, "class_row", "left")
    return found.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0).cast("long")).alias("links"))


def keep_one_per_class(
    docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each class of similar documents, the one with the smallest id, and all rows that are similar to none.

    Rows are told apart by a number of their own, so one stays, and only one,
    where ids are repeated or missing too.
    """
    folder = run_dir(docs.sparkSession, "one-per-class")
    rows = numbered(docs, f"{folder}/rows")
    similar = similar_rows(rows, threshold, recall, text_col, folder)
    ids = rows.select("__row", F.col(id_col).cast("long").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "__row"))
    kept = similar.join(ids, "__row").groupBy("class_row").agg(first.alias("first")).select("first.__row")
    # Written, so that Spark knows how few these are before it plans to move the texts.
    similar.join(kept, "__row", "left_anti").select("__row").write.parquet(f"{folder}/extra")
    extra = docs.sparkSession.read.parquet(f"{folder}/extra")
    return rows.join(extra, "__row", "left_anti").select(*docs.columns)

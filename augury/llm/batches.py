"""Passing (id, text) rows through Python in Arrow batches.

Every text operator reads two columns, whatever else the input holds, and
returns a frame of its own whose first column is ``doc_id``: further input
columns can't clash with its results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters that one call of a batch function gets, unless a single text is longer.
CHARS_PER_CALL = 4_000_000


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns under fixed names; a null text counts as empty."""
    text = F.coalesce(df[text_col].cast("string"), F.lit(""))
    return df.select(df[id_col].cast("long").alias("doc_id"), text.alias("text"))


def slices(ids: list, texts: list[str], limit: int = CHARS_PER_CALL) -> Iterator[tuple[list, list[str]]]:
    """Consecutive parts of a batch with at most ``limit`` characters each, or one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield ids[start:i], texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield ids[start:], texts[start:]


def map_texts(
    df: DataFrame, fn: Callable[[list, list[str]], Iterable[list]], schema: str, arrow_schema: pa.Schema
) -> DataFrame:
    """Apply ``fn(ids, texts)``, which returns one list per output column, to all rows of (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in slices(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                columns = [
                    c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c, f.type)
                    for c, f in zip(fn(ids, texts), arrow_schema, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def filter_texts(df: DataFrame, text_col: str, keep: Callable[[list[str]], list[bool]]) -> DataFrame:
    """The rows of ``df``, with all their columns, whose text ``keep`` says yes to; null counts as empty."""
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(keep(texts), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def change_texts(df: DataFrame, text_col: str, change: Callable[[list[str]], list[str]]) -> DataFrame:
    """``df`` with its texts changed; null texts stay null."""
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            new = [None if t is None else n for t, n in zip(texts, change([t or "" for t in texts]))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    return df.mapInArrow(run, df.schema)


def drawn(rows: DataFrame, key: str, n: int, most: int) -> DataFrame:
    """At most ``most`` different rows out of ``n``, by a hash of column ``key``: the same rows give the same sample.

    A few more than wanted pass the first filter, so that only those are sorted.
    """
    draw = F.pmod(F.xxhash64(key, F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    few = rows.where(draw < min(1.0, (1.2 * most + 50) / max(n, 1))).distinct()
    return few.orderBy(draw, key).limit(most)

"""Seeded, partition-independent pseudo-random numbers.

``rand()`` depends on how rows fall into partitions, so a re-run or a lost
executor could pick other rows.  Every sampler here instead draws from a hash of
(salt, seed, row identity): ``md5`` of the text ``salt:seed:id...`` whose first
13 hex digits, read as an integer and divided by 2**52, give ``u`` in [0, 1).
Each operator uses its own salt so that a later draw does not repeat an earlier
one (otherwise the training rows of a split would all carry low values).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def hash_text(salt: str, seed: int, *cols: Column | str) -> Column:
    """The text that is hashed: ``salt:seed:c1:c2...``."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.concat_ws(":", F.lit(salt), F.lit(str(seed)), *[p.cast("string") for p in parts])


def uniform(salt: str, seed: int, *cols: Column | str) -> Column:
    """A double in [0, 1) that depends only on salt, seed and the given columns."""
    digest = F.md5(hash_text(salt, seed, *cols))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long").cast("double") / F.lit(TWO_POW_52)


def uniform_sql(salt: str, seed: int, *cols: str) -> str:
    """The same number as :func:`uniform`, written in DuckDB SQL."""
    parts = " || ':' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    text = f"'{salt}:{seed}:' || {parts}"
    return f"(CAST(('0x' || substr(md5({text}), 1, 13)) AS BIGINT) / {TWO_POW_52})"

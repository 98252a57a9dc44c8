"""Test-then-train with an updateable naive Bayes, as exact prefix sums.

Each row is predicted from the statistics of all earlier rows and then added
to them.  Naive Bayes statistics are sums, so "the model learned so far" at a
row is an exclusive running sum of per-row contributions in arrival order.
The running sum is computed without a single-partition window: rows are cut
into value ranges of the first order column, each range is summed in its own
task, and the totals of earlier ranges (one small row per range) are added
as offsets.  Groups (sites) keep separate sums, and a hot group is spread over
many ranges like the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from augury.operators import naive_bayes as nb
from augury.operators.metrics import P, Y
from augury.operators.ranking import bucket_count, range_bucket
from augury.operators.schema import NOMINAL, Header

BUCKET = "__pq_bucket"


def _layout(header: Header) -> list[tuple[str, int]]:
    return list(nb.stat_lengths(header).items())


def contributions(header: Header) -> list[Column]:
    """One scalar column per statistics element: what this row adds to the model."""
    k = len(header.class_domain)
    y = F.col(Y)
    zero = F.lit(0.0)
    cols = []
    for c in range(k):
        cols.append(F.when(y == c, F.lit(1.0)).otherwise(zero))
    for a in header.features:
        x = F.col(a.name)
        if a.kind == NOMINAL:
            v = len(a.domain or [])
            for c in range(k):
                for j in range(v):
                    cols.append(F.when((y == c) & (x == float(j)), F.lit(1.0)).otherwise(zero))
        else:
            for c in range(k):
                cols.append(F.when((y == c) & x.isNotNull(), F.lit(1.0)).otherwise(zero))
            for c in range(k):
                cols.append(F.when((y == c) & x.isNotNull(), x).otherwise(zero))
            for c in range(k):
                cols.append(F.when((y == c) & x.isNotNull(), x * x).otherwise(zero))
    return [col.alias(f"__c{i}") for i, col in enumerate(cols)]


def _order_number(df: DataFrame, col: str) -> Column:
    typ = dict(df.dtypes)[col]
    c = F.col(col)
    if typ.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if typ == "date":
        return F.unix_date(c).cast("double")
    return c.cast("double")


def running_statistics(
    encoded: DataFrame, header: Header, order_by: Sequence[str], group_cols: Sequence[str] = (),
    start: dict | None = None, start_table: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rows with ``__s<i>``: the statistics of all earlier rows of their group (plus ``start``).

    ``start_table`` (group columns and ``__s<i>``) seeds each group with earlier
    statistics, e.g. those of previous micro-batches.  Returns the rows and the
    per-group totals (the final model statistics).
    """
    contrib = contributions(header)
    n = len(contrib)
    staged = encoded.select("*", *contrib).withColumn("__order_num", _order_number(encoded, order_by[0]))
    nb_ = bucket_count(staged)
    staged = range_bucket(staged, "__order_num", nb_, out=BUCKET)
    keys = [*group_cols, BUCKET]
    totals = staged.groupBy(*keys).agg(*[F.sum(f"__c{i}").alias(f"__t{i}") for i in range(n)])
    before = Window.partitionBy(*group_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"__t{i}").over(before), F.lit(0.0)).alias(f"__o{i}")
                                     for i in range(n)])
    if start_table is not None:
        seeds = start_table.select(*group_cols, *[F.col(f"__s{i}").alias(f"__z{i}") for i in range(n)])
        offsets = offsets.join(seeds, list(group_cols), "left").select(
            *keys, *[(F.col(f"__o{i}") + F.coalesce(F.col(f"__z{i}"), F.lit(0.0))).alias(f"__o{i}") for i in range(n)]
        )
    if not group_cols:
        offsets = F.broadcast(offsets)
    joined = staged.join(offsets, [staged[k].eqNullSafe(offsets[k]) for k in keys]).select(
        staged["*"], *[offsets[f"__o{i}"] for i in range(n)]
    )
    inside = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    base = _flat(start, header) if start else [0.0] * n
    running = joined.select(
        *[c for c in staged.columns if not c.startswith("__c")],
        *[
            (F.col(f"__o{i}") + F.coalesce(F.sum(f"__c{i}").over(inside), F.lit(0.0)) + F.lit(base[i])).alias(f"__s{i}")
            for i in range(n)
        ],
    ).drop(BUCKET, "__order_num")
    final = totals.groupBy(*group_cols).agg(*[(F.sum(f"__t{i}") + F.lit(base[i])).alias(f"__s{i}") for i in range(n)])
    if start_table is not None:
        both = final.unionByName(start_table.select(*group_cols, *[f"__s{i}" for i in range(n)]))
        final = both.groupBy(*group_cols).agg(*[F.sum(f"__s{i}").alias(f"__s{i}") for i in range(n)])
    return running, final


def _flat(stats: dict, header: Header) -> list[float]:
    out: list[float] = []
    for name, _ in _layout(header):
        out += [float(v) for v in stats[name]]
    return out


def stats_ref(header: Header, prefix: str = "__s"):
    """Resolver giving each statistics array from the flat ``__s<i>`` columns."""
    offsets = {}
    pos = 0
    for name, length in _layout(header):
        offsets[name] = (pos, length)
        pos += length

    def ref(name: str) -> Column:
        start, length = offsets[name]
        return F.array(*[F.col(f"{prefix}{start + i}") for i in range(length)])

    return ref


def stats_dict(row, header: Header, prefix: str = "__s") -> dict:
    """Collected flat statistics as the arrays a naive Bayes model keeps."""
    out, pos = {}, 0
    for name, length in _layout(header):
        out[name] = [float(row[f"{prefix}{pos + i}"]) for i in range(length)]
        pos += length
    return out


def prequential_scores(
    encoded: DataFrame, header: Header, order_by: Sequence[str], group_cols: Sequence[str] = (),
    start: dict | None = None, start_table: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Every row with ``__p`` predicted from the statistics of earlier rows only; and the final statistics."""
    running, final = running_statistics(encoded, header, order_by, group_cols, start, start_table)
    ref = stats_ref(header)
    params = nb.scoring_params(header, ref)
    n = sum(length for _, length in _layout(header))
    with_params = running.select("*", *params).drop(*[f"__s{i}" for i in range(n)])
    scored = nb.with_probabilities(with_params, header, lambda c: F.col(c), P)
    param_names = [c for c in with_params.columns if c not in running.columns]
    return scored.drop(*param_names), final

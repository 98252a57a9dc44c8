"""Many time series at once: order checks, calendar lags, future index, overlay rows, forecasting.

Series are rows keyed by ``(series, time)``.  Lags are calendar lags, built by
joining each day to the rows k days later (one shuffle on ``(series, time)``,
which adaptive execution splits if a series is hot) rather than by a window
over the whole series.  A forecaster per series is a linear autoregression on
its own lags plus overlay (exogenous) inputs; it is fitted from sufficient
statistics (``X'X``, ``X'y``) aggregated per series, so only a few numbers per
series, the last ``max_lag`` days and the future overlay rows ever meet in one
task for the closed-loop recursion.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from augury.operators.ranking import bucket_count, range_bucket

Z_975 = 1.959963984540054  # two-sided 95% normal quantile


def last_non_null_before(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str, out: str
) -> DataFrame:
    """Add ``out``: the ``value_col`` of the nearest earlier row (by ``order_col``) in the group with a non-null value.

    Order values are cut into ranges; each (group, range) is scanned in its own
    task and seeded with the last value of earlier ranges, so one long group
    is not sorted in a single task.
    """
    nb = bucket_count(df)
    b = range_bucket(df, order_col, nb, out="__lb_bucket")
    keys = [*group_cols, "__lb_bucket"]
    last_in = b.filter(F.col(value_col).isNotNull()).groupBy(*keys).agg(
        F.max_by(F.col(value_col), F.col(order_col)).alias("__lb_last")
    )
    prior = Window.partitionBy(*group_cols).orderBy("__lb_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # ranges without a non-null value still pass on the seed of earlier ones
    seeded = b.select(*keys).distinct().join(last_in, keys, "left")
    seeds = seeded.select(*keys, F.last("__lb_last", ignorenulls=True).over(prior).alias("__lb_seed"))
    j = b.join(seeds, keys, "left")
    inside = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    val = F.coalesce(F.last(F.col(value_col), ignorenulls=True).over(inside), F.col("__lb_seed"))
    return j.withColumn(out, val).drop("__lb_bucket", "__lb_seed")


def check_time_order(df: DataFrame, series: str, time: str, order_by: str) -> DataFrame:
    """Rows whose time is earlier than that of the nearest earlier row (in ``order_by``) with a time.

    Rows equal in ``order_by`` are copies and count once; equal times and null
    times pass.
    """
    rows = df.select(series, order_by, time).dropDuplicates([series, order_by])
    prev = last_non_null_before(rows, [series], order_by, time, "previous_" + time)
    return prev.filter(F.col(time) < F.col("previous_" + time)).select(series, order_by, time, "previous_" + time)


def daily_values(df: DataFrame, series: str, time: str, values: Sequence[str], id_col: str | None = None) -> DataFrame:
    """One row per (series, time): exact repeats once, several rows averaged over their non-null values."""
    rows = df.dropDuplicates([id_col]) if id_col else df.distinct()
    return rows.groupBy(series, time).agg(*[F.avg(v).alias(v) for v in values])


def calendar_lags(daily: DataFrame, series: str, time: str, value: str, lags: Sequence[int], prefix: str) -> DataFrame:
    """``<prefix><k>``: ``value`` of the same series k days earlier, null if that day is absent or null."""
    shifted = daily.select(
        F.col(series), F.explode(F.array(*[F.lit(k) for k in lags])).alias("__k"), F.col(time), F.col(value)
    ).select(series, F.timestamp_add("DAY", F.col("__k"), F.col(time)).alias(time), "__k", value)
    wide = shifted.groupBy(series, time).agg(
        *[F.max(F.when(F.col("__k") == k, F.col(value))).alias(f"{prefix}{k}") for k in lags]
    )
    return daily.join(wide, [series, time], "left")


def last_observed(df: DataFrame, series: str, time: str, targets: Sequence[str]) -> DataFrame:
    """(series, last_observed): latest time of a row with any non-null target; series without one are absent."""
    any_target = F.lit(False)
    for t in targets:
        any_target = any_target | F.col(t).isNotNull()
    return df.filter(any_target).groupBy(series).agg(F.max(time).alias("__last_observed"))


def row_kinds(df: DataFrame, series: str, time: str, targets: Sequence[str]) -> DataFrame:
    """Add ``row_kind``: 'future' for trailing rows with all targets null after the last observed time, else 'history'."""
    last = last_observed(df, series, time, targets)
    all_null = F.lit(True)
    for t in targets:
        all_null = all_null & F.col(t).isNull()
    j = df.join(last, series, "left")
    future = all_null & (F.col("__last_observed").isNull() | (F.col(time) > F.col("__last_observed")))
    return j.withColumn("row_kind", F.when(future, "future").otherwise("history")).drop("__last_observed")


def future_index(df: DataFrame, series: str, time: str, targets: Sequence[str], steps: int) -> DataFrame:
    """(series, step, time) for steps 1..``steps`` days after each series' last observed time."""
    last = last_observed(df, series, time, targets)
    return last.select(
        series, F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), "__last_observed"
    ).select(series, "step", F.timestamp_add("DAY", F.col("step"), F.col("__last_observed")).alias(time))


# ---------------------------------------------------------------- autoregression
def design_columns(lags: Sequence[int], target: str, overlays: Sequence[str]) -> list[str]:
    return [f"{target}__lag{k}" for k in lags] + list(overlays)


def sufficient_statistics(
    daily: DataFrame, series: str, time: str, target: str, lags: Sequence[int], overlays: Sequence[str]
) -> DataFrame:
    """Per series ``X'X``, ``X'y``, ``y'y`` and n of complete rows (intercept first), flattened."""
    lagged = calendar_lags(daily, series, time, target, lags, f"{target}__lag")
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in design_columns(lags, target, overlays)]
    y = F.col(target).cast("double")
    complete = y.isNotNull()
    for c in design_columns(lags, target, overlays):
        complete = complete & F.col(c).isNotNull()
    p = len(xs)
    rows = lagged.filter(complete)
    return rows.groupBy(series).agg(
        F.array(*[F.sum(xs[i] * xs[j]) for i in range(p) for j in range(p)]).alias(f"{target}__xtx"),
        F.array(*[F.sum(xs[i] * y) for i in range(p)]).alias(f"{target}__xty"),
        F.sum(y * y).alias(f"{target}__yty"),
        F.count(F.lit(1)).alias(f"{target}__n"),
    )


def solve(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, ridge: float = 1e-6) -> tuple[np.ndarray, float | None]:
    """Ridge-stabilised least squares and the residual variance (None with too few rows)."""
    p = xty.shape[0]
    if n <= p:
        return np.array([]), None
    scale = max(float(np.trace(xtx)) / p, 1.0)
    beta = np.linalg.solve(xtx + ridge * scale * np.eye(p), xty)
    sse = max(float(yty - 2 * beta @ xty + beta @ xtx @ beta), 0.0)
    return beta, sse / max(n - p, 1)


def errors_ahead(
    y: np.ndarray, overlays: np.ndarray, beta: np.ndarray, lags: Sequence[int], steps: int, mean: float,
) -> np.ndarray:
    """Errors of forecasts made 1 to ``steps`` days ahead, (days x steps).

    ``y`` and the rows of ``overlays`` are consecutive days.  A forecast runs as a
    closed loop from its origin: it knows the values up to there, and its own
    forecasts after.  NaN where the day has no value or the lags of the first
    forecast reach back before the first day.
    """
    known = np.where(np.isnan(y), mean, y)
    fixed = beta[0] + overlays @ beta[1 + len(lags):]
    ahead = np.full((len(y), steps), np.nan)
    for s in range(1, steps + 1):
        at = np.arange(s - 1 + max(lags), len(y))
        if not len(at):
            break
        # A day k days earlier is still ahead of the origin if k < s.
        ahead[at, s - 1] = fixed[at] + sum(b * (ahead[at - k, s - k - 1] if k < s else known[at - k]) for b, k in zip(beta[1:], lags))
    return ahead - y[:, None]


CHUNK_DAYS = 1000


def chunked_days(daily: DataFrame, models: DataFrame, series: str, time: str, lags: Sequence[int]) -> DataFrame:
    """Add ``__chunk``: stretches of days that overlap, so that each error lies whole in one of them.

    A day is repeated in the next stretch if forecasts there start from it.
    """
    day = F.floor(F.unix_micros(time) / 86_400_000_000)
    reach = F.col("__steps") + max(lags) - 1
    rows = daily.join(models.select(series, "__steps"), series).withColumn("__day", day)
    first, last = F.floor(F.col("__day") / CHUNK_DAYS), F.floor((F.col("__day") + reach) / CHUNK_DAYS)
    return rows.withColumn("__chunk", F.explode(F.sequence(first, last)))


def squared_errors_ahead(
    model: pd.DataFrame, rows: pd.DataFrame, *, series: str, targets: Sequence[str], overlays: Sequence[str], lags: Sequence[int],
) -> pd.DataFrame:
    """Per target and step ahead, the sum and number of squared errors on the days of one chunk."""
    out_cols = [series, "target", "step", "sse", "n"]
    if model.empty or rows.empty:
        return pd.DataFrame(columns=out_cols)
    m, out = model.iloc[0], []
    days = rows.set_index("__day")[[*targets, *overlays]].astype(float).groupby(level=0).mean()
    days = days.reindex(range(days.index.min(), days.index.max() + 1))
    over = np.column_stack([days[o].fillna(_number(m[f"{o}__mean"])) for o in overlays]) if overlays else np.zeros((len(days), 0))
    own = days.index.to_numpy() // CHUNK_DAYS == m["__chunk"]
    for t in targets:
        beta = fit_of(m, t, len(lags), len(overlays))
        if beta.size:
            e = errors_ahead(days[t].to_numpy(), over, beta, lags, int(m["__steps"]), _number(m[f"{t}__mean"]))[own] ** 2
            ok = np.isfinite(e)
            out += [(m[series], t, s + 1, float(e[ok[:, s], s].sum()), int(ok[:, s].sum())) for s in range(e.shape[1]) if ok[:, s].any()]
    return pd.DataFrame(out, columns=out_cols)


def with_error_bounds(
    models: DataFrame, daily: DataFrame, series: str, time: str, targets: Sequence[str], overlays: Sequence[str], lags: Sequence[int],
) -> DataFrame:
    """Add ``<target>__rmse``: a map from the step ahead to the root mean squared error there on history.

    ``models`` has the number of days to forecast in ``__steps``.
    """
    rows = chunked_days(daily, models, series, time, lags)
    # Renamed, so that Spark tells the columns of both sides apart.
    per_chunk = rows.select(series, "__chunk").distinct().toDF(series, "__chunk").join(models, series)
    fn = partial(squared_errors_ahead, series=series, targets=targets, overlays=overlays, lags=lags)
    keys = [series, "__chunk"]
    errors = per_chunk.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(
        fn, f"{series} string, target string, step int, sse double, n long"
    )
    rmse = errors.groupBy(series, "target", "step").agg(F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse"))
    entry = F.struct("step", "rmse")
    bounds = rmse.groupBy(series).agg(
        *[F.map_from_entries(F.collect_list(F.when(F.col("target") == t, entry))).alias(f"{t}__rmse") for t in targets]
    )
    return models.join(bounds, series, "left")


def _number(v) -> float:
    """A value that may be missing; 0 then."""
    return 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def fit_of(m: pd.Series, target: str, n_lags: int, n_overlays: int) -> np.ndarray:
    """Coefficients of one target from its model row; none if it has too few complete days."""
    xtx, p = m.get(f"{target}__xtx"), 1 + n_lags + n_overlays
    if xtx is None or isinstance(xtx, float) or m[f"{target}__n"] is None:
        return np.array([])
    return solve(np.asarray(xtx, dtype=float).reshape(p, p), np.asarray(m[f"{target}__xty"], dtype=float),
                 float(m[f"{target}__yty"]), int(m[f"{target}__n"]))[0]


def forecast_group(
    model: pd.DataFrame, rows: pd.DataFrame, *, series: str, time: str, targets: Sequence[str],
    overlays: Sequence[str], lags: Sequence[int], intervals: bool,
) -> pd.DataFrame:
    """Closed-loop forecast of one series from its model row, last history days and future overlay rows."""
    out_cols = [series, time, *targets, *overlays, "forecasted"] + (
        [f"{t}_{b}" for t in targets for b in ("lower", "upper")] if intervals else []
    )
    if model.empty:
        return pd.DataFrame(columns=out_cols)
    m = model.iloc[0]
    hist = rows[rows["__kind"] == "history"].sort_values(time)
    fut = rows[rows["__kind"] == "future"].sort_values(time)
    last = m["__last_observed"]
    steps = len(fut) if len(fut) else 1
    known: dict[str, dict] = {t: {} for t in targets}
    for t in targets:
        for ts, v in zip(hist[time], hist[t]):
            if v is not None and not (isinstance(v, float) and math.isnan(v)):
                known[t][pd.Timestamp(ts)] = float(v)
    by_day = {pd.Timestamp(ts): r for ts, r in zip(fut[time], fut.to_dict("records"))}
    fits = {t: (fit_of(m, t, len(lags), len(overlays)), _number(m[f"{t}__mean"])) for t in targets}
    widest = dict.fromkeys(targets, 0.0)
    out = []
    for s in range(1, steps + 1):
        day = pd.Timestamp(last) + pd.Timedelta(days=s)
        frow = by_day.get(day, {})
        over = []
        for o in overlays:
            v = frow.get(o)
            if v is None or (isinstance(v, float) and math.isnan(v)):
                v = m[f"{o}__mean"]
            over.append(0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else float(v))
        rec = {series: m[series], time: day, "forecasted": True}
        for o, v in zip(overlays, [frow.get(o) for o in overlays]):
            rec[o] = None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
        for t in targets:
            beta, mean = fits[t]
            if beta.size:
                x = [1.0] + [known[t].get(day - pd.Timedelta(days=k), mean) for k in lags] + over
                y = float(np.dot(beta, x))
                if not math.isfinite(y):
                    y = mean
            else:
                y = mean
            rec[t] = y
            if intervals:
                rmse = dict(m[f"{t}__rmse"]).get(s) if m[f"{t}__rmse"] is not None else None
                if rmse is not None:
                    # Later steps are never taken for surer than earlier ones.
                    widest[t] = max(widest[t], rmse)
                    rec[f"{t}_lower"], rec[f"{t}_upper"] = y - Z_975 * widest[t], y + Z_975 * widest[t]
                else:
                    rec[f"{t}_lower"], rec[f"{t}_upper"] = None, None
        for t in targets:
            known[t][day] = rec[t]
        out.append(rec)
    return pd.DataFrame(out, columns=out_cols)

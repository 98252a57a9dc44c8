"""Meter time series: order checks, lags, overlay rows and per-meter forecasts.

Each meter has daily readings of two targets (``load_kwh``, ``occupancy``) and
two overlay inputs (``temp_c``, ``promo``).  Trailing rows whose targets are
all null carry known future overlay values; they say how many days to
forecast.  The forecaster per meter is a linear autoregression on lags 1..7 of
each target plus the day's overlay inputs, fitted from per-meter sufficient
statistics and run as a closed loop (each forecast feeds the next day's lags).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.operators import timeseries as ts
from augury.session import run_dir
from augury.sources.tables import read_table

SERIES, TIME, ORDER = "series_id", "read_at", "arrival_seq"
TARGETS = ["load_kwh", "occupancy"]
OVERLAYS = ["temp_c", "promo"]
LAGS = list(range(1, 8))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose time is earlier than the previous reading of the same meter in arrival order."""
    return ts.check_time_order(_readings(spark, data_dir), SERIES, TIME, ORDER)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and day: load_kwh, its values 1, 2 and 7 calendar days earlier, weekday (1 = Monday) and month."""
    daily = ts.daily_values(_readings(spark, data_dir), SERIES, TIME, ["load_kwh"], id_col=ORDER)
    lagged = ts.calendar_lags(daily, SERIES, TIME, "load_kwh", [1, 2, 7], "lag_")
    # The day in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros(TIME) / 86_400_000_000).cast("int"))
    return lagged.select(
        SERIES, TIME, "load_kwh", "lag_1", "lag_2", "lag_7",
        (F.weekday(day) + 1).alias("day_of_week"), F.month(day).alias("month"),
    )


def future_time_index(spark: SparkSession, data_dir: str, steps: int = 7) -> DataFrame:
    """The next ``steps`` days after each meter's last reading with a target value."""
    return ts.future_index(_readings(spark, data_dir), SERIES, TIME, TARGETS, steps)


def split_overlay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading labelled 'history' or 'future' (trailing, all targets null, overlay inputs only)."""
    rows = _readings(spark, data_dir).dropDuplicates([ORDER])
    return ts.row_kinds(rows, SERIES, TIME, TARGETS).select(SERIES, ORDER, TIME, "row_kind")


def _as_double(df: DataFrame) -> DataFrame:
    return df.select(SERIES, TIME, *[F.col(c).cast("double").alias(c) for c in TARGETS + OVERLAYS], ORDER)


def fit_forecasters(daily: DataFrame, targets: list[str]) -> DataFrame:
    """One row per meter: the mean of each column, and the sums that give the regression of each target."""
    models = daily.groupBy(SERIES).agg(*[F.avg(c).alias(f"{c}__mean") for c in targets + OVERLAYS])
    for t in targets:
        models = models.join(ts.sufficient_statistics(daily, SERIES, TIME, t, LAGS, OVERLAYS), SERIES, "left")
    return models


def forecast_meters(spark: SparkSession, data_dir: str, intervals: bool = False) -> DataFrame:
    """History rows unchanged plus forecast rows for every future day each meter's overlay rows announce.

    Time order is checked first and the inversions are written next to the
    fitted forecasters (one row per meter), below the shared folder.
    """
    folder = run_dir(spark, "forecast_meters")
    raw = _readings(spark, data_dir)
    check_time_order(spark, data_dir).write.parquet(f"{folder}/inversions")
    rows = _as_double(raw.dropDuplicates([ORDER]))
    kinds = ts.row_kinds(rows, SERIES, TIME, TARGETS).persist()
    history = kinds.filter(F.col("row_kind") == "history")
    future = kinds.filter(F.col("row_kind") == "future")
    daily = ts.daily_values(history, SERIES, TIME, TARGETS + OVERLAYS, id_col=ORDER).persist()

    last = ts.last_observed(daily, SERIES, TIME, TARGETS)
    models = last.join(fit_forecasters(daily, TARGETS), SERIES, "left")
    models.write.parquet(f"{folder}/forecasters")
    models = spark.read.parquet(f"{folder}/forecasters")
    if intervals:
        steps = future.groupBy(SERIES).agg(F.count_distinct(TIME).cast("int").alias("__steps"))
        models = models.join(steps, SERIES, "left").fillna(1, ["__steps"])
        models = ts.with_error_bounds(models, daily, SERIES, TIME, TARGETS, OVERLAYS, LAGS)

    tail = daily.join(last, SERIES).filter(
        F.col(TIME) > F.timestamp_add("DAY", F.lit(-max(LAGS)), F.col("__last_observed"))
    ).select(SERIES, TIME, *TARGETS, *OVERLAYS, F.lit("history").alias("__kind"))
    ahead = future.select(SERIES, TIME, *TARGETS, *OVERLAYS, F.lit("future").alias("__kind"))
    bounds = [f"{t}_{b}" for t in TARGETS for b in ("lower", "upper")] if intervals else []
    schema = (
        f"{SERIES} string, {TIME} timestamp, "
        + ", ".join(f"{c} double" for c in TARGETS + OVERLAYS)
        + ", forecasted boolean"
        + "".join(f", {b} double" for b in bounds)
    )
    fn = partial(ts.forecast_group, series=SERIES, time=TIME, targets=TARGETS, overlays=OVERLAYS, lags=LAGS,
                 intervals=intervals)
    forecasts = models.groupBy(SERIES).cogroup(tail.unionByName(ahead).groupBy(SERIES)).applyInPandas(fn, schema)
    past = history.select(SERIES, TIME, *TARGETS, *OVERLAYS, F.lit(False).alias("forecasted"),
                          *[F.lit(None).cast("double").alias(b) for b in bounds])
    return past.unionByName(forecasts)


def forecast_meter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: history as read, then closed-loop forecasts of load_kwh and occupancy for the future days."""
    return forecast_meters(spark, data_dir)


def forecast_meter_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`forecast_meter_load`, with 95% bounds per target that never narrow with the step ahead.

    The bounds come from the forecaster's own errors at the same step ahead on
    history; steps without such errors have none.
    """
    return forecast_meters(spark, data_dir, intervals=True)


def _days_before(time: str, days: int) -> Column:
    return F.timestamp_add("DAY", F.lit(-days), F.col(time))


def backtest_meters(readings: DataFrame, folder: str, horizon: int = 7, least: int = 14) -> DataFrame:
    """Forecast errors of ``load_kwh`` on each meter's last ``horizon`` days, beside those of repeating last week.

    The last day is the latest with a load.  The forecaster learns from the days
    before the held-back ones, and forecasts these in one closed loop, knowing their
    overlay inputs.  Meters with fewer than ``least`` earlier days with a load have
    no row.  ``naive_mae`` is null where no held-back day has a load a week earlier.
    """
    spark, load = readings.sparkSession, "load_kwh"
    columns = [F.col(c).cast("double").alias(c) for c in [load, *OVERLAYS]]
    rows = readings.where(F.col(SERIES).isNotNull() & F.col(TIME).isNotNull()).distinct().select(SERIES, TIME, *columns)
    rows.groupBy(SERIES, TIME).agg(*[F.avg(c).alias(c) for c in [load, *OVERLAYS]]).write.parquet(f"{folder}/daily")
    daily = spark.read.parquet(f"{folder}/daily")
    ends = ts.last_observed(daily, SERIES, TIME, [load]).select(SERIES, _days_before("__last_observed", horizon).alias("__last_observed"))
    dated = daily.join(ends, SERIES)
    earlier = dated.where(F.col(TIME) <= F.col("__last_observed"))

    enough = earlier.groupBy(SERIES, "__last_observed").agg(F.count(load).alias("days")).where(F.col("days") >= least).drop("days")
    enough.join(fit_forecasters(earlier.drop("__last_observed"), [load]), SERIES).write.parquet(f"{folder}/forecasters")
    models = spark.read.parquet(f"{folder}/forecasters")

    tail = earlier.where(F.col(TIME) > _days_before("__last_observed", max(LAGS)))
    # Every held-back day is forecast, also where the meter has no reading.
    step = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ahead = models.select(SERIES, "__last_observed", step).select(SERIES, F.timestamp_add("DAY", "step", "__last_observed").alias(TIME))
    inputs = ahead.join(daily.select(SERIES, TIME, *OVERLAYS), [SERIES, TIME], "left")
    known = tail.select(SERIES, TIME, load, *OVERLAYS, F.lit("history").alias("__kind")).unionByName(
        inputs.withColumn("__kind", F.lit("future")), allowMissingColumns=True
    )
    fn = partial(ts.forecast_group, series=SERIES, time=TIME, targets=[load], overlays=OVERLAYS, lags=LAGS, intervals=False)
    schema = f"{SERIES} string, {TIME} timestamp, {load} double, " + ", ".join(f"{o} double" for o in OVERLAYS) + ", forecasted boolean"
    forecasts = models.groupBy(SERIES).cogroup(known.groupBy(SERIES)).applyInPandas(fn, schema)

    actual = daily.select(SERIES, TIME, F.col(load).alias("actual"))
    week_ago = daily.select(SERIES, F.timestamp_add("DAY", F.lit(7), F.col(TIME)).alias(TIME), F.col(load).alias("week_ago"))
    compared = forecasts.join(actual, [SERIES, TIME]).where("actual is not null").join(week_ago, [SERIES, TIME], "left")
    error = F.col(load) - F.col("actual")
    return compared.groupBy(SERIES).agg(
        F.count(F.lit(1)).alias("tested_days"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(F.col("actual") - F.col("week_ago"))).alias("naive_mae"),
    )


def backtest_meter_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """How well the forecaster of :func:`forecast_meter_load` would have done on each meter's last week."""
    return backtest_meters(_readings(spark, data_dir), run_dir(spark, "backtest_meters"), horizon)

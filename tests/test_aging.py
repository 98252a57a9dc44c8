"""Models of one month tested on later ones; forecasts tested on each meter's last week."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from augury.operators.timeseries import solve
from augury.plans import aging, meters

KEY = ["trained_month", "tested_month"]


def table_folder(folder, tables) -> str:
    for name, rows in tables.items():
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_each_month_meets_all_later_ones(spark, odd, scratch_dir):
    out = aging.evaluate_models_on_later_months(spark, odd).toPandas().sort_values(KEY).reset_index(drop=True)
    obs = spark.read.parquet(f"{odd}/observations.parquet").where("risk in ('low', 'medium', 'high')").toPandas()
    sizes = obs.groupby(obs["loaded_at"].dt.strftime("%Y-%m")).size().to_dict()
    pairs = [(a, b) for a in sorted(sizes) for b in sorted(sizes) if a < b]
    assert list(zip(out["trained_month"], out["tested_month"])) == pairs
    assert list(zip(out["trained_rows"], out["total"])) == [(sizes[a], sizes[b]) for a, b in pairs]
    assert (out["correct"] + out["unclassified"] <= out["total"]).all()

    # Without the later months, the rows of the first ones stay as they are.
    month = sorted(sizes)[2]
    few = spark.read.parquet(f"{odd}/observations.parquet").where(aging.month_of("loaded_at") <= month)
    folder = table_folder(scratch_dir, {"observations": few, "field_specs": spark.read.parquet(f"{odd}/field_specs.parquet")})
    again = aging.evaluate_models_on_later_months(spark, folder).toPandas().sort_values(KEY).reset_index(drop=True)
    pd.testing.assert_frame_equal(again, out[out["tested_month"] <= month].reset_index(drop=True))


def test_any_classifier_can_be_tested_month_by_month(spark, small, scratch_dir):
    few = spark.read.parquet(f"{small}/observations.parquet").where(aging.month_of("loaded_at") <= "2026-03")
    folder = table_folder(scratch_dir, {"observations": few, "field_specs": spark.read.parquet(f"{small}/field_specs.parquet")})
    one, other = (aging.evaluate_models_on_later_months(spark, folder, name) for name in ("random_forest_classifier", "naive_bayes"))
    counts = [*KEY, "trained_rows", "total"]
    assert sorted(map(tuple, one.select(*counts).collect())) == sorted(map(tuple, other.select(*counts).collect()))
    assert one.where("correct > 0").count() == 3


def expected_errors(daily: pd.DataFrame) -> tuple:
    """One meter's row by a plain loop over its days; ``daily`` is indexed by day."""
    last = daily["load_kwh"].last_valid_index()
    start = last - pd.Timedelta(days=7)
    past = daily[daily.index <= start]
    load, inputs = past["load_kwh"], ["temp_c", "promo"]
    x, y = [], []
    for day, row in past.iterrows():
        values = [1.0, *[load.get(day - pd.Timedelta(days=k), np.nan) for k in range(1, 8)], *row[inputs]]
        if not np.isnan([*values, row["load_kwh"]]).any():
            x.append(values)
            y.append(row["load_kwh"])
    x, y = np.array(x), np.array(y)
    beta, _ = solve(x.T @ x, x.T @ y, float(y @ y), len(y))
    known, errors, naive = load.dropna().to_dict(), [], []
    for step in range(1, 8):
        day = start + pd.Timedelta(days=step)
        given = daily.loc[day, inputs] if day in daily.index else pd.Series(np.nan, inputs)
        lags = [known.get(day - pd.Timedelta(days=k), load.mean()) for k in range(1, 8)]
        known[day] = float(beta @ [1.0, *lags, *given.fillna(past[inputs].mean())])
        actual, before = (daily["load_kwh"].get(d, np.nan) for d in (day, day - pd.Timedelta(days=7)))
        errors.append(known[day] - actual)
        naive.append(abs(actual - before))
    errors = np.array(errors)[~np.isnan(errors)]
    return len(errors), np.abs(errors).mean(), np.sqrt((errors**2).mean()), np.nanmean(naive)


def test_backtest_equals_a_plain_loop(spark, odd):
    out = {r[0]: tuple(r)[1:] for r in meters.backtest_meter_forecast(spark, odd).collect()}
    rows = spark.read.parquet(f"{odd}/meter_readings.parquet").toPandas().drop_duplicates()
    rows["promo"] = rows["promo"].astype(float)
    daily = rows.groupby(["series_id", "read_at"])[["load_kwh", "temp_c", "promo"]].mean()
    assert len(out) == rows["series_id"].nunique()
    for name, got in out.items():
        assert got == pytest.approx(expected_errors(daily.loc[name].astype(float)), rel=1e-6)
    assert np.mean([r[1] for r in out.values()]) < np.mean([r[3] for r in out.values()])


def test_held_back_loads_reach_no_forecast(spark, scratch_dir):
    """Made-up meters: one with a gap in its last week, one too short, one without any load."""
    start = dt.datetime(2026, 1, 1)
    rows = [("long", start + dt.timedelta(days=d), 10.0 + d % 7, 5.0, 0) for d in range(40) if d != 36]
    rows += [("short", start + dt.timedelta(days=d), 1.0, 5.0, 0) for d in range(20)]
    rows += [("none", start, None, 5.0, 0), (None, start, 1.0, 5.0, 0)]
    made = spark.createDataFrame(rows, "series_id string, read_at timestamp, load_kwh double, temp_c double, promo int")
    row = meters.backtest_meters(made, f"{scratch_dir}/a").collect()
    assert [(r.series_id, r.tested_days, r.naive_mae) for r in row] == [("long", 6, 0.0)]
    # The forecasts are those of before, so all errors move by what the loads move.
    late = F.col("read_at") > F.lit(start + dt.timedelta(days=32))
    moved = made.withColumn("load_kwh", F.when(late, F.col("load_kwh") - 100).otherwise(F.col("load_kwh")))
    again = meters.backtest_meters(moved, f"{scratch_dir}/b").first()
    assert again.mae == pytest.approx(100, abs=row[0].mae + 1e-6) and again.naive_mae == 100
    assert meters.backtest_meters(made.where("false"), f"{scratch_dir}/c").count() == 0

"""Calendar lags, order checks, overlay rows and closed-loop forecasts on small made-up series."""

from __future__ import annotations

import datetime as dt

import pytest

from augury.operators import timeseries as ts


def _day(d: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=d)


def test_calendar_lags_skip_missing_days(spark):
    rows = [("s", _day(d), float(d)) for d in (0, 1, 2, 4, 8)]
    df = spark.createDataFrame(rows, "sid string, t timestamp, v double")
    out = {r["t"]: r for r in ts.calendar_lags(df, "sid", "t", "v", [1, 2, 7], "lag_").collect()}
    assert out[_day(2)]["lag_1"] == 1.0 and out[_day(2)]["lag_2"] == 0.0
    assert out[_day(4)]["lag_1"] is None and out[_day(4)]["lag_2"] == 2.0
    assert out[_day(8)]["lag_7"] == 1.0


def test_time_order_check(spark):
    # arrival 3 goes back in time; arrival 4 has no time; arrival 5 is compared with arrival 3
    rows = [("s", 1, _day(0)), ("s", 2, _day(2)), ("s", 3, _day(1)), ("s", 4, None), ("s", 5, _day(1)),
            ("s", 5, _day(1)), ("u", 1, _day(5))]
    df = spark.createDataFrame(rows, "sid string, seq long, t timestamp")
    out = ts.check_time_order(df, "sid", "t", "seq").collect()
    assert [(r["seq"], r["previous_t"]) for r in out] == [(3, _day(2))]


def test_trailing_all_null_rows_are_future(spark):
    rows = [("s", _day(0), 1.0), ("s", _day(1), None), ("s", _day(2), 2.0), ("s", _day(3), None),
            ("s", _day(4), None), ("v", _day(0), None)]
    df = spark.createDataFrame(rows, "sid string, t timestamp, y double")
    kinds = {(r["sid"], r["t"]): r["row_kind"] for r in ts.row_kinds(df, "sid", "t", ["y"]).collect()}
    assert kinds[("s", _day(1))] == "history" and kinds[("s", _day(3))] == "future"
    assert kinds[("v", _day(0))] == "future"
    idx = ts.future_index(df, "sid", "t", ["y"], 2).collect()
    assert sorted((r["sid"], r["step"], r["t"]) for r in idx) == [("s", 1, _day(3)), ("s", 2, _day(4))]


def test_autoregression_is_recovered():
    import numpy as np

    # y_t = 0.5 y_{t-1} - 0.3 y_{t-2} + 10 + noise (sd 0.1), a made-up series
    rng = np.random.default_rng(1)
    ys = [2.0, 3.0]
    for _ in range(2000):
        ys.append(0.5 * ys[-1] - 0.3 * ys[-2] + 10 + rng.normal(0, 0.1))
    lags = [1, 2]
    x = np.array([[1.0, ys[t - 1], ys[t - 2]] for t in range(2, len(ys))])
    y = np.array(ys[2:])
    beta, var = ts.solve(x.T @ x, x.T @ y, float(y @ y), len(y), ridge=1e-12)
    assert beta[1:] == pytest.approx([0.5, -0.3], abs=0.05)
    assert var == pytest.approx(0.01, rel=0.2)
    errors = ts.errors_ahead(y, np.zeros((len(y), 0)), beta, lags, 3, 0.0)
    # By hand: the forecast for day 9 made on day 6 goes through those for days 7 and 8.
    path = list(y[:7])
    for _ in range(3):
        path.append(beta[0] + beta[1] * path[-1] + beta[2] * path[-2])
    assert errors[9, 2] == pytest.approx(path[9] - y[9])
    assert np.isnan(errors[:4, 2]).tolist() == [True, True, True, True] and not np.isnan(errors[4:, 2]).any()
    spread = np.sqrt(np.nanmean(errors**2, axis=0))
    assert spread == pytest.approx([0.1, 0.1 * 1.25**0.5, 0.1 * (1.25 + 0.05**2) ** 0.5], rel=0.1)


def test_forecasts_and_bounds(spark, small):
    from pyspark.sql import functions as F

    from augury.plans.meters import forecast_meter_intervals

    out = forecast_meter_intervals(spark, small).filter(F.col("forecasted")).orderBy("series_id", "read_at").collect()
    assert out
    width = {}
    for r in out:
        assert r["load_kwh_lower"] <= r["load_kwh"] <= r["load_kwh_upper"]
        w = r["load_kwh_upper"] - r["load_kwh_lower"]
        assert w >= width.get(r["series_id"], 0.0) - 1e-9
        width[r["series_id"]] = w

"""Groups don't influence each other, streams go on where they stopped, and results don't depend on the session."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from augury.plans import meters, sites, streams


def _copy(spark, source: str, target: str, names, keep=None) -> str:
    for name in names:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if keep is not None and name == "observations":
            table = table.where(keep)
        table.write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("job", [sites.train_models_per_site, sites.evaluate_per_site_on_holdout])
def test_a_site_alone_gets_the_same_row(spark, odd, scratch_dir, job):
    full = {r["site"]: r.asDict() for r in job(spark, odd).collect()}
    site = min(full, key=lambda s: (full[s]["total"], s))  # few rows, so it lacks values that others have
    alone = _copy(spark, odd, f"{scratch_dir}/alone", ["observations", "field_specs", "field_order", "holdout_rows"], F.col("site") == site)
    row = next(r.asDict() for r in job(spark, alone).collect() if r["site"] == site)
    assert row == pytest.approx(full[site])


def test_scoring_stream_adds_only_new_files(spark, small, scratch_dir):
    folder = _copy(spark, small, scratch_dir, ["observations", "field_specs", "field_order"])
    requests = spark.read.parquet(f"{small}/score_requests.parquet")
    requests.where("request_id % 2 = 0").write.parquet(f"{folder}/score_requests.parquet")
    first = streams.stream_score_requests(spark, folder).count()
    requests.where("request_id % 2 = 1").write.mode("append").parquet(f"{folder}/score_requests.parquet")
    both = streams.stream_score_requests(spark, folder)
    assert 0 < first < both.count() == both.select("request_id").distinct().count() == requests.count()


def test_flow_predicts_from_the_first_micro_batch(spark, small):
    rows = streams.stream_run_flow(spark, small)
    assert rows.count() == spark.read.parquet(f"{small}/observations.parquet").count()
    assert rows.where("risk_predicted is null").count() <= 1


def test_calendar_fields_are_in_utc(spark, small):
    want = sorted(map(tuple, meters.lag_features(spark, small).select("series_id", "day_of_week", "month").collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(map(tuple, meters.lag_features(spark, small).select("series_id", "day_of_week", "month").collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

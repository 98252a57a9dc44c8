"""Site models taken from their table, and the report per class."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from augury.plans import sites
from augury.sources.tables import read_table


def test_report_per_class_adds_up(spark, small):
    rows = sites.report_risk_model_per_class(spark, small).collect()
    assert sorted(r["class"] for r in rows) == ["high", "low", "medium"]
    labelled = read_table(spark, small, "holdout_rows").groupBy("risk").count()
    labelled = {r["risk"]: r["count"] for r in labelled.collect()}
    for r in rows:
        predicted = {c: r[f"predicted_{c}"] for c in ("low", "medium", "high")}
        assert r["actual_rows"] == labelled[r["class"]] == sum(predicted.values()) + r["unclassified"]
        assert r["recall"] == r["tp_rate"] == pytest.approx(predicted[r["class"]] / sum(predicted.values()))
        assert r["precision"] == pytest.approx(predicted[r["class"]] / sum(s[f"predicted_{r['class']}"] for s in rows))
        assert 0.5 < r["roc_area"] <= 1 and 0 < r["prc_area"] <= 1

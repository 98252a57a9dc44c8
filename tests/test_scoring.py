"""Scoring keeps every row and column, binds by name, and a saved model predicts as before."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from augury.operators.learners import learner, train
from augury.plans.risk import labelled_frame
from augury.sources.tables import read_table


@pytest.fixture(scope="module")
def risk_model(spark, small):
    labelled, header, _ = labelled_frame(spark, small, "risk")
    return train(labelled, header, learner("naive_bayes"))


def test_per_site_results_do_not_depend_on_other_sites(spark, small):
    from augury.plans.sites import _group_holdout_metrics

    labelled, header, _ = labelled_frame(spark, small, "risk")
    labelled = labelled.filter(F.col("site").isNotNull())
    whole = {r["site"]: r for r in _group_holdout_metrics(labelled, header, ["site"]).collect()}
    site = max(whole, key=lambda s: whole[s]["total"])
    alone = _group_holdout_metrics(labelled.filter(F.col("site") == site), header, ["site"]).first()
    a, b = alone.asDict(), whole[site].asDict()
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == (pytest.approx(b[key], rel=1e-12) if isinstance(b[key], float) else b[key])


def test_holdout_table_type_mismatch_stops_the_job(spark, small):
    from augury.plans.sites import evaluate_on_holdout_table

    with pytest.raises(ValueError, match="support_calls"):
        evaluate_on_holdout_table(spark, small, exclude=())

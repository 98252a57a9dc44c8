"""Metric formulas on the worked examples (hand-computed) and their edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from augury.operators import metrics as M


def _class_rows(spark, rows):
    df = spark.createDataFrame(rows, "y int, pa double")
    return df.select(F.col("y").alias(M.Y), F.array(F.col("pa"), 1.0 - F.col("pa")).alias(M.P))


def test_classification_worked_example(spark):
    scored = _class_rows(spark, [(0, 0.9), (0, 0.6), (0, 0.4), (1, 0.6), (1, 0.2)])
    m = M.classification_metrics(scored, 2, keep_confusion=True).first()
    assert (m.total, m.correct, m.incorrect, m.unclassified) == (5, 3, 2, 0)
    assert m.kappa == pytest.approx(1 / 6)
    assert m.mae == pytest.approx(0.38)
    assert m.rmse == pytest.approx(0.431277, abs=1e-6)
    per = {r["class"]: r for r in M.per_class_from_confusion(
        M.classification_metrics(scored, 2, keep_confusion=True), ["a", "b"]).collect()}
    assert per["a"].precision == pytest.approx(2 / 3)
    assert per["a"].recall == pytest.approx(2 / 3)
    assert per["a"].mcc == pytest.approx(1 / 6)
    areas = {r["class"]: r for r in M.curve_areas(scored, ["a", "b"]).collect()}
    assert areas["a"].roc_area == pytest.approx(0.75)
    assert areas["a"].prc_area == pytest.approx(0.805556, abs=1e-6)


def test_all_zero_distribution_is_unclassified(spark):
    df = spark.createDataFrame([(0, [0.0, 0.0]), (1, [0.2, 0.8]), (None, [1.0, 0.0])], "y int, p array<double>")
    scored = df.select(F.col("y").alias(M.Y), F.col("p").alias(M.P))
    m = M.classification_metrics(scored, 2).first()
    assert (m.total, m.unclassified, m.correct, m.incorrect) == (2, 1, 1, 0)


def test_ties_go_to_the_lower_class(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5])], "y int, p array<double>")
    m = M.classification_metrics(df.select(F.col("y").alias(M.Y), F.col("p").alias(M.P)), 2).first()
    assert m.incorrect == 1


def test_regression_worked_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 4.0), (6.0, 4.0)], "y double, p double")
    scored = df.select(F.col("y").alias(M.Y), F.col("p").alias(M.P), F.lit(3.0).alias(M.Q))
    m = M.regression_metrics(scored, with_priors=True).first()
    assert m.mae == pytest.approx(1.0)
    assert m.rmse == pytest.approx(1.224745, abs=1e-6)
    assert m.rae == pytest.approx(66.666667, abs=1e-6)
    assert m.rrse == pytest.approx(65.465367, abs=1e-6)
    assert m.correlation == pytest.approx(0.801784, abs=1e-6)


def test_constant_prediction_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (None, 3.0)], "y double, p double")
    m = M.regression_metrics(df.select(F.col("y").alias(M.Y), F.col("p").alias(M.P))).first()
    assert m.total == 2 and m.correlation is None


def test_class_priors_are_laplace_smoothed(spark):
    df = spark.createDataFrame([(0,), (0,), (1,), (None,)], "y int").select(F.col("y").alias(M.Y))
    q = M.class_priors(df, 3).first()[M.Q]
    assert q == pytest.approx([3 / 6, 2 / 6, 1 / 6])

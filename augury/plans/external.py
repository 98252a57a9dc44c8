"""Evaluating predictions made by another system (``external_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.operators import metrics as M
from augury.sources.tables import read_table

RISK_DOMAIN = ["low", "medium", "high"]
K = len(RISK_DOMAIN)


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows: actual class index (unknown classes null) and the three class probabilities."""
    ext = read_table(spark, data_dir, "external_scores")
    index = F.create_map(*[x for i, v in enumerate(RISK_DOMAIN) for x in (F.lit(v), F.lit(i))])
    return ext.select(
        "scored_week",
        F.try_element_at(index, F.col("risk")).alias(M.Y),
        F.array(*[F.col(f"predicted_risk_{c}") for c in RISK_DOMAIN]).alias(M.P),
    )


def numeric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ext = read_table(spark, data_dir, "external_scores")
    return ext.select("scored_week", F.col("spend_next").alias(M.Y), F.col("predicted_spend_next").alias(M.P))


def _class_metrics(spark, data_dir, with_priors=False, priors=None) -> DataFrame:
    scored = class_scores(spark, data_dir)
    if priors is not None:
        scored = scored.withColumn(M.Q, priors)
    return M.classification_metrics(scored, K, with_priors=with_priors, keep_confusion=True)


def accuracy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, unclassified, correct and incorrect predictions and their percentages of the kept rows."""
    return _class_metrics(spark, data_dir).select(
        "total", "unclassified", "correct", "incorrect", "pct_correct", "pct_incorrect")


def probability_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and RMSE of the probability vectors of classified rows against the one-hot actual class."""
    m = _class_metrics(spark, data_dir)
    return m.select((F.col("total") - F.col("unclassified")).alias("classified"), "mae", "rmse")


def kappa_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's kappa of the classified rows."""
    m = _class_metrics(spark, data_dir)
    return m.select((F.col("total") - F.col("unclassified")).alias("classified"), "kappa")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts of classified rows, all nine cells."""
    return M.confusion_long(_class_metrics(spark, data_dir), RISK_DOMAIN)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest TP rate, FP rate, precision, recall, F-measure and MCC per class."""
    return M.per_class_from_confusion(_class_metrics(spark, data_dir), RISK_DOMAIN)


def roc_area_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest ROC area per class, ties counting one half."""
    return M.curve_areas(class_scores(spark, data_dir), RISK_DOMAIN).select("class", "roc_area")


def prc_area_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall area per class over the distinct scores."""
    return M.curve_areas(class_scores(spark, data_dir), RISK_DOMAIN).select("class", "prc_area")


def relative_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAE and RRSE of the external class scores against the training observations' class priors."""
    obs = read_table(spark, data_dir, "observations")
    index = F.create_map(*[x for i, v in enumerate(RISK_DOMAIN) for x in (F.lit(v), F.lit(i))])
    labelled = obs.select(F.try_element_at(index, F.col("risk")).alias(M.Y))
    priors = M.class_priors(labelled, K).first()[M.Q]
    q = F.array(*[F.lit(float(v)) for v in priors])
    return _class_metrics(spark, data_dir, with_priors=True, priors=q).select("rae", "rrse")


def evaluate_external_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy counts, probability errors and kappa of outside class probabilities in one row."""
    return _class_metrics(spark, data_dir).select(
        "total", "unclassified", "correct", "incorrect", "pct_correct", "pct_incorrect", "mae", "rmse", "kappa")


def numeric_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and RMSE of outside numeric predictions per scored week."""
    return M.regression_metrics(numeric_scores(spark, data_dir), ["scored_week"]).select(
        "scored_week", "total", "mae", "rmse")


def prediction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of outside numeric predictions and actual values per scored week."""
    return M.regression_metrics(numeric_scores(spark, data_dir), ["scored_week"]).select(
        "scored_week", "total", "correlation")


def evaluate_external_numeric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, MAE, RMSE and correlation of outside numeric predictions in one row."""
    scored = numeric_scores(spark, data_dir)
    return M.regression_metrics(scored).select("total", "mae", "rmse", "correlation")


_CLASSIFIED = """
WITH k AS (
  SELECT list_position(['low','medium','high'], risk) - 1 AS y,
         CASE WHEN predicted_risk_low IS NULL OR isnan(predicted_risk_low) THEN 0 ELSE predicted_risk_low END AS a,
         CASE WHEN predicted_risk_medium IS NULL OR isnan(predicted_risk_medium) THEN 0 ELSE predicted_risk_medium END AS b,
         CASE WHEN predicted_risk_high IS NULL OR isnan(predicted_risk_high) THEN 0 ELSE predicted_risk_high END AS c
  FROM external_scores WHERE risk IN ('low', 'medium', 'high')
), s AS (
  SELECT *, CASE WHEN greatest(a, b, c) <= 0 THEN NULL WHEN a >= b AND a >= c THEN 0 WHEN b >= c THEN 1 ELSE 2 END AS pred,
         (abs(a - (y = 0)::INT) + abs(b - (y = 1)::INT) + abs(c - (y = 2)::INT)) AS e_abs,
         ((a - (y = 0)::INT) ^ 2 + (b - (y = 1)::INT) ^ 2 + (c - (y = 2)::INT) ^ 2) AS e_sq
  FROM k
)
"""

ACCURACY_COUNTS_SQL = _CLASSIFIED + """
SELECT count(*) AS total, count(*) FILTER (WHERE pred IS NULL) AS unclassified,
       count(*) FILTER (WHERE pred = y) AS correct, count(*) FILTER (WHERE pred <> y) AS incorrect,
       100.0 * count(*) FILTER (WHERE pred = y) / count(*) AS pct_correct,
       100.0 * count(*) FILTER (WHERE pred <> y) / count(*) AS pct_incorrect
FROM s
"""

PROBABILITY_ERRORS_SQL = _CLASSIFIED + """
SELECT count(*) AS classified, avg(e_abs) / 3 AS mae, sqrt(avg(e_sq) / 3) AS rmse FROM s WHERE pred IS NOT NULL
"""

CONFUSION_MATRIX_SQL = _CLASSIFIED + """
SELECT d1.v AS actual, d2.v AS predicted,
       (SELECT count(*) FROM s WHERE s.y = d1.i AND s.pred = d2.i) AS row_count
FROM (VALUES ('low', 0), ('medium', 1), ('high', 2)) d1(v, i), (VALUES ('low', 0), ('medium', 1), ('high', 2)) d2(v, i)
"""

KAPPA_STATISTIC_SQL = _CLASSIFIED + """
, c AS (SELECT * FROM s WHERE pred IS NOT NULL),
n AS (SELECT count(*)::DOUBLE AS n, count(*) FILTER (WHERE pred = y)::DOUBLE AS diag FROM c),
m AS (SELECT sum(r * p) AS chance FROM (
        SELECT i, (SELECT count(*) FROM c WHERE y = i) AS r, (SELECT count(*) FROM c WHERE pred = i) AS p
        FROM range(3) t(i)))
SELECT n.n::BIGINT AS classified,
       CASE WHEN n.n = 0 OR m.chance / (n.n * n.n) = 1 THEN NULL
            ELSE (n.diag / n.n - m.chance / (n.n * n.n)) / (1 - m.chance / (n.n * n.n)) END AS kappa
FROM n, m
"""

NUMERIC_ERRORS_SQL = """
SELECT scored_week, count(*) AS total, avg(abs(predicted_spend_next - spend_next)) AS mae,
       sqrt(avg((predicted_spend_next - spend_next) ^ 2)) AS rmse
FROM external_scores
WHERE spend_next IS NOT NULL AND NOT isnan(spend_next) AND predicted_spend_next IS NOT NULL
  AND NOT isnan(predicted_spend_next)
GROUP BY scored_week
"""

PREDICTION_CORRELATION_SQL = """
SELECT scored_week, count(*) AS total,
       CASE WHEN count(*) >= 2 AND stddev_pop(predicted_spend_next) > 0 AND stddev_pop(spend_next) > 0
            THEN covar_pop(predicted_spend_next, spend_next) / (stddev_pop(predicted_spend_next) * stddev_pop(spend_next))
       END AS correlation
FROM external_scores
WHERE spend_next IS NOT NULL AND NOT isnan(spend_next) AND predicted_spend_next IS NOT NULL
  AND NOT isnan(predicted_spend_next)
GROUP BY scored_week
"""

EVALUATE_EXTERNAL_NUMERIC_SCORES_SQL = """
SELECT count(*) AS total, avg(abs(predicted_spend_next - spend_next)) AS mae,
       sqrt(avg((predicted_spend_next - spend_next) ^ 2)) AS rmse,
       CASE WHEN count(*) >= 2 AND stddev_pop(predicted_spend_next) > 0 AND stddev_pop(spend_next) > 0
            THEN covar_pop(predicted_spend_next, spend_next) / (stddev_pop(predicted_spend_next) * stddev_pop(spend_next))
       END AS correlation
FROM external_scores
WHERE spend_next IS NOT NULL AND NOT isnan(spend_next) AND predicted_spend_next IS NOT NULL
  AND NOT isnan(predicted_spend_next)
"""

ROC_AREA_PER_CLASS_SQL = """
WITH k AS (
  SELECT list_position(['low','medium','high'], risk) - 1 AS y,
         [coalesce(CASE WHEN isnan(predicted_risk_low) THEN 0 ELSE predicted_risk_low END, 0),
          coalesce(CASE WHEN isnan(predicted_risk_medium) THEN 0 ELSE predicted_risk_medium END, 0),
          coalesce(CASE WHEN isnan(predicted_risk_high) THEN 0 ELSE predicted_risk_high END, 0)] AS p
  FROM external_scores WHERE risk IN ('low', 'medium', 'high')
), x AS (SELECT d.v AS class, d.i, round(k.p[d.i + 1], 10) AS s, k.y = d.i AS pos
         FROM k, (VALUES ('low', 0), ('medium', 1), ('high', 2)) d(v, i)),
pairs AS (
  SELECT a.class, sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS wins,
         count(*) AS n_pairs
  FROM x a JOIN x b ON a.class = b.class AND a.pos AND NOT b.pos GROUP BY a.class
)
SELECT d.v AS class, CASE WHEN pairs.n_pairs > 0 THEN pairs.wins / pairs.n_pairs END AS roc_area
FROM (VALUES ('low'), ('medium'), ('high')) d(v) LEFT JOIN pairs ON pairs.class = d.v
"""

PRC_AREA_PER_CLASS_SQL = """
WITH k AS (
  SELECT list_position(['low','medium','high'], risk) - 1 AS y,
         [coalesce(CASE WHEN isnan(predicted_risk_low) THEN 0 ELSE predicted_risk_low END, 0),
          coalesce(CASE WHEN isnan(predicted_risk_medium) THEN 0 ELSE predicted_risk_medium END, 0),
          coalesce(CASE WHEN isnan(predicted_risk_high) THEN 0 ELSE predicted_risk_high END, 0)] AS p
  FROM external_scores WHERE risk IN ('low', 'medium', 'high')
), x AS (SELECT d.v AS class, round(k.p[d.i + 1], 10) AS s, CAST(k.y = d.i AS INTEGER) AS pos
         FROM k, (VALUES ('low', 0), ('medium', 1), ('high', 2)) d(v, i)),
t AS (SELECT class, s, sum(pos) AS pos_at, count(*) - sum(pos) AS neg_at FROM x GROUP BY class, s),
c AS (SELECT *, sum(pos_at) OVER (PARTITION BY class ORDER BY s DESC) AS tp,
             sum(neg_at) OVER (PARTITION BY class ORDER BY s DESC) AS fp,
             sum(pos_at) OVER (PARTITION BY class) AS p_all FROM t)
SELECT d.v AS class,
       (SELECT CASE WHEN max(p_all) > 0 THEN sum(CASE WHEN pos_at > 0 THEN tp / (tp + fp) * pos_at ELSE 0 END) / max(p_all) END
        FROM c WHERE c.class = d.v) AS prc_area
FROM (VALUES ('low'), ('medium'), ('high')) d(v)
"""

"""Risk classifiers and spend regressors over the ``observations`` feed.

Roles, types and nominal domains come from the ``field_specs`` table; the label
``risk`` keeps its declared order (low, medium, high), other values and nulls
leave the row out.  Every learner is evaluated the same way: a 66/34 seeded
hold-out (or stratified cross-validation), one metrics row, the model saved with
its header and priors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.operators.learners import learner, train
from augury.operators.metrics import Y
from augury.operators.schema import Header, build_header, encode, read_field_specs
from augury.plans.evaluation import cv_metrics, holdout_metrics
from augury.session import run_dir
from augury.sources.model_store import save_model
from augury.sources.tables import read_table

ID_COLS = ["obs_id"]
KEEP = ["obs_id", "site", "loaded_at"]
RISK, SPEND = "risk", "spend_next"


def observation_frame(
    spark: SparkSession, data_dir: str, label: str, exclude: Sequence[str] = ()
) -> tuple[DataFrame, Header, list]:
    """Encoded observations (``KEEP`` columns, features, target in ``__y``) and their header."""
    obs = read_table(spark, data_dir, "observations")
    specs = read_field_specs(read_table(spark, data_dir, "field_specs"))
    header = build_header(obs, specs, label, exclude=exclude)
    enc = encode(obs, header, keep=KEEP).withColumnRenamed(label, Y)
    return enc, header, specs


def labelled_frame(spark: SparkSession, data_dir: str, label: str, exclude: Sequence[str] = ()):
    enc, header, specs = observation_frame(spark, data_dir, label, exclude)
    return enc.filter(F.col(Y).isNotNull()), header, specs


def fit_and_report(spark: SparkSession, data_dir: str, name: str, label: str, **params) -> DataFrame:
    """Hold-out metrics of learner ``name`` for ``label``; the fitted model is saved."""
    labelled, header, _ = labelled_frame(spark, data_dir, label)
    lrn = learner(name, **params)
    metrics, model, _ = holdout_metrics(labelled, header, lrn, ID_COLS)
    save_model(spark, model, f"{run_dir(spark, 'fit_' + name)}/model")
    return metrics


def train_risk_classifier_holdout(spark: SparkSession, data_dir: str, learner_name: str = "naive_bayes") -> DataFrame:
    """66/34 hold-out metrics of a risk classifier, then a refit on all labelled rows, saved."""
    labelled, header, _ = labelled_frame(spark, data_dir, RISK)
    lrn = learner(learner_name)
    metrics, _, _ = holdout_metrics(labelled, header, lrn, ID_COLS)
    metrics = metrics.persist()
    metrics.count()
    final = train(labelled, header, lrn)
    save_model(spark, final, f"{run_dir(spark, 'risk_classifier')}/model")
    return metrics


def train_risk_classifier_cv(spark: SparkSession, data_dir: str, learner_name: str = "naive_bayes") -> DataFrame:
    """10-fold stratified cross-validation of a risk classifier, pooled; refit on all rows and saved."""
    labelled, header, _ = labelled_frame(spark, data_dir, RISK)
    lrn = learner(learner_name)
    metrics = cv_metrics(labelled, header, lrn, ID_COLS, 10, 1).persist()
    metrics.count()
    final = train(labelled, header, lrn)
    save_model(spark, final, f"{run_dir(spark, 'risk_classifier_cv')}/model")
    return metrics


def train_spend_regressor_holdout(
    spark: SparkSession, data_dir: str, learner_name: str = "linear_regression"
) -> DataFrame:
    """66/34 hold-out metrics of a spend regressor against the mean label; refit and saved."""
    labelled, header, _ = labelled_frame(spark, data_dir, SPEND)
    lrn = learner(learner_name)
    metrics, _, _ = holdout_metrics(labelled, header, lrn, ID_COLS)
    metrics = metrics.persist()
    metrics.count()
    final = train(labelled, header, lrn)
    save_model(spark, final, f"{run_dir(spark, 'spend_regressor')}/model")
    return metrics


def _classifier_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fit_and_report(spark, data_dir, name, RISK)

    job.__name__ = f"fit_{name}"
    job.__doc__ = f"Hold-out metrics of a {name.replace('_', ' ')} for risk on observations; the model is saved."
    return job


def _regressor_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fit_and_report(spark, data_dir, name, SPEND)

    job.__name__ = f"fit_{name}"
    job.__doc__ = f"Hold-out metrics of a {name.replace('_', ' ')} for spend_next on observations; the model is saved."
    return job


fit_logistic_regression = _classifier_job("logistic_regression")
fit_naive_bayes = _classifier_job("naive_bayes")
fit_naive_bayes_incremental = _classifier_job("naive_bayes_incremental")
fit_decision_tree_classifier = _classifier_job("decision_tree_classifier")
fit_random_forest_classifier = _classifier_job("random_forest_classifier")
fit_gradient_boosted_trees = _classifier_job("gradient_boosted_trees")
fit_svm_classifier = _classifier_job("svm_classifier")
fit_mlp_classifier = _classifier_job("mlp_classifier")
fit_deep_network = _classifier_job("deep_network")
fit_xgb_classifier = _classifier_job("xgb_classifier")
fit_one_vs_rest = _classifier_job("one_vs_rest")
fit_linear_regression = _regressor_job("linear_regression")
fit_decision_tree_regressor = _regressor_job("decision_tree_regressor")
fit_random_forest_regressor = _regressor_job("random_forest_regressor")
fit_svm_regressor = _regressor_job("svm_regressor")
fit_mlp_regressor = _regressor_job("mlp_regressor")
fit_xgb_regressor = _regressor_job("xgb_regressor")

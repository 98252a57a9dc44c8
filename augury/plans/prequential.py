"""Test-then-train jobs: prequential evaluation and scoring that keeps learning.

Both use the updateable naive Bayes, whose statistics after any prefix of the
rows are a running sum, so each row sees exactly the model learned from the
rows before it, and the pass is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.functions.vectors import argmax, clean_probabilities
from augury.operators.learners import NaiveBayesModel, learner, train
from augury.operators.metrics import P, Y, classification_metrics
from augury.operators.prequential import stats_dict, prequential_scores
from augury.operators.schema import decode, encode_value
from augury.plans.evaluation import with_scheme
from augury.plans.risk import RISK, labelled_frame
from augury.session import run_dir
from augury.sources.model_store import load_model, save_model
from augury.sources.tables import read_table

NB_INC = "naive_bayes_incremental"
PREQUENTIAL = "prequential"


def _final_model(final: DataFrame, header, lrn) -> NaiveBayesModel:
    stats = stats_dict(final.first(), header)
    counts = stats["class_counts"]
    n, k = sum(counts), len(counts)
    return NaiveBayesModel(lrn.name, lrn.params, header, [(c + 1.0) / (n + k) for c in counts], {"stats": stats})


def prequential_risk_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled observation, in (loaded_at, obs_id) order, predicted from all earlier ones, then learned.

    Domains are fixed from field_specs and the whole table first.  One metrics
    row (no relative errors); the final model is saved.
    """
    labelled, header, _ = labelled_frame(spark, data_dir, RISK)
    lrn = learner(NB_INC)
    scored, final = prequential_scores(labelled, header, ["loaded_at", "obs_id"])
    save_model(spark, _final_model(final, header, lrn), f"{run_dir(spark, 'prequential')}/model")
    m = classification_metrics(scored, len(header.class_domain))
    return with_scheme(m, lrn.name, lrn.options, PREQUENTIAL)


def score_and_update_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout rows in (event_at, holdout_id) order with a saved updateable model that learns as it goes.

    The starting model is fitted on the labelled observations and saved; each
    holdout row is scored from it plus all earlier labelled holdout rows, then
    learned if its risk is in the domain.  Fields bind by name, so the text
    ``support_calls`` is missing.  The updated model is saved after the last row.
    """
    labelled, header, _ = labelled_frame(spark, data_dir, RISK)
    lrn = learner(NB_INC)
    folder = run_dir(spark, "score_and_update")
    save_model(spark, train(labelled, header, lrn), f"{folder}/start")
    model = load_model(spark, f"{folder}/start")
    holdout = read_table(spark, data_dir, "holdout_rows")
    cols = holdout.columns
    types = {f.name: f.dataType for f in holdout.schema.fields}
    feats = [
        encode_value(a, F.col(a.name) if a.name in types else F.lit(None), types.get(a.name)).alias(a.name)
        for a in model.header.features
    ]
    lab = model.header.label
    staged = holdout.select(
        *[F.col(c).alias(f"__in_{i}") for i, c in enumerate(cols)], *feats,
        encode_value(lab, F.col(lab.name), types.get(lab.name)).cast("int").alias(Y),
    )
    order = [f"__in_{cols.index('event_at')}", f"__in_{cols.index('holdout_id')}"]
    scored, final = prequential_scores(staged, model.header, order, start=model.extra["stats"])
    save_model(spark, _final_model(final, model.header, lrn), f"{folder}/updated")
    predicted = decode(argmax(clean_probabilities(F.col(P))), model.header.class_domain)
    return scored.select(*[F.col(f"__in_{i}").alias(c) for i, c in enumerate(cols)], predicted.alias(f"{RISK}_predicted"))

"""Per-site and per-batch risk models, and evaluation on the separately exported holdout table.

Every site (exact string, null dropped) or arrival batch gets its own naive
Bayes model.  All groups are fitted by one aggregation and scored by one join,
so a site holding a tenth of the rows costs the same partial aggregation as a
small one, and the model table is written, never gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.operators import grouped
from augury.operators import naive_bayes as nb
from augury.operators.features import binding_table
from augury.operators.learners import learner, train
from augury.operators.metrics import PRED, Y, classification_metrics, curve_areas, per_class_from_confusion, prepare_classified
from augury.operators.sampling import assign_batches
from augury.operators.schema import build_header, check_test_schema, encode, read_field_specs
from augury.operators.scoring import encoded_features, prediction_columns
from augury.plans.evaluation import MIN_ROWS, split_mode, test_set_scores, with_scheme
from augury.plans.risk import ID_COLS, RISK, labelled_frame, observation_frame
from augury.session import run_dir
from augury.sources.model_store import load_model, payload_column, save_model, save_model_table
from augury.sources.tables import read_table

NB = "naive_bayes"
SEPARATE = "separate_test_set"
SAVED = "saved_model"
DEFAULT = "default"


def _nb_options() -> str:
    return learner(NB).options


def _declared(specs) -> list[str]:
    return [s.name for s in specs if s.legal_values is not None]


def _group_holdout_metrics(labelled: DataFrame, header, group_cols: Sequence[str], seen: DataFrame | None = None) -> DataFrame:
    scored = grouped.holdout_scores_per_group(labelled, header, group_cols, ID_COLS, seen=seen)
    big = scored.filter(F.col("__n_labelled") >= MIN_ROWS)
    m = classification_metrics(big, len(header.class_domain), group_cols, with_priors=True)
    return with_scheme(m, NB, _nb_options(), split_mode(66, 1), group_cols)


def _model_table(models: DataFrame, header, group_cols: Sequence[str]) -> DataFrame:
    stat_cols = _statistics(models, header)
    return models.select(
        *group_cols, *stat_cols, payload_column(header, NB, learner(NB).params, stat_cols).alias("payload")
    )


def _statistics(models: DataFrame, header) -> list[str]:
    """The columns that make up a model: its statistics, and the values that its group has."""
    return nb.stat_columns(header) + [c for c in models.columns if c.endswith("__seen")]


def train_models_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """One naive Bayes risk model per site with its own 66/34 hold-out metrics row.

    Sites with fewer than 10 labelled rows get a model but no row.  Every
    site's model is refitted on all its labelled rows and written to one model
    table, a row per site.
    """
    rows, header, specs = observation_frame(spark, data_dir, RISK)
    rows = rows.filter(F.col("site").isNotNull())
    seen = nb.seen_values(rows, header, ["site"], _declared(specs))
    labelled = rows.filter(F.col(Y).isNotNull()).persist()
    folder = run_dir(spark, "models_per_site")
    final = grouped.fit_group_models(labelled, header, ["site"], seen)
    save_model_table(_model_table(final, header, ["site"]), f"{folder}/models")
    _group_holdout_metrics(labelled, header, ["site"], seen).write.parquet(f"{folder}/metrics")
    labelled.unpersist()
    return spark.read.parquet(f"{folder}/metrics")


def train_models_per_batch(spark: SparkSession, data_dir: str, batch_size: int = 100000) -> DataFrame:
    """Consecutive arrival batches (loaded_at, then obs_id) with a model and metrics row each.

    Batches count all rows, labelled or not; each batch's model sees only its
    own labelled rows.  Batches with fewer than 10 labelled rows get no row.
    """
    obs = read_table(spark, data_dir, "observations")
    specs = read_field_specs(read_table(spark, data_dir, "field_specs"))
    header = build_header(obs, specs, RISK)
    batched = assign_batches(obs, batch_size, ["loaded_at", "obs_id"])
    enc = encode(batched, header, keep=["obs_id", "batch_no"]).withColumnRenamed(RISK, Y)
    seen = nb.seen_values(enc, header, ["batch_no"], _declared(specs))
    labelled = enc.filter(F.col(Y).isNotNull()).persist()
    folder = run_dir(spark, "models_per_batch")
    final = grouped.fit_group_models(labelled, header, ["batch_no"], seen)
    save_model_table(_model_table(final, header, ["batch_no"]), f"{folder}/models")
    _group_holdout_metrics(labelled, header, ["batch_no"], seen).write.parquet(f"{folder}/metrics")
    labelled.unpersist()
    return spark.read.parquet(f"{folder}/metrics")


def models_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted per-site risk models as rows: name '<site>_risk', learner, options, label and payload.

    The table is written below the shared folder and read back, so it can be
    stored, filtered and joined like any other table.
    """
    rows, header, specs = observation_frame(spark, data_dir, RISK)
    rows = rows.filter(F.col("site").isNotNull())
    models = grouped.fit_group_models(rows, header, ["site"], nb.seen_values(rows, header, ["site"], _declared(specs)))
    stat_cols = _statistics(models, header)
    table = models.select(
        F.concat(F.col("site"), F.lit("_risk")).alias("model_name"),
        F.lit(NB).alias("learner"),
        F.lit(_nb_options()).alias("options"),
        F.lit(RISK).alias("label"),
        payload_column(header, NB, learner(NB).params, stat_cols).alias("payload"),
    )
    path = save_model_table(table, f"{run_dir(spark, 'model_table')}/models")
    return spark.read.parquet(path)


def describe_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable description of every site's naive Bayes risk model: class counts, priors, feature statistics."""
    labelled, header, _ = labelled_frame(spark, data_dir, RISK)
    labelled = labelled.filter(F.col("site").isNotNull())
    models = grouped.fit_group_models(labelled, header, ["site"])
    return models.select("site", nb.model_text(header, lambda c: F.col(c)).alias("model_text"))


def _holdout_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_rows")


def evaluate_on_holdout_table(
    spark: SparkSession, data_dir: str, exclude: Sequence[str] = ("support_calls",), learner_name: str = NB
) -> DataFrame:
    """Train a risk classifier on all labelled observations and test it on ``holdout_rows``.

    The test table is checked against the model first: it must hold the label
    and half the model's fields, and shared fields must have the training type
    (``support_calls`` is text in the holdout table, so it must be excluded).
    Absent fields, unseen values and nulls are missing.  Priors come from the
    training rows.
    """
    obs = read_table(spark, data_dir, "observations")
    specs = read_field_specs(read_table(spark, data_dir, "field_specs"))
    header = build_header(obs, specs, RISK, exclude=exclude)
    holdout = _holdout_table(spark, data_dir)
    check_test_schema(dict(obs.dtypes), holdout, header)
    labelled = encode(obs, header, keep=["obs_id"]).withColumnRenamed(RISK, Y).filter(F.col(Y).isNotNull())
    lrn = learner(learner_name)
    model = train(labelled, header, lrn)
    save_model(spark, model, f"{run_dir(spark, 'holdout_table_model')}/model")
    test = encode(holdout, header).withColumnRenamed(RISK, Y)
    scored = test_set_scores(model, test, model.priors)
    m = classification_metrics(scored, len(header.class_domain), with_priors=True)
    return with_scheme(m, lrn.name, lrn.options, SEPARATE)


def evaluate_per_site_on_holdout(spark: SparkSession, data_dir: str, exclude: Sequence[str] = ("support_calls",)) -> DataFrame:
    """Per-site models tested on the holdout rows of the same site.

    Holdout rows with a null site, a site without a model or a missing label
    are skipped.  Priors come from each site's training rows.  The site models
    are written as one table.
    """
    obs = read_table(spark, data_dir, "observations")
    specs = read_field_specs(read_table(spark, data_dir, "field_specs"))
    header = build_header(obs, specs, RISK, exclude=exclude, group_cols=["site"])
    holdout = _holdout_table(spark, data_dir)
    check_test_schema(dict(obs.dtypes), holdout, header)
    enc = encode(obs, header, keep=["obs_id", "site"]).withColumnRenamed(RISK, Y)
    labelled = enc.filter(F.col(Y).isNotNull() & F.col("site").isNotNull())
    seen = nb.seen_values(enc.filter(F.col("site").isNotNull()), header, ["site"], _declared(specs))
    models = grouped.fit_group_models(labelled, header, ["site"], seen)
    save_model_table(_model_table(models, header, ["site"]), f"{run_dir(spark, 'site_models')}/models")
    test = encode(holdout, header, keep=["site"]).withColumnRenamed(RISK, Y)
    test = test.filter(F.col(Y).isNotNull() & F.col("site").isNotNull())
    scored = grouped.score_with_group_models(test, models, header, ["site"])
    m = classification_metrics(scored, len(header.class_domain), ["site"], with_priors=True)
    return with_scheme(m, NB, _nb_options(), SEPARATE, ["site"])


def evaluate_saved_model_on_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a risk classifier, then evaluate it on the drifted holdout table.

    Fields bind by exact name: ``support_calls`` (text there), absent fields,
    nulls and unseen values are missing.  The binding report (matched, absent,
    type_mismatch per model field) is written next to the model.  Relative
    errors use the priors stored with the model.
    """
    labelled, header, _ = labelled_frame(spark, data_dir, RISK)
    lrn = learner(NB)
    folder = run_dir(spark, "saved_model")
    save_model(spark, train(labelled, header, lrn), f"{folder}/model")
    model = load_model(spark, f"{folder}/model")
    holdout = _holdout_table(spark, data_dir)
    if RISK not in holdout.columns or dict(holdout.dtypes)[RISK] != "string":
        raise ValueError(f"the test table needs a text label column {RISK!r}")
    fields = [(a.name, a.kind) for a in model.header.features + [model.header.label]]
    binding_table(spark, holdout.schema, fields).write.parquet(f"{folder}/binding")
    test = encode(holdout, model.header).withColumnRenamed(RISK, Y)
    scored = test_set_scores(model, test, model.priors)
    m = classification_metrics(scored, len(model.header.class_domain), with_priors=True)
    return with_scheme(m, lrn.name, lrn.options, SAVED)



def report_risk_model_per_class(spark: SparkSession, data_dir: str, learner_name: str = NB) -> DataFrame:
    """Rates, curve areas and confusion counts per class of a risk classifier on the holdout table.

    The model learns from all labelled observations.  Fields bind as in
    :func:`evaluate_saved_model_on_holdout`; test rows without a known class don't
    count.  Every class has a row; undefined values are null.
    """
    labelled, header, _ = labelled_frame(spark, data_dir, RISK)
    model = train(labelled, header, learner(learner_name))
    folder = run_dir(spark, "report_per_class")
    test = encode(_holdout_table(spark, data_dir), header).withColumnRenamed(RISK, Y)
    prepare_classified(test_set_scores(model, test, model.priors), len(header.class_domain)).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")

    domain = header.class_domain
    names = F.array(*[F.lit(v) for v in domain])
    counts = scored.groupBy(F.element_at(names, F.col(Y).cast("int") + 1).alias("class")).agg(
        F.count(F.lit(1)).alias("actual_rows"),
        *[F.count_if(F.col(PRED) == i).alias(f"predicted_{v}") for i, v in enumerate(domain)],
        F.count_if(F.col(PRED).isNull()).alias("unclassified"),
    )
    metrics = classification_metrics(scored, len(domain), keep_confusion=True)
    rates = per_class_from_confusion(metrics, domain)
    report = rates.join(counts, "class", "left").fillna(0, counts.columns[1:]).join(curve_areas(scored, domain), "class", "left")
    return report.select("class", *counts.columns[1:], *rates.columns[1:], "roc_area", "prc_area")


def score_requests_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with the class that its own site's model predicts, or the default model where there is none.

    One model per site and one over all labelled observations are written as a
    table, a row each.  Requests are scored from that table by a join, so any
    number of sites takes one pass, and the scored rows are written.
    """
    rows, header, specs = observation_frame(spark, data_dir, RISK)
    folder, name = run_dir(spark, "score_per_site"), ["model_used"]
    of_site = F.concat(F.col("site"), F.lit("_risk"))

    def fit(own: DataFrame) -> DataFrame:
        return grouped.fit_group_models(own, header, name, nb.seen_values(own, header, name, _declared(specs)))

    per_site = fit(rows.filter(F.col("site").isNotNull()).withColumn(*name, of_site))
    default = fit(rows.withColumn(*name, F.lit(DEFAULT)))
    save_model_table(_model_table(per_site.unionByName(default), header, name), f"{folder}/models")
    models = spark.read.parquet(f"{folder}/models").drop("payload")

    requests = read_table(spark, data_dir, "score_requests")
    known = models.select(F.col(*name).alias("__known"))
    routed = requests.join(known, of_site == F.col("__known"), "left")
    rows = routed.select(
        F.struct(*requests.columns).alias("__request"), F.coalesce("__known", F.lit(DEFAULT)).alias(*name), *encoded_features(requests, header)
    )
    scored = grouped.score_with_group_models(rows, models, header, name)
    scored.select("__request.*", *name, *prediction_columns(header)).write.parquet(f"{folder}/scored")
    return spark.read.parquet(f"{folder}/scored")

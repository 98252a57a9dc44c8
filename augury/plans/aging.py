"""How fast risk models age: one model per month of arrivals, tested on every later month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augury.operators.group_learners import GROUP_LEARNERS, group_learner
from augury.operators.learners import learner, train
from augury.operators.metrics import P, Y, classification_metrics
from augury.operators.schema import Header, build_header, encode, read_field_specs
from augury.plans.risk import ID_COLS, RISK, labelled_frame
from augury.session import run_dir
from augury.sources.model_store import save_model
from augury.sources.tables import read_table

TRAINED, TESTED, ARRIVED = "trained_month", "tested_month", "loaded_at"


def month_of(time: str) -> Column:
    """yyyy-MM in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(time).cast("timestamp")) / 86_400_000_000).cast("int"))
    return F.date_format(day, "yyyy-MM")


def score_later_months(rows: DataFrame, header: Header, learner_name: str, folder: str) -> DataFrame:
    """Score encoded rows with the models of all earlier months: (trained_month, tested_month, __y, __p).

    ``rows`` have their month in ``tested_month``.  All months are fitted together,
    and a row meets the earlier models through a join with the small model table.
    """
    fitter = group_learner(learner_name, header, TRAINED, ID_COLS)
    fitter.fit(rows.withColumnRenamed(TESTED, TRAINED), f"{folder}/fit").write.parquet(f"{folder}/models")
    models = rows.sparkSession.read.parquet(f"{folder}/models")
    # One row per calendar month, so a window over all of them stays small.
    before = Window.orderBy(TRAINED).rowsBetween(Window.unboundedPreceding, -1)
    earlier = models.select(F.col(TRAINED).alias("__month"), F.collect_list(TRAINED).over(before).alias("__earlier"))
    tested = rows.join(earlier, F.col(TESTED) == F.col("__month")).withColumn(TRAINED, F.explode("__earlier"))
    return fitter.predict(tested.drop("__month", "__earlier"), models).select(TRAINED, TESTED, Y, P)


def score_month_by_month(spark: SparkSession, data_dir: str, months: list[str], learner_name: str, folder: str) -> DataFrame:
    """As :func:`score_later_months`, for learners that are fitted one model at a time."""
    obs = read_table(spark, data_dir, "observations").withColumn(TESTED, month_of(ARRIVED))
    specs = read_field_specs(read_table(spark, data_dir, "field_specs"))
    known = F.col(RISK).isin(*next(s.legal_values for s in specs if s.name == RISK))
    scored = [spark.createDataFrame([], f"{TRAINED} string, {TESTED} string, {Y} double, {P} array<double>")]
    for month in months:
        own = obs.where(known & (F.col(TESTED) == month))
        header = build_header(own.drop(TESTED), specs, RISK)
        model = train(encode(own, header, keep=ID_COLS).withColumnRenamed(RISK, Y), header, learner(learner_name))
        save_model(spark, model, f"{folder}/models/{month}")
        later = encode(obs.where(known & (F.col(TESTED) > month)), header, keep=[TESTED]).withColumnRenamed(RISK, Y)
        scored.append(model.predict(later).select(F.lit(month).alias(TRAINED), TESTED, Y, P))
    return reduce(DataFrame.unionByName, scored)


def evaluate_models_on_later_months(spark: SparkSession, data_dir: str, learner_name: str = "decision_tree") -> DataFrame:
    """A risk model per calendar month of arrival, tested on each later month: a row per pair of months.

    A model knows the labelled rows and values of its own month only, so new months
    add rows and change none.  Every month's model is saved under its name.  Rows
    without an arrival time or a known class don't count.
    """
    folder = run_dir(spark, "monthly_models")
    labelled, header, _ = labelled_frame(spark, data_dir, RISK)
    labelled.withColumn(TESTED, month_of(ARRIVED)).where(F.col(TESTED).isNotNull()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    sizes = rows.groupBy(F.col(TESTED).alias(TRAINED)).agg(F.count(F.lit(1)).alias("trained_rows"))
    if learner_name in GROUP_LEARNERS:
        scored = score_later_months(rows, header, learner_name, folder)
    else:
        months = sorted(r[TRAINED] for r in sizes.collect())  # as many as the calendar has
        scored = score_month_by_month(spark, data_dir, months, learner_name, folder)
    metrics = classification_metrics(scored, len(header.class_domain), [TRAINED, TESTED])
    return metrics.join(sizes, TRAINED).select(
        TRAINED, TESTED, "trained_rows", "total", "unclassified", "correct", "pct_correct", "mae", "rmse", "kappa"
    )

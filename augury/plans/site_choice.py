"""The better of several learners for every site, by a hold-out of the site's own rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augury.operators import grouped
from augury.operators.group_learners import group_learner
from augury.operators.metrics import Y, classification_metrics
from augury.operators.schema import Header
from augury.plans.evaluation import MIN_ROWS
from augury.plans.risk import ID_COLS, RISK, labelled_frame
from augury.session import run_dir

SITE = "site"


def choose_learner(
    labelled: DataFrame, header: Header, learners: Sequence[str], folder: str, percent: float = 66, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Compare ``learners`` in every site of encoded rows, and refit the better one on all rows of the site.

    Returns the comparison, a row per learner and site of at least 10 rows, and the
    model table: site, learner, and the columns of that learner's model, null for others.
    Sites with fewer rows get the first learner.
    """
    spark = labelled.sparkSession
    grouped.split_per_group(labelled, ID_COLS, [SITE], percent, seed).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    sizes = rows.groupBy(SITE).agg((F.count(F.lit(1)) >= MIN_ROWS).alias("enough"))
    sizes.write.parquet(f"{folder}/sites")
    sizes = spark.read.parquet(f"{folder}/sites")
    compared = rows.join(sizes.where("enough").select(SITE), SITE)
    train, test = compared.where("split = 'train'"), compared.where("split = 'test'")

    fitters = [group_learner(name, header, SITE, ID_COLS) for name in learners]
    scored = [
        f.predict(test, f.fit(train, f"{folder}/{name}/train")).select(SITE, F.lit(i).alias("place"), F.lit(name).alias("learner"), Y, "__p")
        for i, (name, f) in enumerate(zip(learners, fitters))
    ]
    metrics = classification_metrics(reduce(DataFrame.unionByName, scored), len(header.class_domain), [SITE, "place", "learner"])
    first = F.row_number().over(Window.partitionBy(SITE).orderBy(F.desc("correct"), "place")) == 1
    metrics.withColumn("chosen", first).write.parquet(f"{folder}/comparison")
    comparison = spark.read.parquet(f"{folder}/comparison")

    chosen = sizes.join(comparison.where("chosen").select(SITE, "place"), SITE, "left").fillna(0, ["place"])
    models = []
    for i, (name, f) in enumerate(zip(learners, fitters)):
        own = rows.join(chosen.where(F.col("place") == i).select(SITE), SITE)
        models.append(f.fit(own, f"{folder}/{name}/final").withColumn("learner", F.lit(name)))
    table = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), models)
    return comparison.select(SITE, "learner", "total", "correct", "pct_correct", "kappa", "chosen"), table


def choose_learner_per_site(
    spark: SparkSession, data_dir: str, learners: Sequence[str] = ("decision_tree", "logistic_regression")
) -> DataFrame:
    """Which of ``learners`` predicts each site's risk best; every site's best model is saved in one table.

    A site's rows and models don't depend on other sites.  Sites differ by case and blanks.
    """
    labelled, header, _ = labelled_frame(spark, data_dir, RISK)
    folder = run_dir(spark, "learner_per_site")
    comparison, models = choose_learner(labelled.where(F.col(SITE).isNotNull()), header, learners, folder)
    models.withColumn("header", F.lit(header.to_json())).write.parquet(f"{folder}/models")
    return comparison

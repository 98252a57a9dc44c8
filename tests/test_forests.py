"""Random forests: planted signals, any number of partitions, term counts, saved models."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from augury.operators.forests import features_per_split
from augury.operators.learners import learner
from augury.operators.schema import NOMINAL, NUMERIC, Attribute, Header
from augury.sources.model_store import load_model, save_model

NUMBERS = [Attribute(n, NUMERIC, "double") for n in "abc"]


def made(spark, n=900):
    """Made-up rows: the class is the quarter of (a, b), which no single split finds; a tenth of ``a`` is missing."""
    r = np.random.default_rng(3)
    x = r.normal(size=(n, 3))
    rows = [(None if i % 10 == 0 else float(a), float(b), float(c), int((a > 0) + 2 * (b > 0)) % 3, float(3 * a + b)) for i, (a, b, c) in enumerate(x)]
    return spark.createDataFrame(rows, "a double, b double, c double, kind int, size double").persist()


def test_a_forest_is_the_same_however_its_rows_are_dealt(spark, scratch_dir):
    rows = made(spark).withColumnRenamed("kind", "__y").drop("size").where("a is not null")
    header = Header(list(NUMBERS), Attribute("kind", NOMINAL, "int", ["x", "y", "z"]))
    lrn = learner("random_forest_classifier", trees=12, max_depth=6)
    model = lrn.fit(rows, header)
    assert model.extra["state"] == lrn.fit(rows.repartition(5), header).extra["state"]
    scored = model.predict(rows).persist()
    assert all(abs(sum(r["__p"]) - 1) < 1e-9 for r in scored.collect())
    right = scored.where(F.array_position("__p", F.array_max("__p")) - 1 == F.col("__y")).count()
    assert right > 0.85 * 810
    save_model(spark, model, f"{scratch_dir}/forest")
    loaded = load_model(spark, f"{scratch_dir}/forest")
    assert loaded.predict(rows).collect() == scored.collect()
    assert "a <=" in model.describe() and loaded.describe() == model.describe()


def test_a_forest_predicts_numbers_and_reads_term_counts(spark):
    rows = made(spark).withColumnRenamed("size", "__y").drop("kind")
    header = Header(list(NUMBERS), Attribute("size", NUMERIC, "double"))
    model = learner("random_forest_regressor", trees=15, max_depth=7).fit(rows, header)
    assert model.predict(rows).where("a is not null").select(F.corr("__p", "__y")).first()[0] > 0.93

    counts = F.array(F.lit(1.0), (F.col("b") > 0).cast("double") * 2)
    worded = made(spark).select("c", array_to_vector(counts).alias("note"), (F.col("b") > 0).cast("int").alias("__y"))
    header = Header([NUMBERS[2]], Attribute("kind", NOMINAL, "int", ["x", "y"]))
    header.vectors = [Attribute("note", "terms", "vector", ["so", "good"])]
    scored = learner("random_forest_classifier", trees=5, max_depth=3, features="all").fit(worded, header).predict(worded)
    assert scored.where((F.col("__p")[1] > 0.5) != (F.col("__y") == 1)).count() == 0


def test_rules_for_the_number_of_drawn_features():
    assert [features_per_split(rule, 10, True) for rule in ("all", "sqrt", "log2", "onethird", "auto", "3", "0.25")] == [10, 4, 4, 4, 4, 3, 3]
    assert features_per_split("auto", 12, False) == 4

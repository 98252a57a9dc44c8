"""One-pass out-of-fold multinomial naive Bayes equals a separate fit per fold."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from augury.operators.sampling import assign_folds
from augury.operators.text import fit_vocabulary, fold_multinomial_scores, split_words, term_counts_model, with_tokens, with_words
from augury.sources.tables import read_table


def test_one_pass_equals_fit_per_fold(spark, small):
    docs = read_table(spark, small, "documents").select("doc_id", "text", "lang").filter("text IS NOT NULL")
    rows = docs.select("doc_id", "text", (F.col("lang") == "en").cast("int").alias("y"))
    folds = with_tokens(assign_folds(rows, ["doc_id"], 4, 1, stratify="y", unique=True), "text").drop("text")
    folds = folds.withColumn("__tokens", F.coalesce("__tokens", F.array().cast("array<string>"))).persist()
    got = {r["doc_id"]: r["__p"] for r in fold_multinomial_scores(folds, "doc_id", "__tokens", "y", "fold", 2, 4, 50).collect()}
    want = {}
    for f in range(1, 5):
        train = folds.filter(F.col("fold") != f)
        test = folds.filter(F.col("fold") == f)
        vec = term_counts_model(fit_vocabulary(train, "__tokens", 50), "__tokens")
        model = NaiveBayes(modelType="multinomial", smoothing=1.0, labelCol="y").fit(
            vec.transform(train).select(F.col("y").cast("double").alias("y"), "features"))
        for r in model.transform(vec.transform(test)).select("doc_id", vector_to_array("probability").alias("p")).collect():
            want[r["doc_id"]] = r["p"]
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == pytest.approx(want[key], rel=1e-9, abs=1e-12)


def test_words_kept_as_one_string_come_back_as_the_same_tokens(spark):
    texts = [("Ein Haus, zwei",), ("",), ("--",), (None,), ("x",)]
    rows = with_tokens(spark.createDataFrame(texts, "text string"), "text")
    back = split_words(with_words(rows, "text"), out="again").collect()
    assert [r["again"] for r in back] == [r["__tokens"] for r in back] == [["ein", "haus", "zwei"], [], [], None, ["x"]]

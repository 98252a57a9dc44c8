"""Text jobs over the ``documents`` table: language and toxicity classifiers, term vectors."""

from __future__ import annotations

import json

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.operators.metrics import P, Y, classification_metrics, curve_areas, per_class_from_confusion
from augury.operators.sampling import assign_folds, percentage_split
from augury.operators.text import fit_vocabulary, fold_multinomial_scores, term_counts_model, split_words, term_rows, with_tokens, with_words
from augury.sources.tables import read_table

SPLIT_MODE = "percentage_split 66% seed 1"


def _language_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    domain = sorted(r[0] for r in docs.select("lang").distinct().collect())
    index = F.create_map(*[x for i, v in enumerate(domain) for x in (F.lit(v), F.lit(i))])
    return docs.withColumn(Y, F.element_at(index, F.col("lang")).cast("int")), domain


def language_holdout_scores(
    spark: SparkSession, data_dir: str, vocab_size: int = 1000, percent: float = 66, seed: int = 1
) -> tuple[DataFrame, list[str]]:
    """Hold-out class distributions of a multinomial naive Bayes over term counts.

    The vocabulary is fitted on training rows only, so test documents never
    shape the features.
    """
    docs, domain = _language_rows(spark, data_dir)
    split = percentage_split(docs, ["doc_id"], percent, seed, unique=True)
    split = split_words(with_words(split, "text").drop("text").persist())
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    vocab = fit_vocabulary(train, "__tokens", vocab_size)
    vectoriser = term_counts_model(vocab, "__tokens")
    nb = NaiveBayes(modelType="multinomial", smoothing=1.0, labelCol=Y, featuresCol="features")
    model = nb.fit(vectoriser.transform(train).select(Y, "features").withColumn(Y, F.col(Y).cast("double")))
    scored = model.transform(vectoriser.transform(test)).withColumn(P, vector_to_array(F.col("probability")))
    return scored.select(Y, P), domain


def train_document_language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well does a document's text predict its language?

    66/34 seeded hold-out, counts of the 1000 terms found in the most training
    documents, multinomial naive Bayes; accuracy, kappa and the confusion counts.
    """
    scored, domain = language_holdout_scores(spark, data_dir)
    k = len(domain)
    m = classification_metrics(scored, k, keep_confusion=True)
    rows = F.array(
        *[F.array(*[F.element_at(F.col("confusion"), i * k + j + 1).cast("long") for j in range(k)]) for i in range(k)]
    )
    classes = F.array(*[F.lit(v) for v in domain])
    confusion = F.to_json(F.struct(classes.alias("classes"), rows.alias("counts")))
    return m.select(
        F.lit("naive_bayes_multinomial").alias("scheme"),
        F.lit(SPLIT_MODE).alias("evaluation_mode"),
        "total", "unclassified", "correct", "incorrect", "pct_correct", "pct_incorrect", "kappa",
        confusion.alias("confusion"),
    )


def fit_naive_bayes_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on document term counts, language label, 66/34 hold-out metrics."""
    scored, domain = language_holdout_scores(spark, data_dir)
    m = classification_metrics(scored, len(domain))
    return m.select(
        F.lit("naive_bayes_multinomial").alias("scheme"),
        F.lit(json.dumps({"smoothing": 1.0, "vocab_size": 1000})).alias("options"),
        F.lit(SPLIT_MODE).alias("evaluation_mode"),
        "unclassified", "correct", "incorrect", "pct_correct", "pct_incorrect", "mae", "rmse", "total", "kappa",
    )


def text_term_vectors(spark: SparkSession, data_dir: str, vocab_size: int = 1000) -> DataFrame:
    """Sparse term counts per document over the ``vocab_size`` terms found in the most documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return term_rows(docs, "doc_id", "text", vocab_size)


TEXT_TERM_VECTORS_SQL = r"""
WITH t AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM documents WHERE text IS NOT NULL
), df AS (SELECT term, count(DISTINCT doc_id) AS n FROM t GROUP BY term),
v AS (SELECT term, CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS term_index FROM df
      QUALIFY row_number() OVER (ORDER BY n DESC, term) <= 1000)
SELECT t.doc_id, t.term, v.term_index, count(*) AS tf FROM t JOIN v USING (term) GROUP BY t.doc_id, t.term, v.term_index
"""


CV_MODE = "cross_validation folds 10 seed 1"


def toxicity_fold_scores(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 1,
                         vocab_size: int = 1000) -> DataFrame:
    """Out-of-fold class distributions of multinomial naive Bayes over term counts, toxic 0/1.

    Folds are stratified by the label; each fold's vocabulary and model are
    fitted on the other folds only.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    rows = docs.join(labels, "doc_id").filter(F.col("text").isNotNull() & F.col("toxic").isNotNull())
    rows = rows.select("doc_id", "text", F.col("toxic").cast("int").alias(Y))
    folds = with_tokens(assign_folds(rows, ["doc_id"], k, seed, stratify=Y, unique=True), "text").drop("text")
    folds = folds.withColumn("__tokens", F.coalesce("__tokens", F.array().cast("array<string>"))).persist()
    scored = fold_multinomial_scores(folds, "doc_id", "__tokens", Y, "fold", 2, k, vocab_size)
    return scored.select(Y, P)


def document_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is a labelled document toxic, from its text?  10-fold stratified cross-validation, pooled.

    Accuracy and kappa over all folds, and precision, recall, F-measure and ROC
    area of the toxic class (null where undefined).
    """
    domain = ["0", "1"]
    scored = toxicity_fold_scores(spark, data_dir).persist()
    m = classification_metrics(scored, 2, keep_confusion=True)
    per_class = per_class_from_confusion(m, domain, ["total", "correct", "pct_correct", "kappa"])
    roc = curve_areas(scored, domain).filter(F.col("class") == "1").first()
    roc_area = roc["roc_area"] if roc is not None else None
    return per_class.filter(F.col("class") == "1").select(
        F.lit(CV_MODE).alias("evaluation_mode"), "total", "correct", "pct_correct", "kappa",
        "precision", "recall", "f_measure", F.lit(roc_area).cast("double").alias("roc_area"),
    )

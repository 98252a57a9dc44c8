"""From raw documents to token ids for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents for the next
one; the last returns token ids.  Between stages the documents are written to the
shared folder, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.llm import byte_bpe, decontamination, near_duplicates, personal_data, toxicity
from augury.llm.jobs import TOXIC, TOXICITY_CATEGORIES
from augury.session import run_dir
from augury.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, learnt from the labelled ones, takes for toxic."""
    chain = toxicity.train(docs, read_table(spark, data_dir, "labels"), TOXICITY_CATEGORIES)
    return toxicity.remove_toxic(docs, chain, "toxic", TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of similar ones."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace e-mail, IP, card and phone numbers by their kind; ``n_chars`` follows."""
    masked = personal_data.mask(docs, personal_data.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the digest of the text that they decode to."""
    tokens = byte_bpe.encode_texts(docs, decode=True)
    return tokens.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Jobs over the document and embedding tables, one per operator, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.llm import (
    byte_bpe,
    centroids,
    decontamination,
    language_id,
    lexical_search,
    licenses,
    near_duplicates,
    neighbours,
    personal_data,
    repeated_windows,
    repeats,
    sharding,
    toxicity,
)
from augury.sources.tables import read_table

# Categories in the order in which they are predicted, each with the condition on a label row that states it.
TOXICITY_CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
# Above this probability a document counts as toxic.
TOXIC = 0.4


def _hex_of(values: Column) -> Column:
    return F.sha2(values, 256)


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn toxicity from the labelled documents, then score all: probabilities and the decision."""
    docs = read_table(spark, data_dir, "documents")
    chain = toxicity.train(docs, read_table(spark, data_dir, "labels"), TOXICITY_CATEGORIES)
    return toxicity.classify(docs, chain).withColumn("toxic", F.col("p_toxic") > TOXIC)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the licence that each document is or states."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that documents contain, so that they can be kept out of training."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles overlap by 0.8 or more: class and number of similar documents."""
    return near_duplicates.similarity_classes(read_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and decode them again: token counts, and digests of the ids and of the decoded bytes."""
    tokens = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), decode=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _hex_of(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _hex_of(F.col("decoded")).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 24 shards by their id, and show where a 25th would take them."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), (1.0,) * 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages from three quarters of the documents, then name the language of all."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 200 bytes or more that occurs elsewhere too: sizes, and a digest of what stays."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return kept.select("doc_id", "kept", F.size("removed").cast("long").alias("n_spans"), removed.alias("n_removed")).select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        _hex_of(F.col("kept")).alias("kept_sha256"),
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail, IP, card and phone numbers in all documents: counts and a digest of the usual forms, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_spans(docs, personal_data.train(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, personal_data.KINDS)
    return found.select("doc_id", *counts, _hex_of(listed("base")).alias("base_sha256"), listed("spans").alias("spans"))


def rank_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def remove_earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 50 words or more that an earlier document holds: word counts, and a digest of what stays."""
    kept = repeated_windows.remove_earlier_windows(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), _hex_of(F.col("kept")).alias("kept_sha256"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all embeddings into 16 clusters, with each cluster's inertia and a digest of its centroid."""
    assigned, centres = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(k, inertia[k], sum(inertia.values()), ",".join(map(str, c))) for k, c in enumerate(centres) if k in inertia]
    per_cluster = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    joined = assigned.join(F.broadcast(per_cluster), "cluster")
    digest = _hex_of(F.col("centroid")).alias("centroid_sha256")
    return joined.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest)

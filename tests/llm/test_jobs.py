"""The jobs over whole tables, and the corpus pipeline as a whole."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from augury.llm import jobs

PER_DOCUMENT = [
    jobs.classify_toxicity,
    jobs.scan_licenses,
    jobs.join_similar_documents,
    jobs.encode_documents,
    jobs.shard_documents,
    jobs.identify_languages,
    jobs.remove_repeated_passages,
    jobs.find_personal_data,
    jobs.remove_earlier_passages,
]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda j: j.__name__)
def test_one_row_per_document(spark, odd, job):
    ids = Counter(r.doc_id for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect())
    assert Counter(r.doc_id for r in job(spark, odd).select("doc_id").collect()) == ids


def test_searches_and_clusters_over_whole_tables(spark, odd):
    assert jobs.find_benchmark_items(spark, odd).count() > 0
    ranks = jobs.rank_documents_for_items(spark, odd).groupBy("item_id").count().collect()
    assert {r["count"] for r in ranks} == {50}
    near = jobs.find_nearest_embeddings(spark, odd).groupBy("query_id").count().collect()
    assert {r["count"] for r in near} == {10}
    assert jobs.cluster_embeddings(spark, odd).select("cluster").distinct().count() == 16


def tables(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score double").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_keeps_clean_documents(spark, scratch_dir):
    r = random.Random(9)
    words = ["yes", *(f"word{i}" for i in range(300))]
    docs = [(i, " ".join(["yesterday yes", *r.choices(words, k=80)]), "en", "web", 1, 0.5) for i in range(8)]
    docs += [(8, None, None, None, None, None), (9, "", "en", "web", 0, 0.5)]
    tables(spark, scratch_dir, docs, [], [(1, " "), (2, "yes"), (3, ""), (4, None), (5, "?"), (None, "yes")])
    out = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(o.doc_id for o in out) == list(range(10))


def test_pipeline_drops_what_it_should_and_takes_empty_tables(spark, scratch_dir):
    r = random.Random(10)
    texts = [" ".join(r.choices([f"word{i}" for i in range(300)], k=80)) for _ in range(5)]
    docs = [(i, t, "en", "web", 1, 0.5) for i, t in enumerate([*texts, texts[0], texts[1] + " end"])]
    leaked = " ".join(texts[2].split()[20:45])
    tables(spark, f"{scratch_dir}/a", docs, [(0, 1, 0)], [(1, leaked)])
    assert sorted(o.doc_id for o in corpus_pipeline.run(spark, f"{scratch_dir}/a").collect()) == [0, 1, 3, 4]
    tables(spark, f"{scratch_dir}/b", [], [], [])
    assert corpus_pipeline.run(spark, f"{scratch_dir}/b").count() == 0

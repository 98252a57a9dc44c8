"""Streams over several arriving files equal the batch jobs, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from augury.operators import grouped
from augury.operators import naive_bayes as nb
from augury.operators.metrics import classification_metrics
from augury.operators.prequential import prequential_scores
from augury.plans import streams
from augury.plans.risk import labelled_frame
from augury.streaming.runner import file_stream, run_to_end, write_batch


def _split_table(src_dir: str, dst_dir: str, name: str, order: list[str], parts: int) -> None:
    """Copy a table as a folder of ``parts`` files in arrival order (a test input made here)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    os.makedirs(os.path.join(dst_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(dst_dir, f"{name}.parquet", f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def arriving(small):
    folder = __import__("tempfile").mkdtemp(prefix="run-", dir="/tmp")
    _split_table(small, folder, "observations", ["loaded_at", "obs_id"], 3)
    _split_table(small, folder, "score_requests", ["requested_at", "request_id"], 3)
    for name in ("field_specs", "meter_readings", "holdout_rows"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), folder)
    return folder


def test_per_site_models_equal_batch_fit(spark, small, arriving):
    out = {r["site"]: r for r in streams.stream_train_per_site(spark, arriving).collect()}
    labelled, header, _ = labelled_frame(spark, small, "risk")
    batch = grouped.fit_group_models(labelled.filter(F.col("site").isNotNull()), header, ["site"])
    want = {r["site"]: r for r in batch.select("site", nb.model_text(header, lambda c: F.col(c)).alias("t"),
                                                "class_counts").collect()}
    assert out.keys() == want.keys()
    for site, r in want.items():
        assert out[site]["rows_learned"] == int(sum(r["class_counts"]))
        assert out[site]["model_text"] == r["t"]


def test_prequential_per_site_equals_batch(spark, small, arriving):
    out = {r["site"]: r for r in streams.stream_prequential_per_site(spark, arriving).collect()}
    labelled, header, _ = labelled_frame(spark, small, "risk")
    labelled = labelled.filter(F.col("site").isNotNull())
    scored, _ = prequential_scores(labelled, header, ["loaded_at", "obs_id"], ["site"])
    want = {r["site"]: r for r in classification_metrics(scored, 3, ["site"]).collect()}
    assert out.keys() == want.keys()
    for site, r in want.items():
        assert (out[site]["total"], out[site]["correct"]) == (r["total"], r["correct"])
        assert out[site]["mae"] == pytest.approx(r["mae"], rel=1e-9)


def test_count_windows(spark, small, arriving):
    out = streams.stream_train_reset_every(spark, arriving, n=20).collect()
    labelled, _, _ = labelled_frame(spark, small, "risk")
    per_site = {r["site"]: r["count"] for r in labelled.filter(F.col("site").isNotNull()).groupBy("site").count().collect()}
    got: dict[str, list] = {}
    for r in out:
        got.setdefault(r["site"], []).append((r["window_no"], r["rows"]))
    for site, n in per_site.items():
        windows = sorted(got[site])
        assert [w for w, _ in windows] == list(range(1, len(windows) + 1))
        assert sum(c for _, c in windows) == n
        assert all(c == 20 for _, c in windows[:-1])


def test_warmup_domains(spark, small, arriving):
    out = streams.stream_warmup_domains(spark, arriving, warmup=5).collect()
    pdf = spark.read.parquet(os.path.join(small, "observations.parquet")).toPandas()
    pdf = pdf[pdf["site"].notna()].sort_values(["loaded_at", "obs_id"], kind="mergesort")
    want = set()
    for site, rows in pdf.groupby("site"):
        head = rows.head(5)
        for field in ("channel", "source_system"):
            for i, v in enumerate(sorted(head[field].dropna().unique())):
                want.add((site, field, v, i))
    assert {(r["site"], r["field_name"], r["value"], r["value_index"]) for r in out} == want


def test_scored_stream_equals_batch_and_survives_restart(spark, small, arriving, scratch_dir):
    out = streams.stream_score_requests(spark, arriving)
    assert out.count() == out.select("request_id").distinct().count() == spark.read.parquet(
        os.path.join(small, "score_requests.parquet")).count()
    # a second run on the same checkpoint after a new file arrives adds only that file's rows
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    _split_table(small, folder, "score_requests", ["request_id"], 2)
    moved = os.path.join(scratch_dir, "later.parquet")
    shutil.move(os.path.join(folder, "score_requests.parquet", "part-1.parquet"), moved)
    sink, checkpoint = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "checkpoint")

    def run():
        stream = file_stream(spark, folder, "score_requests")
        run_to_end(stream.select("request_id"), checkpoint, lambda df, b: write_batch(df, sink, b))

    run()
    first = spark.read.parquet(sink).count()
    shutil.move(moved, os.path.join(folder, "score_requests.parquet", "part-1.parquet"))
    run()
    ids = [r[0] for r in spark.read.parquet(sink).select("request_id").collect()]
    assert first < len(ids) and len(ids) == len(set(ids))

"""Seeded sampling and splitting: exact sizes, independence from partitioning, folds."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from augury.operators import sampling
from augury.operators.grouped import split_per_group


def _rows(spark, n, copies=0):
    data = [(i, f"g{i % 3}", "a" if i % 4 else "b") for i in range(n)]
    data += [(0, "g0", "b")] * copies  # made-up exact repeats of row 0
    return spark.createDataFrame(data, "id long, grp string, label string")


def test_split_of_fifteen_trains_nine(spark):
    out = sampling.percentage_split(_rows(spark, 15), ["id"], 66, 1)
    assert out.filter(F.col("split") == "train").count() == 9


def test_split_does_not_depend_on_partitioning(spark):
    df = _rows(spark, 500, copies=3)
    a = {tuple(r) for r in sampling.percentage_split(df, ["id"], 66, 1).collect()}
    b = {tuple(r) for r in sampling.percentage_split(df.repartition(7), ["id"], 66, 1).collect()}
    assert a == b


def test_sample_is_exact_and_seeded(spark):
    df = _rows(spark, 300, copies=2)
    s1 = sorted(tuple(r) for r in sampling.sample_n(df, 100, ["id"], 1).collect())
    s2 = sorted(tuple(r) for r in sampling.sample_n(df.repartition(5), 100, ["id"], 1).collect())
    s3 = sorted(tuple(r) for r in sampling.sample_n(df, 100, ["id"], 2).collect())
    assert len(s1) == 100 and s1 == s2 and s1 != s3
    assert sampling.sample_n(df, 0, ["id"]).count() == 302
    assert sampling.sample_n(df, 10_000, ["id"]).count() == 302


def test_sample_per_group_is_exact(spark):
    df = _rows(spark, 100)
    out = sampling.sample_n_per_group(df, 20, ["grp"], ["id"], 1)
    assert Counter(r["grp"] for r in out.collect()) == {"g0": 20, "g1": 20, "g2": 20}


def test_folds_are_disjoint_complete_and_balanced(spark):
    df = _rows(spark, 103, copies=2)
    out = sampling.assign_folds(df, ["id"], 10, 1).collect()
    assert len(out) == 105
    sizes = Counter(r["fold"] for r in out)
    assert set(sizes) == set(range(1, 11)) and max(sizes.values()) - min(sizes.values()) <= 1


def test_stratified_folds_keep_the_class_mix(spark):
    df = _rows(spark, 203).withColumn("cls", F.when(F.col("label") == "a", 0).otherwise(1))
    out = sampling.assign_folds(df, ["id"], 10, 1, stratify="cls").collect()
    for c in (0, 1):
        sizes = Counter(r["fold"] for r in out if r["cls"] == c)
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_bootstrap_size_and_seed(spark):
    df = _rows(spark, 200)
    a = sampling.bootstrap(df, ["id"], 100, 1)
    assert a.count() == 200
    assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in sampling.bootstrap(df, ["id"], 100, 1).collect())
    assert sampling.bootstrap(df, ["id"], 50, 1, replace=False).distinct().count() == 100


def test_class_rebalance_gives_equal_classes(spark):
    df = _rows(spark, 200).withColumn("cls", F.when(F.col("label") == "a", 0).otherwise(1))
    out = sampling.class_rebalance(df, "cls", 2, ["id"], bias=1.0).collect()
    assert Counter(r["cls"] for r in out) == {0: 100, 1: 100}
    kept = sampling.class_rebalance(df, "cls", 2, ["id"], bias=0.0).collect()
    assert Counter(r["cls"] for r in kept) == {0: 150, 1: 50}


def test_batches_are_consecutive(spark):
    df = _rows(spark, 25)
    out = sampling.assign_batches(df, 10, ["id"]).collect()
    assert {r["id"]: r["batch_no"] for r in out}[9] == 1
    assert Counter(r["batch_no"] for r in out) == {1: 10, 2: 10, 3: 5}


def test_split_per_group_uses_each_groups_size(spark):
    df = _rows(spark, 30)
    out = split_per_group(df, ["id"], ["grp"], 66, 1).collect()
    for g in ("g0", "g1", "g2"):
        assert sum(1 for r in out if r["grp"] == g and r["split"] == "train") == 6

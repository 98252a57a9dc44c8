"""Association rules against brute-force counting; clustering laws."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from augury.operators import mining
from augury.plans.mining import CLUSTER_FEATURES, score_and_update, score_and_update_clusterer


def brute_rules(baskets, min_support, min_conf):
    tx = [set(b) for b in baskets if b is not None]
    n = len(tx)
    items = sorted({i for t in tx for i in t})

    def count(s):
        return sum(1 for t in tx if s <= t)

    out = {}
    for size in range(1, len(items) + 1):
        for x in combinations(items, size):
            cx = count(set(x))
            if cx == 0:
                continue
            for y in items:
                if y in x:
                    continue
                sc = count(set(x) | {y})
                if sc >= min_support * n and sc / cx >= min_conf:
                    out[(tuple(sorted(x)), y)] = (sc, sc / cx)
    return out


def test_rules_match_brute_force(spark):
    # made-up baskets: 'bread' always comes with 'butter' (confidence 1, conviction null),
    # case and blanks make different products, one empty list and one null list
    baskets = [["bread", "butter"], ["bread", "butter", "jam"], ["butter", "jam"], ["Bread", "milk"],
               ["milk", "jam", "butter"], ["bread", "butter", "milk"], [], None, ["jam ", "jam"],
               ["butter", "butter", "tea"]]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "id long, products array<string>")
    got = {(tuple(r["premise"]), r["consequence"][0]): r for r in mining.association_rules(df, "products", 0.2, 0.5).collect()}
    want = brute_rules(baskets, 0.2, 0.5)
    assert set(got) == set(want)
    for key, (sc, conf) in want.items():
        assert got[key]["support_count"] == sc
        assert got[key]["confidence"] == pytest.approx(conf)
        assert (got[key]["conviction"] is None) == (conf == 1.0)


def test_kmeans_centres_are_means_of_their_rows(spark):
    rng = np.random.default_rng(0)
    pts = np.concatenate([rng.normal(c, 0.05, size=(40, 2)) for c in ((0, 0), (1, 1), (0, 1))])
    rows = [(i, float(x), float(y), float(rng.normal(0, 100))) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, x double, y double, ignored double")
    scaling, model = mining.fit_kmeans(df, ["x", "y"], 3, 1)
    out = mining.assign_clusters(df, scaling, model).toPandas()
    sizes = sorted(out["cluster"].value_counts().tolist())
    assert sizes == [40, 40, 40]
    feats = mining.with_features(df, scaling).select(mining.FEATURES).toPandas()
    x = np.stack(feats[mining.FEATURES].apply(lambda v: v.toArray()))
    centres = np.array([c for c in model.clusterCenters()])
    for c in range(3):
        assert np.allclose(x[out["cluster"] == c].mean(axis=0), centres[c], atol=1e-6)


def test_memberships_sum_to_one(spark, small):
    from augury.plans.mining import cluster_memberships

    out = cluster_memberships(spark, small).select(
        F.aggregate("memberships", F.lit(0.0), lambda a, v: a + v).alias("s"), "max_membership", "cluster",
        "memberships").collect()
    for r in out:
        assert r["s"] == pytest.approx(1.0, abs=1e-9)
        assert r["memberships"][r["cluster"]] == r["max_membership"]


def test_centres_keep_learning(spark):
    rows = [(i, float(i % 2) * 10 + 0.01 * i) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, x double")
    scaling, model = mining.fit_kmeans(df, ["x"], 2, 1)
    start = mining.centres_of(scaling, model, df)
    batch = spark.createDataFrame([(100, 10.0), (101, 10.0)], "id long, x double")
    after = mining.update_centres(start, batch)
    assert sum(after.counts) == 42
    moved = [i for i in range(2) if after.counts[i] != start.counts[i]]
    assert len(moved) == 1
    i = moved[0]
    want = (start.centres[i][0] * start.counts[i] + 2 * (10.0 - scaling.low[0]) / (scaling.high[0] - scaling.low[0])) / (start.counts[i] + 2)
    assert after.centres[i][0] == pytest.approx(want)


def test_clusterer_learns_month_by_month_like_a_plain_loop(spark, scratch_dir):
    r = np.random.default_rng(7)
    times = [f"{y}-{m:02}-{d:02} {h}" for y, m in ((2025, 12), (2026, 1), (2026, 3)) for d, h in ((1, "00:00:00"), (14, "12:00:00"), (31, "23:59:59"))]
    rows = [(i, times[i % 9], *(None if r.random() < 0.1 else float(v) for v in r.integers(0, 9, 4))) for i in range(200)]
    rows += [(200, times[0], float("nan"), 50.0, -3.0, 1.0)]  # beyond the saved minima and maxima
    requests = spark.createDataFrame(rows, "request_id long, t string, " + ", ".join(f"{c} double" for c in CLUSTER_FEATURES))
    requests = requests.withColumn("requested_at", F.to_timestamp("t")).repartition(3)
    scaling = mining.Scaling(CLUSTER_FEATURES, [0.0] * 4, [8.0, 8.0, 4.0, 0.0], [3.0, 4.0, 2.0, 0.0])
    start = mining.Centres(scaling, [[0.2, 0.2, 0.3, 0.0], [0.8, 0.7, 0.9, 0.0], [0.2, 0.2, 0.3, 0.0]], [10, 3, 0])
    mining.save_centres(spark, start, f"{scratch_dir}/saved")
    got, after = score_and_update(requests, mining.load_centres(spark, f"{scratch_dir}/saved"), f"{scratch_dir}/scored")

    centres, counts, want = np.array(start.centres), np.array(start.counts), {}
    for month in ("2025-12", "2026-01", "2026-03"):
        own = [row for row in rows if row[1].startswith(month)]
        xs = np.array([[v if v is not None and v == v else mu for v, mu in zip(row[2:], scaling.mean)] for row in own])
        xs = np.column_stack([xs[:, :3] / [8, 8, 4], np.zeros(len(own))])
        cluster = ((xs[:, None] - centres) ** 2).sum(2).argmin(1)
        want.update({row[0]: (c, centres[c].copy(), counts[c]) for row, c in zip(own, cluster)})
        for c in set(cluster.tolist()):
            x = xs[cluster == c]
            centres[c] = (centres[c] * counts[c] + x.sum(0)) / (counts[c] + len(x))
            counts[c] += len(x)
    out = got.collect()
    assert len(out) == 201 and all((o.cluster, o.centre_rows) == (want[o.request_id][0], want[o.request_id][2]) for o in out)
    assert all(np.allclose(o.centre, want[o.request_id][1]) for o in out)
    assert np.allclose(after.centres, centres) and after.counts == counts.tolist()
    assert score_and_update(requests.limit(0), start, f"{scratch_dir}/none")[0].count() == 0


def test_every_request_gets_a_cluster(spark, odd):
    requests = spark.read.parquet(f"{odd}/score_requests.parquet")
    out = score_and_update_clusterer(spark, odd)
    assert out.count() == requests.count() and out.select("request_id").exceptAll(requests.select("request_id")).isEmpty()
    assert out.select("cluster").distinct().count() == 5


def test_points_are_summed_block_by_block(spark):
    r = np.random.default_rng(5)
    x = r.uniform(size=(300, 2))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in x] + [(None, float("nan"))], "a double, b double").repartition(3)
    packed = mining.packed_points(df, mining.Scaling(["a", "b"], [0.0, 0.0], [1.0, 1.0], [0.5, 0.25]))
    x = np.vstack([x, [0.5, 0.25]])  # the means stand for what is missing
    assert packed.count() < 10

    centres = np.array([[0.2, 0.2], [0.8, 0.8], [0.2, 0.2]])
    got = mining.sum_over_points(packed, 2, lambda p: mining.sums_by_centre(p, centres))
    near = ((x - 0.2) ** 2).sum(axis=1) <= ((x - 0.8) ** 2).sum(axis=1)
    want = [[near.sum(), *x[near].sum(axis=0)], [(~near).sum(), *x[~near].sum(axis=0)], [0, 0, 0]]
    assert got == pytest.approx(np.array(want))


def test_densities_of_a_mixture():
    # the second component is flat: its second direction doesn't count
    model = mining.Mixture([0.25, 0.75], [[0.0, 1.0], [2.0, 0.0]], [[[2.0, 1.0], [1.0, 2.0]], [[4.0, 0.0], [0.0, 0.0]]])
    x = np.array([[0.0, 1.0], [1.0, 0.0], [2.0, 0.0]])
    off = x - [0.0, 1.0]
    first = 0.25 * np.exp(-0.5 * np.einsum("ni,ij,nj->n", off, np.linalg.inv([[2, 1], [1, 2]]), off)) / (2 * np.pi * 3**0.5)
    second = 0.75 * np.exp(-((x[:, 0] - 2) ** 2) / 8) / (2 * np.pi * 2)
    p = np.stack([first, second], axis=1)
    assert model.density()(x) == pytest.approx(p)
    terms = np.array([[1, a, b, a * a, a * b, b * a, b * b] for a, b in x])
    sums = mining.sums_by_component(x, model.density())
    assert sums[:2] == pytest.approx((p / p.sum(axis=1, keepdims=True)).T @ terms)
    assert sums[2, 0] == pytest.approx(np.log(p.sum(axis=1)).sum())


def test_a_saved_clusterer_assigns_the_same_clusters(spark, scratch_dir):
    df = spark.createDataFrame([(i, float(i % 3) + 0.01 * i) for i in range(30)], "id long, x double")
    scaling, model = mining.fit_kmeans(df, ["x"], 3, 1)
    mining.save_clusterer(spark, scaling, model, f"{scratch_dir}/clusterer")
    again = mining.assign_clusters(df, *mining.load_kmeans(spark, f"{scratch_dir}/clusterer")).orderBy("id").collect()
    assert again == mining.assign_clusters(df, scaling, model).orderBy("id").collect()

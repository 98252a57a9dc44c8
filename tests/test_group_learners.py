"""Models for many groups at once: right in each group, and independent of the others."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from augury.operators import group_learners, grouped
from augury.operators import naive_bayes as nb
from augury.operators.group_learners import group_learner
from augury.operators.metrics import P, Y
from augury.operators.schema import NOMINAL, NUMERIC, Attribute, Header
from augury.plans import site_choice, sites
from augury.plans.risk import RISK, labelled_frame, observation_frame

HEADER = Header(
    [Attribute("x1", NUMERIC), Attribute("x2", NUMERIC), Attribute("colour", NOMINAL, None, ["red", "green", "blue"])],
    Attribute(Y, NOMINAL, None, ["a", "b", "c"]),
)


def made(spark, groups=("one", "two", "three")):
    """Made-up rows in which each group has a rule of its own; some values are missing, one group has one class."""
    r, rows = np.random.default_rng(5), []
    for g in groups:
        for i in range(400):
            x1, x2, colour = r.uniform(-1, 1), r.uniform(-1, 1), int(r.integers(0, 3))
            y = {"one": int(x1 + x2 > -0.5) + int(x1 + x2 > 0.5), "two": colour, "three": 1}[g]
            rows.append((g, i, None if i % 17 == 0 else x1, x2, None if i % 19 == 0 else float(colour), y))
    return spark.createDataFrame(rows, f"site string, obs_id long, x1 double, x2 double, colour double, {Y} int")


@pytest.mark.parametrize(("name", "least"), [("decision_tree", 0.95), ("logistic_regression", 0.9), ("naive_bayes", 0.8)])
def test_each_group_learns_its_own_rule(spark, scratch_dir, name, least):
    rows = made(spark)
    fitter = group_learner(name, HEADER, "site", ["obs_id"])
    scored = fitter.predict(rows, fitter.fit(rows, f"{scratch_dir}/all")).withColumn("hit", F.array_position(P, F.array_max(P)) == F.col(Y) + 1)
    right = {r.site: r.share for r in scored.groupBy("site").agg(F.avg(F.col("hit").cast("int")).alias("share")).collect()}
    assert set(right) == {"one", "two", "three"} and min(right.values()) >= least and right["three"] == 1

    alone = rows.where("site = 'one'")
    again = fitter.predict(alone, fitter.fit(alone, f"{scratch_dir}/alone")).select("obs_id", P).collect()
    want = {r.obs_id: r[P] for r in scored.where("site = 'one'").collect()}
    assert len(again) == 400 and all(np.allclose(r[P], want[r.obs_id], atol=1e-6) for r in again)


def test_logistic_weights_are_the_optimum(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(group_learners, "BLOCK_ROWS", 50)  # so that a group has several blocks
    rows = made(spark, ["one"]).where("x1 is not null and colour is not null")
    fitter = group_learner("logistic_regression", HEADER, "site", ["obs_id"])
    model = fitter.fit(rows, scratch_dir).first()
    data = rows.toPandas()
    x = np.column_stack([np.ones(len(data)), (data[["x1", "x2"]] - model.means) / model.spread, np.eye(3)[data["colour"].astype(int)]])
    w = np.reshape(model.weights, (3, -1))
    p = np.exp(x @ w.T)
    p /= p.sum(axis=1, keepdims=True)
    slope = (p - np.eye(3)[data[Y]]).T @ x / len(data) + fitter.penalty * w
    assert np.abs(slope).max() < 1e-6


def test_logistic_models_of_over_a_thousand_groups(spark, scratch_dir):
    header = Header([Attribute("x1", NUMERIC)], HEADER.label)
    rows = spark.range(3600).selectExpr("concat('s', id % 1200) site", "id obs_id", "double(id % 7) x1", f"int(id % 2) {Y}").coalesce(1)
    models = group_learner("logistic_regression", header, "site", ["obs_id"]).fit(rows, scratch_dir)
    assert models.select("site").distinct().count() == models.count() == 1200


def test_unknown_learner_is_refused():
    with pytest.raises(ValueError, match="decision_tree"):
        group_learner("oracle", HEADER, "site", ["obs_id"])


def test_a_site_alone_gives_the_same_choice(spark, small, scratch_dir):
    labelled, header, _ = labelled_frame(spark, small, RISK)
    labelled = labelled.where("site is not null")
    site, n = labelled.groupBy("site").count().orderBy(F.desc("count")).first()
    names = ["decision_tree", "logistic_regression"]
    rows, models = site_choice.choose_learner(labelled, header, names, f"{scratch_dir}/all")
    alone, model = site_choice.choose_learner(labelled.where(F.col("site") == site), header, names, f"{scratch_dir}/one")
    assert set(alone.collect()) == set(rows.where(F.col("site") == site).collect())
    assert {r.total for r in alone.collect()} == {n - n * 66 // 100}
    assert rows.where("chosen").groupBy("site").count().where("count <> 1").isEmpty()
    assert models.count() == labelled.select("site").distinct().count() and model.count() == 1


def test_stored_site_models_do_not_depend_on_other_sites(spark, odd):
    rows, header, specs = observation_frame(spark, odd, RISK)
    table = sites.models_to_table(spark, odd)
    site = rows.where(f"site is not null and {Y} is not null").groupBy("site").count().orderBy("count", "site").first()[0]
    own = rows.where(F.col("site") == site)
    seen = nb.seen_values(own, header, ["site"], [s.name for s in specs if s.legal_values])
    want = sites._model_table(grouped.fit_group_models(own, header, ["site"], seen), header, ["site"]).first()
    assert table.where(F.col("model_name") == f"{site}_risk").first()["payload"] == want["payload"]

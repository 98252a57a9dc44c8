"""Learners on planted signals: each must beat the prior; custom learners learn what they should."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from augury.operators.learners import learner, train
from augury.operators.metrics import P, Y, classification_metrics, regression_metrics
from augury.operators.schema import NOMINAL, NUMERIC, Attribute, Header


def _planted(spark, n=600, seed=3):
    """Made-up rows: y = 3 x1 - 2 x2 + 1 (+ small noise) and a class from the sign pattern of x1, x2 (xor)."""
    rng = np.random.default_rng(seed)
    x1, x2 = rng.uniform(-1, 1, n), rng.uniform(-1, 1, n)
    y = 3 * x1 - 2 * x2 + 1 + rng.normal(0, 0.05, n)
    cls = ((x1 > 0) ^ (x2 > 0)).astype(int)
    lin = (x1 + x2 > 0).astype(int)
    rows = [(i, float(a), float(b), float(c), int(d), int(e)) for i, (a, b, c, d, e) in enumerate(zip(x1, x2, y, cls, lin))]
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, y double, xor int, lin int")


def _header(label_kind):
    feats = [Attribute("x1", NUMERIC, "double"), Attribute("x2", NUMERIC, "double")]
    label = Attribute(Y, NOMINAL, "int", ["0", "1"]) if label_kind == NOMINAL else Attribute(Y, NUMERIC, "double")
    return Header(feats, label)


@pytest.mark.parametrize("name", ["xgb_regressor", "svm_regressor", "mlp_regressor", "linear_regression"])
def test_regressors_fit_a_plane(spark, name):
    df = _planted(spark).withColumn(Y, F.col("y"))
    params = {"rounds": 20} if name == "xgb_regressor" else {}
    model = train(df, _header(NUMERIC), learner(name, **params))
    m = regression_metrics(model.predict(df).withColumn(P, F.col(P).cast("double"))).first()
    assert m.correlation > 0.95


@pytest.mark.parametrize("name", ["xgb_classifier", "deep_network", "decision_tree_classifier"])
def test_classifiers_learn_xor(spark, name):
    df = _planted(spark).withColumn(Y, F.col("xor").cast("double"))
    # the preset layer is only as wide as the input (2 units); xor needs a wider one
    params = {"xgb_classifier": {"rounds": 20}, "deep_network": {"layers": "relu:16"}}.get(name, {})
    model = train(df, _header(NOMINAL), learner(name, **params))
    m = classification_metrics(model.predict(df), 2).first()
    assert m.pct_correct > 85


@pytest.mark.parametrize("name", ["naive_bayes", "logistic_regression", "svm_classifier"])
def test_linear_classifiers_learn_a_half_plane(spark, name):
    df = _planted(spark).withColumn(Y, F.col("lin").cast("double"))
    model = train(df, _header(NOMINAL), learner(name))
    m = classification_metrics(model.predict(df), 2).first()
    assert m.pct_correct > 85
    probs = model.predict(df).select(F.aggregate(P, F.lit(0.0), lambda a, x: a + x).alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in probs)


def test_boosting_resumes_from_saved_trees(spark):
    df = _planted(spark).withColumn(Y, F.col("y"))
    lrn = learner("xgb_regressor", rounds=5)
    first = lrn.fit(df, _header(NUMERIC))
    more = lrn.fit(df, _header(NUMERIC), init=first)
    assert len(more.extra["state"]["trees"]) == 10
    a = regression_metrics(first.predict(df)).first().rmse
    b = regression_metrics(more.predict(df)).first().rmse
    assert b < a


def test_radial_kernel_svm_learns_xor(spark):
    df = _planted(spark).withColumn(Y, F.col("xor").cast("double"))
    model = train(df, _header(NOMINAL), learner("svm_classifier", kernel="rbf"))
    assert classification_metrics(model.predict(df), 2).first().pct_correct > 90


def test_model_tree_fits_linear_leaves(spark):
    df = _planted(spark).withColumn(Y, F.col("y"))
    plain = train(df, _header(NUMERIC), learner("decision_tree_regressor", max_depth=3))
    leaves = train(df, _header(NUMERIC), learner("decision_tree_regressor", max_depth=3, leaf="linear"))
    assert regression_metrics(leaves.predict(df)).first().rmse < 0.2 < regression_metrics(plain.predict(df)).first().rmse


def test_deep_network_takes_several_layers(spark):
    df = _planted(spark).withColumn(Y, F.col("xor").cast("double"))
    model = train(df, _header(NOMINAL), learner("deep_network", layers="relu:16,relu:8"))
    assert [len(b) for b in model.extra["state"]["params"][1::2]] == [16, 8, 2]
    assert classification_metrics(model.predict(df), 2).first().pct_correct > 85


def test_boosted_trees_take_a_numeric_label(spark):
    df = _planted(spark).withColumn(Y, F.col("y"))
    model = train(df, _header(NUMERIC), learner("gradient_boosted_trees", trees=20))
    assert regression_metrics(model.predict(df)).first().correlation > 0.95


def test_boosted_trees_equal_those_of_pyspark_in_fewer_jobs(spark):
    from pyspark.ml.classification import GBTClassifier, OneVsRest
    from pyspark.ml.feature import VectorAssembler

    df = _planted(spark).withColumn(Y, F.col("xor") + F.when(F.col("x1") > 0.6, 1.0).otherwise(0.0))
    header = Header(_header(NOMINAL).features, Attribute(Y, NOMINAL, "int", ["0", "1", "2"]))
    spark.sparkContext.setJobGroup("boosted", "boosted trees")
    model = learner("gradient_boosted_trees", trees=5).fit(df, header)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosted"))
    spark.sparkContext.setJobGroup("other", "other")
    assert jobs <= 5 * 3 + 10  # a job for each level of a round, whatever the number of classes

    staged = VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(df)
    trees = GBTClassifier(maxIter=5, maxDepth=3, stepSize=0.1, seed=1)
    theirs = OneVsRest(classifier=trees, labelCol=Y).fit(staged).transform(staged)
    raw = np.array([r.rawPrediction.toArray() for r in theirs.orderBy("id").select("rawPrediction").collect()])
    expected = np.exp(raw) / np.exp(raw).sum(axis=1, keepdims=True)
    got = np.array([r[P] for r in model.predict(df).orderBy("id").select(P).collect()])
    assert got == pytest.approx(expected, abs=1e-9)


def test_tree_priors_shift_predictions(spark):
    df = _planted(spark).withColumn(Y, F.col("lin").cast("double"))
    plain = train(df, _header(NOMINAL), learner("decision_tree_classifier", max_depth=1))
    tilted = train(df, _header(NOMINAL), learner("decision_tree_classifier", max_depth=1, priors=[0.95, 0.05]))

    def share(m):
        return m.predict(df).select(F.avg(F.element_at(P, 1))).first()[0]

    assert share(tilted) > share(plain)


def test_each_layer_has_its_own_activation():
    from augury.operators.custom_learners import forward, network_gradients, parse_layers

    assert parse_layers("relu:16,tanh:input", 3) == (["relu", "tanh"], [16, 3])
    with pytest.raises(ValueError, match="cube"):
        parse_layers("relu:2,cube:2", 3)
    r = np.random.default_rng(1)
    params = [r.normal(size=s) for s in ((3, 4), 4, (4, 2), 2, (2, 2), 2)]
    x, y = r.normal(size=(5, 3)), np.array([0, 1, 1, 0, 1])
    acts = forward(params, x, ["relu", "tanh"])[1]
    assert (acts[1] >= 0).all() and (np.abs(acts[2]) < 1).all() and (acts[2] < 0).any()
    _, slopes = network_gradients(params, x, y, "log", ["relu", "tanh"], 0.0, 2)
    for p, g in zip(params, slopes):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        values = []
        for step in (1e-5, -2e-5):
            p[at] += step
            values.append(network_gradients(params, x, y, "log", ["relu", "tanh"], 0.0, 2)[0])
        p[at] += 1e-5
        assert g[at] == pytest.approx((values[0] - values[1]) / 2e-5, rel=1e-3)


def test_perceptron_goes_on_from_its_weights(spark):
    df = _planted(spark).withColumn(Y, F.col("lin"))
    lrn = learner("mlp_classifier", hidden=4, max_iter=60)
    first = lrn.fit(df, _header(NOMINAL))
    again = learner("mlp_classifier", hidden=4, max_iter=1).fit(df, _header(NOMINAL), init=first)
    assert classification_metrics(again.predict(df), 2).first().pct_correct > 95
    with pytest.raises(ValueError, match="decision_tree"):
        learner("decision_tree_classifier").fit(df, _header(NOMINAL), init=first)


def test_an_epoch_leaves_its_start_alone():
    from augury.operators.custom_learners import adam_epoch, init_network, network_gradients

    r = np.random.default_rng(2)
    x, start = r.normal(size=(70, 3)), init_network([3, 4, 1], 1)
    before, calls = [p.copy() for p in start], []

    def slopes(params, x, y):
        calls.append(params)
        return network_gradients(params, x, y, "squared", ["relu"], 1e-4, 0)

    out, _ = adam_epoch(start, x, x[:, 0], slopes, 0.001, 32, 1)
    assert all((p == q).all() for p, q in zip(start, before)) and [p.shape for p in out] == [p.shape for p in start]
    # every step updates one vector, of which the parameters are views
    assert len(calls) == 3 and all(p.base is not None and p.base is out[0].base for c in calls for p in c)


@pytest.mark.parametrize("classify", [True, False])
def test_histograms_of_boosted_trees(classify):
    from augury.operators import custom_learners as cl

    r, k, n_bins = np.random.default_rng(3), 3 if classify else 1, 4
    binned, y, m = r.integers(0, n_bins, (50, 2)), r.integers(0, 3, 50).astype(float), r.normal(size=(50, k))
    (got_bins, got_y, got_m), = cl._unpack([pd.DataFrame([cl._pack(binned, y, m)])], 2)
    assert (got_bins == binned).all() and (got_y == y).all() and (got_m == m).all()

    tree = cl.new_tree(2) | {"depth": 1}
    tree["feature"][0], tree["bin"][0] = 1, 1
    g, h = cl.gradients(m, y, k, classify)
    # the left child is a leaf, the right one grows
    got = cl._histograms([tree] * k, [{2}] * k, binned, g, h, n_bins)
    assert got.shape == (k, 2, n_bins, 2)
    right = binned[:, 1] > 1
    for c in range(k):
        for j in range(2):
            for b in range(n_bins):
                rows = right & (binned[:, j] == b)
                assert got[c, j, b] == pytest.approx([g[rows, c].sum(), h[rows, c].sum()])


def test_features_counted_together_have_their_own_sums():
    from augury.operators import custom_learners as cl

    r, widths = np.random.default_rng(4), [32, 5, 1, 32, 2, 40]
    binned = np.stack([r.integers(0, w, 200) for w in widths], axis=1)
    g, h = r.normal(size=(200, 1)), r.uniform(size=(200, 1))
    groups = cl._share_cells(widths)
    assert sorted(j for own in groups for j in own) == list(range(6)) and len(groups) < 6
    got = cl._by_feature(cl._cell_sums([cl.new_tree(1)], [{0}], binned, g, h, widths), widths, 40)
    for j in range(6):
        for b in range(40):
            rows = binned[:, j] == b
            assert got[0, j, b] == pytest.approx([g[rows].sum(), h[rows].sum()])


@pytest.mark.parametrize("loss", ["squared", "log", "hinge", "margin"])
def test_shards_side_by_side_learn_as_if_alone(loss):
    from augury.operators import custom_learners as cl

    r = np.random.default_rng(4)
    k = 1 if loss in ("squared", "margin") else 3
    shards = [(r.normal(size=(n, 3)), r.integers(0, 3, n).astype(float)) for n in (70, 64, 40, 5)]
    start = [r.normal(size=3), np.array(0.5)] if loss == "margin" else cl.init_network([3, 4, k], 1)
    shapes = [p.shape for p in start]

    def slopes(params, x, y):
        if loss == "margin":
            return cl.svr_gradients(params, x, y, 1.0, 0.1, 100)
        return cl.network_gradients(params, x, y, loss, ["relu"], 1e-4, k)

    together = np.tile(cl._flatten(start), (len(shards), 1))
    losses = cl.adam_side_by_side(together, shapes, shards, slopes, 0.01, 16, 1)
    for got, got_loss, (x, y) in zip(together, losses, shards):
        want, want_loss = cl.adam_epoch(start, x, y, slopes, 0.01, 16, 1)
        assert got == pytest.approx(cl._flatten(want)) and got_loss == pytest.approx(want_loss)


def test_more_shards_than_tasks(spark, monkeypatch):
    from augury.operators import custom_learners as cl

    df = _planted(spark).withColumn(Y, F.col("y"))
    monkeypatch.setattr(cl, "LEAST_SHARDS", 20)
    lrn, taken = learner("mlp_regressor", max_iter=20), []
    for together in (1, 8):
        monkeypatch.setattr(cl, "SHARDS_TOGETHER", together)
        taken.append(lrn.fit(df, _header(NUMERIC)).extra["state"]["params"])
    for one, other in zip(*taken):
        assert one == other

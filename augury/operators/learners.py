"""Learners: one distributed implementation per algorithm, behind one interface.

``learner(name, **params)`` gives a :class:`Learner`; ``Learner.fit`` takes
encoded rows (one double per header feature, nulls for missing, the target in
``__y``) and returns a :class:`Model` whose ``predict`` appends ``__p``: the
class distribution (array of K doubles) for classifiers, the prediction for
regressors.  Missing values are imputed from training rows (mean, or mode for
nominal fields) inside the model, unless the learner handles them itself (naive
Bayes skips them).  Nothing but model-sized state reaches the driver.
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import classification as C
from pyspark.ml import regression as R
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.functions.vectors import normalise, softmax_k, with_softmax
from augury.operators import naive_bayes as nb
from augury.operators.metrics import P, Y
from augury.operators.schema import NOMINAL, Header

FEATURES = "__features"


# ---------------------------------------------------------------- preparation
@dataclass
class Prep:
    """Imputation, indicator and scaling settings fitted on training rows."""

    fill: dict[str, float]
    mean: dict[str, float]
    sd: dict[str, float]
    one_hot: bool
    scale: bool
    kernel: dict | None = None

    def to_dict(self) -> dict:
        return {"fill": self.fill, "mean": self.mean, "sd": self.sd, "one_hot": self.one_hot, "scale": self.scale,
                "kernel": self.kernel}

    @staticmethod
    def from_dict(d: dict) -> "Prep":
        return Prep(d["fill"], d["mean"], d["sd"], d["one_hot"], d["scale"], d.get("kernel"))


def fit_prep(encoded: DataFrame, header: Header, one_hot: bool, scale: bool) -> Prep:
    """Means, deviations and modes of the training rows, in one aggregation."""
    aggs = []
    for a in header.features:
        x = F.col(a.name)
        if a.kind == NOMINAL:
            aggs.append(F.mode(x, True).alias(f"fill__{a.name}"))
        else:
            aggs += [F.avg(x).alias(f"fill__{a.name}"), F.stddev_pop(x).alias(f"sd__{a.name}")]
    row = encoded.agg(*aggs).first().asDict() if aggs else {}
    fill, mean, sd = {}, {}, {}
    for a in header.features:
        f = row.get(f"fill__{a.name}")
        fill[a.name] = float(f) if f is not None else 0.0
        if a.kind != NOMINAL:
            mean[a.name] = fill[a.name]
            s = row.get(f"sd__{a.name}")
            sd[a.name] = float(s) if s else 1.0
    return Prep(fill, mean, sd, one_hot, scale)


def feature_columns(header: Header, prep: Prep) -> list[tuple[str, Column]]:
    """Imputed (and optionally expanded and scaled) numeric columns, in header order."""
    out = []
    for a in header.features:
        x = F.coalesce(F.col(a.name), F.lit(prep.fill[a.name]))
        if a.kind == NOMINAL and prep.one_hot:
            for j, v in enumerate(a.domain or []):
                out.append((f"{a.name}={v}", F.when(x == float(j), F.lit(1.0)).otherwise(F.lit(0.0))))
        elif a.kind != NOMINAL and prep.scale:
            out.append((a.name, (x - F.lit(prep.mean[a.name])) / F.lit(prep.sd[a.name] or 1.0)))
        else:
            out.append((a.name, x))
    return out


def feature_array(header: Header, prep: Prep) -> Column:
    """The prepared features as an array column, mapped through the kernel feature map if there is one."""
    raw = F.array(*[c for _, c in feature_columns(header, prep)])
    if prep.kernel:
        from augury.operators.kernels import kernel_udf

        return kernel_udf(prep.kernel)(raw)
    return raw


def assemble(encoded: DataFrame, header: Header, prep: Prep) -> DataFrame:
    """Append the ``__features`` vector (JVM-side assembler; a kernel map goes through its own UDF)."""
    if prep.kernel:
        return encoded.withColumn(FEATURES, array_to_vector(feature_array(header, prep)))
    cols = feature_columns(header, prep)
    names = [f"__f{i}" for i in range(len(cols))]
    staged = encoded.select("*", *[c.alias(n) for n, (_, c) in zip(names, cols)])
    inputs = names + [v.name for v in header.vectors]
    return VectorAssembler(inputCols=inputs, outputCol=FEATURES).transform(staged).drop(*names)


def feature_names(header: Header, prep: Prep) -> list[str]:
    return [n for n, _ in feature_columns(header, prep)] + [f"{v.name}:{t}" for v in header.vectors for t in v.domain]


# ---------------------------------------------------------------- models
@dataclass
class Model:
    learner: str
    params: dict
    header: Header
    priors: list[float] | float | None = None
    extra: dict = field(default_factory=dict)

    @property
    def options(self) -> str:
        return options_text(self.params)

    def predict(self, encoded: DataFrame) -> DataFrame:
        raise NotImplementedError

    def describe(self) -> str:
        raise NotImplementedError

    def bundle(self) -> dict:
        return {
            "learner": self.learner, "params": self.params, "header": json.loads(self.header.to_json()),
            "priors": self.priors, "extra": self.extra, "kind": type(self).__name__,
        }


def options_text(params: dict) -> str:
    return " ".join(f"{k}={v}" for k, v in params.items())


@dataclass
class NaiveBayesModel(Model):
    """Mixed naive Bayes held as its statistics (``extra['stats']``)."""

    def predict(self, encoded: DataFrame) -> DataFrame:
        pref = nb.literal_params(self.header, self.extra["stats"], self.params.get("nominal") == "indicators")
        scores = nb.log_scores(self.header, pref)
        for v in self.header.vectors:
            scores = F.zip_with(scores, nb.term_scores(v.name, self.extra["stats"][f"{v.name}__terms"]), lambda a, b: a + b)
        return with_softmax(encoded, scores, len(self.header.class_domain), P)

    def update(self, encoded: DataFrame) -> "NaiveBayesModel":
        """A new model whose statistics also count ``encoded``'s labelled rows."""
        fresh = nb.fit_statistics(encoded, self.header).collect()
        stats = self.extra["stats"]
        for r in fresh:
            stats = nb.add_statistics(stats, r.asDict(), self.header)
        stats = {**stats, **nb.add_terms(stats, nb.term_statistics(encoded, self.header))}
        return NaiveBayesModel(self.learner, self.params, self.header, _nb_priors(stats, self.header), {"stats": stats})

    def describe(self) -> str:
        spark = SparkSession.getActiveSession()
        return spark.range(1).select(nb.model_text(self.header, nb.literal_ref(self.extra["stats"]))).first()[0]


def _nb_priors(stats: dict, header: Header) -> list[float]:
    counts = stats["class_counts"]
    n, k = sum(counts), len(header.class_domain)
    return [(c + 1.0) / (n + k) for c in counts]


@dataclass
class SparkMLModel(Model):
    """A fitted ``pyspark.ml`` model behind the shared preparation."""

    ml_model: object = None

    def _prep(self) -> Prep:
        return Prep.from_dict(self.extra["prep"])

    def predict(self, encoded: DataFrame) -> DataFrame:
        staged = assemble(encoded, self.header, self._prep())
        # The models write their default output columns ("probability", "rawPrediction",
        # "prediction"); one-vs-rest reads its members' columns by those names.
        m = self.ml_model.copy()
        m.set(m.getParam("featuresCol"), FEATURES)
        scored = m.transform(staged)
        mode = self.extra.get("output", "probability")
        if mode == "probability":
            value = vector_to_array(F.col("probability"))
        elif mode == "raw_softmax":
            value = softmax_k(vector_to_array(F.col("rawPrediction")), len(self.header.class_domain))
        elif mode == "raw_normalised":
            value = normalise(F.transform(vector_to_array(F.col("rawPrediction")), lambda s: F.greatest(s, F.lit(0.0))))
        else:
            value = F.col("prediction").cast("double")
        leaves = self.extra.get("leaf_models")
        if leaves:
            # model tree: the leaf's own linear model on [1, features], the leaf mean where it has none
            m.set(m.getParam("leafCol"), "__leaf")
            scored = m.transform(staged)
            coef = F.create_map(*[x for leaf, b in leaves.items()
                                  for x in (F.lit(float(leaf)), F.array(*[F.lit(float(v)) for v in b]))])
            xs = F.concat(F.array(F.lit(1.0)), vector_to_array(F.col(FEATURES)))
            beta = F.try_element_at(coef, F.col("__leaf"))
            dot = F.aggregate(F.zip_with(beta, xs, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
            value = F.coalesce(dot, F.col("prediction").cast("double"))
        drop = [c for c in ("probability", "rawPrediction", "prediction", "__leaf", FEATURES) if c in scored.columns]
        return scored.withColumn(P, value).drop(*drop)

    def describe(self) -> str:
        names = feature_names(self.header, self._prep())
        m = self.ml_model
        head = f"{self.learner} over {', '.join(names)}"
        if hasattr(m, "coefficientMatrix"):
            rows = m.coefficientMatrix.toArray()
            lines = [head]
            for c, cname in enumerate(self.header.class_domain):
                terms = " ".join(f"{n}:{w:.6g}" for n, w in zip(names, rows[c]))
                lines.append(f"class {cname}: intercept {m.interceptVector[c]:.6g} {terms}")
            return "\n".join(lines)
        if hasattr(m, "coefficients") and hasattr(m, "intercept"):
            terms = " ".join(f"{n}:{w:.6g}" for n, w in zip(names, m.coefficients))
            return f"{head}\nintercept {m.intercept:.6g} {terms}"
        if hasattr(m, "toDebugString"):
            text = m.toDebugString
            for i, n in enumerate(names):
                text = text.replace(f"feature {i} ", f"{n} ")
            return f"{head}\n{text}"
        return head


# ---------------------------------------------------------------- learners
@dataclass
class Learner:
    name: str
    kind: str
    params: dict
    one_hot: bool = False
    scale: bool = False

    @property
    def options(self) -> str:
        return options_text(self.params)

    def fit(self, encoded: DataFrame, header: Header) -> Model:
        raise NotImplementedError


class NaiveBayesLearner(Learner):
    def fit(self, encoded: DataFrame, header: Header) -> Model:
        stats = nb.fit_statistics(encoded, header).first()
        if stats is None:
            k = len(header.class_domain)
            stats_d = {c: [0.0] * (k * len((header.feature(c.split("__")[0]).domain or [])) if c.endswith("__counts") else k)
                       for c in nb.stat_columns(header)}
        else:
            stats_d = stats.asDict()
        stats_d.update(nb.term_statistics(encoded, header))
        return NaiveBayesModel(self.name, self.params, header, _nb_priors(stats_d, header), {"stats": stats_d})


class SparkMLLearner(Learner):
    """Learner backed by a ``pyspark.ml`` estimator built by ``make(n_rows, n_features, n_classes)``."""

    def __init__(self, name, kind, params, make, output="probability", one_hot=False, scale=False):
        super().__init__(name, kind, params, one_hot, scale)
        self.make = make
        self.output = output

    def fit(self, encoded: DataFrame, header: Header, init: SparkMLModel | None = None) -> Model:
        """Fit from scratch, or go on from the weights and the preparation of ``init``, which only a perceptron can."""
        if init is not None and self.name != "mlp_classifier":
            raise ValueError(f"{self.name} can't go on learning from a fitted model")
        if self.name == "gradient_boosted_trees" and not header.vectors:
            from augury.operators import custom_learners

            return custom_learners.make(self.name, self.params).fit(encoded, header)
        train = encoded.filter(F.col(Y).isNotNull())
        prep = fit_prep(train, header, self.one_hot, self.scale) if init is None else init._prep()
        if self.params.get("kernel", "linear") != "linear":
            from augury.operators.kernels import fit_kernel_map

            prep.kernel = fit_kernel_map(train, header, prep, self.params)
        staged = assemble(train, header, prep).select(F.col(Y).cast("double").alias(Y), FEATURES)
        priors = self.params.get("priors")
        if priors and header.is_classifier:
            # declared class priors: each row weighs prior_c / observed share_c
            counts = {int(r[0]): r[1] for r in staged.groupBy(Y).count().collect()}
            total = sum(counts.values())
            weight = F.create_map(*[x for c, n_c in counts.items()
                                    for x in (F.lit(float(c)), F.lit(float(priors[c]) * total / n_c))])
            staged = staged.withColumn("__w", F.element_at(weight, F.col(Y)))
        staged = staged.persist()
        n_rows = staged.count()
        n_feat = len(feature_names(header, prep))
        output = self.output
        if self.name == "gradient_boosted_trees" and not header.is_classifier:
            # boosted trees also take a numeric label: squared-error boosting
            p = self.params
            est = R.GBTRegressor(maxIter=p["trees"], maxDepth=p["depth"], stepSize=p["shrinkage"],
                                 subsamplingRate=p["subsample"], seed=p.get("seed", 1))
            output = "prediction"
        else:
            est = self.make(n_rows=n_rows, n_features=n_feat, n_classes=len(header.class_domain))
        if init is not None:
            est.setInitialWeights(init.ml_model.weights)
        est.set(est.getParam("labelCol"), Y)
        est.set(est.getParam("featuresCol"), FEATURES)
        if "__w" in staged.columns:
            if not est.hasParam("weightCol"):
                raise ValueError(f"{self.name} cannot take class priors")
            est.set(est.getParam("weightCol"), "__w")
        ml_model = est.fit(staged)
        extra = {"prep": prep.to_dict(), "output": output,
                 "ml_class": f"{type(ml_model).__module__}.{type(ml_model).__name__}"}
        if self.params.get("leaf") == "linear":
            extra["leaf_models"] = linear_leaves(ml_model, staged, n_feat, self.params.get("min_leaf", 4))
        staged.unpersist()
        return SparkMLModel(self.name, self.params, header, None, extra, ml_model=ml_model)


def linear_leaves(tree_model, staged: DataFrame, n_features: int, min_rows: int, ridge: float = 1e-6) -> dict:
    """Least squares per leaf of a fitted regression tree, from per-leaf normal equations.

    One aggregation gives every leaf's X'X and X'y (X with an intercept); the
    solutions are leaf-sized.  Leaves with too few rows keep the tree's mean.
    """
    import numpy as np

    m = tree_model.copy()
    m.set(m.getParam("leafCol"), "__leaf")
    with_leaf = m.transform(staged).select("__leaf", Y, vector_to_array(F.col(FEATURES)).alias("__x"))
    p = n_features + 1
    xs = [F.lit(1.0)] + [F.element_at("__x", j + 1) for j in range(n_features)]
    sums = with_leaf.groupBy("__leaf").agg(
        F.array(*[F.sum(xs[i] * xs[j]) for i in range(p) for j in range(p)]).alias("xtx"),
        F.array(*[F.sum(xs[i] * F.col(Y)) for i in range(p)]).alias("xty"),
        F.count(F.lit(1)).alias("n"),
    ).collect()
    out = {}
    for r in sums:
        if r["n"] < max(min_rows, p):
            continue
        xtx = np.asarray(r["xtx"], dtype=float).reshape(p, p)
        scale = max(float(np.trace(xtx)) / p, 1.0)
        beta = np.linalg.solve(xtx + ridge * scale * np.eye(p), np.asarray(r["xty"], dtype=float))
        out[str(float(r["__leaf"]))] = beta.tolist()
    return out


def _lr(p):
    def make(n_rows, n_features, n_classes):
        return C.LogisticRegression(regParam=p["reg"], elasticNetParam=1.0 if p["penalty"] == "l1" else 0.0,
                                    maxIter=p["max_iter"], family="multinomial")
    return make


def _ovr(base: str, p: dict):
    def make(n_rows, n_features, n_classes):
        if base == "svm":
            inner = C.LinearSVC(regParam=1.0 / (p.get("C", 1.0) * max(n_rows, 1)), maxIter=p.get("max_iter", 100))
        else:
            inner = C.GBTClassifier(maxIter=p["trees"], maxDepth=p["depth"], stepSize=p["shrinkage"],
                                    subsamplingRate=p["subsample"], seed=p.get("seed", 1))
        return C.OneVsRest(classifier=inner, parallelism=max(1, n_classes))
    return make


# Split criteria of the classification tree: Gini impurity, or information gain (entropy).
IMPURITY = {"gini": "gini", "information": "entropy", "entropy": "entropy"}


def learner(name: str, **overrides) -> Learner:
    """The learner called ``name`` with its default parameters, overridden by keyword."""
    defaults = LEARNER_DEFAULTS[name]
    p = {**defaults, **overrides}
    if name in ("naive_bayes", "naive_bayes_incremental"):
        return NaiveBayesLearner(name, "classifier", p)
    if name == "logistic_regression":
        return SparkMLLearner(name, "classifier", p, _lr(p), one_hot=True)
    if name == "decision_tree_classifier":
        return SparkMLLearner(name, "classifier", p, lambda **_: C.DecisionTreeClassifier(
            impurity=IMPURITY[p["impurity"]], maxDepth=p["max_depth"], minInstancesPerNode=p["min_leaf"], seed=p["seed"]))
    if name == "gradient_boosted_trees":
        return SparkMLLearner(name, "classifier", p, _ovr("gbt", p), output="raw_softmax")
    if name == "svm_classifier":
        return SparkMLLearner(name, "classifier", p, _ovr("svm", p), output="raw_softmax", one_hot=True, scale=True)
    if name == "one_vs_rest":
        base = p["base"]
        inner = {"trees": 100, "depth": 3, "shrinkage": 0.1, "subsample": 1.0} if base == "gbt" else {"C": 1.0}
        return SparkMLLearner(name, "classifier", p, _ovr(base, {**inner, **p}), output="raw_softmax",
                              one_hot=base == "svm", scale=base == "svm")
    if name == "mlp_classifier":
        def make(n_rows, n_features, n_classes):
            hidden = p["hidden"] if p["hidden"] is not None else max(1, (n_features + n_classes) // 2)
            return C.MultilayerPerceptronClassifier(layers=[n_features, hidden, n_classes], maxIter=p["max_iter"],
                                                    seed=p["seed"])
        return SparkMLLearner(name, "classifier", p, make, one_hot=True, scale=True)
    if name == "linear_regression":
        return SparkMLLearner(name, "regressor", p, lambda **_: R.LinearRegression(
            regParam=p["reg"], elasticNetParam=0.0, maxIter=p["max_iter"]), output="prediction", one_hot=True)
    if name == "decision_tree_regressor":
        return SparkMLLearner(name, "regressor", p, lambda **_: R.DecisionTreeRegressor(
            maxDepth=p["max_depth"], minInstancesPerNode=p["min_leaf"], seed=p["seed"]), output="prediction")
    from augury.operators import custom_learners

    return custom_learners.make(name, p)


LEARNER_DEFAULTS: dict[str, dict] = {
    "naive_bayes": {"numeric": "normal", "nominal_smoothing": 1},
    "naive_bayes_incremental": {"numeric": "normal", "nominal_smoothing": 1, "updateable": True},
    "logistic_regression": {"penalty": "l2", "reg": 1e-8, "max_iter": 100},
    "decision_tree_classifier": {"impurity": "gini", "max_depth": 10, "min_leaf": 2, "priors": None, "seed": 1},
    "random_forest_classifier": {"trees": 100, "features": "sqrt", "min_leaf": 1, "max_depth": 10, "seed": 1},
    "gradient_boosted_trees": {"trees": 100, "depth": 3, "shrinkage": 0.1, "subsample": 1.0, "seed": 1},
    "svm_classifier": {"C": 1.0, "kernel": "linear", "gamma": None, "degree": 3, "coef0": 0.0, "landmarks": 100,
                       "max_iter": 100},
    "one_vs_rest": {"base": "svm"},
    "mlp_classifier": {"hidden": None, "max_iter": 500, "seed": 1},
    "deep_network": {"layers": "relu:input", "optimizer": "adam", "learning_rate": 0.01, "epochs": 50,
                     "batch": 16, "loss": "log", "seed": 1},
    "xgb_classifier": {"rounds": 100, "depth": 6, "eta": 0.3, "reg_lambda": 1.0, "gamma": 0.0, "bins": 32},
    "linear_regression": {"reg": 1e-8, "max_iter": 100},
    "decision_tree_regressor": {"max_depth": 10, "min_leaf": 4, "leaf": "mean", "seed": 1},
    "random_forest_regressor": {"trees": 100, "features": "onethird", "max_depth": 10, "seed": 1},
    "svm_regressor": {"C": 1.0, "epsilon": 0.1, "kernel": "linear", "gamma": None, "degree": 3, "coef0": 0.0,
                      "landmarks": 100, "iterations": 200},
    "mlp_regressor": {"hidden": None, "decay": 1e-4, "max_iter": 500, "seed": 1},
    "xgb_regressor": {"rounds": 100, "depth": 6, "eta": 0.3, "reg_lambda": 1.0, "gamma": 0.0, "bins": 32},
}

CLASSIFIERS = [n for n in LEARNER_DEFAULTS if n not in (
    "linear_regression", "decision_tree_regressor", "random_forest_regressor", "svm_regressor", "mlp_regressor",
    "xgb_regressor")]


def load_ml_model(class_path: str, path: str):
    module, name = class_path.rsplit(".", 1)
    return getattr(importlib.import_module(module), name).load(path)


def label_priors(header: Header, labelled: DataFrame) -> list[float] | float:
    """Class priors (n_c + 1) / (n + K), or the mean label, of labelled encoded rows."""
    if header.is_classifier:
        k = len(header.class_domain)
        row = labelled.agg(*[F.count_if(F.col(Y) == c).alias(f"n{c}") for c in range(k)]).first()
        counts = [row[f"n{c}"] for c in range(k)]
        n = sum(counts)
        return [(c + 1.0) / (n + k) for c in counts]
    return labelled.agg(F.avg(Y)).first()[0]


def train(encoded: DataFrame, header: Header, lrn: Learner, priors=None) -> Model:
    """Fit ``lrn`` on the labelled rows and attach priors (computed if not given)."""
    labelled = encoded.filter(F.col(Y).isNotNull())
    model = lrn.fit(labelled, header)
    model.priors = priors if priors is not None else label_priors(header, labelled)
    return model


def feature_cols(header: Header) -> Sequence[str]:
    return [a.name for a in header.features]

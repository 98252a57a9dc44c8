"""Trees and logistic models for very many groups at once.

All groups are fitted together, a fixed number of Spark jobs whatever their number.
A tree grows level by level for every group from one histogram, keyed by group, node,
feature and bin.  A logistic model takes Newton steps from sums over blocks of rows.
So a group that holds a third of all rows is spread over many tasks, and only
model-sized sums of a group ever meet.  A group's model depends on its own rows only.

Each learner has ``fit(rows, folder)``, which gives a table with one model per group,
and ``predict(rows, models)``, which adds the class distribution ``__p``.  ``rows`` are
encoded (one double per feature of the header, null if missing) with the class index
in ``__y`` and the group in a column of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from augury.functions.hashing import uniform
from augury.functions.vectors import normalise, with_softmax
from augury.operators import grouped
from augury.operators import naive_bayes as nb
from augury.operators.metrics import P, Q, Y
from augury.operators.schema import NOMINAL, Header

# Rows of a group from which a tree's bins are taken, and rows that one block of a logistic fit holds.
BIN_SAMPLE = 10_000
BLOCK_ROWS = 8_192


@dataclass
class GroupLearner:
    header: Header
    group: str
    id_cols: Sequence[str]

    def fit(self, rows: DataFrame, folder: str) -> DataFrame:
        raise NotImplementedError

    def predict(self, rows: DataFrame, models: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _with_model(self, rows: DataFrame, models: DataFrame) -> DataFrame:
        """``rows`` with the columns of their group's model; rows of groups without one are left out."""
        return rows.join(models.withColumnRenamed(self.group, "__g"), F.col(self.group) == F.col("__g")).drop("__g")

    def _numeric(self) -> list[str]:
        return [a.name for a in self.header.features if a.kind != NOMINAL]


@dataclass
class GroupTrees(GroupLearner):
    """Classification trees with Gini splits.

    Numeric features are cut at quantiles of the group's rows (of a seeded sample, for
    groups above ``BIN_SAMPLE`` rows), nominal ones split off one value.  Missing
    values go with the lowest bin, or with the other values.
    """

    max_depth: int = 10
    min_leaf: int = 2
    bins: int = 32

    # A node has its split (feature -1 at a leaf), the place of its left child, which the right one follows, whether
    # it may still be split, and its rows per class.
    NODES = "feature array<int>, bin array<int>, left array<int>, open array<boolean>, counts array<double>"

    def _cuts(self, rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy(self.group).agg(F.count(F.lit(1)).alias("__n"))
        some = self._with_model(rows, sizes).where(uniform("bins", 1, *self.id_cols) * F.col("__n") <= BIN_SAMPLE)
        at = F.array(*[F.lit(i / self.bins) for i in range(self.bins)])
        cuts = [F.array_distinct(F.coalesce(F.percentile(c, at), F.array().cast("array<double>"))) for c in self._numeric()]
        root = F.from_json(F.lit('{"feature": [-1], "bin": [0], "left": [0], "open": [true], "counts": []}'), self.NODES)
        cuts = some.groupBy(self.group).agg(F.array(*cuts).cast("array<array<double>>").alias("cuts"))
        return cuts.withColumn("root", root).select(self.group, "cuts", "root.*")

    def _binned(self, rows: DataFrame) -> DataFrame:
        """Add ``__bins``: for each feature the number of cuts below its value, or the value's index; -1 if missing."""
        numeric = self._numeric()

        def bin_of(name: str) -> Column:
            x = F.col(name)
            if name not in numeric:
                return F.coalesce(x.cast("int"), F.lit(-1))
            cuts = F.element_at("cuts", numeric.index(name) + 1)
            return F.when(x.isNull(), -1).otherwise(F.size(F.filter(cuts, lambda c: c < x)))

        return rows.withColumn("__bins", F.array(*[bin_of(a.name) for a in self.header.features]))

    def _leaf(self, depth: int) -> Column:
        """The place of the row's node, ``depth`` levels down or at a leaf above."""
        nominal = F.array(*[F.lit(a.kind == NOMINAL) for a in self.header.features])

        def step(at: Column, _: Column) -> Column:
            feature, split = F.element_at("feature", at + 1), F.element_at("bin", at + 1)
            b, first = F.element_at("__bins", feature + 1), F.element_at("left", at + 1)
            left = F.when(F.element_at(nominal, feature + 1), b == split).otherwise(b <= split)
            return F.when(feature < 0, at).when(left, first).otherwise(first + 1)

        return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0), step) if depth else F.lit(0)

    def fit(self, rows: DataFrame, folder: str) -> DataFrame:
        spark, k = rows.sparkSession, len(self.header.class_domain)
        self._cuts(rows).write.parquet(f"{folder}/level0")
        trees = spark.read.parquet(f"{folder}/level0")
        self._binned(self._with_model(rows, trees)).select(self.group, Y, "__bins").write.parquet(f"{folder}/rows")
        binned = spark.read.parquet(f"{folder}/rows")
        for depth in range(self.max_depth):
            placed = self._with_model(binned, trees.drop("cuts", "counts")).withColumn("node", self._leaf(depth))
            growing = placed.where(F.element_at("open", F.col("node") + 1))
            cells = growing.select(self.group, "node", Y, F.posexplode("__bins").alias("at", "b"))
            counts = F.array(*[F.count_if(F.col(Y) == c).cast("double") for c in range(k)]).alias("n")
            histogram = cells.groupBy(self.group, "node", "at", "b").agg(counts)
            # At most 2^depth nodes with their bins: model-sized, however many rows the group has.
            histogram = histogram.groupBy(self.group).agg(F.array_sort(F.collect_list(F.struct("node", "at", "b", "n"))).alias("h"))
            flat = histogram.select(self.group, *[F.col(f"h.{c}").alias(f"h_{c}") for c in ("node", "at", "b")], F.flatten("h.n").alias("h_n"))
            trees.join(flat, self.group, "left").mapInPandas(self._grow(depth), trees.schema).write.parquet(f"{folder}/level{depth + 1}")
            trees = spark.read.parquet(f"{folder}/level{depth + 1}")
            if trees.where(F.exists("open", lambda o: o)).isEmpty():
                break
        return trees

    def _grow(self, depth: int):
        """Split the open nodes of each group's tree by their histogram."""
        k, least, last = len(self.header.class_domain), self.min_leaf, depth + 1 == self.max_depth
        nominal = np.array([a.kind == NOMINAL for a in self.header.features])

        def grown(tree: dict, node: np.ndarray, feature: np.ndarray, bins: np.ndarray, counts: np.ndarray) -> dict:
            starts = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (feature[1:] != feature[:-1])])
            part = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(node)]))
            total = np.add.reduceat(counts, starts)[part]
            below = np.cumsum(counts, axis=0)
            left = np.where(nominal[feature][:, None], counts, below - (below[starts] - counts[starts])[part])
            right = total - left
            n, a, b = total.sum(axis=1), left.sum(axis=1), right.sum(axis=1)
            # How much a split lowers the Gini impurity.
            purity = (left**2).sum(axis=1) / np.maximum(a, 1) + (right**2).sum(axis=1) / np.maximum(b, 1)
            gain = np.where((a >= least) & (b >= least), (purity - (total**2).sum(axis=1) / n) / n, 0)
            new = {c: list(tree[c]) for c in ("feature", "bin", "left", "open")}
            held = list(np.reshape(tree["counts"], (-1, k))) or [total[0]]
            firsts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            for start, end in zip(firsts, np.r_[firsts[1:], len(node)]):
                best, at = start + gain[start:end].argmax(), node[start]
                new["open"][at] = False
                if gain[best] > 1e-9:
                    new["feature"][at], new["bin"][at], new["left"][at] = feature[best], bins[best], len(held)
                    for side in (left[best], right[best]):
                        held.append(side)
                        may_grow = not last and np.count_nonzero(side) > 1 and side.sum() >= 2 * least
                        for c, v in (("feature", -1), ("bin", 0), ("left", 0), ("open", bool(may_grow))):
                            new[c].append(v)
            return {**tree, **new, "counts": np.concatenate(held)}

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                names = [c for c in frame.columns if not c.startswith("h_")]
                rows = []
                for r in frame.to_dict("records"):
                    tree = {c: r[c] for c in names}
                    if r["h_node"] is not None:
                        tree = grown(tree, r["h_node"], r["h_at"], r["h_b"], np.reshape(r["h_n"], (-1, k)))
                    rows.append(tree)
                yield pd.DataFrame(rows, columns=names)

        return run

    def predict(self, rows: DataFrame, models: DataFrame) -> DataFrame:
        scored = self._binned(self._with_model(rows, models)).withColumn("__node", self._leaf(self.max_depth))
        k = len(self.header.class_domain)
        own = F.slice("counts", F.col("__node") * k + 1, k)
        return scored.withColumn(P, normalise(own)).drop("cuts", "feature", "bin", "left", "open", "counts", "__bins", "__node")


@dataclass
class GroupLogistic(GroupLearner):
    """Multinomial logistic regression with a small ridge penalty, by Newton steps.

    Numeric features are scaled by the group's own mean and deviation, which also
    stand in for missing values; a missing nominal value has no indicator.
    """

    penalty: float = 1e-3
    max_steps: int = 50

    def _scales(self, rows: DataFrame) -> DataFrame:
        names = self._numeric()
        sizes = F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")
        means = F.array(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in names]).cast("array<double>")
        spread = F.array(*[F.coalesce(F.stddev_pop(c), F.lit(0.0)) for c in names]).cast("array<double>")
        return rows.groupBy(self.group).agg(means.alias("means"), spread.alias("spread"), sizes)

    def _inputs(self) -> Column:
        names, out = self._numeric(), [F.lit(1.0)]
        for a in self.header.features:
            x = F.col(a.name)
            if a.kind == NOMINAL:
                out += [F.when(x == float(j), 1.0).otherwise(0.0) for j in range(len(a.domain or []))]
            else:
                i = names.index(a.name) + 1
                sd = F.element_at("spread", i)
                out.append(F.coalesce(F.when(sd > 1e-12, (x - F.element_at("means", i)) / sd), F.lit(0.0)))
        return F.array(*out)

    def fit(self, rows: DataFrame, folder: str) -> DataFrame:
        spark, k = rows.sparkSession, len(self.header.class_domain)
        width = 1 + len(self._numeric()) + sum(len(a.domain or []) for a in self.header.features if a.kind == NOMINAL)
        self._scales(rows).write.parquet(f"{folder}/scales")
        scales = spark.read.parquet(f"{folder}/scales")
        block = F.floor(uniform("blocks", 1, *self.id_cols) * F.col("blocks")).alias("block")
        inputs = self._with_model(rows, scales).select(self.group, block, F.col(Y).cast("int").alias("y"), self._inputs().alias("x"))
        packed = inputs.groupBy(self.group, "block").agg(F.collect_list(F.struct("y", "x")).alias("rows"))
        packed.select(self.group, F.col("rows.y").alias("y"), F.flatten("rows.x").alias("x")).write.parquet(f"{folder}/blocks")
        blocks = spark.read.parquet(f"{folder}/blocks")

        size = k * width
        zeros = F.array_repeat(F.lit(0.0), size)
        state = scales.select(self.group, zeros.alias("weights"), zeros.alias("step"), F.lit(float("inf")).alias("loss"), F.lit(False).alias("done"))
        summed = f"{self.group} {dict(rows.dtypes)[self.group]}, part int, sums array<double>"
        nothing = F.array_repeat(F.lit(0.0), 2 + k + size + size * size)
        for step in range(self.max_steps):
            moving = state.where("not done").select(self.group, "weights")
            sums = self._with_model(blocks, moving).mapInPandas(self._slopes(k, width), summed)
            # Sums of many tasks are added in two rounds, so that no task gets those of all.
            for by in ([self.group, "part"], [self.group]):
                added = F.reduce(F.collect_list("sums"), nothing, lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
                sums = sums.groupBy(*by).agg(added.alias("sums"))
            state.join(sums, self.group, "left").mapInPandas(self._newton(k, width), state.schema).write.parquet(f"{folder}/step{step}")
            state = spark.read.parquet(f"{folder}/step{step}")
            if state.where("not done").isEmpty():
                break
        return self._with_model(scales.select(self.group, "means", "spread"), state.select(self.group, "weights"))

    def _slopes(self, k: int, width: int):
        """Row count, loss, gradient and curvature of each group, summed over the blocks of a task."""
        group = self.group

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            part = int(np.sqrt(TaskContext.get().partitionId()))
            sums: dict = {}
            for frame in frames:
                for name, y, x, w in zip(frame[group], frame["y"], frame["x"], frame["weights"]):
                    x, y = np.asarray(x).reshape(-1, width), np.asarray(y)
                    scores = x @ np.asarray(w).reshape(k, width).T
                    scores -= scores.max(axis=1, keepdims=True)
                    p = np.exp(scores)
                    p /= p.sum(axis=1, keepdims=True)
                    hit = np.eye(k)[y]
                    curve = np.empty((k, width, k, width))
                    for i in range(k):
                        for j in range(k):
                            curve[i, :, j] = (x * (p[:, i] * ((i == j) - p[:, j]))[:, None]).T @ x
                    loss = -np.log(np.maximum(p[np.arange(len(y)), y], 1e-300)).sum()
                    own = np.concatenate([[len(y), loss], hit.sum(axis=0), ((p - hit).T @ x).ravel(), curve.ravel()])
                    sums[name] = sums[name] + own if name in sums else own
                if len(sums) > 1000:
                    yield pd.DataFrame({group: list(sums), "part": part, "sums": list(sums.values())})
                    sums = {}
            if sums:  # Arrow can't tell the types of a frame without rows
                yield pd.DataFrame({group: list(sums), "part": part, "sums": list(sums.values())})

        return run

    def _newton(self, k: int, width: int):
        """Take each group's next step; a step that raised the loss is halved instead."""
        size = k * width

        def move(s: dict) -> dict:
            w, step, all_ = np.array(s["weights"]), s["step"], s.pop("sums")
            if all_ is None:
                return s
            n, classes = all_[0], all_[2 : 2 + k]
            if np.count_nonzero(classes) == 1:  # the only class of the group
                w[:] = 0
                w[classes.argmax() * width] = 50
                return {**s, "weights": w, "done": True}
            loss = all_[1] / n + self.penalty / 2 * (w @ w)
            if loss > s["loss"] + 1e-12:
                step = step / 2
                return {**s, "weights": w - step, "step": step, "done": bool(np.abs(step).max() < 1e-8)}
            slope = all_[2 + k : 2 + k + size] / n + self.penalty * w
            curve = all_[2 + k + size :].reshape(size, size) / n + self.penalty * np.eye(size)
            step = -np.linalg.solve(curve, slope)
            return {**s, "weights": w + step, "step": step, "loss": loss, "done": bool(np.abs(step).max() < 1e-6)}

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield pd.DataFrame([move(s) for s in frame.to_dict("records")], columns=frame.columns.drop("sums"))

        return run

    def predict(self, rows: DataFrame, models: DataFrame) -> DataFrame:
        k = len(self.header.class_domain)
        scored = self._with_model(rows, models).withColumn("__x", self._inputs())
        width = F.size("__x")

        def score(c: int) -> Column:
            products = F.zip_with(F.slice("weights", width * c + 1, width), "__x", lambda w, x: w * x)
            return F.aggregate(products, F.lit(0.0), lambda total, v: total + v)

        return with_softmax(scored, F.array(*[score(c) for c in range(k)]), k, P).drop("means", "spread", "weights", "__x")


@dataclass
class GroupNaiveBayes(GroupLearner):
    """Naive Bayes for mixed data; a group's domains are the values in its rows."""

    def fit(self, rows: DataFrame, folder: str) -> DataFrame:
        seen = nb.seen_values(rows, self.header, [self.group])
        grouped.fit_group_models(rows, self.header, [self.group], seen).write.parquet(f"{folder}/statistics")
        return rows.sparkSession.read.parquet(f"{folder}/statistics")

    def predict(self, rows: DataFrame, models: DataFrame) -> DataFrame:
        return grouped.score_with_group_models(rows, models, self.header, [self.group]).drop(Q)


GROUP_LEARNERS = {"decision_tree": GroupTrees, "logistic_regression": GroupLogistic, "naive_bayes": GroupNaiveBayes}


def group_learner(name: str, header: Header, group: str, id_cols: Sequence[str], **settings) -> GroupLearner:
    """The learner called ``name`` for one model per value of column ``group``."""
    if name not in GROUP_LEARNERS:
        raise ValueError(f"no learner {name!r} for groups; there are {', '.join(GROUP_LEARNERS)}")
    return GROUP_LEARNERS[name](header, group, id_cols, **settings)

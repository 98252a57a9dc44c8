"""Association rules and clustering on DataFrames.

Rules come from Spark's parallel FP-growth; their counts are re-joined from
the frequent itemsets so that every measure is computed exactly from integer
counts.  Clusterers scale and impute their inputs with statistics from one
aggregation and start from the centres or components that ``pyspark.ml`` chooses.
They iterate over cached blocks of points: tasks sum up their points, and the driver
moves the centres or components.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.functions.vectors import argmax

FEATURES = "__features"
# How far a resting centre may still move.
AT_REST = 1e-9
# Added to every density, so that points far from all components have memberships too.
EPSILON = 2.0**-52
# Points whose intermediate results stay in a processor's cache.
POINTS_AT_ONCE = 2000


def association_rules(
    df: DataFrame, items_col: str, min_support: float = 0.01, min_confidence: float = 0.5
) -> DataFrame:
    """One row per rule X -> {y}: premise, consequence, support_count, support, confidence, lift, leverage, conviction.

    Transactions are the rows with a non-null item list (empty lists count);
    items are compared exactly and counted once per transaction.  A rule needs
    ``support_count >= min_support * n`` and ``confidence >= min_confidence``.
    Conviction is null when confidence is 1.
    """
    tx = df.filter(F.col(items_col).isNotNull()).select(F.array_distinct(F.col(items_col)).alias("items")).persist()
    n = tx.count()
    if n == 0:
        schema = ("premise array<string>, consequence array<string>, support_count bigint, support double, "
                  "confidence double, lift double, leverage double, conviction double")
        return df.sparkSession.createDataFrame([], schema)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(tx)
    freq = model.freqItemsets.select(F.array_sort("items").alias("__set"), F.col("freq").cast("long").alias("__count"))
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("premise"), F.col("consequent").alias("consequence")
    )
    with_xy = rules.join(
        freq.withColumnRenamed("__count", "support_count"),
        F.array_sort(F.concat(F.col("premise"), F.col("consequence"))) == F.col("__set"),
    ).drop("__set")
    with_x = with_xy.join(freq.withColumnRenamed("__count", "__cx"), F.col("premise") == F.col("__set")).drop("__set")
    with_y = with_x.join(freq.withColumnRenamed("__count", "__cy"), F.col("consequence") == F.col("__set")).drop("__set")
    nn = float(n)
    support = F.col("support_count") / nn
    confidence = F.col("support_count") / F.col("__cx")
    p_y = F.col("__cy") / nn
    out = with_y.select(
        "premise", "consequence", "support_count",
        support.alias("support"),
        confidence.alias("confidence"),
        F.try_divide(confidence, p_y).alias("lift"),
        (support - (F.col("__cx") / nn) * p_y).alias("leverage"),
        F.when(confidence < 1.0, F.try_divide(1.0 - p_y, 1.0 - confidence)).alias("conviction"),
    )
    return out.filter((F.col("support_count") >= min_support * n) & (F.col("confidence") >= min_confidence))


@dataclass
class Scaling:
    """Min-max scaling to [0, 1] with missing values (null, NaN) replaced by the feature's mean."""

    columns: list[str]
    low: list[float]
    high: list[float]
    mean: list[float]

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @staticmethod
    def from_json(text: str) -> "Scaling":
        return Scaling(**json.loads(text))

    def scaled(self) -> list[Column]:
        out = []
        for c, lo, hi, mu in zip(self.columns, self.low, self.high, self.mean):
            x = F.col(c).cast("double")
            x = F.when(x.isNull() | F.isnan(x), F.lit(mu)).otherwise(x)
            span = hi - lo
            out.append(((x - F.lit(lo)) / F.lit(span)) if span > 0 else F.lit(0.0))
        return out


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> Scaling:
    """Minimum, maximum and mean of every column's non-missing values, in one aggregation."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        ok = F.when(~F.isnan(x), x)
        aggs += [F.min(ok).alias(f"lo_{c}"), F.max(ok).alias(f"hi_{c}"), F.avg(ok).alias(f"mu_{c}")]
    r = df.agg(*aggs).first()

    def val(v) -> float:
        return float(v) if v is not None else 0.0

    return Scaling(list(columns), [val(r[f"lo_{c}"]) for c in columns], [val(r[f"hi_{c}"]) for c in columns],
                   [val(r[f"mu_{c}"]) for c in columns])


def with_features(df: DataFrame, scaling: Scaling) -> DataFrame:
    names = [f"__s{i}" for i in range(len(scaling.columns))]
    staged = df.select("*", *[c.alias(n) for c, n in zip(scaling.scaled(), names)])
    return VectorAssembler(inputCols=names, outputCol=FEATURES).transform(staged).drop(*names)


def packed_points(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Scaled inputs as blocks of many points, one input after the other, which tasks read without converting values."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary())], names=["points"])

    return df.select(*[c.alias(f"s{i}") for i, c in enumerate(scaling.scaled())]).mapInArrow(pack, "points binary")


def sum_over_points(packed: DataFrame, width: int, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``sums`` of every block, an array of one shape, added up over all blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for block in batch.column(0).to_pylist():
                x = np.frombuffer(block).reshape(width, -1).T
                for i in range(0, len(x), POINTS_AT_ONCE):
                    total = total + sums(x[i:i + POINTS_AT_ONCE])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([list(total.shape)], pa.list_(pa.int64()))], names=["total", "shape"])

    return sum(np.frombuffer(r.total).reshape(r["shape"]) for r in packed.mapInArrow(run, "total binary, shape array<long>").collect())


@dataclass
class KMeansClusters:
    """The centres of a fitted k-means, in scaled inputs."""

    centres: list[list[float]]

    def clusterCenters(self) -> list[np.ndarray]:
        return [np.array(c) for c in self.centres]


def sums_by_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per centre, the number of points nearest to it (ties to the lower index) and their sums."""
    nearest = np.argmin([((x - c) ** 2).sum(axis=1) for c in centres], axis=0)
    return np.stack([np.bincount(nearest, w, len(centres)) for w in (None, *x.T)], axis=1)


def fit_kmeans(df: DataFrame, columns: Sequence[str], k: int, seed: int = 1) -> tuple[Scaling, KMeansClusters]:
    """k-means on min-max scaled inputs, iterated until the centres rest."""
    scaling = fit_scaling(df, columns)
    staged = with_features(df, scaling).select(FEATURES).persist()
    centres = np.array(KMeans(k=k, seed=seed, maxIter=0, featuresCol=FEATURES).fit(staged).clusterCenters())
    staged.unpersist()
    packed, moved = packed_points(df, scaling).persist(), np.inf
    while moved > AT_REST:
        sums = sum_over_points(packed, len(columns), lambda x, centres=centres: sums_by_centre(x, centres))
        # a centre without points stays
        after = np.where(sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), centres)
        moved, centres = np.sqrt(((after - centres) ** 2).sum(axis=1)).max(), after
    packed.unpersist()
    return scaling, KMeansClusters(centres.tolist())


def assign_clusters(df: DataFrame, scaling: Scaling, model: KMeansClusters, out: str = "cluster") -> DataFrame:
    return Centres(scaling, model.centres, []).assign(df, out)


@dataclass
class Mixture:
    """Gaussian components: their weights, means and covariances, in scaled inputs."""

    weights: list[float]
    means: list[list[float]]
    covariances: list[list[list[float]]]

    def density(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that gives the weighted density of each component at each point.

        A direction in which a component has no spread doesn't count.
        """
        k, d = np.shape(self.means)
        turn, heights = np.zeros((d, k * d)), np.empty(k)
        for i, cov in enumerate(self.covariances):
            size, axes = np.linalg.eigh(np.array(cov))
            wide = size > EPSILON * size.max() * d
            if not wide.any():
                raise ValueError("a component of the mixture has no spread in any direction")
            turn[:, i * d:(i + 1) * d][:, wide] = axes[:, wide] / np.sqrt(size[wide])
            heights[i] = self.weights[i] * np.exp(-0.5 * (d * np.log(2 * np.pi) + np.log(size[wide]).sum()))
        shift = np.concatenate([np.array(m) @ turn[:, i * d:(i + 1) * d] for i, m in enumerate(self.means)])

        def density(x: np.ndarray) -> np.ndarray:
            # Points run along the last axis, where arrays are long.
            z = turn.T @ x.T - shift[:, None]
            return (EPSILON + heights[:, None] * np.exp(-0.5 * (z * z).reshape(k, d, -1).sum(axis=1))).T

        return density


def sums_by_component(x: np.ndarray, density: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Per component, its share of the points, of their sums and of their products; and in a last row the log-likelihood."""
    p, columns = density(x).T, x.T
    total = p.sum(axis=0)
    terms = np.concatenate([np.ones((1, len(x))), columns, *(c * columns for c in columns)])
    last = np.zeros((1, len(terms)))
    last[0, 0] = np.log(total).sum()
    return np.concatenate([p / total @ terms.T, last])


def fit_mixture(df: DataFrame, columns: Sequence[str], k: int, seed: int = 1) -> tuple[Scaling, Mixture]:
    """Gaussian mixture on min-max scaled inputs, iterated until the likelihood stops rising.

    It has stopped when an iteration adds less than 1e-6 to a row's mean log-likelihood.
    """
    scaling, d = fit_scaling(df, columns), len(columns)
    staged = with_features(df, scaling).select(FEATURES).persist()
    n = staged.count()
    start = GaussianMixture(k=k, seed=seed, maxIter=0, featuresCol=FEATURES).fit(staged)
    laws = start.gaussians
    model = Mixture(list(start.weights), [g.mean.toArray().tolist() for g in laws], [g.cov.toArray().tolist() for g in laws])
    staged.unpersist()
    packed, before, likelihood = packed_points(df, scaling).persist(), -np.inf, None
    while likelihood is None or abs(likelihood - before) > 1e-6 * max(n, 1):
        before = -np.inf if likelihood is None else likelihood
        sums = sum_over_points(packed, d, lambda x, density=model.density(): sums_by_component(x, density))
        likelihood, share = sums[-1, 0], sums[:-1, 0]
        means = sums[:-1, 1:d + 1] / share[:, None]
        products = sums[:-1, d + 1:].reshape(-1, d, d) / share[:, None, None]
        model = Mixture((share / share.sum()).tolist(), means.tolist(), (products - means[:, :, None] * means[:, None, :]).tolist())
    packed.unpersist()
    return scaling, model


def memberships(df: DataFrame, scaling: Scaling, model: Mixture) -> DataFrame:
    """Rows plus ``memberships`` (k probabilities), ``cluster`` (their argmax, ties low) and ``max_membership``."""
    density = model.density()

    @F.pandas_udf("array<double>")
    def shares(*inputs: pd.Series) -> pd.Series:
        p = density(np.column_stack(inputs))
        return pd.Series(list(p / p.sum(axis=1, keepdims=True)))

    scored = df.withColumn("memberships", shares(*scaling.scaled()))
    return scored.withColumn("cluster", argmax(F.col("memberships"))).withColumn("max_membership", F.array_max("memberships"))


def save_clusterer(spark: SparkSession, scaling: Scaling, model: KMeansClusters | Mixture, path: str) -> str:
    for name, text in (("model", json.dumps(model.__dict__)), ("scaling", scaling.to_json())):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{path}/{name}")
    return path


def load_kmeans(spark: SparkSession, path: str) -> tuple[Scaling, KMeansClusters]:
    model, scaling = (spark.read.text(f"{path}/{name}", wholetext=True).first()[0] for name in ("model", "scaling"))
    return Scaling.from_json(scaling), KMeansClusters(**json.loads(model))


@dataclass
class Centres:
    """k-means centres with the number of rows behind each, so that they can keep learning."""

    scaling: Scaling
    centres: list[list[float]]
    counts: list[int]

    def distances(self) -> list[Column]:
        xs = self.scaling.scaled()
        return [sum(((x - F.lit(c)) * (x - F.lit(c)) for x, c in zip(xs, centre)), F.lit(0.0))
                for centre in self.centres]

    def assign(self, df: DataFrame, out: str = "cluster") -> DataFrame:
        """Rows plus the index of their nearest centre (ties to the lower index)."""
        d = F.array(*self.distances())
        return df.withColumn(out, (F.array_position(d, F.array_min(d)) - 1).cast("int"))


def centres_of(scaling: Scaling, model: KMeansClusters, df: DataFrame) -> Centres:
    counts = {r[0]: r[1] for r in assign_clusters(df, scaling, model).groupBy("cluster").count().collect()}
    centres = [[float(v) for v in c] for c in model.clusterCenters()]
    return Centres(scaling, centres, [int(counts.get(i, 0)) for i in range(len(centres))])


def update_centres(current: Centres, batch: DataFrame) -> Centres:
    """Score a batch, then move each centre to the mean of its earlier rows and the batch rows it won.

    One aggregation per batch; the result equals k-means sums over all rows
    seen, with every row assigned on arrival.
    """
    k = len(current.centres)
    xs = current.scaling.scaled()
    assigned = current.assign(batch, "__c")
    sums = assigned.groupBy("__c").agg(F.count(F.lit(1)).alias("n"), *[F.sum(x).alias(f"s{j}") for j, x in enumerate(xs)])
    by_cluster = {r["__c"]: r for r in sums.collect()}
    centres, counts = [], []
    for i in range(k):
        old_n = current.counts[i]
        r = by_cluster.get(i)
        if r is None:
            centres.append(current.centres[i])
            counts.append(old_n)
            continue
        n = old_n + r["n"]
        centres.append([(c * old_n + r[f"s{j}"]) / n for j, c in enumerate(current.centres[i])])
        counts.append(n)
    return Centres(current.scaling, centres, counts)


def save_centres(spark: SparkSession, clusterer: Centres, path: str) -> str:
    """Write centres, row counts and scaling as one JSON text below ``path``, which must not exist yet."""
    text = json.dumps({"scaling": clusterer.scaling.__dict__, "centres": clusterer.centres, "counts": clusterer.counts})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    return path


def load_centres(spark: SparkSession, path: str) -> Centres:
    """The clusterer that :func:`save_centres` wrote, ready to go on learning."""
    d = json.loads(spark.read.text(path, wholetext=True).first()[0])
    return Centres(Scaling(**d["scaling"]), d["centres"], d["counts"])

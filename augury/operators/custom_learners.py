"""Learners ``pyspark.ml`` lacks: second-order boosted trees, epsilon-insensitive
support-vector regression, multi-layer perceptron regression and user-defined
dense networks; and random forests that grow all trees at once (``forests``).

Training data is imputed and scaled by statistics of the training rows, then
sharded into a bounded number of partitions (about one per core).

* Networks and the support-vector regressor learn by *parameter averaging*:
  each epoch is one Spark job in which every shard runs mini-batch Adam from
  the current parameters through its rows; the driver averages the shards'
  parameters weighted by their row counts.  Only parameters travel.  A task takes
  the steps of several shards at once, each with parameters of its own.
* Boosted trees grow level by level: per level one job sums gradient and
  hessian histograms per (class, node, feature, bin), and the driver picks splits
  from the histogram.  Margins are cached once a round and the lineage is cut with
  ``checkpoint()`` every few rounds.

Scoring is an Arrow-batched pandas UDF over the feature array.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from augury.operators.learners import Learner, Model, Prep, feature_array, feature_names, fit_prep
from augury.operators.metrics import P, Y
from augury.operators.schema import Header
from augury.session import ensure_checkpoint_dir

X = "__x"
CHECKPOINT_EVERY = 10
# Up to so many rows are looked at one by one for split candidates.
EXACT_ROWS = 10_000
# Rows per shard, and the fewest shards; neither depends on the machines at hand.
SHARD_ROWS = 100_000
LEAST_SHARDS = 8
# Shards that one task trains side by side; this changes the speed, not the result.
SHARDS_TOGETHER = 8


def stage_training(encoded: DataFrame, header: Header, prep: Prep) -> DataFrame:
    """Labelled rows as (``__x`` feature array, ``__y``), sharded and cached.

    A hash of the row decides its shard and its place in it, so training gives the
    same result on any number of cores.
    """
    rows = encoded.filter(F.col(Y).isNotNull()).select(feature_array(header, prep).alias(X),
                                                       F.col(Y).cast("double").alias(Y))
    shards = max(LEAST_SHARDS, math.ceil(rows.count() / SHARD_ROWS))
    place = F.xxhash64(F.to_json(X), Y)
    return rows.withColumn("__place", place).repartition(shards, "__place").sortWithinPartitions("__place").drop("__place").persist()


def _features_array(header: Header, prep: Prep):
    return feature_array(header, prep)


def _matrix(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    if len(pdf) == 0:
        return np.zeros((0, 0)), np.zeros(0)
    return np.stack(pdf[X].to_numpy()).astype(float), pdf[Y].to_numpy(dtype=float)


# ---------------------------------------------------------------- dense networks
ACTIVATIONS = {
    "relu": (lambda z: np.maximum(z, 0.0), lambda z, a: (z > 0).astype(float)),
    "logistic": (lambda z: 1.0 / (1.0 + np.exp(-z)), lambda z, a: a * (1.0 - a)),
    "tanh": (np.tanh, lambda z, a: 1.0 - a * a),
    "identity": (lambda z: z, lambda z, a: np.ones_like(z)),
}


def init_network(sizes: list[int], seed: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        params.append(rng.normal(0.0, math.sqrt(2.0 / (a + b)), size=(a, b)))
        params.append(np.zeros(b))
    return params


def forward(params: list[np.ndarray], x: np.ndarray, hidden: list[str]) -> tuple[list, list]:
    zs, acts = [], [x]
    a = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        z = a @ params[2 * i] + params[2 * i + 1][..., None, :]
        zs.append(z)
        a = ACTIVATIONS[hidden[i]][0](z) if i < n_layers - 1 else z
        acts.append(a)
    return zs, acts


def softmax_rows(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def network_gradients(params, x, y, loss: str, hidden: list[str], decay: float, k: int):
    """Loss and gradients of a dense network for one mini-batch, or for one of each shard along the first axis."""
    zs, acts = forward(params, x, hidden)
    out = acts[-1]
    m = max(x.shape[-2], 1)
    if loss == "log":
        p = softmax_rows(out)
        onehot = np.eye(k)[y.astype(int)]
        value = -np.sum(onehot * np.log(np.clip(p, 1e-12, 1.0)), axis=(-2, -1)) / m
        delta = (p - onehot) / m
    elif loss == "hinge":
        onehot = np.eye(k)[y.astype(int)] * 2 - 1
        margin = 1 - onehot * out
        value = np.sum(np.maximum(margin, 0), axis=(-2, -1)) / m
        delta = np.where(margin > 0, -onehot, 0.0) / m
    else:
        diff = out[..., 0] - y
        value = np.mean(diff ** 2, axis=-1) / 2
        delta = (diff / m)[..., None]
    grads = [None] * len(params)
    for i in reversed(range(len(params) // 2)):
        grads[2 * i] = acts[i].swapaxes(-1, -2) @ delta + decay * params[2 * i]
        grads[2 * i + 1] = delta.sum(axis=-2)
        if i > 0:
            delta = (delta @ params[2 * i].swapaxes(-1, -2)) * ACTIVATIONS[hidden[i - 1]][1](zs[i - 1], acts[i])
    if decay:
        value = value + 0.5 * decay * sum(np.sum(w ** 2, axis=(-2, -1)) for w in params[::2])
    return value, grads


def svr_gradients(params, x, y, c: float, epsilon: float, n_total: int):
    """Epsilon-insensitive loss (times C) plus the L2 penalty spread over the rows."""
    w, b = params
    f = (x @ w[..., None])[..., 0] + b[..., None]
    r = f - y
    outside = np.abs(r) > epsilon
    m = max(x.shape[-2], 1)
    value = c * np.sum(np.maximum(np.abs(r) - epsilon, 0), axis=-1) / m + 0.5 * np.sum(w * w, axis=-1) / n_total
    s = np.where(outside, np.sign(r), 0.0) * c / m
    return value, [(s[..., None, :] @ x)[..., 0, :] + w / n_total, s.sum(axis=-1)]


def adam_epoch(params, x, y, grad_fn, lr: float, batch: int, seed: int):
    """One pass of mini-batch Adam over a shard; returns parameters and the mean loss."""
    flat = _flatten(params).astype(float)[None]
    shapes = [p.shape for p in params]
    loss = adam_side_by_side(flat, shapes, [(x, y)], grad_fn, lr, batch, seed)
    return _unflatten(flat, shapes, 0), float(loss[0])


def adam_side_by_side(flat: np.ndarray, shapes, shards: list[tuple[np.ndarray, np.ndarray]], grad_fn, lr: float, batch: int, seed: int) -> np.ndarray:
    """One pass of mini-batch Adam over every shard, each from and into its own row of ``flat``; returns the mean losses.

    Shards don't see each other.  They come with the longest first, so that those with
    a full batch left are always the first ones and take their steps in one operation.
    """
    full = np.array([len(x) // batch for x, _ in shards])
    xs = np.empty((len(shards), full[0] * batch, shards[0][0].shape[1]))
    ys, rest = np.empty(xs.shape[:2]), []
    for i, (x, y) in enumerate(shards):
        order, n = np.random.default_rng(seed).permutation(len(x)), full[i] * batch
        xs[i, :n], ys[i, :n] = x[order[:n]], y[order[:n]]
        rest.append((x[order[n:]], y[order[n:]]))
    m, v = np.zeros_like(flat), np.zeros_like(flat)
    b1, b2, eps = 0.9, 0.999, 1e-8
    total = np.zeros(len(shards))

    def step(rows, params, x, y, steps: int) -> None:
        # All parameters of a shard lie in one row, so that a step updates them at once; ``params`` are views of it.
        value, grads = grad_fn(params, x, y)
        g = _flatten(grads) if x.ndim == 2 else np.concatenate([a.reshape(len(x), -1) for a in grads], axis=1)
        total[rows] += value
        m[rows] = b1 * m[rows] + (1 - b1) * g
        v[rows] = b2 * v[rows] + (1 - b2) * g * g
        flat[rows] -= lr * (m[rows] / (1 - b1 ** steps)) / (np.sqrt(v[rows] / (1 - b2 ** steps)) + eps)

    done = 0
    for active in range(len(shards), 0, -1):
        rows = 0 if active == 1 else slice(0, active)
        params = _unflatten(flat, shapes, rows)
        for t in range(done, full[active - 1]):
            at = slice(t * batch, (t + 1) * batch)
            step(rows, params, xs[rows, at], ys[rows, at], t + 1)
        done = full[active - 1]
    for i, (x, y) in enumerate(rest):
        if len(x):
            step(i, _unflatten(flat, shapes, i), x, y, full[i] + 1)
    return total / np.maximum([-(-len(x) // batch) for x, _ in shards], 1)


def _flatten(params) -> np.ndarray:
    return np.concatenate([np.ravel(p) for p in params]) if params else np.zeros(0)


def _unflatten(flat: np.ndarray, shapes, rows=...) -> list[np.ndarray]:
    """Views of the parameters in a vector, or in the chosen ``rows`` of a matrix with a vector per shard."""
    out, pos, flat = [], 0, flat[rows]
    for s in shapes:
        size = int(np.prod(s)) if len(s) else 1
        out.append(flat[..., pos:pos + size].reshape((*flat.shape[:-1], *s)))
        pos += size
    return out


def averaged_training(staged: DataFrame, params: list[np.ndarray], make_grad, epochs: int, lr: float, batch: int,
                      seed: int, local_epochs: int = 1, tol: float = 1e-4, patience: int = 5) -> list[np.ndarray]:
    """Periodic parameter averaging over shards.

    Each Spark job runs ``local_epochs`` passes of mini-batch Adam on every
    shard from the current parameters, then the shards' parameters are
    averaged by row count.  Stops after ``epochs`` passes in all, or when the
    mean training loss has not improved by ``tol`` (relative) for ``patience``
    averaging steps.
    """
    shapes = [p.shape for p in params]
    best, stall = math.inf, 0
    rounds = max(1, math.ceil(epochs / local_epochs))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if frames := [b for b in batches if len(b)]:
            x, y = _matrix(pd.concat(frames, ignore_index=True))
            yield pd.DataFrame({"x": [x.tobytes()], "y": [y.tobytes()]})

    packed = staged.mapInPandas(pack, "x binary, y binary").withColumn("shard", F.spark_partition_id()).persist()
    shards, cores = packed.count(), staged.sparkSession.sparkContext.defaultParallelism
    tasks = min(shards, cores * math.ceil(shards / (cores * SHARDS_TOGETHER)))
    dealt = packed.coalesce(max(tasks, 1))
    for r in range(rounds):
        flat = _flatten(params)
        passes = min(local_epochs, epochs - r * local_epochs)

        def run(batches: Iterator[pd.DataFrame], flat=flat, r=r, passes=passes) -> Iterator[pd.DataFrame]:
            own = [(shard, np.frombuffer(x).reshape(len(y) // 8, -1), np.frombuffer(y)) for b in batches for x, y, shard in zip(b["x"], b["y"], b["shard"])]
            if not own:
                return
            own.sort(key=lambda s: -len(s[2]))
            numbers, *data = zip(*own)
            local = np.tile(flat, (len(own), 1))
            for e in range(passes):
                loss = adam_side_by_side(local, shapes, list(zip(*data)), make_grad(), lr, batch, seed * 1_000_003 + r * 1009 + e)
            n = np.array([len(y) for y in data[1]])
            yield pd.DataFrame({"shard": numbers, "w": list(local * n[:, None]), "n": n, "loss": loss * n})

        # in one order, so that the sums don't depend on which shards share a task
        rows = sorted(dealt.mapInPandas(run, "shard int, w array<double>, n long, loss double").collect(), key=lambda row: row.shard)
        n = sum(r_["n"] for r_ in rows)
        if n == 0:
            break
        params = _unflatten(sum(np.asarray(r_["w"]) for r_ in rows) / n, shapes)
        loss = sum(r_["loss"] for r_ in rows) / n
        improved = not math.isfinite(best) or loss < best - tol * max(abs(best), 1e-12)
        if improved:
            best, stall = loss, 0
        else:
            stall += 1
            if stall >= patience:
                break
    packed.unpersist()
    return params


# ---------------------------------------------------------------- boosted trees
def quantile_edges(staged: DataFrame, n_features: int, bins: int) -> list[list[float]]:
    """Up to ``bins - 1`` distinct approximate quantiles per feature: the split candidates."""
    probs = [i / bins for i in range(1, bins)]
    aggs = [F.percentile_approx(F.element_at(X, j + 1), probs, 10000).alias(f"q{j}") for j in range(n_features)]
    row = staged.agg(*aggs).first()
    return [sorted({float(v) for v in (row[f"q{j}"] or [])}) for j in range(n_features)]


def midpoint_edges(staged: DataFrame, n_features: int, bins: int) -> list[list[float]]:
    """Up to ``bins - 1`` split candidates per feature, halfway between values, that part its rows evenly.

    A feature with at most ``bins`` values gets all of its midpoints.  Small tables
    count exactly, larger ones by quantiles of all rows.
    """
    n = staged.count()
    if n <= EXACT_ROWS:
        x = np.array([r[X] for r in staged.select(X).collect()], dtype=float).reshape(n, n_features)
        return [_even_midpoints(x[:, j], bins) for j in range(n_features)]
    probs = [(i + 0.5) / 1000 for i in range(1000)]
    row = staged.agg(*[F.percentile_approx(F.element_at(X, j + 1), probs, 10000).alias(f"q{j}") for j in range(n_features)]).first()
    return [_even_midpoints(np.asarray(row[f"q{j}"], dtype=float), bins) for j in range(n_features)]


def _even_midpoints(sample: np.ndarray, bins: int) -> list[float]:
    values, counts = np.unique(sample, return_counts=True)
    middles = ((values[:-1] + values[1:]) / 2).tolist()
    if len(values) <= bins:
        return middles
    stride, upto, out = len(sample) / bins, np.cumsum(counts).tolist(), []
    target = stride
    for before, after, middle in zip(upto, upto[1:], middles):
        if abs(before - target) < abs(after - target):
            out.append(middle)
            target += stride
    return out


def bin_matrix(x: np.ndarray, edges: list[list[float]]) -> np.ndarray:
    """Bin b holds values in (edge[b-1], edge[b]]."""
    out = np.zeros(x.shape, dtype=np.int32, order="F")
    for j, e in enumerate(edges):
        out[:, j] = np.searchsorted(np.asarray(e, dtype=float), x[:, j], side="left")
    return out


def new_tree(max_depth: int) -> dict:
    """A tree as dense heap arrays: node i has children 2i+1 (bin <= threshold) and 2i+2."""
    size = 2 ** (max_depth + 1) - 1
    return {"depth": 0, "feature": [-1] * size, "bin": [0] * size, "value": [0.0] * size}


def _arrays(tree: dict) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    return (tree["depth"], np.asarray(tree["feature"], dtype=np.int64), np.asarray(tree["bin"], dtype=np.int64),
            np.asarray(tree["value"], dtype=float))


def tree_leaf_index(tree: dict, binned: np.ndarray) -> np.ndarray:
    """Node reached by each row after the tree's complete levels."""
    depth, feat, thr, _ = _arrays(tree)
    n, places = len(binned), np.arange(len(feat))
    # a leaf leads to itself, whatever the row holds
    split = feat >= 0
    left, thr = np.where(split, 2 * places + 1, places), np.where(split, thr, np.iinfo(binned.dtype).max).astype(binned.dtype)
    column, flat, rows = np.where(split, feat, 0) * n, binned.ravel(order="F"), np.arange(n)
    node = np.zeros(n, dtype=np.int64)
    for _ in range(depth):
        right = flat.take(column.take(node) + rows) > thr.take(node)
        node = left.take(node) + right
    return node


def tree_output(tree: dict, binned: np.ndarray) -> np.ndarray:
    return _arrays(tree)[3][tree_leaf_index(tree, binned)]


def margins_of(trees: list[list[dict]], binned: np.ndarray, base: np.ndarray) -> np.ndarray:
    out, binned = np.tile(base, (len(binned), 1)).astype(float), np.asfortranarray(binned)
    for round_trees in trees:
        for c, t in enumerate(round_trees):
            out[:, c] += tree_output(t, binned)
    return out


def gradients(margins: np.ndarray, y: np.ndarray, k: int, classify: bool) -> tuple[np.ndarray, np.ndarray]:
    if classify:
        p = softmax_rows(margins)
        onehot = np.eye(k)[y.astype(int)]
        return p - onehot, np.maximum(p * (1 - p), 1e-16)
    return (margins[:, 0] - y)[:, None], np.ones((len(y), 1))


def residual_gradients(margins: np.ndarray, y: np.ndarray, k: int, classify: bool) -> tuple[np.ndarray, np.ndarray]:
    """First-order boosting: slopes of the squared error, or of each class's logistic loss against the rest; rows count alike."""
    if classify:
        side = np.eye(k)[y.astype(int)] * 2 - 1
        return -4 * side / (1 + np.exp(np.minimum(2 * side * margins, 700))), np.ones(margins.shape)
    return 2 * (margins - y[:, None]), np.ones(margins.shape)


@dataclass
class BoostSettings:
    rounds: int
    depth: int
    eta: float
    reg_lambda: float
    gamma: float
    min_child_weight: float
    bins: int
    # First-order boosting: leaves hold mean residuals, and the first trees fit the labels themselves.
    first_order: bool = False
    subsample: float = 1.0
    seed: int = 1

    def rate(self, done: int) -> float:
        """The learning rate after ``done`` rounds; at margin 0 the slope is twice the label."""
        return 0.5 if self.first_order and done == 0 else self.eta


class _NoAdaptive:
    """Adaptive re-planning off for a loop of tiny aggregations; the setting is restored afterwards."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.saved: str | None = None

    def __enter__(self):
        self.saved = self.spark.conf.get("spark.sql.adaptive.enabled", None)
        self.spark.conf.set("spark.sql.adaptive.enabled", "false")
        return self

    def __exit__(self, *exc):
        if self.saved is None:
            self.spark.conf.unset("spark.sql.adaptive.enabled")
        else:
            self.spark.conf.set("spark.sql.adaptive.enabled", self.saved)


BLOCK = "bins binary, y binary, m binary"


def _pack(binned: np.ndarray, y: np.ndarray, m: np.ndarray) -> dict:
    """Bins, targets and margins of many rows as one row, which tasks read without converting values."""
    return dict(zip(["bins", "y", "m"], (a.tobytes() for a in (binned.astype(np.int16).T, y.astype(float), m.astype(float)))))


def _unpack(frames: Iterator[pd.DataFrame], n_features: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for pdf in frames:
        for bins, y, m in zip(pdf["bins"], pdf["y"], pdf["m"]):
            n = len(y) // 8
            yield np.frombuffer(bins, np.int16).reshape(n_features, n).T, np.frombuffer(y), np.frombuffer(m).reshape(n, -1)


# Cells that features counted together may have; the sums of a node's cells stay in the processor's cache.
CELLS = 1024


def _share_cells(widths: list[int]) -> list[list[int]]:
    """Put features, by their numbers of bins, into groups whose combined bins are few enough to count together."""
    groups: list[list[int]] = []
    for j in sorted(range(len(widths)), key=lambda j: -widths[j]):
        roomy = (own for own in groups if math.prod(widths[i] for i in own) * widths[j] <= CELLS)
        if (own := next(roomy, None)) is None:
            groups.append([j])
        else:
            own.append(j)
    return groups


def _cell_sums(trees: list[dict], active: list[set[int]], binned: np.ndarray, g: np.ndarray, h: np.ndarray, widths: list[int]) -> list[np.ndarray]:
    """For each group of features: gradient and hessian sums by (the two, active node of any tree, combined bin)."""
    groups = _share_cells(widths)
    sizes, cells, out = [math.prod(widths[j] for j in own) for own in groups], [], [[] for _ in groups]
    for own in groups:
        cell = binned[:, own[0]].astype(np.int64)
        for j in own[1:]:
            cell *= widths[j]
            cell += binned[:, j]
        cells.append(cell)
    for c, tree in enumerate(trees):
        nodes = sorted(active[c])
        # rows at leaves fall into one more slot, which is dropped
        slot = np.full(len(tree["feature"]), len(nodes))
        slot[nodes] = np.arange(len(nodes))
        place, weights = slot.take(tree_leaf_index(tree, binned)), [np.ascontiguousarray(w[:, c]) for w in (g, h)]
        for size, cell, sums in zip(sizes, cells, out):
            keys = place * size + cell
            sums.append(np.stack([np.bincount(keys, w, (len(nodes) + 1) * size)[:-size].reshape(-1, size) for w in weights]))
    return [np.concatenate(sums, axis=1) for sums in out]


def _by_feature(cell_sums: list[np.ndarray], widths: list[int], n_bins: int) -> np.ndarray:
    """Sums by (node, feature, bin), gradient and hessian along the last axis."""
    out = np.zeros((cell_sums[0].shape[1], len(widths), n_bins, 2))
    for own, sums in zip(_share_cells(widths), cell_sums):
        apart = sums.reshape(*sums.shape[:2], *[widths[j] for j in own])
        for i, j in enumerate(own):
            others = tuple(a + 2 for a in range(len(own)) if a != i)
            out[:, j, : widths[j]] = np.moveaxis(apart.sum(axis=others), 0, -1)
    return out


def _histograms(trees: list[dict], active: list[set[int]], binned: np.ndarray, g: np.ndarray, h: np.ndarray, n_bins: int) -> np.ndarray:
    """Gradient and hessian sums by (active node of any tree, feature, bin), the two along the last axis."""
    widths = [n_bins] * binned.shape[1]
    return _by_feature(_cell_sums(trees, active, binned, g, h, widths), widths, n_bins)


def fit_boosted(staged: DataFrame, k: int, classify: bool, s: BoostSettings, n_features: int,
                start: dict | None = None):
    """Second-order boosting with exact histogram aggregation per level.

    Each level of a round is one job: every task adds up gradient and hessian
    per (class tree, node, feature, bin) for its rows, and the sums of all tasks
    are added by node.  Children of the deepest splits take their values from the
    split's histogram, so a tree of depth d costs d jobs.  Margins are brought up
    to date once a round.  ``start`` (a fitted state) continues boosting from its
    trees, bins and base.
    """
    spark = staged.sparkSession
    ensure_checkpoint_dir(spark)
    find_edges, slopes = (midpoint_edges, residual_gradients) if s.first_order else (quantile_edges, gradients)
    edges = start["edges"] if start else find_edges(staged, n_features, s.bins)
    widths = [len(e) + 1 for e in edges]
    n_bins = max(widths, default=1)
    if start:
        base = np.asarray(start["base"], dtype=float)
    elif classify or s.first_order:
        base = np.zeros(k if classify else 1)
    else:
        base = np.array([staged.agg(F.avg(Y)).first()[0] or 0.0])
    earlier = start["trees"] if start else []
    n_out = k if classify else 1

    def add_binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                x, y = _matrix(pdf)
                b = bin_matrix(x, edges)
                yield pd.DataFrame([_pack(b, y, margins_of(earlier, b, base))])

    def add_trees(round_trees: list[dict]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for binned, y, m in _unpack(batches, n_features):
                yield pd.DataFrame([_pack(binned, y, margins_of([round_trees], binned, np.zeros(n_out)) + m)])

        return run

    def level_sums(round_trees: list[dict], active: list[set[int]], done: int):
        nodes = [c * 2 ** 31 + node for c, own in enumerate(active) for node in sorted(own)]

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for binned, y, m in _unpack(batches, n_features):
                g, h = slopes(m, y, k, classify)
                if s.subsample < 1:
                    drawn = np.random.default_rng([s.seed, done, zlib.crc32(binned.T)]).random(len(y)) < s.subsample
                    g, h = g * drawn[:, None], h * drawn[:, None]
                own = _cell_sums(round_trees, active, binned, g, h, widths)
                total = own if total is None else [a + b for a, b in zip(total, own)]
            if total is not None:
                yield pd.DataFrame({"node": nodes, "sums": [a.tobytes() for a in _by_feature(total, widths, n_bins)]})

        return run

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for pdf in batches:
            for node, own in zip(pdf["node"], pdf["sums"]):
                sums[node] = sums.get(node, 0.0) + np.frombuffer(own)
        if sums:
            yield pd.DataFrame({"node": list(sums), "sums": [a.tobytes() for a in sums.values()]})

    state, stale = staged.mapInPandas(add_binned, BLOCK).persist(), None
    tasks = spark.sparkContext.defaultParallelism
    trees: list[list[dict]] = []
    with _NoAdaptive(spark):
        for done in range(s.rounds):
            round_trees = [new_tree(s.depth) for _ in range(n_out)]
            active = [{0} for _ in range(n_out)]
            for level in range(s.depth):
                # a task for each core, with several shards, as every level of every round starts them anew
                partial = state.coalesce(tasks).mapInPandas(level_sums(round_trees, active, len(earlier) + done), "node long, sums binary")
                # nodes are as many at any table size, so few tasks add them up
                sums = partial.repartition(LEAST_SHARDS, "node").mapInPandas(add_up, partial.schema).collect()
                if stale is not None:  # the first level has filled the new state
                    stale = stale.unpersist() and None
                if not _grow(round_trees, active, sums, n_features, n_bins, replace(s, eta=s.rate(len(earlier) + done)), level == s.depth - 1):
                    break
            trees.append(round_trees)
            if done + 1 < s.rounds:
                stale, state = state, state.mapInPandas(add_trees(round_trees), BLOCK)
                state = state.persist()
                if (done + 1) % CHECKPOINT_EVERY == 0:
                    # writing goes over the rows twice, the second time over the cached ones
                    held, state = state, state.checkpoint()
                    held.unpersist()
    for held in (stale, state):
        if held is not None:
            held.unpersist()
    return {"edges": edges, "base": base.tolist(), "trees": earlier + trees, "classify": classify, "k": k}


def _grow(round_trees, active, sums, n_features, n_bins, s: BoostSettings, last: bool) -> bool:
    """Split every active node at its best gain (or make it a leaf) from the level's histograms.

    On the last level the children of a split become leaves at once, valued
    from the split's left and right sums.
    """
    hist = {(r["node"] // 2 ** 31, r["node"] % 2 ** 31): np.frombuffer(r["sums"]).reshape(n_features, n_bins, 2) for r in sums}
    grown = False
    lam = s.reg_lambda

    def leaf(g: float, h: float) -> float:
        return float(-g / (h + lam) * s.eta) if h + lam else 0.0

    for c, tree in enumerate(round_trees):
        nxt = set()
        for node in sorted(active[c]):
            arr = hist.get((c, node))
            if arr is None:
                continue
            g_tot, h_tot = arr[0, :, 0].sum(), arr[0, :, 1].sum()
            best = (0.0, -1, -1, 0.0, 0.0)
            parent = g_tot * g_tot / (h_tot + lam) if h_tot + lam else 0.0
            for j in range(n_features):
                gl = np.cumsum(arr[j, :, 0])[:-1]
                hl = np.cumsum(arr[j, :, 1])[:-1]
                gr, hr = g_tot - gl, h_tot - hl
                ok = (hl >= s.min_child_weight) & (hr >= s.min_child_weight)
                left, right = (a * a / np.where(ok, b + lam, 1.0) for a, b in ((gl, hl), (gr, hr)))
                gain = np.where(ok, 0.5 * (left + right - parent) - s.gamma, -np.inf)
                if gain.size and np.max(gain) > best[0] + 1e-12:
                    i = int(np.argmax(gain))
                    best = (float(gain[i]), j, i, float(gl[i]), float(hl[i]))
            if best[1] >= 0:
                tree["feature"][node] = best[1]
                tree["bin"][node] = best[2]
                left, right = 2 * node + 1, 2 * node + 2
                if last:
                    tree["value"][left] = leaf(best[3], best[4])
                    tree["value"][right] = leaf(g_tot - best[3], h_tot - best[4])
                nxt.update({left, right})
                grown = True
            else:
                tree["value"][node] = leaf(g_tot, h_tot)
        if nxt:
            tree["depth"] += 1
        active[c] = nxt
    return grown and not last


def boosted_margins(model: dict, x: np.ndarray) -> np.ndarray:
    return margins_of(model["trees"], bin_matrix(x, model["edges"]), np.asarray(model["base"], dtype=float))


# ---------------------------------------------------------------- models
def _predict_udf(kind: str, state: dict, k: int):
    """A pandas UDF mapping the feature array to ``__p`` (class distribution or value)."""
    blob = json.dumps(state) if kind != "forest" else ""
    if kind == "forest":
        from augury.operators.forests import forest_output

        grown = forest_output(state)

    def compute(x: np.ndarray) -> np.ndarray:
        if kind == "forest":
            return grown(x)
        st = json.loads(blob)
        if kind == "boosted":
            m = boosted_margins(st, x)
            return softmax_rows(m) if st["classify"] else m[:, 0]
        if kind == "svr":
            w, b = np.asarray(st["w"]), st["b"]
            return x @ w + b
        params = [np.asarray(p) for p in st["params"]]
        out = forward(params, x, st["hidden"])[1][-1]
        if st["classify"]:
            return softmax_rows(out)
        return out[:, 0] * st["y_sd"] + st["y_mean"]

    classify = state.get("classify", False)
    ret = T.ArrayType(T.DoubleType()) if classify else T.DoubleType()

    @F.pandas_udf(ret)
    def predict(col: pd.Series) -> pd.Series:
        if len(col) == 0:
            return pd.Series([], dtype=object if classify else float)
        x = np.stack(col.to_numpy()).astype(float)
        out = compute(x)
        return pd.Series(list(out)) if classify else pd.Series(out)

    return predict


@dataclass
class CustomModel(Model):
    """A model of this module: parameters in ``extra['state']``, preparation in ``extra['prep']``."""

    def _prep(self) -> Prep:
        return Prep.from_dict(self.extra["prep"])

    def predict(self, encoded: DataFrame) -> DataFrame:
        state = self.extra["state"]
        udf = _predict_udf(self.extra["algo"], state, len(self.header.class_domain))
        if self.extra["algo"] == "forest":
            from augury.operators.forests import all_features

            return encoded.withColumn(P, udf(all_features(self.header, self._prep())))
        return encoded.withColumn(P, udf(_features_array(self.header, self._prep())))

    def describe(self) -> str:
        names = feature_names(self.header, self._prep())
        state = self.extra["state"]
        if self.extra["algo"] == "forest":
            from augury.operators.forests import forest_text

            return f"{self.learner} over {', '.join(names)}\n{forest_text(state, names)}"
        if self.extra["algo"] == "boosted":
            n = sum(len(rt) for rt in state["trees"])
            used = sorted({names[j] for rt in state["trees"] for t in rt for j in t["feature"] if j >= 0})
            return f"{self.learner}: {n} trees over {', '.join(names)}; split on {', '.join(used)}"
        if self.extra["algo"] == "svr":
            terms = " ".join(f"{nm}:{w:.6g}" for nm, w in zip(names, state["w"]))
            return f"{self.learner} over {', '.join(names)}\nintercept {state['b']:.6g} {terms}"
        sizes = [len(state["params"][0])] + [len(state["params"][2 * i + 1]) for i in range(len(state["params"]) // 2)]
        return f"{self.learner} over {', '.join(names)}: layers {sizes}, hidden {', '.join(state['hidden'])}"


class CustomLearner(Learner):
    """Shared fitting: preparation, sharded staging, then the algorithm."""

    def __init__(self, name: str, kind: str, params: dict, algo: str, one_hot: bool, scale: bool):
        super().__init__(name, kind, params, one_hot, scale)
        self.algo = algo

    def fit(self, encoded: DataFrame, header: Header, init: CustomModel | None = None) -> Model:
        train = encoded.filter(F.col(Y).isNotNull())
        prep = init._prep() if init is not None else fit_prep(train, header, self.one_hot, self.scale)
        if init is None and self.params.get("kernel", "linear") != "linear":
            from augury.operators.kernels import fit_kernel_map

            prep.kernel = fit_kernel_map(train, header, prep, self.params)
        if self.algo == "forest":
            from augury.operators.forests import ForestSettings, fit_forest

            p = self.params
            state = fit_forest(train, header, prep, ForestSettings(p["trees"], p["max_depth"], p["features"], p.get("min_leaf", 1), p["seed"]))
            return CustomModel(self.name, self.params, header, None, {"prep": prep.to_dict(), "algo": self.algo, "state": state})
        staged = stage_training(train, header, prep)
        n_features = len(prep.kernel["proj"]) if prep.kernel else len(feature_names(header, prep))
        k = len(header.class_domain)
        classify = header.is_classifier
        p = self.params
        if self.algo == "boosted":
            if self.name == "gradient_boosted_trees":
                settings = BoostSettings(p["trees"], p["depth"], p["shrinkage"], 0.0, 0.0, 1.0, 32, True, p["subsample"], p.get("seed", 1))
            else:
                settings = BoostSettings(p["rounds"], p["depth"], p["eta"], p["reg_lambda"], p["gamma"], 1.0, p["bins"])
            state = fit_boosted(staged, k, classify, settings, n_features,
                                start=init.extra["state"] if init is not None else None)
        elif self.algo == "svr":
            n_total = staged.count()
            mean_y = staged.agg(F.avg(Y)).first()[0] or 0.0
            start = [np.zeros(n_features), np.array(mean_y)] if init is None else [
                np.asarray(init.extra["state"]["w"]), np.array(init.extra["state"]["b"])]
            c, eps = p["C"], p["epsilon"]
            params = averaged_training(
                staged, start, lambda: (lambda w, x, y: svr_gradients(w, x, y, c, eps, n_total)),
                p["iterations"], 0.01, 32, 1, local_epochs=10)
            state = {"w": params[0].tolist(), "b": float(params[1])}
        else:
            state = self._fit_network(staged, n_features, k, classify, init)
        staged.unpersist()
        return CustomModel(self.name, self.params, header, None,
                           {"prep": prep.to_dict(), "algo": self.algo, "state": state})

    def _fit_network(self, staged, n_features, k, classify, init) -> dict:
        p = self.params
        if self.name == "deep_network":
            hidden, widths = parse_layers(str(p["layers"]), n_features)
            decay, epochs, batch, lr = 0.0, p["epochs"], p["batch"], p["learning_rate"]
            loss = p["loss"] if classify else "squared"
            local = 5
        else:
            widths = [p["hidden"] or max(1, (n_features + (k if classify else 1)) // 2)]
            hidden, decay, epochs, batch, lr = ["relu"], p["decay"], p["max_iter"], 32, 0.001
            loss = "log" if classify else "squared"
            local = 10
        y_mean, y_sd = 0.0, 1.0
        if not classify:
            r = staged.agg(F.avg(Y), F.stddev_pop(Y)).first()
            y_mean, y_sd = float(r[0] or 0.0), float(r[1] or 1.0) or 1.0
            staged = staged.withColumn(Y, (F.col(Y) - y_mean) / y_sd)
        sizes = [n_features, *widths, k if classify else 1]
        start = init_network(sizes, p.get("seed", 1)) if init is None else [
            np.asarray(a) for a in init.extra["state"]["params"]]
        params = averaged_training(
            staged, start, lambda: (lambda w, x, y: network_gradients(w, x, y, loss, hidden, decay, k)),
            epochs, lr, batch, p.get("seed", 1), local_epochs=local)
        return {"params": [a.tolist() for a in params], "hidden": hidden, "classify": classify,
                "y_mean": y_mean, "y_sd": y_sd}


def parse_layers(spec: str, n_inputs: int) -> tuple[list[str], list[int]]:
    """Activations and widths of the hidden layers, from 'activation:width,...'.

    Width 'input' means as wide as the input; activations are relu, logistic, tanh or identity.
    """
    acts, widths = [], []
    for part in spec.split(","):
        act, _, width = part.strip().partition(":")
        acts.append(act or "relu")
        widths.append(n_inputs if width in ("", "input") else int(width))
    if unknown := set(acts) - set(ACTIVATIONS):
        raise ValueError(f"unknown activation {', '.join(sorted(unknown))}")
    return acts, widths


def make(name: str, p: dict) -> Learner:
    if name in ("xgb_classifier", "xgb_regressor"):
        return CustomLearner(name, "classifier" if name == "xgb_classifier" else "regressor", p, "boosted",
                             one_hot=False, scale=False)
    if name == "gradient_boosted_trees":
        return CustomLearner(name, "classifier", p, "boosted", one_hot=False, scale=False)
    if name in ("random_forest_classifier", "random_forest_regressor"):
        return CustomLearner(name, name.rpartition("_")[2], p, "forest", one_hot=False, scale=False)
    if name == "svm_regressor":
        return CustomLearner(name, "regressor", p, "svr", one_hot=True, scale=True)
    if name in ("mlp_regressor", "deep_network"):
        return CustomLearner(name, "regressor" if name == "mlp_regressor" else "classifier", p, "network",
                             one_hot=True, scale=True)
    raise KeyError(f"unknown learner {name!r}")


def from_bundle(bundle: dict) -> Model:
    header = Header.from_json(json.dumps(bundle["header"]))
    return CustomModel(bundle["learner"], bundle["params"], header, bundle["priors"], bundle["extra"])

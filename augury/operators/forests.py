"""Random forests: all trees grow at once, a level at a time.

Training rows are cached as bins, many rows to a block.  For each level, every task
counts its rows per (tree, node, drawn feature, bin); the counts of a tree meet in one
task, which picks the best split of each node.  Only splits reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from augury.operators.custom_learners import X, bin_matrix, midpoint_edges
from augury.operators.learners import Prep, feature_array
from augury.operators.metrics import Y
from augury.operators.schema import Header

BINS = 32
# A block of rows has at most so many bytes and rows.
BLOCK_BYTES, BLOCK_ROWS = 2**25, 200_000
LEAST_BLOCKS = 8
# Trees are counted together as long as they have at most so many cells.
CELLS_TOGETHER = 2**23
# How often a bootstrap sample draws a row (Poisson with mean 1), for each of 65,536 equally likely numbers.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(i) for i in range(9)]), (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


@dataclass
class ForestSettings:
    trees: int
    depth: int
    features: str
    min_leaf: int
    seed: int


def features_per_split(wanted: str, n: int, classify: bool) -> int:
    """How many of ``n`` features a split chooses from: a rule's name, a count or a share."""
    wanted = ("sqrt" if classify else "onethird") if wanted == "auto" else str(wanted)
    rules = {"all": n, "sqrt": math.ceil(math.sqrt(n)), "log2": math.ceil(math.log2(max(n, 2))), "onethird": math.ceil(n / 3)}
    own = rules.get(wanted) or (int(wanted) if wanted.isdigit() else math.ceil(float(wanted) * n))
    return min(max(own, 1), n)


def all_features(header: Header, prep: Prep) -> Column:
    """The prepared features and the term counts of text fields in one array."""
    return F.concat(feature_array(header, prep), *[vector_to_array(v.name) for v in header.vectors])


def _edges(rows: DataFrame, header: Header, prep: Prep) -> list[list[float]]:
    """Split candidates: midpoints between values, and for terms each count below ``BINS``."""
    plain = rows.select(feature_array(header, prep).alias(X))
    edges = midpoint_edges(plain, len(header.features), BINS) if header.features else []
    if header.vectors:
        most = rows.agg(*[Summarizer.max(F.col(v.name)).alias(v.name) for v in header.vectors]).first()
        edges += [[i + 0.5 for i in range(min(int(m), BINS - 1))] for v in header.vectors for m in most[v.name].toArray()]
    return edges


def _blocks(rows: DataFrame, edges: list[list[float]], n_rows: int) -> DataFrame:
    """Binned rows, many to a block; a hash of the row decides its block and its place there, on any number of cores."""
    n = len(edges)
    fields = pa.schema([("bins", pa.binary()), (Y, pa.float64())])

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y in (b.columns for b in batches):
            bins = bin_matrix(x.flatten().to_numpy(zero_copy_only=False).reshape(len(y), n), edges).astype(np.uint8, order="C")
            packed = pa.Array.from_buffers(pa.binary(n), len(y), [None, pa.py_buffer(bins)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([packed, y], schema=fields)

    limit = min(BLOCK_ROWS, max(1, BLOCK_BYTES // n))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, part = [], 0, 0

        def block() -> pd.DataFrame:
            bins = np.frombuffer(b"".join(b for f in held for b in f["bins"]), np.uint8).reshape(-1, n)
            y = np.concatenate([f[Y].to_numpy() for f in held])
            return pd.DataFrame([{"block": TaskContext.get().partitionId(), "part": part, "bins": bins.T.tobytes(), "y": y.tobytes()}])

        for frame in frames:
            held, size = [*held, frame], size + len(frame)
            if size > 2 * limit:  # many equal rows meet in one task
                yield block()
                held, size, part = [], 0, part + 1
        if size:
            yield block()

    count = max(LEAST_BLOCKS, math.ceil(n_rows / limit))
    binned = rows.select(X, Y).mapInArrow(to_bins, f"bins binary, {Y} double").withColumn("place", F.xxhash64("bins", Y))
    return binned.repartition(count, "place").sortWithinPartitions("place").mapInPandas(pack, "block int, part int, bins binary, y binary")


@dataclass
class Growing:
    """A tree as arrays over its nodes; the right child follows the left one, and a leaf leads to itself."""

    feature: np.ndarray
    bin: np.ndarray
    left: np.ndarray
    sums: np.ndarray
    # The nodes of the last level that may split, and the features drawn for each.
    open: np.ndarray
    drawn: np.ndarray

    def step(self, flat: np.ndarray, n: int, rows: np.ndarray, node: np.ndarray) -> np.ndarray:
        return self.left.take(node) + (flat.take(self.feature.take(node) * n + rows) > self.bin.take(node))


def _cells(tree: Growing, widths: np.ndarray) -> tuple[np.ndarray, int]:
    """Where the bins of each open node's drawn features start, and how many there are."""
    own = widths[tree.drawn]
    ends = np.cumsum(own)
    return (ends - own.ravel()).reshape(own.shape), int(ends[-1])


def _count(tree: Growing, level: int, flat: np.ndarray, y: np.ndarray, times: np.ndarray, widths: np.ndarray, channels: int, classify: bool) -> np.ndarray:
    """Sums per cell of a block's drawn rows: of each class, or of rows and labels."""
    n, rows = len(y), np.flatnonzero(times)
    node = np.zeros(len(rows), np.int64)
    for _ in range(level):
        node = tree.step(flat, n, rows, node)
    place = np.full(len(tree.left), -1)
    place[tree.open] = np.arange(len(tree.open))
    slot = place.take(node)
    if (slot < 0).any():
        stays = slot >= 0
        rows, slot = rows[stays], slot[stays]
    starts, size = _cells(tree, widths)
    cell = flat.take(tree.drawn[slot] * n + rows[:, None]) + starts[slot]
    weight = np.repeat(times[rows].astype(float), cell.shape[1])
    if classify:
        cell = cell * channels + y[rows].astype(np.int64)[:, None]
        return np.bincount(cell.ravel(), weight, size * channels)
    labels = np.repeat(y[rows], cell.shape[1]) * weight
    return np.stack([np.bincount(cell.ravel(), w, size) for w in (weight, labels)], axis=1).ravel()


def _best_splits(tree: Growing, sums: np.ndarray, widths: np.ndarray, channels: int, classify: bool, min_leaf: int) -> dict[str, np.ndarray]:
    """For each open node the split that lowers Gini impurity, or variance, the most; feature -1 where none does."""
    own = widths[tree.drawn]
    table = np.zeros((*own.shape, own.max(), channels))
    table[np.arange(own.max()) < own[..., None]] = sums.reshape(-1, channels)
    left = table.cumsum(axis=2)
    total = left[:, :1, -1:]
    right = total - left

    def purity(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = s.sum(axis=-1) if classify else s[..., 0]
        squares = (s**2).sum(axis=-1) if classify else s[..., 1] ** 2
        return squares / np.maximum(rows, 1), rows

    (a, n_left), (b, n_right), (before, _) = purity(left), purity(right), purity(total)
    gain = np.where((n_left >= max(min_leaf, 1)) & (n_right >= max(min_leaf, 1)), a + b - before, -1.0)
    best = gain.reshape(len(own), -1).argmax(axis=1)
    at = (np.arange(len(own)), *np.divmod(best, own.max()))
    splits = gain[at] > 1e-12 * (a + b)[at]
    return {"feature": np.where(splits, tree.drawn[at[:2]], -1), "bin": at[2], "left": left[at], "right": right[at]}


def _grow(tree: Growing, found: dict[str, np.ndarray], deeper: bool, classify: bool, min_leaf: int) -> None:
    """Add the children of the nodes that split; those that may split again are open."""
    if len(tree.left) == 1:
        tree.sums = found["left"][:1] + found["right"][:1]
    splits = found["feature"] >= 0
    nodes, children = tree.open[splits], np.stack([found["left"][splits], found["right"][splits]], axis=1)
    first = len(tree.left)
    new = np.arange(first, first + 2 * len(nodes))
    tree.feature[nodes], tree.bin[nodes], tree.left[nodes] = found["feature"][splits], found["bin"][splits], new[::2]
    sums = children.reshape(-1, children.shape[-1])
    tree.feature, tree.left = np.append(tree.feature, np.zeros(len(new), np.int64)), np.append(tree.left, new)
    tree.bin, tree.sums = np.append(tree.bin, np.full(len(new), BINS)), np.concatenate([tree.sums, sums])
    rows = sums.sum(axis=1) if classify else sums[:, 0]
    mixed = sums.max(axis=1) < rows if classify else np.ones(len(rows), bool)
    tree.open = new[mixed & (rows >= 2 * max(min_leaf, 1))] if deeper else new[:0]


def _groups(trees: list[Growing], widths: np.ndarray, channels: int) -> Iterator[list[int]]:
    """Trees with open nodes, as many together as have room for their cells in a task."""
    group, size = [], 0
    for i, tree in enumerate(trees):
        if len(tree.open):
            own = _cells(tree, widths)[1] * channels
            if group and size + own > CELLS_TOGETHER:
                yield group
                group, size = [], 0
            group.append(i)
            size += own
    if group:
        yield group


def fit_forest(train: DataFrame, header: Header, prep: Prep, s: ForestSettings) -> dict:
    """Grow ``s.trees`` trees on bootstrap samples of the labelled rows ``train``; every split chooses from features drawn anew."""
    classify, k = header.is_classifier, len(header.class_domain)
    channels = k if classify else 2
    edges = _edges(train, header, prep)
    n_rows, mean = train.agg(F.count(F.lit(1)), F.avg(Y)).first()
    centre = 0.0 if classify else float(mean or 0.0)
    rows = train.select(all_features(header, prep).alias(X), F.col(Y).cast("double").alias(Y))
    widths = np.array([len(e) + 1 for e in edges], np.int64)
    tries = features_per_split(s.features, len(edges), classify)
    one = np.zeros(1, np.int64)
    trees = [Growing(one.copy(), one + BINS, one.copy(), np.zeros((1, channels)), one.copy(), one[:, None]) for _ in range(s.trees)]
    blocks = _blocks(rows, edges, n_rows).persist()
    tasks = train.sparkSession.sparkContext.defaultParallelism

    def sums_of(group: dict[int, Growing], level: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total: dict[int, np.ndarray] = {}
            for frame in frames:
                for block, part, bins, y in zip(*(frame[c] for c in ("block", "part", "bins", "y"))):
                    flat, y = np.frombuffer(bins, np.uint8), np.frombuffer(y) - centre
                    for i, tree in group.items():
                        draws = np.random.Generator(np.random.SFC64([s.seed, i, block, part]))
                        times = DRAWS.take(draws.integers(0, 2**16, len(y), np.uint16))
                        own = _count(tree, level, flat, y, times, widths, channels, classify)
                        total[i] = total[i] + own if i in total else own
            for i, own in total.items():
                yield pd.DataFrame({"tree": [i], "sums": [own.tobytes()]})

        return run

    def splits_of(group: dict[int, Growing]):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total: dict[int, np.ndarray] = {}
            for frame in frames:
                for i, own in zip(frame["tree"], frame["sums"]):
                    total[i] = total.get(i, 0.0) + np.frombuffer(own)
            for i, own in total.items():
                found = _best_splits(group[i], own, widths, channels, classify, s.min_leaf)
                yield pd.DataFrame([{"tree": i} | {name: a.tobytes() for name, a in found.items()}])

        return run

    for level in range(s.depth if n_rows and edges else 0):
        for i, tree in enumerate(trees):
            draws = np.random.default_rng([s.seed, i, level]).random((len(tree.open), len(edges)))
            tree.drawn = np.sort(np.argpartition(draws, tries - 1, axis=1)[:, :tries], axis=1)
        for numbers in _groups(trees, widths, channels):
            group = {i: trees[i] for i in numbers}
            sums = blocks.coalesce(tasks).mapInPandas(sums_of(group, level), "tree int, sums binary")
            found = sums.repartition(tasks, "tree").mapInPandas(splits_of(group), "tree int, feature binary, bin binary, left binary, right binary")
            for r in found.collect():
                whole = {name: np.frombuffer(r[name], np.int64) for name in ("feature", "bin")}
                whole |= {name: np.frombuffer(r[name]).reshape(-1, channels) for name in ("left", "right")}
                _grow(trees[r.tree], whole, level + 1 < s.depth, classify, s.min_leaf)
    blocks.unpersist()
    return {"edges": edges, "trees": [_finished(t, classify, centre) for t in trees], "classify": classify}


def _finished(tree: Growing, classify: bool, centre: float) -> dict:
    """The tree with a class distribution, or a mean label, at each node."""
    rows = np.maximum(tree.sums.sum(axis=1) if classify else tree.sums[:, 0], 1)
    value = tree.sums / rows[:, None] if classify else tree.sums[:, 1:] / rows[:, None] + centre
    return {"feature": tree.feature.tolist(), "bin": tree.bin.tolist(), "left": tree.left.tolist(), "value": value.tolist()}


def forest_output(state: dict):
    """A function from feature rows to the mean of all trees' class distributions, or of their values."""
    trees = [Growing(*(np.array(t[c]) for c in ("feature", "bin", "left", "value")), None, None) for t in state["trees"]]

    def compute(x: np.ndarray) -> np.ndarray:
        flat, n, rows = bin_matrix(x, state["edges"]).ravel(order="F"), len(x), np.arange(len(x))
        total = 0.0
        for tree in trees:
            node, last = np.zeros(n, np.int64), None
            while last is None or (node != last).any():
                node, last = tree.step(flat, n, rows, node), node
            total = total + tree.sums[node]
        return total / len(trees) if state["classify"] else total[:, 0] / len(trees)

    return compute


def forest_text(state: dict, names: list[str]) -> str:
    """Every tree's rules, a line per node, children indented."""
    lines = []
    for number, t in enumerate(state["trees"]):
        lines.append(f"tree {number}")
        ahead = [(0, 1, "")]
        while ahead:
            node, depth, rule = ahead.pop()
            left, name = t["left"][node], names[t["feature"][node]] if names else ""
            leaf = left == node
            lines.append(" " * depth + rule + (f"predict {t['value'][node]}" if leaf else ""))
            if not leaf:
                edge = state["edges"][t["feature"][node]][t["bin"][node]]
                ahead += [(left + 1, depth + 1, f"{name} > {edge:g} "), (left, depth + 1, f"{name} <= {edge:g} ")]
    return "\n".join(lines)

"""Toxicity categories predicted by a chain of linear models.

The categories have an order.  The model of each one sees the words of a text
and the probabilities of all categories before it.  In training these
probabilities come from models that were fitted without the row in question
(out-of-fold predictions), as otherwise later models would trust them too much.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from augury.llm.batches import filter_texts, id_and_text, map_texts

WORD = re.compile(r"[^\W\d_]+")
BEGINNING = 4
FOLDS = 5
# Features that one category keeps, and the fewest training texts that must have one.
FEATURES = 300
LEAST_TEXTS = 4


def features(text: str) -> set[str]:
    """The words of a text in lower case, their beginnings marked with ``*``, and ``#repeats`` if most words recur."""
    every = WORD.findall(text.lower())
    words = set(every)
    found = words | {w[:BEGINNING] + "*" for w in words if len(w) > BEGINNING}
    if len(every) > 3 * len(words):
        found.add("#repeats")
    return found


@dataclass(frozen=True)
class Link:
    """One category's model: feature weights, a bias, and weights of the earlier categories."""

    category: str
    words: dict[str, float]
    bias: float
    earlier: tuple[float, ...]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(rows: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; the last column is the bias and isn't penalised."""
    weights = np.zeros(rows.shape[1])
    ridge = np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = _sigmoid(rows @ weights)
        slope = rows.T @ (p - target) + ridge * weights
        curve = (rows.T * (p * (1 - p) + 1e-9)) @ rows + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _associated(index: dict[str, np.ndarray], target: np.ndarray) -> list[str]:
    """The features whose presence tells most about ``target``, by the chi-squared statistic."""
    n, positive = len(target), target.sum()
    names = sorted(index)
    if not names:
        return []
    have = np.array([len(index[w]) for w in names], float)
    both = np.array([target[index[w]].sum() for w in names])
    expected = have * positive / n
    chi = (both - expected) ** 2 * n / np.maximum(expected * (n - have), 1e-9)
    return [names[i] for i in np.argsort(-chi, kind="stable")[:FEATURES]]


def fit_chain(texts: list[str], labels: dict[str, list[int]]) -> list[Link]:
    """Fit one model per category of ``labels``, in that order."""
    places: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        for w in features(text):
            places.setdefault(w, []).append(i)
    index = {w: np.array(at) for w, at in places.items() if len(at) >= LEAST_TEXTS}
    # Copies of a text belong to one fold.
    fold = np.array([crc32(t.encode()) % FOLDS for t in texts])
    chain, earlier = [], np.zeros((len(texts), 0))
    for category, values in labels.items():
        target = np.array(values, float)
        if not target.any():
            chain.append(Link(category, {}, -np.inf, (0.0,) * earlier.shape[1]))
            earlier = np.column_stack([earlier, np.zeros(len(texts))])
            continue
        words = _associated(index, target)
        rows = np.zeros((len(texts), len(words) + earlier.shape[1] + 1))
        for j, w in enumerate(words):
            rows[index[w], j] = 1
        rows[:, len(words) : -1] = earlier
        rows[:, -1] = 1
        out = np.zeros(len(texts))
        for k in range(FOLDS):
            if (fold == k).any():
                rest = fold != k
                out[~rest] = _sigmoid(rows[~rest] @ _logistic(rows[rest], target[rest]))
        weights = _logistic(rows, target)
        own = dict(zip(words, weights[: len(words)].tolist()))
        chain.append(Link(category, own, float(weights[-1]), tuple(weights[len(words) : -1].tolist())))
        earlier = np.column_stack([earlier, out])
    return chain


def predict(text: str, chain: list[Link]) -> list[float]:
    """One probability per category."""
    found, out = features(text), []
    for link in chain:
        value = link.bias + sum(map(link.words.get, found & link.words.keys())) + sum(map(float.__mul__, link.earlier, out))
        out.append(float(_sigmoid(value)))
    return out


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, str | Column],
    id_col: str = "doc_id",
    text_col: str = "text",
    max_texts: int = 6000,
) -> list[Link]:
    """Fit on at most ``max_texts`` labelled texts, chosen by a hash of their id.

    ``categories`` names each category, in chain order, with its condition on
    the columns of ``labels``, as SQL or as a column.  A label that is null counts
    as no.  A category that no labelled text has, as when there are no labels at
    all, gets a probability of practically 0 everywhere.
    """
    conditions = [F.expr(c) if isinstance(c, str) else c for c in categories.values()]
    flags = [F.coalesce(c.cast("int"), F.lit(0)).alias(f"label{i}") for i, c in enumerate(conditions)]
    known = labels.select(labels[id_col].cast("long").alias("id"), *flags).where(F.col("id").isNotNull())
    draw = F.xxhash64("id", F.lit("toxicity"))
    # The labels choose the rows, so only the chosen texts are joined: a table of bounded size.
    chosen = known.orderBy(draw, *known.columns).limit(max_texts)
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).where(F.length("text") > 0)
    held = texts.join(F.broadcast(chosen), "id").orderBy(F.col("id"), F.col("text")).limit(max_texts).toPandas()
    return fit_chain(held["text"].tolist(), {c: held[f"label{i}"].tolist() for i, c in enumerate(categories)})


def classify(docs: DataFrame, chain: list[Link], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: (doc_id, p_<category> double ...), one row per input row.

    Null and empty texts hold no words and so are not toxic: all probabilities are 0.
    """
    names = [f"p_{link.category}" for link in chain]

    def run(ids: list, texts: list[str]) -> list[list]:
        rows = [predict(t, chain) if t else [0.0] * len(chain) for t in texts]
        return [ids, *map(list, zip(*rows))]

    fields = pa.schema([("doc_id", pa.int64()), *((n, pa.float64()) for n in names)])
    schema = ", ".join(["doc_id long", *(f"`{n}` double" for n in names)])
    return map_texts(id_and_text(docs, id_col, text_col), run, schema, fields)


def remove_toxic(docs: DataFrame, chain: list[Link], category: str, limit: float, text_col: str = "text") -> DataFrame:
    """The rows whose probability of ``category`` is at most ``limit``, unchanged; texts without words stay."""
    at = [link.category for link in chain].index(category)
    return filter_texts(docs, text_col, lambda texts: [not t or predict(t, chain)[at] <= limit for t in texts])

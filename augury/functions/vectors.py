"""Expressions over class-probability arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_probabilities(probs: Column) -> Column:
    """Null or NaN entries count as 0."""
    return F.transform(probs, lambda x: F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x))


def argmax(probs: Column) -> Column:
    """0-based index of the largest entry, ties to the lowest index; null when all are 0."""
    top = F.array_max(probs)
    return F.when(top > 0, (F.array_position(probs, top) - 1).cast("int"))


def one_hot(index: Column, k: int) -> Column:
    """A length-k array with 1.0 at ``index``."""
    return F.array(*[F.when(index == i, F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(k)])


def softmax(scores: Column) -> Column:
    """Normalise raw scores into probabilities, stably."""
    top = F.array_max(scores)
    ex = F.transform(scores, lambda s: F.exp(s - top))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(ex, lambda x: x / total)


def normalise(weights: Column) -> Column:
    """Scale non-negative weights to sum 1; all zero stays all zero."""
    total = F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(total > 0, F.transform(weights, lambda x: x / total)).otherwise(
        F.transform(weights, lambda x: F.lit(0.0))
    )


def softmax_k(scores: Column, k: int) -> Column:
    """Softmax of a length-k array without higher-order functions.

    ``scores`` should be a column reference: each element is read k times, so
    an expensive expression belongs in its own column first (see
    :func:`with_softmax`).
    """
    xs = [F.element_at(scores, i + 1) for i in range(k)]
    top = F.greatest(*xs) if k > 1 else xs[0]
    ex = [F.exp(x - top) for x in xs]
    total = sum(ex[1:], ex[0])
    return F.array(*[e / total for e in ex])


def with_softmax(df, scores: Column, k: int, out: str):
    """``df`` plus ``out``, the softmax of ``scores``, computed once per row."""
    tmp = f"{out}__scores"
    return df.withColumn(tmp, scores).withColumn(out, softmax_k(F.col(tmp), k)).drop(tmp)

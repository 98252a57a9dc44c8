"""Feature preparation: supervised cuts, rare values, useless columns, term counts."""

from __future__ import annotations

import math

import numpy as np
import pytest
from augury.operators.learners import learner
from augury.operators.metrics import P, Y
from augury.operators.schema import NOMINAL, Attribute, Header
from augury.operators.text import term_rows


def _entropy(counts: np.ndarray) -> float:
    n = counts.sum()
    if n <= 0:
        return 0.0
    p = counts[counts > 0] / n
    return float(-(p * np.log2(p)).sum())


def mdl_cuts(values: np.ndarray, counts: np.ndarray) -> list[float]:
    """Entropy cuts with the minimum-description-length stop, recursively; ties go to the lowest cut.

    ``values`` are sorted distinct values and ``counts`` their per-class row counts.
    """
    cuts: list[float] = []
    stack = [(0, len(values))]
    while stack:
        lo, hi = stack.pop()
        if hi - lo < 2:
            continue
        seg = counts[lo:hi]
        total = seg.sum(axis=0)
        n = total.sum()
        left = np.cumsum(seg, axis=0)[:-1]
        right = total - left
        nl, nr = left.sum(axis=1), right.sum(axis=1)
        best, best_e = -1, math.inf
        for i in range(len(left)):
            e = (nl[i] * _entropy(left[i]) + nr[i] * _entropy(right[i])) / n
            if e < best_e - 1e-12:
                best, best_e = i, e
        ent = _entropy(total)
        k = int((total > 0).sum())
        k1, k2 = int((left[best] > 0).sum()), int((right[best] > 0).sum())
        delta = math.log2(3 ** k - 2) - (k * ent - k1 * _entropy(left[best]) - k2 * _entropy(right[best]))
        if ent - best_e > (math.log2(n - 1) + delta) / n:
            cuts.append(float((values[lo + best] + values[lo + best + 1]) / 2.0))
            stack.append((lo, lo + best + 1))
            stack.append((lo + best + 1, hi))
    return sorted(cuts)


def test_absent_indicators_count(spark):
    # Made-up counts: class 0 has red 3, green 1; class 1 has red 1, green 1, blue 2.
    rows = [("red", 0)] * 3 + [("green", 0), ("red", 1), ("green", 1), ("blue", 1), ("blue", 1)]
    domain = ["red", "green", "blue"]
    df = spark.createDataFrame([(float(domain.index(v)), float(c)) for v, c in rows], f"colour double, {Y} double")
    header = Header([Attribute("colour", NOMINAL, "string", domain)], Attribute(Y, NOMINAL, None, ["a", "b"]))
    model = learner("naive_bayes", nominal="indicators").fit(df, header)
    got = model.predict(df.where("colour = 0")).first()[P]
    on = [[4 / 6, 2 / 6, 1 / 6], [2 / 6, 2 / 6, 3 / 6]]
    want = [5 / 10 * p[0] * (1 - p[1]) * (1 - p[2]) for p in on]
    assert got == pytest.approx([w / sum(want) for w in want])
    nothing = spark.createDataFrame([(None,)], "colour double")
    assert model.predict(nothing).first()[P] == pytest.approx([0.5, 0.5])


def test_term_counts_ignore_case(spark):
    df = spark.createDataFrame([(1, "Hello hello WORLD"), (2, "world"), (3, None)], "id long, text string")
    out = {(r["id"], r["term"]): (r["term_index"], r["tf"]) for r in term_rows(df, "id", "text", 10).collect()}
    assert out[(1, "hello")] == (1, 2) and out[(1, "world")] == (0, 1) and (3, "world") not in out
    assert pytest.approx(1) == len([k for k in out if k[0] == 2])


def test_text_vectorizer_options(spark):
    from pyspark.ml.functions import vector_to_array

    from augury.operators.text import fit_text_vectorizer

    df = spark.createDataFrame([(1, "the cat sat"), (2, "the cat ran"), (3, None)], "id long, text string")
    plain = fit_text_vectorizer(df, "text", 10)
    assert plain.vocabulary[:2] == ["cat", "the"]
    no_stop = fit_text_vectorizer(df, "text", 10, stopwords=["the"])
    assert "the" not in no_stop.vocabulary
    pairs = fit_text_vectorizer(df, "text", 10, ngram=2)
    assert pairs.vocabulary[0] == "the cat"
    weighted = fit_text_vectorizer(df, "text", 10, idf=True)
    rows = {r["id"]: r["v"] for r in weighted.transform(df).select("id", vector_to_array("features").alias("v")).collect()}
    cat = weighted.vocabulary.index("cat")
    sat = weighted.vocabulary.index("sat")
    assert rows[1][cat] < rows[1][sat] and sum(rows[3]) == 0

"""Test-then-train equals a sequential naive Bayes that predicts each row, then learns it."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from augury.operators.metrics import P, Y
from augury.operators.prequential import prequential_scores
from augury.operators.schema import NOMINAL
from augury.plans.risk import labelled_frame


def sequential_predictions(rows, header):
    """The same pass in plain Python, one row at a time."""
    k = len(header.class_domain)
    stats = {"cc": np.zeros(k)}
    for a in header.features:
        stats[a.name] = np.zeros((k, len(a.domain))) if a.kind == NOMINAL else np.zeros((k, 3))
    out = []
    for r in rows:
        y = int(r[Y])
        n = stats["cc"].sum()
        lp = np.log((stats["cc"] + 1) / (n + k))
        for a in header.features:
            x = r[a.name]
            if x is None or (isinstance(x, float) and math.isnan(x)):
                continue
            s = stats[a.name]
            if a.kind == NOMINAL:
                lp += np.log((s[:, int(x)] + 1) / (s.sum(axis=1) + len(a.domain)))
                continue
            cnt, sm, sq = s[:, 0], s[:, 1], s[:, 2]
            ac = cnt.sum()
            if ac == 0:
                continue
            am = sm.sum() / ac
            av = max(sq.sum() / ac - am * am, 0.0)
            floor = max(math.sqrt(av) * 1e-3, 1e-6)
            for c in range(k):
                m, var = (sm[c] / cnt[c], sq[c] / cnt[c] - (sm[c] / cnt[c]) ** 2) if cnt[c] > 0 else (am, av)
                sd = max(math.sqrt(max(var, 0.0)), floor)
                lp[c] += -math.log(sd) - 0.5 * math.log(2 * math.pi) - 0.5 * ((x - m) / sd) ** 2
        out.append((r["obs_id"], int(np.argmax(lp))))
        stats["cc"][y] += 1
        for a in header.features:
            x = r[a.name]
            if x is None or (isinstance(x, float) and math.isnan(x)):
                continue
            if a.kind == NOMINAL:
                stats[a.name][y, int(x)] += 1
            else:
                stats[a.name][y] += [1, x, x * x]
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sequential_pass(spark, request, folder):
    labelled, header, _ = labelled_frame(spark, request.getfixturevalue(folder), "risk")
    # exact repeats are identical, so keep one copy per obs_id to make the order total
    labelled = labelled.dropDuplicates(["obs_id"])
    scored, _ = prequential_scores(labelled, header, ["loaded_at", "obs_id"])
    got = {r["obs_id"]: int(np.argmax(r[P])) for r in scored.select("obs_id", P).collect()}
    rows = sorted(labelled.collect(), key=lambda r: (r["loaded_at"], r["obs_id"]))
    want = dict(sequential_predictions(rows, header))
    assert got == want


def test_result_does_not_depend_on_partitioning(spark, small):
    labelled, header, _ = labelled_frame(spark, small, "risk")
    a, _ = prequential_scores(labelled, header, ["loaded_at", "obs_id"])
    b, _ = prequential_scores(labelled.repartition(5), header, ["loaded_at", "obs_id"])
    key = F.col("obs_id")
    left = sorted((r[0], tuple(round(x, 9) for x in r[1])) for r in a.select(key, P).collect())
    right = sorted((r[0], tuple(round(x, 9) for x in r[1])) for r in b.select(key, P).collect())
    assert left == right

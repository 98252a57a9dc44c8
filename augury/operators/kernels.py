"""Nystrom feature maps: kernel machines as linear ones on an approximate kernel feature space.

A fixed number of landmark rows is drawn from the training rows by a seeded
exact sample (so the map is bounded whatever the data size); with ``K`` the
kernel matrix of the landmarks, a row x maps to ``K^{-1/2} k(x, landmarks)``,
whose inner products approximate the kernel (Williams and Seeger, 2001).
The map is applied by an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from augury.operators.sampling import sample_n


def kernel_matrix(a: np.ndarray, b: np.ndarray, spec: dict) -> np.ndarray:
    kind, gamma, degree, coef0 = spec["kernel"], spec["gamma"], spec["degree"], spec["coef0"]
    if kind in ("rbf", "radial"):
        d2 = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
        return np.exp(-gamma * np.maximum(d2, 0.0))
    if kind in ("poly", "polynomial"):
        return (gamma * (a @ b.T) + coef0) ** degree
    if kind == "sigmoid":
        return np.tanh(gamma * (a @ b.T) + coef0)
    raise ValueError(f"unknown kernel {kind!r}")


def fit_kernel_map(train: DataFrame, header, prep, params: dict, seed: int = 1) -> dict:
    """Landmarks and projection of the kernel named in ``params`` (rbf, poly, sigmoid)."""
    from augury.operators.learners import feature_array

    plain = type(prep)(prep.fill, prep.mean, prep.sd, prep.one_hot, prep.scale, None)
    ids = [c for c in train.columns if c not in ("__y",)]
    rows = sample_n(train.select(*ids, feature_array(header, plain).alias("__xk")), int(params["landmarks"]),
                    ids, seed)
    marks = np.array([r["__xk"] for r in rows.select("__xk").collect()], dtype=float)
    n_feat = marks.shape[1] if marks.size else 1
    spec = {"kernel": params["kernel"], "gamma": params.get("gamma") or 1.0 / n_feat,
            "degree": int(params.get("degree", 3)), "coef0": float(params.get("coef0", 0.0))}
    k = kernel_matrix(marks, marks, spec)
    vals, vecs = np.linalg.eigh((k + k.T) / 2)
    keep = vals > 1e-10 * max(vals.max(initial=0.0), 1e-300)
    proj = (vecs[:, keep] / np.sqrt(vals[keep])).T
    return {**spec, "landmarks": marks.tolist(), "proj": proj.tolist()}


def kernel_udf(spec: dict):
    """A pandas UDF from the prepared feature array to the Nystrom features."""
    blob = json.dumps(spec)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def nystrom(col: pd.Series) -> pd.Series:
        st = json.loads(blob)
        if len(col) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(col.to_numpy()).astype(float)
        feats = kernel_matrix(x, np.asarray(st["landmarks"], dtype=float), st) @ np.asarray(st["proj"], dtype=float).T
        return pd.Series(list(feats))

    return nystrom

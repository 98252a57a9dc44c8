"""Saving and loading models with their header and priors.

A model folder holds ``bundle`` (JSON text: learner, parameters, header, priors,
preparation and any statistics) and, for ``pyspark.ml`` models, ``ml`` written
by the model's own ``MLWriter``.  Everything goes through Spark's file system
layer, so the folder may be on any shared store.  Per-group models are one
Parquet table with a row per group.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.operators.learners import Model, NaiveBayesModel, SparkMLModel, load_ml_model
from augury.operators.schema import Header


def _write_text(spark: SparkSession, text: str, path: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)


def _read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def save_model(spark: SparkSession, model: Model, path: str) -> str:
    """Write ``model`` below ``path`` (which must not exist yet)."""
    bundle = model.bundle()
    if isinstance(model, SparkMLModel):
        model.ml_model.save(f"{path}/ml")
    _write_text(spark, json.dumps(bundle), f"{path}/bundle")
    return path


def model_from_bundle(bundle: dict, ml_model=None) -> Model:
    header = Header.from_json(json.dumps(bundle["header"]))
    kind = bundle.get("kind")
    if kind == "NaiveBayesModel":
        return NaiveBayesModel(bundle["learner"], bundle["params"], header, bundle["priors"], bundle["extra"])
    if kind == "SparkMLModel":
        return SparkMLModel(bundle["learner"], bundle["params"], header, bundle["priors"], bundle["extra"],
                            ml_model=ml_model)
    from augury.operators import custom_learners

    return custom_learners.from_bundle(bundle)


def load_model(spark: SparkSession, path: str) -> Model:
    """Restore a model saved by :func:`save_model`."""
    bundle = json.loads(_read_text(spark, f"{path}/bundle"))
    ml_model = None
    if bundle.get("kind") == "SparkMLModel":
        ml_model = load_ml_model(bundle["extra"]["ml_class"], f"{path}/ml")
    return model_from_bundle(bundle, ml_model)


def save_model_table(models: DataFrame, path: str) -> str:
    """Write a table of per-group models (one row each) as Parquet."""
    models.write.mode("errorifexists").parquet(path)
    return path


def payload_column(header: Header, learner: str, params: dict, stat_cols: list[str]):
    """A binary, self-contained model payload for each row of a per-group statistics table."""
    head = json.dumps({"learner": learner, "params": params, "header": json.loads(header.to_json()),
                       "kind": "NaiveBayesModel"})
    return F.encode(
        F.to_json(F.struct(F.lit(head).alias("bundle"), F.struct(*[F.col(c) for c in stat_cols]).alias("stats"))),
        "UTF-8",
    )


def model_from_payload(payload: bytes) -> Model:
    """Rebuild a model from :func:`payload_column` bytes."""
    d = json.loads(bytes(payload).decode("utf-8"))
    bundle = json.loads(d["bundle"])
    stats = d["stats"]
    header = Header.from_json(json.dumps(bundle["header"]))
    counts = stats["class_counts"]
    n, k = sum(counts), len(header.class_domain)
    priors = [(c + 1.0) / (n + k) for c in counts]
    return NaiveBayesModel(bundle["learner"], bundle["params"], header, priors, {"stats": stats})

"""Scoring parameters of a naive Bayes model as literals."""

from __future__ import annotations

from augury.operators import naive_bayes as nb
from augury.operators.schema import NOMINAL, Attribute, Header


def test_a_field_with_many_values_takes_one_literal(spark, monkeypatch):
    header = Header([Attribute("town", NOMINAL, "string", [f"t{i}" for i in range(400)])], Attribute("kind", NOMINAL, "int", ["x", "y"]))
    stats = {"class_counts": [500.0, 300.0], "town__counts": [float(i % 7) for i in range(800)]}
    pref = nb.literal_params(header, stats)
    made, lit = [], nb.F.lit
    monkeypatch.setattr(nb.F, "lit", lambda v: made.append(v) or lit(v))
    column = pref("town__logp")
    assert len(made) == 1
    values = spark.range(1).select(column).first()[0]
    assert len(values) == 800 and all(v < 0 for v in values)

"""PMML regression models: written from fitted linear models, read back and scored as column expressions.

A PMML ``RegressionModel`` is a header (data dictionary and mining schema,
with missing-value replacements) plus regression tables of numeric and
categorical predictors.  Reading one gives a Spark ``Column`` per output, so
scoring stays a per-row projection inside whole-stage code generation.
Supported: ``functionName`` regression (one table) and classification (one
table per target category, normalised by softmax or logit).
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from augury.operators.learners import SparkMLModel, feature_names
from augury.operators.schema import NOMINAL

NS = "http://www.dmg.org/PMML-4_4"


@dataclass
class MiningField:
    name: str
    optype: str
    usage: str = "active"
    replacement: float | str | None = None
    values: list[str] | None = None
    invalid_as_missing: bool = False


@dataclass
class RegressionTable:
    intercept: float
    numeric: list[tuple[str, float, int]] = field(default_factory=list)
    categorical: list[tuple[str, str, float]] = field(default_factory=list)
    category: str | None = None


@dataclass
class PmmlRegression:
    function: str
    fields: list[MiningField]
    tables: list[RegressionTable]
    normalization: str = "none"

    @property
    def target(self) -> str:
        return next(f.name for f in self.fields if f.usage in ("target", "predicted"))


def linear_regression_pmml(model: SparkMLModel) -> str:
    """The PMML text of a fitted linear regression (one-hot nominal fields become categorical predictors)."""
    prep = model.extra["prep"]
    names = feature_names(model.header, model._prep())
    coefs = dict(zip(names, model.ml_model.coefficients.toArray().tolist()))
    root = ET.Element("PMML", {"xmlns": NS, "version": "4.4"})
    dd = ET.SubElement(root, "DataDictionary")
    rm = ET.Element("RegressionModel", {"functionName": "regression", "modelName": model.learner})
    ms = ET.SubElement(rm, "MiningSchema")
    table = ET.Element("RegressionTable", {"intercept": repr(float(model.ml_model.intercept))})
    for a in model.header.features:
        if a.kind == NOMINAL:
            df_ = ET.SubElement(dd, "DataField", {"name": a.name, "optype": "categorical", "dataType": "string"})
            for v in a.domain or []:
                ET.SubElement(df_, "Value", {"value": v})
            mode = int(prep["fill"][a.name])
            ET.SubElement(ms, "MiningField", {"name": a.name, "missingValueReplacement": (a.domain or [""])[mode],
                                              "invalidValueTreatment": "asMissing"})
            for v in a.domain or []:
                ET.SubElement(table, "CategoricalPredictor",
                              {"name": a.name, "value": v, "coefficient": repr(coefs[f"{a.name}={v}"])})
        else:
            kind = "date" if a.kind == "date" else "double"
            ET.SubElement(dd, "DataField", {"name": a.name, "optype": "continuous", "dataType": kind})
            ET.SubElement(ms, "MiningField", {"name": a.name, "missingValueReplacement": repr(prep["fill"][a.name])})
            ET.SubElement(table, "NumericPredictor", {"name": a.name, "coefficient": repr(coefs[a.name])})
    label = model.header.label.name
    ET.SubElement(dd, "DataField", {"name": label, "optype": "continuous", "dataType": "double"})
    ET.SubElement(ms, "MiningField", {"name": label, "usageType": "target"})
    rm.append(table)
    root.append(rm)
    return ET.tostring(root, encoding="unicode")


def _tag(e: ET.Element) -> str:
    return e.tag.split("}")[-1]


def read_pmml(text: str) -> PmmlRegression:
    """Parse a PMML document holding one RegressionModel."""
    root = ET.fromstring(text)
    optypes, values = {}, {}
    for e in root.iter():
        if _tag(e) == "DataField":
            optypes[e.get("name")] = e.get("optype")
            vals = [v.get("value") for v in e if _tag(v) == "Value"]
            values[e.get("name")] = vals or None
    model = next(e for e in root.iter() if _tag(e) == "RegressionModel")
    fields = []
    tables = []
    for e in model:
        if _tag(e) == "MiningSchema":
            for mf in e:
                rep = mf.get("missingValueReplacement")
                opt = optypes.get(mf.get("name"), "continuous")
                if rep is not None and opt == "continuous":
                    rep = float(rep)
                fields.append(MiningField(mf.get("name"), opt, mf.get("usageType", "active"), rep,
                                          values.get(mf.get("name")),
                                          mf.get("invalidValueTreatment") == "asMissing"))
        elif _tag(e) == "RegressionTable":
            t = RegressionTable(float(e.get("intercept", "0")), category=e.get("targetCategory"))
            for p in e:
                if _tag(p) == "NumericPredictor":
                    t.numeric.append((p.get("name"), float(p.get("coefficient")), int(p.get("exponent", "1"))))
                elif _tag(p) == "CategoricalPredictor":
                    t.categorical.append((p.get("name"), p.get("value"), float(p.get("coefficient"))))
            tables.append(t)
    return PmmlRegression(model.get("functionName"), fields, tables, model.get("normalizationMethod", "none"))


def _bound(df: DataFrame, f: MiningField) -> Column:
    """The incoming column for a mining field: by exact name; absent or mistyped values take the replacement."""
    types = {x.name: x.dataType for x in df.schema.fields}
    t = types.get(f.name)
    if f.optype == "continuous":
        c = F.col(f"`{f.name}`")
        if isinstance(t, (T.NumericType, T.BooleanType)):
            x = c.cast("double")
        elif isinstance(t, T.DateType):
            # dates count in milliseconds since 1970-01-01 UTC, as the models encode them
            x = F.unix_date(c).cast("double") * 86_400_000.0
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            x = F.unix_millis(c.cast("timestamp")).cast("double")
        else:
            x = F.lit(None).cast("double")
        x = F.when(~F.isnan(x), x)
    else:
        x = F.col(f"`{f.name}`") if isinstance(t, T.StringType) else F.lit(None).cast("string")
        if f.invalid_as_missing and f.values:
            x = F.when(x.isin(f.values), x)
    return F.coalesce(x, F.lit(f.replacement)) if f.replacement is not None else x


def _table_value(df: DataFrame, model: PmmlRegression, t: RegressionTable) -> Column:
    by_name = {f.name: f for f in model.fields}
    total = F.lit(t.intercept)
    for name, coef, exp in t.numeric:
        total = total + F.lit(coef) * F.pow(_bound(df, by_name[name]), F.lit(float(exp)))
    for name, value, coef in t.categorical:
        total = total + F.when(_bound(df, by_name[name]) == value, F.lit(coef)).otherwise(F.lit(0.0))
    return total


def score_pmml(df: DataFrame, text: str) -> DataFrame:
    """``df`` plus ``<target>_predicted`` (and per-category probabilities for classification)."""
    model = read_pmml(text)
    target = model.target
    if model.function == "regression":
        return df.withColumn(f"{target}_predicted", _table_value(df, model, model.tables[0]))
    scores = [_table_value(df, model, t) for t in model.tables]
    if model.normalization == "softmax":
        top = F.greatest(*scores) if len(scores) > 1 else scores[0]
        exps = [F.exp(s - top) for s in scores]
        total = exps[0]
        for e in exps[1:]:
            total = total + e
        probs = [e / total for e in exps]
    else:
        probs = [F.lit(1.0) / (F.lit(1.0) + F.exp(-s)) for s in scores]
    names = [t.category for t in model.tables]
    out = df
    for name, p in zip(names, probs):
        out = out.withColumn(f"{target}_prob_{name}", p)
    cols = [F.col(f"{target}_prob_{n}") for n in names]
    best = F.greatest(*cols) if len(cols) > 1 else cols[0]
    pick = F.lit(None).cast("string")
    for n, c in reversed(list(zip(names, cols))):
        pick = F.when(c == best, F.lit(n)).otherwise(pick)
    return out.withColumn(f"{target}_predicted", pick)


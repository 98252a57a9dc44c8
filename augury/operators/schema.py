"""Field metadata, model headers and encoding.

A *field spec* declares each input column's physical type, role (id, group,
order, feature, label, ignore), modelling type (numeric, nominal, date, string)
and, for nominal fields, an optional legal-value list.  A *header* is what a
model remembers of its inputs: the ordered features with their modelling types,
closed nominal domains and training column types, plus the label.  Encoding
turns rows into doubles by the header; anything null, NaN, unseen or of the
wrong type becomes missing (null) rather than an error.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC, NOMINAL, DATE, STRING = "numeric", "nominal", "date", "string"

# Largest nominal domain kept in a header (domains are held as literal maps).
MAX_DOMAIN = 100_000


@dataclass(frozen=True)
class FieldSpec:
    name: str
    physical_type: str
    role: str
    modelling_type: str
    date_format: str | None = None
    legal_values: tuple[str, ...] | None = None


def read_field_specs(specs: DataFrame) -> list[FieldSpec]:
    """Field specs from a metadata table (one small row per field, in table order)."""
    out = []
    for r in specs.collect():
        legal = r["legal_values"]
        out.append(
            FieldSpec(
                r["field_name"], r["physical_type"], r["role"], r["modelling_type"], r["date_format"],
                tuple(legal) if legal is not None else None,
            )
        )
    return out


@dataclass
class Attribute:
    name: str
    kind: str
    spark_type: str | None = None
    domain: list[str] | None = None


@dataclass
class Header:
    features: list[Attribute]
    label: Attribute
    group_cols: list[str] = field(default_factory=list)
    # Term-count vectors; the domain of each is its terms.
    vectors: list[Attribute] = field(default_factory=list)

    @property
    def class_domain(self) -> list[str]:
        return list(self.label.domain or [])

    @property
    def is_classifier(self) -> bool:
        return self.label.kind == NOMINAL

    def feature(self, name: str) -> Attribute:
        for a in self.features:
            if a.name == name:
                return a
        raise KeyError(name)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "Header":
        d = json.loads(text)
        vectors = [Attribute(**a) for a in d.get("vectors", [])]
        return Header([Attribute(**a) for a in d["features"]], Attribute(**d["label"]), d.get("group_cols", []), vectors)


def modelling_fields(specs: Sequence[FieldSpec], label: str) -> list[FieldSpec]:
    """Feature fields in declared order, then the label; ids, groups, order, ignored and other labels are out."""
    feats = [s for s in specs if s.role == "feature" and s.name != label]
    lab = [s for s in specs if s.name == label]
    if not lab:
        raise ValueError(f"label {label!r} is not a declared field")
    return feats + lab


def select_features(df: DataFrame, specs: Sequence[FieldSpec], label: str) -> DataFrame:
    """Project onto the modelling fields, label last; values and types unchanged."""
    return df.select(*[s.name for s in modelling_fields(specs, label)])


def drop_text(df: DataFrame, specs: Sequence[FieldSpec], text_vectorised: Sequence[str] = ()) -> DataFrame:
    """Remove free-text (modelling type string) fields that no text vectoriser consumes."""
    kinds = {s.name: s.modelling_type for s in specs}
    keep = [c for c in df.columns if kinds.get(c) != STRING or c in text_vectorised]
    return df.select(*keep)


def discover_domains(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of several string columns, in one scan.

    The columns are unpivoted into (field, value) pairs and de-duplicated with a
    partial aggregation, so only distinct pairs reach the driver.
    """
    if not cols:
        return {}
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("string").alias("v")) for c in cols])
        ).alias("p")
    ).select("p.f", "p.v")
    distinct = pairs.filter(F.col("v").isNotNull()).distinct()
    rows = distinct.collect()
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        out[r["f"]].append(r["v"])
    for c in cols:
        if len(out[c]) > MAX_DOMAIN:
            raise ValueError(f"nominal field {c} has {len(out[c])} values; declare it as string instead")
        out[c].sort()
    return out


def nominal_domain_rows(df: DataFrame, specs: Sequence[FieldSpec], fields: Sequence[str]) -> DataFrame:
    """(field_name, value, value_index): declared lists keep their order, others are sorted distinct values."""
    spark = df.sparkSession
    by_name = {s.name: s for s in specs}
    undeclared = [f for f in fields if by_name[f].legal_values is None]
    declared_rows = [
        (f, v, i) for f in fields if by_name[f].legal_values is not None for i, v in enumerate(by_name[f].legal_values)
    ]
    schema = "field_name string, value string, value_index int"
    parts = [spark.createDataFrame(declared_rows, schema)]
    if undeclared:
        from pyspark.sql import Window

        pairs = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).alias("v")) for c in undeclared])).alias("p")
        ).select(F.col("p.f").alias("field_name"), F.col("p.v").alias("value"))
        distinct = pairs.filter(F.col("value").isNotNull()).distinct()
        w = Window.partitionBy("field_name").orderBy("value")
        parts.append(distinct.withColumn("value_index", (F.row_number().over(w) - 1).cast("int")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_header(
    df: DataFrame,
    specs: Sequence[FieldSpec],
    label: str,
    exclude: Iterable[str] = (),
    keep_text: bool = False,
    group_cols: Sequence[str] = (),
    domains: dict[str, list[str]] | None = None,
) -> Header:
    """The header of a model trained on ``df``: fields present, types, domains.

    Fails when fewer than half (integer division) of the declared modelling
    fields are present.  Undeclared nominal domains come from the data in one
    scan unless ``domains`` supplies them.
    """
    fields = [s for s in modelling_fields(specs, label) if s.name not in set(exclude)]
    present = [s for s in fields if s.name in df.columns]
    if len(present) < len(fields) // 2 or label not in df.columns:
        missing = [s.name for s in fields if s.name not in df.columns]
        raise ValueError(f"too few declared fields are present; missing {missing}")
    types = dict(df.dtypes)
    need = [
        s.name for s in present
        if s.modelling_type == NOMINAL and s.legal_values is None and not (domains and s.name in domains)
    ]
    found = dict(domains or {})
    found.update(discover_domains(df, need))
    attrs = []
    for s in present:
        if s.modelling_type == STRING and not keep_text:
            continue
        dom = list(s.legal_values) if s.legal_values is not None else found.get(s.name)
        attrs.append(Attribute(s.name, s.modelling_type, types[s.name], dom if s.modelling_type == NOMINAL else None))
    lab = [a for a in attrs if a.name == label][0]
    feats = [a for a in attrs if a.name != label and a.name not in set(group_cols)]
    return Header(feats, lab, list(group_cols))


def _is_numeric_type(t: T.DataType) -> bool:
    return isinstance(t, (T.NumericType, T.BooleanType))


def accepts(kind: str, t: T.DataType) -> bool:
    """Whether a column of Spark type ``t`` can feed a field of modelling type ``kind``."""
    if kind == NUMERIC:
        return _is_numeric_type(t)
    if kind in (NOMINAL, STRING):
        return isinstance(t, T.StringType)
    if kind == DATE:
        return isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType))
    return False


def encode_value(attr: Attribute, c: Column, dtype: T.DataType | None) -> Column:
    """One field as a double: numbers as they are (NaN missing), booleans 1/0,
    dates as epoch milliseconds, nominal values as their domain index."""
    if dtype is None or not accepts(attr.kind, dtype):
        return F.lit(None).cast("double")
    if attr.kind == NUMERIC:
        if isinstance(dtype, T.BooleanType):
            return F.when(c, F.lit(1.0)).when(~c, F.lit(0.0))
        d = c.cast("double")
        return F.when(~F.isnan(d), d)
    if attr.kind == DATE:
        if isinstance(dtype, T.DateType):
            return (F.unix_date(c).cast("double") * 86_400_000.0)
        return F.unix_millis(c.cast("timestamp")).cast("double")
    if attr.kind == NOMINAL:
        dom = attr.domain or []
        if not dom:
            return F.lit(None).cast("double")
        mapping = F.create_map(*[x for i, v in enumerate(dom) for x in (F.lit(v), F.lit(float(i)))])
        return F.try_element_at(mapping, c)
    return F.lit(None).cast("double")


def encode(df: DataFrame, header: Header, keep: Sequence[str] = (), with_label: bool = True) -> DataFrame:
    """``keep`` columns, then one double per header feature (and the label) by name, and the header's vectors as they are."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    attrs = list(header.features) + ([header.label] if with_label else [])
    cols = [F.col(k) for k in keep]
    for a in attrs:
        src = F.col(a.name) if a.name in fields else F.lit(None)
        cols.append(encode_value(a, src, fields.get(a.name)).alias(a.name))
    return df.select(*cols, *[v.name for v in header.vectors])


def binding_report(schema: T.StructType, header: Header, with_label: bool = True) -> list[tuple[str, str, str | None, str]]:
    """How each model field binds to an incoming schema: (field, model type, incoming type, status)."""
    incoming = {f.name: f.dataType for f in schema.fields}
    rows = []
    for a in list(header.features) + ([header.label] if with_label else []):
        t = incoming.get(a.name)
        if t is None:
            rows.append((a.name, a.kind, None, "absent"))
        else:
            rows.append((a.name, a.kind, t.simpleString(), "matched" if accepts(a.kind, t) else "type_mismatch"))
    return rows


def check_test_schema(train_types: dict[str, str], test: DataFrame, header: Header) -> None:
    """A separate test table must hold the label, half the model fields, and equal types on shared fields."""
    types = dict(test.dtypes)
    if header.label.name not in types:
        raise ValueError(f"test table lacks the label {header.label.name}")
    shared = [a for a in header.features if a.name in types]
    if len(shared) + 1 < (len(header.features) + 1) // 2:
        raise ValueError("test table holds fewer than half of the model's fields")
    bad = [a.name for a in header.features + [header.label]
           if a.name in types and train_types.get(a.name) not in (None, types[a.name])]
    if bad:
        raise ValueError(f"test table fields differ in type from training: {', '.join(bad)}")


def decode(index: Column, domain: Sequence[str]) -> Column:
    """Class index back to its label; missing or out of range gives null."""
    if not domain:
        return F.lit(None).cast("string")
    arr = F.array(*[F.lit(v) for v in domain])
    return F.when(index.isNotNull() & (index >= 0) & (index < len(domain)), F.element_at(arr, index.cast("int") + 1))

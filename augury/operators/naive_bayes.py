"""Naive Bayes for mixed data, as mergeable sufficient statistics.

Per class the model keeps: its row count; for each numeric (or date) feature
the count, sum and sum of squares of its non-missing values; for each nominal
feature the count of every domain value.  Fitting is one ``groupBy(...).agg``
(partial aggregation on the map side, so a hot group costs no more than a cold
one), statistics of separate fits add up exactly, and scoring is a column
expression (inside whole-stage code generation, no Python).

Likelihoods: a normal law per class for numeric features (variance floored),
Laplace-smoothed counts (+1) for nominal features; missing values are skipped;
priors are (n_c + 1) / (n + K).
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.functions.vectors import softmax, with_softmax
from augury.operators.metrics import Y
from augury.operators.schema import NOMINAL, Header

# Floor of a class's standard deviation, relative to the feature's overall one.
SD_FLOOR_RELATIVE = 1e-3
SD_FLOOR_ABSOLUTE = 1e-6


def stat_columns(header: Header) -> list[str]:
    cols = ["class_counts"]
    for a in header.features:
        if a.kind == NOMINAL:
            cols.append(f"{a.name}__counts")
        else:
            cols += [f"{a.name}__cnt", f"{a.name}__sum", f"{a.name}__sq"]
    return cols


def fit_statistics(encoded: DataFrame, header: Header, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row of statistics per group from encoded rows with class index ``__y``."""
    k = len(header.class_domain)
    y = F.col(Y)
    labelled = encoded.filter(y.isNotNull())
    aggs = [F.array(*[F.count_if(y == c).cast("double") for c in range(k)]).alias("class_counts")]
    for a in header.features:
        x = F.col(a.name)
        if a.kind == NOMINAL:
            v = len(a.domain or [])
            aggs.append(
                F.array(*[F.count_if((y == c) & (x == float(j))).cast("double") for c in range(k) for j in range(v)])
                .alias(f"{a.name}__counts")
            )
        else:
            ok = x.isNotNull()
            aggs += [
                F.array(*[F.count_if((y == c) & ok).cast("double") for c in range(k)]).alias(f"{a.name}__cnt"),
                F.array(*[F.coalesce(F.sum(F.when(y == c, x)), F.lit(0.0)) for c in range(k)]).alias(f"{a.name}__sum"),
                F.array(*[F.coalesce(F.sum(F.when(y == c, x * x)), F.lit(0.0)) for c in range(k)]).alias(f"{a.name}__sq"),
            ]
    return labelled.groupBy(*group_cols).agg(*aggs)


def stat_lengths(header: Header) -> dict[str, int]:
    """Length of every statistics array."""
    k = len(header.class_domain)
    out = {"class_counts": k}
    for a in header.features:
        if a.kind == NOMINAL:
            out[f"{a.name}__counts"] = k * len(a.domain or [])
        else:
            out.update({f"{a.name}__cnt": k, f"{a.name}__sum": k, f"{a.name}__sq": k})
    return out


def merge_statistics(stats: DataFrame, header: Header, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add up statistics rows of the same group (an update is a union plus this).

    Element-wise sums are ordinary partial aggregations, so any number of rows
    per group merge without gathering them.
    """
    lengths = stat_lengths(header)
    aggs = [
        F.array(*[F.coalesce(F.sum(F.element_at(F.col(c), i + 1)), F.lit(0.0)) for i in range(n)]).alias(c)
        for c, n in lengths.items()
    ]
    return stats.groupBy(*group_cols).agg(*aggs)


def add_statistics(a: dict, b: dict, header: Header) -> dict:
    """Element-wise sum of two collected statistics rows; the values that ``a`` has seen stay its domain."""
    return {**a, **{c: [x + y for x, y in zip(a[c], b[c])] for c in stat_columns(header)}}


def term_statistics(encoded: DataFrame, header: Header) -> dict[str, list[list[float]]]:
    """``<vector>__terms``: for each class how often every term occurs, for the header's term-count vectors."""
    if not header.vectors:
        return {}
    sums = encoded.filter(F.col(Y).isNotNull()).groupBy(Y).agg(*[Summarizer.sum(F.col(v.name)).alias(v.name) for v in header.vectors])
    per_class = {int(r[Y]): r for r in sums.collect()}
    classes = range(len(header.class_domain))
    return {
        f"{v.name}__terms": [per_class[c][v.name].toArray().tolist() if c in per_class else [0.0] * len(v.domain) for c in classes]
        for v in header.vectors
    }


def add_terms(a: dict, b: dict) -> dict:
    return {name: [[x + y for x, y in zip(p, q)] for p, q in zip(a[name], counts)] for name, counts in b.items()}


def term_scores(vector: str, counts: list[list[float]]) -> Column:
    """What a row's terms add to the log score of each class: terms are drawn from its smoothed counts (+1)."""
    out = []
    for own in counts:
        total = sum(own) + len(own)
        logs = F.from_json(F.lit(json.dumps([math.log((n + 1) / total) for n in own])), "array<double>")
        products = F.zip_with(vector_to_array(vector), logs, lambda n, log: n * log)
        out.append(F.aggregate(products, F.lit(0.0), lambda s, x: s + x))
    return F.array(*out)


def seen_values(encoded: DataFrame, header: Header, group_cols: Sequence[str], declared: Sequence[str] = ()) -> DataFrame:
    """``<feature>__seen`` per group: 1 for each domain value that its rows hold, labelled or not.

    The domains of ``declared`` features hold for every group, so they get no column.
    """
    aggs = [
        F.array(*[F.max(F.when(F.col(a.name) == float(j), 1.0).otherwise(0.0)) for j in range(len(a.domain))]).alias(f"{a.name}__seen")
        for a in header.features
        if a.kind == NOMINAL and a.domain and a.name not in declared
    ]
    return encoded.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__rows"), *aggs).drop("__rows")


def _indicator_logs(counts: Sequence[float], k: int) -> list[float]:
    """For each class and value, the log probability that its indicator is on and all others are off (+1 smoothing)."""
    v, out = len(counts) // k, []
    for c in range(k):
        own = counts[c * v : (c + 1) * v]
        n = sum(own) + 2.0
        off = [math.log(1.0 - (x + 1.0) / n) for x in own]
        every = sum(off)
        out += [math.log((x + 1.0) / n) + every - o for x, o in zip(own, off)]
    return out


def scoring_params(header: Header, ref: Callable[[str], Column], seen: Sequence[str] = ()) -> list[Column]:
    """Per-model derived arrays: log priors, per-class means and deviations, nominal log-probabilities.

    Features in ``seen`` have a ``__seen`` array: the other values aren't in this
    model's domain, so they don't count in the smoothing and are missing in scoring.

    Computed once per model (a row of the model table), so scoring a row is
    only array look-ups.
    """
    k = len(header.class_domain)
    counts = ref("class_counts")
    n = F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x)
    out = [F.transform(counts, lambda c: F.log((c + 1.0) / (n + float(k)))).alias("lp")]
    for a in header.features:
        if a.kind == NOMINAL:
            v = len(a.domain or [])
            if v == 0:
                continue
            cnts = ref(f"{a.name}__counts")
            own = ref(f"{a.name}__seen") if a.name in seen else None
            size = F.lit(float(v)) if own is None else F.aggregate(own, F.lit(0.0), lambda acc, z: acc + z)
            logs = []
            for c in range(k):
                n_gc = F.aggregate(F.slice(cnts, c * v + 1, v), F.lit(0.0), lambda acc, z: acc + z)
                for j in range(v):
                    log = F.log((F.element_at(cnts, c * v + j + 1) + 1.0) / (n_gc + size))
                    logs.append(log if own is None else F.when(F.element_at(own, j + 1) > 0, log))
            out.append(F.array(*logs).alias(f"{a.name}__logp"))
        else:
            cnt, s, sq = ref(f"{a.name}__cnt"), ref(f"{a.name}__sum"), ref(f"{a.name}__sq")
            all_cnt = F.aggregate(cnt, F.lit(0.0), lambda acc, z: acc + z)
            all_mean = F.try_divide(F.aggregate(s, F.lit(0.0), lambda acc, z: acc + z), all_cnt)
            all_var = F.greatest(
                F.try_divide(F.aggregate(sq, F.lit(0.0), lambda acc, z: acc + z), all_cnt) - all_mean * all_mean,
                F.lit(0.0),
            )
            floor = F.greatest(F.sqrt(all_var) * SD_FLOOR_RELATIVE, F.lit(SD_FLOOR_ABSOLUTE))
            means, sds = [], []
            for c in range(k):
                cc = F.element_at(cnt, c + 1)
                mean = F.when(cc > 0, F.element_at(s, c + 1) / cc).otherwise(all_mean)
                var = F.when(cc > 0, F.element_at(sq, c + 1) / cc - mean * mean).otherwise(all_var)
                means.append(mean)
                sds.append(F.greatest(F.sqrt(F.greatest(var, F.lit(0.0))), floor))
            out.append(F.array(*means).alias(f"{a.name}__mean"))
            out.append(F.array(*sds).alias(f"{a.name}__sd"))
    return out


def log_scores(header: Header, pref: Callable[[str], Column]) -> Column:
    """Array of K unnormalised log posteriors for the current row from :func:`scoring_params`."""
    k = len(header.class_domain)
    terms = []
    half_log_2pi = 0.5 * math.log(2 * math.pi)
    for c in range(k):
        total = F.element_at(pref("lp"), c + 1)
        for a in header.features:
            x = F.col(a.name)
            if a.kind == NOMINAL:
                v = len(a.domain or [])
                if v == 0:
                    continue
                # element_at with a null index is not reliably null in generated code; guard it.
                term = F.when(x.isNotNull(), F.element_at(pref(f"{a.name}__logp"), x.cast("int") + (c * v + 1)))
            else:
                mean = F.element_at(pref(f"{a.name}__mean"), c + 1)
                sd = F.element_at(pref(f"{a.name}__sd"), c + 1)
                z = (x - mean) / sd
                term = F.when(x.isNotNull(), -F.log(sd) - half_log_2pi - 0.5 * z * z)
            total = total + F.coalesce(term, F.lit(0.0))
        terms.append(total)
    return F.array(*terms)


def probabilities(header: Header, pref: Callable[[str], Column]) -> Column:
    """Normalised class distribution of the current row."""
    return softmax(log_scores(header, pref))


def with_probabilities(df: DataFrame, header: Header, pref: Callable[[str], Column], out: str) -> DataFrame:
    """``df`` plus ``out``: the class distribution, with the log scores computed once per row."""
    return with_softmax(df, log_scores(header, pref), len(header.class_domain), out)


def literal_params(header: Header, stats: dict, indicators: bool = False) -> Callable[[str], Column]:
    """Scoring parameters of a single collected model, as literals.

    With ``indicators``, each nominal value is a yes/no field, whose absence counts too.
    """
    spark = SparkSession.builder.getOrCreate()  # threads have no active session of their own
    seen = [a.name for a in header.features if f"{a.name}__seen" in stats]
    names = stat_columns(header) + [f"{name}__seen" for name in seen]
    # The statistics are a row, not literals: an expression that repeats them for every value grows with its square.
    model = spark.createDataFrame([[[float(x) for x in stats[n]] for n in names]], ", ".join(f"`{n}` array<double>" for n in names))
    plain = Header([a for a in header.features if not (indicators and a.kind == NOMINAL)], header.label)
    row = model.select(*scoring_params(plain, lambda n: F.col(f"`{n}`"), seen)).first().asDict()
    if indicators:
        nominal = [a for a in header.features if a.kind == NOMINAL and a.domain]
        row |= {f"{a.name}__logp": _indicator_logs(stats[f"{a.name}__counts"], len(header.class_domain)) for a in nominal}

    @cache
    def pref(name: str) -> Column:
        # One literal for all values: a field with many values would need thousands of calls otherwise.
        return F.from_json(F.lit(json.dumps([None if v is None else float(v) for v in row[name]])), "array<double>")

    return pref


def with_scoring_params(models: DataFrame, header: Header, group_cols: Sequence[str], prefix: str = "__m_") -> DataFrame:
    """A per-group model table reduced to its scoring parameters, columns prefixed for joining."""
    seen = [a.name for a in header.features if f"{a.name}__seen" in models.columns]
    params = scoring_params(header, lambda c: F.col(c), seen)
    staged = models.select(*group_cols, "class_counts", *params)
    return staged.select(
        *[F.col(g).alias(f"{prefix}{g}") for g in group_cols],
        *[F.col(c).alias(f"{prefix}{c}") for c in staged.columns if c not in group_cols],
    )


def literal_ref(stats: dict) -> Callable[[str], Column]:
    """Resolver for a single model held as collected statistics."""
    def ref(name: str) -> Column:
        return F.array(*[F.lit(float(v)) for v in stats[name]])

    return ref


def column_ref(prefix: str = "__m_") -> Callable[[str], Column]:
    """Resolver for per-group models joined onto the rows as ``__m_<stat>`` columns."""
    def ref(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return ref


def priors_of(stats_counts: Column, k: int) -> Column:
    n = F.aggregate(stats_counts, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(stats_counts, lambda c: (c + 1.0) / (n + float(k)))


def model_text(header: Header, ref: Callable[[str], Column]) -> Column:
    """A readable description: per class its count and prior, per feature its mean and deviation or value counts."""
    k = len(header.class_domain)
    counts = ref("class_counts")
    n = F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x)
    parts = [F.lit(f"naive Bayes over {', '.join(a.name for a in header.features)}")]
    for c, cname in enumerate(header.class_domain):
        cc = F.element_at(counts, c + 1)
        parts.append(F.format_string(f"class {cname}: rows %.0f, prior %.6f", cc, (cc + 1.0) / (n + float(k))))
        for a in header.features:
            if a.kind == NOMINAL:
                v = len(a.domain or [])
                cnts = ref(f"{a.name}__counts")
                items = [
                    F.format_string(f"{val}=%.0f", F.element_at(cnts, c * v + j + 1)) for j, val in enumerate(a.domain or [])
                ]
                parts.append(F.concat(F.lit(f"  {a.name}: "), F.concat_ws(" ", *items) if items else F.lit("")))
            else:
                cnt = F.element_at(ref(f"{a.name}__cnt"), c + 1)
                mean = F.try_divide(F.element_at(ref(f"{a.name}__sum"), c + 1), cnt)
                var = F.try_divide(F.element_at(ref(f"{a.name}__sq"), c + 1), cnt) - mean * mean
                parts.append(
                    F.format_string(f"  {a.name}: n %.0f mean %.6g sd %.6g", cnt, mean, F.sqrt(F.greatest(var, F.lit(0.0))))
                )
    return F.concat_ws("\n", *parts)

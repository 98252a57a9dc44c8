"""Evaluation metrics as aggregations.

A *scored* DataFrame has the actual class index (``__y``, null when unknown)
and the predicted class distribution (``__p``, an array of K doubles), or for
regression the actual value and the prediction.  All metrics of one evaluation
come out of one aggregation (optionally grouped), with partial aggregation on
the map side, so they cost one pass and one tiny shuffle whatever the size.
Undefined ratios are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from augury.functions.vectors import argmax, clean_probabilities, one_hot
from augury.operators.ranking import bucket_count, range_bucket

Y, P, Q, PRED = "__y", "__p", "__q", "__pred"

CLASSIFICATION_COLUMNS = [
    "unclassified", "correct", "incorrect", "pct_correct", "pct_incorrect",
    "mae", "rmse", "rae", "rrse", "total", "kappa",
]
REGRESSION_COLUMNS = ["mae", "rmse", "correlation", "rae", "rrse", "total"]


def _sum_over(arr: Column, fn) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + fn(x))


def prepare_classified(scored: DataFrame, k: int) -> DataFrame:
    """Keep rows with a known class; clean the distribution and add the argmax."""
    return (
        scored.filter(F.col(Y).isNotNull())
        .withColumn(P, clean_probabilities(F.col(P)))
        .withColumn(PRED, argmax(F.col(P)))
    )


def classification_aggregates(k: int, with_priors: bool) -> list[Column]:
    """Aggregate expressions over prepared rows: counts, error sums and the K x K confusion."""
    classified = F.col(PRED).isNotNull()
    y1 = one_hot(F.col(Y), k)
    diff_abs = _sum_over(F.zip_with(F.col(P), y1, lambda a, b: F.abs(a - b)), lambda x: x)
    diff_sq = _sum_over(F.zip_with(F.col(P), y1, lambda a, b: (a - b) * (a - b)), lambda x: x)
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(~classified).alias("unclassified"),
        F.count_if(classified).alias("classified"),
        F.count_if(F.col(PRED) == F.col(Y)).alias("correct"),
        F.sum(F.when(classified, diff_abs)).alias("__abs"),
        F.sum(F.when(classified, diff_sq)).alias("__sq"),
    ]
    if with_priors:
        q_abs = _sum_over(F.zip_with(F.col(Q), y1, lambda a, b: F.abs(a - b)), lambda x: x)
        q_sq = _sum_over(F.zip_with(F.col(Q), y1, lambda a, b: (a - b) * (a - b)), lambda x: x)
        aggs += [
            F.sum(F.when(classified, q_abs)).alias("__qabs"),
            F.sum(F.when(classified, q_sq)).alias("__qsq"),
        ]
    cells = [
        F.count_if((F.col(Y) == i) & (F.col(PRED) == j)).cast("double")
        for i in range(k)
        for j in range(k)
    ]
    aggs.append(F.array(*cells).alias("confusion"))
    return aggs


def kappa_of(confusion: Column, k: int) -> Column:
    """Cohen's kappa from a flattened K x K confusion array."""
    def cell(i: int, j: int) -> Column:
        return F.element_at(confusion, i * k + j + 1)

    n = sum((cell(i, j) for i in range(k) for j in range(k)), F.lit(0.0))
    diag = sum((cell(i, i) for i in range(k)), F.lit(0.0))
    row = [sum((cell(i, j) for j in range(k)), F.lit(0.0)) for i in range(k)]
    col = [sum((cell(i, j) for i in range(k)), F.lit(0.0)) for j in range(k)]
    chance = sum((row[i] * col[i] for i in range(k)), F.lit(0.0))
    p_o = F.try_divide(diag, n)
    p_e = F.try_divide(chance, n * n)
    return F.when((n > 0) & (p_e != 1.0), F.try_divide(p_o - p_e, F.lit(1.0) - p_e))


def finish_classification(agg: DataFrame, k: int, with_priors: bool) -> DataFrame:
    """Turn aggregate sums into the metric columns."""
    incorrect = F.col("classified") - F.col("correct")
    out = (
        agg.withColumn("incorrect", incorrect)
        .withColumn("pct_correct", F.try_divide(F.col("correct") * 100.0, F.col("total")))
        .withColumn("pct_incorrect", F.try_divide(F.col("incorrect") * 100.0, F.col("total")))
        .withColumn("mae", F.try_divide(F.col("__abs"), F.col("classified") * float(k)))
        .withColumn("rmse", F.sqrt(F.try_divide(F.col("__sq"), F.col("classified") * float(k))))
        .withColumn("kappa", kappa_of(F.col("confusion"), k))
    )
    if with_priors:
        out = out.withColumn("rae", F.try_divide(F.col("__abs") * 100.0, F.col("__qabs"))).withColumn(
            "rrse", F.sqrt(F.try_divide(F.col("__sq"), F.col("__qsq"))) * 100.0
        )
    else:
        out = out.withColumn("rae", F.lit(None).cast("double")).withColumn("rrse", F.lit(None).cast("double"))
    return out.withColumn("total", F.col("total").cast("long")).withColumn(
        "unclassified", F.col("unclassified").cast("long")
    ).withColumn("correct", F.col("correct").cast("long")).withColumn("incorrect", F.col("incorrect").cast("long"))


def classification_metrics(
    scored: DataFrame, k: int, group_cols: Sequence[str] = (), with_priors: bool = False, keep_confusion: bool = False
) -> DataFrame:
    """One metrics row per group: counts, percents, probability MAE/RMSE, RAE/RRSE against ``__q``, kappa."""
    prepared = prepare_classified(scored, k)
    agg = prepared.groupBy(*group_cols).agg(*classification_aggregates(k, with_priors))
    out = finish_classification(agg, k, with_priors)
    cols = [*group_cols, *CLASSIFICATION_COLUMNS] + (["confusion"] if keep_confusion else [])
    return out.select(*cols)


def per_class_from_confusion(metrics: DataFrame, domain: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Per class one-vs-rest TP rate, FP rate, precision, recall, F-measure and MCC."""
    k = len(domain)
    conf = F.col("confusion")
    def cell(i: int, j: int) -> Column:
        return F.element_at(conf, i * k + j + 1)

    n = sum((cell(i, j) for i in range(k) for j in range(k)), F.lit(0.0))
    rows = []
    for c, name in enumerate(domain):
        tp = cell(c, c)
        fn = sum((cell(c, j) for j in range(k)), F.lit(0.0)) - tp
        fp = sum((cell(i, c) for i in range(k)), F.lit(0.0)) - tp
        tn = n - tp - fn - fp
        rows.append(F.struct(F.lit(name).alias("class"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn")))
    x = metrics.select(*group_cols, F.explode(F.array(*rows)).alias("m")).select(*group_cols, "m.*")
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    mcc_den = F.sqrt(
        (F.col("tp") + F.col("fp")) * (F.col("tp") + F.col("fn")) * (F.col("tn") + F.col("fp")) * (F.col("tn") + F.col("fn"))
    )
    return x.select(
        *group_cols,
        "class",
        recall.alias("tp_rate"),
        F.try_divide(F.col("fp"), F.col("fp") + F.col("tn")).alias("fp_rate"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(2.0 * precision * recall, precision + recall).alias("f_measure"),
        F.try_divide(F.col("tp") * F.col("tn") - F.col("fp") * F.col("fn"), mcc_den).alias("mcc"),
    )


def confusion_long(metrics: DataFrame, domain: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """(actual, predicted, row_count) for every pair of classes, zeros included."""
    k = len(domain)
    cells = [
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                 F.element_at(F.col("confusion"), i * k + j + 1).cast("long").alias("row_count"))
        for i, a in enumerate(domain)
        for j, p in enumerate(domain)
    ]
    return metrics.select(*group_cols, F.explode(F.array(*cells)).alias("c")).select(*group_cols, "c.*")


def _class_score_counts(scored: DataFrame, k: int, group_cols: Sequence[str]) -> DataFrame:
    """(group, class, score, positives, negatives) over rows with a known class."""
    kept = scored.filter(F.col(Y).isNotNull()).withColumn(P, clean_probabilities(F.col(P)))
    per_class = kept.select(
        *group_cols,
        F.col(Y),
        F.posexplode(F.col(P)).alias("__class", "__score"),
    )
    return per_class.groupBy(*group_cols, "__class", "__score").agg(
        F.count_if(F.col(Y) == F.col("__class")).cast("double").alias("__pos"),
        F.count_if(F.col(Y) != F.col("__class")).cast("double").alias("__neg"),
    )


def _before(counts: DataFrame, keys: Sequence[str], value: str, sums: Sequence[str]) -> DataFrame:
    """Add ``<s>_before``: sums over rows of the same keys with a smaller ``value``.

    Value ranges are bucketed, each bucket is summed in its own task and shifted
    by the totals of earlier buckets, so no key is ranked in a single task.
    """
    nb = bucket_count(counts, None)
    b = range_bucket(counts, value, nb)
    tot = b.groupBy(*keys, "__bucket").agg(*[F.sum(s).alias(f"{s}_tot") for s in sums])
    w_off = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select(*keys, "__bucket", *[F.coalesce(F.sum(f"{s}_tot").over(w_off), F.lit(0.0)).alias(f"{s}_off") for s in sums])
    j = b.join(offs, [*keys, "__bucket"])
    w_in = Window.partitionBy(*keys, "__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    for s in sums:
        j = j.withColumn(f"{s}_before", F.col(f"{s}_off") + F.coalesce(F.sum(s).over(w_in), F.lit(0.0)))
    return j.drop("__bucket", *[f"{s}_off" for s in sums])


def curve_areas(scored: DataFrame, domain: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Per class one-vs-rest ROC area (ties count one half) and precision-recall area.

    Without groups every class has a row, with null areas where they aren't defined.
    """
    k = len(domain)
    counts = _class_score_counts(scored, k, group_cols)
    keys = [*group_cols, "__class"]
    run = _before(counts, keys, "__score", ["__pos", "__neg"])
    totals = counts.groupBy(*keys).agg(F.sum("__pos").alias("P"), F.sum("__neg").alias("N"))
    x = run.join(totals, keys)
    pos_ge = F.col("P") - F.col("__pos_before")
    neg_ge = F.col("N") - F.col("__neg_before")
    roc_part = F.col("__pos") * (F.col("__neg_before") + 0.5 * F.col("__neg"))
    prc_part = F.when(F.col("__pos") > 0, F.try_divide(pos_ge, pos_ge + neg_ge) * F.col("__pos"))
    areas = x.groupBy(*keys).agg(
        F.sum(roc_part).alias("__roc"), F.sum(prc_part).alias("__prc"), F.first("P").alias("P"), F.first("N").alias("N")
    )
    if not group_cols:
        areas = scored.sparkSession.range(k).select(F.col("id").cast("int").alias("__class")).join(areas, "__class", "left")
    names = F.array(*[F.lit(v) for v in domain])
    return areas.select(
        *group_cols,
        F.element_at(names, F.col("__class") + 1).alias("class"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.try_divide(F.col("__roc"), F.col("P") * F.col("N"))).alias("roc_area"),
        F.when(F.col("P") > 0, F.try_divide(F.coalesce(F.col("__prc"), F.lit(0.0)), F.col("P"))).alias("prc_area"),
    )


def regression_metrics(scored: DataFrame, group_cols: Sequence[str] = (), with_priors: bool = False) -> DataFrame:
    """MAE, RMSE, Pearson correlation (population moments), RAE/RRSE against ``__q``, total."""
    y, p = F.col(Y), F.col(P)
    kept = scored.filter(y.isNotNull() & ~F.isnan(y) & p.isNotNull() & ~F.isnan(p))
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.avg(F.abs(p - y)).alias("mae"),
        F.sqrt(F.avg((p - y) * (p - y))).alias("rmse"),
        F.covar_pop(p, y).alias("__cov"),
        F.stddev_pop(p).alias("__sp"),
        F.stddev_pop(y).alias("__sy"),
        F.sum(F.abs(p - y)).alias("__abs"),
        F.sum((p - y) * (p - y)).alias("__sq"),
    ]
    if with_priors:
        q = F.col(Q)
        aggs += [F.sum(F.abs(q - y)).alias("__qabs"), F.sum((q - y) * (q - y)).alias("__qsq")]
    agg = kept.groupBy(*group_cols).agg(*aggs)
    corr = F.when(
        (F.col("total") >= 2) & (F.col("__sp") > 0) & (F.col("__sy") > 0),
        F.try_divide(F.col("__cov"), F.col("__sp") * F.col("__sy")),
    )
    out = agg.withColumn("correlation", corr).withColumn("total", F.col("total").cast("long"))
    if with_priors:
        out = out.withColumn("rae", F.try_divide(F.col("__abs") * 100.0, F.col("__qabs"))).withColumn(
            "rrse", F.sqrt(F.try_divide(F.col("__sq"), F.col("__qsq"))) * 100.0
        )
    else:
        out = out.withColumn("rae", F.lit(None).cast("double")).withColumn("rrse", F.lit(None).cast("double"))
    return out.select(*group_cols, *REGRESSION_COLUMNS)


def class_priors(labelled: DataFrame, k: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group ``__q`` = [(n_c + 1) / (n + K)] over rows with a known class index ``__y``."""
    agg = labelled.filter(F.col(Y).isNotNull()).groupBy(*group_cols).agg(
        *[F.count_if(F.col(Y) == c).alias(f"__n{c}") for c in range(k)], F.count(F.lit(1)).alias("__n")
    )
    q = F.array(*[(F.col(f"__n{c}") + 1.0) / (F.col("__n") + float(k)) for c in range(k)])
    return agg.select(*group_cols, q.alias(Q), F.col("__n").alias("__labelled"))

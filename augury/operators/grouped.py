"""One model per group (site, batch, ...) without a Spark job per group.

Naive Bayes models are sufficient statistics, so every group's model comes out
of one ``groupBy(group, ...).agg`` and every group's rows are scored by joining
their group's model row.  A hot group costs one partial aggregation like any
other; the model table has one small row per group and is joined, not
collected, so the number of groups is not bounded by the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augury.operators import naive_bayes as nb
from augury.operators.metrics import P, Q, Y, class_priors
from augury.operators.sampling import SALT_SPLIT, OCCURRENCE, U, hash_rank
from augury.operators.schema import Header

PREFIX = "__m_"


def split_per_group(
    df: DataFrame, id_cols: Sequence[str], group_cols: Sequence[str], percent: float = 66, seed: int = 1,
    out: str = "split",
) -> DataFrame:
    """Per group, the first ``floor(n_g * percent / 100)`` rows of a seeded shuffle are 'train'.

    A row's side depends only on its group's rows and the seed; hot groups are
    ranked in many buckets.
    """
    ranked = hash_rank(df, id_cols, seed, SALT_SPLIT, partition_cols=group_cols)
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n_g"))
    scale = int(round(percent * 1000))
    joined = ranked.join(counts, [ranked[g].eqNullSafe(counts[g]) for g in group_cols]).select(ranked["*"], "__n_g")
    n_train = F.expr(f"(__n_g * {scale}) div 100000")
    return joined.withColumn(out, F.when(F.col("__rank") < n_train, "train").otherwise("test")).drop(
        "__rank", "__n_g", U, OCCURRENCE
    )


def fit_group_models(
    encoded: DataFrame, header: Header, group_cols: Sequence[str], seen: DataFrame | None = None
) -> DataFrame:
    """Naive Bayes statistics per group from its labelled rows (one aggregation).

    ``seen`` holds the values that each group has (:func:`naive_bayes.seen_values`);
    with it, a group's model doesn't depend on the values of others.
    """
    models = nb.fit_statistics(encoded.filter(F.col(Y).isNotNull()), header, group_cols)
    return models if seen is None else models.join(seen, list(group_cols))


def score_with_group_models(
    rows: DataFrame, models: DataFrame, header: Header, group_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """``rows`` plus ``__p`` from their own group's model and ``__q`` its stored priors.

    Rows whose group has no model are dropped (``how='inner'``).
    """
    params = nb.with_scoring_params(models, header, group_cols, PREFIX)
    cond = [rows[g] == params[f"{PREFIX}{g}"] for g in group_cols]
    joined = rows.join(params, cond, how)
    k = len(header.class_domain)
    scored = nb.with_probabilities(joined, header, nb.column_ref(PREFIX), P).withColumn(
        Q, nb.priors_of(F.col(f"{PREFIX}class_counts"), k)
    )
    return scored.drop(*[c for c in scored.columns if c.startswith(PREFIX)])


def holdout_scores_per_group(
    labelled: DataFrame, header: Header, group_cols: Sequence[str], id_cols: Sequence[str],
    percent: float = 66, seed: int = 1, seen: DataFrame | None = None,
) -> DataFrame:
    """Hold-out scores of every group's own model; priors from all the group's labelled rows.

    Adds ``__n_labelled`` (the group's labelled row count) for the minimum-size rule.
    """
    labelled = labelled.filter(F.col(Y).isNotNull())
    split = split_per_group(labelled, id_cols, group_cols, percent, seed).persist()
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    models = fit_group_models(train, header, group_cols, seen)
    scored = score_with_group_models(test, models, header, group_cols, how="left")
    # a group whose training part is empty still scores with an empty model
    k = len(header.class_domain)
    uniform = F.array(*[F.lit(1.0 / k) for _ in range(k)])
    scored = scored.withColumn(P, F.coalesce(F.col(P), uniform)).drop(Q)
    priors = class_priors(labelled, k, group_cols)
    cond = [scored[g].eqNullSafe(priors[g]) for g in group_cols]
    return scored.join(priors, cond).select(scored["*"], priors[Q], priors["__labelled"].alias("__n_labelled"))

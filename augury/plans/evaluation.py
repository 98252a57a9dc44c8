"""Evaluation protocols: hold-out split, cross-validation, a separate test table.

Each returns the scored rows (``__y``, ``__p`` and the priors ``__q``) so that
every protocol shares one metrics aggregation.  Test rows never reach a fitted
state: imputation, scaling, vocabularies and statistics are fitted on training
rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augury.operators import naive_bayes as nb
from augury.operators.learners import Learner, Model, NaiveBayesLearner, label_priors
from augury.operators.metrics import Q, Y, classification_metrics, regression_metrics
from augury.operators.sampling import assign_folds, percentage_split
from augury.operators.schema import Header

MIN_ROWS = 10


def split_mode(percent: float, seed: int) -> str:
    return f"percentage_split {percent:g}% seed {seed}"


def cv_mode(k: int, seed: int) -> str:
    return f"cross_validation folds {k} seed {seed}"


def _priors_literal(priors) -> F.Column:
    if isinstance(priors, list):
        return F.array(*[F.lit(float(q)) for q in priors])
    return F.lit(float(priors) if priors is not None else None).cast("double")


def holdout(
    labelled: DataFrame, header: Header, lrn: Learner, id_cols: Sequence[str], percent: float = 66, seed: int = 1,
) -> tuple[DataFrame, Model, int]:
    """Fit on the first floor(n * percent / 100) rows of a seeded shuffle, score the rest.

    Priors come from all n labelled rows.
    """
    labelled = labelled.filter(F.col(Y).isNotNull())
    n = labelled.count()
    split = percentage_split(labelled, id_cols, percent, seed, n_rows=n).persist()
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    model = lrn.fit(train, header)
    priors = label_priors(header, labelled)
    scored = model.predict(test).withColumn(Q, _priors_literal(priors))
    return scored, model, n


def metrics_row(scored: DataFrame, header: Header, with_priors: bool = True) -> DataFrame:
    if header.is_classifier:
        return classification_metrics(scored, len(header.class_domain), with_priors=with_priors)
    return regression_metrics(scored, with_priors=with_priors)


def with_scheme(metrics: DataFrame, lrn_name: str, options: str, mode: str, group_cols: Sequence[str] = ()) -> DataFrame:
    cols = [c for c in metrics.columns if c not in group_cols]
    return metrics.select(
        *group_cols, F.lit(lrn_name).alias("scheme"), F.lit(options).alias("options"), F.lit(mode).alias("evaluation_mode"),
        *cols,
    )


def holdout_metrics(labelled, header, lrn, id_cols, percent=66, seed=1) -> tuple[DataFrame, Model, int]:
    """One metrics row for a hold-out evaluation; no row when fewer than 10 labelled rows."""
    scored, model, n = holdout(labelled, header, lrn, id_cols, percent, seed)
    m = with_scheme(metrics_row(scored, header), lrn.name, lrn.options, split_mode(percent, seed))
    return m.filter(F.lit(n >= MIN_ROWS)), model, n


def cross_validate(
    labelled: DataFrame, header: Header, lrn: Learner, id_cols: Sequence[str], k: int = 10, seed: int = 1,
) -> tuple[DataFrame, int]:
    """Pooled out-of-fold predictions; each fold's priors come from its training part.

    Nominal labels are stratified.  Naive Bayes folds are scored in one pass:
    statistics are summed per fold, and a fold's training statistics are the
    total minus its own.
    """
    labelled = labelled.filter(F.col(Y).isNotNull())
    n = labelled.count()
    folds = assign_folds(labelled, id_cols, k, seed, stratify=Y if header.is_classifier else None, n_rows=n).persist()
    if isinstance(lrn, NaiveBayesLearner):
        return _nb_cross_validate(folds, header, k), n
    parts = []
    for f in range(1, k + 1):
        train = folds.filter(F.col("fold") != f).drop("fold")
        test = folds.filter(F.col("fold") == f).drop("fold")
        model = lrn.fit(train, header)
        priors = label_priors(header, train)
        parts.append(model.predict(test).withColumn(Q, _priors_literal(priors)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, n


def _nb_cross_validate(folds: DataFrame, header: Header, k: int) -> DataFrame:
    kk = len(header.class_domain)
    per_fold = nb.fit_statistics(folds, header, ["fold"])
    cols = nb.stat_columns(header)
    totals_row = nb.merge_statistics(per_fold.drop("fold"), header).first().asDict()
    complement = per_fold.select(
        "fold",
        *[
            F.zip_with(F.array(*[F.lit(float(v)) for v in totals_row[c]]), F.col(c), lambda t, x: t - x).alias(c)
            for c in cols
        ],
    )
    params = nb.with_scoring_params(complement, header, ["fold"])
    joined = folds.join(F.broadcast(params), folds["fold"] == params["__m_fold"], "inner")
    scored = nb.with_probabilities(joined, header, nb.column_ref(), "__p")
    scored = scored.withColumn(Q, nb.priors_of(F.col("__m_class_counts"), kk))
    return scored.drop(*[c for c in scored.columns if c.startswith("__m_")])


def cv_metrics(labelled, header, lrn, id_cols, k=10, seed=1) -> DataFrame:
    scored, n = cross_validate(labelled, header, lrn, id_cols, k, seed)
    m = with_scheme(metrics_row(scored, header), lrn.name, lrn.options, cv_mode(k, seed))
    return m.filter(F.lit(n >= k))


def test_set_scores(model: Model, test_encoded: DataFrame, priors) -> DataFrame:
    return model.predict(test_encoded.filter(F.col(Y).isNotNull())).withColumn(Q, _priors_literal(priors))

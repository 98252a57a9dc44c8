"""Seeded sampling and splitting: exact sizes, independent of partitioning.

Every row gets a hash number ``u`` from (salt, seed, id columns, copy number);
ranks in ``u`` order come from :func:`augury.operators.ranking.ranked`, which
sorts hash-prefix buckets in parallel.  Sizes are therefore exact (a split of
15 rows at 66% trains exactly 9) and a lost executor recomputes the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from augury.functions.hashing import uniform
from augury.operators.ranking import OCCURRENCE, bucket_count, hash_bucket, range_bucket, ranked, with_occurrence

U = "__u"

# Salts keep the draws of different operators independent.
SALT_SAMPLE = "sample"
SALT_RESAMPLE = "resample"
SALT_SPLIT = "split"
SALT_FOLDS = "folds"
SALT_DRAW = "draw"


def with_uniform(df: DataFrame, id_cols: Sequence[str], seed: int, salt: str, unique: bool = False) -> DataFrame:
    """Add ``__u`` for every row position; exact copies get distinct numbers.

    ``unique`` promises that the id columns never repeat, which skips the
    copy-numbering aggregation.
    """
    occ = df.withColumn(OCCURRENCE, F.lit(1).cast("long")) if unique else with_occurrence(df)
    return occ.withColumn(U, uniform(salt, seed, *id_cols, OCCURRENCE))


def hash_rank(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    salt: str,
    partition_cols: Sequence[str] = (),
    n_rows: int | None = None,
    out: str = "__rank",
    unique: bool = False,
) -> DataFrame:
    """0-based rank in a seeded shuffle, within ``partition_cols`` if given."""
    hashed = with_uniform(df, id_cols, seed, salt, unique)
    nb = bucket_count(df, n_rows)
    order = [F.col(U), *[F.col(c) for c in id_cols], F.col(OCCURRENCE)]
    return ranked(hashed, hash_bucket(F.col(U), nb), order, partition_cols, out)


def sample_n(df: DataFrame, n: int, id_cols: Sequence[str], seed: int = 1) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn uniformly without replacement; 0 means all rows.

    The rows are those up to the n-th key in hash order; the key is found
    from bucket counts, so the sample is a filter and rows are not shuffled.
    """
    if n == 0:
        return df
    hashed = with_uniform(df, id_cols, seed, SALT_SAMPLE)
    n_rows = hashed.count()
    if n >= n_rows:
        return hashed.drop(U, OCCURRENCE)
    bound = kth_in_order(hashed, id_cols, n, n_rows)
    return hashed.filter(_tuple_le([U, *id_cols, OCCURRENCE], bound)).drop(U, OCCURRENCE)


def sample_n_per_group(
    df: DataFrame, n: int, group_cols: Sequence[str], id_cols: Sequence[str], seed: int = 1
) -> DataFrame:
    """Exactly ``min(n, group rows)`` rows per group; null groups are left out.

    A group's sample depends only on its own rows and the seed, and a hot group
    is ranked in many buckets, not in one task.
    """
    kept = df.filter(_all_not_null(group_cols))
    r = hash_rank(kept, id_cols, seed, SALT_SAMPLE, partition_cols=group_cols)
    return r.filter(F.col("__rank") < n).drop("__rank", U, OCCURRENCE)


def _all_not_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _tuple_le(cols: Sequence[str], bound: Sequence) -> Column:
    """Lexicographic ``(cols) <= bound``."""
    cond = F.col(cols[-1]) <= F.lit(bound[-1])
    for c, b in zip(reversed(cols[:-1]), reversed(bound[:-1])):
        cond = (F.col(c) < F.lit(b)) | ((F.col(c) == F.lit(b)) & cond)
    return cond


def kth_in_order(hashed: DataFrame, id_cols: Sequence[str], k: int, n_rows: int) -> list | None:
    """The (u, ids, copy) key of the k-th row (1-based) in hash order, without moving whole rows.

    Bucket counts (one small row per bucket) locate the bucket holding the
    k-th row; only that bucket's keys are ranked, and one key comes back.
    """
    if k <= 0:
        return None
    keys = [U, *id_cols, OCCURRENCE]
    nb = bucket_count(hashed, n_rows)
    # kept, as numbering the copies of whole rows is dear
    narrow = hashed.select(*keys, hash_bucket(F.col(U), nb).alias("__b")).persist()
    counts = sorted((r["__b"], r["count"]) for r in narrow.groupBy("__b").count().collect())
    before = 0
    for b, c in counts:
        if before + c >= k:
            ordered = narrow.filter(F.col("__b") == b).withColumn(
                "__r", F.row_number().over(Window.partitionBy("__b").orderBy(*keys)))
            row = ordered.filter(F.col("__r") == k - before).first()
            narrow.unpersist()
            return [row[c] for c in keys]
        before += c
    narrow.unpersist()
    return None


def percentage_split(
    df: DataFrame, id_cols: Sequence[str], percent: float = 66, seed: int = 1, n_rows: int | None = None,
    out: str = "split", unique: bool = False,
) -> DataFrame:
    """Mark the first ``floor(n * percent / 100)`` rows of a seeded shuffle 'train', the rest 'test'.

    The cut-off key is found from bucket counts and one bucket's ranks; every
    row is then marked by comparing its own key, so rows are not shuffled.
    """
    if n_rows is None:
        n_rows = df.count()
    n_train = (n_rows * int(round(percent * 1000))) // 100_000
    hashed = with_uniform(df, id_cols, seed, SALT_SPLIT, unique)
    if n_train <= 0:
        flag = F.lit("test")
    elif n_train >= n_rows:
        flag = F.lit("train")
    else:
        bound = kth_in_order(hashed, id_cols, n_train, n_rows)
        flag = F.when(_tuple_le([U, *id_cols, OCCURRENCE], bound), "train").otherwise("test")
    return hashed.withColumn(out, flag).drop(U, OCCURRENCE)


def assign_folds(
    df: DataFrame,
    id_cols: Sequence[str],
    k: int = 10,
    seed: int = 1,
    stratify: str | None = None,
    n_rows: int | None = None,
    out: str = "fold",
    unique: bool = False,
) -> DataFrame:
    """Deal rows into folds 1..k of a seeded shuffle.

    With ``stratify`` (a class index column) rows are dealt class by class, so
    each class's fold counts differ by at most 1, and so do the fold sizes.
    """
    hashed = with_uniform(df, id_cols, seed, SALT_FOLDS, unique)
    nb = bucket_count(df, n_rows)
    order = [F.col(U), *[F.col(c) for c in id_cols], F.col(OCCURRENCE)]
    if stratify is None:
        bucket = hash_bucket(F.col(U), nb)
    else:
        bucket = F.col(stratify).cast("long") * nb + hash_bucket(F.col(U), nb)
        order = [F.col(stratify), *order]
    r = ranked(hashed, bucket, order)
    return r.withColumn(out, (F.pmod(F.col("__rank"), F.lit(k)) + 1).cast("int")).drop("__rank", U, OCCURRENCE)


def assign_batches(
    df: DataFrame, size: int, order_by: Sequence[str], n_rows: int | None = None, out: str = "batch_no"
) -> DataFrame:
    """Number consecutive batches of ``size`` rows in ``order_by`` order from 1; the last may be partial.

    Rows are bucketed by quantile ranges of the first order column, so the
    global order is ranked in parallel.
    """
    nb = bucket_count(df, n_rows)
    num = "__order_num"
    first = F.col(order_by[0])
    typ = dict(df.dtypes)[order_by[0]]
    if typ.startswith("timestamp"):
        first = F.unix_micros(first.cast("timestamp"))
    elif typ == "date":
        first = F.unix_date(first)
    staged = range_bucket(df.withColumn(num, first.cast("double")), num, nb)
    r = ranked(staged, "__bucket", [F.col(c) for c in order_by])
    return r.withColumn(out, (F.floor(F.col("__rank") / size) + 1).cast("long")).drop("__rank", num)


def bootstrap(
    df: DataFrame,
    id_cols: Sequence[str],
    percent: float = 100,
    seed: int = 1,
    replace: bool = True,
    n_rows: int | None = None,
) -> DataFrame:
    """``floor(n * percent / 100)`` rows drawn uniformly, with or without replacement.

    With replacement, draw j picks position ``floor(u_j * n)`` of a seeded
    shuffle; draws are counted per position and joined back, so the output is
    exact and distributed, and no position gathers more than its own copies.
    """
    if n_rows is None:
        n_rows = df.count()
    m = (n_rows * int(round(percent * 1000))) // 100_000
    if not replace:
        if percent > 100:
            raise ValueError("without replacement the percentage cannot exceed 100")
        hashed = with_uniform(df, id_cols, seed, SALT_RESAMPLE)
        if m >= n_rows:
            return hashed.drop(U, OCCURRENCE)
        if m == 0:
            return hashed.limit(0).drop(U, OCCURRENCE)
        bound = kth_in_order(hashed, id_cols, m, n_rows)
        return hashed.filter(_tuple_le([U, *id_cols, OCCURRENCE], bound)).drop(U, OCCURRENCE)
    if m == 0 or n_rows == 0:
        return df.limit(0)
    spark = df.sparkSession
    draws = (
        spark.range(m)
        .select(F.floor(uniform(SALT_DRAW, seed, "id") * n_rows).cast("long").alias("__pos"))
        .groupBy("__pos")
        .agg(F.count(F.lit(1)).alias("__times"))
    )
    r = hash_rank(df, id_cols, seed, SALT_RESAMPLE, n_rows=n_rows)
    picked = r.join(draws, r["__rank"] == draws["__pos"], "inner")
    out = picked.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__times"))))
    return out.drop("__rank", "__pos", "__times", "__copy", U, OCCURRENCE)


def class_rebalance(
    df: DataFrame,
    label_index: str,
    n_classes: int,
    id_cols: Sequence[str],
    bias: float = 1.0,
    percent: float = 100,
    seed: int = 1,
) -> DataFrame:
    """Resample with replacement so class c gets ``floor(p/100 * ((1-bias) n_c + bias n/K))`` rows.

    Draws are numbered globally, mapped to a class by cumulative class quotas,
    and to a position within that class by a hash, then joined to the class's
    ranked rows.
    """
    kept = df.filter(F.col(label_index).isNotNull())
    counts = {int(r[0]): int(r[1]) for r in kept.groupBy(label_index).count().collect()}
    n = sum(counts.values())
    quotas = []
    for c in range(n_classes):
        n_c = counts.get(c, 0)
        want = percent / 100.0 * ((1 - bias) * n_c + bias * n / n_classes)
        quotas.append(int(want + 1e-9) if n_c > 0 else 0)
    total = sum(quotas)
    spark = df.sparkSession
    if total == 0:
        return kept.limit(0)
    draw_class = None
    start = 0
    bounds = []
    for c, q in enumerate(quotas):
        bounds.append((c, start, start + q))
        start += q
    for c, lo, hi in bounds:
        if hi > lo:
            cond = (F.col("id") >= lo) & (F.col("id") < hi)
            draw_class = F.when(cond, F.lit(c)) if draw_class is None else draw_class.when(cond, F.lit(c))
    size_of = F.create_map(*[x for c in range(n_classes) for x in (F.lit(c), F.lit(counts.get(c, 0)))])
    draws = (
        spark.range(total)
        .withColumn("__cls", draw_class)
        .withColumn(
            "__pos",
            F.floor(uniform(SALT_DRAW, seed, "id") * F.element_at(size_of, F.col("__cls"))).cast("long"),
        )
        .groupBy("__cls", "__pos")
        .agg(F.count(F.lit(1)).alias("__times"))
    )
    r = hash_rank(kept, id_cols, seed, SALT_RESAMPLE, partition_cols=[label_index], n_rows=n)
    picked = r.join(draws, (r[label_index] == draws["__cls"]) & (r["__rank"] == draws["__pos"]), "inner")
    out = picked.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__times"))))
    return out.drop("__rank", "__cls", "__pos", "__times", "__copy", U, OCCURRENCE)

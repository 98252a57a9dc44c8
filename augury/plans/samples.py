"""Sampling and splitting jobs over ``observations``: exact sizes, seeded, partition-independent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.functions.hashing import uniform_sql
from augury.operators import sampling
from augury.sources.tables import read_table

COLUMNS = ["obs_id", "site", "loaded_at", "risk"]
RISK_DOMAIN = ["low", "medium", "high"]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations").select(*COLUMNS)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = 1) -> DataFrame:
    """Exactly min(n, rows) observation rows, uniformly without replacement; n = 0 keeps all."""
    return sampling.sample_n(_rows(spark, data_dir), n, ["obs_id"], seed)


def sample_rows_per_site(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 1) -> DataFrame:
    """Exactly min(n, site rows) rows of every non-null site."""
    return sampling.sample_n_per_group(_rows(spark, data_dir), n, ["site"], ["obs_id"], seed)


def bootstrap_resample(spark: SparkSession, data_dir: str, percent: float = 100, seed: int = 1,
                       replace: bool = True) -> DataFrame:
    """floor(n * percent / 100) rows drawn with replacement, ignoring the label."""
    return sampling.bootstrap(_rows(spark, data_dir), ["obs_id"], percent, seed, replace)


def class_rebalance_resample(spark: SparkSession, data_dir: str, bias: float = 1.0, percent: float = 100,
                             seed: int = 1) -> DataFrame:
    """Labelled rows resampled with replacement so the class mix moves towards uniform by ``bias``."""
    rows = _rows(spark, data_dir).filter(F.col("risk").isin(RISK_DOMAIN))
    index = F.create_map(*[x for i, v in enumerate(RISK_DOMAIN) for x in (F.lit(v), F.lit(i))])
    rows = rows.withColumn("__cls_index", F.element_at(index, F.col("risk")))
    out = sampling.class_rebalance(rows, "__cls_index", len(RISK_DOMAIN), ["obs_id"], bias, percent, seed)
    return out.drop("__cls_index")


def percentage_split(spark: SparkSession, data_dir: str, percent: float = 66, seed: int = 1) -> DataFrame:
    """Every row marked 'train' or 'test'; exactly floor(n * percent / 100) train."""
    return sampling.percentage_split(_rows(spark, data_dir), ["obs_id"], percent, seed)


def assign_folds(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Every row dealt into one of k folds whose sizes differ by at most 1."""
    return sampling.assign_folds(_rows(spark, data_dir), ["obs_id"], k, seed)


def assign_folds_stratified(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Labelled rows dealt into k folds class by class, keeping the class mix in every fold."""
    rows = _rows(spark, data_dir).filter(F.col("risk").isin(RISK_DOMAIN))
    index = F.create_map(*[x for i, v in enumerate(RISK_DOMAIN) for x in (F.lit(v), F.lit(i))])
    rows = rows.withColumn("__cls_index", F.element_at(index, F.col("risk")))
    return sampling.assign_folds(rows, ["obs_id"], k, seed, stratify="__cls_index").drop("__cls_index")


def assign_batches(spark: SparkSession, data_dir: str, size: int = 100000) -> DataFrame:
    """Consecutive arrival batches of ``size`` rows in (loaded_at, obs_id) order, numbered from 1."""
    return sampling.assign_batches(_rows(spark, data_dir), size, ["loaded_at", "obs_id"])


_OCC = "SELECT obs_id, site, loaded_at, risk, row_number() OVER (PARTITION BY obs_id) AS occ FROM observations"

PERCENTAGE_SPLIT_SQL = f"""
WITH o AS ({_OCC}),
h AS (SELECT *, {uniform_sql('split', 1, 'obs_id', 'occ')} AS u FROM o),
r AS (SELECT *, row_number() OVER (ORDER BY u, obs_id, occ) - 1 AS rk, count(*) OVER () AS n FROM h)
SELECT obs_id, site, loaded_at, risk, CASE WHEN rk < (n * 66) // 100 THEN 'train' ELSE 'test' END AS split FROM r
"""

SAMPLE_ROWS_SQL = f"""
WITH o AS ({_OCC}),
h AS (SELECT *, {uniform_sql('sample', 1, 'obs_id', 'occ')} AS u FROM o)
SELECT obs_id, site, loaded_at, risk FROM h ORDER BY u, obs_id, occ LIMIT 10000
"""

SAMPLE_ROWS_PER_SITE_SQL = f"""
WITH o AS ({_OCC}),
h AS (SELECT *, {uniform_sql('sample', 1, 'obs_id', 'occ')} AS u FROM o WHERE site IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY u, obs_id, occ) AS rk FROM h)
SELECT obs_id, site, loaded_at, risk FROM r WHERE rk <= 500
"""

ASSIGN_FOLDS_SQL = f"""
WITH o AS ({_OCC}),
h AS (SELECT *, {uniform_sql('folds', 1, 'obs_id', 'occ')} AS u FROM o),
r AS (SELECT *, row_number() OVER (ORDER BY u, obs_id, occ) - 1 AS rk FROM h)
SELECT obs_id, site, loaded_at, risk, CAST(rk % 10 + 1 AS INTEGER) AS fold FROM r
"""

ASSIGN_FOLDS_STRATIFIED_SQL = f"""
WITH o AS (SELECT obs_id, site, loaded_at, risk, row_number() OVER (PARTITION BY obs_id) AS occ,
                  list_position(['low', 'medium', 'high'], risk) AS cls
           FROM observations WHERE risk IN ('low', 'medium', 'high')),
h AS (SELECT *, {uniform_sql('folds', 1, 'obs_id', 'occ')} AS u FROM o),
r AS (SELECT *, row_number() OVER (ORDER BY cls, u, obs_id, occ) - 1 AS rk FROM h)
SELECT obs_id, site, loaded_at, risk, CAST(rk % 10 + 1 AS INTEGER) AS fold FROM r
"""

ASSIGN_BATCHES_SQL = """
SELECT obs_id, site, loaded_at, risk,
       CAST((row_number() OVER (ORDER BY loaded_at, obs_id) - 1) // 100000 + 1 AS BIGINT) AS batch_no
FROM observations
"""

BOOTSTRAP_RESAMPLE_SQL = f"""
WITH o AS ({_OCC}),
h AS (SELECT *, {uniform_sql('resample', 1, 'obs_id', 'occ')} AS u FROM o),
r AS (SELECT *, row_number() OVER (ORDER BY u, obs_id, occ) - 1 AS rk, count(*) OVER () AS n FROM h),
n AS (SELECT count(*) AS n FROM observations),
d AS (SELECT CAST(floor({uniform_sql('draw', 1, 'id')} * n.n) AS BIGINT) AS pos
      FROM (SELECT range AS id FROM range((SELECT n FROM n))) g, n)
SELECT obs_id, site, loaded_at, risk FROM d JOIN r ON r.rk = d.pos
"""

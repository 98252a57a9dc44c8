"""Mining jobs: product rules on shop receipts, clusters of account observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augury.operators import mining
from augury.session import run_dir
from augury.sources.tables import read_table

CLUSTER_FEATURES = ["tenure_days", "monthly_fee", "usage_hours", "support_calls"]


def mine_receipt_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                       min_confidence: float = 0.5) -> DataFrame:
    """Rules X -> {y} among products bought together, with support, confidence, lift, leverage and conviction."""
    receipts = read_table(spark, data_dir, "receipts")
    return mining.association_rules(receipts, "products", min_support, min_confidence)


def cluster_observations(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Every observation with its k-means cluster over four scaled numeric features; the clusterer is saved."""
    obs = read_table(spark, data_dir, "observations").select("obs_id", "site", *CLUSTER_FEATURES)
    scaling, model = mining.fit_kmeans(obs, CLUSTER_FEATURES, k, seed)
    mining.save_clusterer(spark, scaling, model, f"{run_dir(spark, 'kmeans')}/clusterer")
    return mining.assign_clusters(obs, scaling, model)


def _next_month(month: str) -> str:
    year, number = map(int, month.split("-"))
    return f"{year + number // 12:04}-{number % 12 + 1:02}"


def score_and_update(requests: DataFrame, clusterer: mining.Centres, folder: str) -> tuple[DataFrame, mining.Centres]:
    """Assign requests to clusters month by month, letting the centres learn from each month after it is scored.

    All requests of a month (of ``requested_at``, in UTC) meet the centres as they stood
    before it.  Each month's rows are read by their time, written below ``folder``, and
    summed up by one aggregation, so only centres and counts pass from month to month.
    Returns the requests with ``cluster``, ``centre`` and ``centre_rows``, and the
    centres after the last month.
    """
    spark = requests.sparkSession
    in_utc = F.to_utc_timestamp("requested_at", spark.conf.get("spark.sql.session.timeZone"))
    months = [r[0] for r in requests.select(F.date_format(in_utc, "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]
    schema = "request_id bigint, requested_at timestamp, cluster int, centre array<double>, centre_rows bigint"
    paths = []
    for month in months:
        first = F.to_timestamp(F.lit(f"{month}-01 00:00:00+00:00"))
        after = F.to_timestamp(F.lit(f"{_next_month(month)}-01 00:00:00+00:00"))
        own = requests.where((F.col("requested_at") >= first) & (F.col("requested_at") < after))
        centres = F.array(*[F.struct(F.array(*map(F.lit, c)).alias("centre"), F.lit(n).cast("long").alias("n")) for c, n in zip(clusterer.centres, clusterer.counts)])
        won = F.element_at(centres, F.col("cluster") + 1)
        scored = clusterer.assign(own).select("request_id", "requested_at", "cluster", won["centre"].alias("centre"), won["n"].alias("centre_rows"))
        scored.write.parquet(f"{folder}/{month}")
        paths.append(f"{folder}/{month}")
        clusterer = mining.update_centres(clusterer, own)
    return (spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)), clusterer


def score_and_update_clusterer(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Give each request the cluster that it belongs to, while the saved clusterer learns from every month.

    The clusterer of :func:`cluster_observations` is saved with its row counts and loaded
    again; its scaling and means stay.  The updated one is saved after the last month.
    """
    obs = read_table(spark, data_dir, "observations").select(*CLUSTER_FEATURES)
    folder = run_dir(spark, "updated_clusterer")
    scaling, model = mining.fit_kmeans(obs, CLUSTER_FEATURES, k, seed)
    mining.save_centres(spark, mining.centres_of(scaling, model, obs), f"{folder}/clusterer")
    clusterer = mining.load_centres(spark, f"{folder}/clusterer")
    scored, clusterer = score_and_update(read_table(spark, data_dir, "score_requests"), clusterer, f"{folder}/scored")
    mining.save_centres(spark, clusterer, f"{folder}/updated")
    return scored


def cluster_memberships(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Every observation with its Gaussian-mixture memberships, their argmax and maximum."""
    obs = read_table(spark, data_dir, "observations").select("obs_id", "site", *CLUSTER_FEATURES)
    scaling, model = mining.fit_mixture(obs, CLUSTER_FEATURES, k, seed)
    mining.save_clusterer(spark, scaling, model, f"{run_dir(spark, 'mixture')}/clusterer")
    return mining.memberships(obs, scaling, model).select("obs_id", "site", "cluster", "memberships", "max_membership")

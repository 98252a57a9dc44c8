"""Streaming jobs over arriving files: scoring, per-site learning, test-then-train, warm-up, forecasts, flows.

Every job reads its table as a stream of Parquet files with the declared
schema, runs until the input available now is processed, checkpoints its
progress below the shared folder and writes each micro-batch idempotently.
Learning state lives either in Spark's own checkpointed streaming aggregation
(per-site statistics) or in versioned state tables written per micro-batch.
The final result of each job is read back from what the stream wrote.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augury.functions.vectors import argmax, clean_probabilities
from augury.operators import grouped
from augury.operators import naive_bayes as nb
from augury.operators import timeseries as ts
from augury.operators.learners import NaiveBayesModel, learner
from augury.operators.metrics import P, Y, classification_aggregates, finish_classification, prepare_classified
from augury.operators.prequential import prequential_scores, stats_dict
from augury.operators.ranking import bucket_count, range_bucket, ranked
from augury.operators.schema import build_header, decode, encode, read_field_specs
from augury.operators.scoring import score
from augury.plans import meters
from augury.plans.risk import RISK
from augury.plans.scoring import RISK_LEARNER, fit_and_save
from augury.session import run_dir, stream_dir
from augury.sources.model_store import load_model
from augury.sources.tables import read_table
from augury.streaming.runner import VersionedState, file_stream, is_dir, latest_per_key, run_to_end, write_batch

ORDER = ["loaded_at", "obs_id"]


def _risk_header(spark: SparkSession, data_dir: str, group_cols=("site",)):
    """Header of the per-site risk models; undeclared domains are fixed from the table before the stream starts."""
    obs = read_table(spark, data_dir, "observations")
    specs = read_field_specs(read_table(spark, data_dir, "field_specs"))
    return build_header(obs, specs, RISK, group_cols=list(group_cols))


def _encoded_stream(spark: SparkSession, data_dir: str, header, keep=("obs_id", "site", "loaded_at")) -> DataFrame:
    stream = file_stream(spark, data_dir, "observations")
    return encode(stream, header, keep=list(keep)).withColumnRenamed(RISK, Y)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored as their files arrive with a saved risk model, appended exactly once to a sink table.

    A later call scores only files that have arrived since, with the same model.
    """
    folder = stream_dir(spark, "stream_score_requests", data_dir)
    path = f"{folder}/{RISK}_{RISK_LEARNER}"
    if not is_dir(spark, path):
        fit_and_save(spark, data_dir, RISK, RISK_LEARNER, folder)
    model = load_model(spark, path)
    scored = score(file_stream(spark, data_dir, "score_requests"), model)
    sink = f"{folder}/sink"
    run_to_end(scored, f"{folder}/checkpoint", lambda df, b: write_batch(df, sink, b))
    return spark.read.parquet(sink).select("request_id", "requested_at", "model_name", "site", f"{RISK}_predicted")


def stream_train_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """One updateable naive Bayes model per site, kept by a checkpointed streaming aggregation.

    Each labelled row (risk in the domain, non-null site) adds to its site's
    statistics, so the models equal a batch fit on the same rows whatever the
    arrival order.  Every micro-batch writes the full model table; the last
    one is the result.
    """
    folder = run_dir(spark, "stream_train_per_site")
    header = _risk_header(spark, data_dir)
    enc = _encoded_stream(spark, data_dir, header)
    labelled = enc.filter(F.col(Y).isNotNull() & F.col("site").isNotNull())
    models = nb.fit_statistics(labelled, header, ["site"])
    state = VersionedState(spark, f"{folder}/models")
    run_to_end(models, f"{folder}/checkpoint", lambda df, b: state.write(df, b), output_mode="complete")
    final = state.read()
    return final.select(
        "site",
        F.aggregate("class_counts", F.lit(0.0), lambda a, x: a + x).cast("long").alias("rows_learned"),
        nb.model_text(header, lambda c: F.col(c)).alias("model_text"),
    )


def stream_prequential_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running test-then-train accuracy per site over the observation stream.

    Each micro-batch is evaluated as a batch prequential pass per site,
    seeded with the sites' statistics after the previous batches; statistics
    and metric sums are kept as versioned state.  With input arriving in
    order the result equals the batch prequential evaluation per site.
    """
    folder = run_dir(spark, "stream_prequential_per_site")
    header = _risk_header(spark, data_dir)
    k = len(header.class_domain)
    enc = _encoded_stream(spark, data_dir, header)
    stats_state = VersionedState(spark, f"{folder}/stats")
    sums_state = VersionedState(spark, f"{folder}/sums")
    sums_cols = ["total", "unclassified", "classified", "correct", "__abs", "__sq"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col(Y).isNotNull() & F.col("site").isNotNull())
        previous = stats_state.read(before=batch_id)
        scored, final = prequential_scores(rows, header, ORDER, ["site"], start_table=previous)
        sums = prepare_classified(scored, k).groupBy("site").agg(*classification_aggregates(k, False))
        old = sums_state.read(before=batch_id)
        if old is not None:
            both = sums.unionByName(old)
            sums = both.groupBy("site").agg(
                *[F.sum(c).alias(c) for c in sums_cols],
                F.array(*[F.sum(F.element_at("confusion", i + 1)) for i in range(k * k)]).alias("confusion"),
            )
        sums_state.write(sums, batch_id)
        stats_state.write(final, batch_id)

    run_to_end(enc, f"{folder}/checkpoint", on_batch)
    m = finish_classification(sums_state.read(), k, False)
    return m.select("site", "total", "unclassified", "correct", "incorrect", "pct_correct", "mae", "rmse", "kappa")


def stream_train_reset_every(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """Per-site models over count windows of ``n`` labelled rows; each window's model is emitted, then reset.

    Rows are numbered per site in (loaded_at, obs_id) order across
    micro-batches; window w holds rows (w-1)n+1 .. wn.  Open windows are kept
    as state and the last partial window per site is emitted at the end.
    """
    folder = run_dir(spark, "stream_train_reset_every")
    header = _risk_header(spark, data_dir)
    enc = _encoded_stream(spark, data_dir, header)
    counts_state = VersionedState(spark, f"{folder}/counts")
    open_state = VersionedState(spark, f"{folder}/open")
    done = f"{folder}/windows"
    stat_cols = nb.stat_columns(header)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col(Y).isNotNull() & F.col("site").isNotNull())
        seen = counts_state.read(before=batch_id)
        nb_ = bucket_count(rows)
        staged = range_bucket(rows.withColumn("__t", F.unix_micros("loaded_at").cast("double")), "__t", nb_)
        local = ranked(staged, "__bucket", [F.col(c) for c in ORDER], ["site"])
        if seen is not None:
            local = local.join(seen, "site", "left")
        else:
            local = local.withColumn("__seen", F.lit(0).cast("long"))
        numbered = local.withColumn("window_no", F.floor((F.coalesce("__seen", F.lit(0)) + F.col("__rank")) / n) + 1)
        stats = nb.fit_statistics(numbered, header, ["site", "window_no"])
        opened = open_state.read(before=batch_id)
        if opened is not None:
            stats = nb.merge_statistics(stats.unionByName(opened.select("site", "window_no", *stat_cols)), header,
                                        ["site", "window_no"])
        size = F.aggregate("class_counts", F.lit(0.0), lambda a, x: a + x)
        stats = stats.withColumn("rows", size.cast("long")).persist()
        write_batch(stats.filter(F.col("rows") >= n), done, batch_id)
        open_state.write(stats.filter(F.col("rows") < n), batch_id)
        batch_counts = rows.groupBy("site").agg(F.count(F.lit(1)).alias("__new"))
        merged = batch_counts if seen is None else batch_counts.join(seen, "site", "full")
        counts_state.write(merged.select("site", (F.coalesce("__new", F.lit(0)) + F.coalesce(
            F.col("__seen") if seen is not None else F.lit(0), F.lit(0))).cast("long").alias("__seen")), batch_id)
        stats.unpersist()

    run_to_end(enc, f"{folder}/checkpoint", on_batch)
    parts = []
    if _exists(spark, done):
        parts.append(spark.read.parquet(done).drop("batch_id"))
    last_open = open_state.read()
    if last_open is not None:
        parts.append(last_open)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("site", F.col("window_no").cast("long").alias("window_no"), "rows",
                      nb.model_text(header, lambda c: F.col(c)).alias("model_text"))


def _exists(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def stream_warmup_domains(spark: SparkSession, data_dir: str, warmup: int = 100) -> DataFrame:
    """Per site, the undeclared nominal domains seen in its first ``warmup`` streamed rows, numbered from 0."""
    folder = run_dir(spark, "stream_warmup_domains")
    specs = read_field_specs(read_table(spark, data_dir, "field_specs"))
    fields = [s.name for s in specs if s.role == "feature" and s.modelling_type == "nominal" and s.legal_values is None]
    stream = file_stream(spark, data_dir, "observations").select("obs_id", "site", "loaded_at", *fields)
    counts_state = VersionedState(spark, f"{folder}/counts")
    values_state = VersionedState(spark, f"{folder}/values")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("site").isNotNull())
        seen = counts_state.read(before=batch_id)
        nb_ = bucket_count(rows)
        staged = range_bucket(rows.withColumn("__t", F.unix_micros("loaded_at").cast("double")), "__t", nb_)
        local = ranked(staged, "__bucket", [F.col(c) for c in ORDER], ["site"])
        if seen is not None:
            local = local.join(seen, "site", "left")
        else:
            local = local.withColumn("__seen", F.lit(0).cast("long"))
        early = local.filter(F.coalesce("__seen", F.lit(0)) + F.col("__rank") < warmup)
        pairs = early.select("site", F.explode(F.array(*[
            F.struct(F.lit(f).alias("field_name"), F.col(f).alias("value")) for f in fields])).alias("p")
        ).select("site", "p.*").filter(F.col("value").isNotNull())
        old = values_state.read(before=batch_id)
        values = pairs if old is None else pairs.unionByName(old)
        values_state.write(values.distinct(), batch_id)
        batch_counts = rows.groupBy("site").agg(F.count(F.lit(1)).alias("__new"))
        merged = batch_counts if seen is None else batch_counts.join(seen, "site", "full")
        counts_state.write(merged.select("site", (F.coalesce("__new", F.lit(0)) + F.coalesce(
            F.col("__seen") if seen is not None else F.lit(0), F.lit(0))).cast("long").alias("__seen")), batch_id)

    run_to_end(stream, f"{folder}/checkpoint", on_batch)
    values = values_state.read()
    w = Window.partitionBy("site", "field_name").orderBy("value")
    return values.withColumn("value_index", (F.row_number().over(w) - 1).cast("int"))


def stream_forecast_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day forecasts per meter as readings stream in, from the last 7 days kept in state.

    The per-meter forecasters are fitted on the history beforehand; streamed
    readings prime their lags (repeats count once), and each trigger writes
    the next day's forecast of every meter it has seen.
    """
    folder = run_dir(spark, "stream_forecast_meters")
    raw = read_table(spark, data_dir, "meter_readings")
    rows = meters._as_double(raw.dropDuplicates([meters.ORDER]))
    history = ts.row_kinds(rows, meters.SERIES, meters.TIME, meters.TARGETS).filter(F.col("row_kind") == "history")
    daily = ts.daily_values(history, meters.SERIES, meters.TIME, meters.TARGETS + meters.OVERLAYS, id_col=meters.ORDER)
    models = daily.groupBy(meters.SERIES).agg(*[F.avg(c).alias(f"{c}__mean") for c in meters.TARGETS + meters.OVERLAYS])
    for t in meters.TARGETS:
        models = models.join(ts.sufficient_statistics(daily, meters.SERIES, meters.TIME, t, meters.LAGS,
                                                      meters.OVERLAYS), meters.SERIES, "left")
    models.write.parquet(f"{folder}/forecasters")
    fitted = spark.read.parquet(f"{folder}/forecasters")

    stream = meters._as_double(file_stream(spark, data_dir, "meter_readings"))
    tail_state = VersionedState(spark, f"{folder}/tail")
    out = f"{folder}/forecasts"
    keep_days = max(meters.LAGS)
    schema = (f"{meters.SERIES} string, {meters.TIME} timestamp, "
              + ", ".join(f"{c} double" for c in meters.TARGETS + meters.OVERLAYS) + ", forecasted boolean")
    fn = partial(ts.forecast_group, series=meters.SERIES, time=meters.TIME, targets=meters.TARGETS,
                 overlays=meters.OVERLAYS, lags=meters.LAGS, intervals=False)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        any_target = F.col("load_kwh").isNotNull() | F.col("occupancy").isNotNull()
        new = batch.filter(any_target).select(meters.SERIES, meters.ORDER, meters.TIME, *meters.TARGETS)
        old = tail_state.read(before=batch_id)
        rows_ = new if old is None else new.unionByName(old)
        rows_ = rows_.dropDuplicates([meters.ORDER])
        last = rows_.groupBy(meters.SERIES).agg(F.max(meters.TIME).alias("__last_observed"))
        tail = rows_.join(last, meters.SERIES).filter(
            F.col(meters.TIME) > F.timestamp_add("DAY", F.lit(-keep_days), F.col("__last_observed"))
        ).drop("__last_observed").persist()
        tail_state.write(tail, batch_id)
        days = ts.daily_values(tail, meters.SERIES, meters.TIME, meters.TARGETS, id_col=meters.ORDER)
        lagged = days.select(meters.SERIES, meters.TIME, *meters.TARGETS,
                             *[F.lit(None).cast("double").alias(o) for o in meters.OVERLAYS],
                             F.lit("history").alias("__kind"))
        model_rows = last.join(fitted, meters.SERIES)
        # the two sides share lineage, so the row side groups by a renamed key
        rows_side = lagged.withColumnRenamed(meters.SERIES, "__series")
        fc = model_rows.groupBy(meters.SERIES).cogroup(rows_side.groupBy("__series")).applyInPandas(fn, schema)
        write_batch(fc, out, batch_id)
        tail.unpersist()

    run_to_end(stream, f"{folder}/checkpoint", on_batch)
    latest = latest_per_key(spark.read.parquet(out), [meters.SERIES])
    return latest.select(meters.SERIES, meters.TIME, F.col("load_kwh").alias("load_kwh_forecast"),
                         F.col("occupancy").alias("occupancy_forecast"))


def stream_run_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations flow through encoding, scoring and learning, per micro-batch.

    Each row is scored with what all rows before it have taught, those of its own
    micro-batch included, and then learned if it has a label.  Scored rows are
    appended to a sink; only the model's statistics reach the driver.
    """
    folder = run_dir(spark, "stream_run_flow")
    header = _risk_header(spark, data_dir, group_cols=())
    stream = file_stream(spark, data_dir, "observations")
    stats_state = VersionedState(spark, f"{folder}/model")
    sink = f"{folder}/scored"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        previous = stats_state.read(before=batch_id)
        start = None if previous is None else stats_dict(previous.first(), header)
        enc = encode(batch, header, keep=["site", *ORDER]).withColumnRenamed(RISK, Y)
        scored, learned = prequential_scores(enc, header, ORDER, start=start)
        names = header.class_domain
        risk = decode(F.col(Y), names).alias(RISK)
        predicted = decode(argmax(clean_probabilities(F.col(P))), names).alias(f"{RISK}_predicted")
        write_batch(scored.select("obs_id", "site", risk, predicted), sink, batch_id)
        stats_state.write(learned, batch_id)

    run_to_end(stream, f"{folder}/checkpoint", on_batch)
    return spark.read.parquet(sink).drop("batch_id")

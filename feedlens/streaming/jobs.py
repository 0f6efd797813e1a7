"""Streaming jobs: bucket metrics, the seasonal detector and the alert cooldown.

Each job reads its inputs with ``readStream``, keeps its progress in a checkpoint folder and
writes to folders it owns, so a stopped job started again with the same folder resumes where it
stopped. Writes made from ``foreachBatch`` are keyed by the micro-batch id and overwrite that
batch's partition, so a batch that is retried after a failure is written exactly once.

The jobs take ``trigger_once=True`` (an ``availableNow`` trigger) to process what is there and
stop, which is how a replay over existing files runs, and return the rows written. With
``trigger_once=False`` they start a continuous run and return its query handle.
Buckets still open when a replay ends (within the watermark delay of the newest event) are
closed by a bounded batch over just their time range.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.columns import bucket_start, ts_literal
from feedlens.operators import alerts, seasonal
from feedlens.session import materialize, run_dir
from feedlens.sources import tables
from feedlens.sources.schemas import ALERT_LOG_KEY
from feedlens.sources.sinks import path_exists
from feedlens.streaming.buckets import closed_bucket_starts, closed_buckets

DEFAULT_DELAY = "3 days"
BUCKET_SCHEMA = (
    "ts timestamp_ntz, date date, hm string, users_feed long, views long, likes long, ctr double, users_messenger long, messages long, n_rows long"
)
HISTORY_DAYS = 15


def _run(writer, trigger_once: bool):
    q = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def _inputs(spark: SparkSession, root: str, max_files: int | None):
    return (
        tables.stream_table(spark, root, "feed_actions", max_files),
        tables.stream_table(spark, root, "message_actions", max_files),
    )


def _drain(spark: SparkSession, root: str, emitted: DataFrame) -> DataFrame:
    """Metrics of the buckets after the last emitted one, from a batch over their time range."""
    row = emitted.agg(F.max("ts").alias("m")).first()
    start = None if row is None or row["m"] is None else row["m"] + dt.timedelta(minutes=15)
    feed, messages = tables.feed_actions(spark, root), tables.message_actions(spark, root)
    return seasonal.bucket_metrics(feed, messages, start, None)


def closed_so_far(spark: SparkSession, base: str) -> DataFrame:
    """The buckets that a bucket stream has written to ``base``, each in its newest correction."""
    written = spark.read.schema(BUCKET_SCHEMA).parquet(f"{base}/buckets").withColumn("batch", F.lit(""))
    if path_exists(spark, f"{base}/corrections"):
        written = written.unionByName(spark.read.schema(f"{BUCKET_SCHEMA}, batch string").parquet(f"{base}/corrections"))
    values = F.struct(*[c for c in written.columns if c not in ("ts", "batch")])
    return written.groupBy("ts").agg(F.max_by(values, "batch").alias("newest")).select("ts", "newest.*")


def correct_late_buckets(spark: SparkSession, root: str, base: str, max_files_per_trigger: int | None = None) -> None:
    """Computes closed buckets anew from the logs if rows reached them after they had closed.

    A stream of its own counts the rows of new log files per bucket, however late they are. Buckets
    whose count differs from what they were closed or last corrected with are replaced; only their days are read.
    """
    rows = [log.select(bucket_start("time").alias("ts")) for log in _inputs(spark, root, max_files_per_trigger)]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("ts").agg(F.count("*").alias("arrived")).write.mode("overwrite").parquet(f"{base}/arrivals/batch={_batch_name(batch_id)}")

    _run(rows[0].unionByName(rows[1]).writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{base}/_arrivals_checkpoint"), True)
    if not path_exists(spark, f"{base}/arrivals"):
        return
    arrivals, closed = spark.read.parquet(f"{base}/arrivals"), closed_so_far(spark, base)
    newest, last = arrivals.agg(F.max("batch")).first()[0], closed.agg(F.max("ts")).first()[0]
    if last is None:
        return
    counts = arrivals.where(F.col("ts") <= ts_literal(last)).groupBy("ts").agg(F.sum("arrived").alias("n_rows"))
    late = materialize(counts.join(closed.select("ts", F.col("n_rows").alias("counted")), "ts", "left").where("not n_rows <=> counted").drop("counted"))
    days = [r.day for r in late.select(F.to_date("ts").alias("day")).distinct().collect()]
    if not days:
        return
    in_days = reduce(or_, [(F.col("time") >= ts_literal(f"{day} 00:00:00")) & (F.col("time") < ts_literal(f"{day + dt.timedelta(days=1)} 00:00:00")) for day in days])
    logs = [log.where(in_days) for log in (tables.feed_actions(spark, root), tables.message_actions(spark, root))]
    seasonal.bucket_metrics(*logs).join(late, "ts").write.mode("overwrite").parquet(f"{base}/corrections/batch={newest}")


def stream_bucket_metrics(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    delay: str = DEFAULT_DELAY,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame | StreamingQuery:
    """15-minute metrics of both logs, each bucket appended once after it closes.

    A finished replay also corrects buckets that got rows after they had closed, and returns all
    buckets, with those closed at the end. Beside a continuous run, ``correct_late_buckets`` does the
    former whenever it is called with the same folder; ``closed_so_far`` reads the result.
    """
    base = out_dir or run_dir(spark, "stream_bucket_metrics")
    feed, messages = _inputs(spark, root, max_files_per_trigger)
    closed = closed_buckets(feed, messages, delay)
    writer = (
        closed.writeStream.format("parquet")
        .option("path", f"{base}/buckets")
        .option("checkpointLocation", f"{base}/_checkpoint")
        .outputMode("append")
    )
    query = _run(writer, trigger_once)
    if not trigger_once:
        return query
    correct_late_buckets(spark, root, base, max_files_per_trigger)
    emitted = closed_so_far(spark, base).drop("n_rows")
    _drain(spark, root, emitted).write.mode("overwrite").parquet(f"{base}/closed_at_end")
    return emitted.unionByName(spark.read.parquet(f"{base}/closed_at_end"))


END = "end"


def _batch_name(batch_id: int) -> str:
    return f"b{batch_id:010d}"


def _prefer_streamed(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows written by stream batches, plus end-of-replay rows for keys no stream batch has written.

    The end-of-replay part is rewritten by every replay, and a later replay's stream batches may
    emit the same buckets once they close.
    """
    streamed = df.where(F.col("batch") != END)
    closed_at_end = df.where(F.col("batch") == END).join(streamed.select(*key), key, "left_anti")
    return streamed.unionByName(closed_at_end).drop("batch")


def _score_buckets(spark: SparkSession, base: str, name: str) -> None:
    """Score the buckets of one store partition against bands of the days before; older buckets are not read."""
    new, store = spark.read.parquet(f"{base}/bucket_store/batch={name}"), spark.read.parquet(f"{base}/bucket_store")
    first = new.agg(F.min("date")).first()[0]
    if first is not None:
        store = store.where(F.col("ts") >= ts_literal(dt.datetime.combine(first - dt.timedelta(days=HISTORY_DAYS), dt.time())))
    stored, targets = seasonal.to_long(_prefer_streamed(store, ["ts"])), seasonal.to_long(new)
    scored = seasonal.score_against_daily_bands(targets, seasonal.daily_bands(stored, targets, HISTORY_DAYS))
    scored.write.mode("overwrite").parquet(f"{base}/verdicts/batch={name}")


def stream_iqr_alerts(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    delay: str = DEFAULT_DELAY,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame | StreamingQuery:
    """Seasonal verdict for each 15-minute bucket as it closes, against the band of its day.

    The stream of both logs only tells which buckets have closed; their metrics are then read from the
    logs, by a time range that reaches the scan, so no users are kept in its state. A bucket closes after
    every bucket of the days before it, so the band of its day (15 previous days) is complete when it
    is judged. Verdicts are kept for days that have a full
    15 days of stored history.
    """
    base = out_dir or run_dir(spark, "stream_iqr_alerts")
    feed, messages = _inputs(spark, root, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        name = _batch_name(batch_id)
        batch.write.mode("overwrite").parquet(f"{base}/closed/batch={name}")
        closed = spark.read.schema("ts timestamp_ntz, batch string").parquet(f"{base}/closed")
        until = closed.agg(*[F.max(F.when(which, F.col("ts"))).alias(k) for k, which in (("new", F.col("batch") == name), ("old", F.col("batch") < name))]).first()
        if until["new"] is None:
            return
        quarter, logs = dt.timedelta(minutes=15), (tables.feed_actions(spark, root), tables.message_actions(spark, root))
        buckets = seasonal.bucket_metrics(*logs, until["old"] and until["old"] + quarter, until["new"] + quarter)
        buckets.write.mode("overwrite").parquet(f"{base}/bucket_store/batch={name}")
        _score_buckets(spark, base, name)

    writer = (
        closed_bucket_starts(feed, messages, delay)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .outputMode("append")
    )
    query = _run(writer, trigger_once)
    if not trigger_once:
        return query
    rest = _drain(spark, root, spark.read.schema("ts timestamp_ntz").parquet(f"{base}/closed"))
    rest.write.mode("overwrite").parquet(f"{base}/bucket_store/batch={END}")
    _score_buckets(spark, base, END)
    store = _prefer_streamed(spark.read.parquet(f"{base}/bucket_store"), ["ts"])
    first = store.agg(F.min("date").alias("d")).first()["d"]
    verdicts = _prefer_streamed(spark.read.parquet(f"{base}/verdicts"), ["metric", "ts"])
    if first is None:
        return verdicts
    start = dt.datetime.combine(first + dt.timedelta(days=HISTORY_DAYS), dt.time())
    return verdicts.where(F.col("ts") >= ts_literal(start)).select(
        "metric", "ts", "value", "low", "median", "up", "is_alert"
    )


def stream_alert_cooldown(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Cooldown decisions over the alert log read as a stream, final whatever the batch boundaries.

    Each series has its own keyed state, and a batch only touches the series that it has candidates of. It
    writes the decisions it made or changed; of several decisions on one evaluation the newest counts.
    """
    base = out_dir or run_dir(spark, "stream_alert_cooldown")
    log = source if source is not None else tables.stream_table(spark, root, "alerts_log", max_files_per_trigger)
    decisions = alerts.keep_deciding(log.where(alerts.meets_rule()).select(*ALERT_LOG_KEY))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/decisions/batch={_batch_name(batch_id)}")

    writer = decisions.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{base}/_checkpoint").outputMode("update")
    query = _run(writer, trigger_once)
    if not trigger_once:
        return query
    if not path_exists(spark, f"{base}/decisions"):
        return spark.createDataFrame([], decisions.schema)
    written = spark.read.schema(decisions.schema.add("batch", "string")).parquet(f"{base}/decisions")
    return written.groupBy("time", *alerts.SERIES).agg(F.max_by("fired", "batch").alias("fired"))


def stream_period_alerts(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    log_path: str | None = None,
    delay: str = "15 minutes",
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame | StreamingQuery:
    """Period-over-period verdicts of the 15 watched series for each 15-minute anchor that closes.

    The bucket stream of both logs says how far the anchors have closed (after ``delay``). Each
    micro-batch judges every anchor since the last judged one, also those without any event, from
    the logs as they are then (time-range reads that reach the scan), and appends the verdicts to
    the alert log. The cooldown starts from the log's alerts before the first judged anchor and
    goes on from the job's own, so it does not depend on how the input is cut into batches. A new
    log starts as a copy of ``alerts_log``. Anchors before 01:00 are not judged, as their day's
    rows before 01:00 never count. Returns the verdicts appended by this job.
    """
    from feedlens.operators import period
    from feedlens.sources import sinks

    base = out_dir or run_dir(spark, "stream_period_alerts")
    store = sinks.AlertLog(spark, log_path or f"{base}/alerts_log")
    if store.current_version() is None:
        store.replace(tables.alerts_log(spark, root))
    feed_s, messages_s = _inputs(spark, root, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        feed, messages = tables.feed_actions(spark, root), tables.message_actions(spark, root)
        span = batch.where(F.hour("ts") >= 1).agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
        if span is None or span["lo"] is None:
            return
        lo, hi, name, log = span["lo"], span["hi"], _batch_name(batch_id), store.read()
        own = spark.createDataFrame([], log.schema)
        if path_exists(spark, f"{base}/verdicts"):
            own = spark.read.parquet(f"{base}/verdicts").where(F.col("batch") < name).drop("batch")
        judged = own.agg(F.min("time").alias("first"), F.max("time").alias("last")).first()
        if judged["last"] is not None:
            lo = judged["last"] + dt.timedelta(minutes=15)
        quarter = F.explode(F.sequence(ts_literal(lo), ts_literal(hi), F.expr("interval 15 minutes"))).alias("anchor")
        anchors = spark.range(1 if lo <= hi else 0).select(quarter).where(F.hour("anchor") >= 1)
        values = period.candidates(period.watched(period.period_values(feed, messages, lo, hi)))
        values = values.join(anchors, "anchor", "left_semi")
        hours = period.COOLDOWN_HOURS
        before = log.where(F.col("time") < ts_literal(judged["first"] or lo))
        seeds = before.select("time", "is_alert", *alerts.SERIES).union(own.select("time", "is_alert", *alerts.SERIES)).where(
            (F.col("is_alert") == 1)
            & (F.col("time") >= ts_literal(lo - dt.timedelta(hours=hours)))
            & (F.col("time") < ts_literal(lo))
        ).select(*alerts.SERIES, "time").distinct()
        cands = values.where("candidate").select(*alerts.SERIES, F.col("anchor").alias("time"))
        fired = alerts.apply_cooldown(cands, seeds, hours).where("fired").select(
            *alerts.SERIES, F.col("time").alias("anchor"), F.lit(1).alias("_fired")
        )
        rows = values.join(fired, [*alerts.SERIES, "anchor"], "left").select(
            F.col("anchor").alias("time"),
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["day_0_value", "day_1_value", "day_7_value", "day_1_diff", "day_7_diff"]],
            *alerts.SERIES,
            "metric_name",
            F.coalesce(F.col("_fired"), F.lit(0)).cast("int").alias("is_alert"),
        )
        rows.write.mode("overwrite").parquet(f"{base}/verdicts/batch={name}")
        store.append(spark.read.parquet(f"{base}/verdicts/batch={name}"))

    writer = (
        closed_bucket_starts(feed_s, messages_s, delay)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .outputMode("append")
    )
    query = _run(writer, trigger_once)
    if not trigger_once:
        return query
    if not sinks.path_exists(spark, f"{base}/verdicts"):
        return spark.createDataFrame([], store.read().schema)
    return spark.read.parquet(f"{base}/verdicts").drop("batch")


STREAM_BUCKET_METRICS_SQL = """
WITH f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, COUNT(DISTINCT user_id) AS users_feed,
         COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions GROUP BY 1),
m AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, COUNT(DISTINCT user_id) AS users_messenger, COUNT(*) AS messages
  FROM message_actions GROUP BY 1)
SELECT COALESCE(f.ts, m.ts) AS ts, CAST(COALESCE(f.ts, m.ts) AS DATE) AS date,
       strftime(COALESCE(f.ts, m.ts), '%H:%M') AS hm,
       COALESCE(users_feed, 0) AS users_feed, COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes,
       CASE WHEN COALESCE(views, 0) = 0 THEN NULL ELSE likes * 1.0 / views END AS ctr,
       COALESCE(users_messenger, 0) AS users_messenger, COALESCE(messages, 0) AS messages
FROM f FULL JOIN m ON f.ts = m.ts
"""

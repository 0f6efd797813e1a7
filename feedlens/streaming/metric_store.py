"""A stored table of quarter-hour and daily metrics that every run extends with new log rows only.

The logs are read as a file stream with ``availableNow``: its checkpoint knows which files earlier runs
have taken in. Each batch first writes its own counts per quarter hour, user and OS (``user_counts``),
then the days it touches are added up again from all batches and replace their partitions in
``metrics``. Late rows thus correct days stored before, and a batch that is repeated after a stop
replaces what it had written, so no row counts twice. Distinct users stay exact, since counts are kept
per user; they are far fewer than log rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import bucket_start, count_action, hour_minute, ratio, ts_literal
from feedlens.operators.period import OS_LEVELS
from feedlens.sources import tables

QUARTER, DAY = "15 minutes", "day"
FILES_PER_DAY = 16
MEASURES = ["views", "likes", "messages"]


def _user_counts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(log, ts, user_id, os) with the number of views, likes and messages; ``os`` is null for other levels than OS_LEVELS."""
    os = F.when(F.col("os").isin(*OS_LEVELS), F.col("os")).alias("os")
    keys = ["log", "ts", "user_id", "os"]
    feed = feed.select(F.lit("feed").alias("log"), bucket_start("time").alias("ts"), "user_id", os, "action")
    messages = messages.select(F.lit("messages").alias("log"), bucket_start("time").alias("ts"), "user_id", os)
    none = F.lit(0).cast("long")
    viewed = feed.groupBy(*keys).agg(count_action("view").alias("views"), count_action("like").alias("likes")).withColumn("messages", none)
    sent = messages.groupBy(*keys).agg(F.count("*").alias("messages")).withColumns({"views": none, "likes": none})
    return viewed.unionByName(sent)


def add_up(user_counts: DataFrame) -> DataFrame:
    """(grain, ts, slice, group_level) with the metrics of both logs, from counts per user of one batch or several.

    Every level has its own counters beside the others, and only totals are turned into rows per level, so
    no user's counts are copied.
    """
    levels = [("total", "total", F.lit(True)), *[("os", os, F.coalesce(F.col("os") == os, F.lit(False))) for os in OS_LEVELS]]
    cells = {f"{m}_{i}": F.when(within, F.col(m)).otherwise(0) for i, (_, _, within) in enumerate(levels) for m in MEASURES}
    cells |= {f"rows_{i}": within.cast("long") for i, (_, _, within) in enumerate(levels)}
    # Few counts share a key before the shuffle, so they are dealt out first instead of filling a table per file read.
    users = user_counts.repartition("ts", "user_id").groupBy("ts", "user_id", "log").agg(*[F.sum(c).alias(name) for name, c in cells.items()])
    sums = [F.sum(name).alias(name) for name in cells]
    days = users.groupBy(F.date_trunc("day", "ts").cast("timestamp_ntz").alias("ts"), "user_id", "log").agg(*sums)

    def per_level(counts: DataFrame, grain: str) -> DataFrame:
        present = {
            f"{name}_{i}": F.count_if((F.col("log") == log) & (F.col(f"rows_{i}") > 0))
            for i in range(len(levels)) for name, log in (("users_feed", "feed"), ("users_msg", "messages"))
        }
        totals = counts.groupBy("ts").agg(*[c.alias(name) for name, c in present.items()], *sums)
        columns = ["users_feed", "views", "likes", "users_msg", "messages"]
        rows = [
            F.struct(F.lit(name).alias("slice"), F.lit(level).alias("group_level"), *[F.col(f"{c}_{i}").alias(c) for c in columns])
            for i, (name, level, _) in enumerate(levels)
        ]
        return totals.select(F.lit(grain).alias("grain"), "ts", F.inline(F.array(*rows))).where("users_feed + users_msg > 0")

    return per_level(users, QUARTER).unionByName(per_level(days, DAY))


def extend_metric_store(spark: SparkSession, root: str, store: str, files_per_batch: int | None = None) -> None:
    """Takes the rows of both logs under ``root`` that are new since the last run into the folder ``store``."""

    def take_in(batch: DataFrame, number: int) -> None:
        feed, messages = batch.where("log = 'feed'"), batch.where("log = 'messages'")
        path = f"{store}/user_counts/batch={number}"
        counts = _user_counts(feed, messages).withColumn("date", F.to_date("ts"))
        # A day is written by several tasks, since one would have to sort all users of the day.
        spread = counts.repartition("date", F.pmod(F.xxhash64("user_id"), F.lit(FILES_PER_DAY)))
        spread.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(path)
        days = [r.date for r in spark.read.schema(counts.schema).parquet(path).select("date").distinct().collect()]
        if days:
            touched = spark.read.schema(counts.schema).parquet(f"{store}/user_counts").where(F.col("date").isin(days))
            metrics = add_up(touched).withColumn("date", F.to_date("ts"))
            metrics.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(f"{store}/metrics")

    columns = ["time", "user_id", "os", "action"]
    feed = tables.stream_table(spark, root, "feed_actions", files_per_batch).select(F.lit("feed").alias("log"), *columns)
    messages = tables.stream_table(spark, root, "message_actions", files_per_batch).withColumn("action", F.lit(None).cast("string"))
    rows = feed.unionByName(messages.select(F.lit("messages").alias("log"), *columns))
    query = rows.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{store}/progress").trigger(availableNow=True).start()
    query.awaitTermination()


def stored_metrics(spark: SparkSession, store: str) -> DataFrame:
    """(grain, ts, slice, group_level, users_feed, views, likes, users_msg, messages) of everything taken in so far."""
    return spark.read.parquet(f"{store}/metrics").drop("date")


def stored_buckets(spark: SparkSession, store: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The seasonal detector's quarter-hour table for ``start`` to ``end``, read from the store instead of the logs."""
    rows = spark.read.parquet(f"{store}/metrics").where(F.col("date").between(F.lit(start.date()), F.lit(end.date())))
    rows = rows.where((F.col("grain") == QUARTER) & (F.col("slice") == "total") & (F.col("ts") >= ts_literal(start)) & (F.col("ts") < ts_literal(end)))
    return rows.select(
        "ts", "date", hour_minute("ts").alias("hm"), "users_feed", "views", "likes", ratio("likes", "views").alias("ctr"),
        F.col("users_msg").alias("users_messenger"), "messages",
    )

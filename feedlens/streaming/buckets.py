"""Streaming 15-minute feed and messenger metrics, emitted once per bucket when it closes.

Both logs are read as streams, tagged and unioned. A first stateful aggregate keeps the distinct users
of each (bucket, log) in ``USER_GROUPS`` sets, 8 bytes per user instead of a state row each, so the
state of a long replay fits in memory and no set grows large; a second, chained on the first one's
window, adds these up to the bucket's metrics. Both run in append mode under the slower log's
watermark, so a bucket is written once, after both logs have passed its end by ``delay``.

Watermarks need an instant type, while the logs carry wall-clock times. The wall clock is mapped
to the instant with the same digits in UTC (and back), which is exact whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import epoch_micros, from_epoch_micros, hour_minute, ratio

BUCKET = "15 minutes"
USER_GROUPS = 64


def wall_to_instant(c: str) -> F.Column:
    return F.timestamp_micros(epoch_micros(c))


def instant_to_wall(c: F.Column) -> F.Column:
    return from_epoch_micros(F.unix_micros(c))


def tagged_events(feed: DataFrame, messages: DataFrame, delay: str) -> DataFrame:
    """One stream of (ev, log, user_id, views, likes) from both logs.

    Each log has its own watermark and the slower one holds for both, so a log that is read ahead
    of the other never makes the other's rows late.
    """
    f = feed.select(
        wall_to_instant("time").alias("ev"),
        F.lit("feed").alias("log"),
        "user_id",
        F.when(F.col("action") == "view", 1).otherwise(0).alias("views"),
        F.when(F.col("action") == "like", 1).otherwise(0).alias("likes"),
    )
    m = messages.select(
        wall_to_instant("time").alias("ev"),
        F.lit("messages").alias("log"),
        "user_id",
        F.lit(0).alias("views"),
        F.lit(0).alias("likes"),
    )
    return f.withWatermark("ev", delay).unionByName(m.withWatermark("ev", delay))


def closed_buckets(feed: DataFrame, messages: DataFrame, delay: str = "3 days") -> DataFrame:
    """Streaming DataFrame of bucket metrics in append mode: the batch bucket table's columns and ``n_rows``, the log rows counted."""
    ev = tagged_events(feed, messages, delay)
    group = F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("user_group")
    per_group = ev.groupBy(F.window("ev", BUCKET).alias("w"), "log", group).agg(
        F.collect_set("user_id").alias("ids"), F.max(F.col("user_id").isNull().cast("int")).alias("unnamed"),
        F.count(F.lit(1)).alias("n"), F.sum("views").alias("views"), F.sum("likes").alias("likes"),
    ).withColumn("users", F.size("ids") + F.col("unnamed"))
    per_bucket = per_group.groupBy(F.window(F.window_time("w"), BUCKET).alias("b")).agg(
        F.sum(F.when(F.col("log") == "feed", F.col("users"))).alias("users_feed"),
        F.sum(F.when(F.col("log") == "feed", F.col("views"))).alias("views"),
        F.sum(F.when(F.col("log") == "feed", F.col("likes"))).alias("likes"),
        F.sum(F.when(F.col("log") == "messages", F.col("users"))).alias("users_messenger"),
        F.sum(F.when(F.col("log") == "messages", F.col("n"))).alias("messages"),
        F.sum("n").alias("n_rows"),
    )
    return finish(per_bucket.withColumn("ts", instant_to_wall(F.col("b.start"))).drop("b"))


def closed_bucket_starts(feed: DataFrame, messages: DataFrame, delay: str = "3 days") -> DataFrame:
    """Streaming DataFrame of the start ``ts`` of each bucket once it closes; its state is one row per open bucket."""
    open_buckets = tagged_events(feed, messages, delay).groupBy(F.window("ev", BUCKET).alias("b")).agg(F.count(F.lit(1)).alias("n_rows"))
    return open_buckets.select(instant_to_wall(F.col("b.start")).alias("ts"))


def finish(df: DataFrame) -> DataFrame:
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["users_feed", "views", "likes", "users_messenger", "messages", "n_rows"]]
    return df.select("ts", *z).select(
        "ts",
        F.to_date("ts").alias("date"),
        hour_minute("ts").alias("hm"),
        "users_feed",
        "views",
        "likes",
        ratio("likes", "views").alias("ctr"),
        "users_messenger",
        "messages",
        "n_rows",
    )

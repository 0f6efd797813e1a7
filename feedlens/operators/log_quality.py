"""How sound the two event logs are, day by day: repeats, unusable and incomplete rows, silence, contradictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ["gender", "age", "country", "city", "os", "source", "exp_group"]
MAY_BE_MISSING = ["gender", "age", "city", "os"]
QUARTERS = 96
MEASURES = ["all_rows", "repeated_rows", "unusable_rows", "incomplete_rows", "silent_quarters", "mixed_users"]


def is_unusable(log_name: str) -> Column:
    """A feed row without an exact action, or a message without a receiver."""
    if log_name == "feed_actions":
        return ~F.coalesce(F.col("action").isin("view", "like"), F.lit(False))
    return F.col("receiver_id").isNull()


def _has_gap(log: DataFrame) -> Column:
    missing = F.lit(False)
    for c in MAY_BE_MISSING + ["post_id"]:
        missing = missing | F.col(c).isNull() if c in log.columns else missing
    return missing


def daily_quality(log: DataFrame, log_name: str) -> DataFrame:
    """(log_name, date) with the MEASURES, for dates with rows.

    Equal rows collapse first, then the rows of a user and day, so no account or day has to fit into a task.
    Quarter hours are kept as bits. Two values of an attribute are told apart by their 64-bit hashes.
    """
    rows = log.groupBy(*log.columns).agg(F.count("*").alias("n"))
    quarter = F.hour("time") * 4 + F.floor(F.minute("time") / 15).cast("int")
    bit = lambda first: F.when(quarter.between(first, first + 47), F.call_function("shiftleft", F.lit(1).cast("long"), quarter - first)).otherwise(F.lit(0).cast("long"))
    code = lambda c: F.when(F.col(c).isNotNull(), F.xxhash64(c))
    differs = [F.coalesce(F.min(code(c)) != F.max(code(c)), F.lit(False)) for c in ATTRIBUTES]
    users = rows.groupBy(F.to_date("time").alias("date"), "user_id").agg(
        F.sum("n").alias("all_rows"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
        F.sum(F.when(is_unusable(log_name), F.col("n")).otherwise(0)).alias("unusable_rows"),
        F.sum(F.when(_has_gap(log), F.col("n")).otherwise(0)).alias("incomplete_rows"),
        F.bit_or(bit(0)).alias("morning"),
        F.bit_or(bit(48)).alias("evening"),
        F.greatest(*[d.cast("int") for d in differs]).alias("mixed"),
    )
    return users.groupBy("date").agg(
        *[F.sum(c).alias(c) for c in MEASURES[:4]],
        (QUARTERS - F.bit_count(F.bit_or("morning")) - F.bit_count(F.bit_or("evening"))).cast("long").alias("silent_quarters"),
        F.sum("mixed").alias("mixed_users"),
    ).select(F.lit(log_name).alias("log_name"), "date", *MEASURES)


def quality_report(days: DataFrame) -> DataFrame:
    """``days`` of both logs with a row for every date between the first and the last; one without rows is silent throughout."""
    span = days.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    names = F.explode(F.array(F.lit("feed_actions"), F.lit("message_actions"))).alias("log_name")
    grid = span.select(F.explode(F.sequence("first", "last")).alias("date")).select(names, "date")
    return grid.join(days, ["log_name", "date"], "left").na.fill(QUARTERS, ["silent_quarters"]).na.fill(0, MEASURES)

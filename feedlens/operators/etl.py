"""Per-user daily activity and its rollup by gender, age and OS.

Messages are first reduced to one row per day, sender and receiver. These and the rows of both logs are then dealt
out by user-day over all shuffle partitions, before any aggregate: one in the tasks that read a log would hold
nearly every user-day of their files. The logs are counted beforehand, so that large ones get more partitions.
Attributes come from the user's latest row of the day (feed first, then sent messages), picked with a ``min`` over a
struct. That aggregate sorts its rows, so it only gets one per user-day and set of attributes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import count_action, newest_first
from feedlens.session import spread_by

MEASURES = ["views", "likes", "messages_sent", "users_sent", "messages_received", "users_received"]
DIMENSIONS = ["gender", "age", "os"]


def _latest_attributes(log: str) -> Column:
    """min() of this struct picks the latest row of ``log``; ties go to the smallest os, age, gender, nulls last."""
    return F.when(F.col("log") == log, F.struct(
        newest_first("time").alias("k"),
        F.col("os").isNull().alias("os_null"),
        F.col("os").alias("os"),
        F.col("age").isNull().alias("age_null"),
        F.col("age").alias("age"),
        F.col("gender").isNull().alias("gender_null"),
        F.col("gender").alias("gender"),
    ))


def user_day(feed: DataFrame, messages: DataFrame, unknown: tuple[int, int, str] = (0, 0, "")) -> DataFrame:
    """event_date, user_id, gender, age, os and the six activity measures per active user-day."""
    day, attributes = F.to_date("time").alias("event_date"), ["gender", "age", "os"]
    feed_rows, message_rows = feed.count(), messages.count()
    # A pair of sender and receiver counts for both: as sent for the one and as received for the other.
    talks = messages.where("receiver_id is not null").select(day, F.col("user_id").alias("sender"), "receiver_id")
    pairs = spread_by(talks, *talks.columns, rows=message_rows).groupBy(*talks.columns).agg(F.count(F.lit(1)).alias("_n"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = F.array(*[
        F.struct(F.col(user).alias("user_id"), *[n.alias(c) for n, c in zip(counts, MEASURES[2:])])
        for user, counts in (("sender", (F.col("_n"), one, none, none)), ("receiver_id", (none, none, F.col("_n"), one)))
    ])
    parts = [
        feed.select(day, "user_id", *attributes, "time", "action", F.lit("feed").alias("log")),
        messages.select(day, "user_id", *attributes, "time", F.lit("messages").alias("log")),
        pairs.select("event_date", F.inline(sides)),
    ]
    rows = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    # Plain counts and latest times take a hash aggregate, which leaves few rows per user-day to sort.
    # A message gives up to three rows: its own, and both sides of its pair.
    combos = spread_by(rows, "event_date", "user_id", rows=feed_rows + 3 * message_rows).groupBy("event_date", "user_id", *attributes, "log").agg(
        count_action("view").alias("views"), count_action("like").alias("likes"), *[F.sum(c).alias(c) for c in MEASURES[2:]], F.max("time").alias("time")
    )
    users = combos.groupBy("event_date", "user_id").agg(
        *[F.sum(c).alias(c) for c in MEASURES], F.min(_latest_attributes("feed")).alias("fa"), F.min(_latest_attributes("messages")).alias("ma")
    )
    g0, a0, o0 = unknown
    return users.select(
        "event_date",
        "user_id",
        F.coalesce(F.col("fa.gender"), F.col("ma.gender"), F.lit(g0)).cast("int").alias("gender"),
        F.coalesce(F.col("fa.age"), F.col("ma.age"), F.lit(a0)).cast("int").alias("age"),
        F.coalesce(F.col("fa.os"), F.col("ma.os"), F.lit(o0)).alias("os"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in MEASURES],
    )


def dimension_rollup(users: DataFrame) -> DataFrame:
    """Sums of the measures per day, dimension ('gender', 'age', 'os') and label, in one pass.

    Each user-day is expanded to one row per dimension inside the scan stage, then a single
    aggregate (with its map-side partial) produces all three rollups.
    """
    stacked = users.select(
        "event_date",
        *MEASURES,
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in DIMENSIONS])
        ).alias("_d"),
    )
    return stacked.groupBy("event_date", F.col("_d.dimension").alias("dimension"), F.col("_d.dimension_value").alias("dimension_value")).agg(
        *[F.sum(c).cast("long").alias(c) for c in MEASURES]
    )


def audit_rollup(loaded: DataFrame, expected: DataFrame) -> DataFrame:
    """Per date: rows loaded, repeats, and labels missing, extra or wrong against the ``expected`` rollup.

    A label is a dimension with its value. Dates for which nothing is expected cannot be checked.
    """
    label = ["event_date", "dimension", "dimension_value"]
    sums = F.struct(*MEASURES)
    have = loaded.groupBy(*label).agg(F.count("*").alias("copies"), F.min(sums).alias("least"), F.max(sums).alias("most"))
    both = have.join(expected.select(*label, sums.alias("right")), label, "full")
    known, wanted = F.col("copies").isNotNull(), F.col("right").isNotNull()
    same = F.col("least").eqNullSafe(F.col("right")) & F.col("most").eqNullSafe(F.col("right"))
    days = both.groupBy("event_date").agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("loaded_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_rows"),
        F.max(wanted).alias("checkable"),
        F.count_if(wanted & ~known).alias("missing_labels"),
        F.count_if(known & ~wanted).alias("extra_labels"),
        F.count_if(known & wanted & ~same).alias("wrong_labels"),
    )
    faults = ["missing_labels", "extra_labels", "wrong_labels"]
    return days.select(
        "event_date", "loaded_rows", "repeated_rows",
        *[F.when(F.col("checkable"), F.col(c)).alias(c) for c in faults],
        (F.col("checkable") & (F.greatest("repeated_rows", *faults) > 0)).alias("needs_reload"),
    )

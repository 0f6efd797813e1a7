"""Daily feed and app reports: KPI tables, top posts and the summary messages sent to the team.

Distinct counts are computed in two steps (per day and user, then per day), which keeps the
shuffle keyed on (day, user) and avoids expanding every event once per distinct aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import count_action, date_literal, decimal_text, int_text, ratio


def day_range(as_of: dt.datetime, days: int) -> tuple[dt.date, dt.date]:
    """The ``days`` full days before the day of ``as_of`` (inclusive bounds)."""
    last = as_of.date() - dt.timedelta(days=1)
    return last - dt.timedelta(days=days - 1), last


def between_days(df: DataFrame, first: dt.date, last: dt.date, column: str = "time") -> DataFrame:
    """Rows whose date of ``column`` is in [first, last], written as a range on the raw timestamp."""
    lo = F.to_timestamp_ntz(date_literal(first))
    hi = F.to_timestamp_ntz(date_literal(last + dt.timedelta(days=1)))
    return df.where((F.col(column) >= lo) & (F.col(column) < hi))


def _feed_user_day(feed: DataFrame) -> DataFrame:
    return feed.groupBy(F.to_date("time").alias("day"), "user_id").agg(
        F.count("action").alias("actions"),
        count_action("view").alias("views"),
        count_action("like").alias("likes"),
    )


def feed_daily(feed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """day, dau, views, likes, ctr for each day in [first, last] with feed rows."""
    per_user = _feed_user_day(between_days(feed.select("user_id", "action", "time"), first, last))
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("dau"), F.sum("views").alias("views"), F.sum("likes").alias("likes")
    ).withColumn("ctr", ratio("likes", "views"))


def feed_summary(daily: DataFrame, day: dt.date) -> DataFrame:
    """The report line of ``day``: KPIs with CTR rounded half-to-even to 4 places, and the message."""
    row = daily.where(F.col("day") == date_literal(day)).select(
        "day", "dau", "views", "likes", F.bround("ctr", 4).alias("ctr")
    )
    msg = F.concat_ws(
        "\n",
        F.lit("NEWSFEED"),
        F.concat(F.lit("report for "), F.date_format("day", "dd-MM-yyyy"), F.lit(":")),
        F.concat(F.lit("DAU: "), int_text(F.col("dau"))),
        F.concat(F.lit("Views: "), int_text(F.col("views"))),
        F.concat(F.lit("Likes: "), int_text(F.col("likes"))),
        F.concat(F.lit("CTR: "), decimal_text(F.col("ctr"))),
    )
    return row.withColumn("message", msg)


def top_posts(feed: DataFrame, first: dt.date, last: dt.date, k: int = 15) -> DataFrame:
    """rank, post_id, views, likes, ctr (3 places), unique_users for the k most viewed posts.

    Posts are ordered by views, then post_id. The (post, user) pre-aggregate splits a viral post
    across tasks before the per-post sums, and the top-k is taken with a bounded sort.
    """
    rows = between_days(feed.select("post_id", "user_id", "action", "time"), first, last).where(
        F.col("post_id").isNotNull()
    )
    per_user = rows.groupBy("post_id", "user_id").agg(
        count_action("view").alias("v"), count_action("like").alias("l")
    )
    per_post = per_user.groupBy("post_id").agg(
        F.sum("v").alias("views"), F.sum("l").alias("likes"), F.count(F.lit(1)).alias("unique_users")
    )
    top = per_post.orderBy(F.col("views").desc(), F.col("post_id").asc()).limit(k)
    w = Window.orderBy(F.col("views").desc(), F.col("post_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "post_id",
        "views",
        "likes",
        F.bround(ratio("likes", "views"), 3).alias("ctr"),
        "unique_users",
    )


def app_daily(feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Feed and messenger totals and per-user action rates for each day in [first, last]."""
    f = between_days(feed.select("user_id", "post_id", "action", "time"), first, last)
    m = between_days(messages.select("user_id", "time"), first, last)
    users = _feed_user_day(f).groupBy("day").agg(
        F.sum("actions").alias("all_actions"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.count(F.lit(1)).alias("unique_users_feed"),
        F.count_if(F.col("views") > 0).alias("_viewers"),
        F.count_if(F.col("likes") > 0).alias("_likers"),
    )
    posts = (
        f.where(F.col("post_id").isNotNull())
        .groupBy(F.to_date("time").alias("day"), "post_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("viewed_posts"))
    )
    msg = (
        m.groupBy(F.to_date("time").alias("day"), "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("day")
        .agg(F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("unique_users_mess"))
    )
    out = users.join(posts, "day", "full").join(msg, "day", "full")
    return out.select(
        "day",
        _zero("all_actions").alias("all_actions"),
        _zero("views").alias("views"),
        _zero("likes").alias("likes"),
        ratio(_zero("likes"), _zero("views")).alias("ctr"),
        _zero("unique_users_feed").alias("unique_users_feed"),
        _zero("viewed_posts").alias("viewed_posts"),
        _zero("messages").alias("messages"),
        _zero("unique_users_mess").alias("unique_users_mess"),
        ratio(_zero("likes"), _zero("_likers")).alias("likes_per_user"),
        ratio(_zero("views"), _zero("_viewers")).alias("views_per_user"),
        ratio(_zero("messages"), _zero("unique_users_mess")).alias("messages_per_user"),
    )


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def app_summary(daily: DataFrame, day: dt.date) -> DataFrame:
    """The app report line of ``day``: totals, per-user rates cut to integers, and the message."""
    row = daily.where(F.col("day") == date_literal(day)).select(
        "day",
        "unique_users_feed",
        "all_actions",
        F.col("views_per_user").cast("long").alias("views_per_user"),
        F.col("likes_per_user").cast("long").alias("likes_per_user"),
        "viewed_posts",
        "unique_users_mess",
        "messages",
        F.col("messages_per_user").cast("long").alias("messages_per_user"),
    )
    lines = [
        F.lit("Newsfeed & Messenger"),
        F.concat(F.lit("report for "), F.date_format("day", "dd-MM-yyyy"), F.lit(":")),
    ]
    labels = [
        ("DAU feed", "unique_users_feed"),
        ("Views & Likes", "all_actions"),
        ("Views per user", "views_per_user"),
        ("Likes per user", "likes_per_user"),
        ("Viewed posts", "viewed_posts"),
        ("DAU messenger", "unique_users_mess"),
        ("Messages", "messages"),
        ("Messages per user", "messages_per_user"),
    ]
    lines += [F.concat(F.lit(f"{label}: "), int_text(F.col(c))) for label, c in labels]
    return row.withColumn("message", F.concat_ws("\n", *lines))


def retention(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per first active day and acquisition source: the share of users active again on each later day.

    The source is that of a user's earliest row. A user's active days are one set, no longer than the calendar.
    """
    rows = feed.select("user_id", "time", "source").unionByName(messages.select("user_id", "time", "source"))
    rows = rows.where("user_id is not null and time is not null").withColumn("day", F.to_date("time"))
    first = F.struct("time", F.col("source").isNull().alias("none"), "source")
    days = rows.groupBy("user_id", "day").agg(F.min(first).alias("first"))
    users = days.groupBy("user_id").agg(F.min("day").alias("cohort_date"), F.min("first").alias("first"), F.collect_list("day").alias("days"))
    users = users.select("cohort_date", F.col("first.source").alias("source"), "days")
    active = users.select("cohort_date", "source", F.explode("days").alias("day")).groupBy("cohort_date", "source", "day").agg(F.count("*").alias("active"))
    # Everybody is active on their first day, so its count is the size of the cohort.
    counts = active.groupBy("cohort_date", "source").agg(
        F.max(F.when(F.col("day") == F.col("cohort_date"), F.col("active"))).alias("cohort_users"),
        F.map_from_entries(F.collect_list(F.struct("day", "active"))).alias("by_day"),
    )
    last = rows.agg(F.max("day").alias("last"))
    grid = counts.crossJoin(F.broadcast(last)).withColumn("day_number", F.explode(F.sequence(F.lit(0), F.datediff("last", "cohort_date"))))
    back = F.coalesce(F.try_element_at("by_day", F.date_add("cohort_date", F.col("day_number"))), F.lit(0))
    return grid.select("cohort_date", "source", "day_number", "cohort_users", back.alias("active_users"), (back / F.col("cohort_users")).alias("retention"))


def audience_flow(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per product and week (from Monday): users active, new, stayed, returned after a break, and those who left.

    Products are 'feed', 'messenger' (senders only) and 'app' (either). Rows first collapse to one per user and
    week; a user's neighbouring active weeks then tell how they came and whether they left.
    """
    week = F.to_date(F.date_trunc("week", "time")).alias("week")
    seen = feed.select("user_id", week, F.lit(True).alias("feed")).distinct().unionByName(messages.select("user_id", week, F.lit(False).alias("feed")).distinct())
    users = seen.groupBy("user_id", "week").agg(F.max("feed").alias("feed"), F.min("feed").alias("only_feed"))
    products = F.array_compact(F.array(F.lit("app"), F.when(F.col("feed"), F.lit("feed")), F.when(~F.col("only_feed"), F.lit("messenger"))))
    active = users.select("user_id", "week", F.explode(products).alias("product"))
    by_week = Window.partitionBy("user_id", "product").orderBy("week")
    active = active.withColumns({"before": F.lag("week").over(by_week), "after": F.lead("week").over(by_week)})
    came = F.when(F.col("before").isNull(), "new_users").when(F.col("before") == F.date_sub("week", 7), "stayed").otherwise("returned")
    next_week = F.date_add("week", 7)
    leaves = F.when(F.col("after").isNull() | (F.col("after") > next_week), F.struct(next_week.alias("week"), F.lit("left_users").alias("event")))
    events = active.select("product", F.inline(F.array_compact(F.array(F.struct("week", came.alias("event")), leaves))))
    kinds = ["new_users", "stayed", "returned", "left_users"]
    counts = events.groupBy("product", "week").agg(*[F.count_if(F.col("event") == k).alias(k) for k in kinds])
    came_in = F.when(F.col("new_users") + F.col("stayed") + F.col("returned") > 0, F.col("week"))
    weeks = Window.partitionBy(F.lit(0))  # over the few products
    spans = counts.groupBy("product").agg(F.min(came_in).alias("first"), F.max(came_in).alias("last")).withColumn("last", F.max("last").over(weeks))
    grid = spans.select("product", F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("week"))
    full = grid.join(counts, ["product", "week"], "left").na.fill(0, kinds)
    return full.select("product", "week", (F.col("new_users") + F.col("stayed") + F.col("returned")).alias("active_users"), *kinds)

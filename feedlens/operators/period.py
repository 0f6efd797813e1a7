"""The period-over-period detector: a 15-minute anchor against the same time yesterday and a week ago.

Metrics come from a catalogue, are computed for the total and for each OS level, and are
compared with baselines over a 45-minute window one and seven days earlier. A fired alert
silences its series for the next 3 hours (the cooldown).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import bucket_start, is_action, ratio, ts_literal

OS_LEVELS = ("iOS", "Android")
PERIODS = (0, 1, 7)
COOLDOWN_HOURS = 3
THRESHOLD = 0.5


@dataclass(frozen=True)
class Metric:
    key: str
    name: str
    log: str
    count: bool
    """Counts are divided by 3 in the 45-minute baselines; ratios are not."""


CATALOGUE = [
    Metric("users_feed", "Users Feed", "feed", True),
    Metric("likes", "Likes", "feed", True),
    Metric("views", "Views", "feed", True),
    Metric("ctr", "CTR", "feed", False),
    Metric("lpu", "Likes per user", "feed", False),
    Metric("vpu", "Views per user", "feed", False),
    Metric("users_msg", "Users Messenger", "messages", True),
    Metric("messages", "Messages", "messages", True),
    Metric("mpu", "Messages per user", "messages", False),
]
BY_KEY = {m.key: m for m in CATALOGUE}

WATCHED = [(m, lvl) for m in ("users_feed", "views", "likes", "ctr") for lvl in ("total", *OS_LEVELS)] + [
    (m, "total") for m in ("users_msg", "messages", "mpu")
]
"""The 15 monitored series: four feed metrics for the total and each OS, three messenger metrics in total."""


DEFAULT_SLICES = {"os": OS_LEVELS}
"""Slices watched besides the total: a column name and its allowed levels (exact matches)."""


def _levels(slices: dict[str, tuple[str, ...]]) -> list[tuple[str, str, F.Column]]:
    """(slice, level, condition) for the total and for every allowed level of every slice."""
    return [("total", "total", F.lit(True))] + [
        (name, str(level), F.col(name) == F.lit(level)) for name, levels in slices.items() for level in levels
    ]


def _level_counts(
    rows: DataFrame, counted: dict[str, F.Column], keys: list[str], slices: dict[str, tuple[str, ...]] | None, windows: Callable[[DataFrame], DataFrame] | None
) -> DataFrame:
    """(keys, slice, group_level, users, counted...) for every level with rows, from one aggregate per user.

    Each level has its own counters beside the others, so no row is copied per level. Rows are counted
    per quarter hour ``ts`` and user, then per quarter hour; ``windows`` copies only these few totals into
    the windows (``keys``) that they belong to. There a user of several quarter hours counts in the last of
    them: ``rest`` says how many minutes of the window follow, and who comes back in them is left out.
    """
    levels = _levels(DEFAULT_SLICES if slices is None else slices)
    conditions = {"rows": F.lit(True), **counted}
    cells = {f"{name}_{i}": within & c for i, (_, _, within) in enumerate(levels) for name, c in conditions.items()}
    users = rows.groupBy("ts", "user_id").agg(*[F.count_if(c).alias(cell) for cell, c in cells.items()])
    here = [F.col(f"rows_{i}") > 0 for i in range(len(levels))]
    totals = [F.sum(cell).alias(cell) for cell in cells]
    if windows is None:
        sums = users.groupBy(*keys).agg(*[F.count_if(c).alias(f"users_{i}") for i, c in enumerate(here)], *totals)
    else:
        # A user has one row per quarter hour, so the next two rows hold all that can follow within 30 minutes.
        following = Window.partitionBy("user_id").orderBy("ts").rowsBetween(1, 2)
        users = users.select("*", *[F.min(F.when(c, F.col("ts"))).over(following).alias(f"next_{i}") for i, c in enumerate(here)])
        last = {
            f"users_{i}_{rest}": c & F.coalesce(F.col(f"next_{i}") > F.timestamp_add("MINUTE", F.lit(rest), F.col("ts")), F.lit(True))
            for i, c in enumerate(here) for rest in (0, 15, 30)
        }
        quarters = windows(users.groupBy("ts").agg(*[F.count_if(c).alias(name) for name, c in last.items()], *totals))
        found = [
            F.sum(F.when(F.col("rest") == 0, F.col(f"users_{i}_0")).when(F.col("rest") == 15, F.col(f"users_{i}_15")).otherwise(F.col(f"users_{i}_30"))).alias(f"users_{i}")
            for i in range(len(levels))
        ]
        sums = quarters.groupBy(*keys).agg(*found, *totals)
    by_level = [
        F.struct(F.lit(name).alias("slice"), F.lit(level).alias("group_level"), *[F.col(f"{c}_{i}").alias(c) for c in ("users", *conditions)])
        for i, (name, level, _) in enumerate(levels)
    ]
    return sums.select(*keys, F.inline(F.array(*by_level))).where("users > 0")


def feed_counts(feed: DataFrame, keys: list[str], slices: dict | None = None, windows: Callable | None = None) -> DataFrame:
    """users_feed, views, likes per (keys, slice, group_level) of rows with a quarter hour ``ts``."""
    counts = _level_counts(feed, {"views": is_action("view"), "likes": is_action("like")}, keys, slices, windows)
    return counts.select(*keys, "slice", "group_level", F.col("users").alias("users_feed"), "views", "likes")


def message_counts(messages: DataFrame, keys: list[str], slices: dict | None = None, windows: Callable | None = None) -> DataFrame:
    """users_msg, messages per (keys, slice, group_level), levels from the sender's attributes."""
    counts = _level_counts(messages, {}, keys, slices, windows)
    return counts.select(*keys, "slice", "group_level", F.col("users").alias("users_msg"), F.col("rows").alias("messages"))


def feed_metric_values(divide: bool = False) -> dict[str, F.Column]:
    k = 3.0 if divide else 1.0
    return {
        "users_feed": F.col("users_feed") / k,
        "likes": F.col("likes") / k,
        "views": F.col("views") / k,
        "ctr": ratio("likes", "views"),
        "lpu": ratio("likes", "users_feed"),
        "vpu": ratio("views", "users_feed"),
    }


def message_metric_values(divide: bool = False) -> dict[str, F.Column]:
    k = 3.0 if divide else 1.0
    return {
        "users_msg": F.col("users_msg") / k,
        "messages": F.col("messages") / k,
        "mpu": ratio("messages", "users_msg"),
    }


def _long(df: DataFrame, keys: list[str], values: dict[str, F.Column]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value")) for k, v in values.items()])
    return df.select(*keys, "slice", "group_level", F.explode(arr).alias("_m")).select(
        *keys, "slice", "group_level", F.col("_m.metric").alias("metric"), F.col("_m.value").alias("value")
    )


def sliced_metrics(
    feed: DataFrame, messages: DataFrame, slices: dict[str, tuple[str, ...]] | None = None, minutes: int = 15
) -> DataFrame:
    """ts, slice, group_level, metric, value for every bucket of ``minutes`` and level with rows.

    ``slices`` maps a column (present in both logs) to its allowed levels; the total is always
    included. Feed metrics come from feed rows, messenger metrics from message rows.
    """
    slices = DEFAULT_SLICES if slices is None else slices
    cols = list(slices)
    f = feed.select("user_id", "action", *cols, bucket_start("time", minutes).alias("ts"))
    m = messages.select("user_id", *cols, bucket_start("time", minutes).alias("ts"))
    fl = _long(feed_counts(f, ["ts"], slices), ["ts"], feed_metric_values())
    ml = _long(message_counts(m, ["ts"], slices), ["ts"], message_metric_values())
    return fl.unionByName(ml).select("ts", "slice", "group_level", "metric", "value")


def anchor_time(feed: DataFrame, as_of: dt.datetime, lookback_start: dt.datetime | None = None) -> dt.datetime | None:
    """The bucket before that of the newest feed row since the previous midnight (a scalar).

    Computed as one global max, so the later time-range filters can be literals that reach the
    Parquet scan.
    """
    start = lookback_start or dt.datetime.combine(as_of.date() - dt.timedelta(days=1), dt.time())
    row = (
        feed.where((F.col("time") >= ts_literal(start)) & (F.col("time") <= ts_literal(as_of)))
        .agg(F.max("time").alias("t"))
        .first()
    )
    if row is None or row["t"] is None:
        return None
    newest = row["t"]
    floor = newest.replace(minute=newest.minute - newest.minute % 15, second=0, microsecond=0)
    return floor - dt.timedelta(minutes=15)


def _period_rows(df: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Rows that count for an anchor from ``first`` to ``last``, with their quarter hour ``ts``.

    Rows before 01:00 of their own day never count.
    """
    q = dt.timedelta(minutes=15)
    ranges = [(first, last + q)]
    for d in (1, 7):
        ranges.append((first - q - dt.timedelta(days=d), last + 2 * q - dt.timedelta(days=d)))
    inside = reduce(or_, [(F.col("time") >= ts_literal(lo)) & (F.col("time") < ts_literal(hi)) for lo, hi in ranges])
    return df.where(inside & (F.hour("time") >= 1)).withColumn("ts", bucket_start("time"))


def _anchor_windows(quarters: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Counts per quarter hour, once for every (anchor, period) that the quarter hour belongs to.

    A quarter hour is period 0 of the anchor with its own time; in period d (1 or 7) it belongs to the
    anchors d days later and to their neighbours 15 minutes before and after. ``rest`` is the number of
    minutes of the window that follow the quarter hour.
    """
    tags = [F.struct(F.col("ts").alias("anchor"), F.lit(0).alias("period"), F.lit(0).alias("rest"))]
    for d in (1, 7):
        for off in (-15, 0, 15):
            tags.append(F.struct(F.timestamp_add("MINUTE", F.lit(d * 24 * 60 + off), F.col("ts")).alias("anchor"), F.lit(d).alias("period"), F.lit(off + 15).alias("rest")))
    return quarters.select("*", F.inline(F.array(*tags))).where(F.col("anchor").between(ts_literal(first), ts_literal(last)))


def _level_grid(df: DataFrame, keys: list[str]) -> DataFrame:
    """All (keys, period, slice, group_level) combinations so that empty windows count as 0."""
    periods = F.explode(F.array(*[F.lit(p) for p in PERIODS])).alias("period")
    levels = F.explode(
        F.array(
            F.struct(F.lit("total").alias("slice"), F.lit("total").alias("group_level")),
            *[F.struct(F.lit("os").alias("slice"), F.lit(o).alias("group_level")) for o in OS_LEVELS],
        )
    ).alias("_lv")
    return (
        df.select(*keys).distinct()
        .select(*keys, periods)
        .select(*keys, "period", levels)
        .select(*keys, "period", F.col("_lv.slice").alias("slice"), F.col("_lv.group_level").alias("group_level"))
    )


def period_values(
    feed: DataFrame, messages: DataFrame, first: dt.datetime, last: dt.datetime | None = None
) -> DataFrame:
    """anchor, slice, group_level, metric, day_0_value, day_1_value, day_7_value for all nine
    catalogue metrics, every level and every anchor from ``first`` to ``last`` (15-minute steps).

    Baselines of count metrics are divided by 3 (they cover 45 minutes). A window without rows
    gives 0 counts; ratios are NULL on zero denominators.
    """
    last = last or first
    f = _period_rows(feed.select("user_id", "action", "os", "time"), first, last)
    m = _period_rows(messages.select("user_id", "os", "time"), first, last)
    keys = ["anchor", "period"]
    windows = partial(_anchor_windows, first=first, last=last)
    grid = _level_grid(
        feed.sparkSession.range(1).select(
            F.explode(
                F.sequence(ts_literal(first), ts_literal(last), F.expr("INTERVAL 15 MINUTES"))
            ).alias("anchor")
        ),
        ["anchor"],
    )
    fc = grid.join(feed_counts(f, keys, windows=windows), [*keys, "slice", "group_level"], "left").na.fill(
        0, ["users_feed", "views", "likes"]
    )
    mc = grid.join(message_counts(m, keys, windows=windows), [*keys, "slice", "group_level"], "left").na.fill(0, ["users_msg", "messages"])
    divide = F.col("period") != 0

    def pick(now: dict, base: dict) -> dict:
        return {k: F.when(divide, base[k]).otherwise(now[k]) for k in now}

    fl = _long(fc, keys, pick(feed_metric_values(), feed_metric_values(divide=True)))
    ml = _long(mc, keys, pick(message_metric_values(), message_metric_values(divide=True)))
    long = fl.unionByName(ml)
    wide = long.groupBy("anchor", "slice", "group_level", "metric").agg(
        *[F.max(F.when(F.col("period") == p, F.col("value"))).alias(f"day_{p}_value") for p in PERIODS]
    )
    return wide


def diff(a: F.Column, b: F.Column) -> F.Column:
    """1 - min/max of two values (NULL when either is NULL or both are 0)."""
    return 1 - F.try_divide(F.least(a, b), F.greatest(a, b))


def candidates(values: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add day_1_diff, day_7_diff and ``candidate``: both gaps large and today outside the baselines."""
    d0, d1, d7 = F.col("day_0_value"), F.col("day_1_value"), F.col("day_7_value")
    out = values.withColumn("day_1_diff", diff(d0, d1)).withColumn("day_7_diff", diff(d0, d7))
    cand = (
        (F.col("day_1_diff") >= threshold)
        & (F.col("day_7_diff") >= threshold)
        & ((d0 < F.least(d1, d7)) | (d0 > F.greatest(d1, d7)))
    )
    return out.withColumn("candidate", F.coalesce(cand, F.lit(False)))


def watched(values: DataFrame) -> DataFrame:
    """Keep the monitored series only and attach their display names."""
    spark = values.sparkSession
    rows = [(m, "total" if lvl == "total" else "os", lvl, BY_KEY[m].name) for m, lvl in WATCHED]
    series = spark.createDataFrame(rows, "metric string, slice string, group_level string, metric_name string")
    return values.join(F.broadcast(series), ["metric", "slice", "group_level"])


def last_fired(log: DataFrame, anchor: dt.datetime) -> DataFrame:
    """Per series with any log row: time of the latest fired alert before ``anchor`` and hours since."""
    fired_before = F.when((F.col("is_alert") == 1) & (F.col("time") < ts_literal(anchor)), F.col("time"))
    out = log.groupBy("slice", "group_level", "metric").agg(F.max(fired_before).alias("last_alert_time"))
    hours = F.timestamp_diff("MICROSECOND", F.col("last_alert_time"), ts_literal(anchor)) / 3.6e9
    return out.withColumn("hours_since", hours.cast("double"))


def _zero_filled(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0.0)).alias(name)


def verdicts(values: DataFrame, log: DataFrame, anchor: dt.datetime, hours: int = COOLDOWN_HOURS) -> DataFrame:
    """alerts_log rows for the anchor: values, diffs, and is_alert after the log-based cooldown.

    A series is silenced when the log holds a fired alert after anchor - hours and before anchor.
    NULL values and diffs are written as 0 and then never alert.
    """
    start = anchor - dt.timedelta(hours=hours)
    recent = (
        log.where((F.col("is_alert") == 1) & (F.col("time") > ts_literal(start)) & (F.col("time") < ts_literal(anchor)))
        .select("slice", "group_level", "metric")
        .distinct()
        .withColumn("_silenced", F.lit(True))
    )
    c = candidates(watched(values))
    j = c.join(recent, ["slice", "group_level", "metric"], "left")
    fire = c["candidate"] & F.col("_silenced").isNull()
    return j.select(
        F.col("anchor").alias("time"),
        _zero_filled("day_0_value"),
        _zero_filled("day_1_value"),
        _zero_filled("day_7_value"),
        _zero_filled("day_1_diff"),
        _zero_filled("day_7_diff"),
        "slice",
        "group_level",
        "metric",
        "metric_name",
        F.when(fire, 1).otherwise(0).cast("int").alias("is_alert"),
    )

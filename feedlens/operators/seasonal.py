"""The seasonal (time-of-day) anomaly detector on 15-minute feed and messenger metrics.

A bucket's value is compared with a band built from the same time of day (``hm``) on the 15
previous days: quartiles by linear interpolation, an IQR fence scaled per metric, then each of
low, median and up is averaged with its neighbouring ``hm`` rows. After the first aggregate the
data is calendar-sized (days x 96 slots x 6 metrics), whatever the size of the logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    bucket_start,
    count_action,
    date_literal,
    decimal_text,
    hour_minute,
    ratio,
    ts_literal,
)

METRICS = ["users_feed", "views", "likes", "ctr", "users_messenger", "messages"]

IQR_COEF = {"users_feed": 2.0, "views": 1.3, "likes": 1.4, "ctr": 2.0, "users_messenger": 2.5, "messages": 2.5}
"""Band width multipliers a (low = q25 - a*IQR, up = q75 + a*IQR) used by the scheduled detector."""

LINK_METRIC = {"users_messenger": "users_msg"}
"""Dashboard links are keyed by the catalogue name, which differs for the messenger users metric."""


def time_window(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Rows with start <= time < end, as a range on the raw column (pushed to the scan)."""
    if start is not None:
        df = df.where(F.col("time") >= ts_literal(start))
    if end is not None:
        df = df.where(F.col("time") < ts_literal(end))
    return df


def bucket_metrics(
    feed: DataFrame,
    messages: DataFrame,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    fill_gaps: bool = False,
) -> DataFrame:
    """ts, date, hm and the six metrics per 15-minute bucket with rows in either log.

    A bucket without rows in both logs has no row, so an outage shows up as a missing bucket.
    With ``fill_gaps`` (and both bounds given) every bucket of [start, end) is present, empty
    ones with zero counts and a NULL CTR.
    """
    f = time_window(feed.select("user_id", "action", "time"), start, end).withColumn("ts", bucket_start("time"))
    m = time_window(messages.select("user_id", "time"), start, end).withColumn("ts", bucket_start("time"))
    fb = (
        f.groupBy("ts", "user_id")
        .agg(count_action("view").alias("v"), count_action("like").alias("l"))
        .groupBy("ts")
        .agg(F.count(F.lit(1)).alias("users_feed"), F.sum("v").alias("views"), F.sum("l").alias("likes"))
    )
    mb = (
        m.groupBy("ts", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("ts")
        .agg(F.count(F.lit(1)).alias("users_messenger"), F.sum("n").alias("messages"))
    )
    out = fb.join(mb, "ts", "full")
    if fill_gaps and start is not None and end is not None:
        grid = feed.sparkSession.range(1).select(
            F.explode(
                F.sequence(ts_literal(start), ts_literal(end - dt.timedelta(minutes=15)), F.expr("INTERVAL 15 MINUTES"))
            ).alias("ts")
        )
        out = grid.join(out, "ts", "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["users_feed", "views", "likes"]]
    zm = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["users_messenger", "messages"]]
    return out.select("ts", *z, *zm).select(
        "ts",
        F.to_date("ts").alias("date"),
        hour_minute("ts").alias("hm"),
        "users_feed",
        "views",
        "likes",
        ratio("likes", "views").alias("ctr"),
        "users_messenger",
        "messages",
    )


def to_long(buckets: DataFrame) -> DataFrame:
    """metric, ts, date, hm, value (double) for the six metrics."""
    return buckets.select(
        "ts",
        "date",
        "hm",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])).alias("_m"),
    ).select(F.col("_m.metric").alias("metric"), "ts", "date", "hm", F.col("_m.value").alias("value"))


def _coef_column(coefs: dict[str, float] | None = None) -> F.Column:
    expr = None
    for m, a in (coefs or IQR_COEF).items():
        expr = (F.when(F.col("metric") == m, F.lit(a))) if expr is None else expr.when(F.col("metric") == m, F.lit(a))
    return expr


def _band_from_history(history: DataFrame, keys: list[str], coefs: dict[str, float] | None = None) -> DataFrame:
    """Quartiles per (keys, hm) of non-null values, fences, then neighbour smoothing in hm order."""
    q = (
        history.where(F.col("value").isNotNull())
        .groupBy(*keys, "hm")
        .agg(F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"))
        .select(*keys, "hm", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )
    a = _coef_column(coefs)
    raw = q.withColumn("_low", F.col("q25") - a * (F.col("q75") - F.col("q25"))).withColumn(
        "_up", F.col("q75") + a * (F.col("q75") - F.col("q25"))
    )
    w = Window.partitionBy(*keys).orderBy("hm").rowsBetween(-1, 1)
    return raw.select(
        *keys,
        "hm",
        "q25",
        "q50",
        "q75",
        F.avg("_low").over(w).alias("low"),
        F.avg("q50").over(w).alias("median"),
        F.avg("_up").over(w).alias("up"),
    )


def iqr_bands(long: DataFrame, first: dt.date, last: dt.date, coefs: dict[str, float] | None = None) -> DataFrame:
    """metric, hm, q25, q50, q75, low, median, up from the buckets dated first..last.

    ``coefs`` overrides the band width multiplier per metric (default ``IQR_COEF``).
    """
    hist = long.where((F.col("date") >= date_literal(first)) & (F.col("date") <= date_literal(last)))
    return _band_from_history(hist, ["metric"], coefs)


def score(values: DataFrame, bands: DataFrame, signed: bool = False) -> DataFrame:
    """Join values to the band at their hm; is_alert strictly outside [low, up]; deviation in %.

    ``deviation`` is |1 - value/median| * 100; with ``signed`` a ``signed_deviation`` column
    (value/median - 1) * 100 is added, positive above the median.
    """
    j = values.join(bands.select("metric", "hm", "low", "median", "up"), ["metric", "hm"], "left")
    v = F.col("value")
    alert = F.coalesce((v < F.col("low")) | (v > F.col("up")), F.lit(False))
    deviation = F.when(F.col("median") != 0, F.abs(1 - v / F.col("median")) * 100)
    cols = ["metric", "ts", "value", "low", "median", "up", alert.alias("is_alert"), deviation.alias("deviation")]
    if signed:
        cols.append(F.when(F.col("median") != 0, (v / F.col("median") - 1) * 100).alias("signed_deviation"))
    return j.select(*cols)


def latest_bucket_scores(long: DataFrame, bands: DataFrame, day: dt.date) -> DataFrame:
    """Score of each metric's newest bucket on ``day``."""
    today = long.where(F.col("date") == date_literal(day))
    newest = today.groupBy("metric").agg(F.max("ts").alias("ts"))
    return score(today.join(newest, ["metric", "ts"]), bands)


def profile(long: DataFrame, bands: DataFrame, day: dt.date) -> DataFrame:
    """The day's values next to the band for every hm found on either side."""
    today = long.where(F.col("date") == date_literal(day)).select("metric", "hm", "ts", "value")
    b = bands.select("metric", "hm", "low", "median", "up")
    return today.join(b, ["metric", "hm"], "full").select("metric", "hm", "ts", "value", "low", "median", "up")


def daily_bands(history: DataFrame, targets: DataFrame, history_days: int = 15) -> DataFrame:
    """Bands per (date, metric, hm) for each date in ``targets`` (a frame with a ``date`` column),
    each built from the ``history_days`` dates before it.

    Each history bucket is copied to the target dates it feeds (calendar-sized, not data-sized),
    then the bands of all target dates come out of one grouped aggregate.
    """
    fed = history.select(
        "metric", "hm", "value",
        F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", history_days))).alias("target"),
    ).join(targets.select(F.col("date").alias("target")).distinct(), "target", "left_semi")
    return _band_from_history(fed, ["metric", "target"]).withColumnRenamed("target", "date")


def score_against_daily_bands(targets: DataFrame, bands: DataFrame) -> DataFrame:
    """metric, ts, value, low, median, up, is_alert for target buckets against their date's band."""
    j = targets.join(bands.select("date", "metric", "hm", "low", "median", "up"), ["date", "metric", "hm"], "left")
    v = F.col("value")
    alert = F.coalesce((v < F.col("low")) | (v > F.col("up")), F.lit(False))
    return j.select("metric", "ts", "value", "low", "median", "up", alert.alias("is_alert"))


def backtest(long: DataFrame, first: dt.date, last: dt.date, history_days: int = 15) -> DataFrame:
    """Score every bucket dated first..last against the band of its own previous ``history_days``."""
    targets = long.where((F.col("date") >= date_literal(first)) & (F.col("date") <= date_literal(last)))
    return score_against_daily_bands(targets, daily_bands(long, targets, history_days))


def outbox(scores: DataFrame, links: DataFrame) -> DataFrame:
    """One message per flagged metric: bucket, metric, value, deviation and dashboard link."""
    link_key = F.coalesce(
        *[F.when(F.col("metric") == k, F.lit(v)) for k, v in LINK_METRIC.items()], F.col("metric")
    )
    flagged = scores.where(F.col("is_alert")).withColumn("_link_metric", link_key)
    total_links = links.where(F.col("slice") == "total").select(F.col("metric").alias("_link_metric"), "url")
    j = flagged.join(total_links, "_link_metric", "left")
    value_text = F.when(F.col("metric") == "ctr", decimal_text(F.bround("value", 3))).otherwise(
        F.col("value").cast("long").cast("string")
    )
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Alert for: "), F.date_format("ts", "dd MMM HH:mm")),
        F.concat(F.lit("Metric: "), F.col("metric")),
        F.concat(F.lit("Current value: "), value_text),
        F.concat(F.lit("Deviation: "), F.coalesce(F.bround("deviation", 0).cast("long").cast("string"), F.lit("null")), F.lit("%")),
        F.when(F.col("url").isNotNull(), F.concat(F.lit("Dashboard: "), F.col("url"))),
    )
    return j.select("metric", "ts", text.alias("text"))

"""Monitoring jobs: the seasonal detector, the period-over-period detector and the alert log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import ts_literal
from feedlens.operators import alerts, period, seasonal
from feedlens.plans.defaults import AS_OF, LAST_FIRED_ANCHOR
from feedlens.session import materialize, run_dir, stored
from feedlens.sources import sinks, tables
from feedlens.sources.schemas import ALERT_LOG_KEY
from feedlens.streaming import metric_store

HISTORY_DAYS = 15


def _logs(spark: SparkSession, root: str):
    return tables.feed_actions(spark, root), tables.message_actions(spark, root)


def _closed_bucket_end(as_of: dt.datetime) -> dt.datetime:
    return as_of.replace(minute=as_of.minute - as_of.minute % 15, second=0, microsecond=0)


def _detector_input(spark: SparkSession, root: str, as_of: dt.datetime, days: int = HISTORY_DAYS) -> DataFrame:
    feed, messages = _logs(spark, root)
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time())
    return seasonal.bucket_metrics(feed, messages, start, _closed_bucket_end(as_of))


def _shared_buckets(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    """The detector's bucket table, materialized once: bands and scores both read it."""
    return materialize(_detector_input(spark, root, as_of))


def bucket_metrics(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """15-minute feed and messenger metrics over the last 15 days plus today's closed buckets."""
    return _detector_input(spark, root, as_of)


def _bands(long: DataFrame, as_of: dt.datetime) -> DataFrame:
    today = as_of.date()
    return seasonal.iqr_bands(long, today - dt.timedelta(days=HISTORY_DAYS), today - dt.timedelta(days=1))


def iqr_bands(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Seasonal band per metric and time of day from the previous 15 days."""
    return _bands(seasonal.to_long(_shared_buckets(spark, root, as_of)), as_of)


def _latest_scores(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    long = seasonal.to_long(_shared_buckets(spark, root, as_of))
    return seasonal.latest_bucket_scores(long, _bands(long, as_of), as_of.date())


def iqr_alert_run(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """The scheduled check: each metric's newest closed bucket of today against its band.

    Writes the verdicts as ``scores`` and one message per flagged metric as ``messages`` into the new folder ``out``.
    """
    out = out or run_dir(spark, "iqr_alerts")
    scores = stored(_latest_scores(spark, root, as_of), f"{out}/scores")
    stored(seasonal.outbox(scores, tables.alert_links(spark, root)), f"{out}/messages")
    return scores


def metric_store_run(spark: SparkSession, root: str, store: str, as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """The scheduled check without rereading the logs: takes new log rows into the folder ``store`` and judges from there.

    Writes the verdicts on each metric's newest closed quarter hour, equal to those of ``iqr_alert_run``, as
    ``scores`` into the new folder ``out``. Returns all quarter-hour and daily metrics stored so far.
    """
    metric_store.extend_metric_store(spark, root, store)
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=HISTORY_DAYS), dt.time())
    long = seasonal.to_long(metric_store.stored_buckets(spark, store, start, _closed_bucket_end(as_of)))
    scores = seasonal.latest_bucket_scores(long, _bands(long, as_of), as_of.date())
    stored(scores, f"{out or run_dir(spark, 'metric_store_scores')}/scores")
    return metric_store.stored_metrics(spark, store)


def iqr_profile(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Today's values next to the band for every time of day, slots still to come included."""
    long = seasonal.to_long(_shared_buckets(spark, root, as_of))
    return seasonal.profile(long, _bands(long, as_of), as_of.date())


def iqr_day_scores(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every closed bucket of today scored against the band."""
    long = seasonal.to_long(_shared_buckets(spark, root, as_of))
    today = long.where(F.col("date") == F.lit(as_of.date()))
    return seasonal.score(today, _bands(long, as_of))


def iqr_outbox(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Messages for the metrics flagged by the scheduled check."""
    return seasonal.outbox(_latest_scores(spark, root, as_of), tables.alert_links(spark, root))


def _log_dates(feed: DataFrame, messages: DataFrame):
    row = (
        feed.select("time").unionByName(messages.select("time"))
        .agg(F.min(F.to_date("time")).alias("lo"), F.max(F.to_date("time")).alias("hi"))
        .first()
    )
    return row["lo"], row["hi"]


def iqr_backtest(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Every bucket of every day with 15 days of history, scored against its own band.

    Without ``first`` / ``last`` the scored days run from the 16th day of the logs to their last day.
    """
    feed, messages = _logs(spark, root)
    if first is None or last is None:
        lo, hi = _log_dates(feed, messages)
        first = first or lo + dt.timedelta(days=HISTORY_DAYS)
        last = last or hi
    start = dt.datetime.combine(first - dt.timedelta(days=HISTORY_DAYS), dt.time())
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    long = seasonal.to_long(materialize(seasonal.bucket_metrics(feed, messages, start, end)))
    return seasonal.backtest(long, first, last, HISTORY_DAYS)


def sliced_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue metrics per 15-minute bucket for all users and each OS, in long form."""
    feed, messages = _logs(spark, root)
    return period.sliced_metrics(feed, messages)


def anchor(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> dt.datetime | None:
    feed, _ = _logs(spark, root)
    return period.anchor_time(feed, as_of)


def period_values(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """All nine catalogue metrics at the anchor, a day and a week earlier, per level."""
    feed, messages = _logs(spark, root)
    t = period.anchor_time(feed, as_of)
    v = period.period_values(feed, messages, t)
    return v.select(
        F.col("anchor").alias("time"), "slice", "group_level", "metric", "day_0_value", "day_1_value", "day_7_value"
    )


def _period_verdicts(spark: SparkSession, root: str, as_of: dt.datetime, log: DataFrame):
    feed, messages = _logs(spark, root)
    t = period.anchor_time(feed, as_of)
    return period.verdicts(period.period_values(feed, messages, t), log, t), t


def period_alert_run(
    spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, log_path: str | None = None, out: str | None = None
) -> DataFrame:
    """The scheduled period-over-period run: judge the 15 series at the anchor, with cooldown
    from the log, and append the verdicts to the log (a rerun of the same anchor adds nothing).

    A new log at ``log_path`` starts as a copy of ``alerts_log``. Returns the anchor's rows as logged.
    Series that fired and are not in the log yet get a message in ``messages`` and their chart data in
    ``charts``, both in the new folder ``out``. These are written before the log, so a run that is cut off
    repeats them instead of losing them.
    """
    out = out or run_dir(spark, "period_alerts")
    store = sinks.AlertLog(spark, log_path or f"{run_dir(spark, 'alerts_log')}/log")
    if store.current_version() is None:
        store.replace(tables.alerts_log(spark, root))
    rows, t = _period_verdicts(spark, root, as_of, store.read())
    rows = materialize(rows)
    fired = rows.where("is_alert = 1").join(store.read().select(*ALERT_LOG_KEY), ALERT_LOG_KEY, "left_anti")
    stored(alerts.period_outbox(fired, tables.alert_owners(spark, root), tables.alert_links(spark, root)), f"{out}/messages")
    stored(_charts(spark, root, fired, t), f"{out}/charts")
    store.append(rows)
    return store.read().where(F.col("time") == ts_literal(t))


def comparison_series(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Chart series (today up to the anchor, yesterday, a week ago) of the series that fired."""
    rows, t = _period_verdicts(spark, root, as_of, tables.alerts_log(spark, root))
    return _charts(spark, root, rows.where(F.col("is_alert") == 1), t)


def _charts(spark: SparkSession, root: str, fired: DataFrame, t: dt.datetime) -> DataFrame:
    feed, messages = _logs(spark, root)
    days = [t.date() - dt.timedelta(days=d) for d in (0, 1, 7)]
    cond = None
    for d in days:
        lo = dt.datetime.combine(d, dt.time())
        c = (F.col("time") >= ts_literal(lo)) & (F.col("time") < ts_literal(lo + dt.timedelta(days=1)))
        cond = c if cond is None else cond | c
    watched = {m for m, _ in period.WATCHED}
    sliced = period.sliced_metrics(feed.where(cond), messages.where(cond)).where(F.col("metric").isin(*watched))
    return alerts.comparison_series(sliced, fired, t)


def alert_outbox(spark: SparkSession, root: str) -> DataFrame:
    """One message per fired evaluation in the alert log, with owners and dashboard link."""
    return alerts.period_outbox(
        tables.alerts_log(spark, root), tables.alert_owners(spark, root), tables.alert_links(spark, root)
    )


def alert_cooldown(spark: SparkSession, root: str) -> DataFrame:
    """Replay of the 3-hour cooldown over the logged candidate alerts."""
    return alerts.cooldown_replay(tables.alerts_log(spark, root))


def last_fired(spark: SparkSession, root: str, anchor_at: dt.datetime = LAST_FIRED_ANCHOR) -> DataFrame:
    """Latest fired alert per series before the anchor, and the hours since."""
    return period.last_fired(tables.alerts_log(spark, root), anchor_at)


def alerts_log_compact(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Remove evaluations written twice; the stored log is replaced as a whole new version."""
    store = sinks.AlertLog(spark, log_path or f"{run_dir(spark, 'alerts_log')}/log")
    if store.current_version() is None:
        store.replace(tables.alerts_log(spark, root))
    store.compact()
    return store.read()


def period_backtest(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, hours: int = period.COOLDOWN_HOURS) -> DataFrame:
    """Replay the period monitor at every anchor of the anchor's day from 01:00, carrying the
    cooldown from anchor to anchor, seeded with the log's fired alerts before the first anchor.

    Returns one row per anchor and series: values, diffs, whether the rule matched
    (``candidate``) and whether it fired after the cooldown (``is_alert``).
    """
    feed, messages = _logs(spark, root)
    t = period.anchor_time(feed, as_of)
    first = dt.datetime.combine(t.date(), dt.time(1, 0))
    values = period.candidates(period.watched(period.period_values(feed, messages, first, t)))
    log = tables.alerts_log(spark, root)
    seeds = log.where(
        (F.col("is_alert") == 1)
        & (F.col("time") >= ts_literal(first - dt.timedelta(hours=hours)))
        & (F.col("time") < ts_literal(first))
    ).select(*alerts.SERIES, "time").distinct()
    cands = values.where("candidate").select(*alerts.SERIES, F.col("anchor").alias("time"))
    fired = alerts.apply_cooldown(cands, seeds, hours).where("fired").select(
        *alerts.SERIES, F.col("time").alias("anchor"), F.lit(1).alias("_fired")
    )
    out = values.join(fired, [*alerts.SERIES, "anchor"], "left")
    return out.select(
        F.col("anchor").alias("time"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["day_0_value", "day_1_value", "day_7_value", "day_1_diff", "day_7_diff"]],
        *alerts.SERIES,
        "metric_name",
        "candidate",
        F.coalesce(F.col("_fired"), F.lit(0)).cast("int").alias("is_alert"),
    )


def incident_review_run(spark: SparkSession, root: str) -> DataFrame:
    """Incidents in the whole history: unbroken runs of quarter hours that the seasonal detector flags,
    with the metrics hit, the worst deviation and the period monitor's alerts meanwhile."""
    return alerts.incidents(iqr_backtest(spark, root), tables.alerts_log(spark, root))


BUCKET_METRICS_SQL = """
WITH f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, COUNT(DISTINCT user_id) AS users_feed,
         COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions
  WHERE time >= TIMESTAMP '2026-11-20 00:00:00' AND time < TIMESTAMP '2026-12-05 18:00:00' GROUP BY 1),
m AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, COUNT(DISTINCT user_id) AS users_messenger, COUNT(*) AS messages
  FROM message_actions
  WHERE time >= TIMESTAMP '2026-11-20 00:00:00' AND time < TIMESTAMP '2026-12-05 18:00:00' GROUP BY 1)
SELECT COALESCE(f.ts, m.ts) AS ts, CAST(COALESCE(f.ts, m.ts) AS DATE) AS date,
       strftime(COALESCE(f.ts, m.ts), '%H:%M') AS hm,
       COALESCE(users_feed, 0) AS users_feed, COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes,
       CASE WHEN COALESCE(views, 0) = 0 THEN NULL ELSE likes * 1.0 / views END AS ctr,
       COALESCE(users_messenger, 0) AS users_messenger, COALESCE(messages, 0) AS messages
FROM f FULL JOIN m ON f.ts = m.ts
"""

SLICED_METRICS_SQL = """
WITH fl AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, 'total' AS slice, 'total' AS group_level, user_id, action
  FROM feed_actions
  UNION ALL
  SELECT time_bucket(INTERVAL 15 MINUTE, time), 'os', os, user_id, action FROM feed_actions
  WHERE os IN ('iOS', 'Android')),
f AS (
  SELECT ts, slice, group_level, COUNT(DISTINCT user_id) AS u,
         COUNT(*) FILTER (WHERE action = 'view') AS v, COUNT(*) FILTER (WHERE action = 'like') AS l
  FROM fl GROUP BY 1, 2, 3),
ml AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, 'total' AS slice, 'total' AS group_level, user_id
  FROM message_actions
  UNION ALL
  SELECT time_bucket(INTERVAL 15 MINUTE, time), 'os', os, user_id FROM message_actions
  WHERE os IN ('iOS', 'Android')),
m AS (SELECT ts, slice, group_level, COUNT(DISTINCT user_id) AS u, COUNT(*) AS n FROM ml GROUP BY 1, 2, 3)
SELECT ts, slice, group_level, metric, value FROM (
  SELECT ts, slice, group_level, 'users_feed' AS metric, u * 1.0 AS value FROM f
  UNION ALL SELECT ts, slice, group_level, 'likes', l * 1.0 FROM f
  UNION ALL SELECT ts, slice, group_level, 'views', v * 1.0 FROM f
  UNION ALL SELECT ts, slice, group_level, 'ctr', CASE WHEN v = 0 THEN NULL ELSE l * 1.0 / v END FROM f
  UNION ALL SELECT ts, slice, group_level, 'lpu', l * 1.0 / u FROM f
  UNION ALL SELECT ts, slice, group_level, 'vpu', v * 1.0 / u FROM f
  UNION ALL SELECT ts, slice, group_level, 'users_msg', u * 1.0 FROM m
  UNION ALL SELECT ts, slice, group_level, 'messages', n * 1.0 FROM m
  UNION ALL SELECT ts, slice, group_level, 'mpu', n * 1.0 / u FROM m)
"""

ALERT_OUTBOX_SQL = """
WITH fired AS (SELECT DISTINCT * FROM alerts_log WHERE is_alert = 1),
j AS (
  SELECT f.*, mo.owner AS metric_owner, so.owner AS slice_owner, l.url AS link
  FROM fired f
  LEFT JOIN alert_owners mo ON mo.scope = 'metric' AND mo.name = f.metric
  LEFT JOIN alert_owners so ON so.scope = 'slice' AND so.name = f.slice
  LEFT JOIN alert_links l ON l.slice = f.slice AND l.metric = f.metric)
SELECT time, slice, group_level, metric, metric_name, day_0_value AS value, day_1_diff, day_7_diff,
       metric_owner, slice_owner, link,
       concat_ws(chr(10),
         'Metric ' || metric_name || ' deviates strongly from yesterday and a week ago',
         CASE WHEN slice <> 'total' THEN 'Slice ' || slice || ' = ' || group_level END,
         CASE WHEN link IS NOT NULL THEN 'Chart: ' || link END,
         CASE WHEN metric_owner IS NOT NULL THEN metric_owner || ', please check' END,
         CASE WHEN slice_owner IS NOT NULL THEN slice_owner || ', please check' END) AS text
FROM j
"""

LAST_FIRED_SQL = """
SELECT slice, group_level, metric,
       MAX(time) FILTER (WHERE is_alert = 1 AND time < TIMESTAMP '2026-12-05 17:45:00') AS last_alert_time,
       date_diff('microsecond', MAX(time) FILTER (WHERE is_alert = 1 AND time < TIMESTAMP '2026-12-05 17:45:00'),
                 TIMESTAMP '2026-12-05 17:45:00') / 3600000000.0 AS hours_since
FROM alerts_log GROUP BY 1, 2, 3
"""

ALERTS_LOG_COMPACT_SQL = "SELECT DISTINCT * FROM alerts_log"

IQR_BANDS_SQL = """
WITH b AS (""" + BUCKET_METRICS_SQL + """),
l AS (
  SELECT 'users_feed' AS metric, date, hm, users_feed * 1.0 AS value, 2.0 AS a FROM b
  UNION ALL SELECT 'views', date, hm, views * 1.0, 1.3 FROM b
  UNION ALL SELECT 'likes', date, hm, likes * 1.0, 1.4 FROM b
  UNION ALL SELECT 'ctr', date, hm, ctr, 2.0 FROM b
  UNION ALL SELECT 'users_messenger', date, hm, users_messenger * 1.0, 2.5 FROM b
  UNION ALL SELECT 'messages', date, hm, messages * 1.0, 2.5 FROM b),
q AS (
  SELECT metric, hm, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
         quantile_cont(value, 0.75) AS q75, max(a) AS a
  FROM l WHERE date BETWEEN DATE '2026-11-20' AND DATE '2026-12-04' AND value IS NOT NULL GROUP BY 1, 2)
SELECT metric, hm, q25, q50, q75,
       avg(q25 - a * (q75 - q25)) OVER w AS low, avg(q50) OVER w AS median, avg(q75 + a * (q75 - q25)) OVER w AS up
FROM q WINDOW w AS (PARTITION BY metric ORDER BY hm ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
"""

_SEASONAL_LONG_SQL = """
  SELECT 'users_feed' AS metric, ts, date, hm, users_feed * 1.0 AS value, 2.0 AS a FROM b
  UNION ALL SELECT 'views', ts, date, hm, views * 1.0, 1.3 FROM b
  UNION ALL SELECT 'likes', ts, date, hm, likes * 1.0, 1.4 FROM b
  UNION ALL SELECT 'ctr', ts, date, hm, ctr, 2.0 FROM b
  UNION ALL SELECT 'users_messenger', ts, date, hm, users_messenger * 1.0, 2.5 FROM b
  UNION ALL SELECT 'messages', ts, date, hm, messages * 1.0, 2.5 FROM b
"""

IQR_DAY_SCORES_SQL = """
WITH bands AS (""" + IQR_BANDS_SQL + """),
b AS (""" + BUCKET_METRICS_SQL + """),
l AS (""" + _SEASONAL_LONG_SQL + """)
SELECT l.metric, l.ts, l.value, s.low, s.median, s.up,
       COALESCE(l.value < s.low OR l.value > s.up, false) AS is_alert,
       CASE WHEN l.value IS NULL OR s.median IS NULL OR s.median = 0 THEN NULL
            ELSE abs(1 - l.value / s.median) * 100 END AS deviation
FROM l LEFT JOIN bands s ON s.metric = l.metric AND s.hm = l.hm
WHERE l.date = DATE '2026-12-05'
"""

IQR_PROFILE_SQL = """
WITH bands AS (""" + IQR_BANDS_SQL + """),
b AS (""" + BUCKET_METRICS_SQL + """),
l AS (""" + _SEASONAL_LONG_SQL + """),
t AS (SELECT metric, hm, ts, value FROM l WHERE date = DATE '2026-12-05')
SELECT COALESCE(t.metric, s.metric) AS metric, COALESCE(t.hm, s.hm) AS hm, t.ts, t.value, s.low, s.median, s.up
FROM t FULL JOIN bands s ON t.metric = s.metric AND t.hm = s.hm
"""

IQR_BACKTEST_SQL = """
WITH f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, COUNT(DISTINCT user_id) AS users_feed,
         COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions GROUP BY 1),
m AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, COUNT(DISTINCT user_id) AS users_messenger, COUNT(*) AS messages
  FROM message_actions GROUP BY 1),
b AS (
  SELECT COALESCE(f.ts, m.ts) AS ts, CAST(COALESCE(f.ts, m.ts) AS DATE) AS date,
         strftime(COALESCE(f.ts, m.ts), '%H:%M') AS hm,
         COALESCE(users_feed, 0) AS users_feed, COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes,
         CASE WHEN COALESCE(views, 0) = 0 THEN NULL ELSE likes * 1.0 / views END AS ctr,
         COALESCE(users_messenger, 0) AS users_messenger, COALESCE(messages, 0) AS messages
  FROM f FULL JOIN m ON f.ts = m.ts),
l AS (""" + _SEASONAL_LONG_SQL + """),
scored AS (SELECT * FROM l WHERE date BETWEEN DATE '2026-11-16' AND DATE '2026-12-05'),
q AS (
  SELECT s.metric, s.date AS d, h.hm, quantile_cont(h.value, 0.25) AS q25, quantile_cont(h.value, 0.5) AS q50,
         quantile_cont(h.value, 0.75) AS q75, max(h.a) AS a
  FROM (SELECT DISTINCT metric, date FROM scored) s
  JOIN l h ON h.metric = s.metric AND h.date BETWEEN s.date - 15 AND s.date - 1 AND h.value IS NOT NULL
  GROUP BY 1, 2, 3),
bands AS (
  SELECT metric, d, hm, avg(q25 - a * (q75 - q25)) OVER w AS low, avg(q50) OVER w AS median,
         avg(q75 + a * (q75 - q25)) OVER w AS up
  FROM q WINDOW w AS (PARTITION BY metric, d ORDER BY hm ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING))
SELECT l.metric, l.ts, l.value, s.low, s.median, s.up,
       COALESCE(l.value < s.low OR l.value > s.up, false) AS is_alert
FROM scored l LEFT JOIN bands s ON s.metric = l.metric AND s.d = l.date AND s.hm = l.hm
"""

PERIOD_VALUES_SQL = """
WITH a AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, MAX(time)) - INTERVAL 15 MINUTE AS t FROM feed_actions
  WHERE time >= TIMESTAMP '2026-12-04 00:00:00' AND time <= TIMESTAMP '2026-12-05 18:07:00'),
lv AS (SELECT * FROM (VALUES ('total', 'total'), ('os', 'iOS'), ('os', 'Android')) v(slice, group_level)),
w AS (SELECT * FROM (VALUES (0, 0, 15, 1.0), (1, -15, 30, 3.0), (7, -15, 30, 3.0)) v(d, s, e, div)),
fa AS (
  SELECT lv.slice, lv.group_level, w.d, w.div, COUNT(DISTINCT f.user_id) AS u,
         COUNT(*) FILTER (WHERE f.action = 'view') AS v, COUNT(*) FILTER (WHERE f.action = 'like') AS l
  FROM lv CROSS JOIN w CROSS JOIN a
  LEFT JOIN feed_actions f
    ON hour(f.time) >= 1 AND f.time >= a.t - to_days(w.d) + to_minutes(w.s)
   AND f.time < a.t - to_days(w.d) + to_minutes(w.e) AND (lv.slice = 'total' OR f.os = lv.group_level)
  GROUP BY 1, 2, 3, 4),
ma AS (
  SELECT lv.slice, lv.group_level, w.d, w.div, COUNT(DISTINCT x.user_id) AS u, COUNT(x.user_id) AS n
  FROM lv CROSS JOIN w CROSS JOIN a
  LEFT JOIN message_actions x
    ON hour(x.time) >= 1 AND x.time >= a.t - to_days(w.d) + to_minutes(w.s)
   AND x.time < a.t - to_days(w.d) + to_minutes(w.e) AND (lv.slice = 'total' OR x.os = lv.group_level)
  GROUP BY 1, 2, 3, 4),
vals AS (
  SELECT slice, group_level, d, 'users_feed' AS metric, u / div AS value FROM fa
  UNION ALL SELECT slice, group_level, d, 'views', v / div FROM fa
  UNION ALL SELECT slice, group_level, d, 'likes', l / div FROM fa
  UNION ALL SELECT slice, group_level, d, 'ctr', CASE WHEN v = 0 THEN NULL ELSE l * 1.0 / v END FROM fa
  UNION ALL SELECT slice, group_level, d, 'lpu', CASE WHEN u = 0 THEN NULL ELSE l * 1.0 / u END FROM fa
  UNION ALL SELECT slice, group_level, d, 'vpu', CASE WHEN u = 0 THEN NULL ELSE v * 1.0 / u END FROM fa
  UNION ALL SELECT slice, group_level, d, 'users_msg', u / div FROM ma
  UNION ALL SELECT slice, group_level, d, 'messages', n / div FROM ma
  UNION ALL SELECT slice, group_level, d, 'mpu', CASE WHEN u = 0 THEN NULL ELSE n * 1.0 / u END FROM ma)
SELECT a.t AS time, slice, group_level, metric,
       MAX(value) FILTER (WHERE d = 0) AS day_0_value, MAX(value) FILTER (WHERE d = 1) AS day_1_value,
       MAX(value) FILTER (WHERE d = 7) AS day_7_value
FROM vals CROSS JOIN a GROUP BY 1, 2, 3, 4
"""

ALERT_COOLDOWN_SQL = """
WITH RECURSIVE c AS (
  SELECT DISTINCT time, slice, group_level, metric FROM alerts_log
  WHERE day_1_diff >= 0.5 AND day_7_diff >= 0.5
    AND (day_0_value < least(day_1_value, day_7_value) OR day_0_value > greatest(day_1_value, day_7_value))),
n AS (SELECT *, row_number() OVER (PARTITION BY slice, group_level, metric ORDER BY time) AS rn FROM c),
r AS (
  SELECT time, slice, group_level, metric, rn, true AS fired, time AS last_fire FROM n WHERE rn = 1
  UNION ALL
  SELECT n.time, n.slice, n.group_level, n.metric, n.rn,
         epoch_us(n.time) - epoch_us(r.last_fire) >= 10800000000,
         CASE WHEN epoch_us(n.time) - epoch_us(r.last_fire) >= 10800000000 THEN n.time ELSE r.last_fire END
  FROM r JOIN n ON n.slice = r.slice AND n.group_level = r.group_level AND n.metric = r.metric AND n.rn = r.rn + 1)
SELECT time, slice, group_level, metric, fired FROM r
"""

IQR_ALERT_RUN_SQL = """
WITH s AS (""" + IQR_DAY_SCORES_SQL + """)
SELECT * FROM s WHERE ts = (SELECT MAX(ts) FROM s)
"""

PERIOD_ALERT_RUN_SQL = """
WITH v AS (""" + PERIOD_VALUES_SQL + """),
s AS (
  SELECT * FROM v
  WHERE metric IN ('users_feed', 'views', 'likes', 'ctr')
     OR (slice = 'total' AND metric IN ('users_msg', 'messages', 'mpu'))),
d AS (
  SELECT *,
         CASE WHEN day_0_value IS NULL OR day_1_value IS NULL OR greatest(day_0_value, day_1_value) = 0 THEN NULL
              ELSE 1 - least(day_0_value, day_1_value) / greatest(day_0_value, day_1_value) END AS day_1_diff,
         CASE WHEN day_0_value IS NULL OR day_7_value IS NULL OR greatest(day_0_value, day_7_value) = 0 THEN NULL
              ELSE 1 - least(day_0_value, day_7_value) / greatest(day_0_value, day_7_value) END AS day_7_diff
  FROM s),
quiet AS (
  SELECT DISTINCT l.slice, l.group_level, l.metric
  FROM alerts_log l JOIN (SELECT DISTINCT time AS t FROM v) a
    ON l.is_alert = 1 AND l.time > a.t - INTERVAL 3 HOUR AND l.time < a.t)
SELECT d.time, COALESCE(d.day_0_value, 0) AS day_0_value, COALESCE(d.day_1_value, 0) AS day_1_value,
       COALESCE(d.day_7_value, 0) AS day_7_value, COALESCE(d.day_1_diff, 0) AS day_1_diff,
       COALESCE(d.day_7_diff, 0) AS day_7_diff, d.slice, d.group_level, d.metric,
       CASE d.metric WHEN 'users_feed' THEN 'Users Feed' WHEN 'views' THEN 'Views' WHEN 'likes' THEN 'Likes'
            WHEN 'ctr' THEN 'CTR' WHEN 'users_msg' THEN 'Users Messenger' WHEN 'messages' THEN 'Messages'
            WHEN 'mpu' THEN 'Messages per user' END AS metric_name,
       CAST(CASE WHEN d.day_1_diff >= 0.5 AND d.day_7_diff >= 0.5
                  AND (d.day_0_value < least(d.day_1_value, d.day_7_value)
                       OR d.day_0_value > greatest(d.day_1_value, d.day_7_value))
                  AND q.metric IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_alert
FROM d LEFT JOIN quiet q ON q.slice = d.slice AND q.group_level = d.group_level AND q.metric = d.metric
"""

COMPARISON_SERIES_SQL = """
WITH run AS (""" + PERIOD_ALERT_RUN_SQL + """),
days AS (
  SELECT r.slice, r.group_level, r.metric, r.time AS t, o.off AS day_offset, CAST(r.time AS DATE) - o.off AS day
  FROM run r CROSS JOIN (VALUES (0), (1), (7)) o(off) WHERE r.is_alert = 1),
fe AS (
  SELECT d.slice, d.group_level, d.metric, d.t, d.day_offset, time_bucket(INTERVAL 15 MINUTE, x.time) AS ts,
         COUNT(DISTINCT x.user_id) AS u, COUNT(*) FILTER (WHERE x.action = 'view') AS v,
         COUNT(*) FILTER (WHERE x.action = 'like') AS l
  FROM days d JOIN feed_actions x
    ON CAST(x.time AS DATE) = d.day AND (d.slice = 'total' OR x.os = d.group_level)
   AND d.metric IN ('users_feed', 'views', 'likes', 'ctr')
  GROUP BY 1, 2, 3, 4, 5, 6),
me AS (
  SELECT d.slice, d.group_level, d.metric, d.t, d.day_offset, time_bucket(INTERVAL 15 MINUTE, x.time) AS ts,
         COUNT(DISTINCT x.user_id) AS u, COUNT(*) AS n
  FROM days d JOIN message_actions x
    ON CAST(x.time AS DATE) = d.day AND (d.slice = 'total' OR x.os = d.group_level)
   AND d.metric IN ('users_msg', 'messages', 'mpu')
  GROUP BY 1, 2, 3, 4, 5, 6),
vals AS (
  SELECT slice, group_level, metric, t, day_offset, ts,
         CASE metric WHEN 'users_feed' THEN u * 1.0 WHEN 'views' THEN v * 1.0 WHEN 'likes' THEN l * 1.0
              ELSE CASE WHEN v = 0 THEN NULL ELSE l * 1.0 / v END END AS value
  FROM fe
  UNION ALL
  SELECT slice, group_level, metric, t, day_offset, ts,
         CASE metric WHEN 'users_msg' THEN u * 1.0 WHEN 'messages' THEN n * 1.0
              ELSE CASE WHEN u = 0 THEN NULL ELSE n * 1.0 / u END END
  FROM me)
SELECT slice, group_level, metric, ts, CAST(day_offset AS INTEGER) AS day_offset, value
FROM vals WHERE hour(ts) >= 1 AND (day_offset > 0 OR ts <= t)
"""

METRIC_STORE_SQL = """
WITH rows AS (
  SELECT 'feed' AS log, time, user_id, os, action FROM feed_actions
  UNION ALL SELECT 'messages', time, user_id, os, NULL FROM message_actions),
grains AS (
  SELECT '15 minutes' AS grain, time_bucket(INTERVAL 15 MINUTE, time) AS ts, * EXCLUDE (time) FROM rows
  UNION ALL SELECT 'day', CAST(date_trunc('day', time) AS TIMESTAMP), * EXCLUDE (time) FROM rows),
levels AS (
  SELECT 'total' AS slice, 'total' AS group_level, * FROM grains
  UNION ALL SELECT 'os', os, * FROM grains WHERE os IN ('iOS', 'Android'))
SELECT grain, ts, slice, group_level,
       COUNT(DISTINCT user_id) FILTER (WHERE log = 'feed') AS users_feed,
       COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes,
       COUNT(DISTINCT user_id) FILTER (WHERE log = 'messages') AS users_msg, COUNT(*) FILTER (WHERE log = 'messages') AS messages
FROM levels GROUP BY 1, 2, 3, 4
"""

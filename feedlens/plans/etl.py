"""The daily rollup ETL: per-user activity of a day, rolled up by gender, age and OS."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import date_literal
from feedlens.operators import etl, log_quality
from feedlens.operators.reports import between_days
from feedlens.plans.defaults import ETL_DAY
from feedlens.session import materialize, run_dir
from feedlens.sources import sinks, tables

USER_DAY_COLUMNS = ["event_date", "user_id", "gender", "age", "os", *etl.MEASURES]


def user_day(spark: SparkSession, root: str) -> DataFrame:
    """Per-user daily activity over the whole history of both logs."""
    return etl.user_day(tables.feed_actions(spark, root), tables.message_actions(spark, root)).select(*USER_DAY_COLUMNS)


def rollup_of_days(feed: DataFrame, messages: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The dimension rollup of every day in [first, last] (all days when no bounds are given)."""
    if first is not None:
        feed = between_days(feed, first, last)
        messages = between_days(messages, first, last)
    return etl.dimension_rollup(etl.user_day(feed, messages))


def daily_rollup_load(
    spark: SparkSession, root: str, day: dt.date = ETL_DAY, target: str | None = None
) -> DataFrame:
    """Compute the rollup of ``day`` and write it as that day's partition of the target.

    A new target starts as a copy of ``rollup_history``. Only the day's partition is replaced,
    so retries and reruns leave the target unchanged. Returns the day's rows read back.
    """
    path = target or f"{run_dir(spark, 'daily_rollup')}/rollup"
    store = sinks.RollupTarget(spark, path)
    store.initialize(tables.rollup_history(spark, root))
    rows = rollup_of_days(tables.feed_actions(spark, root), tables.message_actions(spark, root), day, day)
    store.replace_days(rows)
    return store.read().where(F.col("event_date") == date_literal(day))


def rollup_backfill(
    spark: SparkSession, root: str, target: str | None = None, days_per_batch: int = 31, run: str = "backfill"
) -> DataFrame:
    """Recompute the rollup for every day of the logs and replace those days in the target.

    Days are processed in batches of ``days_per_batch`` consecutive days, each written with
    dynamic partition overwrite and then recorded in the target under the name ``run``. A stopped
    run that is started again under its name goes on after the recorded days; a new name computes
    all days anew. History days outside the logs are never touched. Returns the whole target afterwards.
    """
    path = target or f"{run_dir(spark, 'rollup_backfill')}/rollup"
    store = sinks.RollupTarget(spark, path)
    store.initialize(tables.rollup_history(spark, root))
    feed, messages = tables.feed_actions(spark, root), tables.message_actions(spark, root)
    span = (
        feed.select("time").unionByName(messages.select("time"))
        .agg(F.min(F.to_date("time")).alias("lo"), F.max(F.to_date("time")).alias("hi"))
        .first()
    )
    if span["lo"] is not None:
        done = store.finished_until(run)
        start = span["lo"] if done is None else max(span["lo"], done + dt.timedelta(days=1))
        while start <= span["hi"]:
            end = min(span["hi"], start + dt.timedelta(days=days_per_batch - 1))
            store.replace_days(rollup_of_days(feed, messages, start, end))
            store.record_finished(run, end)
            start = end + dt.timedelta(days=1)
    return store.read()


def rollup_audit_run(spark: SparkSession, root: str) -> DataFrame:
    """Days of the loaded rollup that are missing, loaded twice or stale, compared with the logs."""
    expected = rollup_of_days(tables.feed_actions(spark, root), tables.message_actions(spark, root))
    return etl.audit_rollup(tables.rollup_history(spark, root), expected)


def log_quality_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily quality report of both logs. Their unusable rows go, as they are, to ``quarantine`` in the new folder ``out``."""
    out, days = out or run_dir(spark, "log_quality"), []
    for name, log in (("feed_actions", tables.feed_actions(spark, root)), ("message_actions", tables.message_actions(spark, root))):
        log.where(log_quality.is_unusable(name)).write.parquet(f"{out}/quarantine/{name}")
        days.append(log_quality.daily_quality(log, name))
    return log_quality.quality_report(materialize(days[0].unionByName(days[1])))


USER_DAY_SQL = """
WITH f AS (
  SELECT CAST(time AS DATE) AS event_date, user_id,
         COUNT(*) FILTER (WHERE action = 'view') AS views,
         COUNT(*) FILTER (WHERE action = 'like') AS likes,
         first(gender ORDER BY time DESC, os ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST) AS g,
         first(age ORDER BY time DESC, os ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST) AS a,
         first(os ORDER BY time DESC, os ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST) AS o
  FROM feed_actions GROUP BY 1, 2),
s AS (
  SELECT CAST(time AS DATE) AS event_date, user_id,
         COUNT(receiver_id) AS messages_sent, COUNT(DISTINCT receiver_id) AS users_sent,
         first(gender ORDER BY time DESC, os ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST) AS g,
         first(age ORDER BY time DESC, os ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST) AS a,
         first(os ORDER BY time DESC, os ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST) AS o
  FROM message_actions GROUP BY 1, 2),
r AS (
  SELECT CAST(time AS DATE) AS event_date, receiver_id AS user_id,
         COUNT(*) AS messages_received, COUNT(DISTINCT user_id) AS users_received
  FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT event_date, user_id FROM f UNION SELECT event_date, user_id FROM s
      UNION SELECT event_date, user_id FROM r)
SELECT k.event_date, k.user_id,
       CAST(COALESCE(f.g, s.g, 0) AS INTEGER) AS gender,
       CAST(COALESCE(f.a, s.a, 0) AS INTEGER) AS age,
       COALESCE(f.o, s.o, '') AS os,
       COALESCE(f.views, 0) AS views, COALESCE(f.likes, 0) AS likes,
       COALESCE(s.messages_sent, 0) AS messages_sent, COALESCE(s.users_sent, 0) AS users_sent,
       COALESCE(r.messages_received, 0) AS messages_received, COALESCE(r.users_received, 0) AS users_received
FROM k
LEFT JOIN f ON f.event_date = k.event_date AND f.user_id = k.user_id
LEFT JOIN s ON s.event_date = k.event_date AND s.user_id = k.user_id
LEFT JOIN r ON r.event_date = k.event_date AND r.user_id = k.user_id
"""

DAILY_ROLLUP_SQL = (
    "WITH u AS (" + USER_DAY_SQL + ") "
    + " UNION ALL ".join(
        f"SELECT event_date, '{d}' AS dimension, CAST({d} AS VARCHAR) AS dimension_value, "
        "SUM(views)::BIGINT AS views, SUM(likes)::BIGINT AS likes, SUM(messages_sent)::BIGINT AS messages_sent, "
        "SUM(users_sent)::BIGINT AS users_sent, SUM(messages_received)::BIGINT AS messages_received, "
        "SUM(users_received)::BIGINT AS users_received "
        f"FROM u WHERE event_date = DATE '2026-12-04' GROUP BY 1, 2, 3"
        for d in ("gender", "age", "os")
    )
)

_ALL_DAYS_SQL = "WITH u AS (" + USER_DAY_SQL + ") " + " UNION ALL ".join(
    f"SELECT event_date, '{d}' AS dimension, CAST({d} AS VARCHAR) AS dimension_value, "
    "SUM(views)::BIGINT AS views, SUM(likes)::BIGINT AS likes, SUM(messages_sent)::BIGINT AS messages_sent, "
    "SUM(users_sent)::BIGINT AS users_sent, SUM(messages_received)::BIGINT AS messages_received, "
    "SUM(users_received)::BIGINT AS users_received FROM u GROUP BY 1, 2, 3"
    for d in ("gender", "age", "os")
)

ROLLUP_BACKFILL_SQL = f"""
WITH c AS ({_ALL_DAYS_SQL})
SELECT * FROM c
UNION ALL
SELECT event_date, dimension, dimension_value, views, likes, messages_sent, users_sent, messages_received, users_received
FROM rollup_history WHERE event_date NOT IN (SELECT event_date FROM c)
"""

ROLLUP_AUDIT_SQL = f"""
WITH e AS ({_ALL_DAYS_SQL}),
l AS (
  SELECT event_date, dimension, dimension_value, COUNT(*) AS copies,
         bool_or(ROW(l.views, l.likes, l.messages_sent, l.users_sent, l.messages_received, l.users_received) IS DISTINCT FROM
                 ROW(e.views, e.likes, e.messages_sent, e.users_sent, e.messages_received, e.users_received)) AS wrong,
         bool_or(e.event_date IS NOT NULL) AS wanted
  FROM rollup_history l LEFT JOIN e USING (event_date, dimension, dimension_value) GROUP BY 1, 2, 3),
d AS (
  SELECT event_date, SUM(copies)::BIGINT AS loaded_rows, SUM(copies - 1)::BIGINT AS repeated_rows, COUNT(*) FILTER (WHERE wanted) AS hit,
         COUNT(*) FILTER (WHERE NOT wanted) AS extra, COUNT(*) FILTER (WHERE wanted AND wrong) AS wrong
  FROM l GROUP BY 1),
x AS (SELECT event_date, COUNT(*) AS labels FROM e GROUP BY 1)
SELECT COALESCE(x.event_date, d.event_date) AS event_date, COALESCE(loaded_rows, 0) AS loaded_rows, COALESCE(repeated_rows, 0) AS repeated_rows,
       labels - COALESCE(hit, 0) AS missing_labels, CASE WHEN labels IS NOT NULL THEN COALESCE(extra, 0) END AS extra_labels,
       CASE WHEN labels IS NOT NULL THEN COALESCE(wrong, 0) END AS wrong_labels,
       labels IS NOT NULL AND (COALESCE(repeated_rows, 0) > 0 OR labels > COALESCE(hit, 0) OR COALESCE(extra, 0) > 0 OR COALESCE(wrong, 0) > 0) AS needs_reload
FROM x FULL JOIN d ON x.event_date = d.event_date
"""


def _log_quality_sql(name: str, unusable: str, may_be_missing: list[str]) -> str:
    missing = " OR ".join(f"{c} IS NULL" for c in may_be_missing)
    mixed = " OR ".join(f"COUNT(DISTINCT {c}) > 1" for c in log_quality.ATTRIBUTES)
    return f"""
SELECT '{name}' AS log_name, d.date, COALESCE(all_rows, 0) AS all_rows, COALESCE(all_rows - different, 0) AS repeated_rows,
       COALESCE(unusable_rows, 0) AS unusable_rows, COALESCE(incomplete_rows, 0) AS incomplete_rows, 96 - COALESCE(quarters, 0) AS silent_quarters,
       COALESCE(mixed_users, 0) AS mixed_users
FROM d
LEFT JOIN (SELECT time::DATE AS date, COUNT(*) AS all_rows, COUNT(*) FILTER (WHERE {unusable}) AS unusable_rows,
                  COUNT(*) FILTER (WHERE {missing}) AS incomplete_rows, COUNT(DISTINCT time_bucket(INTERVAL 15 MINUTE, time)) AS quarters
           FROM {name} GROUP BY 1) a ON a.date = d.date
LEFT JOIN (SELECT time::DATE AS date, COUNT(*) AS different FROM (SELECT DISTINCT * FROM {name}) GROUP BY 1) b ON b.date = d.date
LEFT JOIN (SELECT date, COUNT(*) AS mixed_users FROM (SELECT time::DATE AS date, user_id FROM {name} GROUP BY 1, 2 HAVING {mixed}) GROUP BY 1) c ON c.date = d.date"""


LOG_QUALITY_SQL = (
    """
WITH t AS (SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions),
d AS (SELECT unnest(generate_series(MIN(time::DATE)::TIMESTAMP, MAX(time::DATE)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date FROM t)"""
    + _log_quality_sql("feed_actions", "action IS NULL OR action NOT IN ('view', 'like')", ["gender", "age", "city", "os", "post_id"])
    + "\nUNION ALL"
    + _log_quality_sql("message_actions", "receiver_id IS NULL", ["gender", "age", "city", "os"])
)

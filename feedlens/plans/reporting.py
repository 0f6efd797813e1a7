"""Daily feed and app reports over ``feed_actions`` and ``message_actions``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens.operators import reports
from feedlens.plans.defaults import AS_OF
from feedlens.session import run_dir, stored
from feedlens.sources import sinks, tables

TOP_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("unique_users", T.LongType()),
    ]
)

FEED_DAILY_REPORT_SQL = """
SELECT CAST(time AS DATE) AS day,
       COUNT(DISTINCT user_id) AS dau,
       COUNT(*) FILTER (WHERE action = 'view') AS views,
       COUNT(*) FILTER (WHERE action = 'like') AS likes,
       CASE WHEN COUNT(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE action = 'like') * 1.0 / COUNT(*) FILTER (WHERE action = 'view') END AS ctr
FROM feed_actions
WHERE time >= TIMESTAMP '2026-11-28 00:00:00' AND time < TIMESTAMP '2026-12-05 00:00:00'
GROUP BY 1
"""

TOP_POSTS_SQL = """
WITH p AS (
  SELECT post_id,
         COUNT(*) FILTER (WHERE action = 'view') AS views,
         COUNT(*) FILTER (WHERE action = 'like') AS likes,
         COUNT(DISTINCT user_id) AS unique_users
  FROM feed_actions
  WHERE time >= TIMESTAMP '2026-11-28 00:00:00' AND time < TIMESTAMP '2026-12-05 00:00:00'
    AND post_id IS NOT NULL
  GROUP BY post_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY views DESC, post_id) AS INTEGER) AS rank, post_id, views, likes,
       CASE WHEN views = 0 THEN NULL ELSE round_even(likes * 1.0 / views, 3) END AS ctr, unique_users
FROM p ORDER BY views DESC, post_id LIMIT 15
"""

APP_DAILY_REPORT_SQL = """
WITH f AS (
  SELECT CAST(time AS DATE) AS day, COUNT(action) AS all_actions,
         COUNT(*) FILTER (WHERE action = 'view') AS views,
         COUNT(*) FILTER (WHERE action = 'like') AS likes,
         COUNT(DISTINCT user_id) AS unique_users_feed,
         COUNT(DISTINCT post_id) AS viewed_posts,
         COUNT(DISTINCT user_id) FILTER (WHERE action = 'like') AS likers,
         COUNT(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers
  FROM feed_actions
  WHERE time >= TIMESTAMP '2026-11-05 00:00:00' AND time < TIMESTAMP '2026-12-05 00:00:00'
  GROUP BY 1),
m AS (
  SELECT CAST(time AS DATE) AS day, COUNT(*) AS messages, COUNT(DISTINCT user_id) AS unique_users_mess
  FROM message_actions
  WHERE time >= TIMESTAMP '2026-11-05 00:00:00' AND time < TIMESTAMP '2026-12-05 00:00:00'
  GROUP BY 1)
SELECT COALESCE(f.day, m.day) AS day,
       COALESCE(all_actions, 0) AS all_actions, COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes,
       CASE WHEN COALESCE(views, 0) = 0 THEN NULL ELSE likes * 1.0 / views END AS ctr,
       COALESCE(unique_users_feed, 0) AS unique_users_feed, COALESCE(viewed_posts, 0) AS viewed_posts,
       COALESCE(messages, 0) AS messages, COALESCE(unique_users_mess, 0) AS unique_users_mess,
       CASE WHEN COALESCE(likers, 0) = 0 THEN NULL ELSE likes * 1.0 / likers END AS likes_per_user,
       CASE WHEN COALESCE(viewers, 0) = 0 THEN NULL ELSE views * 1.0 / viewers END AS views_per_user,
       CASE WHEN COALESCE(unique_users_mess, 0) = 0 THEN NULL ELSE messages * 1.0 / unique_users_mess END
         AS messages_per_user
FROM f FULL JOIN m ON f.day = m.day
"""


def feed_days(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """The rows of the feed report, computed from the log."""
    daily = reports.feed_daily(tables.feed_actions(spark, root), *reports.day_range(as_of, days))
    return daily.select("day", "dau", "views", "likes", "ctr")


def app_days(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """The rows of the app report, computed from both logs."""
    return reports.app_daily(tables.feed_actions(spark, root), tables.message_actions(spark, root), *reports.day_range(as_of, days))


def feed_daily_report(
    spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, days: int = 7, out: str | None = None
) -> DataFrame:
    """DAU, views, likes and CTR for each of the last ``days`` full days before ``as_of``.

    Writes these rows as ``days`` and the latest day's message as ``message`` into the new folder ``out``.
    """
    out = out or run_dir(spark, "feed_report")
    _, last = reports.day_range(as_of, days)
    daily = stored(feed_days(spark, root, as_of, days), f"{out}/days")
    stored(reports.feed_summary(daily, last), f"{out}/message")
    return daily


def feed_summary(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The latest report day's KPIs with CTR to 4 places and the message text."""
    first, last = reports.day_range(as_of, 1)
    daily = reports.feed_daily(tables.feed_actions(spark, root), first, last)
    return reports.feed_summary(daily, last)


def top_posts(
    spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, days: int = 7, k: int = 15, csv_path: str | None = None
) -> DataFrame:
    """The ``k`` most viewed posts of the last ``days`` full days, written as one CSV with a header.

    Returns the ranked rows read back from the file.
    """
    first, last = reports.day_range(as_of, days)
    ranked = reports.top_posts(tables.feed_actions(spark, root), first, last, k)
    path = csv_path or f"{run_dir(spark, 'top_posts')}/top_posts.csv"
    sinks.write_csv_report(ranked, path)
    return sinks.read_csv_report(spark, path, TOP_POSTS_SCHEMA)


def app_daily_report(
    spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, days: int = 30, out: str | None = None
) -> DataFrame:
    """Feed and messenger totals and per-user rates for each of the last ``days`` full days.

    Writes these rows as ``days``, the latest day's message as ``message`` and the most viewed posts
    of the last week as ``top_posts.csv`` into the new folder ``out``.
    """
    out = out or run_dir(spark, "app_report")
    _, last = reports.day_range(as_of, days)
    daily = stored(app_days(spark, root, as_of, days), f"{out}/days")
    stored(reports.app_summary(daily, last), f"{out}/message")
    top_posts(spark, root, as_of, csv_path=f"{out}/top_posts.csv")
    return daily


def app_summary(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The latest day of the app report with per-user rates cut to integers and the message text."""
    first, last = reports.day_range(as_of, 1)
    daily = reports.app_daily(tables.feed_actions(spark, root), tables.message_actions(spark, root), first, last)
    return reports.app_summary(daily, last)


FEED_SUMMARY_SQL = """
WITH d AS (
  SELECT CAST(time AS DATE) AS day, COUNT(DISTINCT user_id) AS dau,
         COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions
  WHERE time >= TIMESTAMP '2026-12-04 00:00:00' AND time < TIMESTAMP '2026-12-05 00:00:00'
  GROUP BY 1),
r AS (SELECT *, CASE WHEN views = 0 THEN NULL ELSE round_even(likes * 1.0 / views, 4) END AS ctr FROM d)
SELECT day, dau, views, likes, ctr,
       concat_ws(chr(10), 'NEWSFEED', 'report for ' || strftime(day, '%d-%m-%Y') || ':',
                 'DAU: ' || dau, 'Views: ' || views, 'Likes: ' || likes,
                 'CTR: ' || COALESCE(CAST(ctr AS VARCHAR), 'null')) AS message
FROM r
"""

APP_SUMMARY_SQL = """
WITH f AS (
  SELECT COUNT(DISTINCT user_id) AS unique_users_feed, COUNT(action) AS all_actions,
         COUNT(DISTINCT post_id) AS viewed_posts,
         COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes,
         COUNT(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers,
         COUNT(DISTINCT user_id) FILTER (WHERE action = 'like') AS likers
  FROM feed_actions
  WHERE time >= TIMESTAMP '2026-12-04 00:00:00' AND time < TIMESTAMP '2026-12-05 00:00:00'),
m AS (
  SELECT COUNT(DISTINCT user_id) AS unique_users_mess, COUNT(*) AS messages
  FROM message_actions
  WHERE time >= TIMESTAMP '2026-12-04 00:00:00' AND time < TIMESTAMP '2026-12-05 00:00:00'),
r AS (
  SELECT DATE '2026-12-04' AS day, unique_users_feed, all_actions,
         CASE WHEN viewers = 0 THEN NULL ELSE views // viewers END AS views_per_user,
         CASE WHEN likers = 0 THEN NULL ELSE likes // likers END AS likes_per_user,
         viewed_posts, unique_users_mess, messages,
         CASE WHEN unique_users_mess = 0 THEN NULL ELSE messages // unique_users_mess END AS messages_per_user
  FROM f CROSS JOIN m)
SELECT *,
       concat_ws(chr(10), 'Newsfeed & Messenger', 'report for 04-12-2026:',
                 'DAU feed: ' || unique_users_feed, 'Views & Likes: ' || all_actions,
                 'Views per user: ' || COALESCE(CAST(views_per_user AS VARCHAR), 'null'),
                 'Likes per user: ' || COALESCE(CAST(likes_per_user AS VARCHAR), 'null'),
                 'Viewed posts: ' || viewed_posts, 'DAU messenger: ' || unique_users_mess,
                 'Messages: ' || messages,
                 'Messages per user: ' || COALESCE(CAST(messages_per_user AS VARCHAR), 'null')) AS message
FROM r
"""


def retention_run(spark: SparkSession, root: str) -> DataFrame:
    """Retention of new users by first active day and acquisition source, over the whole history."""
    return reports.retention(tables.feed_actions(spark, root), tables.message_actions(spark, root))


RETENTION_SQL = """
WITH r AS (
  SELECT user_id, time, source FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
  UNION ALL SELECT user_id, time, source FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL),
u AS (SELECT user_id, MIN(time)::DATE AS cohort_date, first(source ORDER BY time, source NULLS LAST) AS source FROM r GROUP BY 1),
a AS (SELECT DISTINCT user_id, time::DATE AS day FROM r),
c AS (SELECT cohort_date, source, COUNT(*) AS cohort_users FROM u GROUP BY 1, 2),
n AS (SELECT cohort_date, source, day - cohort_date AS day_number, COUNT(*) AS active FROM u JOIN a USING (user_id) GROUP BY 1, 2, 3),
g AS (SELECT c.*, unnest(range(0, (SELECT MAX(day) FROM a) - cohort_date + 1)) AS day_number FROM c)
SELECT g.cohort_date, g.source, g.day_number::INTEGER AS day_number, cohort_users, COALESCE(active, 0) AS active_users,
       COALESCE(active, 0) / cohort_users AS retention
FROM g LEFT JOIN n ON n.cohort_date = g.cohort_date AND n.source IS NOT DISTINCT FROM g.source AND n.day_number = g.day_number
"""


def audience_flow_run(spark: SparkSession, root: str) -> DataFrame:
    """Weekly audience accounting of feed, messenger and the whole app, over the whole history."""
    return reports.audience_flow(tables.feed_actions(spark, root), tables.message_actions(spark, root))


AUDIENCE_FLOW_SQL = """
WITH r AS (
  SELECT 'feed' AS product, user_id, date_trunc('week', time)::DATE AS week FROM feed_actions
  UNION SELECT 'messenger', user_id, date_trunc('week', time)::DATE FROM message_actions),
a AS (SELECT * FROM r UNION SELECT 'app', user_id, week FROM r),
f AS (SELECT product, user_id, MIN(week) AS first FROM a GROUP BY 1, 2),
g AS (SELECT product, unnest(generate_series(MIN(week)::TIMESTAMP, (SELECT MAX(week) FROM a)::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week FROM a GROUP BY 1),
c AS (
  SELECT a.product, a.week, COUNT(*) AS active_users, COUNT(*) FILTER (WHERE a.week = f.first) AS new_users, COUNT(p.user_id) AS stayed
  FROM a JOIN f USING (product, user_id) LEFT JOIN a p ON p.product = a.product AND p.user_id = a.user_id AND p.week = a.week - 7
  GROUP BY 1, 2)
SELECT g.product, g.week, COALESCE(c.active_users, 0) AS active_users, COALESCE(c.new_users, 0) AS new_users, COALESCE(c.stayed, 0) AS stayed,
       COALESCE(c.active_users - c.new_users - c.stayed, 0) AS returned, COALESCE(b.active_users, 0) - COALESCE(c.stayed, 0) AS left_users
FROM g LEFT JOIN c ON c.product = g.product AND c.week = g.week LEFT JOIN c b ON b.product = g.product AND b.week = g.week - 7
"""

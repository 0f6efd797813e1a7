"""The per-user day on a small hand-built log (made-up users and messages)."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens import session
from feedlens.operators import etl

T = dt.datetime(2026, 12, 4, 10, 0)


def test_user_day_fixture(spark):
    feed = spark.createDataFrame(
        [(1, 10, "view", T, 1, 20, "iOS"), (1, 11, "view", T, 1, 20, "iOS"), (1, 10, "like", T, 1, 20, "iOS")],
        "user_id long, post_id long, action string, time timestamp_ntz, gender int, age int, os string",
    )
    msgs = spark.createDataFrame(
        [(1, 2, T, 1, 20, "iOS"), (1, 2, T, 1, 20, "iOS"), (1, 3, T, 1, 20, "iOS"), (2, 1, T, 0, 30, "Android")],
        "user_id long, receiver_id long, time timestamp_ntz, gender int, age int, os string",
    )
    got = {r["user_id"]: r for r in etl.user_day(feed, msgs).collect()}
    cols = ["gender", "age", "os", "views", "likes", "messages_sent", "users_sent", "messages_received", "users_received"]
    assert [got[1][c] for c in cols] == [1, 20, "iOS", 2, 1, 3, 2, 1, 1]
    assert [got[2][c] for c in cols] == [0, 30, "Android", 0, 0, 1, 1, 2, 1]
    assert [got[3][c] for c in cols] == [0, 0, "", 0, 0, 0, 0, 1, 1]


def test_latest_row_and_ties(spark):
    later = T + dt.timedelta(hours=1)
    feed = spark.createDataFrame(
        [(5, "view", T, 1, 30, "iOS"), (5, "view", later, None, 31, "iOS"), (5, "like", later, 0, 31, "Android")],
        "user_id long, action string, time timestamp_ntz, gender int, age int, os string",
    )
    msgs = spark.createDataFrame([(5, None, later, 1, 40, "iOS")], "user_id long, receiver_id long, time timestamp_ntz, gender int, age int, os string")
    r = etl.user_day(feed, msgs).first()
    assert (r["os"], r["age"], r["gender"]) == ("Android", 31, 0)
    assert (r["messages_sent"], r["users_sent"]) == (0, 0)


def test_rollup_dimensions_share_totals(spark):
    feed = spark.createDataFrame(
        [(1, "view", T, 1, 20, "iOS"), (2, "like", T, 0, 25, "Android"), (3, "view", T, None, None, None)],
        "user_id long, action string, time timestamp_ntz, gender int, age int, os string",
    )
    msgs = spark.createDataFrame([(1, 2, T, 1, 20, "iOS")], "user_id long, receiver_id long, time timestamp_ntz, gender int, age int, os string")
    roll = etl.dimension_rollup(etl.user_day(feed, msgs)).collect()
    totals = {}
    for r in roll:
        t = totals.setdefault(r["dimension"], [0] * 6)
        for i, c in enumerate(etl.MEASURES):
            t[i] += r[c]
    assert totals["gender"] == totals["age"] == totals["os"]
    assert {r["dimension_value"] for r in roll if r["dimension"] == "os"} == {"iOS", "Android", ""}


def test_user_days_stay_spread_over_all_shuffle_partitions(spark):
    rows = spark.range(400).select(
        (F.col("id") % 100).alias("user_id"), ((F.col("id") + 1) % 100).alias("receiver_id"), F.lit("view").alias("action"),
        F.lit(T).cast("timestamp_ntz").alias("time"), F.lit(1).alias("gender"), (F.col("id") % 2).cast("int").alias("age"), F.lit("iOS").alias("os"),
    )
    days = etl.user_day(rows, rows)
    assert days.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {tuple(r) for r in days.select("views", "messages_sent", "users_sent", "messages_received", "users_received").collect()} == {(4, 4, 1, 4, 1)}


def test_large_logs_get_more_partitions_than_the_session_sets(spark, monkeypatch):
    rows = spark.range(400).select(
        (F.col("id") % 100).alias("user_id"), ((F.col("id") + 1) % 100).alias("receiver_id"), F.lit("view").alias("action"),
        F.lit(T).cast("timestamp_ntz").alias("time"), F.lit(1).alias("gender"), F.lit(30).alias("age"), F.lit("iOS").alias("os"),
    )
    expected = sorted(etl.user_day(rows, rows).collect())
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    days = etl.user_day(rows, rows)
    assert days.rdd.getNumPartitions() == 4 * 400 // 50 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(days.collect()) == expected


def test_rows_are_dealt_out_by_user_day_before_they_are_counted(spark, scratch_dir):
    spark.range(10).select(
        F.col("id").alias("user_id"), (F.col("id") + 1).alias("receiver_id"), F.lit("view").alias("action"),
        F.lit(T).cast("timestamp_ntz").alias("time"), F.lit(1).alias("gender"), F.lit(30).alias("age"), F.lit("iOS").alias("os"),
    ).write.parquet(f"{scratch_dir}/log")
    log = spark.read.parquet(f"{scratch_dir}/log")
    plan = etl.user_day(log, log)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(shuffles) == 2 and all("REPARTITION_BY_NUM" in line for line in shuffles)

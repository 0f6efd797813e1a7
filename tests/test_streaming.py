"""Streaming jobs equal their batch counterparts, across batch boundaries and restarts."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from feedlens.operators import seasonal
from feedlens.plans import monitoring as M
from feedlens.sources import tables
from feedlens.streaming import buckets, jobs
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _same(a, b):
    cols = b.columns
    a = a.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split(spark, root, name, dest, parts, by):
    """Copy a table into ``parts`` Parquet folders under dest/name.parquet, one per part."""
    df = tables.read_table(spark, root, name).withColumn("_p", by)
    for i in range(parts):
        df.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(dest, "parts", name, f"part{i}"))


def _stage(dest, name, i):
    src = os.path.join(dest, "parts", name, f"part{i}")
    target = os.path.join(dest, "src", f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src, f), os.path.join(target, f"p{i}-{f}"))


def test_stream_buckets_equal_batch(spark, root, scratch_dir):
    out = jobs.stream_bucket_metrics(spark, root, out_dir=os.path.join(scratch_dir, "run"))
    batch = seasonal.bucket_metrics(tables.feed_actions(spark, root), tables.message_actions(spark, root))
    _same(out, batch)
    assert out.groupBy("ts").count().where("count > 1").count() == 0


def test_stream_buckets_resume_after_stop(spark, root, scratch_dir):
    for name in ("feed_actions", "message_actions"):
        _split(spark, root, name, scratch_dir, 2, F.when(F.col("time") < F.lit("2026-11-20").cast("timestamp_ntz"), 0).otherwise(1))
        _stage(scratch_dir, name, 0)
    src, run = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "run")
    jobs.stream_bucket_metrics(spark, src, out_dir=run)
    for name in ("feed_actions", "message_actions"):
        _stage(scratch_dir, name, 1)
    out = jobs.stream_bucket_metrics(spark, src, out_dir=run)
    assert out.groupBy("ts").count().where("count > 1").count() == 0
    batch = seasonal.bucket_metrics(tables.feed_actions(spark, root), tables.message_actions(spark, root))
    _same(out, batch)


def test_stream_iqr_equals_backtest(spark, root, scratch_dir):
    out = jobs.stream_iqr_alerts(spark, root, out_dir=os.path.join(scratch_dir, "run"))
    _same(out, M.iqr_backtest(spark, root))


def test_stream_cooldown_any_batch_boundaries(spark, root, scratch_dir):
    _split(spark, root, "alerts_log", scratch_dir, 3, F.pmod(F.xxhash64("time", "metric"), F.lit(3)))
    _stage(scratch_dir, "alerts_log", 2)
    _stage(scratch_dir, "alerts_log", 0)
    src, run = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "run")
    jobs.stream_alert_cooldown(spark, src, out_dir=run, max_files_per_trigger=1)
    _stage(scratch_dir, "alerts_log", 1)
    out = jobs.stream_alert_cooldown(spark, src, out_dir=run, max_files_per_trigger=1)
    _same(out, M.alert_cooldown(spark, root))


def test_stream_period_alerts_agree_with_replay(spark, root, scratch_dir):
    out = jobs.stream_period_alerts(spark, root, out_dir=os.path.join(scratch_dir, "run")).toPandas()
    assert not out.duplicated(["time", "slice", "group_level", "metric"]).any()
    assert (out.groupby("time").size() == 15).all()
    fired = out[out["is_alert"] == 1].sort_values("time")
    for _, g in fired.groupby(["slice", "group_level", "metric"]):
        assert (g["time"].diff().dropna().dt.total_seconds() >= 3 * 3600).all()
    replay = M.period_backtest(spark, root).toPandas()
    key = ["time", "slice", "group_level", "metric"]
    both = out.merge(replay, on=key, suffixes=("_s", "_b"))
    assert len(both) == len(replay)
    for c in ("day_0_value", "day_1_value", "day_7_value", "day_1_diff", "day_7_diff"):
        assert (abs(both[f"{c}_s"] - both[f"{c}_b"]) < 1e-9).all()


def test_stream_iqr_resumes_after_stop(spark, root, scratch_dir):
    early = F.when(F.col("time") < F.lit("2026-11-25").cast("timestamp_ntz"), 0).otherwise(1)
    for name in ("feed_actions", "message_actions"):
        _split(spark, root, name, scratch_dir, 2, early)
        _stage(scratch_dir, name, 0)
    src, run = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "run")
    jobs.stream_iqr_alerts(spark, src, out_dir=run)
    for name in ("feed_actions", "message_actions"):
        _stage(scratch_dir, name, 1)
    out = jobs.stream_iqr_alerts(spark, src, out_dir=run)
    assert out.groupBy("metric", "ts").count().where("count > 1").count() == 0
    _same(out, M.iqr_backtest(spark, root))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_buckets_match_sql(spark, scratch_dir, folder):
    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = jobs.stream_bucket_metrics(spark, src, out_dir=os.path.join(scratch_dir, "sql"))
    assert_same(out, src, jobs.STREAM_BUCKET_METRICS_SQL)


def _cut(spark, source, target, files):
    """Copy a log in ``files`` files of equal size, in order of event time, so that no row is late by itself."""
    import pyarrow.parquet as pq

    os.makedirs(target)
    table = pq.read_table(source).sort_by("time")
    size = -(-table.num_rows // files)
    for i in range(files):
        pq.write_table(table.slice(i * size, size), f"{target}/part-{i}.parquet")
        os.utime(f"{target}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def test_a_log_read_ahead_of_the_other_loses_no_rows(spark, sf0001, scratch_dir):
    _cut(spark, f"{sf0001}/feed_actions.parquet", f"{scratch_dir}/feed_actions.parquet", 2)
    _cut(spark, f"{sf0001}/message_actions.parquet", f"{scratch_dir}/message_actions.parquet", 4)
    streamed = jobs.stream_bucket_metrics(spark, scratch_dir, max_files_per_trigger=1).agg({"messages": "sum", "views": "sum"}).first()
    logs = tables.feed_actions(spark, scratch_dir), tables.message_actions(spark, scratch_dir)
    batch = seasonal.bucket_metrics(*logs, None, None).agg({"messages": "sum", "views": "sum"}).first()
    assert streamed == batch


def _with_late_rows(source, target):
    """Copy both logs with every tenth row last, up to five weeks late, in two files."""
    import pyarrow.parquet as pq

    for name in ("feed_actions", "message_actions"):
        os.makedirs(f"{target}/{name}.parquet")
        table = pq.read_table(f"{source}/{name}.parquet").sort_by("time")
        late = [i for i in range(table.num_rows) if i % 10 == 0]
        parts = [table.take([i for i in range(table.num_rows) if i % 10]), table.take(late[::2]), table.take(late[1::2])]
        for i, part in enumerate(parts):
            pq.write_table(part, f"{target}/{name}.parquet/part-{i}.parquet")
            os.utime(f"{target}/{name}.parquet/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def test_rows_behind_the_watermark_correct_their_buckets(spark, sf0001, scratch_dir):
    _with_late_rows(sf0001, scratch_dir)
    out = jobs.stream_bucket_metrics(spark, scratch_dir, out_dir=f"{scratch_dir}/run", delay="1 hour", max_files_per_trigger=1)
    _same(out, seasonal.bucket_metrics(tables.feed_actions(spark, scratch_dir), tables.message_actions(spark, scratch_dir)))
    assert os.path.exists(f"{scratch_dir}/run/corrections")


def test_buckets_are_judged_with_the_late_rows_in_the_logs(spark, sf0001, scratch_dir):
    _with_late_rows(sf0001, scratch_dir)
    out = jobs.stream_iqr_alerts(spark, scratch_dir, out_dir=f"{scratch_dir}/run", delay="1 hour", max_files_per_trigger=1)
    _same(out, M.iqr_backtest(spark, scratch_dir))


def test_late_candidates_change_the_decisions_after_them(spark, scratch_dir):
    schema = "time timestamp_ntz, slice string, group_level string, metric string, day_0_value double, day_1_value double, day_7_value double, day_1_diff double, day_7_diff double"
    row = lambda hour: (dt.datetime(2026, 12, 1, hour), "total", "total", "views", 1.0, 9.0, 9.0, 0.9, 0.9)
    for hours in ([4, 6, 8], [4], [2]):
        spark.createDataFrame([row(h) for h in hours], schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/log")
        source = spark.readStream.schema(schema).parquet(f"{scratch_dir}/log")
        out = jobs.stream_alert_cooldown(spark, scratch_dir, out_dir=f"{scratch_dir}/run", source=source)
        fired = {r.time.hour: r.fired for r in out.collect()}
        assert fired == ({2: True, 4: False, 6: True, 8: False} if hours == [2] else {4: True, 6: False, 8: True})


def test_cooldown_of_a_log_without_candidates_is_empty(spark, sf0001, scratch_dir):
    log = spark.read.parquet(f"{sf0001}/alerts_log.parquet").withColumns({"day_1_diff": F.lit(0.0), "day_7_diff": F.lit(0.0), "is_alert": F.lit(0)})
    log.limit(50).write.parquet(f"{scratch_dir}/alerts_log.parquet")
    assert jobs.stream_alert_cooldown(spark, scratch_dir).count() == 0


def test_a_continuous_run_returns_its_query(spark, sf0001):
    query = jobs.stream_bucket_metrics(spark, sf0001, trigger_once=False)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()


def _one_hour_of_logs(spark, folder, users):
    """Both logs with one row per user and quarter hour of the hour from 2026-12-01 10:00, and a feed row a day later."""
    rows = spark.range(users * 4).select(
        (F.col("id") % users).alias("user_id"), F.lit("view").alias("action"), F.lit("iOS").alias("os"),
        F.expr(f"timestamp_ntz'2026-12-01 10:00:00' + make_dt_interval(0, 0, 15 * cast(id / {users} as int))").alias("time"),
    )
    rows.write.parquet(f"{folder}/message_actions.parquet")
    rows.unionByName(rows.limit(1).withColumn("time", F.expr("timestamp_ntz'2026-12-02 10:00:00'"))).write.parquet(f"{folder}/feed_actions.parquet")


def test_bucket_state_does_not_keep_a_row_per_user(spark, scratch_dir):
    _one_hour_of_logs(spark, scratch_dir, 3000)
    logs = [tables.stream_table(spark, scratch_dir, name) for name in ("feed_actions", "message_actions")]
    closed = buckets.closed_buckets(*logs, "0 seconds").writeStream.format("memory").queryName("closed_hour")
    query = closed.option("checkpointLocation", f"{scratch_dir}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    assert 0 < max(op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"]) <= 9 * buckets.USER_GROUPS
    assert {(r.users_feed, r.users_messenger, r.views, r.messages) for r in spark.table("closed_hour").collect()} == {(3000, 3000, 3000, 3000)}


def test_anchor_clock_keeps_one_state_row_per_bucket(spark, scratch_dir):
    _one_hour_of_logs(spark, scratch_dir, 3000)
    logs = [tables.stream_table(spark, scratch_dir, name) for name in ("feed_actions", "message_actions")]
    closed = buckets.closed_bucket_starts(*logs, "0 seconds").writeStream.format("memory").queryName("closed_starts")
    query = closed.option("checkpointLocation", f"{scratch_dir}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    assert max(op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"]) == 5
    assert sorted(r.ts.minute for r in spark.table("closed_starts").collect()) == [0, 15, 30]


def test_period_windows_are_totalled_before_they_are_copied(spark, scratch_dir):
    from feedlens.operators import period

    _one_hour_of_logs(spark, scratch_dir, 50)
    logs = [tables.read_table(spark, scratch_dir, name) for name in ("feed_actions", "message_actions")]
    values = period.period_values(*logs, dt.datetime(2026, 12, 2, 9, 45), dt.datetime(2026, 12, 2, 11))
    plan = values._jdf.queryExecution().optimizedPlan().toString()
    assert not any("user_id" in line for line in plan.splitlines() if "Generate inline" in line)
    users = {r.anchor.strftime("%H:%M"): r.day_1_value for r in values.where("metric = 'users_feed' and group_level = 'iOS'").collect()}
    assert users == {"09:45": 50 / 3, "10:00": 50 / 3, "10:15": 50 / 3, "10:30": 50 / 3, "10:45": 50 / 3, "11:00": 50 / 3}

"""Rollup target, alert log versions and the report file."""

import os

import pytest
from pyspark.sql import functions as F

from feedlens.plans import etl, reporting
from feedlens.sources import schemas, sinks, tables


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_replaces_log_days_and_keeps_history(spark, root, scratch_dir):
    target = os.path.join(scratch_dir, "rollup")
    out = etl.rollup_backfill(spark, root, target=target, days_per_batch=10)
    hist = tables.rollup_history(spark, root)
    feed, msgs = tables.feed_actions(spark, root), tables.message_actions(spark, root)
    computed = etl.rollup_of_days(feed, msgs)
    log_days = computed.select("event_date").distinct()
    kept = hist.join(log_days, "event_date", "left_anti")
    first = _rows(out)
    assert first == _rows(kept.unionByName(computed))
    assert out.where(F.col("event_date") == F.lit("2026-11-10").cast("date")).groupBy("dimension", "dimension_value").count().where("count > 1").count() == 0
    again = etl.rollup_backfill(spark, root, target=target, days_per_batch=3)
    assert _rows(again) == first


def test_daily_load_replaces_only_its_day(spark, root, scratch_dir):
    target = os.path.join(scratch_dir, "rollup")
    etl.daily_rollup_load(spark, root, target=target)
    store = sinks.RollupTarget(spark, target)
    other = store.read().where(F.col("event_date") != F.lit("2026-12-04").cast("date"))
    assert _rows(other) == _rows(tables.rollup_history(spark, root).where(F.col("event_date") != F.lit("2026-12-04").cast("date")))


def test_rollup_load_that_was_cut_off_is_redone(spark, root, scratch_dir):
    path = os.path.join(scratch_dir, "rollup")
    history = tables.rollup_history(spark, root)
    day = history.agg(F.min("event_date")).first()[0]
    # What a killed load leaves: one day's rows committed, no marker of a finished load.
    history.where(F.col("event_date") == F.lit(day)).limit(1).select(*schemas.DAILY_ROLLUP.fieldNames()).write.partitionBy(
        "event_date"
    ).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    store = sinks.RollupTarget(spark, path)
    assert not store.initialized()
    store.initialize(history)
    assert store.initialized()
    assert _rows(store.read()) == _rows(history.select(*schemas.DAILY_ROLLUP.fieldNames()))
    fresh = store.read().where(F.col("event_date") == F.lit(day)).withColumn("views", F.lit(0).cast("long"))
    store.replace_days(fresh)
    store.initialize(history)
    assert store.read().where(F.col("event_date") == F.lit(day)).agg(F.max("views")).first()[0] == 0


def test_alert_log_versions(spark, root, scratch_dir):
    store = sinks.AlertLog(spark, os.path.join(scratch_dir, "log"))
    assert store.current_version() is None and store.read().count() == 0
    log = tables.alerts_log(spark, root)
    store.replace(log)
    v = store.append(log.limit(10))
    assert v == 2 and store.read().count() == log.count()
    store.compact()
    assert store.read().count() == log.dropDuplicates(["time", "slice", "group_level", "metric"]).count()
    store.compact()
    assert store.current_version() == 4


def test_alert_log_appends_write_only_new_rows(spark, root, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    store = sinks.AlertLog(spark, path)
    log = tables.alerts_log(spark, root).dropDuplicates(["time", "slice", "group_level", "metric"])
    cut = log.agg(F.max("time")).first()[0]
    older, newest = log.where(F.col("time") < F.lit(cut)), log.where(F.col("time") == F.lit(cut))
    assert store.replace(older) == 1
    assert store.append(newest.unionByName(older.limit(5))) == 2
    part = spark.read.parquet(os.path.join(path, "d=000002"))
    assert part.count() == newest.count()
    assert sorted(map(tuple, store.read().collect())) == sorted(map(tuple, log.collect()))


def test_alert_log_skips_a_write_that_was_cut_off(spark, root, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    store = sinks.AlertLog(spark, path)
    log = tables.alerts_log(spark, root)
    store.replace(log)
    # A folder as a job killed during its write leaves it: files staged, no commit marker.
    os.makedirs(os.path.join(path, "v=000002", "_temporary", "0"))
    assert store.current_version() == 1 and store.read().count() == log.count()
    assert store.compact() == 3
    assert store.read().count() == log.dropDuplicates(["time", "slice", "group_level", "metric"]).count()


def test_alert_log_writes_a_full_copy_after_many_parts(spark, root, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    store = sinks.AlertLog(spark, path, parts_before_copy=2)
    log = tables.alerts_log(spark, root).dropDuplicates(["time", "slice", "group_level", "metric"])
    times = sorted(r[0] for r in log.select("time").distinct().collect())[-2:]
    store.replace(log.where(F.col("time") < F.lit(times[0])))
    assert store.append(log.where(F.col("time") == F.lit(times[0]))) == 2
    assert store.append(log.where(F.col("time") == F.lit(times[1]))) == 4
    assert os.path.exists(os.path.join(path, "v=000004", "_SUCCESS"))
    assert sorted(map(tuple, store.read().collect())) == sorted(map(tuple, log.collect()))


def test_top_posts_file_has_header(spark, root, scratch_dir):
    path = os.path.join(scratch_dir, "top")
    reporting.top_posts(spark, root, csv_path=path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        assert fh.readline().strip() == "rank,post_id,views,likes,ctr,unique_users"
        assert len(fh.readlines()) == 15

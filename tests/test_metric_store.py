"""The stored metrics: several runs, late rows, a run repeated after a stop, and the verdicts drawn from them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.plans import monitoring
from feedlens.sources import tables
from feedlens.streaming import metric_store
from tests.oracle import assert_same


def _arrive(spark, root, to, keep):
    for name in ("feed_actions", "message_actions"):
        tables.read_table(spark, root, name).where(keep).write.mode("append").parquet(tables.table_path(to, name))


def test_runs_add_up_to_the_whole_logs(spark, sf0001, scratch_dir):
    logs, store = f"{scratch_dir}/logs", f"{scratch_dir}/store"
    cut = F.lit(dt.datetime(2026, 12, 4, 12)).cast("timestamp_ntz")
    late = F.pmod(F.col("user_id"), F.lit(7)) == 0  # these rows arrive after later ones have been taken in
    for run, keep in enumerate(((F.col("time") < cut) & ~late, F.col("time") >= cut, (F.col("time") < cut) & late)):
        _arrive(spark, sf0001, logs, keep)
        metrics = monitoring.metric_store_run(spark, logs, store, out=f"{scratch_dir}/{run}")
    assert_same(metrics, sf0001, monitoring.METRIC_STORE_SQL)
    scores = spark.read.parquet(f"{scratch_dir}/2/scores")
    expected = monitoring.iqr_alert_run(spark, sf0001)
    assert scores.exceptAll(expected).isEmpty() and expected.exceptAll(scores).isEmpty()
    before = metrics.count()
    metric_store.extend_metric_store(spark, logs, store)  # nothing new
    assert len(spark.read.parquet(f"{store}/user_counts").select("batch").distinct().collect()) == 3
    assert metric_store.stored_metrics(spark, store).count() == before


def test_a_stopped_run_counts_nothing_twice(spark, sf0001, scratch_dir, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    logs, store = f"{scratch_dir}/logs", f"{scratch_dir}/store"
    _arrive(spark, sf0001, logs, F.lit(True))
    with monkeypatch.context() as broken:
        broken.setattr(metric_store, "add_up", stop)  # the counts per user are written, the metrics are not
        with pytest.raises(Exception, match="stopped"):
            metric_store.extend_metric_store(spark, logs, store)
    metric_store.extend_metric_store(spark, logs, store)
    assert_same(metric_store.stored_metrics(spark, store), sf0001, monitoring.METRIC_STORE_SQL)


def test_counts_of_users_are_not_copied_per_level(spark):
    schema = "log string, ts timestamp_ntz, user_id long, os string, views long, likes long, messages long"
    at = lambda minute: dt.datetime(2026, 12, 1, 10, minute)
    rows = [("feed", at(0), 1, "iOS", 2, 1, 0), ("feed", at(0), 1, None, 1, 0, 0), ("feed", at(15), 1, "iOS", 1, 0, 0), ("messages", at(15), 2, None, 0, 0, 3)]
    metrics = metric_store.add_up(spark.createDataFrame(rows, schema))
    plan = metrics._jdf.queryExecution().optimizedPlan().toString()
    assert not any("user_id" in line for line in plan.splitlines() if "Generate inline" in line)
    found = {(r.grain, r.ts.minute, r.group_level): (r.users_feed, r.views, r.likes, r.users_msg, r.messages) for r in metrics.collect()}
    assert found == {
        ("15 minutes", 0, "total"): (1, 3, 1, 0, 0), ("15 minutes", 0, "iOS"): (1, 2, 1, 0, 0),
        ("15 minutes", 15, "total"): (1, 1, 0, 1, 3), ("15 minutes", 15, "iOS"): (1, 1, 0, 0, 0),
        ("day", 0, "total"): (1, 4, 1, 1, 3), ("day", 0, "iOS"): (1, 3, 1, 0, 0),
    }

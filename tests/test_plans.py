"""Plan properties: filters reach the scan, only needed columns are read, no row-at-a-time Python."""

import os
import re

import pytest

from feedlens.plans import etl, experiments, monitoring, reporting


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _feed_scans(plan: str) -> list[str]:
    return [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "feed_actions" in ln]


@pytest.mark.parametrize(
    "job",
    [reporting.feed_days, reporting.app_days, monitoring.bucket_metrics, monitoring.period_values],
    ids=["feed_days", "app_days", "bucket_metrics", "period_values"],
)
def test_time_filter_reaches_the_scan(spark, root, job):
    scans = _feed_scans(_plan(job(spark, root)))
    assert scans
    for s in scans:
        assert re.search(r"PushedFilters: \[[^\]]*(GreaterThanOrEqual|LessThan)\(time", s), s


def test_experiment_scan_is_pruned_and_cut_to_the_experiment_dates(spark, root):
    plan = _plan(experiments.ex.experiment_units(
        experiments.tables.feed_actions(spark, root), experiments.tables.experiment_pairs(spark, root)
    ))
    (scan,) = {s for s in _feed_scans(plan)}
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp_ntz,exp_group:int>" in scan
    assert "GreaterThanOrEqual(time" in scan
    assert "BroadcastHashJoin" in plan


def test_no_python_udfs_in_the_jobs(spark, root):
    for df in [
        experiments.ab_test_run(spark, root),
        etl.user_day(spark, root),
        monitoring.iqr_backtest(spark, root),
        monitoring.sliced_metrics(spark, root),
    ]:
        plan = _plan(df)
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInArrow|MapInPandas|FlatMapGroups", plan)


def test_bootstrap_draws_for_distinct_units(spark, root):
    plan = _plan(experiments.poisson_bootstrap(spark, root, reps=20))
    assert re.search(r"MapInArrow.*HashAggregate\(keys=\[exp_id[^\]]*likes[^\]]*views", plan, re.S)


def test_windows_are_partitioned(spark, root):
    for df in [experiments.mann_whitney(spark, root), experiments.box_stats(spark, root), etl.user_day(spark, root)]:
        for ln in _plan(df).splitlines():
            for spec in re.findall(r"windowspecdefinition\(([^,)]+)", ln):
                assert not spec.startswith("specifiedwindowframe") and not re.search(r" (ASC|DESC) NULLS", spec), ln

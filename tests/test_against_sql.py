"""Jobs compared with independent DuckDB SQL over the sf0.01 tables and the odd-row copy."""

import os

import pytest

from feedlens.plans import etl, experiments, monitoring, reporting
from tests.oracle import assert_same

CASES = [
    ("feed_daily_report", reporting.feed_daily_report, reporting.FEED_DAILY_REPORT_SQL),
    ("app_daily_report", reporting.app_daily_report, reporting.APP_DAILY_REPORT_SQL),
    ("exp_user_metrics", experiments.user_metrics, experiments.USER_METRICS_SQL),
    ("exp_group_summary", experiments.group_summary, experiments.GROUP_SUMMARY_SQL),
    ("etl_user_day", etl.user_day, etl.USER_DAY_SQL),
    ("mon_bucket_metrics", monitoring.bucket_metrics, monitoring.BUCKET_METRICS_SQL),
    ("mon_sliced_metrics", monitoring.sliced_metrics, monitoring.SLICED_METRICS_SQL),
    ("mon_iqr_bands", monitoring.iqr_bands, monitoring.IQR_BANDS_SQL),
    ("mon_alert_outbox", monitoring.alert_outbox, monitoring.ALERT_OUTBOX_SQL),
    ("mon_last_fired", monitoring.last_fired, monitoring.LAST_FIRED_SQL),
    ("report_feed_summary", reporting.feed_summary, reporting.FEED_SUMMARY_SQL),
    ("report_app_summary", reporting.app_summary, reporting.APP_SUMMARY_SQL),
    ("exp_smoothed_ctr", experiments.smoothed_ctr, experiments.SMOOTHED_CTR_SQL),
    ("exp_linearize", experiments.linearize, experiments.LINEARIZE_SQL),
    ("exp_box_stats", experiments.box_stats, experiments.BOX_STATS_SQL),
    ("exp_ctr_histogram", experiments.ctr_histogram, experiments.CTR_HISTOGRAM_SQL),
    ("ab_modes", experiments.ab_modes_run, experiments.AB_MODES_SQL),
    ("mon_iqr_day_scores", monitoring.iqr_day_scores, monitoring.IQR_DAY_SCORES_SQL),
    ("mon_iqr_profile", monitoring.iqr_profile, monitoring.IQR_PROFILE_SQL),
    ("mon_iqr_backtest", monitoring.iqr_backtest, monitoring.IQR_BACKTEST_SQL),
    ("mon_period_values", monitoring.period_values, monitoring.PERIOD_VALUES_SQL),
    ("mon_alert_cooldown", monitoring.alert_cooldown, monitoring.ALERT_COOLDOWN_SQL),
    ("rollup_audit", etl.rollup_audit_run, etl.ROLLUP_AUDIT_SQL),
    ("retention", reporting.retention_run, reporting.RETENTION_SQL),
    ("audience_flow", reporting.audience_flow_run, reporting.AUDIENCE_FLOW_SQL),
    ("log_quality", etl.log_quality_run, etl.LOG_QUALITY_SQL),
    ("iqr_alert_run", monitoring.iqr_alert_run, monitoring.IQR_ALERT_RUN_SQL),
    ("mon_comparison_series", monitoring.comparison_series, monitoring.COMPARISON_SERIES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), root, sql)


def test_experiment_health_matches_sql(spark, root):
    assert_same(experiments.experiment_health_run(spark, root).drop("p_value"), root, experiments.EXPERIMENT_HEALTH_SQL)


def test_unusable_rows_are_kept_as_they_are(spark, root, scratch_dir):
    report = etl.log_quality_run(spark, root, out=scratch_dir + "/out").groupBy("log_name").sum("unusable_rows").collect()
    assert dict(map(tuple, report)) == {name: spark.read.parquet(f"{scratch_dir}/out/quarantine/{name}").count() for name in ("feed_actions", "message_actions")}


def test_top_posts_csv_matches_sql(spark, root, scratch_dir):
    df = reporting.top_posts(spark, root, csv_path=os.path.join(scratch_dir, "top.csv"))
    assert_same(df, root, reporting.TOP_POSTS_SQL)


def test_daily_load_matches_sql_and_is_idempotent(spark, root, scratch_dir):
    target = os.path.join(scratch_dir, "rollup")
    first = etl.daily_rollup_load(spark, root, target=target)
    assert_same(first, root, etl.DAILY_ROLLUP_SQL)
    before = sorted(map(tuple, spark.read.parquet(target).collect()))
    etl.daily_rollup_load(spark, root, target=target)
    after = sorted(map(tuple, spark.read.parquet(target).collect()))
    assert before == after


def test_alerts_log_compact(spark, root, scratch_dir):
    df = monitoring.alerts_log_compact(spark, root, log_path=os.path.join(scratch_dir, "log"))
    assert_same(df, root, monitoring.ALERTS_LOG_COMPACT_SQL)


def test_backfill_matches_sql(spark, root, scratch_dir):
    df = etl.rollup_backfill(spark, root, target=os.path.join(scratch_dir, "rollup"))
    assert_same(df, root, etl.ROLLUP_BACKFILL_SQL)


def test_period_run_matches_sql(spark, root, scratch_dir):
    df = monitoring.period_alert_run(spark, root, log_path=os.path.join(scratch_dir, "log"))
    assert_same(df, root, monitoring.PERIOD_ALERT_RUN_SQL)

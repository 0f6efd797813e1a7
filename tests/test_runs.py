"""Scheduled runs write their side results; experiment runs, incidents and histograms by value."""

import datetime as dt
import os

import pytest
from feedlens.operators import resampling as rs
from feedlens.plans import etl, experiments, monitoring, reporting
from tests import textbook


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def values(spark, root):
    """Values of each metric by experiment and arm, from the per-unit tables."""
    pairs = spark.read.parquet(f"{root}/experiment_pairs.parquet").toPandas()
    tables = {
        "ctr": experiments.user_metrics(spark, root).toPandas().rename(columns={"ctr": "x"}),
        "smoothed_ctr": experiments.smoothed_ctr(spark, root).toPandas().rename(columns={"smoothed_ctr": "x"}),
        "linearized_likes": experiments.linearize(spark, root).toPandas().rename(columns={"linearized_likes": "x"}),
        "bucket_ctr": experiments.bucketize(spark, root).toPandas().rename(columns={"bucket_ctr": "x"}),
    }
    out = {}
    for p in pairs.itertuples():
        for metric, t in tables.items():
            arm = lambda g: t[(t.exp_id == p.exp_id) & (t.exp_group == g)].x.dropna().tolist()
            out[p.exp_id, metric] = (arm(p.control_group), arm(p.treatment_group))
    return out


def test_experiment_tests_by_value(spark, root, values, scratch_dir):
    for r in experiments.test_matrix(spark, root).collect():
        want = (textbook.welch if r.test == "welch" else textbook.mann_whitney)(*values[r.exp_id, r.metric])
        assert (r.statistic, r.p_value) == pytest.approx((want[0], want[2]), rel=1e-6, abs=1e-9)
    for r in experiments.bucket_tests(spark, root).collect():
        want = (textbook.student if r.test == "student" else textbook.mann_whitney)(*values[r.exp_id, "bucket_ctr"])
        assert (r.statistic, r.p_value) == pytest.approx((want[0], want[2]), rel=1e-6, abs=1e-9)
    for r in experiments.smoothed_ttest(spark, root).collect():
        assert (r.t, r.df, r.p_value) == pytest.approx(textbook.welch(*values[r.exp_id, "smoothed_ctr"]), rel=1e-6)
    linearized = experiments.linearized_ttest(spark, root).collect() + experiments.linearized_test_run(spark, root).collect()
    for r in linearized:
        assert (r.t, r.df, r.p_value) == pytest.approx(textbook.welch(*values[r.exp_id, r.metric]), rel=1e-6)


def test_ab_run_by_value_and_its_files(spark, root, values, scratch_dir):
    out = f"{scratch_dir}/ab"
    got = {r.test: r for r in experiments.ab_test_run(spark, root, out=out).collect()}
    exp_id = spark.read.parquet(f"{out}/arm_summary").first().exp_id
    want = {
        "welch_ctr": textbook.welch(*values[exp_id, "ctr"])[::2],
        "levene_ctr": textbook.levene(*values[exp_id, "ctr"]),
        "mann_whitney_ctr": textbook.mann_whitney(*values[exp_id, "ctr"])[::2],
        "welch_smoothed_ctr": textbook.welch(*values[exp_id, "smoothed_ctr"])[::2],
        "mann_whitney_bucket": textbook.mann_whitney(*values[exp_id, "bucket_ctr"])[::2],
        "student_bucket": textbook.student(*values[exp_id, "bucket_ctr"])[::2],
    }
    assert got.keys() == want.keys()
    for test, pair in want.items():
        assert (got[test].statistic, got[test].p_value) == pytest.approx(pair, rel=1e-6)
    rows = {name: spark.read.parquet(f"{out}/{name}").count() for name in ("ctr_histogram", "box_stats", "normality", "bootstrap_diff")}
    assert rows == {"ctr_histogram": 100, "box_stats": 2, "normality": 2, "bootstrap_diff": 1}


def test_aa_run_keeps_its_p_values(spark, root, scratch_dir):
    out = f"{scratch_dir}/aa"
    row = experiments.aa_test_run(spark, root, reps=400, n=50, out=out).first()
    p = [r.p_value for r in spark.read.parquet(f"{out}/p_values").collect()]
    assert len(p) == 400 and row.fpr == sum(x <= 0.05 for x in p) / 400
    bins = rs.p_value_histogram(spark.read.parquet(f"{out}/p_values")).orderBy("bin").collect()
    assert [b.reps for b in bins] == [sum(b.bin_low < x <= b.bin_high or (b.bin == 0 and x == 0) for x in p) for b in bins]
    assert bins[0].share == row.fpr


def test_histograms_count_every_value(spark, root, values):
    h = experiments.smoothed_histogram(spark, root).toPandas()
    for exp_id in h.exp_id.unique():
        for metric in ("ctr", "smoothed_ctr"):
            assert h[(h.exp_id == exp_id) & (h.metric == metric)].users.sum() == sum(map(len, values[exp_id, metric]))
    b = experiments.bootstrap_histogram(spark, root, reps=100).toPandas()
    assert (b.groupby(["exp_id", "series"]).reps.sum() == 100).all() and (b.groupby(["exp_id", "series"]).size() == 50).all()


def test_reports_deliver_message_and_file(spark, root, scratch_dir):
    reporting.feed_daily_report(spark, root, out=f"{scratch_dir}/feed")
    reporting.app_daily_report(spark, root, out=f"{scratch_dir}/app")
    assert spark.read.parquet(f"{scratch_dir}/feed/message").collect() == reporting.feed_summary(spark, root).collect()
    assert spark.read.parquet(f"{scratch_dir}/app/message").collect() == reporting.app_summary(spark, root).collect()
    assert spark.read.csv(f"{scratch_dir}/app/top_posts.csv", header=True).count() == 15


def test_alert_runs_deliver_messages(spark, root, scratch_dir):
    scores = monitoring.iqr_alert_run(spark, root, out=f"{scratch_dir}/iqr")
    assert spark.read.parquet(f"{scratch_dir}/iqr/messages").count() == scores.where("is_alert").count()
    log = f"{scratch_dir}/log"
    fired = monitoring.period_alert_run(spark, root, log_path=log, out=f"{scratch_dir}/1").where("is_alert = 1")
    assert spark.read.parquet(f"{scratch_dir}/1/messages").count() == fired.count()
    assert spark.read.parquet(f"{scratch_dir}/1/charts").select("slice", "group_level", "metric").distinct().count() == fired.count()
    monitoring.period_alert_run(spark, root, log_path=log, out=f"{scratch_dir}/2")
    assert spark.read.parquet(f"{scratch_dir}/2/messages").count() == 0


def test_stopped_backfill_goes_on_after_finished_days(spark, root, scratch_dir, monkeypatch):
    target, batches, compute = f"{scratch_dir}/rollup", [], etl.rollup_of_days

    def stopping(feed, messages, first, last):
        batches.append(first)
        if len(batches) == 3:
            raise KeyboardInterrupt
        return compute(feed, messages, first, last)

    monkeypatch.setattr(etl, "rollup_of_days", stopping)
    with pytest.raises(KeyboardInterrupt):
        etl.rollup_backfill(spark, root, target, days_per_batch=10)
    resumed = etl.rollup_backfill(spark, root, target, days_per_batch=10).collect()
    assert [b - batches[0] for b in batches] == [dt.timedelta(days=d) for d in (0, 10, 20, 20, 30)]
    assert sorted(resumed) == sorted(etl.rollup_backfill(spark, root, f"{scratch_dir}/other").collect())


def test_incidents_are_unbroken_runs(spark, root):
    flagged = {r.ts for r in monitoring.iqr_backtest(spark, root).where("is_alert").collect()}
    found = monitoring.incident_review_run(spark, root).orderBy("start_ts").collect()
    quarter, covered = dt.timedelta(minutes=15), set()
    for r in found:
        slots = {r.start_ts + quarter * k for k in range(r.buckets)}
        assert max(slots) == r.end_ts and not {r.start_ts - quarter, r.end_ts + quarter} & flagged
        covered |= slots
    assert covered == flagged and sum(r.buckets for r in found) == len(flagged)

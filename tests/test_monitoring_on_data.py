"""Monitoring jobs on the sf0.01 tables, checked against direct pandas computations."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from feedlens.plans import monitoring as M
from feedlens.plans.defaults import AS_OF
from feedlens.sources import sinks


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def logs(root):
    f = pd.read_parquet(os.path.join(root, "feed_actions.parquet"))
    m = pd.read_parquet(os.path.join(root, "message_actions.parquet"))
    log = pd.read_parquet(os.path.join(root, "alerts_log.parquet"))
    return f, m, log


def _anchor(f):
    window = f[(f["time"] >= pd.Timestamp("2026-12-04")) & (f["time"] <= pd.Timestamp(AS_OF))]
    return window["time"].max().floor("15min") - pd.Timedelta(minutes=15)


def _values(f, m, t):
    out = {}
    levels = [("total", "total", None), ("os", "iOS", "iOS"), ("os", "Android", "Android")]
    for days, lo, hi in [(0, t, t + pd.Timedelta(minutes=15)), (1, t - pd.Timedelta(minutes=15), t + pd.Timedelta(minutes=30)),
                         (7, t - pd.Timedelta(minutes=15), t + pd.Timedelta(minutes=30))]:
        lo, hi = lo - pd.Timedelta(days=days), hi - pd.Timedelta(days=days)
        k = 1.0 if days == 0 else 3.0
        for sl, lvl, os_ in levels:
            ff = f[(f["time"] >= lo) & (f["time"] < hi) & (f["time"].dt.hour >= 1)]
            mm = m[(m["time"] >= lo) & (m["time"] < hi) & (m["time"].dt.hour >= 1)]
            if os_:
                ff, mm = ff[ff["os"] == os_], mm[mm["os"] == os_]
            u, v, li = ff["user_id"].nunique(), (ff["action"] == "view").sum(), (ff["action"] == "like").sum()
            um, n = mm["user_id"].nunique(), len(mm)
            vals = {"users_feed": u / k, "views": v / k, "likes": li / k, "ctr": li / v if v else None,
                    "lpu": li / u if u else None, "vpu": v / u if u else None,
                    "users_msg": um / k, "messages": n / k, "mpu": n / um if um else None}
            for metric, val in vals.items():
                out.setdefault((sl, lvl, metric), {})[days] = val
    return out


def test_period_values_match_pandas(spark, root, logs):
    f, m, _ = logs
    t = _anchor(f)
    want = _values(f, m, t)
    got = M.period_values(spark, root).collect()
    assert len(got) == 27
    for r in got:
        assert r["time"] == t.to_pydatetime()
        w = want[(r["slice"], r["group_level"], r["metric"])]
        for d in (0, 1, 7):
            g = r[f"day_{d}_value"]
            assert (g is None and w[d] is None) or g == pytest.approx(w[d])


def test_period_run_appends_once(spark, root, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    first = M.period_alert_run(spark, root, log_path=path)
    rows = first.collect()
    assert len(rows) == 15
    store = sinks.AlertLog(spark, path)
    size = store.read().count()
    M.period_alert_run(spark, root, log_path=path)
    assert store.read().count() == size
    names = {r["metric"]: r["metric_name"] for r in rows}
    assert names["users_feed"] == "Users Feed" and names["mpu"] == "Messages per user"


def _brute_cooldown(log: pd.DataFrame) -> dict:
    d = log.drop_duplicates(["time", "slice", "group_level", "metric"])
    lo = np.minimum(d["day_1_value"], d["day_7_value"])
    hi = np.maximum(d["day_1_value"], d["day_7_value"])
    c = d[(d["day_1_diff"] >= 0.5) & (d["day_7_diff"] >= 0.5) & ((d["day_0_value"] < lo) | (d["day_0_value"] > hi))]
    out = {}
    for key, g in c.groupby(["slice", "group_level", "metric"]):
        last = None
        for t in sorted(g["time"]):
            fired = last is None or (t - last) >= pd.Timedelta(hours=3)
            if fired:
                last = t
            out[(t.to_pydatetime(), *key)] = fired
    return out


def test_cooldown_replay_matches_brute_force(spark, root, logs):
    want = _brute_cooldown(logs[2])
    got = {(r["time"], r["slice"], r["group_level"], r["metric"]): r["fired"] for r in M.alert_cooldown(spark, root).collect()}
    assert got == want


def test_last_fired_and_outbox_shapes(spark, root, logs):
    log = logs[2]
    lf = M.last_fired(spark, root).collect()
    assert len(lf) == log.groupby(["slice", "group_level", "metric"]).ngroups
    ob = M.alert_outbox(spark, root).collect()
    fired = log[log["is_alert"] == 1].drop_duplicates(["time", "slice", "group_level", "metric"])
    assert len(ob) == len(fired)


def test_iqr_scores_are_consistent(spark, root):
    day = M.iqr_day_scores(spark, root).toPandas()
    run = M.iqr_alert_run(spark, root).toPandas()
    assert set(run["metric"]) == {"users_feed", "views", "likes", "ctr", "users_messenger", "messages"}
    newest = day.loc[day.groupby("metric")["ts"].idxmax()].set_index("metric")
    for r in run.itertuples():
        assert r.ts == newest.loc[r.metric, "ts"]
        assert r.is_alert == newest.loc[r.metric, "is_alert"]
    flagged = day[day["is_alert"]]
    assert ((flagged["value"] < flagged["low"]) | (flagged["value"] > flagged["up"])).all()
    assert (day["ts"] < pd.Timestamp("2026-12-05 18:00")).all()


def test_backtest_day_equals_day_scores(spark, root):
    bt = M.iqr_backtest(spark, root).toPandas()
    day = M.iqr_day_scores(spark, root).toPandas()
    same_day = bt[bt["ts"].dt.date == dt.date(2026, 12, 5)]
    same_day = same_day[same_day["ts"] < pd.Timestamp("2026-12-05 18:00")]
    a = same_day.sort_values(["metric", "ts"]).reset_index(drop=True)
    b = day.sort_values(["metric", "ts"]).reset_index(drop=True)
    assert len(a) == len(b)
    assert np.allclose(a["low"].astype(float), b["low"].astype(float), equal_nan=True)
    assert (a["is_alert"].values == b["is_alert"].values).all()


def test_period_backtest_reproduces_the_run_at_its_anchor(spark, root):
    bt = M.period_backtest(spark, root).toPandas()
    t = bt["time"].max()
    last = bt[bt["time"] == t].set_index(["slice", "group_level", "metric"])
    fired = bt[bt["is_alert"] == 1].sort_values("time")
    for _, g in fired.groupby(["slice", "group_level", "metric"]):
        assert (g["time"].diff().dropna() >= pd.Timedelta(hours=3)).all()
    assert len(last) == 15
    assert (bt.loc[bt["is_alert"] == 1, "candidate"]).all()

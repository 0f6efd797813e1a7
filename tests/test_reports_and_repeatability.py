"""Report messages, brute-force checks of the summaries, and results that do not depend on partitioning."""

import datetime as dt
import os

import pandas as pd
import pytest

from feedlens.plans import experiments as E
from feedlens.plans import monitoring as M
from feedlens.plans import reporting as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _feed_day(root, day):
    f = pd.read_parquet(os.path.join(root, "feed_actions.parquet"))
    return f[f["time"].dt.date == day]


def test_feed_summary_message(spark, root):
    day = dt.date(2026, 12, 4)
    f = _feed_day(root, day)
    views, likes = int((f["action"] == "view").sum()), int((f["action"] == "like").sum())
    ctr = round(likes / views, 4)
    r = R.feed_summary(spark, root).first()
    assert (r["dau"], r["views"], r["likes"]) == (f["user_id"].nunique(), views, likes)
    assert r["ctr"] == pytest.approx(ctr)
    assert r["message"] == "\n".join(
        ["NEWSFEED", "report for 04-12-2026:", f"DAU: {r['dau']}", f"Views: {views}", f"Likes: {likes}", f"CTR: {repr(r['ctr'])}"]
    )


def test_app_summary_message(spark, root):
    day = dt.date(2026, 12, 4)
    f = _feed_day(root, day)
    m = pd.read_parquet(os.path.join(root, "message_actions.parquet"))
    m = m[m["time"].dt.date == day]
    views = f[f["action"] == "view"]
    likes = f[f["action"] == "like"]
    want = {
        "unique_users_feed": f["user_id"].nunique(),
        "all_actions": int(f["action"].notna().sum()),
        "views_per_user": int(len(views) / views["user_id"].nunique()),
        "likes_per_user": int(len(likes) / likes["user_id"].nunique()),
        "viewed_posts": f["post_id"].dropna().nunique(),
        "unique_users_mess": m["user_id"].nunique(),
        "messages": len(m),
        "messages_per_user": int(len(m) / m["user_id"].nunique()),
    }
    r = R.app_summary(spark, root).first()
    assert {k: r[k] for k in want} == want
    lines = r["message"].split("\n")
    assert lines[:2] == ["Newsfeed & Messenger", "report for 04-12-2026:"]
    assert lines[2] == f"DAU feed: {want['unique_users_feed']}" and lines[-1] == f"Messages per user: {want['messages_per_user']}"


def test_iqr_outbox_text(spark, root):
    scores = M.iqr_alert_run(spark, root).where("is_alert").collect()
    texts = {r["metric"]: r["text"] for r in M.iqr_outbox(spark, root).collect()}
    assert set(texts) == {r["metric"] for r in scores}
    for r in scores:
        lines = texts[r["metric"]].split("\n")
        assert lines[0] == "Alert for: " + r["ts"].strftime("%d %b %H:%M")
        assert lines[1] == f"Metric: {r['metric']}"
        assert lines[3] == f"Deviation: {round(r['deviation'])}%"


def test_random_draws_do_not_depend_on_partitioning(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    runs = []
    for parts in ("8", "3"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        boot = sorted(map(tuple, E.poisson_bootstrap(spark, root, reps=50).collect()))
        aa = sorted(map(tuple, E.aa_pvalues(spark, root, reps=40, n=30).select("rep", "mean_control", "mean_treatment").collect()))
        runs.append((boot, aa))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    (b1, a1), (b2, a2) = runs
    assert [r[:3] for r in b1] == [r[:3] for r in b2]
    assert all(abs(x[3] - y[3]) < 1e-12 for x, y in zip(b1, b2))
    assert all(abs(x[1] - y[1]) < 1e-12 and abs(x[2] - y[2]) < 1e-12 for x, y in zip(a1, a2))

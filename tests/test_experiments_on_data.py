"""Experiment jobs on the sf0.01 tables, checked against plain pandas computations."""

import math
import os
import struct

import numpy as np
import pandas as pd
import pytest

from feedlens.plans import experiments as E
from feedlens.sources import tables
from tests import textbook as rm


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def units(root):
    feed = pd.read_parquet(os.path.join(root, "feed_actions.parquet"))
    pairs = pd.read_parquet(os.path.join(root, "experiment_pairs.parquet"))
    out = []
    for p in pairs.itertuples():
        for role, grp in (("control", p.control_group), ("treatment", p.treatment_group)):
            day = feed["time"].dt.date
            rows = feed[(feed["exp_group"] == grp) & (day >= p.start_date) & (day <= p.end_date)]
            g = rows.groupby("user_id").agg(
                likes=("action", lambda a: int((a == "like").sum())), views=("action", lambda a: int((a == "view").sum()))
            ).reset_index()
            g["exp_id"], g["exp_group"], g["arm"] = p.exp_id, grp, role
            out.append(g)
    u = pd.concat(out, ignore_index=True)
    u["ctr"] = np.where(u["views"] > 0, u["likes"] / u["views"].where(u["views"] > 0, 1), np.nan)
    return u, pairs


def _arms(u, exp_id, col):
    s = u[(u["exp_id"] == exp_id)]
    c = s[s["arm"] == "control"][col].dropna().tolist()
    t = s[s["arm"] == "treatment"][col].dropna().tolist()
    return c, t


def test_tests_match_pandas(spark, root, units):
    u, pairs = units
    welch = {r["exp_id"]: r for r in E.welch_ttest(spark, root).collect()}
    student = {r["exp_id"]: r for r in E.student_ttest(spark, root).collect()}
    mw = {r["exp_id"]: r for r in E.mann_whitney(spark, root).collect()}
    lev = {r["exp_id"]: r for r in E.levene(spark, root).collect()}
    for exp_id in pairs["exp_id"]:
        c, t = _arms(u, exp_id, "ctr")
        assert (welch[exp_id]["t"], welch[exp_id]["df"], welch[exp_id]["p_value"]) == pytest.approx(rm.welch(c, t), rel=1e-8)
        assert (student[exp_id]["t"], student[exp_id]["p_value"]) == pytest.approx(rm.student(c, t)[::2], rel=1e-8)
        assert (mw[exp_id]["u"], mw[exp_id]["z"], mw[exp_id]["p_value"]) == pytest.approx(rm.mann_whitney(c, t), rel=1e-8)
        assert (lev[exp_id]["w"], lev[exp_id]["p_value"]) == pytest.approx(rm.levene(c, t), rel=1e-8)


def test_box_stats_match_pandas(spark, root, units):
    u, _ = units
    got = {(r["exp_id"], r["exp_group"]): r for r in E.box_stats(spark, root).collect()}
    for (exp_id, grp), g in u.dropna(subset=["ctr"]).groupby(["exp_id", "exp_group"]):
        x = g["ctr"].tolist()
        q1, med, q3 = (rm.quantile_linear(x, p) for p in (0.25, 0.5, 0.75))
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        wl, wh = min(v for v in x if v >= lo), max(v for v in x if v <= hi)
        r = got[(exp_id, grp)]
        assert (r["n"], r["q1"], r["median"], r["q3"]) == (len(x), pytest.approx(q1), pytest.approx(med), pytest.approx(q3))
        assert (r["whisker_low"], r["whisker_high"]) == (pytest.approx(wl), pytest.approx(wh))
        assert r["outliers"] == sum(1 for v in x if v < wl or v > wh)


def test_box_stats_approx_rank_error(spark, root, units):
    u, _ = units
    for r in E.box_stats_approx(spark, root).collect():
        x = sorted(u[(u["exp_id"] == r["exp_id"]) & (u["exp_group"] == r["exp_group"])]["ctr"].dropna())
        n = len(x)
        assert r["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo, hi = max(1, math.floor((p - 0.01) * n)), min(n, math.ceil((p + 0.01) * n))
            assert r[name] in x[lo - 1:hi]


def _bucket(uid: int) -> int:
    import xxhash

    return xxhash.xxh64(struct.pack("<q", uid), seed=0).intdigest() % 50


def test_bucketize_matches_pandas(spark, root, units):
    pytest.importorskip("xxhash")
    u, _ = units
    u = u.copy()
    u["bucket"] = u["user_id"].map(_bucket)
    got = {(r["exp_id"], r["exp_group"], r["bucket"]): r for r in E.bucketize(spark, root).collect()}
    assert len(got) == u.groupby(["exp_id", "exp_group", "bucket"]).ngroups
    for key, g in u.groupby(["exp_id", "exp_group", "bucket"]):
        r = got[key]
        assert r["users"] == len(g)
        v = g["views"].sum()
        assert r["bucket_ctr"] == (pytest.approx(g["likes"].sum() / v) if v else None)
        x = sorted(g["ctr"].dropna())
        assert r["ctr9"] == (pytest.approx(x[math.floor(0.9 * len(x))]) if x else None)


def test_smoothed_and_linearized_laws(spark, root, units):
    sm = E.smoothed_ctr(spark, root).toPandas()
    u, _ = units
    j = sm.merge(u, on=["exp_id", "exp_group", "user_id", "likes", "views"])
    has = j["ctr"].notna()
    lo = np.minimum(j.loc[has, "ctr"], 1.0) - 1e-12
    hi = np.maximum(j.loc[has, "ctr"], 1.0) + 1e-12
    assert ((j.loc[has, "smoothed_ctr"] >= lo) & (j.loc[has, "smoothed_ctr"] <= hi)).all()
    no_actions = (j["views"] == 0) & (j["likes"] == 0)
    assert (j.loc[no_actions, "smoothed_ctr"] == 1.0).all()
    likes_only = (j["views"] == 0) & (j["likes"] > 0)
    assert (j.loc[likes_only, "smoothed_ctr"] > 1.0).all()
    lin = E.linearize(spark, root).toPandas().merge(u[["exp_id", "exp_group", "user_id", "arm"]])
    control_sums = lin[lin["arm"] == "control"].groupby("exp_id")["linearized_likes"].sum()
    assert (control_sums.abs() < 1e-6).all()


def test_histogram_counts_every_unit_once(spark, root, units):
    u, _ = units
    h = E.ctr_histogram(spark, root).toPandas()
    assert (h.groupby(["exp_id", "exp_group"]).size() == 50).all()
    counts = h.groupby(["exp_id", "exp_group"])["users"].sum()
    want = u.dropna(subset=["ctr"]).groupby(["exp_id", "exp_group"]).size()
    assert counts.sort_index().tolist() == want.sort_index().tolist()


def test_fixed_sample_is_repeatable_and_distinct(spark, root, units):
    a = E.sample_fixed_n(spark, root, n=50).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = E.sample_fixed_n(spark, root, n=50).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = ["exp_id", "exp_group", "user_id"]
    assert sorted(map(tuple, a[key].values)) == sorted(map(tuple, b[key].values))
    assert not a.duplicated(key).any()
    assert (a.groupby(["exp_id", "exp_group"]).size() == 50).all()
    u, _ = units
    assert len(a.merge(u.dropna(subset=["ctr"]), on=key + ["likes", "views"])) == len(a)


def test_bootstrap_spread_matches_delta_method(spark, root, units):
    u, _ = units
    reps = E.poisson_bootstrap(spark, root, reps=2000).toPandas()
    for (exp_id, grp), g in reps.groupby(["exp_id", "exp_group"]):
        arm = u[(u["exp_id"] == exp_id) & (u["exp_group"] == grp)]
        gctr = arm["likes"].sum() / arm["views"].sum()
        se = math.sqrt(((arm["likes"] - gctr * arm["views"]) ** 2).sum()) / arm["views"].sum()
        assert abs(g["value"].mean() - gctr) <= 0.25 * se
        assert abs(g["value"].std() - se) <= 0.2 * se
        assert len(g) == 2000


def test_bootstrap_diff_interval(spark, root):
    for r in E.bootstrap_diff(spark, root, reps=500).collect():
        assert r["reps"] == 500
        assert r["lo"] <= r["mean_diff"] <= r["hi"]
        assert r["contains_zero"] == (r["lo"] <= 0 <= r["hi"])


def test_aa_replicates_moments_agree(spark, root):
    pv = E.aa_pvalues(spark, root, reps=300, n=40).toPandas()
    assert len(pv) == 300 and (pv["n"] == 40).all() and pv["rep"].is_unique
    for r in pv.head(20).itertuples():
        se = math.sqrt((r.var_control + r.var_treatment) / r.n)
        assert r.t == pytest.approx((r.mean_control - r.mean_treatment) / se, rel=1e-9)
        assert r.p_value == pytest.approx(rm.t_two_sided(r.t, r.df), rel=1e-7)
    fpr = E.aa_test_run(spark, root, reps=300, n=40).first()
    assert fpr["fpr"] == pytest.approx((pv["p_value"] <= 0.05).mean())


def test_an_experiment_without_users_has_its_rows(spark, sf0001, scratch_dir):
    tables.feed_actions(spark, sf0001).write.parquet(f"{scratch_dir}/feed_actions.parquet")
    pairs = tables.experiment_pairs(spark, sf0001)
    more = pairs.limit(1).selectExpr("999L as exp_id", "'nobody' as exp_name", "98 as control_group", "99 as treatment_group", "start_date", "end_date")
    pairs.union(more).write.parquet(f"{scratch_dir}/experiment_pairs.parquet")
    jobs = {
        E.welch_ttest: 1, E.student_ttest: 1, E.mann_whitney: 1, E.levene: 1, E.smoothed_ttest: 1,
        E.linearized_ttest: 2, E.bucket_tests: 2, E.test_matrix: 8,
    }
    for job, n in jobs.items():
        rows = job(spark, scratch_dir).where("exp_id = 999").collect()
        assert len(rows) == n and all(r.n_control == r.n_treatment == 0 for r in rows), job
        assert all(r[c] is None for r in rows for c in ("t", "u", "w", "df", "statistic", "p_value") if c in r.asDict()), job
    assert E.poisson_bootstrap(spark, scratch_dir, reps=20).where("exp_id = 999 and value is null").count() == 40
    (r,) = E.bootstrap_diff(spark, scratch_dir, reps=20).where("exp_id = 999").collect()
    assert (r.reps, r.mean_diff, r.lo, r.hi, r.contains_zero) == (20, None, None, None, None)

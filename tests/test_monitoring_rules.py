"""Seasonal band, period rule and cooldown on hand-checked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import alerts, period, seasonal

DAY = dt.date(2026, 1, 10)


def _history(spark):
    rows = []
    for hm, values in [("00:00", [8, 9, 10, 11, 12]), ("00:15", [16, 18, 20, 22, 24]), ("00:30", [28, 29, 30, 31, 32])]:
        for i, v in enumerate(values):
            d = DAY - dt.timedelta(days=5 - i)
            h, m = map(int, hm.split(":"))
            rows.append(("users_feed", dt.datetime.combine(d, dt.time(h, m)), d, hm, float(v)))
    return spark.createDataFrame(rows, "metric string, ts timestamp_ntz, date date, hm string, value double")


def test_iqr_band_fixture(spark):
    bands = seasonal.iqr_bands(_history(spark), DAY - dt.timedelta(days=5), DAY - dt.timedelta(days=1))
    got = {r["hm"]: r for r in bands.collect()}
    assert (got["00:00"]["low"], got["00:00"]["median"], got["00:00"]["up"]) == pytest.approx((7.5, 15, 22.5))
    assert (got["00:15"]["low"], got["00:15"]["median"], got["00:15"]["up"]) == pytest.approx((13.333333, 20, 26.666667), abs=1e-6)
    assert (got["00:30"]["low"], got["00:30"]["median"], got["00:30"]["up"]) == pytest.approx((17.5, 25, 32.5))
    today = spark.createDataFrame(
        [("users_feed", dt.datetime(2026, 1, 10, 0, 0), DAY, "00:00", v) for v in (22.5, 23.0)],
        "metric string, ts timestamp_ntz, date date, hm string, value double",
    )
    flags = [r["is_alert"] for r in seasonal.score(today, bands).orderBy("value").collect()]
    assert flags == [False, True]


@pytest.mark.parametrize(
    "today,d1,d7,alert",
    [(50, 100, 100, True), (60, 100, 100, False), (200, 100, 100, True), (100, 40, 250, False),
     (40, 100, 50, False), (0, 100, 100, True), (40, None, 100, False)],
)
def test_period_rule(spark, today, d1, d7, alert):
    df = spark.createDataFrame([(float(today), None if d1 is None else float(d1), float(d7))], "day_0_value double, day_1_value double, day_7_value double")
    assert period.candidates(df).first()["candidate"] is alert


def _cands(spark, minutes, series=("total", "total", "views")):
    base = dt.datetime(2026, 12, 1, 0, 0)
    rows = [(*series, base + dt.timedelta(minutes=m)) for m in minutes]
    return spark.createDataFrame(rows, "slice string, group_level string, metric string, time timestamp_ntz")


def test_cooldown_fires_every_three_hours(spark):
    out = alerts.apply_cooldown(_cands(spark, [0, 60, 120, 180, 240, 360])).orderBy("time").collect()
    fired = [(r["time"] - dt.datetime(2026, 12, 1)).seconds // 60 for r in out if r["fired"]]
    assert fired == [0, 180, 360]
    assert len(out) == 6


def test_cooldown_counts_whole_days(spark):
    seeds = _cands(spark, [0])
    later = _cands(spark, [25 * 60])
    out = alerts.apply_cooldown(later, seeds).collect()
    assert [r["fired"] for r in out] == [True]
    close = alerts.apply_cooldown(_cands(spark, [170]), seeds).collect()
    assert [r["fired"] for r in close] == [False]


def test_cooldown_series_are_independent(spark):
    a = _cands(spark, [0, 60])
    b = _cands(spark, [30], ("os", "iOS", "views"))
    base = dt.datetime(2026, 12, 1)
    out = {
        (r["slice"], int((r["time"] - base).total_seconds() // 60)): r["fired"]
        for r in alerts.apply_cooldown(a.unionByName(b)).collect()
    }
    assert out == {("total", 0): True, ("total", 60): False, ("os", 30): True}


def test_levels_keep_known_os_only(spark):
    rows = [(1, 7, "iOS"), (1, 7, "Android"), (1, 8, "ios"), (1, 9, None), (2, 9, "iOS")]
    df = spark.createDataFrame(rows, "ts int, user_id int, os string")
    got = {tuple(r) for r in period.message_counts(df, ["ts"]).collect()}
    first = {(1, "total", "total", 3, 4), (1, "os", "iOS", 1, 1), (1, "os", "Android", 1, 1)}
    assert got == first | {(2, "total", "total", 1, 1), (2, "os", "iOS", 1, 1)}


def test_sliced_metrics_other_slices_and_grain(spark):
    t0 = dt.datetime(2026, 12, 1, 10, 5)
    feed = spark.createDataFrame(
        [(1, "view", t0, "iOS", "ads"), (2, "like", t0, "Android", "organic"), (2, "view", t0 + dt.timedelta(minutes=40), "iOS", "ads")],
        "user_id long, action string, time timestamp_ntz, os string, source string",
    )
    msgs = spark.createDataFrame([(1, t0, "iOS", "ads")], "user_id long, time timestamp_ntz, os string, source string")
    out = period.sliced_metrics(feed, msgs, slices={"source": ("ads",)}, minutes=60).collect()
    got = {(r["ts"].hour, r["slice"], r["group_level"], r["metric"]): r["value"] for r in out}
    assert got[(10, "total", "total", "users_feed")] == 2
    assert got[(10, "source", "ads", "views")] == 2
    assert (10, "source", "organic", "likes") not in got
    assert got[(10, "source", "ads", "users_msg")] == 1


def test_bucket_metrics_fill_gaps(spark):
    t0 = dt.datetime(2026, 12, 1, 10, 5)
    feed = spark.createDataFrame([(1, "view", t0)], "user_id long, action string, time timestamp_ntz")
    msgs = spark.createDataFrame([(1, t0 + dt.timedelta(minutes=31))], "user_id long, time timestamp_ntz")
    start, end = dt.datetime(2026, 12, 1, 10, 0), dt.datetime(2026, 12, 1, 11, 0)
    sparse = seasonal.bucket_metrics(feed, msgs, start, end).collect()
    full = seasonal.bucket_metrics(feed, msgs, start, end, fill_gaps=True).orderBy("ts").collect()
    assert len(sparse) == 2 and len(full) == 4
    assert [r["views"] for r in full] == [1, 0, 0, 0] and full[1]["ctr"] is None and full[2]["messages"] == 1


def test_signed_deviation_and_custom_coefficients(spark):
    hist = _history(spark)
    wide = seasonal.iqr_bands(hist, DAY - dt.timedelta(days=5), DAY - dt.timedelta(days=1), coefs={"users_feed": 1.0})
    got = {r["hm"]: r for r in wide.collect()}
    assert got["00:00"]["low"] == pytest.approx((7 + 14) / 2)
    today = spark.createDataFrame(
        [("users_feed", dt.datetime(2026, 1, 10, 0, 0), DAY, "00:00", 12.0)],
        "metric string, ts timestamp_ntz, date date, hm string, value double",
    )
    r = seasonal.score(today, wide, signed=True).first()
    assert r["signed_deviation"] == pytest.approx(-20.0) and r["deviation"] == pytest.approx(20.0)

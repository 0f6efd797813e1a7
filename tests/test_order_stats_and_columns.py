"""Exact order statistics, hash buckets, rounding and text helpers."""

import random

import pytest
from pyspark.sql import functions as F

from feedlens.functions.columns import bucket_start, decimal_text, hash_bucket, ts_literal


def test_hash_bucket_examples(spark):
    ids = [100000, 100003, 313460, 1000001, 4200123456]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    got = [r["b"] for r in df.select(hash_bucket("user_id", 50).alias("b")).collect()]
    assert got == [40, 17, 13, 45, 15]


def test_hash_bucket_matches_xxhash_package(spark):
    import struct

    xxhash = pytest.importorskip("xxhash")
    ids = list(range(-5, 200)) + [2**62, -(2**63)]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    got = [r["b"] for r in df.select(hash_bucket("user_id", 50).alias("b")).collect()]
    want = [xxhash.xxh64(struct.pack("<q", i), seed=0).intdigest() % 50 for i in ids]
    assert got == want


def test_round_half_even_and_text(spark):
    df = spark.createDataFrame([(0.0625, 0.2083, 0.21, 0.0, 1.0, None)], "a double, b double, c double, d double, e double, f double")
    r = df.select(
        F.bround("a", 3).alias("a"),
        decimal_text(F.col("b")).alias("b"),
        decimal_text(F.col("c")).alias("c"),
        decimal_text(F.col("d")).alias("d"),
        decimal_text(F.col("e")).alias("e"),
        decimal_text(F.col("f")).alias("f"),
    ).first()
    assert r["a"] == 0.062
    assert (r["b"], r["c"], r["d"], r["e"], r["f"]) == ("0.2083", "0.21", "0.0", "1.0", "null")


def test_bucket_start_is_zone_independent(spark):
    df = spark.range(1).select(ts_literal("2026-11-21 20:14:59.999999").alias("time"))
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = df.select(bucket_start("time").cast("string").alias("b")).first()["b"]
        assert got == "2026-11-21 20:00:00"
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_histogram_bins_follow_their_edges(spark):
    from feedlens.operators.experiments import ctr_histogram

    units = spark.createDataFrame([(1, 0, i / 50) for i in range(51)], "exp_id long, exp_group int, ctr double")
    pairs = spark.createDataFrame([(1, "e", 0, 1)], "exp_id long, exp_name string, control_group int, treatment_group int")
    pairs = pairs.withColumns({"start_date": F.current_date(), "end_date": F.current_date()})
    rows = ctr_histogram(units, pairs).where("exp_group = 0").collect()
    inside = lambda r: sum(r.bin_low <= i / 50 < r.bin_high or (r.bin == 49 and i == 50) for i in range(51))
    assert [r.users for r in rows] == [inside(r) for r in rows] and sum(r.users for r in rows) == 51
    assert next(r.users for r in rows if r.bin == 29) == 1

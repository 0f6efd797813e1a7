"""Experiment units and the per-unit metric variants that the tests read.

A *unit* is one (experiment, arm, user): the user's likes and views over the experiment's
dates, and ``ctr = likes / views``. Every test downstream aggregates units, so the feed log is
scanned once per analysis and reduced to one row per unit before anything else happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import count_action, date_literal, hash_bucket, newest_first, ratio
from feedlens.operators import order_stats

UNIT_KEYS = ["exp_id", "exp_group", "user_id"]
PROFILE = ["gender", "age", "country", "os", "source"]


def experiment_arms(pairs: DataFrame) -> DataFrame:
    """One row per experiment and arm: exp_id, exp_group, arm ('control' or 'treatment'), dates."""
    base = pairs.select("exp_id", "control_group", "treatment_group", "start_date", "end_date")
    control = base.select(
        "exp_id", F.col("control_group").alias("exp_group"), F.lit("control").alias("arm"), "start_date", "end_date"
    )
    treatment = base.select(
        "exp_id", F.col("treatment_group").alias("exp_group"), F.lit("treatment").alias("arm"), "start_date", "end_date"
    )
    return control.unionByName(treatment)


def date_span(pairs: DataFrame) -> tuple | None:
    """Earliest start and latest end over the experiments (one tiny aggregate of the config table)."""
    row = pairs.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def arm_events(feed: DataFrame, pairs: DataFrame, attributes: list[str], prune_dates: bool = True) -> DataFrame:
    """The feed rows of every experiment arm within its dates, with ``exp_id`` and the ``attributes`` asked for.

    The feed scan is first cut to the experiments' overall date span, a plain range on ``time``
    that reaches the Parquet reader, then joined to the (small) arm table on exp_group with the
    per-experiment date range as a join condition.
    """
    events = feed.select("user_id", "action", "time", "exp_group", *attributes)
    if prune_dates:
        span = date_span(pairs)
        if span is not None:
            lo, hi = span
            events = events.where(
                (F.col("time") >= F.to_timestamp_ntz(date_literal(lo)))
                & (F.col("time") < F.to_timestamp_ntz(F.date_add(date_literal(hi), 1)))
            )
    arms = experiment_arms(pairs).select("exp_id", F.col("exp_group").alias("_grp"), "start_date", "end_date")
    day = F.to_date("time")
    return events.join(
        arms,
        (events["exp_group"] == arms["_grp"]) & (day >= arms["start_date"]) & (day <= arms["end_date"]),
    )


def experiment_units(feed: DataFrame, pairs: DataFrame, prune_dates: bool = True) -> DataFrame:
    """exp_id, exp_group, user_id, likes, views, ctr for every experiment arm and user."""
    units = arm_events(feed, pairs, [], prune_dates).groupBy(*UNIT_KEYS).agg(
        count_action("like").alias("likes"), count_action("view").alias("views")
    )
    return units.withColumn("ctr", ratio("likes", "views"))


def profiled_units(feed: DataFrame, pairs: DataFrame) -> DataFrame:
    """The unit table with each user's PROFILE attributes, as on the latest feed row within arm and dates.

    Of several values at that time the smallest counts, and a null only if there is no other. Raw rows
    first collapse to attribute combinations, so an account with millions of rows is split up.
    """
    combos = arm_events(feed, pairs, PROFILE).groupBy(*UNIT_KEYS, *PROFILE).agg(
        count_action("like").alias("likes"), count_action("view").alias("views"), F.max("time").alias("time")
    )
    latest = [F.min(F.struct(newest_first("time").alias("k"), F.col(c).isNull().alias("none"), F.col(c).alias("value"))).alias(c) for c in PROFILE]
    units = combos.groupBy(*UNIT_KEYS).agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"), *latest)
    return units.select(*UNIT_KEYS, "likes", "views", ratio("likes", "views").alias("ctr"), *[F.col(c).value.alias(c) for c in PROFILE])


def ctr_modes(units: DataFrame) -> DataFrame:
    """Per arm the ``cut`` that best splits its units into a low and a high CTR group, with both pooled CTRs.

    The best cut leaves the least squared distance, weighted by views, between units and the pooled CTR
    of their side. That distance is the one around the arm's pooled CTR less what lies between the
    sides, so running sums over distinct CTRs suffice. Equally good cuts (to a relative 1e-12) go to the
    smallest; an arm with a single CTR has no row.
    """
    arm = ["exp_id", "exp_group"]
    counts = order_stats.value_counts(units, arm, "ctr", {"likes": F.col("likes"), "views": F.col("views")})
    sides = order_stats.cumulative(counts, arm, "ctr", ("likes", "views"))
    low_views, low_likes = F.col("views_before") + F.col("views"), F.col("likes_before") + F.col("likes")
    high_views = F.col("views_total") - low_views
    low, high = ratio(low_likes, low_views), ratio(F.col("likes_total") - low_likes, high_views)
    around = F.col("views") * F.pow(F.col("ctr") - F.col("likes_total") / F.col("views_total"), 2)
    between = low_views.cast("double") * high_views / F.col("views_total") * F.pow(high - low, 2)
    splits = sides.select(*arm, F.col("ctr").alias("cut"), low.alias("pooled_low"), high.alias("pooled_high"), around.alias("around"), between.alias("between"))
    best = splits.groupBy(*arm).agg(F.sum("around").alias("all"), F.max("between").alias("most"))
    good = F.col("all") - F.col("between") <= (F.col("all") - F.col("most")) * (1 + 1e-12)
    chosen = splits.where(F.col("pooled_high").isNotNull()).join(best, arm).where(good | (F.col("between") == F.col("most")))
    return chosen.groupBy(*arm).agg(F.min(F.struct("cut", "pooled_low", "pooled_high")).alias("m")).select(*arm, "m.*")


def mode_profiles(units: DataFrame) -> DataFrame:
    """Who is in the low and the high CTR group of each arm: users by level of every PROFILE attribute.

    ``units`` is the table of ``profiled_units``; units without a CTR are left out, a null level is ''.
    """
    levels = [F.struct(F.lit(c).alias("dimension"), F.coalesce(F.col(c).cast("string"), F.lit("")).alias("level")) for c in PROFILE]
    sided = units.where(F.col("ctr").isNotNull()).join(ctr_modes(units), ["exp_id", "exp_group"])
    low = F.col("ctr") <= F.col("cut")
    keys = ["exp_id", "exp_group", "dimension", "level", "cut", "pooled_low", "pooled_high"]
    return sided.select("*", F.inline(F.array(*levels))).groupBy(*keys).agg(F.count_if(low).alias("users_low"), F.count_if(~low).alias("users_high"))


def with_arm(units: DataFrame, pairs: DataFrame) -> DataFrame:
    """Attach arm = 'control' / 'treatment' by joining the small arm table."""
    arms = experiment_arms(pairs).select("exp_id", "exp_group", "arm")
    return units.join(arms, ["exp_id", "exp_group"])


def arm_summary(units: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per experiment arm: users, users_with_ctr, likes, views, mean_user_ctr, pooled_ctr.

    Arms without units still get a row (users 0, NULL averages).
    """
    agg = units.groupBy("exp_id", "exp_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("ctr").alias("users_with_ctr"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
        F.avg("ctr").alias("mean_user_ctr"),
    )
    arms = experiment_arms(pairs).select("exp_id", "exp_group").distinct()
    out = arms.join(agg, ["exp_id", "exp_group"], "left")
    return out.select(
        "exp_id",
        "exp_group",
        F.coalesce("users", F.lit(0)).alias("users"),
        F.coalesce("users_with_ctr", F.lit(0)).alias("users_with_ctr"),
        F.coalesce("likes", F.lit(0)).alias("likes"),
        F.coalesce("views", F.lit(0)).alias("views"),
        "mean_user_ctr",
        ratio("likes", "views").alias("pooled_ctr"),
    )


def pooled_ctr(units: DataFrame, keys=("exp_id", "exp_group")) -> DataFrame:
    return units.groupBy(*keys).agg(ratio(F.sum("likes"), F.sum("views")).alias("g"))


def smoothed_ctr(units: DataFrame, alpha: float = 5.0, form: str = "analysis") -> DataFrame:
    """Smoothed CTR pulled toward the arm's pooled CTR g.

    ``form='analysis'`` is (likes + a*g) / (views + a*g), the definition the analyses use; it
    pulls users with few views toward 1. ``form='standard'`` is (likes + a*g) / (views + a).
    """
    g = pooled_ctr(units)
    a = F.lit(float(alpha))
    den = F.col("views") + (a * F.col("g") if form == "analysis" else a)
    value = F.when(F.col("g").isNotNull(), ratio(F.col("likes") + a * F.col("g"), den))
    return units.join(g, ["exp_id", "exp_group"]).select(
        "exp_id", "exp_group", "user_id", "likes", "views", value.alias("smoothed_ctr")
    )


def linearized_likes(units: DataFrame, pairs: DataFrame) -> DataFrame:
    """likes - g_control * views for every unit, g_control the control arm's pooled CTR."""
    arms = experiment_arms(pairs)
    control = units.join(
        arms.where(F.col("arm") == "control").select("exp_id", "exp_group"), ["exp_id", "exp_group"]
    )
    g = control.groupBy("exp_id").agg(ratio(F.sum("likes"), F.sum("views")).alias("g"))
    return units.join(g, "exp_id", "left").select(
        "exp_id",
        "exp_group",
        "user_id",
        "likes",
        "views",
        (F.col("likes") - F.col("g") * F.col("views")).alias("linearized_likes"),
    )


def histogram(values: DataFrame, scale: list[str], series: DataFrame, bins: int = 50, count: str = "users") -> DataFrame:
    """Counts of ``value`` on ``bins`` equal bins, for every row of ``series``, zero counts included.

    Series with the same ``scale`` columns share their bins, which span the least to the greatest value.
    Bin i covers [bin_low, bin_high), and the greatest value falls in the last bin. Null values are left out.
    """
    keys = series.columns
    values = values.where(F.col("value").isNotNull())
    edges = values.groupBy(*scale).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    edges = edges.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    near = F.floor((F.col("value") - F.col("lo")) / F.col("w"))
    # The quotient can round across an edge, so the edges as returned decide.
    low, high = F.col("lo") + near * F.col("w"), F.col("lo") + (near + 1) * F.col("w")
    exact = F.when(F.col("value") >= high, near + 1).when(F.col("value") < low, near - 1).otherwise(near)
    b = F.when(F.col("w") > 0, F.least(F.lit(bins - 1), exact)).otherwise(0)
    counted = values.join(edges, scale).withColumn("bin", b.cast("int")).groupBy(*keys, "bin").agg(F.count("*").alias(count))
    grid = series.distinct().join(edges, scale).withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return grid.join(counted, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"),
        F.coalesce(count, F.lit(0)).cast("long").alias(count),
    )


def ctr_histogram(units: DataFrame, pairs: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of user CTR per arm on bins shared by both arms of an experiment."""
    arms = experiment_arms(pairs).select("exp_id", "exp_group")
    return histogram(units.select("exp_id", "exp_group", F.col("ctr").alias("value")), ["exp_id"], arms, bins)


def smoothed_histogram(units: DataFrame, pairs: DataFrame, alpha: float = 5.0, bins: int = 50) -> DataFrame:
    """Histograms of raw and smoothed user CTR per arm, all of an experiment on the same bins."""
    raw = units.select("exp_id", "exp_group", F.lit("ctr").alias("metric"), F.col("ctr").alias("value"))
    smooth = smoothed_ctr(units, alpha).select("exp_id", "exp_group", F.lit("smoothed_ctr").alias("metric"), F.col("smoothed_ctr").alias("value"))
    metric = F.explode(F.array(F.lit("ctr"), F.lit("smoothed_ctr"))).alias("metric")
    return histogram(raw.unionByName(smooth), ["exp_id"], experiment_arms(pairs).select("exp_id", "exp_group", metric), bins)


def box_stats(units: DataFrame, value: str = "ctr", chunks: int = order_stats.DEFAULT_CHUNKS) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier count per arm (exact)."""
    keys = ["exp_id", "exp_group"]
    q = order_stats.exact_quantiles(units, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, chunks=chunks)
    fences = q.select(
        *keys,
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hf"),
    )
    x = F.col(value)
    agg = (
        units.where(x.isNotNull())
        .join(fences.select(*keys, "_lf", "_hf"), keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(x >= F.col("_lf"), x)).alias("whisker_low"),
            F.max(F.when(x <= F.col("_hf"), x)).alias("whisker_high"),
            F.count_if((x < F.col("_lf")) | (x > F.col("_hf"))).alias("outliers"),
        )
    )
    return fences.join(agg, keys).select(
        *keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def box_stats_approx(units: DataFrame, value: str = "ctr", accuracy: int = 1000) -> DataFrame:
    """Quartiles from Spark's quantile sketch: each is a data value with rank error <= n/accuracy."""
    x = F.col(value)
    return (
        units.where(x.isNotNull())
        .groupBy("exp_id", "exp_group")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(
            "exp_id",
            "exp_group",
            "n",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


def user_buckets(feed: DataFrame, buckets: int = 50) -> DataFrame:
    """Every distinct user of the feed with its stable hash bucket."""
    return feed.select("user_id").distinct().select("user_id", hash_bucket("user_id", buckets).alias("bucket"))


def bucketize(units: DataFrame, buckets: int = 50, quantile: float = 0.9) -> DataFrame:
    """Per arm and hash bucket: users, bucket_ctr (pooled) and ctr9 (the ``quantile`` order statistic)."""
    keyed = units.withColumn("bucket", hash_bucket("user_id", buckets))
    keys = ["exp_id", "exp_group", "bucket"]
    pooled = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"), ratio(F.sum("likes"), F.sum("views")).alias("bucket_ctr")
    )
    position = F.floor(F.col("n").cast("double") * F.lit(float(quantile)))
    q = order_stats.order_statistic(keyed, keys, "ctr", position, "ctr9")
    return pooled.join(q.select(*keys, "ctr9"), keys, "left").select(
        "exp_id", "exp_group", "bucket", "users", "bucket_ctr", "ctr9"
    )

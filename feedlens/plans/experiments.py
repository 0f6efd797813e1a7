"""Experiment analysis jobs over ``feed_actions`` and ``experiment_pairs``.

Every job starts from the same unit table (one row per experiment, arm and user) and reduces
it with aggregates; see ``feedlens.operators.experiments`` and ``feedlens.operators.hypothesis``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import experiments as ex
from feedlens.operators import health
from feedlens.operators import hypothesis as ht
from feedlens.operators import resampling as rs
from feedlens.session import materialize, run_dir, stored
from feedlens.sources import tables

AA_PAIR = "aa_check"
AB_PAIR = "feed_ranking"
LINEARIZED_PAIRS = ("ranking_lin_a", "ranking_lin_b")


def _inputs(spark: SparkSession, root: str, names: tuple[str, ...] | None = None, shared: bool = True):
    """The unit table of the chosen experiments, and the experiment rows.

    With ``shared`` the unit table is materialized once in the shared folder, because the tests
    downstream read it from several branches (moments, ranks, medians, pooled CTRs).
    """
    pairs = tables.experiment_pairs(spark, root)
    if names is not None:
        pairs = pairs.where(F.col("exp_name").isin(*names))
    units = ex.experiment_units(tables.feed_actions(spark, root), pairs)
    return (materialize(units) if shared else units), pairs


def _armed(units: DataFrame, pairs: DataFrame, value: str) -> DataFrame:
    return ex.with_arm(units, pairs).select("exp_id", "arm", "user_id", F.col(value).alias("value"))


def _every_experiment(tests: DataFrame, pairs: DataFrame, **labels: list[str]) -> DataFrame:
    """``tests`` with a row for every experiment and each value of ``labels``; one without units has counts of 0 and null statistics."""
    rows = pairs.select("exp_id")
    for name, values in labels.items():
        rows = rows.select("*", F.explode(F.array(*map(F.lit, values))).alias(name))
    return rows.join(tests, ["exp_id", *labels], "left").na.fill(0, ["n_control", "n_treatment"]).select(tests.columns)


def user_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, arm and user: likes, views and CTR (the unit table)."""
    units, _ = _inputs(spark, root, shared=False)
    return units.select("exp_id", "exp_group", "user_id", "likes", "views", "ctr")


def group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Balance check per arm: unit counts, mean of user CTRs and pooled CTR."""
    units, pairs = _inputs(spark, root)
    return ex.arm_summary(units, pairs)


def ctr_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Histogram of user CTR per arm on bins shared by both arms."""
    units, pairs = _inputs(spark, root)
    return ex.ctr_histogram(units, pairs, bins)


def smoothed_histogram(spark: SparkSession, root: str, alpha: float = 5.0, bins: int = 50) -> DataFrame:
    """Histograms of smoothed and raw user CTR per arm: what smoothing does to the distribution."""
    units, pairs = _inputs(spark, root)
    return ex.smoothed_histogram(units, pairs, alpha, bins)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact box-plot statistics of user CTR per arm."""
    units, _ = _inputs(spark, root)
    return ex.box_stats(units)


def box_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quartiles of user CTR per arm, for very large arms."""
    units, _ = _inputs(spark, root)
    return ex.box_stats_approx(units)


def user_hash_bucket(spark: SparkSession, root: str, buckets: int = 50) -> DataFrame:
    """Every feed user with its stable hash bucket."""
    return ex.user_buckets(tables.feed_actions(spark, root), buckets)


def sample_fixed_n(spark: SparkSession, root: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly min(n, population) units with a CTR per arm, uniformly without replacement."""
    units, _ = _inputs(spark, root)
    population = units.where(F.col("ctr").isNotNull())
    return rs.fixed_size_sample(population, ["exp_id", "exp_group"], n, seed).select(
        "exp_id", "exp_group", "user_id", "likes", "views", "ctr"
    )


def welch_ttest(spark: SparkSession, root: str) -> DataFrame:
    """Welch's t-test of user CTR, control versus treatment, per experiment."""
    units, pairs = _inputs(spark, root)
    return _every_experiment(ht.welch_ttest(_armed(units, pairs, "ctr"), "value", ["exp_id"]), pairs)


def student_ttest(spark: SparkSession, root: str) -> DataFrame:
    """Student's pooled-variance t-test of user CTR per experiment."""
    units, pairs = _inputs(spark, root)
    return _every_experiment(ht.student_ttest(_armed(units, pairs, "ctr"), "value", ["exp_id"]), pairs)


def mann_whitney(spark: SparkSession, root: str) -> DataFrame:
    """Mann-Whitney rank test of user CTR per experiment."""
    units, pairs = _inputs(spark, root)
    return _every_experiment(ht.mann_whitney(_armed(units, pairs, "ctr"), "value", ["exp_id"]), pairs)


def levene(spark: SparkSession, root: str) -> DataFrame:
    """Median-centred Levene test of equal CTR variance per experiment."""
    units, pairs = _inputs(spark, root)
    return _every_experiment(ht.levene(_armed(units, pairs, "ctr"), "value", ["exp_id"]), pairs)


def shapiro_wilk(spark: SparkSession, root: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Shapiro-Wilk normality test of user CTR on a fixed-size random sample of each arm."""
    units, _ = _inputs(spark, root)
    population = units.where(F.col("ctr").isNotNull())
    sample = rs.fixed_size_sample(population, ["exp_id", "exp_group"], n, seed)
    return ht.shapiro_wilk(sample, "ctr", ["exp_id", "exp_group"])


def smoothed_ctr(spark: SparkSession, root: str, alpha: float = 5.0) -> DataFrame:
    """Smoothed user CTR per unit, pulled toward the arm's pooled CTR."""
    units, _ = _inputs(spark, root)
    return ex.smoothed_ctr(units, alpha)


def smoothed_ttest(spark: SparkSession, root: str, alpha: float = 5.0) -> DataFrame:
    """Welch's t-test on smoothed user CTR per experiment."""
    units, pairs = _inputs(spark, root)
    tests = ht.welch_ttest(_armed(ex.smoothed_ctr(units, alpha), pairs, "smoothed_ctr"), "value", ["exp_id"])
    return _every_experiment(tests, pairs)


def linearize(spark: SparkSession, root: str) -> DataFrame:
    """Linearized likes per unit: likes minus the control's pooled CTR times views."""
    units, pairs = _inputs(spark, root)
    return ex.linearized_likes(units, pairs)


def _ctr_and_linearized(units: DataFrame, pairs: DataFrame) -> DataFrame:
    lin = ex.linearized_likes(units, pairs)
    raw = _armed(units, pairs, "ctr").withColumn("metric", F.lit("ctr"))
    linv = _armed(lin, pairs, "linearized_likes").withColumn("metric", F.lit("linearized_likes"))
    return raw.unionByName(linv)


def linearized_ttest(spark: SparkSession, root: str) -> DataFrame:
    """Welch's t-test on linearized likes next to raw user CTR, per experiment."""
    units, pairs = _inputs(spark, root)
    t = ht.welch_ttest(_ctr_and_linearized(units, pairs), "value", ["exp_id", "metric"])
    return _every_experiment(t, pairs, metric=["ctr", "linearized_likes"]).select("exp_id", "metric", "n_control", "n_treatment", "t", "df", "p_value")


def bucketize(spark: SparkSession, root: str, buckets: int = 50) -> DataFrame:
    """Per arm and hash bucket: users, pooled bucket CTR and the 0.9 quantile of user CTR."""
    units, _ = _inputs(spark, root)
    return ex.bucketize(units, buckets)


def _bucket_tests(units: DataFrame, pairs: DataFrame, buckets: int) -> DataFrame:
    b = ex.with_arm(ex.bucketize(units, buckets), pairs).select("exp_id", "arm", F.col("bucket_ctr").alias("value"))
    mw = ht.mann_whitney(b, "value", ["exp_id"]).select(
        "exp_id", F.lit("mann_whitney").alias("test"), "n_control", "n_treatment",
        F.col("u").alias("statistic"), "p_value",
    )
    st = ht.student_ttest(b, "value", ["exp_id"]).select(
        "exp_id", F.lit("student").alias("test"), "n_control", "n_treatment",
        F.col("t").alias("statistic"), "p_value",
    )
    return _every_experiment(mw.unionByName(st), pairs, test=["mann_whitney", "student"])


def bucket_tests(spark: SparkSession, root: str, buckets: int = 50) -> DataFrame:
    """Mann-Whitney and Student tests on bucket CTR per experiment."""
    units, pairs = _inputs(spark, root)
    return _bucket_tests(units, pairs, buckets)


def test_matrix(spark: SparkSession, root: str, buckets: int = 50, alpha: float = 5.0) -> DataFrame:
    """Every experiment x {ctr, smoothed, linearized, bucket CTR} x {Welch, Mann-Whitney}, one job."""
    units, pairs = _inputs(spark, root)
    values = (
        _armed(units, pairs, "ctr").withColumn("metric", F.lit("ctr"))
        .unionByName(_armed(ex.smoothed_ctr(units, alpha), pairs, "smoothed_ctr").withColumn("metric", F.lit("smoothed_ctr")))
        .unionByName(_armed(ex.linearized_likes(units, pairs), pairs, "linearized_likes").withColumn("metric", F.lit("linearized_likes")))
        .unionByName(
            ex.with_arm(ex.bucketize(units, buckets), pairs)
            .select("exp_id", "arm", F.col("bucket").cast("long").alias("user_id"), F.col("bucket_ctr").alias("value"))
            .withColumn("metric", F.lit("bucket_ctr"))
        )
    )
    by = ["exp_id", "metric"]
    welch = ht.welch_ttest(values, "value", by).select(
        *by, F.lit("welch").alias("test"), "n_control", "n_treatment", F.col("t").alias("statistic"), "p_value"
    )
    mw = ht.mann_whitney(values, "value", by).select(
        *by, F.lit("mann_whitney").alias("test"), "n_control", "n_treatment", F.col("u").alias("statistic"), "p_value"
    )
    metrics = ["ctr", "smoothed_ctr", "linearized_likes", "bucket_ctr"]
    return _every_experiment(welch.unionByName(mw), pairs, metric=metrics, test=["welch", "mann_whitney"])


def _replicates(units: DataFrame, pairs: DataFrame, reps: int = 2000, seed: int = 11) -> DataFrame:
    """Bootstrap replicates of every experiment arm, null for an arm without units."""
    arms = ex.experiment_arms(pairs).select("exp_id", "exp_group").distinct()
    rows = arms.select("*", F.explode(F.sequence(F.lit(1), F.lit(reps))).alias("rep"))
    return rows.join(rs.poisson_bootstrap(units, reps, seed), ["exp_id", "exp_group", "rep"], "left")


def poisson_bootstrap(spark: SparkSession, root: str, reps: int = 2000, seed: int = 11) -> DataFrame:
    """Poisson-bootstrap replicates of pooled CTR per experiment arm."""
    units, pairs = _inputs(spark, root)
    return _replicates(units, pairs, reps, seed)


def bootstrap_diff(spark: SparkSession, root: str, reps: int = 2000, seed: int = 11) -> DataFrame:
    """Bootstrap difference of pooled CTR, treatment minus control, with a 95% interval."""
    units, pairs = _inputs(spark, root)
    return rs.bootstrap_diff(_replicates(units, pairs, reps, seed), ex.experiment_arms(pairs))


def bootstrap_histogram(spark: SparkSession, root: str, reps: int = 2000, seed: int = 11, bins: int = 50) -> DataFrame:
    """Histograms of the bootstrapped pooled CTR of both arms and of their difference."""
    units, pairs = _inputs(spark, root)
    return rs.bootstrap_histogram(materialize(_replicates(units, pairs, reps, seed)), ex.experiment_arms(pairs), bins)


def aa_pvalues(spark: SparkSession, root: str, reps: int = 10000, n: int = 500, seed: int = 3) -> DataFrame:
    """Welch p-values of repeated fixed-size samples from the two arms of the A/A pair."""
    units, pairs = _inputs(spark, root, (AA_PAIR,))
    return rs.aa_replicates(_armed(units, pairs, "ctr"), reps, n, seed, value="value")


def aa_histogram(spark: SparkSession, root: str, reps: int = 10000, n: int = 500, seed: int = 3, bins: int = 20) -> DataFrame:
    """Histogram of the A/A test's p-values, flat for a sound split."""
    return rs.p_value_histogram(aa_pvalues(spark, root, reps, n, seed), bins)


def aa_test_run(
    spark: SparkSession, root: str, reps: int = 10000, n: int = 500, seed: int = 3, out: str | None = None
) -> DataFrame:
    """A/A check: share of significant Welch tests over repeated samples of two identical arms.

    Writes ``p_values`` (one row per replicate) and ``arm_summary`` into the new folder ``out``.
    """
    out = out or run_dir(spark, "aa_test")
    units, pairs = _inputs(spark, root, (AA_PAIR,))
    stored(ex.arm_summary(units, pairs), f"{out}/arm_summary")
    pv = stored(rs.aa_replicates(_armed(units, pairs, "ctr"), reps, n, seed, value="value"), f"{out}/p_values")
    fpr = rs.aa_false_positive_rate(pv)
    return pairs.select("control_group", "treatment_group").crossJoin(fpr).select(
        "control_group", "treatment_group", F.col("reps").cast("long"), F.col("n").cast("long"), "fpr"
    )


def ab_test_run(spark: SparkSession, root: str, buckets: int = 50, alpha: float = 5.0, out: str | None = None) -> DataFrame:
    """A/B analysis of one experiment: Welch, Levene, Mann-Whitney, smoothed Welch and bucket tests.

    The description of the arms goes into the new folder ``out``: ``arm_summary``, ``ctr_histogram``,
    ``box_stats``, ``normality`` (on samples of 1,000 units) and ``bootstrap_diff``.
    """
    out = out or run_dir(spark, "ab_test")
    units, pairs = _inputs(spark, root, (AB_PAIR,))
    arm = ["exp_id", "exp_group"]
    stored(ex.arm_summary(units, pairs), f"{out}/arm_summary")
    stored(ex.ctr_histogram(units, pairs), f"{out}/ctr_histogram")
    stored(ex.box_stats(units), f"{out}/box_stats")
    stored(ht.shapiro_wilk(rs.fixed_size_sample(units.where("ctr is not null"), arm, 1000), "ctr", arm), f"{out}/normality")
    stored(rs.bootstrap_diff(_replicates(units, pairs), ex.experiment_arms(pairs)), f"{out}/bootstrap_diff")
    ctr = _armed(units, pairs, "ctr")
    cols = ["test", "statistic", "p_value", "n_control", "n_treatment"]
    welch = ht.welch_ttest(ctr, "value", ["exp_id"]).select(
        F.lit("welch_ctr").alias("test"), F.col("t").alias("statistic"), "p_value", "n_control", "n_treatment"
    )
    lev = ht.levene(ctr, "value", ["exp_id"]).select(
        F.lit("levene_ctr").alias("test"), F.col("w").alias("statistic"), "p_value", "n_control", "n_treatment"
    )
    mw = ht.mann_whitney(ctr, "value", ["exp_id"]).select(
        F.lit("mann_whitney_ctr").alias("test"), F.col("u").alias("statistic"), "p_value", "n_control", "n_treatment"
    )
    sm = ht.welch_ttest(_armed(ex.smoothed_ctr(units, alpha), pairs, "smoothed_ctr"), "value", ["exp_id"]).select(
        F.lit("welch_smoothed_ctr").alias("test"), F.col("t").alias("statistic"), "p_value", "n_control", "n_treatment"
    )
    bt = _bucket_tests(units, pairs, buckets).select(
        F.concat(F.col("test"), F.lit("_bucket")).alias("test"), "statistic", "p_value", "n_control", "n_treatment"
    )
    return welch.unionByName(lev).unionByName(mw).unionByName(sm).unionByName(bt).select(*cols)


def ab_modes_run(spark: SparkSession, root: str) -> DataFrame:
    """Two-humped CTR distributions explained: each arm's low and high CTR group by kind of user."""
    units = ex.profiled_units(tables.feed_actions(spark, root), tables.experiment_pairs(spark, root))
    return ex.mode_profiles(materialize(units))


def linearized_test_run(spark: SparkSession, root: str) -> DataFrame:
    """Welch on raw CTR and on linearized likes for the two linearization pairs."""
    units, pairs = _inputs(spark, root, LINEARIZED_PAIRS)
    t = ht.welch_ttest(_ctr_and_linearized(units, pairs), "value", ["exp_id", "metric"])
    return t.join(pairs.select("exp_id", "control_group", "treatment_group"), "exp_id").select(
        "exp_id", "control_group", "treatment_group", "metric", "t", "df", "p_value", "n_control", "n_treatment"
    )


def experiment_health_run(spark: SparkSession, root: str) -> DataFrame:
    """Whether each experiment can be trusted: equal arms, equal kinds of users, nobody in both, equal CTR before the start."""
    feed, pairs = tables.feed_actions(spark, root), tables.experiment_pairs(spark, root)
    units = materialize(ex.profiled_units(feed, pairs))
    checks = health.experiment_checks(units, ex.experiment_units(feed, health.period_before(pairs)), pairs)
    none = F.when(F.col("check_name") == "both_arms", F.lit(0.0))  # nobody is in both arms of an experiment without units
    return _every_experiment(checks, pairs, check_name=health.CHECKS).withColumn("statistic", F.coalesce("statistic", none))


USER_METRICS_SQL = """
WITH arms AS (
  SELECT exp_id, control_group AS exp_group, start_date, end_date FROM experiment_pairs
  UNION ALL SELECT exp_id, treatment_group, start_date, end_date FROM experiment_pairs)
SELECT a.exp_id, f.exp_group, f.user_id,
       COUNT(*) FILTER (WHERE f.action = 'like') AS likes,
       COUNT(*) FILTER (WHERE f.action = 'view') AS views,
       CASE WHEN COUNT(*) FILTER (WHERE f.action = 'view') = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE f.action = 'like') * 1.0 / COUNT(*) FILTER (WHERE f.action = 'view') END AS ctr
FROM feed_actions f JOIN arms a
  ON f.exp_group = a.exp_group AND CAST(f.time AS DATE) BETWEEN a.start_date AND a.end_date
GROUP BY 1, 2, 3
"""

GROUP_SUMMARY_SQL = """
WITH u AS (""" + USER_METRICS_SQL + """),
arms AS (SELECT DISTINCT exp_id, exp_group FROM (
  SELECT exp_id, control_group AS exp_group FROM experiment_pairs
  UNION ALL SELECT exp_id, treatment_group FROM experiment_pairs))
SELECT a.exp_id, a.exp_group, COUNT(u.user_id) AS users, COUNT(u.ctr) AS users_with_ctr,
       COALESCE(SUM(u.likes), 0)::BIGINT AS likes, COALESCE(SUM(u.views), 0)::BIGINT AS views,
       AVG(u.ctr) AS mean_user_ctr,
       CASE WHEN COALESCE(SUM(u.views), 0) = 0 THEN NULL ELSE SUM(u.likes) * 1.0 / SUM(u.views) END AS pooled_ctr
FROM arms a LEFT JOIN u ON u.exp_id = a.exp_id AND u.exp_group = a.exp_group
GROUP BY 1, 2
"""

SMOOTHED_CTR_SQL = """
WITH u AS (""" + USER_METRICS_SQL + """),
g AS (
  SELECT exp_id, exp_group, CASE WHEN SUM(views) = 0 THEN NULL ELSE SUM(likes) * 1.0 / SUM(views) END AS g
  FROM u GROUP BY 1, 2)
SELECT u.exp_id, u.exp_group, u.user_id, u.likes, u.views,
       CASE WHEN g.g IS NULL OR u.views + 5 * g.g = 0 THEN NULL
            ELSE (u.likes + 5 * g.g) / (u.views + 5 * g.g) END AS smoothed_ctr
FROM u JOIN g ON u.exp_id = g.exp_id AND u.exp_group = g.exp_group
"""

LINEARIZE_SQL = """
WITH u AS (""" + USER_METRICS_SQL + """),
c AS (
  SELECT p.exp_id, CASE WHEN SUM(u.views) = 0 THEN NULL ELSE SUM(u.likes) * 1.0 / SUM(u.views) END AS g
  FROM experiment_pairs p JOIN u ON u.exp_id = p.exp_id AND u.exp_group = p.control_group
  GROUP BY 1)
SELECT u.exp_id, u.exp_group, u.user_id, u.likes, u.views, u.likes - c.g * u.views AS linearized_likes
FROM u LEFT JOIN c ON u.exp_id = c.exp_id
"""

BOX_STATS_SQL = """
WITH u AS (""" + USER_METRICS_SQL + """),
v AS (SELECT exp_id, exp_group, ctr FROM u WHERE ctr IS NOT NULL),
q AS (
  SELECT exp_id, exp_group, COUNT(*) AS n, quantile_cont(ctr, 0.25) AS q1, quantile_cont(ctr, 0.5) AS median,
         quantile_cont(ctr, 0.75) AS q3
  FROM v GROUP BY 1, 2),
w AS (
  SELECT q.exp_id, q.exp_group,
         MIN(v.ctr) FILTER (WHERE v.ctr >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
         MAX(v.ctr) FILTER (WHERE v.ctr <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM q JOIN v ON q.exp_id = v.exp_id AND q.exp_group = v.exp_group GROUP BY 1, 2),
o AS (
  SELECT w.exp_id, w.exp_group, COUNT(*) FILTER (WHERE v.ctr < w.whisker_low OR v.ctr > w.whisker_high) AS outliers
  FROM w JOIN v ON w.exp_id = v.exp_id AND w.exp_group = v.exp_group GROUP BY 1, 2)
SELECT q.exp_id, q.exp_group, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high, o.outliers
FROM q JOIN w ON q.exp_id = w.exp_id AND q.exp_group = w.exp_group
JOIN o ON q.exp_id = o.exp_id AND q.exp_group = o.exp_group
"""

CTR_HISTOGRAM_SQL = """
WITH u AS (""" + USER_METRICS_SQL + """),
r AS (SELECT exp_id, MIN(ctr) AS lo, MAX(ctr) AS hi FROM u WHERE ctr IS NOT NULL GROUP BY 1),
arms AS (
  SELECT exp_id, control_group AS exp_group FROM experiment_pairs
  UNION SELECT exp_id, treatment_group FROM experiment_pairs),
grid AS (
  SELECT a.exp_id, a.exp_group, CAST(t.i AS INTEGER) AS bin, r.lo, r.hi,
         r.lo + t.i * ((r.hi - r.lo) / 50) AS bin_low, r.lo + (t.i + 1) * ((r.hi - r.lo) / 50) AS bin_high
  FROM arms a JOIN r ON a.exp_id = r.exp_id CROSS JOIN range(50) t(i))
SELECT g.exp_id, g.exp_group, g.bin, g.bin_low, g.bin_high,
       COUNT(u.ctr) AS users
FROM grid g LEFT JOIN u
  ON u.exp_id = g.exp_id AND u.exp_group = g.exp_group AND u.ctr IS NOT NULL
 AND CASE WHEN g.lo = g.hi THEN g.bin = 0
          ELSE u.ctr >= g.bin_low AND (u.ctr < g.bin_high OR g.bin = 49) END
GROUP BY 1, 2, 3, 4, 5
"""

AB_MODES_SQL = """
WITH arms AS (
  SELECT exp_id, control_group AS exp_group, start_date, end_date FROM experiment_pairs
  UNION ALL SELECT exp_id, treatment_group, start_date, end_date FROM experiment_pairs),
u AS (SELECT * FROM (""" + USER_METRICS_SQL + """) WHERE ctr IS NOT NULL),
sides AS (
  SELECT c.exp_id, c.exp_group, c.cut,
         SUM(u.likes) FILTER (WHERE u.ctr <= c.cut) / SUM(u.views) FILTER (WHERE u.ctr <= c.cut) AS pooled_low,
         SUM(u.likes) FILTER (WHERE u.ctr > c.cut) / SUM(u.views) FILTER (WHERE u.ctr > c.cut) AS pooled_high
  FROM (SELECT DISTINCT exp_id, exp_group, ctr AS cut FROM u) c JOIN u USING (exp_id, exp_group) GROUP BY 1, 2, 3),
errors AS (
  SELECT s.exp_id, s.exp_group, s.cut, s.pooled_low, s.pooled_high,
         SUM(u.views * (u.ctr - CASE WHEN u.ctr <= s.cut THEN s.pooled_low ELSE s.pooled_high END) ** 2) AS e
  FROM sides s JOIN u USING (exp_id, exp_group) WHERE s.pooled_high IS NOT NULL GROUP BY 1, 2, 3, 4, 5),
best AS (
  SELECT * FROM errors QUALIFY e <= MIN(e) OVER (PARTITION BY exp_id, exp_group) * (1 + 1e-12)),
chosen AS (SELECT * FROM best QUALIFY ROW_NUMBER() OVER (PARTITION BY exp_id, exp_group ORDER BY cut) = 1),
latest AS (
  SELECT a.exp_id, f.exp_group, f.user_id, f.gender, f.age, f.country, f.os, f.source
  FROM feed_actions f JOIN arms a
    ON f.exp_group = a.exp_group AND CAST(f.time AS DATE) BETWEEN a.start_date AND a.end_date
  QUALIFY f.time = MAX(f.time) OVER (PARTITION BY a.exp_id, f.exp_group, f.user_id)),
profile AS (
  SELECT exp_id, exp_group, user_id, MIN(gender)::VARCHAR AS gender, MIN(age)::VARCHAR AS age,
         MIN(country) AS country, MIN(os) AS os, MIN(source) AS source
  FROM latest GROUP BY 1, 2, 3),
levels AS (
  SELECT exp_id, exp_group, user_id, unnest(['gender', 'age', 'country', 'os', 'source']) AS dimension,
         COALESCE(unnest([gender, age, country, os, source]), '') AS level
  FROM profile)
SELECT l.exp_id, l.exp_group, l.dimension, l.level, c.cut, c.pooled_low, c.pooled_high,
       COUNT(*) FILTER (WHERE u.ctr <= c.cut) AS users_low, COUNT(*) FILTER (WHERE u.ctr > c.cut) AS users_high
FROM levels l JOIN u USING (exp_id, exp_group, user_id) JOIN chosen c USING (exp_id, exp_group)
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

# Without p-values, which SQL cannot express.
EXPERIMENT_HEALTH_SQL = """
WITH arms AS (
  SELECT exp_id, 'c' AS arm, control_group AS exp_group, start_date, end_date FROM experiment_pairs
  UNION ALL SELECT exp_id, 't', treatment_group, start_date, end_date FROM experiment_pairs),
e AS (SELECT a.exp_id, a.arm, f.* FROM feed_actions f JOIN arms a ON f.exp_group = a.exp_group AND f.time::DATE BETWEEN a.start_date AND a.end_date),
u AS (
  SELECT exp_id, arm, user_id,
         {first} FROM e GROUP BY 1, 2, 3),
n AS (SELECT p.exp_id, COUNT(u.user_id) FILTER (WHERE arm = 'c') AS nc, COUNT(u.user_id) FILTER (WHERE arm = 't') AS nt FROM experiment_pairs p LEFT JOIN u ON u.exp_id = p.exp_id GROUP BY 1),
l AS ({levels}),
x AS (SELECT exp_id, dim, level, COUNT(*) FILTER (WHERE arm = 'c') AS c, COUNT(*) FILTER (WHERE arm = 't') AS t FROM l GROUP BY 1, 2, 3),
q AS (SELECT exp_id, dim, COUNT(*) AS k, SUM(pow(c - (c + t) * nc / (nc + nt), 2) / nullif((c + t) * nc / (nc + nt), 0) + pow(t - (c + t) * nt / (nc + nt), 2) / nullif((c + t) * nt / (nc + nt), 0)) AS chi
      FROM x JOIN n USING (exp_id) GROUP BY 1, 2),
b AS (
  SELECT a.exp_id, a.arm, f.user_id, COUNT(*) FILTER (WHERE action = 'like') / nullif(COUNT(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM feed_actions f JOIN arms a ON f.exp_group = a.exp_group AND f.time::DATE BETWEEN a.start_date - (a.end_date - a.start_date + 1)::INTEGER AND a.start_date - 1 GROUP BY 1, 2, 3),
m AS (SELECT exp_id, COUNT(ctr) FILTER (WHERE arm = 'c') AS nc, COUNT(ctr) FILTER (WHERE arm = 't') AS nt, AVG(ctr) FILTER (WHERE arm = 'c') AS mc, AVG(ctr) FILTER (WHERE arm = 't') AS mt,
             VAR_SAMP(ctr) FILTER (WHERE arm = 'c') AS vc, VAR_SAMP(ctr) FILTER (WHERE arm = 't') AS vt FROM b GROUP BY 1)
SELECT exp_id, 'size' AS check_name, nc AS n_control, nt AS n_treatment, pow(nc - nt, 2) / nullif(nc + nt, 0) AS statistic FROM n
UNION ALL SELECT exp_id, 'both_arms', nc, nt, (SELECT COUNT(*) FROM (SELECT user_id FROM u WHERE u.exp_id = n.exp_id GROUP BY 1 HAVING COUNT(DISTINCT arm) = 2)) FROM n
UNION ALL SELECT n.exp_id, d.dim, nc, nt, CASE WHEN k > 1 AND nc > 0 AND nt > 0 THEN chi END
FROM n CROSS JOIN (SELECT unnest({dims}) AS dim) d LEFT JOIN q ON q.exp_id = n.exp_id AND q.dim = d.dim
UNION ALL SELECT n.exp_id, 'ctr_before', COALESCE(m.nc, 0), COALESCE(m.nt, 0), CASE WHEN m.nc >= 2 AND m.nt >= 2 THEN (mc - mt) / nullif(sqrt(vc / m.nc + vt / m.nt), 0) END
FROM n LEFT JOIN m ON m.exp_id = n.exp_id
""".format(
    first=", ".join(f"first({c} ORDER BY time DESC, {c} NULLS LAST) AS {c}" for c in health.BALANCED),
    levels=" UNION ALL ".join(f"SELECT exp_id, arm, '{c}' AS dim, COALESCE({c}::VARCHAR, '') AS level FROM u" for c in health.BALANCED),
    dims=health.BALANCED,
)

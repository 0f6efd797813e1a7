"""Whether an experiment can be trusted: arm sizes, kinds of users, users in both arms, CTR before the start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.distributions import chi_square_upper_tail
from feedlens.operators import hypothesis
from feedlens.operators.experiments import with_arm

BALANCED = ["gender", "country", "os", "source"]
CHECKS = ["size", *BALANCED, "both_arms", "ctr_before"]
COLUMNS = ["exp_id", "check_name", "n_control", "n_treatment", "statistic", "p_value"]


def period_before(pairs: DataFrame) -> DataFrame:
    """The experiments moved to the equally long range of dates that ends the day before their start."""
    days = F.datediff("end_date", "start_date") + 1
    return pairs.withColumns({"start_date": F.date_sub("start_date", days), "end_date": F.date_sub("start_date", 1)})


def _sizes_and_overlap(armed: DataFrame) -> DataFrame:
    users = armed.groupBy("exp_id", "user_id").agg(F.count_if("in_control").alias("c"), F.count_if(~F.col("in_control")).alias("t"))
    sizes = users.groupBy("exp_id").agg(
        F.sum("c").alias("n_control"), F.sum("t").alias("n_treatment"), F.count_if((F.col("c") > 0) & (F.col("t") > 0)).cast("double").alias("both")
    )
    gap = F.pow(F.col("n_control") - F.col("n_treatment"), F.lit(2)) / (F.col("n_control") + F.col("n_treatment"))
    checks = F.array(
        F.struct(F.lit("size").alias("check_name"), gap.alias("statistic"), chi_square_upper_tail(gap, F.lit(1)).alias("p_value")),
        F.struct(F.lit("both_arms").alias("check_name"), F.col("both").alias("statistic"), F.lit(None).cast("double").alias("p_value")),
    )
    return sizes.select("exp_id", "n_control", "n_treatment", F.inline(checks)).select(COLUMNS)


def _balance(armed: DataFrame) -> DataFrame:
    """Pearson's chi-square of arm against the level of each attribute; sums run over levels, not users."""
    levels = F.array(*[F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c).cast("string"), F.lit("")).alias("level")) for c in BALANCED])
    cells = armed.select("exp_id", "in_control", F.inline(levels)).groupBy("exp_id", "check_name", "level").agg(
        F.count_if("in_control").alias("c"), F.count_if(~F.col("in_control")).alias("t")
    )
    check = Window.partitionBy("exp_id", "check_name")
    cells = cells.withColumns({"n_control": F.sum("c").over(check), "n_treatment": F.sum("t").over(check)})
    both = F.col("c") + F.col("t")
    off = lambda seen, arm: F.try_divide(F.pow(seen - both * F.col(arm) / (F.col("n_control") + F.col("n_treatment")), F.lit(2)), both * F.col(arm) / (F.col("n_control") + F.col("n_treatment")))
    sums = cells.groupBy("exp_id", "check_name", "n_control", "n_treatment").agg(
        F.sum(off(F.col("c"), "n_control") + off(F.col("t"), "n_treatment")).alias("all"), F.count("*").alias("levels")
    )
    defined = (F.col("n_control") > 0) & (F.col("n_treatment") > 0) & (F.col("levels") > 1)
    sums = sums.withColumn("statistic", F.when(defined, F.col("all")))
    return sums.withColumn("p_value", chi_square_upper_tail(F.col("statistic"), F.col("levels") - 1)).select(COLUMNS)


def experiment_checks(units: DataFrame, before: DataFrame, pairs: DataFrame) -> DataFrame:
    """COLUMNS for every check of the experiments that have units.

    ``units`` is the table of ``profiled_units`` and is read twice; ``before`` are the units of ``period_before``.
    """
    armed = with_arm(units, pairs).withColumn("in_control", F.col("arm") == "control")
    earlier = hypothesis.welch_ttest(with_arm(before, pairs), "ctr", ["exp_id"])
    earlier = earlier.select("exp_id", F.lit("ctr_before").alias("check_name"), "n_control", "n_treatment", F.col("t").alias("statistic"), "p_value")
    return _sizes_and_overlap(armed).unionByName(_balance(armed)).unionByName(earlier)

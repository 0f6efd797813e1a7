"""Repeatable random draws: fixed-size samples, the Poisson bootstrap and A/A replicates.

Draws come from hashes of (seed, replicate, unit), never from ``rand()``, so a result does not
depend on how the data is partitioned or on which tasks had to be recomputed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from feedlens.functions.columns import ratio, uniform01
from feedlens.operators import experiments, hypothesis, order_stats


def fixed_size_sample(
    units: DataFrame, keys: Sequence[str], n: int, seed: int = 7, id_col: str = "user_id"
) -> DataFrame:
    """Exactly min(n, group size) rows per group, uniformly without replacement.

    Each row gets a uniform hash key of (seed, group, id); the n smallest keys form the sample.
    The selection runs through ``order_stats.bottom_k_by_key``, which never orders a whole group.
    """
    keyed = units.withColumn("_u", uniform01(F.lit(seed), *[F.col(k) for k in keys], F.col(id_col)))
    return order_stats.bottom_k_by_key(keyed, keys, "_u", n, tie=[id_col]).drop("_u")


def poisson_bootstrap(
    units: DataFrame, reps: int = 2000, seed: int = 11, keys: Sequence[str] = ("exp_id", "exp_group")
) -> DataFrame:
    """Pooled CTR per group and replicate with Poisson(1) weights per unit and replicate.

    The weights of k units with equal likes and views add up to one Poisson(k) weight, so units first
    collapse to distinct (likes, views) with their number, and the draws grow with those. Each such
    row seeds its own generator, which makes the replicates independent of partitioning. A task adds
    up its draws, so that only groups x reps rows shuffle again.
    """
    keys = list(keys)
    kinds = units.groupBy(*keys, "likes", "views").agg(F.count("*").alias("units"))
    group = T.StructType([units.schema[k] for k in keys])
    sums = T.StructType([*group.fields, *(T.StructField(c, T.LongType()) for c in ("rep", "wl", "wv"))])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for *key, likes, views, n in zip(*(c.to_pylist() for c in batch.columns)):
                words = hashlib.sha256(repr((seed, key, likes, views)).encode()).digest()
                weights = np.random.default_rng(np.frombuffer(words, "<u4")).poisson(n, reps)
                total = totals.setdefault(tuple(key), np.zeros((2, reps), np.int64))
                total += weights * np.array([[likes], [views]])
            if len(totals) > 500:
                yield from summed(totals)
                totals = {}
        yield from summed(totals)

    def summed(totals: dict[tuple, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for key, (wl, wv) in totals.items():
            named = [pa.array([k] * reps, type=to_arrow_type(f.dataType)) for k, f in zip(key, group.fields)]
            yield pa.RecordBatch.from_arrays([*named, pa.array(np.arange(1, reps + 1)), pa.array(wl), pa.array(wv)], sums.fieldNames())

    drawn = kinds.mapInArrow(draw, sums).groupBy(*keys, F.col("rep").cast("int").alias("rep"))
    return drawn.agg(ratio(F.sum("wl"), F.sum("wv")).alias("value"))


def bootstrap_diff(replicates: DataFrame, pairs_arms: DataFrame, level: float = 0.95) -> DataFrame:
    """Treatment minus control per replicate, then mean, percentile interval and zero check.

    ``pairs_arms`` maps (exp_id, exp_group) to arm. The interval uses linear-interpolated
    percentiles over the replicates of each experiment (bounded by the replicate count).
    """
    tagged = replicates.join(pairs_arms.select("exp_id", "exp_group", "arm"), ["exp_id", "exp_group"])
    per_rep = tagged.groupBy("exp_id", "rep").agg(
        (F.max(F.when(F.col("arm") == "treatment", F.col("value")))
         - F.max(F.when(F.col("arm") == "control", F.col("value")))).alias("diff")
    )
    lo_p, hi_p = (1 - level) / 2, 1 - (1 - level) / 2
    out = per_rep.groupBy("exp_id").agg(
        F.count(F.lit(1)).cast("int").alias("reps"),
        F.avg("diff").alias("mean_diff"),
        F.percentile("diff", [lo_p, hi_p]).alias("_q"),
    )
    lo, hi = F.col("_q")[0], F.col("_q")[1]
    return out.select(
        "exp_id", "reps", "mean_diff", lo.alias("lo"), hi.alias("hi"),
        ((lo <= 0) & (hi >= 0)).alias("contains_zero"),
    )


def bootstrap_histogram(replicates: DataFrame, pairs_arms: DataFrame, bins: int = 50) -> DataFrame:
    """Histograms of the replicates of both arms, on shared bins, and of their difference on its own.

    ``replicates`` is read several times and has a bounded number of rows per experiment; pass a stored table.
    """
    tagged = replicates.join(pairs_arms.select("exp_id", "exp_group", "arm"), ["exp_id", "exp_group"])
    arm = lambda name: F.max(F.when(F.col("arm") == name, F.col("value")))
    per_rep = tagged.groupBy("exp_id", "rep").agg(arm("control").alias("c"), arm("treatment").alias("t"))
    series = [("control", False, F.col("c")), ("treatment", False, F.col("t")), ("difference", True, F.col("t") - F.col("c"))]
    structs = [F.struct(F.lit(name).alias("series"), F.lit(own).alias("own"), v.alias("value")) for name, own, v in series]
    values = per_rep.select("exp_id", F.inline(F.array(*structs))).where("value is not null")
    return experiments.histogram(values, ["exp_id", "own"], values.select("exp_id", "own", "series"), bins, "reps").drop("own")


def number_units(units: DataFrame, keys: Sequence[str], id_col: str = "user_id", chunks: int = 256) -> DataFrame:
    """Dense 0-based index per group, in (hash chunk, id) order, without a window over a whole group."""
    keys = list(keys)
    chunked = units.withColumn("_chunk", F.pmod(F.xxhash64(F.col(id_col)), F.lit(chunks)).cast("int"))
    sizes = chunked.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_chunk", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(id_col)
    return (
        chunked.withColumn("_local", F.row_number().over(inside) - 1)
        .join(offsets, [*keys, "_chunk"])
        .withColumn("idx", F.col("_off") + F.col("_local"))
        .drop("_chunk", "_local", "_off")
    )


_DRAW_SCHEMA = T.StructType(
    [T.StructField("rep", T.IntegerType()), T.StructField("arm", T.StringType()), T.StructField("idx", T.LongType())]
)


def _draw_batches(seed: int):
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            reps, arms, idx = [], [], []
            for rep, arm, pop, n, arm_no in zip(b["rep"], b["arm"], b["pop"], b["n"], b["arm_no"]):
                rng = np.random.default_rng([seed, int(arm_no), int(rep)])
                chosen = rng.choice(int(pop), size=int(n), replace=False)
                reps.append(np.full(len(chosen), rep, dtype=np.int32))
                arms.append(np.full(len(chosen), arm, dtype=object))
                idx.append(chosen.astype(np.int64))
            if reps:
                yield pd.DataFrame({"rep": np.concatenate(reps), "arm": np.concatenate(arms), "idx": np.concatenate(idx)})

    return draw


def aa_replicates(
    values: DataFrame, reps: int = 10000, n: int = 500, seed: int = 3, value: str = "ctr"
) -> DataFrame:
    """Welch p-values of ``reps`` pairs of n-unit samples without replacement, one per arm.

    ``values`` has columns arm ('control' / 'treatment'), user_id and the value; NULL values
    are not part of the population. Units are numbered per arm; a pandas step draws n distinct
    indices per replicate and arm (numpy's generator seeded by (seed, arm, replicate)), and the
    draws are joined back to the numbered units, so the work is reps x n, not reps x population.
    """
    pop = values.where(F.col(value).isNotNull()).select("arm", "user_id", F.col(value).alias("x"))
    numbered = number_units(pop, ["arm"])
    sizes = numbered.groupBy("arm").agg(F.count(F.lit(1)).alias("pop"))
    smaller = sizes.agg(F.min("pop").alias("_min"))
    plan = (
        sizes.crossJoin(smaller)
        .withColumn("n", F.least(F.lit(n).cast("long"), F.col("_min")))
        .withColumn("arm_no", F.when(F.col("arm") == "control", 0).otherwise(1))
        .withColumn("rep", F.explode(F.sequence(F.lit(1), F.lit(reps))))
        .select("rep", "arm", "pop", "n", "arm_no")
    )
    slices = max(1, reps // 500)
    draws = plan.repartition(slices, "rep").mapInPandas(_draw_batches(seed), _DRAW_SCHEMA)
    # The draws (reps x n rows) come out of a pandas step whose size the planner cannot
    # estimate, and the numbered units grow with the data: join them with a shuffle, never a
    # broadcast of either side.
    drawn = draws.join(numbered.hint("merge"), ["arm", "idx"])
    xc = F.when(F.col("arm") == "control", F.col("x"))
    xt = F.when(F.col("arm") == "treatment", F.col("x"))
    both = drawn.groupBy("rep").agg(
        F.count(xc).alias("n"),
        F.avg(xc).alias("mean_control"),
        F.avg(xt).alias("mean_treatment"),
        F.var_samp(xc).alias("var_control"),
        F.var_samp(xt).alias("var_treatment"),
    )
    tt, dof, p = hypothesis.welch_from_moments(
        F.col("n"), F.col("n"), F.col("mean_control"), F.col("mean_treatment"),
        F.col("var_control"), F.col("var_treatment"),
    )
    return both.select(
        F.col("rep").cast("int").alias("rep"),
        F.col("n").cast("long").alias("n"),
        "mean_control", "mean_treatment", "var_control", "var_treatment",
        tt.alias("t"), dof.alias("df"), p.alias("p_value"),
    )


def aa_false_positive_rate(pvalues: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Share of replicates with p <= alpha, with the replicate count and sample size."""
    return pvalues.agg(
        F.count(F.lit(1)).alias("reps"),
        F.max("n").alias("n"),
        (F.count_if(F.col("p_value") <= alpha) / F.count(F.lit(1))).alias("fpr"),
    )


def p_value_histogram(pvalues: DataFrame, bins: int = 20) -> DataFrame:
    """Replicates per p-value bin (bin_low, bin_high], zero included in the first, with their share of all."""
    p, n = F.col("p_value"), float(bins)
    near = F.ceil(p * n) - 1
    # The product can round across an edge, so the edges as returned decide.
    exact = F.when(p > (near + 1) / n, near + 1).when(p <= near / n, near - 1).otherwise(near)
    counted = pvalues.where(p.isNotNull()).groupBy(F.greatest(F.lit(0), exact).cast("int").alias("bin")).agg(F.count("*").alias("reps"))
    grid = pvalues.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).join(counted, "bin", "left")
    total = F.sum("reps").over(Window.partitionBy(F.lit(0)))  # over the few bins
    return grid.select(
        "bin", (F.col("bin") / n).alias("bin_low"), ((F.col("bin") + 1) / n).alias("bin_high"),
        F.coalesce("reps", F.lit(0)).alias("reps"), F.when(total > 0, F.coalesce("reps", F.lit(0)) / total).alias("share"),
    )

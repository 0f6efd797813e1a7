"""Mixing sources to target weights by repeating each document a random number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.joins import join_measured

PART_RATE = 8.0  # a larger mean is the sum of draws with means up to this
STEPS = 60  # a draw with mean 8 exceeds 60 with a probability below 1e-30


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... for a mean of at most PART_RATE, as an array."""
    start = F.exp(-rate)
    state = F.struct(start.alias("p"), start.alias("total"), F.array(start).alias("steps"))

    def add(s: Column, k: Column) -> Column:
        p = s.p * rate / k
        return F.struct(p.alias("p"), (s.total + p).alias("total"), F.concat(s.steps, F.array(s.total + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), state, add, lambda s: s.steps)


def repetition_rates(docs: DataFrame, source: str, weights: dict[str | None, float] | None, total: float | None, flatten: float) -> DataFrame:
    """Per source the mean number of copies of a document, split into ``parts`` draws with common ``steps``."""
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        counts = counts.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(flatten)))
    else:
        table = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()] or [(None, 0.0)], "name string, weight double")
        counts = counts.join(table, F.col("source").cast("string").eqNullSafe(F.col("name")), "left").fillna(0.0, ["weight"])
    sums = counts.agg(F.sum("weight").alias("weights"), F.sum("n").alias("all"))
    rate = F.when(F.col("weights") > 0, F.col("weight") / F.col("weights") * (F.lit(total) if total else F.col("all")) / F.col("n")).otherwise(0.0)
    rates = counts.join(F.broadcast(sums)).select("source", rate.alias("rate")).withColumn("parts", F.greatest(F.ceil(F.col("rate") / PART_RATE), F.lit(1)))
    return rates.select(F.struct("source", "rate", "parts", poisson_steps(F.col("rate") / F.col("parts")).alias("steps")).alias("_mix"))


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float] | None = None, total: float | None = None, seed: int = 1, source: str = "source", flatten: float = 0.5
) -> DataFrame:
    """Documents repeated so that sources make up ``weights`` of about ``total`` rows, in random order.

    Each document appears a Poisson number of times whose mean is the rate its source needs; the number
    follows from a hash of seed, doc_id and text, so a rerun or a lost task gives the same rows.
    Without ``weights`` a source counts by its number of documents to the power ``flatten``; a source that
    ``weights`` leaves out is dropped; a null source is a source. ``total`` defaults to the number of
    input rows. The rows get a column ``copy`` (from 1; replaced if it exists). An empty table gives none.
    """
    rates = repetition_rates(docs, source, weights, total, flatten)
    drawn = join_measured(docs.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text")), rates, F.col(source).eqNullSafe(F.col("_mix.source")))

    def draw(part: Column) -> Column:
        u = F.shiftrightunsigned(F.xxhash64("_key", part), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("_mix.steps", lambda step: step <= u))

    copies = F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("_mix.parts")), F.lit(0), lambda n, part: n + draw(part))
    repeated = drawn.withColumn("_copies", copies).where("_copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    place = F.xxhash64("_key", "copy")
    return repeated.drop("_mix", "_copies").withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place", "_key")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, mixed so that large sources lose weight to small ones."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))

"""From raw documents to a training mix: quality rules, deduplication, decontamination, redaction, mixing.

Each stage takes (spark, docs, folder of tables) and returns documents with the columns it was given;
the last one adds ``copy``. ``run`` writes every stage's result and hands the written table on, so a
lost executor never sends work back further than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.decontamination import remove_contaminated
from feedlens.llm.mixing import mix_sources
from feedlens.llm.near_duplicates import keep_one_of_each
from feedlens.llm.quality import judge_documents
from feedlens.llm.secrets import find_secrets, redact
from feedlens.session import run_dir


def _beside(docs: DataFrame, used: list[str], work: Callable[[DataFrame], DataFrame], added: tuple[str, ...] = ()) -> DataFrame:
    """``work`` applied to the ``used`` columns with all others packed away, so that no name can clash.

    The result has the columns of ``docs`` and those ``added`` by ``work``, which replace their namesakes.
    """
    others = [c for c in docs.columns if c not in used]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(None).alias("none"))
    done = work(docs.select(*used, rest.alias("rest")))
    return done.select(*[F.col(c) if c in used else F.col("rest").getField(c).alias(c) for c in docs.columns if c not in added], *added)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject; null and empty texts are among them."""
    return _beside(docs, ["text", "source"], lambda d: judge_documents(d).where("quality.kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least 80% of its five-word shingles."""
    return _beside(docs, ["doc_id", "text"], lambda d: keep_one_of_each(d, shingle=5, similarity_pct=80))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a question of the ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _beside(docs, ["text"], lambda d: remove_contaminated(d, benchmark))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by their kind in angle brackets and brings ``n_chars`` up to date; all documents stay."""
    clean = _beside(docs, ["text"], lambda d: find_secrets(d).withColumn("text", redact(F.col("text"), F.col("secrets"))))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that large sources lose weight to small ones; shuffles them all."""
    return _beside(docs, ["doc_id", "text", "source"], mix_sources, ("copy",))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret redaction", secret_redaction),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

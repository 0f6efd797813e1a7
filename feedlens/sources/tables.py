"""Readers for the tables the jobs consume.

Every table lives at ``<root>/<name>.parquet`` (a file or a folder of part files). Readers
apply the declared schema, so column pruning and predicate pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def feed_actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_actions")


def message_actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "message_actions")


def alerts_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alerts_log")


def alert_owners(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_owners")


def alert_links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_links")


def experiment_pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "experiment_pairs")


def rollup_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rollup_history")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table; new part files under its folder become new micro-batches.

    A table stored as a single file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))

"""Session settings the jobs rely on, and the shared folder they write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "feedlens", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UTC wall clock, UI off)."""
    b = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (also used for reliable checkpoints).

    When the setting is absent on a local-mode session (a single machine, as in tests and
    notebooks), a fresh temporary folder is taken for the session instead; on a cluster the
    setting is required, since a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="feedlens-shared-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/feedlens/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back from there.

    Used where a job reads the same intermediate table from several branches: the expensive
    scan and aggregate behind it then run once, and the lineage is cut, so a lost executor
    does not send the recomputation back to the raw logs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROWS_PER_TASK = 3_000_000


def spread_by(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """``df`` dealt out by ``keys`` to all ``spark.sql.shuffle.partitions``, for a ``groupBy`` on them that follows.

    The adaptive planner merges other shuffles up to a size on disk. Rows that compress well are many
    times larger in the memory of a task that sorts or counts them; this number of partitions is kept.
    Where ``rows``, the most that ``df`` can have, come to more than ``ROWS_PER_TASK`` for each, there are more
    partitions, so that the memory of a task does not grow with the input.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, -(-rows // ROWS_PER_TASK)), *keys)

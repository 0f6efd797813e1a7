"""Sinks: a single CSV report file, a day-partitioned rollup target and a versioned alert log.

Paths come from the caller. Writes replace only what they own: the rollup writes its days'
partitions with dynamic partition overwrite, and the alert log adds numbered versions that
become visible as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.schemas import ALERT_LOG_KEY, ALERTS_LOG, DAILY_ROLLUP


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def write_csv_report(df: DataFrame, path: str) -> str:
    """Write a small ranked table as one CSV file with a header; returns the folder written."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)


class RollupTarget:
    """A daily rollup table stored as Parquet partitioned by ``event_date``.

    ``replace_days`` overwrites exactly the days present in the given rows and leaves every
    other partition untouched, so a rerun or retry of a day yields the same table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    LOADED = "_HISTORY_LOADED"

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def initialized(self) -> bool:
        return path_exists(self.spark, f"{self.path}/{self.LOADED}") or path_exists(self.spark, f"{self.path}/_SUCCESS")

    def initialize(self, rows: DataFrame) -> None:
        """Load existing rows (kept as they are, repeats included) into the target, once.

        The rows go in with dynamic partition overwrite, so a load that was cut off is simply
        redone over its own days; the marker written afterwards keeps later runs from loading
        the old rows again over days they have replaced since.
        """
        if self.initialized():
            return
        self.replace_days(rows)
        fs, _, jvm = _fs(self.spark, self.path)
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{self.LOADED}"), True).close()

    def replace_days(self, rows: DataFrame) -> None:
        (
            rows.select(*DAILY_ROLLUP.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date")
            .parquet(self.path)
        )

    def record_finished(self, run: str, day: dt.date) -> None:
        """Record that the load named ``run`` has written all days up to ``day``, as an empty marker file."""
        fs, _, jvm = _fs(self.spark, self.path)
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.path}/_FINISHED/{run}/{day.isoformat()}"), True).close()

    def finished_until(self, run: str) -> dt.date | None:
        fs, folder, _ = _fs(self.spark, f"{self.path}/_FINISHED/{run}")
        days = [dt.date.fromisoformat(f.getPath().getName()) for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return max(days, default=None)

    def read(self) -> DataFrame:
        df = self.spark.read.schema(DAILY_ROLLUP).parquet(self.path)
        return df.select(*DAILY_ROLLUP.fieldNames())

    def days(self) -> DataFrame:
        return self.read().select("event_date").distinct()


class AlertLog:
    """The alert log as numbered versions under one folder: full copies and appended parts.

    A full copy ``v=N`` holds the whole log; an appended part ``d=N`` holds only the rows one
    ``append`` added. A folder is visible once Spark's commit marker ``_SUCCESS`` exists in it.
    Readers take the newest visible full copy and every visible part numbered after it, so a
    write is seen entirely or not at all, and an append writes only its own rows instead of
    rewriting the log. New numbers come after every folder present, visible or not, so a write
    that was cut off (a lost executor, a killed job) never blocks the next one. ``append`` adds
    only rows whose key (time, slice, group_level, metric) is not logged yet, and writes a new
    full copy once ``parts_before_copy`` parts have piled up after the last one.
    """

    def __init__(self, spark: SparkSession, path: str, parts_before_copy: int = 96):
        self.spark, self.path = spark, path.rstrip("/")
        self.parts_before_copy = parts_before_copy

    def _folders(self) -> list[tuple[int, str, bool]]:
        """(number, kind, visible) of every version folder, in number order."""
        fs, p, jvm = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name[:2] in ("v=", "d=") and name[2:].isdigit():
                visible = bool(fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
                out.append((int(name[2:]), name[0], visible))
        return sorted(out)

    def _live(self) -> list[tuple[int, str]]:
        """The visible folders a reader combines: the newest full copy and the parts after it."""
        visible = [(n, k) for n, k, ok in self._folders() if ok]
        copies = [i for i, (_, k) in enumerate(visible) if k == "v"]
        return visible[copies[-1]:] if copies else visible

    def current_version(self) -> int | None:
        live = self._live()
        return live[-1][0] if live else None

    def _next_number(self) -> int:
        folders = self._folders()
        return (folders[-1][0] if folders else 0) + 1

    def _folder_path(self, n: int, kind: str) -> str:
        return f"{self.path}/{kind}={n:06d}"

    def read(self) -> DataFrame:
        live = self._live()
        if not live:
            return self.spark.createDataFrame([], ALERTS_LOG)
        paths = [self._folder_path(n, k) for n, k in live]
        return self.spark.read.schema(ALERTS_LOG).parquet(*paths).select(*ALERTS_LOG.fieldNames())

    def _write(self, rows: DataFrame, kind: str) -> int:
        n = self._next_number()
        rows.select(*ALERTS_LOG.fieldNames()).write.mode("error").parquet(self._folder_path(n, kind))
        return n

    def replace(self, rows: DataFrame) -> int:
        """Write ``rows`` as a new full copy of the log and return its number."""
        return self._write(rows, "v")

    def append(self, rows: DataFrame) -> int:
        """Add rows whose key is new as an appended part. Returns the new version number."""
        current = self.read()
        new = rows.select(*ALERTS_LOG.fieldNames()).dropDuplicates(ALERT_LOG_KEY).join(
            current.select(*ALERT_LOG_KEY), ALERT_LOG_KEY, "left_anti"
        )
        n = self._write(new, "d")
        if sum(1 for _, k in self._live() if k == "d") >= self.parts_before_copy:
            n = self.replace(self.read())
        return n

    def compact(self) -> int:
        """Replace the log by one row per key (rows sharing a key are identical copies)."""
        return self.replace(compact_alert_log(self.read()))


def compact_alert_log(log: DataFrame) -> DataFrame:
    """One row per (time, slice, group_level, metric); all columns kept unchanged."""
    return log.dropDuplicates(ALERT_LOG_KEY).select(*ALERTS_LOG.fieldNames())


def read_rollup(spark: SparkSession, path: str, day=None) -> DataFrame:
    df = spark.read.schema(DAILY_ROLLUP).parquet(path)
    if day is not None:
        df = df.where(F.col("event_date") == F.lit(day))
    return df.select(*DAILY_ROLLUP.fieldNames())

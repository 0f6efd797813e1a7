"""Alert bookkeeping: the cooldown recurrence, messages to deliver, chart series and incidents.

The cooldown is a recurrence (whether a candidate fires depends on which earlier ones fired), so it
cannot be a ``lag``. The sorted candidates of a series stream through a task that remembers only
when the series last fired, however long it stays in alert.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlens.functions.columns import bucket_start, epoch_micros, from_epoch_micros, ts_literal
from feedlens.operators.period import COOLDOWN_HOURS, THRESHOLD
from feedlens.sources.schemas import ALERT_LOG_KEY

SERIES = ["slice", "group_level", "metric"]


def meets_rule(threshold: float = THRESHOLD) -> F.Column:
    """Whether a logged evaluation's values call for an alert (before any cooldown)."""
    d0, d1, d7 = F.col("day_0_value"), F.col("day_1_value"), F.col("day_7_value")
    rule = (
        (F.col("day_1_diff") >= threshold)
        & (F.col("day_7_diff") >= threshold)
        & ((d0 < F.least(d1, d7)) | (d0 > F.greatest(d1, d7)))
    )
    return F.coalesce(rule, F.lit(False))


def log_candidates(log: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Distinct logged evaluations that meet the alert rule."""
    return log.dropDuplicates(ALERT_LOG_KEY).where(meets_rule(threshold)).select(*ALERT_LOG_KEY)


def apply_cooldown(
    cands: DataFrame, seeds: DataFrame | None = None, hours: int = COOLDOWN_HOURS, keys: list[str] = SERIES
) -> DataFrame:
    """``fired`` per candidate (keys..., time): fires unless a fired candidate of its series lies
    less than ``hours`` before it (full elapsed time). Suppressed candidates do not extend the quiet
    period. ``seeds`` (keys..., time) are earlier fired alerts that silence what follows them.
    """
    rows = cands.select(*keys, "time", F.lit(False).alias("seed"))
    if seeds is not None:
        rows = rows.unionByName(seeds.select(*keys, "time", F.lit(True).alias("seed")))
    quiet = pd.Timedelta(hours=hours)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, last = None, None
        for batch in batches:
            fired = []
            for *series, time, seed in batch.itertuples(index=False, name=None):
                if series != current:
                    current, last = series, None
                fired.append(last is None or time - last >= quiet)
                if seed or fired[-1]:
                    last = time
            yield batch.assign(fired=fired)[~batch["seed"]][["time", *keys, "fired"]]

    schema = ", ".join(["time timestamp_ntz", *[f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys], "fired boolean"])
    return rows.repartition(*keys).sortWithinPartitions(*keys, "time", "seed").mapInPandas(walk, schema)


def keep_deciding(candidates: DataFrame, hours: int = COOLDOWN_HOURS) -> DataFrame:
    """Cooldown decisions over a stream of candidates (series, time): new and changed ones, in update mode.

    The state of a series is the times of its candidates so far and which of them fired, nine bytes each. A new
    candidate is decided from the alert before it. One that arrives late may change later decisions, which
    are then returned again; one that is repeated changes nothing.
    """
    quiet = hours * 3_600_000_000

    def decide(series: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = dict(zip(*state.get)) if state.exists else {}
        added = {int(t) for batch in batches for t in batch["micros"]} - before.keys()
        if not added:
            return
        first, after, last = min(added), {}, None
        for t in sorted(before.keys() | added):
            after[t] = before[t] if t < first else last is None or t - last >= quiet
            last = t if after[t] else last
        state.update((list(after), list(after.values())))
        changed = {t: fired for t, fired in after.items() if before.get(t) != fired}
        yield pd.DataFrame({"micros": list(changed), "fired": list(changed.values())}).assign(**dict(zip(SERIES, series)))[["micros", *SERIES, "fired"]]

    decided = candidates.select(*SERIES, epoch_micros("time").alias("micros")).groupBy(*SERIES).applyInPandasWithState(
        decide, f"micros long, {', '.join(f'{c} string' for c in SERIES)}, fired boolean", "times array<long>, fired array<boolean>", "update", GroupStateTimeout.NoTimeout
    )
    return decided.select(from_epoch_micros(F.col("micros")).alias("time"), *SERIES, "fired")


def cooldown_replay(log: DataFrame, hours: int = COOLDOWN_HOURS, threshold: float = THRESHOLD) -> DataFrame:
    """time, slice, group_level, metric, fired for every logged candidate alert."""
    return apply_cooldown(log_candidates(log, threshold), hours=hours).select("time", *SERIES, "fired")


def period_outbox(log: DataFrame, owners: DataFrame, links: DataFrame) -> DataFrame:
    """One message per fired logged evaluation, with owners to tag and the dashboard link."""
    fired = log.where(F.col("is_alert") == 1).dropDuplicates(ALERT_LOG_KEY)
    metric_owner = owners.where(F.col("scope") == "metric").select(
        F.col("name").alias("metric"), F.col("owner").alias("metric_owner")
    )
    slice_owner = owners.where(F.col("scope") == "slice").select(
        F.col("name").alias("slice"), F.col("owner").alias("slice_owner")
    )
    j = (
        fired.join(metric_owner, "metric", "left")
        .join(slice_owner, "slice", "left")
        .join(links.select("slice", "metric", F.col("url").alias("link")), ["slice", "metric"], "left")
    )
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Metric "), F.col("metric_name"), F.lit(" deviates strongly from yesterday and a week ago")),
        F.when(F.col("slice") != "total", F.concat(F.lit("Slice "), F.col("slice"), F.lit(" = "), F.col("group_level"))),
        F.when(F.col("link").isNotNull(), F.concat(F.lit("Chart: "), F.col("link"))),
        F.when(F.col("metric_owner").isNotNull(), F.concat(F.col("metric_owner"), F.lit(", please check"))),
        F.when(F.col("slice_owner").isNotNull(), F.concat(F.col("slice_owner"), F.lit(", please check"))),
    )
    return j.select(
        "time", "slice", "group_level", "metric", "metric_name",
        F.col("day_0_value").alias("value"), "day_1_diff", "day_7_diff",
        "metric_owner", "slice_owner", "link", text.alias("text"),
    )


def comparison_series(sliced: DataFrame, fired: DataFrame, anchor: dt.datetime) -> DataFrame:
    """Bucket values of the fired series on the anchor's day (up to the anchor), one and seven
    days earlier, from 01:00. ``sliced`` is the long bucket table of ``period.sliced_metrics``.
    """
    day0 = anchor.date()
    days = [day0 - dt.timedelta(days=d) for d in (0, 1, 7)]
    d = F.to_date("ts")
    rows = sliced.where(
        d.isin(*days) & (F.hour("ts") >= 1) & ((d != F.lit(day0)) | (F.col("ts") <= ts_literal(anchor)))
    )
    chosen = rows.join(fired.select(*SERIES).distinct(), SERIES, "left_semi")
    return chosen.select(
        *SERIES, "ts", F.datediff(F.lit(day0), d).cast("int").alias("day_offset"), "value"
    )


def incidents(scores: DataFrame, log: DataFrame) -> DataFrame:
    """Runs of flagged quarter hours, each 15 minutes after the one before, with what happened in them.

    ``scores`` are the seasonal detector's verdicts. ``period_alerts`` counts the distinct fired
    evaluations of ``log`` from the first to the last quarter hour.
    """
    off = F.when(F.col("median") != 0, F.abs(1 - F.col("value") / F.col("median")) * 100)
    flagged = scores.where("is_alert").groupBy("ts").agg(F.collect_set("metric").alias("hit"), F.max(off).alias("off"))
    # Neighbours are 15 minutes apart and the next ones 30, so a gap of 16 joins just the neighbours.
    runs = flagged.groupBy(F.session_window("ts", "16 minutes")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("buckets"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit")))), ",").alias("metrics"),
        F.max("off").alias("max_deviation"),
    ).drop("session_window")
    fired = log.where("is_alert = 1").select(*ALERT_LOG_KEY).distinct().withColumn("quarter", bucket_start("time"))
    slots = runs.select("start_ts", "end_ts", F.explode(F.sequence("start_ts", "end_ts", F.expr("interval 15 minutes"))).alias("quarter"))
    meanwhile = slots.join(fired, "quarter").where("time <= end_ts").groupBy("start_ts").agg(F.count("*").alias("period_alerts"))
    return runs.join(meanwhile, "start_ts", "left").fillna(0, ["period_alerts"])

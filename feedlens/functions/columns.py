"""Scalar column expressions: time buckets, safe ratios, exact action predicates, hash buckets.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
BUCKET_MICROS = 15 * 60 * 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | dt.datetime) -> Column:
    """A wall-clock timestamp literal (no time zone)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def date_literal(value: str | dt.date) -> Column:
    return F.lit(dt.date.fromisoformat(str(value)[:10]))


def _epoch() -> Column:
    return F.expr(EPOCH)


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), col(c))


def from_epoch_micros(c: Column) -> Column:
    return F.timestamp_add("MICROSECOND", c, _epoch())


def bucket_start(c: str | Column, minutes: int = 15) -> Column:
    """Start of the ``minutes``-long bucket holding the timestamp (like a quarter-hour floor)."""
    micros = epoch_micros(c)
    return from_epoch_micros(micros - F.pmod(micros, F.lit(minutes * 60 * 1_000_000)))


def add_minutes(c: Column | str, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), col(c))


def hour_minute(c: str | Column) -> Column:
    """'HH:mm' of a timestamp."""
    return F.date_format(col(c), "HH:mm")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def is_action(name: str, column: str = "action") -> Column:
    """Exact match: odd case, padding, empty and NULL actions are neither views nor likes."""
    return F.col(column) == F.lit(name)


def count_action(name: str, column: str = "action") -> Column:
    return F.count_if(is_action(name, column))


# 2**64 mod 50 style correction: Spark's xxhash64 is signed, the bucket is of the unsigned value.
_SEED_ZERO_PREFIX = -365884300664092260
"""A long whose seed-42 XXH64 is 0, so chaining it first makes the next hash a seed-0 XXH64."""


def xxh64_seed0(c: str | Column) -> Column:
    """Seed-0 XXH64 of a column's binary form (a bigint hashes its 8 little-endian bytes), signed."""
    return F.xxhash64(F.lit(_SEED_ZERO_PREFIX).cast("long"), col(c))


def unsigned_mod(h: Column, buckets: int) -> Column:
    """(h as an unsigned 64-bit integer) mod buckets, for a signed long h."""
    wrap = (1 << 64) % buckets
    return F.pmod(F.pmod(h, F.lit(buckets)) + F.when(h < 0, F.lit(wrap)).otherwise(F.lit(0)), F.lit(buckets)).cast("int")


def hash_bucket(c: str | Column, buckets: int = 50) -> Column:
    """Stable bucket of an id: unsigned seed-0 XXH64 of its bytes, modulo ``buckets``."""
    return unsigned_mod(xxh64_seed0(col(c).cast("long")), buckets)


def uniform01(*parts: Column | str) -> Column:
    """A repeatable uniform draw in [0, 1) from the hash of the given columns.

    The value depends only on the inputs, never on partitioning or task order, so reruns and
    recomputed tasks see the same draws.
    """
    h = F.xxhash64(*[col(p) for p in parts])
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(2.0**-53)


def decimal_text(c: Column) -> Column:
    """Plain decimal text of a rounded double: 0.2083 -> '0.2083', 0.21 -> '0.21', 1 -> '1.0'."""
    plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,10)").cast("string"), "0+$", ""), "\\.$", ".0")
    return F.when(c.isNull(), F.lit("null")).otherwise(plain)


def int_text(c: Column) -> Column:
    return F.coalesce(c.cast("long").cast("string"), F.lit("null"))


def newest_first(time: str) -> Column:
    """A number that falls as ``time`` grows, so that ``min`` over a struct led by it picks the latest row."""
    return F.expr(f"timestampdiff(MICROSECOND, `{time}`, TIMESTAMP_NTZ'2000-01-01 00:00:00')")

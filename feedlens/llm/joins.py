"""A join with a table whose size is only known once it has been computed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize

BROADCAST_ROWS = 500_000


def join_measured(rows: DataFrame, table: DataFrame, on: str | list[str] | Column, how: str = "inner", most: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``rows`` with ``table``, which is written first: up to ``most`` narrow rows are sent to
    every executor, so that ``rows`` stays where it is; a larger table is joined by a shuffle, in which
    the adaptive planner splits keys that hold many rows."""
    table = materialize(table)
    return rows.join(F.broadcast(table) if table.count() <= most else table, on, how)

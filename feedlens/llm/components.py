"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes of a component share the root.

    In each step every node moves to the smallest node next to it and the links follow, until none
    joins two different nodes. With ids in random order, as digests are, a constant share of the
    nodes goes in each step, so long chains take few steps too. Every step is a pre-aggregated
    group-by whose result is written, so a hub with many links is no burden for one task.
    """
    links = links.select("a", "b").where("a != b")
    roots = None
    while True:
        moves = materialize(
            links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))
        )
        if roots is None:
            roots = moves.select("node", F.col("to").alias("root"))
        else:
            roots = roots.join(moves.withColumnRenamed("node", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        left, right = moves.toDF("a", "x"), moves.toDF("b", "y")
        links = materialize(links.join(left, "a").join(right, "b").where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        if links.isEmpty():
            return materialize(roots)


def extended_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots``, a result of ``connected_components``, after further written ``links``; only these are contracted."""
    if links.isEmpty():
        return roots
    left, right = roots.toDF("a", "x"), roots.toDF("b", "y")
    between = links.join(left, "a", "left").join(right, "b", "left").select(F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b"))
    merged = connected_components(between)
    moved = roots.join(merged.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return materialize(moved.union(merged.join(roots, "node", "left_anti")))

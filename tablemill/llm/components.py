"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.storage import stored


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """Smallest reachable id for every node of ``edges`` (``a``, ``b``: long).

    Returns ``node`` and ``component``; ids without an edge do not appear.
    Each round links the larger neighbours of every node to its smallest one, then
    does the same among the smaller ones, which shrinks any graph to stars in
    a logarithmic number of rounds.  Minima are pre-aggregated and a hub's edges are
    spread by skew-join splitting, so one component may hold most of the nodes.
    """
    edges = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        after = stored(small.select("a", F.col("low").alias("b")).union(
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ).distinct(), job)
        # In a forest of stars no node is both a leaf and a centre, and no leaf has two centres.
        chained = after.select("b").intersect(after.select(F.col("a").alias("b")))
        shared = after.groupBy("a").count().where("count > 1").select("a")
        edges = after
        if chained.union(shared).isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())

"""Connected components of linked records, in few rounds also for long chains.

Links are reshaped in alternating steps until every record points straight at the smallest
record of its component: the large-star step moves each record's larger neighbours to its
smallest one, the small-star step does the same for its smaller neighbours. The number of
rounds grows with the logarithm of the longest chain. All steps are partial aggregates and
equi-joins on one row per record, and each round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strumline.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("_min"))
    target = F.least("_min", "high")
    return both.join(smallest, "high").where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), target.alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("_min"))
    moved = links.join(smallest, "high").where(F.col("low") > F.col("_min")).select(F.col("low").alias("high"), F.col("_min").alias("low"))
    return moved.unionByName(smallest.withColumnRenamed("_min", "low"))


def linked_components(links: DataFrame) -> DataFrame:
    """Components of a graph given by its links ``(a, b)``, of any type that can be ordered.

    Returns ``node`` and ``component``, the smallest node it is linked to directly or not.
    Nodes without a link to another node are not listed.
    """
    state = cut_lineage(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    seen = None
    while True:
        digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        now = tuple(state.agg(F.count(F.lit(1)), digest).first())
        if now == seen:
            break
        seen = now
        state = cut_lineage(_small_star(_large_star(state).distinct()).distinct())
    centres = state.select(F.col("low").alias("node")).distinct()
    return state.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of records that share attributes.

    ``edges`` has columns ``node`` (a struct that orders records) and ``attr`` (string).
    Returns ``node``, ``component`` (the smallest node of its component).
    """
    edges = cut_lineage(edges.select("node", "attr").distinct())
    first = edges.groupBy("attr").agg(F.min("node").alias("a"))
    found = linked_components(edges.join(first, "attr").select("a", F.col("node").alias("b")))
    return (
        edges.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    )

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node reachable) for every linked node.

    ``links`` has columns ``a`` and ``b``. Every round points each node's
    neighbours at the smallest node among them, first the larger neighbours,
    then the smaller ones, until the links form stars; the number of rounds
    grows with the logarithm of a component's size. Each step is a partial
    minimum and an equi-join, so a node with most of the links is split over
    tasks, and each round is kept in shared storage.
    """
    current = keep(
        links.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        .where("a != b")
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = current.df.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
        step = keep(_small_star(_large_star(current.df)), "links")
        current.release()
        current = step
    roots = current.df.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(current.df.select(F.col("b"), F.col("b")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around it (itself included)."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("other"))
    return larger.join(smallest, "a").select(
        F.col("other").alias("a"), F.col("least").alias("b")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(smallest.select("a", "least")).where("a != b").distinct()

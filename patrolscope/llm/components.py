"""Connected components of a table of links, by alternating star contractions.

Each round moves links towards the smallest node of a neighbourhood, so even a long
chain of links is a star after a logarithmic number of rounds. All of it is grouped
aggregation and joins; no component has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolscope.llm.storage import stored


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours (the larger ones, or else the smaller ones and itself) to its smallest."""
    if larger_only:
        around = links.union(links.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.where("a <> b").distinct()
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return moved.union(least).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; the root is the smallest node that can be reached.

    Nodes may be of any type that can be ordered. Repeated, reversed and looping links
    are allowed; links to null are ignored. No links give no rows.
    """
    links = links.select(F.col(links.columns[0]).alias("a"), F.col(links.columns[1]).alias("b"))
    nodes = stored(links.where("a is not null and b is not null").distinct(), "links")
    now, before = nodes.where("a <> b"), None
    while True:
        now = stored(_stars(_stars(now, larger_only=True), larger_only=False), "stars")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            break
        before = state
    every = nodes.select("a").union(nodes.select("b")).distinct()
    return every.join(now, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("root"))

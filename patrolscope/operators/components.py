"""Connected components of a table of links between numbered nodes.

Every node starts with the least number around it as its label. In each round it takes
the least label of its neighbours, and then the label that this label's node has, which
doubles the reach of a label from round to round. A label may come to stand for most
nodes, so the joins on labels split hot ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolscope.operators.joins import salted_left_join
from patrolscope.sources.sinks import scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is the least node that links lead to.

    The nodes are numbers. Links may repeat, in either direction, and a node may be
    linked to itself.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = scratch_table(both, "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component"))
    labels = scratch_table(labels, "labels")
    while True:
        near = salted_left_join(both, labels.withColumnRenamed("node", "b"), ["b"])
        least = near.groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        moved = labels.join(least, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("now"))
        onward = labels.select(F.col("node").alias("now"), F.col("component").alias("onward"))
        after = salted_left_join(moved, onward, ["now"]).select("node", "was", F.least("now", "onward").alias("component"))
        after = scratch_table(after, "labels")
        labels = after.select("node", "component")
        if after.where("was <> component").isEmpty():
            return labels

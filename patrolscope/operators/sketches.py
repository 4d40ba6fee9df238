"""Estimates that stay cheap at any size: distinct counts and frequent values.

``distinct_count_estimate`` keeps a HyperLogLog++ sketch per group, so it never
shuffles the distinct values themselves. Sketches drift for tiny groups, so groups
whose estimate is small are recounted exactly; their values are few by definition,
so that second pass moves little data.

``frequent_values`` counts every value with map-side partial aggregation, which for
a categorical column ships one row per value and task; the share threshold is
applied to the exact total from the same aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Groups whose sketch estimate is below this are recounted exactly.
EXACT_BELOW = 1_000


def distinct_count_estimate(
    df: DataFrame, by: str, values: list[Column], rsd: float = 0.02, name: str = "distinct_count",
    exact_below: int = EXACT_BELOW,
) -> DataFrame:
    """Distinct ``values`` per ``by`` group: a sketch estimate, exact for small groups."""
    key = F.struct(*values)
    # One row per group, kept in memory so both uses below share one sketch pass.
    est = df.groupBy(by).agg(F.approx_count_distinct(key, rsd).alias(name)).cache()
    small = est.where(F.col(name) < exact_below).select(F.col(by).alias("_k"))
    # No hint: adaptive execution broadcasts the group list when it measures it small
    # and shuffles otherwise, without an extra pass to size it up front.
    small_rows = df.join(small, F.col(by).eqNullSafe(F.col("_k")), "left_semi")
    exact = (
        small_rows.groupBy(by, key.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias(name))
    )
    large = est.where(F.col(name) >= exact_below)
    return large.unionByName(exact)


def frequent_values(df: DataFrame, col: str, share: float, name: str = "count", weight: str | None = None) -> DataFrame:
    """Non-NULL values of ``col`` held by at least ``share`` of all rows, with their counts.

    ``weight`` names a column of row counts, where rows were counted before.
    """
    counts = df.groupBy(col).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias(name))
    total = counts.agg(F.sum(name).alias("_total"))
    # One expression over the value, its count and the total: the optimizer keeps it
    # above the join, so both sides share one aggregation and the rows are read once.
    keep = F.when(F.col(col).isNull(), F.lit(False)).otherwise(F.col(name) >= F.lit(share) * F.col("_total"))
    return counts.crossJoin(F.broadcast(total)).where(keep).drop("_total")

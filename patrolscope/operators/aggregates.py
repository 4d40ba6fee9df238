"""Counting and averaging operators.

Means of distances are kept exact: distances are whole metres, sums are 64-bit
integers, and the mean is rounded half up with integer division, so a result does
not depend on how rows were split over partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys, name: str = "incident_count") -> DataFrame:
    """Row count per key; keys without rows are absent and NULL is a key of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_counts_by(df: DataFrame, *keys, count_col: str = "n", name: str = "incident_count") -> DataFrame:
    """Re-aggregates pre-counted rows."""
    return df.groupBy(*keys).agg(F.sum(count_col).cast("bigint").alias(name))


def mean_km_half_up(sum_metres: str, n: str) -> Column:
    """Mean of whole-metre distances in km, rounded half up to the metre; NULL if ``n`` is 0.

    ``(2*sum + n) div (2*n)`` is the mean rounded half up, in exact decimal integer
    arithmetic; ``sum_metres`` and ``n`` name columns.
    """
    total = f"CAST(`{sum_metres}` AS DECIMAL(38,0))"
    rounded = F.expr(f"(2 * {total} + `{n}`) div (2 * `{n}`)")
    return F.when(F.col(n) > 0, rounded.cast("double") / F.lit(1000.0))


def distance_summary(df: DataFrame, by, metres: str = "metres", weight: str | None = None) -> DataFrame:
    """Row count and mean distance per group.

    ``incident_count`` counts every row, NULL distances included; the mean is over
    non-NULL distances. ``weight`` names a column of pre-aggregated row counts.
    """
    w = F.col(weight) if weight else F.lit(1)
    m = F.col(metres)
    grouped = df.groupBy(*([by] if isinstance(by, str) else by)).agg(
        F.sum(w).cast("bigint").alias("incident_count"),
        F.sum(F.when(m.isNotNull(), w)).cast("bigint").alias("_n"),
        F.sum(m * w).cast("bigint").alias("_sum"),
    )
    return grouped.withColumn("avg_distance_km", mean_km_half_up("_sum", "_n")).drop("_n", "_sum")


def weighted_quantiles(
    df: DataFrame, by: str, value: str, weight: str, quantiles: dict[str, float], total: str | None = None
) -> DataFrame:
    """Per group, for each ``name: q``, the smallest ``value`` with at least ``q`` of the
    group's weight at or below it; with ``total``, also the group's whole weight.

    Works on distinct (group, value) pairs, so it suits values with few distinct
    levels per group (whole-metre distances, ages): each group's window is small and
    the results are exact. All quantiles come from one aggregation, so the input is
    read once. Comparisons are in integers, with each ``q`` taken to six decimals.
    """
    scale = 1_000_000
    per_value = df.groupBy(by, value).agg(F.sum(weight).cast("bigint").alias("_w"))
    upto = Window.partitionBy(by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_value.withColumn("_cum", F.sum("_w").over(upto)).withColumn("_tot", F.sum("_w").over(Window.partitionBy(by)))
    aggs = [
        F.min(F.when(F.col("_cum") * F.lit(scale) >= F.col("_tot") * F.lit(int(round(q * scale))), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    if total:
        aggs.append(F.max("_tot").alias(total))
    return cum.groupBy(by).agg(*aggs)

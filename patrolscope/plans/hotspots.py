"""Cells of the map in which more happened than chance explains (Getis-Ord statistic)."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from patrolscope.functions.predicates import is_located

# A cell is a hundredth of a degree wide and high.
UNITS_PER_DEGREE, UNITS_PER_CELL = 10_000, 100
FALSE_ALARMS = 0.05


def _cell(c: str) -> Column:
    # Points have four decimals; rounding first keeps one on the border of two cells in the right one.
    return F.floor(F.round(F.col(c) * UNITS_PER_DEGREE) / UNITS_PER_CELL).cast("int")


@F.pandas_udf(DoubleType())
def _chance_above(z: pd.Series) -> pd.Series:
    """The chance that a standard normal value exceeds ``z``; 1 without one."""
    return z.map(lambda value: 1.0 if math.isnan(value) else math.erfc(value / math.sqrt(2)) / 2).astype(float)


def hotspot_cells(incidents: DataFrame, false_alarms: float = FALSE_ALARMS) -> DataFrame:
    """Per year and cell with incidents: how many, how far its neighbourhood stands out (``z``), and whether it is hot.

    ``z`` compares the reports in a cell and the eight around it with all cells of the
    year. Among the cells called hot, at most ``false_alarms`` are expected to be so by
    chance (Benjamini-Hochberg).
    """
    kept = incidents.where(is_located("lat", "lon") & F.col("date_occ").isNotNull())
    key = ["year", "cell_lat", "cell_lon"]
    reports = kept.select(F.year("date_occ").alias("year"), _cell("lat").alias("cell_lat"), _cell("lon").alias("cell_lon"), "dr_no").distinct()
    cells = reports.groupBy(key).agg(F.count("dr_no").alias("incident_count"))
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    spread = cells.withColumn("cell_lat", F.explode(F.transform(steps, lambda by: F.col("cell_lat") + by))).withColumn(
        "cell_lon", F.explode(F.transform(steps, lambda by: F.col("cell_lon") + by))
    )
    around = spread.groupBy(key).agg(F.sum("incident_count").alias("t"), F.count(F.lit(1)).alias("w"))
    count = F.col("incident_count").cast("decimal(19,0)")
    years = cells.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("incident_count").alias("total"), F.sum(count * count).alias("squares")
    )
    # Whole numbers throughout, so that a year with equal cells has a variance of exactly 0.
    n, w, t, total = (F.col(c) for c in ("n", "w", "t", "total"))
    spread_out = (n * F.col("squares") - total.cast("decimal(19,0)") * total).cast("double")
    lead = (t * n - total * w).cast("double")
    z = F.when((spread_out > 0) & (w < n), lead / F.sqrt(spread_out * (n * w - w * w) / (n - 1)))
    scored = cells.join(around, key).join(F.broadcast(years), "year").withColumn("z", z).withColumn("p", _chance_above("z"))
    ranked = scored.withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("year").orderBy("p")))
    limit = F.max(F.when(F.col("p") <= false_alarms * F.col("k") / n, F.col("p"))).over(Window.partitionBy("year"))
    return ranked.select(*key, "incident_count", "z", F.coalesce(F.col("p") <= limit, F.lit(False)).alias("is_hot"))

"""Forecasts of monthly incidents per patrol area, for planning staff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolscope.operators.aggregates import count_by

FORECAST_YEAR = 2019
# Years before the forecast year from which the course of a year is learned.
SEASON_YEARS = 3


def area_month_forecast(incidents: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Incidents forecast for each area and month of ``year`` from the years before, beside the actual ones.

    An area's total of the year before is spread over the months as all areas together
    spread theirs lately; a single area's months alone are too few to tell a season from
    chance. The forecast is the median of a Poisson count with that mean, which has the
    least absolute error. Areas are those with incidents before ``year``.
    """
    dated = incidents.where(F.col("area").isNotNull() & (F.col("date_occ") < F.lit(dt.date(year + 1, 1, 1))))
    counts = count_by(dated, "area", F.year("date_occ").alias("year"), F.month("date_occ").alias("month"), name="n")
    past = counts.where(F.col("year") < year)
    areas = past.groupBy("area").agg(F.sum(F.when(F.col("year") == year - 1, F.col("n")).otherwise(0)).alias("_level"))
    recent = past.where(F.col("year") >= year - SEASON_YEARS)
    season = recent.groupBy("month").agg(F.sum("n").alias("_month"))
    whole = recent.agg(F.sum("n").alias("_whole"))
    actual = counts.where(F.col("year") == year).select("area", "month", F.col("n").alias("_actual"))
    expected = F.coalesce(F.try_divide(F.col("_level") * F.col("_month"), F.col("_whole")), F.lit(0.0))
    return (
        areas.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(season, "month", "left")
        .crossJoin(F.broadcast(whole))
        .join(actual, ["area", "month"], "left")
        .select("area", "month", F.floor(expected + F.lit(1 / 3)).cast("double").alias("forecast"),
                F.coalesce("_actual", F.lit(0)).cast("bigint").alias("actual"))
    )

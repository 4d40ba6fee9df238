"""Calendar reports: incidents per month, the busiest months, reporting lag and arrival delay.

All take the typed incident table; those that only count also take its count sets (see
``shared_counts``). Each is one lazy plan: a scan pruned to the
columns used, a partial aggregation on the map side, and a shuffle of at most one
row per group per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolscope.operators.aggregates import sum_counts_by
from patrolscope.operators.joins import checked_broadcast
from patrolscope.operators.ranking import in_order, top_n_per_group
from patrolscope.plans.shared_counts import grouped
from patrolscope.plans.sql_fragments import date_sql, month_sql, year_sql


def monthly_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per (year, month) of occurrence; undated rows form one NULL group."""
    return grouped(incidents, ["year", "month"])


def busiest_months(incidents: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` months with the most incidents in each year, ranked, ties to the earlier month."""
    ranked = top_n_per_group(
        monthly_counts(incidents), "year", [F.col("incident_count").desc(), F.col("month").asc()], n
    )
    return ranked.select("year", "month", "incident_count", F.col("rank").cast("int")).transform(
        in_order,
        F.col("year").asc(), F.col("incident_count").desc(), F.col("rank").asc()
    )


# The busiest-months report as one statement over a named view of typed incidents.
BUSIEST_MONTHS_SPARK_SQL = """
FROM IDENTIFIER(:view)
|> AGGREGATE count(*) AS incident_count GROUP BY year(date_occ) AS year, month(date_occ) AS month
|> EXTEND CAST(row_number() OVER (PARTITION BY year ORDER BY incident_count DESC, month) AS INT) AS rank
|> WHERE rank <= :n
|> ORDER BY year, rank
"""


def busiest_months_sql(spark: SparkSession, incidents: DataFrame, n: int = 3, view: str = "typed_incidents") -> DataFrame:
    """The busiest-months report through SQL: registers ``incidents`` as ``view`` and queries it."""
    incidents.createOrReplaceTempView(view)
    return in_order(spark.sql(BUSIEST_MONTHS_SPARK_SQL, args={"view": view, "n": n}), "year", "rank")


def busiest_months_by_area(incidents: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest months of each (area, year)."""
    monthly = grouped(incidents, ["area", "year", "month"])
    ranked = top_n_per_group(
        monthly, ["area", "year"], [F.col("incident_count").desc(), F.col("month").asc()], n
    )
    return ranked.select("area", "year", "month", "incident_count", F.col("rank").cast("int"))


def report_lag_by_year(incidents: DataFrame) -> DataFrame:
    """Days from occurrence to report, per year of occurrence, over rows with both dates."""
    lags = grouped(incidents, ["year"], "lag_count", "lag_sum", "max_lag_days", "late_count")
    return lags.where(F.col("lag_count") > 0).select(
        "year", F.col("lag_count").alias("incident_count"), (F.col("lag_sum") / F.col("lag_count")).alias("avg_lag_days"),
        "max_lag_days", "late_count",
    )


def late_arrivals_by_year(incidents: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Whole days from the report date (midnight UTC) until the row landed, per report year.

    Computed from epoch seconds and epoch days, so the session time zone plays no part.
    """
    dated = incidents.where(F.col("date_rptd").isNotNull())
    delay = F.floor(
        (F.unix_seconds("loaded_at") - F.unix_date("date_rptd").cast("bigint") * 86400) / F.lit(86400)
    )
    return dated.groupBy(F.year("date_rptd").alias("year")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(delay > late_after_days, 1)).alias("late_count"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def monthly_counts_by_division(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Incidents per (division of the area's station, year, month).

    Rows are counted per (area, year, month) first, so only those counts meet the
    broadcast station table; a hot area costs one row per task, not all its rows.
    """
    per_area = grouped(incidents, ["area", "year", "month"])
    st = checked_broadcast(stations.select("station_id", "division"), what="stations")
    joined = per_area.join(st, F.col("area") == F.col("station_id"), "left")
    return sum_counts_by(joined, "division", "year", "month", count_col="incident_count")


_OCC = date_sql("date_occ")
_RPT = date_sql("date_rptd")

# DuckDB: incidents per (year, month) of occurrence.
MONTHLY_COUNTS_SQL = f"""
SELECT {year_sql(_OCC)} AS year, {month_sql(_OCC)} AS month, COUNT(*) AS incident_count
FROM incidents GROUP BY 1, 2
"""

# DuckDB: three busiest months per year of occurrence.
BUSIEST_MONTHS_SQL = f"""
WITH monthly AS ({MONTHLY_COUNTS_SQL}),
ranked AS (
  SELECT year, month, incident_count,
         CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY incident_count DESC, month ASC) AS INTEGER) AS rank
  FROM monthly)
SELECT year, month, incident_count, rank FROM ranked WHERE rank <= 3
ORDER BY year ASC NULLS FIRST, incident_count DESC, rank
"""

# DuckDB: three busiest months per (area, year).
BUSIEST_MONTHS_BY_AREA_SQL = f"""
WITH monthly AS (
  SELECT area, {year_sql(_OCC)} AS year, {month_sql(_OCC)} AS month, COUNT(*) AS incident_count
  FROM incidents GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY area, year ORDER BY incident_count DESC, month ASC) AS INTEGER) AS rank
  FROM monthly)
SELECT area, year, month, incident_count, rank FROM ranked WHERE rank <= 3
"""

# DuckDB: reporting lag per year of occurrence.
REPORT_LAG_BY_YEAR_SQL = f"""
WITH d AS (SELECT {_OCC} AS occ, {_RPT} AS rptd FROM incidents)
SELECT {year_sql('occ')} AS year, COUNT(*) AS incident_count,
       AVG(date_diff('day', occ, rptd)) AS avg_lag_days,
       CAST(MAX(date_diff('day', occ, rptd)) AS INTEGER) AS max_lag_days,
       COUNT(*) FILTER (WHERE date_diff('day', occ, rptd) > 30) AS late_count
FROM d WHERE occ IS NOT NULL AND rptd IS NOT NULL GROUP BY 1
"""

# DuckDB: arrival delay per report year.
LATE_ARRIVALS_BY_YEAR_SQL = f"""
WITH d AS (
  SELECT {_RPT} AS rptd, loaded_at FROM incidents),
e AS (
  SELECT rptd, CAST(floor((epoch(loaded_at) - epoch(CAST(rptd AS TIMESTAMP))) / 86400) AS BIGINT) AS delay
  FROM d WHERE rptd IS NOT NULL)
SELECT {year_sql('rptd')} AS year, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE delay > 30) AS late_count, CAST(MAX(delay) AS INTEGER) AS max_delay_days
FROM e GROUP BY 1
"""

# DuckDB: incidents per (division, year, month).
MONTHLY_COUNTS_BY_DIVISION_SQL = f"""
SELECT s.division, {year_sql(_OCC)} AS year, {month_sql(_OCC)} AS month, COUNT(*) AS incident_count
FROM incidents i LEFT JOIN stations s ON i.area = s.prec
GROUP BY 1, 2, 3
"""

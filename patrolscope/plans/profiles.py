"""Profiles of the incident table: per-area counts, victim descent and age, firearm share,
and sketch-based estimates that stay cheap at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolscope.functions.categories import decode_descent
from patrolscope.functions.predicates import has_known_age, is_located
from patrolscope.operators.aggregates import count_by, weighted_quantiles
from patrolscope.operators import sketches
from patrolscope.operators.ranking import top_n_per_group
from patrolscope.plans.shared_counts import grouped
from patrolscope.plans.sql_fragments import date_sql, descent_sql, hhmm_sql, year_sql


def dataset_profile(incidents: DataFrame) -> DataFrame:
    """One row per column of the typed table: position, name, short type and the row count.

    The column list comes from the schema and the row count from one aggregation,
    so the profile is a single pass that reads no column values.
    """
    fields = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(incidents.schema.fields)
    ]
    counted = incidents.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*fields)), "row_count")


def incidents_by_area(incidents: DataFrame) -> DataFrame:
    """Incidents per patrol area; NULL is an area of its own."""
    return grouped(incidents, ["area"])


def descent_counts(incidents: DataFrame) -> DataFrame:
    """Victims per decoded descent."""
    return grouped(incidents, ["descent"]).withColumnRenamed("incident_count", "victim_count")


def victim_age_by_descent(incidents: DataFrame) -> DataFrame:
    """Count, mean, least and greatest known victim age per decoded descent."""
    ages = grouped(incidents, ["descent"], "known_count", "age_sum", "min_age", "max_age").where(F.col("known_count") > 0)
    return ages.select(
        "descent", F.col("known_count").alias("victim_count"), (F.col("age_sum") / F.col("known_count")).alias("avg_age"),
        "min_age", "max_age",
    )


def firearm_share_by_area(incidents: DataFrame) -> DataFrame:
    """Incidents per area and the share of them with a firearm."""
    counts = grouped(incidents, ["area"], "incident_count", "firearm_count")
    return counts.withColumn("firearm_share", F.col("firearm_count") / F.col("incident_count"))


def approx_distinct_locations_by_area(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct located points per area; exact where an area has few points."""
    located = incidents.where(is_located("lat", "lon"))
    return sketches.distinct_count_estimate(
        located, "area", [F.col("lat"), F.col("lon")], rsd=rsd, name="distinct_points"
    )


def approx_victim_age_median_by_descent(incidents: DataFrame) -> DataFrame:
    """Victim count and median known age per decoded descent.

    Ages take about a hundred distinct values, so counting rows per (descent, age)
    with map-side partial aggregation and reading the median off the cumulative
    counts is as cheap as a sketch and exact: the median is the smallest age with
    at least half the rows at or below it.
    """
    known = incidents.where(has_known_age("vict_age")).select(
        decode_descent("vict_descent").alias("descent"), "vict_age", F.lit(1).alias("_w")
    )
    median = weighted_quantiles(known, "descent", "vict_age", "_w", {"_median": 0.5}, total="victim_count")
    return median.select("descent", "victim_count", F.col("_median").cast("double").alias("median_age"))


def approx_top_premises(incidents: DataFrame, share: float = 0.01) -> DataFrame:
    """Premises holding at least ``share`` of all incidents, with their counts."""
    return sketches.frequent_values(grouped(incidents, ["premis_desc"]), "premis_desc", share, name="est_count", weight="incident_count")


_DESCENT = descent_sql("vict_descent")

# DuckDB: incidents per area.
INCIDENTS_BY_AREA_SQL = "SELECT area, COUNT(*) AS incident_count FROM incidents GROUP BY 1"

# DuckDB: victims per decoded descent.
DESCENT_COUNTS_SQL = f"SELECT {_DESCENT} AS descent, COUNT(*) AS victim_count FROM incidents GROUP BY 1"

# DuckDB: known victim ages per decoded descent.
VICTIM_AGE_BY_DESCENT_SQL = f"""
SELECT {_DESCENT} AS descent, COUNT(*) AS victim_count, AVG(vict_age) AS avg_age,
       MIN(vict_age) AS min_age, MAX(vict_age) AS max_age
FROM incidents WHERE vict_age > 0 GROUP BY 1
"""

# DuckDB: firearm share per area.
FIREARM_SHARE_BY_AREA_SQL = """
SELECT area, COUNT(*) AS incident_count,
       COUNT(*) FILTER (WHERE weapon_used_cd >= 100 AND weapon_used_cd < 200) AS firearm_count,
       COUNT(*) FILTER (WHERE weapon_used_cd >= 100 AND weapon_used_cd < 200) / COUNT(*) AS firearm_share
FROM incidents GROUP BY 1
"""

# DuckDB: exact distinct located points per area (estimates must fall within 5%).
DISTINCT_LOCATIONS_BY_AREA_SQL = """
SELECT area, COUNT(DISTINCT (lat, lon)) AS distinct_points FROM incidents
WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 GROUP BY 1
"""

# DuckDB: premises with at least one percent of incidents, exact counts.
TOP_PREMISES_SQL = """
SELECT premis_desc, COUNT(*) AS est_count FROM incidents WHERE premis_desc IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM incidents)
"""

# DuckDB: exact lower median of known ages per descent.
VICTIM_AGE_MEDIAN_BY_DESCENT_SQL = f"""
SELECT {_DESCENT} AS descent, COUNT(*) AS victim_count,
       CAST(quantile_disc(vict_age, 0.5) AS DOUBLE) AS median_age
FROM incidents WHERE vict_age > 0 GROUP BY 1
"""


def hourly_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per hour of occurrence (0-23); times that are not a clock time give a NULL hour."""
    return grouped(incidents, ["hour"])


def arrest_share_by_area(incidents: DataFrame) -> DataFrame:
    """Per patrol area, incidents and the share whose case status records an arrest."""
    counts = grouped(incidents, ["area"], "incident_count", "arrest_count")
    return counts.withColumn("arrest_share", F.col("arrest_count") / F.col("incident_count"))


def top_crimes_per_year(incidents: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent crime codes of each year of occurrence, ties to the lower code."""
    counts = grouped(incidents, ["year", "crm_cd"]).where(F.col("crm_cd").isNotNull())
    ranked = top_n_per_group(counts, "year", [F.col("incident_count").desc(), F.col("crm_cd").asc()], n)
    return ranked.select("year", F.col("rank").cast("int"), "crm_cd", "incident_count")


def incidents_by_weapon_year(incidents: DataFrame) -> DataFrame:
    """Per year of occurrence: all incidents, and how many record a firearm, another weapon or no weapon.

    Every firearm code is a recorded weapon, so the other counts follow by subtraction.
    """
    counts = grouped(incidents, ["year"], "incident_count", "firearm_count", "weapon_count")
    return counts.select(
        "year", "incident_count", "firearm_count",
        (F.col("weapon_count") - F.col("firearm_count")).alias("other_weapon_count"),
        (F.col("incident_count") - F.col("weapon_count")).alias("no_weapon_count"),
    )


def repeat_locations(incidents: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` located points with the most incidents in each year of occurrence.

    Ties go to the smaller (lat, lon). Counts per (year, point) are aggregated on the
    map side first, so a point holding a large share of the rows costs one row per
    task; the ``rank <= n`` limit then keeps at most ``n`` rows per year per task.
    """
    counts = count_by(incidents.where(is_located()), F.year("date_occ").alias("year"), "lat", "lon")
    order = [F.col("incident_count").desc(), F.col("lat").asc(), F.col("lon").asc()]
    ranked = top_n_per_group(counts, "year", order, n)
    return ranked.select("year", F.col("rank").cast("int"), "lat", "lon", "incident_count")


# DuckDB: incidents per hour of occurrence.
HOURLY_COUNTS_SQL = f"""
WITH t AS (SELECT {hhmm_sql('time_occ')} AS t FROM incidents)
SELECT CASE WHEN t >= 0 AND t < 2400 AND t % 100 < 60 THEN CAST(t // 100 AS INTEGER) END AS hour,
       COUNT(*) AS incident_count
FROM t GROUP BY 1
"""

# DuckDB: arrests per area.
ARREST_SHARE_BY_AREA_SQL = """
SELECT area, COUNT(*) AS incident_count, COUNT(*) FILTER (WHERE status IN ('AA', 'JA')) AS arrest_count,
       COUNT(*) FILTER (WHERE status IN ('AA', 'JA')) / COUNT(*) AS arrest_share
FROM incidents GROUP BY 1
"""

# DuckDB: five most frequent crime codes per year of occurrence.
TOP_CRIMES_PER_YEAR_SQL = f"""
WITH c AS (
  SELECT {year_sql(date_sql('date_occ'))} AS year, crm_cd, COUNT(*) AS incident_count
  FROM incidents WHERE crm_cd IS NOT NULL GROUP BY 1, 2)
SELECT year, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY incident_count DESC, crm_cd ASC) AS INTEGER) AS rank,
       crm_cd, incident_count
FROM c QUALIFY rank <= 5
"""

# DuckDB: weapon mix per year of occurrence.
INCIDENTS_BY_WEAPON_YEAR_SQL = f"""
SELECT {year_sql(date_sql('date_occ'))} AS year, COUNT(*) AS incident_count,
       COUNT(*) FILTER (WHERE weapon_used_cd >= 100 AND weapon_used_cd < 200) AS firearm_count,
       COUNT(*) FILTER (WHERE weapon_used_cd IS NOT NULL
                        AND NOT (weapon_used_cd >= 100 AND weapon_used_cd < 200)) AS other_weapon_count,
       COUNT(*) FILTER (WHERE weapon_used_cd IS NULL) AS no_weapon_count
FROM incidents GROUP BY 1
"""

# DuckDB: ten busiest located points per year of occurrence.
REPEAT_LOCATIONS_SQL = f"""
WITH c AS (
  SELECT {year_sql(date_sql('date_occ'))} AS year, lat, lon, COUNT(*) AS incident_count
  FROM incidents WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 GROUP BY 1, 2, 3)
SELECT year, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY incident_count DESC, lat ASC, lon ASC) AS INTEGER) AS rank,
       lat, lon, incident_count
FROM c QUALIFY rank <= 10
"""

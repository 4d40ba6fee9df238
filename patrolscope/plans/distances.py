"""Distances from incidents to police stations: the station of their own area, the
nearest station, all pairs, and firearm hotspots.

Distances are WGS-84 geodesics in whole metres (half up), computed by a vectorised
Arrow UDF, the only Python step in these plans. Reports that only need counts and
means first count incidents per distinct (point, area, year), so the UDF runs once
per distinct point rather than once per incident, and a busy point costs one row
per task. The station table is small by nature; it is size-checked and broadcast,
so incidents are never shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolscope.functions.geodesic import geodesic_metres, metres_to_km
from patrolscope.functions.predicates import is_firearm, is_located
from patrolscope.operators import clustering
from patrolscope.operators.aggregates import distance_summary, weighted_quantiles
from patrolscope.operators.joins import (
    all_pairs,
    checked_broadcast,
    nearest_site,
    with_assigned_and_nearest,
    with_assigned_station,
)
from patrolscope.operators.ranking import argmin_per_group, in_order
from patrolscope.plans.sql_fragments import date_sql, geodesic_ctes, mean_km_sql, year_sql


def located_stations(stations: DataFrame) -> DataFrame:
    """Stations with both coordinates; only these can be measured to."""
    return stations.where(F.col("station_lat").isNotNull() & F.col("station_lon").isNotNull())


def firearm_incidents(incidents: DataFrame) -> DataFrame:
    """Located incidents with a firearm (weapon code 100-199), typed, all copies kept."""
    kept = incidents.where(is_firearm("weapon_used_cd") & is_located("lat", "lon"))
    return kept.select("dr_no", F.col("date_occ").alias("occurred_on"), "area", "weapon_used_cd", "lat", "lon")


def _assigned_metres(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Adds station_id, division and ``metres`` to the station of the row's area."""
    joined = with_assigned_station(df, stations)
    return joined.withColumn(
        "metres", geodesic_metres("lat", "lon", "station_lat", "station_lon")
    ).drop("station_lat", "station_lon")


def incident_assigned_distance(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Every located incident row with its area's station and the distance to it."""
    located = incidents.where(is_located("lat", "lon")).select("dr_no", "area", "lat", "lon")
    measured = _assigned_metres(located, stations)
    return measured.select("dr_no", "station_id", "division", metres_to_km(F.col("metres")).alias("distance_km"))


def _firearm_point_counts(incidents: DataFrame, *keys) -> DataFrame:
    """Located firearm incidents counted per (lat, lon, area, keys...)."""
    fire = firearm_incidents(incidents)
    return fire.groupBy("lat", "lon", "area", *keys).agg(F.count(F.lit(1)).alias("n"))


def assigned_distance_by(incidents: DataFrame, stations: DataFrame, by: str) -> DataFrame:
    """Firearm incidents and their mean distance to their own area's station, per ``by``.

    ``by`` is ``year``, ``division``, or a list such as ``["area", "year"]``.
    """
    keys = [by] if isinstance(by, str) else list(by)
    extra = [F.year("occurred_on").alias("year")] if "year" in keys else []
    counts = _firearm_point_counts(incidents, *extra)
    measured = _assigned_metres(counts, stations)
    return distance_summary(measured, keys, "metres", weight="n")


def assigned_distance_by_year(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per year of occurrence, firearm incidents and their mean distance to their own area's station."""
    return assigned_distance_by(incidents, stations, "year").transform(in_order, F.col("year").asc())


def assigned_distance_by_division(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per division, firearm incidents and their mean distance to their own area's station, most first."""
    return assigned_distance_by(incidents, stations, "division").transform(
        in_order,
        F.col("incident_count").desc(), F.col("division").asc()
    )


def distance_by_area_year(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per area and year, firearm incidents and their mean distance to their own area's station."""
    return assigned_distance_by(incidents, stations, ["area", "year"])


def _nearest_per_report(points: DataFrame, stations: DataFrame, keep: list[str]) -> DataFrame:
    """For each dr_no, the row whose nearest station is closest (ties: lower station id).

    The nearest-site search runs where the rows are; the only shuffle is the
    per-report reduction, which aggregates partially on the map side.
    """
    near = nearest_site(points, located_stations(stations)).where(F.col("nearest_id").isNotNull())
    return argmin_per_group(near, "dr_no", ["nearest_metres", "nearest_id"], keep)


def _with_division(df: DataFrame, stations: DataFrame, id_col: str) -> DataFrame:
    st = checked_broadcast(stations.select(F.col("station_id").alias("_sid"), "division"), what="stations")
    return df.join(st, F.col(id_col) == F.col("_sid"), "left").drop("_sid")


def incident_nearest_station(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per located report number, the nearest station and the distance to it."""
    located = incidents.where(is_located("lat", "lon")).select("dr_no", "lat", "lon")
    best = _nearest_per_report(located, stations, [])
    named = _with_division(best, stations, "nearest_id")
    return named.select(
        "dr_no",
        F.col("nearest_id").alias("station_id"),
        "division",
        metres_to_km(F.col("nearest_metres")).alias("distance_km"),
    )


def nearest_distance_by(incidents: DataFrame, stations: DataFrame, by: str) -> DataFrame:
    """Firearm incidents, once per report number, and their mean distance to the nearest station."""
    fire = firearm_incidents(incidents).select("dr_no", "lat", "lon", F.year("occurred_on").alias("year"))
    best = _nearest_per_report(fire, stations, ["year"])
    named = _with_division(best, stations, "nearest_id")
    return distance_summary(named, by, "nearest_metres")


def nearest_distance_by_year(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per year, firearm incidents (once per report number) and their mean distance to the nearest station."""
    return nearest_distance_by(incidents, stations, "year").transform(in_order, F.col("year").asc())


def nearest_distance_by_division(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per division of the nearest station, firearm incidents (once per report number) and their mean distance."""
    return nearest_distance_by(incidents, stations, "division").transform(
        in_order,
        F.col("incident_count").desc(), F.col("division").asc()
    )


def station_distance(incidents: DataFrame, stations: DataFrame, match: str = "assigned", by="year") -> DataFrame:
    """Firearm incidents and their mean distance per ``by``, to the own-area station
    (``match="assigned"``) or to the nearest station (``match="nearest"``)."""
    if match == "assigned":
        return assigned_distance_by(incidents, stations, by)
    if match == "nearest":
        return nearest_distance_by(incidents, stations, by)
    raise ValueError(f"match must be 'assigned' or 'nearest', not {match!r}")


def enrich_incidents(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Located incident rows with their own-area station, their nearest station and both distances."""
    located = incidents.where(is_located("lat", "lon")).select(
        "dr_no", F.col("date_occ").alias("occurred_on"), "area", "weapon_used_cd", "lat", "lon"
    )
    near = with_assigned_and_nearest(located, stations)
    return near.select(
        "dr_no",
        "occurred_on",
        "area",
        "weapon_used_cd",
        F.col("station_id").alias("assigned_id"),
        metres_to_km(F.col("metres")).alias("assigned_km"),
        "nearest_id",
        metres_to_km(F.col("nearest_metres")).alias("nearest_km"),
    )


def nearest_vs_assigned_by_division(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per assigned division, located incidents whose nearest station is another one."""
    sites = located_stations(stations)
    located = incidents.where(is_located("lat", "lon"))
    counts = located.groupBy("lat", "lon", "area").agg(F.count(F.lit(1)).alias("n"))
    served = counts.join(
        checked_broadcast(sites.select("station_id", "division"), what="stations"),
        F.col("area") == F.col("station_id"),
        "inner",
    )
    near = nearest_site(served, sites)
    grouped = near.groupBy("division").agg(
        F.sum("n").cast("bigint").alias("incident_count"),
        F.sum(F.when(F.col("nearest_id") != F.col("area"), F.col("n")).otherwise(0)).cast("bigint").alias("elsewhere_count"),
    )
    return grouped.withColumn("elsewhere_share", F.col("elsewhere_count") / F.col("incident_count"))


def station_workload_by_year(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per assigned station and year of occurrence: located incidents and the share nearer another station.

    Rows are counted per (point, area, year) before the nearest-station search, so the
    search runs once per distinct point and year, and a hot point costs one row per
    task. A semi join keeps areas that are a located station without copying rows.
    """
    sites = located_stations(stations)
    located = incidents.where(is_located("lat", "lon"))
    counts = located.groupBy("lat", "lon", "area", F.year("date_occ").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    served = counts.join(
        checked_broadcast(sites.select("station_id"), what="stations"), F.col("area") == F.col("station_id"), "left_semi"
    )
    near = nearest_site(served, sites)
    grouped = near.groupBy(F.col("area").alias("station_id"), "year").agg(
        F.sum("n").cast("bigint").alias("incident_count"),
        F.sum(F.when(F.col("nearest_id") != F.col("area"), F.col("n")).otherwise(0)).cast("bigint").alias("elsewhere_count"),
    )
    return grouped.withColumn("elsewhere_share", F.col("elsewhere_count") / F.col("incident_count"))


def station_closure_impact(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: the firearm incidents nearest to it, their mean distance, and that to the next station.

    The second mean tells how far those incidents would be from a station if this one
    closed. Incidents count once per report number, at their point closest to a station.
    """
    sites = located_stations(stations)
    near = nearest_site(firearm_incidents(incidents).select("dr_no", "lat", "lon"), sites)
    both = nearest_site(near, sites, other_than="nearest_id", out_id="next_id", out_metres="next_metres")
    measured = both.where(F.col("nearest_id").isNotNull())
    reports = argmin_per_group(measured, "dr_no", ["nearest_metres", "nearest_id", "next_metres"])
    per_station = reports.groupBy(F.col("nearest_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("_n"),
        (F.avg("nearest_metres") / 1000).alias("avg_distance_km"),
        (F.avg("next_metres") / 1000).alias("avg_next_km"),
    )
    return sites.select("station_id", "division").join(per_station, "station_id", "left").select(
        "station_id", "division", F.coalesce("_n", F.lit(0)).cast("bigint").alias("incident_count"), "avg_distance_km", "avg_next_km"
    )


def firearm_station_pairs(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Every located firearm incident row with every located station and their distance."""
    fire = firearm_incidents(incidents).select("dr_no", "lat", "lon")
    sites = located_stations(stations).select("station_id", "station_lat", "station_lon")
    pairs = all_pairs(fire, sites)
    return pairs.select(
        "dr_no",
        "station_id",
        metres_to_km(geodesic_metres("lat", "lon", "station_lat", "station_lon")).alias("distance_km"),
    )


def station_pair_distances(stations: DataFrame) -> DataFrame:
    """Distance between every ordered pair of located stations, each with itself included."""
    sites = located_stations(stations)
    a = sites.select(F.col("station_id").alias("from_station_id"), F.col("station_lat").alias("lat1"), F.col("station_lon").alias("lon1"))
    b = sites.select(F.col("station_id").alias("to_station_id"), F.col("station_lat").alias("lat2"), F.col("station_lon").alias("lon2"))
    pairs = all_pairs(a, b)
    return pairs.select(
        "from_station_id",
        "to_station_id",
        metres_to_km(geodesic_metres("lat1", "lon1", "lat2", "lon2")).alias("distance_km"),
    )


def approx_distance_quantiles_by_division(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Median and 90th-percentile distance of firearm incidents to their own station, per division.

    Rows without a station or station coordinates are left out. Quantiles are
    computed exactly from whole-metre counts, which is as cheap as a sketch here.
    """
    counts = _firearm_point_counts(incidents)
    measured = _assigned_metres(counts, stations).where(F.col("metres").isNotNull())
    q = weighted_quantiles(measured, "division", "metres", "n", {"_p50": 0.5, "_p90": 0.9}, total="row_count")
    return q.select(
        "division", "row_count", metres_to_km(F.col("_p50")).alias("p50_km"), metres_to_km(F.col("_p90")).alias("p90_km")
    )


def firearm_hotspot_centres(incidents: DataFrame, stations: DataFrame, max_rounds: int = clustering.MAX_ROUNDS) -> DataFrame:
    """Station points moved by k-means to the centres of the firearm incidents nearest them."""
    points = firearm_incidents(incidents).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    seeds = located_stations(stations).select(
        F.col("station_id").alias("id"), F.col("station_lat").alias("lat"), F.col("station_lon").alias("lon")
    )
    centres, assigned = clustering.lloyd(points, seeds, max_rounds)
    counts = assigned.groupBy("centre_id").agg(F.sum("n").cast("bigint").alias("point_count"))
    table = clustering.centres_frame(incidents.sparkSession, centres)
    return table.join(counts, table["id"] == counts["centre_id"], "left").select(
        F.col("id").alias("station_id"),
        F.coalesce(F.col("point_count"), F.lit(0)).cast("bigint").alias("point_count"),
        F.col("lat").alias("centre_lat"),
        F.col("lon").alias("centre_lon"),
    )


_LOCATED = "SELECT * FROM incidents WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0"
_FIREARM = f"{_LOCATED} AND weapon_used_cd >= 100 AND weapon_used_cd < 200"
_SITES = "SELECT prec, division, y, x FROM stations WHERE x IS NOT NULL AND y IS NOT NULL"
_YEAR = year_sql(date_sql("date_occ"))


def _assigned_sql(select: str, group: str) -> str:
    return f"""
WITH src AS (
  SELECT i.*, {_YEAR} AS year, s.prec AS station_id, s.division, s.y AS slat, s.x AS slon
  FROM ({_FIREARM}) i LEFT JOIN stations s ON i.area = s.prec),
{geodesic_ctes('src', 'lat', 'lon', 'slat', 'slon')}
SELECT {select}, COUNT(*) AS incident_count, {mean_km_sql('metres')} AS avg_distance_km
FROM g_out GROUP BY {group}
"""


def _nearest_rows_sql(rows: str) -> str:
    """CTEs ending in ``best``: each row of ``rows`` (with ``rid``) and its nearest located station."""
    return f"""
src AS (SELECT r.*, s.prec, s.division AS near_division, s.y AS slat, s.x AS slon
        FROM ({rows}) r CROSS JOIN ({_SITES}) s),
{geodesic_ctes('src', 'lat', 'lon', 'slat', 'slon')},
best AS (SELECT * FROM g_out QUALIFY ROW_NUMBER() OVER (PARTITION BY rid ORDER BY metres, prec) = 1)
"""


# DuckDB: firearm incidents and mean distance to the own-area station, per year.
ASSIGNED_DISTANCE_BY_YEAR_SQL = _assigned_sql("year", "year")
# DuckDB: the same per division of the own-area station.
ASSIGNED_DISTANCE_BY_DIVISION_SQL = _assigned_sql("division", "division")
# DuckDB: the same per area and year.
DISTANCE_BY_AREA_YEAR_SQL = _assigned_sql("area, year", "area, year")

_FIREARM_ROWS = f"SELECT ROW_NUMBER() OVER () AS rid, dr_no, {_YEAR} AS year, lat, lon FROM ({_FIREARM})"


def _nearest_summary_sql(key: str) -> str:
    return f"""
WITH {_nearest_rows_sql(_FIREARM_ROWS)},
per_report AS (SELECT * FROM best QUALIFY ROW_NUMBER() OVER (PARTITION BY dr_no ORDER BY metres, prec, year) = 1)
SELECT {key}, COUNT(*) AS incident_count, {mean_km_sql('metres')} AS avg_distance_km FROM per_report GROUP BY 1
"""


# DuckDB: firearm incidents once per report and mean distance to the nearest station, per year.
NEAREST_DISTANCE_BY_YEAR_SQL = _nearest_summary_sql("year")
# DuckDB: the same per division of the nearest station.
NEAREST_DISTANCE_BY_DIVISION_SQL = _nearest_summary_sql("near_division AS division")

# DuckDB: firearm incidents per nearest station, with the mean distance to it and to the next one.
STATION_CLOSURE_IMPACT_SQL = f"""
WITH src AS (
  SELECT i.rid, i.dr_no, i.lat, i.lon, s.prec, s.y AS slat, s.x AS slon FROM ({_FIREARM_ROWS}) i CROSS JOIN ({_SITES}) s),
{geodesic_ctes('src', 'lat', 'lon', 'slat', 'slon')},
two AS (
  SELECT *, lead(metres) OVER (PARTITION BY rid ORDER BY metres, prec) AS next_metres,
         row_number() OVER (PARTITION BY rid ORDER BY metres, prec) AS place FROM g_out),
per_report AS (
  SELECT * FROM two WHERE place = 1
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY metres, prec, next_metres) = 1)
SELECT s.prec AS station_id, s.division, COUNT(r.dr_no) AS incident_count,
       AVG(metres) / 1000 AS avg_distance_km, AVG(next_metres) / 1000 AS avg_next_km
FROM ({_SITES}) s LEFT JOIN per_report r ON r.prec = s.prec GROUP BY 1, 2
"""

# DuckDB: located firearm incidents.
FIREARM_INCIDENTS_SQL = f"""
SELECT dr_no, {date_sql('date_occ')} AS occurred_on, area, weapon_used_cd, lat, lon FROM ({_FIREARM})
"""

# DuckDB: every located incident with its own-area station and distance.
INCIDENT_ASSIGNED_DISTANCE_SQL = f"""
WITH src AS (
  SELECT i.dr_no, s.prec AS station_id, s.division, i.lat, i.lon, s.y AS slat, s.x AS slon
  FROM ({_LOCATED}) i LEFT JOIN stations s ON i.area = s.prec),
{geodesic_ctes('src', 'lat', 'lon', 'slat', 'slon')}
SELECT dr_no, station_id, division, metres / 1000.0 AS distance_km FROM g_out
"""

# DuckDB: per located report number, the nearest station and distance.
INCIDENT_NEAREST_STATION_SQL = f"""
WITH {_nearest_rows_sql(f"SELECT ROW_NUMBER() OVER () AS rid, dr_no, lat, lon FROM ({_LOCATED})")},
per_report AS (SELECT * FROM best QUALIFY ROW_NUMBER() OVER (PARTITION BY dr_no ORDER BY metres, prec) = 1)
SELECT dr_no, prec AS station_id, near_division AS division, metres / 1000.0 AS distance_km FROM per_report
"""

# DuckDB: every located firearm incident with every located station.
FIREARM_STATION_PAIRS_SQL = f"""
WITH src AS (SELECT i.dr_no, i.lat, i.lon, s.prec, s.y AS slat, s.x AS slon FROM ({_FIREARM}) i CROSS JOIN ({_SITES}) s),
{geodesic_ctes('src', 'lat', 'lon', 'slat', 'slon')}
SELECT dr_no, prec AS station_id, metres / 1000.0 AS distance_km FROM g_out
"""

# DuckDB: every ordered pair of located stations.
STATION_PAIR_DISTANCES_SQL = f"""
WITH src AS (SELECT a.prec AS from_station_id, b.prec AS to_station_id, a.y AS lat1, a.x AS lon1, b.y AS lat2, b.x AS lon2
             FROM ({_SITES}) a CROSS JOIN ({_SITES}) b),
{geodesic_ctes('src', 'lat1', 'lon1', 'lat2', 'lon2')}
SELECT from_station_id, to_station_id, metres / 1000.0 AS distance_km FROM g_out
"""

# DuckDB: located incidents with both stations and distances.
ENRICH_INCIDENTS_SQL = f"""
WITH rows AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM ({_LOCATED})),
{_nearest_rows_sql("SELECT rid, lat, lon FROM rows")},
asrc AS (SELECT r.rid, r.dr_no, {date_sql('r.date_occ')} AS occurred_on, r.area, r.weapon_used_cd, r.lat AS alat, r.lon AS alon,
                s.prec AS assigned_id, s.y AS aslat, s.x AS aslon
         FROM rows r LEFT JOIN stations s ON r.area = s.prec),
{geodesic_ctes('asrc', 'alat', 'alon', 'aslat', 'aslon', prefix='h')}
SELECT a.dr_no, a.occurred_on, a.area, a.weapon_used_cd, a.assigned_id, a.metres / 1000.0 AS assigned_km,
       b.prec AS nearest_id, b.metres / 1000.0 AS nearest_km
FROM h_out a LEFT JOIN best b ON a.rid = b.rid
"""

# DuckDB: per assigned division, located incidents nearer to another station.
NEAREST_VS_ASSIGNED_BY_DIVISION_SQL = f"""
WITH rows AS (
  SELECT ROW_NUMBER() OVER () AS rid, i.lat, i.lon, i.area, s.division AS own_division
  FROM ({_LOCATED}) i JOIN ({_SITES}) s ON i.area = s.prec),
{_nearest_rows_sql("SELECT * FROM rows")}
SELECT own_division AS division, COUNT(*) AS incident_count,
       COUNT(*) FILTER (WHERE prec <> area) AS elsewhere_count,
       COUNT(*) FILTER (WHERE prec <> area) / COUNT(*) AS elsewhere_share
FROM best GROUP BY 1
"""

# DuckDB: per assigned station and year, located incidents nearer to another station.
STATION_WORKLOAD_BY_YEAR_SQL = f"""
WITH rows AS (
  SELECT ROW_NUMBER() OVER () AS rid, lat, lon, area, {_YEAR} AS year
  FROM ({_LOCATED}) WHERE area IN (SELECT prec FROM ({_SITES}))),
{_nearest_rows_sql("SELECT * FROM rows")}
SELECT area AS station_id, year, COUNT(*) AS incident_count,
       COUNT(*) FILTER (WHERE prec <> area) AS elsewhere_count,
       COUNT(*) FILTER (WHERE prec <> area) / COUNT(*) AS elsewhere_share
FROM best GROUP BY 1, 2
"""

# DuckDB: exact median and 90th percentile of own-station distances per division.
DISTANCE_QUANTILES_BY_DIVISION_SQL = f"""
WITH src AS (
  SELECT s.division, i.lat, i.lon, s.y AS slat, s.x AS slon
  FROM ({_FIREARM}) i JOIN ({_SITES}) s ON i.area = s.prec),
{geodesic_ctes('src', 'lat', 'lon', 'slat', 'slon')},
d AS (SELECT division, metres, COUNT(*) AS w FROM g_out GROUP BY 1, 2),
c AS (SELECT *, SUM(w) OVER (PARTITION BY division ORDER BY metres) AS cum, SUM(w) OVER (PARTITION BY division) AS tot FROM d)
SELECT division, CAST(MAX(tot) AS BIGINT) AS row_count,
       MIN(metres) FILTER (WHERE cum * 1000000 >= tot * 500000) / 1000.0 AS p50_km,
       MIN(metres) FILTER (WHERE cum * 1000000 >= tot * 900000) / 1000.0 AS p90_km
FROM c GROUP BY 1
"""

"""Coordinates for incidents without any, from other reports at the same address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolscope.functions.predicates import is_located
from patrolscope.operators.joins import MAX_BROADCAST_ROWS, salted_left_join
from patrolscope.sources.sinks import scratch_table

_ADDRESS = ["_street", "_cross"]


def plain_address(c: str) -> Column:
    """Upper case, without white space at the ends and with single spaces inside; NULL counts as empty."""
    return F.trim(F.regexp_replace(F.upper(F.coalesce(F.col(c), F.lit(""))), r"\s+", " "))


def with_place_by_address(incidents: DataFrame) -> DataFrame:
    """The unlocated rows with ``place``: the point at which most reports from their address lie, and counts.

    ``place`` is a struct of lat, lon, point_count (reports at that point) and address_count
    (reports located at the address), or NULL. Ties go to the smaller lat, then lon.

    The incidents are read twice, once for the unlocated rows and once for the reports at
    their addresses. Both results are kept, so the joined rows can be used several times.
    """
    known = F.coalesce(is_located("lat", "lon"), F.lit(False))
    rows = incidents.withColumns({"_street": plain_address("location"), "_cross": plain_address("cross_street")})
    street = F.when(F.col("_street") != "", F.col("_street"))
    unlocated = scratch_table(rows.where(~known).withColumn("_street", street), "unlocated-incidents")
    wanted = unlocated.where(F.col("_street").isNotNull()).select(_ADDRESS).distinct()
    reports = rows.where(known)
    if wanted.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        reports = reports.join(F.broadcast(wanted), _ADDRESS, "left_semi")
    else:  # Counting them all is cheaper than a shuffle of all reports, and a busy address doesn't meet in one task.
        reports = reports.where(F.col("_street") != "")
    # One row per point and one per address, whose lat is NULL.
    point = [*_ADDRESS, "lat", "lon"]
    counts = reports.groupingSets([point, _ADDRESS], *point).agg(F.count_distinct("dr_no").alias("reports"))
    best = F.min(F.when(F.col("lat").isNotNull(), F.struct((-F.col("reports")).alias("fewer"), "lat", "lon")))
    total = F.max(F.when(F.col("lat").isNull(), F.col("reports")))
    place = F.struct(
        F.col("_best.lat").alias("lat"), F.col("_best.lon").alias("lon"),
        (-F.col("_best.fewer")).alias("point_count"), F.col("_total").alias("address_count"),
    )
    found = counts.groupBy(_ADDRESS).agg(best.alias("_best"), total.alias("_total")).select(*_ADDRESS, place.alias("place"))
    return salted_left_join(unlocated, scratch_table(found, "address-points"), _ADDRESS).drop(*_ADDRESS)


def placed_rows(found: DataFrame) -> DataFrame:
    """The incidents of ``with_place_by_address`` that got a point, in the incidents' own columns."""
    placed = found.where(F.col("place").isNotNull())
    return placed.withColumns({"lat": F.col("place.lat"), "lon": F.col("place.lon")}).drop("place")


def placement_report(found: DataFrame) -> DataFrame:
    """Each unlocated row's report number, point and how many reports speak for it."""
    counts = [F.coalesce(f"place.{c}", F.lit(0)).cast("bigint").alias(c) for c in ("address_count", "point_count")]
    return found.select("dr_no", F.col("place.lat").alias("lat"), F.col("place.lon").alias("lon"), *counts)


def place_unlocated_incidents(incidents: DataFrame) -> DataFrame:
    """A point for each unlocated incident, from the reports at its address."""
    return placement_report(with_place_by_address(incidents))


_CLEAN = "trim(regexp_replace(upper(coalesce({0}, '')), '\\s+', ' ', 'g'))"

# DuckDB: the point with the most reports at each unlocated incident's address.
PLACE_UNLOCATED_INCIDENTS_SQL = f"""
WITH rows AS (
  SELECT dr_no, lat, lon, {_CLEAN.format('location')} AS street, {_CLEAN.format('cross_street')} AS crossing,
    coalesce(lat <> 0 AND lon <> 0, false) AS located FROM incidents),
points AS (
  SELECT street, crossing, lat, lon, COUNT(DISTINCT dr_no) AS point_count FROM rows WHERE located AND street <> '' GROUP BY ALL),
best AS (
  SELECT * FROM points QUALIFY ROW_NUMBER() OVER (PARTITION BY street, crossing ORDER BY point_count DESC, lat, lon) = 1),
totals AS (SELECT street, crossing, COUNT(DISTINCT dr_no) AS address_count FROM rows WHERE located AND street <> '' GROUP BY ALL)
SELECT r.dr_no, b.lat, b.lon, coalesce(address_count, 0) AS address_count, coalesce(point_count, 0) AS point_count
FROM rows r LEFT JOIN best b USING (street, crossing) LEFT JOIN totals t USING (street, crossing)
WHERE NOT r.located
"""

"""Near repeats: crimes that are followed by another of their kind close by.

Only incidents of one crime in the same cell of place and time are compared, and each
is looked for in all cells that it can reach. Before they meet, incidents of one crime,
point and day become one row with the least and greatest report number: that tells
whether any of them is another report, however many a busy point has. What follows a
row is kept as one bit a week, so the pairs themselves are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolscope.functions.predicates import is_located
from patrolscope.plans.sql_fragments import date_sql, geodesic_ctes

NEAR_METRES, WEEKS = 200, 8
# A degree of latitude, or of longitude on the equator, is at least this long.
METRES_PER_DEGREE = 110_500.0
# Cells are as many times as wide as the greatest distance.
CELL_WIDTH = 3
# Nearer to a pole than a ring of this many cells, a band is one cell.
LEAST_COLUMNS = 16
# WGS-84: semi-major axis, squared eccentricity, and a mean radius to turn an arc into its chord.
_AXIS, _ECCENTRICITY, _RADIUS = 6_378_137.0, 0.0066943799901413165, 6_371_000.0
_WEEKS_PER_COLUMN = 62
_PLACE = ["crm_cd", "lat", "lon", "day"]


def _columns(band: Column, height: float) -> Column:
    """Cells round the globe in a band of latitude; each is wide enough even in the next band towards the pole."""
    farthest = F.least(F.lit(90.0), (F.abs(band + 0.5) + 1.5) * height)
    columns = F.floor(F.cos(F.radians(farthest)) * 360 / height)
    return F.when(columns < LEAST_COLUMNS, F.lit(1).cast("long")).otherwise(columns)


def _squared_metres(north: Column, east: Column, cosines: Column) -> Column:
    """Square of the straight line between two near points, from their degrees apart and the product of their latitudes' cosines."""
    flattened = 1 - _ECCENTRICITY * (1 - cosines)
    along = (1 - _ECCENTRICITY) / flattened * F.radians(north)
    return _AXIS * _AXIS / flattened * (along * along + 4 * cosines * F.pow(F.sin(F.radians(east / 2)), 2))


def close_by(places: DataFrame, others: DataFrame, metres: int, earliest: int, latest: int) -> DataFrame:
    """Each of ``places`` with those of ``others`` of its crime that are near, from ``earliest`` to ``latest`` days later.

    Both have crm_cd, lat, lon and day. The rows have the columns of ``places``, ``later``
    (the days between the two) and the further columns of ``others``, whose names differ.
    Whole metres count, rounded half up. Over distances this short the straight line
    through the earth tells the geodesic's length to well under a millimetre.

    Two incidents meet once, in the band and period of the other and the column of the
    place: places are copied to the bands and periods that they reach, others to the columns.
    """
    reach = (metres + 1) / METRES_PER_DEGREE
    height, length = CELL_WIDTH * reach, 2 * (latest - earliest + 1)
    further = [c for c in others.columns if c not in _PLACE]

    def both(value, low, high) -> Column:
        return F.explode(F.array_distinct(F.array(value(low), value(high))))

    def column(by: float) -> Column:
        return F.pmod(F.floor((F.col("lon") + 180) / 360 * F.col("_columns") + by), F.col("_columns"))

    here = (
        places.withColumn("_band", both(lambda by: F.floor((F.col("lat") + by) / height), -reach, reach))
        .withColumn("_period", both(lambda by: F.floor((F.col("day") + by) / length), earliest, latest))
        .withColumn("_columns", _columns(F.col("_band"), height)).withColumn("_column", column(0))
        .withColumn("_cosine", F.cos(F.radians("lat"))).withColumnRenamed("crm_cd", "_crime").drop("_columns")
    )
    # As these are never null, the join filters neither side before the shuffles, and tables made alike share theirs.
    band, period = (F.coalesce(F.floor(value), F.lit(0)) for value in (F.col("lat") / height, F.col("day") / length))
    there = (
        others.withColumn("_band", band).withColumn("_period", period)
        .withColumn("_columns", _columns(F.col("_band"), height)).withColumn("_column", both(column, -1 / CELL_WIDTH, 1 / CELL_WIDTH))
        .withColumn("_cosine2", F.cos(F.radians("lat")))
        .withColumnsRenamed({"crm_cd": "_crime", "lat": "_lat", "lon": "_lon", "day": "_day"}).drop("_columns")
    )
    chord = 2 * _RADIUS * math.sin((metres + 0.5) / (2 * _RADIUS))
    later, north, east = F.col("_day") - F.col("day"), F.col("lat") - F.col("_lat"), F.col("lon") - F.col("_lon")
    met = here.join(there.hint("merge"), ["_crime", "_band", "_column", "_period"]).where(
        later.between(earliest, latest) & (F.abs(north) <= reach)
        & (_squared_metres(north, east, F.col("_cosine") * F.col("_cosine2")) < chord * chord)
    )
    return met.withColumnRenamed("_crime", "crm_cd").select(*places.columns, later.alias("later"), *further)


def near_repeat_risk(incidents: DataFrame, metres: int = NEAR_METRES, weeks: int = WEEKS) -> DataFrame:
    """Per crime code and week: its reports, and how many have another one within ``metres`` that many weeks later."""
    kept = incidents.where(F.col("crm_cd").isNotNull() & F.col("date_occ").isNotNull() & is_located("lat", "lon"))
    events = kept.select("crm_cd", "dr_no", "lat", "lon", F.unix_date("date_occ").alias("day"))
    places = events.where("dr_no is not null").groupBy(_PLACE).agg(F.min("dr_no").alias("least"), F.max("dr_no").alias("most"))
    others = places.withColumnsRenamed({"least": "least2", "most": "most2"})
    near = close_by(places, others, metres, 1, 7 * weeks).withColumn("week", F.ceil(F.col("later") / 7).cast("int") - 1)
    # A single report may be one of the place's own, corrected to a later day; it repeats only the others there.
    own = (F.col("least2") == F.col("most2")) & F.col("least2").between(F.col("least"), F.col("most"))
    near = near.where(~(own & (F.col("least") == F.col("most")))).withColumn("own_week", F.when(own, F.col("week")))
    parts = range((weeks - 1) // _WEEKS_PER_COLUMN + 1)

    def bits(part: int) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("week") % _WEEKS_PER_COLUMN)
        return F.when(F.floor(F.col("week") / _WEEKS_PER_COLUMN) == part, bit).otherwise(F.lit(0).cast("long"))

    followed = near.groupBy(*_PLACE, "own_week").agg(
        F.min("least2").alias("least"), F.max("most2").alias("most"), *(F.bit_or(bits(part)).alias(f"weeks{part}") for part in parts)
    )
    by_another = F.col("dr_no").isNotNull() & (F.col("own_week").isNull() | (F.col("least") != F.col("dr_no")) | (F.col("most") != F.col("dr_no")))
    reports = events.join(followed, _PLACE, "left").groupBy("crm_cd", "dr_no").agg(
        *(F.bit_or(F.when(by_another, F.col(f"weeks{part}"))).alias(f"weeks{part}") for part in parts)
    )
    repeated = [
        F.coalesce(F.sum(F.getbit(f"weeks{week // _WEEKS_PER_COLUMN}", F.lit(week % _WEEKS_PER_COLUMN)).cast("long")), F.lit(0).cast("long"))
        for week in range(weeks)
    ]
    crimes = reports.groupBy("crm_cd").agg(F.count("dr_no").alias("incident_count"), F.array(*repeated).alias("repeated"))
    return crimes.select("crm_cd", "incident_count", F.posexplode("repeated").alias("week", "repeat_count")).select(
        "crm_cd", (F.col("week") + 1).alias("week"), "incident_count", "repeat_count",
        F.try_divide("repeat_count", "incident_count").alias("repeat_share"),
    )


# DuckDB: reports followed by another of the same crime within 200 m, per crime and week.
NEAR_REPEAT_RISK_SQL = f"""
WITH kept AS (
  SELECT DISTINCT crm_cd, dr_no, lat, lon, {date_sql('date_occ')} AS day FROM incidents
  WHERE crm_cd IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 AND {date_sql('date_occ')} IS NOT NULL),
src AS (
  SELECT a.crm_cd, a.dr_no, b.day - a.day AS later, a.lat, a.lon, b.lat AS lat2, b.lon AS lon2
  FROM kept a JOIN kept b ON a.crm_cd = b.crm_cd AND a.dr_no <> b.dr_no AND b.day - a.day BETWEEN 1 AND 56
    AND abs(a.lat - b.lat) < 0.01 AND abs(a.lon - b.lon) < 0.01),
{geodesic_ctes('src', 'lat', 'lon', 'lat2', 'lon2')},
repeats AS (
  SELECT crm_cd, CAST(ceil(later / 7) AS INTEGER) AS week, COUNT(DISTINCT dr_no) AS k
  FROM g_out WHERE (lat = lat2 AND lon = lon2) OR metres <= 200 GROUP BY 1, 2),
crimes AS (SELECT crm_cd, COUNT(DISTINCT dr_no) AS n FROM kept GROUP BY 1)
SELECT c.crm_cd, w.week, n AS incident_count, coalesce(k, 0) AS repeat_count, coalesce(k, 0) / n AS repeat_share
FROM crimes c CROSS JOIN (SELECT CAST(unnest(range(1, 9)) AS INTEGER) AS week) w
LEFT JOIN repeats r ON r.crm_cd = c.crm_cd AND r.week = w.week
"""

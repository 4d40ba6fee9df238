"""Areas of police stations redrawn so that every station serves equally many incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolscope.functions.geodesic import metres_to_km
from patrolscope.functions.predicates import is_located
from patrolscope.operators.fair_shares import MAX_SITES, fair_shares

_COLUMNS = "lat double, lon double, station_id int, incident_count long, distance_km double"


def balanced_station_areas(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Which station serves how many incidents of each point, at equal loads and almost the least total distance.

    A report number counts once per point. Incidents at one point may go to several
    stations. Stations without coordinates serve none; without any others there are no rows.
    """
    spark = incidents.sparkSession
    located = stations.where(F.col("station_lat").isNotNull() & F.col("station_lon").isNotNull())
    sites = located.select("station_id", "station_lat", "station_lon").distinct().limit(MAX_SITES + 1).collect()
    if not sites:
        return spark.createDataFrame([], _COLUMNS)
    sites = sorted(sites, key=lambda site: (site.station_id is None, *(value or 0 for value in site)))
    reports = incidents.where(is_located("lat", "lon")).select("dr_no", "lat", "lon").distinct()
    points = reports.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("weight"))
    ids = spark.createDataFrame([(at, site.station_id) for at, site in enumerate(sites)], "site int, station_id int")
    return fair_shares(points, [tuple(site)[1:] for site in sites]).join(F.broadcast(ids), "site").select(
        "lat", "lon", "station_id", F.col("count").alias("incident_count"), metres_to_km(F.col("metres")).alias("distance_km")
    )

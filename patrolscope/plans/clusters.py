"""Bursts of one crime close together in place and time, by density clustering.

Incidents of one crime, point and day have the same neighbours, so they are one place in
the search. Places meet in cells of place and time. Dense days that follow each other at a
point are one node of the graph, so only links between points are stored, not all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolscope.functions.predicates import is_located
from patrolscope.operators.components import connected_components
from patrolscope.plans.near_repeats import NEAR_METRES, close_by
from patrolscope.sources.sinks import scratch_table

NEAR_DAYS = 14
LEAST_REPORTS = 3
_PLACE = ["crm_cd", "lat", "lon", "day"]


def _dense_places(reports: DataFrame, places: DataFrame, metres: int, days: int, least: int) -> DataFrame:
    """The places that have, with those around them, at least ``least`` report numbers.

    A number that is at one place only can be counted there; only the others, mostly
    corrected reports, have to be told apart around each place.
    """
    numbered = reports.where("dr_no is not null")
    numbered = numbered.withColumn("times", F.count("*").over(Window.partitionBy("crm_cd", "dr_no")))
    single = numbered.where("times = 1").groupBy(_PLACE).agg(F.count("*").alias("reports")).withColumn("dr_no", F.lit(None).cast("long"))
    # A few of a place's reports are enough to tell whether those around it are many.
    order = Window.partitionBy(_PLACE).orderBy("dr_no")
    several = numbered.where("times > 1").withColumn("at", F.row_number().over(order)).where(F.col("at") <= least)
    several = several.select(*_PLACE, F.lit(1).cast("long").alias("reports"), F.col("dr_no").cast("long").alias("dr_no"))
    around = close_by(places, single.unionByName(several), metres, -days, days)
    numbers = around.groupBy("place", "dr_no").agg(F.sum("reports").alias("reports"))
    count = F.sum(F.when(F.col("dr_no").isNull(), F.col("reports")).otherwise(1))
    return numbers.groupBy("place").agg(count.alias("reports")).where(F.col("reports") >= least).select("place")


def clustered_reports(incidents: DataFrame, metres: int = NEAR_METRES, days: int = NEAR_DAYS, least: int = LEAST_REPORTS) -> DataFrame:
    """The reports of each cluster: cluster, crm_cd, dr_no, lat, lon and date_occ.

    An incident is dense if it and those of its crime within ``metres`` and ``days`` have
    at least ``least`` report numbers. Dense ones that are linked by dense neighbours make
    a cluster, with all of their neighbours. One that isn't dense may be in several.
    """
    kept = incidents.where(F.col("crm_cd").isNotNull() & F.col("date_occ").isNotNull() & is_located("lat", "lon"))
    reports = scratch_table(kept.select("crm_cd", "dr_no", "lat", "lon", F.unix_date("date_occ").alias("day")).distinct(), "reports")
    places = scratch_table(reports.select(_PLACE).distinct().withColumn("place", F.monotonically_increasing_id()), "places")
    dense = scratch_table(_dense_places(reports, places, metres, days, least), "dense-places")
    # Dense days of one crime at one point are linked while no gap is too long; such a run is named after its first place.
    in_order = Window.partitionBy("crm_cd", "lat", "lon").orderBy("day")
    first = F.col("day") - F.lag("day").over(in_order) <= days
    runs = places.join(dense, "place").withColumn("first", F.when(first, F.lit(None)).otherwise(F.col("place")))
    runs = scratch_table(runs.select(*_PLACE, "place", F.last("first", ignorenulls=True).over(in_order).alias("run")), "runs")
    near_runs = runs.select(*_PLACE, F.col("run").alias("b"))
    links = close_by(runs.select(*_PLACE, F.col("run").alias("a")), near_runs, metres, -days, days).select("a", "b").distinct()
    components = connected_components(links).withColumnRenamed("node", "run")
    beside = close_by(places.join(dense, "place", "left_anti"), near_runs.withColumnRenamed("b", "run"), metres, -days, days)
    members = runs.select("place", "run").union(beside.select("place", "run").distinct())
    members = members.join(components, "run").select("component", "place").distinct()
    found = members.join(places, "place").join(reports, _PLACE)
    return found.select(F.col("component").alias("cluster"), "crm_cd", "dr_no", "lat", "lon", F.date_from_unix_date("day").alias("date_occ"))


def cluster_summaries(reports: DataFrame) -> DataFrame:
    """One row per cluster: its crime, first and last day, report numbers and centre."""
    # A report that repeats with another date is one point of the centre.
    points = reports.groupBy("cluster", "crm_cd", "dr_no", "lat", "lon").agg(F.min("date_occ").alias("first"), F.max("date_occ").alias("last"))
    return points.groupBy("cluster", "crm_cd").agg(
        F.min("first").alias("first_day"), F.max("last").alias("last_day"), F.count_distinct("dr_no").alias("incident_count"),
        F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon"),
    ).drop("cluster")


def incident_clusters(incidents: DataFrame) -> DataFrame:
    """Clusters of the same crime within 200 m and 14 days: crime, days, number of reports and centre."""
    return cluster_summaries(clustered_reports(incidents))

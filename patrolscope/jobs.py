"""Runnable jobs: read the extracts of a source folder, build one report, write its table.

Every job has the signature ``job(spark, source_dir, output_dir=None) -> DataFrame``.
It adds the report as a new version of the Parquet table named after the job under
``output_dir`` (by default a ``patrolscope`` folder in the session's warehouse) and
returns the written rows. Most jobs also take ``more``: for an input such as geocodes or
incidents, the folder of a table to read beside it, such as ``complete_geocodes`` and
``place_unlocated_incidents`` write. Nothing is overwritten, so a job can be rerun after any
failure; ``sources.sinks.read_table`` reads the newest complete version.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolscope.plans import (
    calendar,
    clusters,
    day_parts,
    distances,
    forecast,
    hotspots,
    income_cohorts,
    level_shifts,
    method_codes,
    near_repeats,
    places,
    profiles,
    quality,
    station_areas,
    street_names,
)
from patrolscope.plans import enriched as enriched_plans
from patrolscope.plans import shared_counts
from patrolscope.plans import sql as sql_plans
from patrolscope.sources import catalog
from patrolscope.streaming import upsert
from patrolscope.sources.sinks import default_output_root, latest_version_path, read_table, table_path, write_table

# How each job obtains its inputs from a source folder.
LOADERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "incidents": catalog.incidents,
    "geocodes": catalog.geocodes,
    "income": catalog.income,
    "stations": catalog.stations,
    "raw_incidents": catalog.raw_incidents,
    "raw_geocodes": catalog.raw_geocodes,
    "raw_income": catalog.raw_income,
    "raw_stations": catalog.raw_stations,
}
EXTRACTS = ("incidents", "geocodes", "income", "stations")

# How many reports ``all_reports`` writes at a time.
REPORTS_AT_ONCE = 4
# Every report written by ``all_reports``: table name, builder and the inputs it reads.
ALL_REPORTS: list[tuple[str, Callable[..., DataFrame], tuple[str, ...]]] = []


def _write(spark: SparkSession, name: str, report: DataFrame, output_dir: str | None) -> DataFrame:
    """Writes ``report`` as the newest version of table ``name``; its Spark jobs carry the name."""
    root = output_dir or default_output_root(spark)
    context = spark.sparkContext
    previous = context.getLocalProperty("spark.job.description")
    context.setJobDescription(f"patrolscope {name}")
    try:
        return write_table(report, table_path(root, name))
    finally:
        context.setJobDescription(previous)


def _report_job(name: str, build: Callable[..., DataFrame], *inputs: str, doc: str | None = None):
    """A job that loads ``inputs``, applies ``build`` and writes table ``name``; ``all_reports`` writes it too."""
    if build is not _identity:
        ALL_REPORTS.append((name, build, inputs))

    def job(
        spark: SparkSession, source_dir: str, output_dir: str | None = None, more: dict[str, str] | None = None
    ) -> DataFrame:
        tables = {i: LOADERS[i](spark, source_dir) for i in inputs}
        for i, folder in (more or {}).items():
            tables[i] = tables[i].unionByName(read_table(spark, folder).select(tables[i].columns))
        return _write(spark, name, build(*tables.values()), output_dir)

    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = f"Writes the {name} table. {doc or build.__doc__ or ''}".strip()
    return job


def _identity(df: DataFrame) -> DataFrame:
    """The table as loaded and typed."""
    return df


# Typed tables.
load_incidents = _report_job(
    "incidents_typed", _identity, "incidents",
    doc="Every incident row, dates and time typed, other columns as read.",
)
load_income = _report_job("income_typed", _identity, "income", doc="Median income per ZIP, community and year as an int.")
load_geocodes = _report_job("geocodes_typed", _identity, "geocodes", doc="Point to five-digit ZIP, every row kept.")
load_stations = _report_job(
    "stations_typed", _identity, "stations", doc="Stations with named coordinates and their area as station_id."
)

# Calendar.
monthly_counts = _report_job("monthly_counts", calendar.monthly_counts, "incidents")
busiest_months = _report_job("busiest_months", calendar.busiest_months, "incidents")
busiest_months_sql = _report_job(
    "busiest_months_sql", lambda incidents: calendar.busiest_months_sql(incidents.sparkSession, incidents), "incidents",
    doc="The busiest months through one SQL statement over a named view.",
)
busiest_months_by_area = _report_job("busiest_months_by_area", calendar.busiest_months_by_area, "incidents")
report_lag_by_year = _report_job("report_lag_by_year", calendar.report_lag_by_year, "incidents")
late_arrivals_by_year = _report_job("late_arrivals_by_year", calendar.late_arrivals_by_year, "incidents")
monthly_counts_by_division = _report_job(
    "monthly_counts_by_division", calendar.monthly_counts_by_division, "incidents", "stations"
)
# Default statement of ``sql_over_incidents``: incidents per area and case status. It
# reads only columns that typing leaves unchanged, so it also runs, as reference SQL,
# over the raw extract.
DEFAULT_INCIDENT_SQL = (
    "SELECT area, status, COUNT(*) AS incident_count FROM incidents GROUP BY area, status"
)


def sql_over_incidents(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, sql: str = DEFAULT_INCIDENT_SQL,
    view: str = "incidents",
) -> DataFrame:
    """Writes the result of caller-supplied SQL over the typed incidents registered as ``view``."""
    report = sql_plans.sql_over_view(spark, sql, catalog.incidents(spark, source_dir), view)
    return _write(spark, "sql_over_incidents", report, output_dir)


# Time of day.
day_part_counts = _report_job("day_part_counts", day_parts.day_part_counts, "incidents")
street_day_parts = _report_job("street_day_parts", day_parts.street_day_parts, "incidents")
day_parts_by_premise = _report_job("day_parts_by_premise", day_parts.day_parts_by_premise, "incidents")
street_day_parts_by_year = _report_job("street_day_parts_by_year", day_parts.street_day_parts_by_year, "incidents")

# Profiles.
dataset_profile = _report_job("dataset_profile", profiles.dataset_profile, "incidents")
incidents_by_area = _report_job("incidents_by_area", profiles.incidents_by_area, "incidents")
descent_counts = _report_job("descent_counts", profiles.descent_counts, "incidents")
victim_age_by_descent = _report_job("victim_age_by_descent", profiles.victim_age_by_descent, "incidents")
firearm_share_by_area = _report_job("firearm_share_by_area", profiles.firearm_share_by_area, "incidents")
approx_distinct_locations_by_area = _report_job(
    "approx_distinct_locations_by_area", profiles.approx_distinct_locations_by_area, "incidents"
)
approx_victim_age_median_by_descent = _report_job(
    "approx_victim_age_median_by_descent", profiles.approx_victim_age_median_by_descent, "incidents"
)
approx_top_premises = _report_job("approx_top_premises", profiles.approx_top_premises, "incidents")
hourly_counts = _report_job("hourly_counts", profiles.hourly_counts, "incidents")
arrest_share_by_area = _report_job("arrest_share_by_area", profiles.arrest_share_by_area, "incidents")
top_crimes_per_year = _report_job("top_crimes_per_year", profiles.top_crimes_per_year, "incidents")
incidents_by_weapon_year = _report_job("incidents_by_weapon_year", profiles.incidents_by_weapon_year, "incidents")
repeat_locations = _report_job("repeat_locations", profiles.repeat_locations, "incidents")

method_code_pairs = _report_job("method_code_pairs", method_codes.method_code_pairs, "incidents")
hotspot_cells = _report_job("hotspot_cells", hotspots.hotspot_cells, "incidents")
area_level_shifts = _report_job("area_level_shifts", level_shifts.area_level_shifts, "incidents")
ALL_REPORTS.append(("incident_clusters", clusters.incident_clusters, ("incidents",)))


def incident_clusters(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the reports of each cluster as ``incident_cluster_reports``, then a row per cluster."""
    reports = clusters.clustered_reports(catalog.incidents(spark, source_dir))
    return _write(
        spark, "incident_clusters",
        clusters.cluster_summaries(_write(spark, "incident_cluster_reports", reports, output_dir)), output_dir,
    )


near_repeat_risk = _report_job("near_repeat_risk", near_repeats.near_repeat_risk, "incidents")
area_month_forecast = _report_job("area_month_forecast", forecast.area_month_forecast, "incidents")

# Data quality.
_quarantine = _report_job("incident_parse_rejects", quality.incident_parse_rejects, "raw_incidents")


def incident_parse_rejects(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the typed incidents, rejected values as NULLs, and the quarantine table with the texts that don't parse."""
    load_incidents(spark, source_dir, output_dir)
    return _quarantine(spark, source_dir, output_dir)


income_parse_rejects = _report_job("income_parse_rejects", quality.income_parse_rejects, "raw_income")
geocode_parse_rejects = _report_job("geocode_parse_rejects", quality.geocode_parse_rejects, "raw_geocodes")
column_quality = _report_job("column_quality", quality.column_quality, "raw_incidents")
unlocated_incidents = _report_job("unlocated_incidents", quality.unlocated_incidents, "incidents")
ALL_REPORTS.append(("place_unlocated_incidents", places.place_unlocated_incidents, ("incidents",)))


def place_unlocated_incidents(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes ``placed_incidents``, the unlocated rows that got a point, and returns what was found for all of them.

    The distance reports count the placed ones too if they get that table as ``more``
    incidents.
    """
    found = places.with_place_by_address(catalog.incidents(spark, source_dir))
    _write(spark, "placed_incidents", places.placed_rows(found), output_dir)
    return _write(spark, "place_unlocated_incidents", places.placement_report(found), output_dir)


duplicate_report_numbers = _report_job("duplicate_report_numbers", quality.duplicate_report_numbers, "raw_incidents")
report_history = _report_job("report_history", quality.report_history, "raw_incidents")


def _current_reports_path(spark: SparkSession, source_dir: str, output_dir: str | None, table: str | None) -> str:
    """Folder of the current table called ``table``, or of the one kept for ``source_dir``."""
    name = table or f"source={hashlib.sha1(source_dir.rstrip('/').encode()).hexdigest()[:16]}"
    return table_path(table_path(output_dir or default_output_root(spark), "latest_report_per_number"), name)


def latest_report_per_number(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, table: str | None = None
) -> DataFrame:
    """Merges the incident extract into a current table keyed by dr_no; the newest loaded_at wins.

    Extracts that are merged under the same ``table`` name share one current table,
    ``<output>/latest_report_per_number/<table>``. Without a name, each source folder has
    its own. Merging the same input again leaves the current rows unchanged (see
    ``streaming.upsert``). Returns the current rows.
    """
    table = _current_reports_path(spark, source_dir, output_dir, table)
    upsert.merge_latest(catalog.raw_incidents(spark, source_dir), table)
    return read_table(spark, table)


geocode_conflicts = _report_job("geocode_conflicts", quality.geocode_conflicts, "raw_geocodes")
income_zip_conflicts = _report_job("income_zip_conflicts", quality.income_zip_conflicts, "income")
text_variant_groups = _report_job("text_variant_groups", quality.text_variant_groups, "incidents")

# Income cohorts and reverse geocoding.
income_extreme_zips = _report_job("income_extreme_zips", income_cohorts.income_extreme_zips, "income")
reverse_geocode_incidents = _report_job(
    "reverse_geocode_incidents", income_cohorts.reverse_geocode_incidents, "incidents", "geocodes"
)
complete_geocodes = _report_job("complete_geocodes", income_cohorts.complete_geocodes, "incidents", "geocodes")
victims_2015_by_zip = _report_job("victims_2015_by_zip", income_cohorts.victims_2015_by_zip, "incidents", "geocodes")
incidents_by_zip_year = _report_job(
    "incidents_by_zip_year", income_cohorts.incidents_by_zip_year, "incidents", "geocodes"
)
top_zips_per_year = _report_job("top_zips_per_year", income_cohorts.top_zips_per_year, "incidents", "geocodes")
descent_income_both = _report_job(
    "descent_income_both",
    lambda i, g, m: income_cohorts.descent_income(i, g, m, income_cohorts.BOTH),
    "incidents", "geocodes", "income",
    doc="Victims of 2015 with a known age per decoded descent in the three richest and three poorest ZIPs together.",
)
descent_income_highest = _report_job(
    "descent_income_highest",
    lambda i, g, m: income_cohorts.descent_income(i, g, m, income_cohorts.HIGHEST),
    "incidents", "geocodes", "income",
    doc="Victims of 2015 with a known age per decoded descent in the three richest ZIPs.",
)
descent_income_lowest = _report_job(
    "descent_income_lowest",
    lambda i, g, m: income_cohorts.descent_income(i, g, m, income_cohorts.LOWEST),
    "incidents", "geocodes", "income",
    doc="Victims of 2015 with a known age per decoded descent in the three poorest ZIPs.",
)
descent_by_cohort_zip = _report_job(
    "descent_by_cohort_zip", income_cohorts.descent_by_cohort_zip, "incidents", "geocodes", "income"
)
descent_income_by_year = _report_job(
    "descent_income_by_year", income_cohorts.descent_income_by_year, "incidents", "geocodes", "income"
)

street_name_groups = _report_job("street_name_groups", street_names.street_name_groups, "incidents")

# Distances to stations.
firearm_incidents = _report_job("firearm_incidents", distances.firearm_incidents, "incidents")
incident_assigned_distance = _report_job(
    "incident_assigned_distance", distances.incident_assigned_distance, "incidents", "stations"
)
incident_nearest_station = _report_job(
    "incident_nearest_station", distances.incident_nearest_station, "incidents", "stations"
)
assigned_distance_by_year = _report_job(
    "assigned_distance_by_year", distances.assigned_distance_by_year, "incidents", "stations"
)
assigned_distance_by_division = _report_job(
    "assigned_distance_by_division", distances.assigned_distance_by_division, "incidents", "stations"
)
nearest_distance_by_year = _report_job(
    "nearest_distance_by_year", distances.nearest_distance_by_year, "incidents", "stations"
)
nearest_distance_by_division = _report_job(
    "nearest_distance_by_division", distances.nearest_distance_by_division, "incidents", "stations"
)
distance_by_area_year = _report_job("distance_by_area_year", distances.distance_by_area_year, "incidents", "stations")
enrich_incidents = _report_job("enriched_incidents", distances.enrich_incidents, "incidents", "stations")
nearest_vs_assigned_by_division = _report_job(
    "nearest_vs_assigned_by_division", distances.nearest_vs_assigned_by_division, "incidents", "stations"
)
station_workload_by_year = _report_job(
    "station_workload_by_year", distances.station_workload_by_year, "incidents", "stations"
)
station_closure_impact = _report_job(
    "station_closure_impact", distances.station_closure_impact, "incidents", "stations"
)
balanced_station_areas = _report_job(
    "balanced_station_areas", station_areas.balanced_station_areas, "incidents", "stations"
)
firearm_station_pairs = _report_job("firearm_station_pairs", distances.firearm_station_pairs, "incidents", "stations")
station_pair_distances = _report_job("station_pair_distances", distances.station_pair_distances, "stations")
approx_distance_quantiles_by_division = _report_job(
    "approx_distance_quantiles_by_division", distances.approx_distance_quantiles_by_division, "incidents", "stations"
)
firearm_hotspot_centres = _report_job(
    "firearm_hotspot_centres", distances.firearm_hotspot_centres, "incidents", "stations"
)


# The reports that answer the library's main questions, with the column that names each row.
HEADLINE_REPORTS = {
    "busiest_months": "month",
    "street_day_parts": "day_part",
    "descent_income_both": "descent",
    "descent_income_highest": "descent",
    "descent_income_lowest": "descent",
    "assigned_distance_by_year": None,
    "assigned_distance_by_division": "division",
    "nearest_distance_by_year": None,
    "nearest_distance_by_division": "division",
}


def headline_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the dataset profile and the headline reports, and all of the latter as one table.

    Meant for a folder of original files, CSV too: they are parsed once, into typed
    tables, and the reports read those. The table has a row per row of each report:
    report, year, label (its month, part of the day, descent or division),
    incident_count and avg_distance_km.
    """
    root = output_dir or default_output_root(spark)
    tables = {name: _write(spark, f"{name}_typed", LOADERS[name](spark, source_dir), root) for name in EXTRACTS}
    written = {
        name: _write(spark, name, build(*[tables[i] for i in inputs]), root)
        for name, build, inputs in ALL_REPORTS if name in HEADLINE_REPORTS or name == "dataset_profile"
    }
    parts = []
    for name, label in HEADLINE_REPORTS.items():
        report = written[name]
        column = lambda c, kind: (F.col(c) if c in report.columns else F.lit(None)).cast(kind)
        count = "incident_count" if "incident_count" in report.columns else "victim_count"
        parts.append(report.select(
            F.lit(name).alias("report"), column("year", "int").alias("year"), column(label, "string").alias("label"),
            F.col(count).alias("incident_count"), column("avg_distance_km", "double").alias("avg_distance_km"),
        ))
    return _write(spark, "headline_reports", reduce(DataFrame.unionByName, parts), root)


def all_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Loads the four extracts, writes their typed tables, then writes every report.

    The typed tables are written first and every report reads them back, so text is
    parsed once and each report's lineage starts at a written table rather than at
    the raw extracts. The enriched incident table is written next, and the distance
    reports read it, so each incident is measured once for all of them. The count
    reports are derived from one grouping-sets aggregation, written once, so the
    incidents are scanned once for all of them; the ZIP and income-cohort reports
    likewise share one geocode join each. Returns one row per written table with
    its row count.
    """
    root = output_dir or default_output_root(spark)
    tables: dict[str, DataFrame] = {}
    for name in EXTRACTS:
        typed = LOADERS[name](spark, source_dir)
        if name == "incidents":
            # Rows sorted by occurrence date within each task give Parquet row groups
            # narrow date ranges, so date filters (one year, say) skip most of them.
            typed = typed.sortWithinPartitions("date_occ")
        tables[name] = _write(spark, f"{name}_typed", typed, root)
        tables[f"raw_{name}"] = LOADERS[f"raw_{name}"](spark, source_dir)
    written = [f"{name}_typed" for name in EXTRACTS]
    # Distances are measured once, into the enriched table, and shared by the distance reports.
    enriched = _write(spark, "enriched_incidents", distances.enrich_incidents(tables["incidents"], tables["stations"]), root)
    written.append("enriched_incidents")
    # The count reports share one scan of the incidents through their grouping sets.
    count_sets = _write(spark, "incident_count_sets", shared_counts.incident_count_sets(tables["incidents"]), root)
    written.append("incident_count_sets")
    # The ZIP reports share one geocode join, and the cohort reports one cohort join.
    zip_years = _write(spark, "zip_year_counts", income_cohorts.zip_year_counts(tables["incidents"], tables["geocodes"]), root)
    victims = _write(
        spark, "cohort_victims",
        income_cohorts.cohort_victims(tables["incidents"], tables["geocodes"], tables["income"]), root,
    )
    written += ["zip_year_counts", "cohort_victims"]

    def write_report(name: str, build: Callable[..., DataFrame], inputs: tuple[str, ...]) -> None:
        if name in enriched_plans.FROM_ENRICHED:
            report = enriched_plans.FROM_ENRICHED[name](enriched, tables["stations"])
        elif name in shared_counts.FROM_COUNT_SETS:
            report = build(*[count_sets if i == "incidents" else tables[i] for i in inputs])
        elif name in income_cohorts.FROM_ZIP_YEARS:
            report = income_cohorts.FROM_ZIP_YEARS[name](zip_years)
        elif name in income_cohorts.FROM_COHORT_VICTIMS:
            report = income_cohorts.FROM_COHORT_VICTIMS[name](victims)
        else:
            report = build(*[tables[i] for i in inputs])
        _write(spark, name, report, root)

    # Most reports are too small to keep a cluster busy, so several are written at a time.
    reports = [report for report in ALL_REPORTS if report[0] != "enriched_incidents"]
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        for _ in pool.map(lambda report: write_report(*report), reports):
            pass
    written += [name for name, _, _ in reports]
    merged = latest_report_per_number(spark, source_dir, root)
    counts = []
    for name in written:
        path = latest_version_path(spark, table_path(root, name))
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(path).alias("path"), "row_count"
            )
        )
    counts.append(
        merged.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("latest_report_per_number").alias("table_name"),
            F.lit(_current_reports_path(spark, source_dir, root, None)).alias("path"), "row_count",
        )
    )
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    return summary

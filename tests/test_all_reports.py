"""The all-reports job writes every table, and its tables equal the single reports."""

from __future__ import annotations

import os

from patrolscope import jobs
from patrolscope.plans import calendar, distances
from patrolscope.sources import catalog
from patrolscope.sources.sinks import read_table, table_path
from tests.helpers import assert_same_rows


def test_all_reports_writes_every_table(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "odd")
    out = os.path.join(scratch_dir, "all_reports")
    summary = {r.table_name: r.row_count for r in jobs.all_reports(spark, source, out).collect()}
    expected = {name for name, _, _ in jobs.ALL_REPORTS} | {f"{t}_typed" for t in ("incidents", "geocodes", "income", "stations")}
    expected |= {"incident_count_sets", "zip_year_counts", "cohort_victims", "latest_report_per_number"}
    assert set(summary) == expected
    inc, st = catalog.incidents(spark, source), catalog.stations(spark, source)
    assert summary["incidents_typed"] == inc.count()
    assert_same_rows(read_table(spark, table_path(out, "busiest_months")).collect(), calendar.busiest_months(inc).collect())
    assert_same_rows(
        read_table(spark, table_path(out, "nearest_distance_by_division")).collect(),
        distances.nearest_distance_by_division(inc, st).collect(),
        abs_tol=1e-9,
    )
    # A rerun adds a newer version and leaves the earlier one in place.
    jobs.busiest_months(spark, source, out)
    assert len(os.listdir(table_path(out, "busiest_months"))) == 2


def test_latest_report_tables_are_kept_per_source(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "latest_sources")
    small = jobs.latest_report_per_number(spark, os.path.join(data_root, "sf0.001"), out).count()
    odd = jobs.latest_report_per_number(spark, os.path.join(data_root, "odd"), out).count()
    assert small == catalog.raw_incidents(spark, os.path.join(data_root, "sf0.001")).select("dr_no").distinct().count()
    assert odd == catalog.raw_incidents(spark, os.path.join(data_root, "odd")).select("dr_no").distinct().count()

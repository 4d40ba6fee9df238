"""Count reports give the same rows from the count sets as from the incidents."""

from __future__ import annotations

import os

import pytest

from patrolscope.jobs import ALL_REPORTS
from patrolscope.plans.shared_counts import FROM_COUNT_SETS, incident_count_sets
from patrolscope.sources import catalog
from tests.helpers import assert_same_rows

REPORTS = {name: (build, inputs) for name, build, inputs in ALL_REPORTS}


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    incidents = catalog.incidents(spark, folder)
    return {"incidents": incidents, "stations": catalog.stations(spark, folder), "sets": incident_count_sets(incidents).cache()}


@pytest.mark.parametrize("name", sorted(FROM_COUNT_SETS))
def test_report_from_count_sets(tables, name):
    build, inputs = REPORTS[name]
    direct = build(*[tables[i] for i in inputs])
    shared = build(*[tables["sets" if i == "incidents" else i] for i in inputs])
    assert direct.dtypes == shared.dtypes
    assert_same_rows(shared.collect(), direct.collect(), abs_tol=1e-9)


def test_count_sets_read_incidents_once(tables):
    plan = tables["sets"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 or "InMemoryTableScan" in plan

"""Physical plans: pruning, pushdown, broadcasts, per-group limits and Python placement."""

from __future__ import annotations

import os

import pytest

from patrolscope.plans import calendar, distances, profiles
from patrolscope.sources import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return {
        "incidents": catalog.incidents(spark, d),
        "geocodes": catalog.geocodes(spark, d),
        "income": catalog.income(spark, d),
        "stations": catalog.stations(spark, d),
    }


def test_busiest_months_uses_per_group_limit(tables):
    assert "WindowGroupLimit" in _plan(calendar.busiest_months(tables["incidents"]))


def test_station_join_is_broadcast_and_python_runs_once(tables):
    plan = _plan(distances.assigned_distance_by_year(tables["incidents"], tables["stations"]))
    assert "BroadcastHashJoin" in plan
    assert plan.count("ArrowEvalPython") == 1


def test_nearest_search_does_not_build_pairs(tables):
    plan = _plan(distances.nearest_distance_by_year(tables["incidents"], tables["stations"]))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_results_do_not_depend_on_partitioning(tables):
    inc = tables["incidents"]
    a = sorted(tuple(r) for r in distances.nearest_distance_by_division(inc, tables["stations"]).collect())
    b = sorted(tuple(r) for r in distances.nearest_distance_by_division(inc.repartition(7), tables["stations"]).collect())
    assert a == b


def test_nearest_never_farther_than_assigned(tables):
    rows = distances.enrich_incidents(tables["incidents"], tables["stations"]).where(
        "assigned_km IS NOT NULL AND nearest_km > assigned_km"
    )
    assert rows.count() == 0


def test_enrichment_measures_in_one_python_step(tables):
    plan = _plan(distances.enrich_incidents(tables["incidents"], tables["stations"]))
    assert plan.count("ArrowEvalPython") == 1


def test_busiest_points_limit_each_year_before_the_shuffle(tables):
    plan = _plan(profiles.repeat_locations(tables["incidents"]))
    assert plan.count("WindowGroupLimit") == 2
    assert "ReadSchema: struct<date_occ:string,lat:double,lon:double>" in plan
    assert "Not(EqualTo(lat,0.0))" in plan


def test_station_workload_measures_distinct_points_once_without_pairs(tables):
    plan = _plan(distances.station_workload_by_year(tables["incidents"], tables["stations"]))
    assert plan.count("ArrowEvalPython") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "LeftSemi" in plan

"""Incidents near each other in place and time: who is near whom, and how much work that takes."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np

from patrolscope.functions.geodesic import vincenty_metres
from patrolscope.plans import clusters, near_repeats

INCIDENT = "crm_cd int, dr_no long, lat double, lon double, date_occ date"


def test_close_by_finds_all_that_geodesics_find(spark):
    rng = random.Random(5)
    centres = [(34.05, -118.25), (-0.0005, 12.0), (60.0, 179.9995), (89.9992, 30.0), (-85.0, -179.9999)]
    rows = []
    for lat, lon in centres:
        for _ in range(40):
            wide = 0.003 / max(math.cos(math.radians(lat)), 0.003 / 180)
            there = (lon + rng.uniform(-wide, wide) + 180) % 360 - 180
            rows.append((1, min(89.9999, lat + rng.uniform(-0.003, 0.003)), there, rng.randrange(200), len(rows)))
    places = spark.createDataFrame(rows, "crm_cd int, lat double, lon double, day int, a int")
    found = near_repeats.close_by(places, places.withColumnRenamed("a", "b"), 200, -14, 30).select("a", "b").collect()
    pairs = [(x, y) for x in rows for y in rows if -14 <= y[3] - x[3] <= 30]
    metres = vincenty_metres(*(np.array([pair[end][at] for pair in pairs]) for end in (0, 1) for at in (1, 2)))
    wanted = {(x[4], y[4]) for (x, y), far in zip(pairs, metres, strict=True) if far < 200.5}
    assert len(wanted) > len(rows) + 50
    assert len(found) == len(wanted)
    assert set(map(tuple, found)) == wanted


def test_near_repeats_measure_no_pair_in_python(spark):
    plan = near_repeats.near_repeat_risk(spark.createDataFrame([], INCIDENT))._jdf.queryExecution().toString()
    assert "EvalPython" not in plan


def test_close_by_leaves_out_unknown_places_and_keeps_repeated_rows(spark):
    nan = float("nan")
    rows = [(1, 34.0, -118.0, 5, 1), (1, 34.0, -118.0, 5, 1), (1, 34.0, -118.0, 6, 2), (2, 34.0, -118.0, 6, 3), (None, 34.0, -118.0, 6, 4),
            (1, None, -118.0, 6, 5), (1, 34.0, None, 6, 6), (1, 34.0, -118.0, None, 7), (1, nan, -118.0, 6, 8), (1, 34.0, nan, 6, 9)]
    rows += [(1, 0.001, 0.001, 0, 10), (None, None, None, None, 11), (None, None, None, None, 11)]
    places = spark.createDataFrame(rows, "crm_cd int, lat double, lon double, day int, a int")
    found = near_repeats.close_by(places, places.withColumnRenamed("a", "b"), 200, 0, 3).select("a", "b", "later").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 0)] * 4 + [(1, 2, 1)] * 2 + [(2, 2, 0), (3, 3, 0), (10, 10, 0)]


def test_near_repeats_group_the_places_once(spark, tmp_path):
    spark.createDataFrame([], INCIDENT).write.parquet(f"{tmp_path}/incidents")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        report = near_repeats.near_repeat_risk(spark.read.parquet(f"{tmp_path}/incidents"))
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan") == 2
    assert plan.count("ReusedExchange") == 1
    # In a dense spot there are far more pairs than places, so the latitudes' cosines come before the join.
    (pairs,) = (line for line in plan.splitlines() if "SortMergeJoin [_crime" in line)
    assert "SIN(" in pairs and "COS(" not in pairs


def test_a_long_series_at_a_point_is_one_node(spark, monkeypatch):
    counts = []

    def counted(links, search=clusters.connected_components):
        counts.append(links.count())
        return search(links)

    monkeypatch.setattr(clusters, "connected_components", counted)
    first = datetime.date(2020, 1, 1)
    rows = [(1, day, 34.0, -118.0, first + datetime.timedelta(day)) for day in range(60)]
    (found,) = clusters.incident_clusters(spark.createDataFrame(rows, INCIDENT)).collect()
    assert (found.incident_count, found.first_day, found.last_day) == (60, first, first + datetime.timedelta(59))
    assert counts == [1]

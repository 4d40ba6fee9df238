"""Station areas with equal loads against the best of all divisions."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from patrolscope.functions.geodesic import vincenty_metres
from patrolscope.operators.fair_shares import divide_groups, fair_shares
from patrolscope.plans.station_areas import balanced_station_areas
from patrolscope.sources import catalog

INCIDENT, STATION = "dr_no long, lat double, lon double", "station_id int, station_lat double, station_lon double"


@cache
def metres(a, b):
    return 0 if a == b else int(vincenty_metres(*(np.array([x]) for x in (*a, *b)))[0] + 0.5)


def least_total(points, places):
    """The smallest total distance over all divisions, found by the loads that they lead to."""
    share, best = -(-len(points) // len(places)), {(0,) * len(places): 0}
    for point in points:
        after = {}
        for loads, spent in best.items():
            for site, place in enumerate(places):
                if loads[site] < share:
                    new = (*loads[:site], loads[site] + 1, *loads[site + 1 :])
                    after[new] = min(after.get(new, spent + metres(point, place)), spent + metres(point, place))
        best = after
    return min(best.values())


@pytest.mark.parametrize("count, busy", [(1, 0), (7, 0), (40, 0), (41, 25)])
def test_total_distance_is_almost_the_least(spark, count, busy):
    chance = random.Random(count)
    spot = lambda: (round(34 + chance.random() / 4, 3), round(-118 - chance.random() / 4, 3))
    places, crowded = [spot() for _ in range(4)], spot()
    points = [crowded if i < busy else spot() for i in range(count)]
    rows = [(i, *point) for i, point in enumerate(points)]
    rows += [rows[0], (900, None, 1.0), (901, 0.0, -118.0)]
    stations = [(i + 5, *place) for i, place in enumerate(places)] + [(1, None, None)]
    found = balanced_station_areas(spark.createDataFrame(rows, INCIDENT), spark.createDataFrame(stations, STATION)).collect()
    given, loads = Counter(), Counter()
    for row in found:
        given[row.lat, row.lon] += row.incident_count
        loads[row.station_id] += row.incident_count
        assert round(row.distance_km * 1000) == metres((row.lat, row.lon), places[row.station_id - 5])
    assert given == Counter(points)
    assert max(loads.values()) <= -(-count // 4)
    assert len({row[:3] for row in found}) == len(found)
    assert sum(row.incident_count * row.distance_km * 1000 for row in found) <= 1.01 * least_total(points, places) + 0.5


def test_incidents_that_all_lie_at_one_station(spark):
    places = [(34.0, -118.0), (34.1, -118.0), (34.0, -118.3)]
    incidents = spark.createDataFrame([(i, *places[0]) for i in range(30)], INCIDENT)
    stations = spark.createDataFrame([(i, *place) for i, place in enumerate(places)], STATION)
    found = balanced_station_areas(incidents, stations).collect()
    assert sorted((r.station_id, r.incident_count, round(r.distance_km * 1000)) for r in found) == [
        (i, 10, metres(places[0], place)) for i, place in enumerate(places)
    ]


def test_odd_tables(spark):
    incidents = spark.createDataFrame([(1, 34.0, -118.0), (None, 34.0, -118.0), (2, 95.0, -118.0)], INCIDENT)
    one = spark.createDataFrame([(3, 34.0, -118.0)], STATION)
    found = balanced_station_areas(incidents, one).collect()
    assert sorted(map(tuple, found), key=str) == [(34.0, -118.0, 3, 2, 0.0), (95.0, -118.0, 3, 1, None)]
    assert balanced_station_areas(incidents.limit(0), one).isEmpty()
    assert balanced_station_areas(incidents, one.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        fair_shares(incidents.withColumn("weight", F.lit(1)), [])


def test_full_sites_pass_members_on():
    assert divide_groups([([0, 1], 3), ([0], 2), ([1, 2], 3)], 3, 3) == [{0: 1, 1: 2}, {0: 2}, {1: 1, 2: 2}]
    assert divide_groups([([0], 4), ([1], 1)], 3, 2) is None


def test_loads_of_the_sample(spark, data_root):
    folder = f"{data_root}/odd"
    incidents = catalog.incidents(spark, folder)
    found = balanced_station_areas(incidents, catalog.stations(spark, folder))
    count = incidents.where("lat <> 0 and lon <> 0").select("dr_no", "lat", "lon").distinct().count()
    loads = [row[1] for row in found.groupBy("station_id").agg(F.sum("incident_count")).collect()]
    assert sum(loads) == count and max(loads) <= -(-count // 21)

"""Clusters, hotspots, level shifts and placed incidents against plain versions of themselves."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from patrolscope import jobs
from patrolscope.functions.geodesic import vincenty_metres
from patrolscope.operators.components import connected_components
from patrolscope.plans import clusters, hotspots, level_shifts, places
from patrolscope.sources import catalog
from patrolscope.sources.sinks import read_table
from tests.helpers import assert_same_rows, duckdb_rows

SCHEMA = "crm_cd int, dr_no long, lat double, lon double, date_occ date"


def made_up_incidents(count, seed=1):
    """Made-up reports around a few places, with repeats and unusable rows."""
    chance, start = random.Random(seed), dt.date(2015, 1, 1)
    rows = []
    for number in range(count):
        near = chance.random() < 0.6
        lat = 34 + (chance.randrange(3) / 50 + chance.randrange(20) / 10_000 if near else chance.random() / 5)
        rows.append((chance.choice([110, 624]), number, round(lat, 4), -118.25 + chance.randrange(20) / 10_000, start + dt.timedelta(chance.randrange(120))))
    rows += [(*rows[3][:2], 34.0, -118.25, rows[3][4]), rows[5], (None, 1, 34.0, -118.25, start), (110, 2, 0.0, -118.25, start), (110, 3, 34.0, -118.25, None)]
    return rows


def plain_clusters(rows):
    rows = sorted({r for r in rows if None not in r and r[2] and r[3]})
    metres = lambda a, b: 0 if a[2:4] == b[2:4] else round(float(vincenty_metres(*(np.array([x]) for x in (*a[2:4], *b[2:4])))[0]))
    near = defaultdict(list)
    for a in rows:
        near[a] = [b for b in rows if a[0] == b[0] and abs(a[4] - b[4]).days <= 14 and metres(a, b) <= 200]
    dense = {a for a in rows if len({b[1] for b in near[a]}) >= 3}
    found, seen = [], set()
    for first in sorted(dense):
        if first in seen:
            continue
        group, waiting = set(), [first]
        while waiting:
            a = waiting.pop()
            if a not in seen:
                seen.add(a)
                group |= set(near[a])
                waiting += [b for b in near[a] if b in dense]
        points = {r[1:4] for r in group}
        found.append((first[0], min(r[4] for r in group), max(r[4] for r in group), len({r[1] for r in group}),
                      sum(p[1] for p in points) / len(points), sum(p[2] for p in points) / len(points)))
    return found


def test_clusters_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_incidents(400)
    want = plain_clusters(rows)
    assert len(want) > 5
    for parts in (1, 7):
        assert_same_rows(clusters.incident_clusters(spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect(), want, 1e-6)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i + 1, i) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(70, 70), (71, 72), (72, 71), (71, 72)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 40)}, 70: 70, 71: 71, 72: 71}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def plain_hotspots(rows):
    reports = {(day.year, math.floor(round(lat * 1e4) / 100), math.floor(round(lon * 1e4) / 100), number)
               for _, number, lat, lon, day in rows if day and lat and lon}
    found = []
    for year in {r[0] for r in reports}:
        cells = Counter(r[1:3] for r in reports if r[0] == year)
        n, mean, spread = len(cells), np.mean(list(cells.values())), np.std(list(cells.values()))
        scored = []
        for (a, b), count in cells.items():
            around = [cells[a + i, b + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (a + i, b + j) in cells]
            w = len(around)
            z = (sum(around) - mean * w) / (spread * math.sqrt((n * w - w * w) / (n - 1))) if spread and w < n else None
            scored.append((year, a, b, count, z, 1.0 if z is None else math.erfc(z / math.sqrt(2)) / 2))
        limit = max((s[5] for s in scored if s[5] <= 0.05 * sum(o[5] <= s[5] for o in scored) / n), default=-1)
        found += [(*s[:5], s[5] <= limit) for s in scored]
    return found


def test_hotspots_equal_a_plain_version(spark, data_root):
    found = hotspots.hotspot_cells(catalog.incidents(spark, f"{data_root}/sf0.001")).collect()
    rows = [tuple(r) for r in catalog.incidents(spark, f"{data_root}/sf0.001").select("crm_cd", "dr_no", "lat", "lon", "date_occ").collect()]
    assert_same_rows(found, plain_hotspots(rows), 1e-6)
    assert any(r.is_hot for r in found)


def test_hotspots_of_scattered_points_are_few(spark):
    chance = random.Random(8)
    rows = [(1, i, round(34 + chance.random() / 3, 4), round(-118 + chance.random() / 3, 4), dt.date(2015, 1, 1)) for i in range(4000)]
    found = hotspots.hotspot_cells(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.is_hot for r in found) <= len(found) / 100
    equal = [(1, i, 34 + i / 100, -118.0, dt.date(2015, 1, 1)) for i in range(1, 20)]
    assert {(r.z, r.is_hot) for r in hotspots.hotspot_cells(spark.createDataFrame(equal, SCHEMA)).collect()} == {(None, False)}


@pytest.mark.parametrize("seed", range(8))
def test_level_changes_are_the_best_of_all_cuts(seed):
    chance = np.random.default_rng(seed)
    counts = np.concatenate([chance.poisson(level, 6) for level in chance.integers(1, 9, 3)]) if seed else np.full(18, 4)
    penalty = float(chance.integers(0, 12))

    def spent(cuts):
        return sum(float(np.square(run - run.mean()).sum()) for run in np.split(counts, cuts)) + penalty * len(cuts)

    allowed = [c for k in range(6) for c in combinations(range(3, 16), k) if all(b - a >= 3 for a, b in zip((0, *c), (*c, 18)))]
    best = min(allowed, key=lambda c: (round(spent(c), 6), len(c), c))
    assert level_shifts.level_changes(counts, penalty, 3) == list(best)


def test_planted_shifts_are_found(spark):
    chance, first = np.random.default_rng(2), level_shifts.FIRST_WEEK
    rows = []
    for area, levels in ((1, [20] * 300 + [45] * 221), (2, [20] * 521), (None, [5] * 30)):
        for week, count in enumerate(chance.poisson(levels)):
            rows += [(area, first + dt.timedelta(weeks=week, days=int(d))) for d in chance.integers(0, 7, count)]
    rows.append((1, dt.date(2019, 12, 30)))
    found = level_shifts.area_level_shifts(spark.createDataFrame(rows, "area int, date_occ date")).collect()
    assert [r.area for r in found] == [1]
    assert abs((found[0].week_start - first).days - 2100) <= 7
    assert abs(found[0].level_before - 20) < 2 and abs(found[0].level_after - 45) < 2


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_unlocated_incidents_get_the_point_of_their_address(spark, data_root, sample):
    found = places.place_unlocated_incidents(catalog.incidents(spark, f"{data_root}/{sample}")).collect()
    assert_same_rows(found, duckdb_rows(f"{data_root}/{sample}", places.PLACE_UNLOCATED_INCIDENTS_SQL))


def test_placed_incidents_join_the_distance_reports(spark, data_root, tmp_path):
    source, out = f"{data_root}/odd", str(tmp_path)
    report = jobs.place_unlocated_incidents(spark, source, out)
    placed = read_table(spark, f"{out}/placed_incidents").count()
    assert 0 < placed == report.where("lat is not null").count()
    before, after = (
        jobs.incident_assigned_distance(spark, source, out, **more).count() for more in ({}, {"more": {"incidents": f"{out}/placed_incidents"}})
    )
    assert after == before + placed


def test_addresses_of_odd_rows(spark):
    nan = float("nan")
    # Made-up reports: number, location, cross street, lat and lon.
    located = [(1, " 1  main st", None, 34.0, -118.0), (1, "1 MAIN ST", "", 34.0, -118.0), (1, "1 MAIN ST", "", 34.1, -118.0), (2, "1 MAIN ST ", " ", 34.1, -118.0),
               (3, "1 MAIN ST", "OAK", 34.2, -118.0), (None, "2 MAIN ST", None, 34.3, -118.0), (4, None, "OAK", 34.4, -118.0), (5, "  ", "OAK", 34.4, -118.0),
               (6, "3 MAIN ST", None, nan, -118.0), (7, "9 MAIN ST", None, 34.5, -118.0)]
    unlocated = [(10, "1 Main St", None, None, None), (10, "1 Main St", None, None, None), (11, "1 main st", "oak", 0.0, -118.0), (12, "2 MAIN ST", "", 34.0, None),
                 (13, None, "OAK", 0.0, 0.0), (14, " ", "OAK", 0.0, 0.0), (None, "4 MAIN ST", None, None, 1.0)]
    incidents = spark.createDataFrame(located + unlocated, "dr_no long, location string, cross_street string, lat double, lon double")
    main = (10, 34.1, -118.0, 2, 2)
    want = [main, main, (11, 34.2, -118.0, 1, 1), (12, 34.3, -118.0, 0, 0), *((n, None, None, 0, 0) for n in (13, 14, None))]
    assert_same_rows(places.place_unlocated_incidents(incidents).collect(), want)
    assert places.place_unlocated_incidents(incidents.limit(0)).isEmpty()
    assert_same_rows(places.place_unlocated_incidents(incidents.where("dr_no < 10")).collect(), [])


def test_many_addresses_are_not_broadcast(spark, data_root, monkeypatch):
    monkeypatch.setattr(places, "MAX_BROADCAST_ROWS", 3)
    found = places.place_unlocated_incidents(catalog.incidents(spark, f"{data_root}/odd")).collect()
    assert_same_rows(found, duckdb_rows(f"{data_root}/odd", places.PLACE_UNLOCATED_INCIDENTS_SQL))


def test_placed_incidents_are_not_searched_again_for_each_table(spark, data_root):
    found = places.with_place_by_address(catalog.incidents(spark, f"{data_root}/odd"))
    for table in (places.placed_rows(found), places.placement_report(found)):
        assert not [file for file in table.inputFiles() if "/odd/" in file]

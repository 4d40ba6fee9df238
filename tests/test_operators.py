"""Relational operators on small tables built here, odd rows included.

The points, ZIP codes and sites are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from patrolscope.operators.aggregates import distance_summary
from patrolscope.operators.joins import checked_broadcast, nearest_site, with_zip
from patrolscope.operators.ranking import argmin_per_group, top_n_per_group
from patrolscope.operators.sketches import distinct_count_estimate, frequent_values


def test_top_n_per_group_breaks_ties_by_order(spark):
    df = spark.createDataFrame(
        [(2015, m, 10) for m in (4, 2, 9, 1)] + [(2016, 1, 5), (2016, 2, 7)], "year int, month int, n int"
    )
    got = top_n_per_group(df, "year", [F.col("n").desc(), F.col("month").asc()], 3).orderBy("year", "rank")
    assert [(r.year, r.month, r["rank"]) for r in got.collect()] == [
        (2015, 1, 1), (2015, 2, 2), (2015, 4, 3), (2016, 2, 1), (2016, 1, 2)
    ]


def test_argmin_per_group_keeps_whole_row(spark):
    df = spark.createDataFrame([(1, 5, 9, "a"), (1, 3, 7, "b"), (1, 3, 4, "c"), (2, 1, 1, "d")], "k int, m int, id int, t string")
    got = argmin_per_group(df, "k", ["m", "id"], ["t"]).orderBy("k").collect()
    assert [(r.k, r.m, r.id, r.t) for r in got] == [(1, 3, 4, "c"), (2, 1, 1, "d")]


def test_with_zip_matches_as_float32(spark):
    points = spark.createDataFrame([(1, 34.0522, -118.2437), (2, 34.0522001, -118.2437), (3, 33.0, -118.0), (4, None, -118.0)], "id int, lat double, lon double")
    # Two geocode rows for one point.
    geo = spark.createDataFrame([(34.0522, -118.2437, 90012), (34.0522, -118.2437, 90013)], "lat double, lon double, zip int")
    got = sorted((r.id, r.zip) for r in with_zip(points, geo).collect())
    assert got == [(1, 90012), (1, 90013), (2, 90012), (2, 90013), (3, None), (4, None)]


def test_checked_broadcast_falls_back_to_a_shuffle_join(spark):
    big, small = spark.range(11), spark.range(10)
    assert checked_broadcast(big, max_rows=10) is big
    hinted = checked_broadcast(small, max_rows=10)
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    assert spark.range(100).join(checked_broadcast(big, max_rows=10), "id").count() == 11


def test_nearest_site_uses_the_grid_beyond_the_bound(spark, monkeypatch):
    import numpy as np

    from patrolscope.functions.geodesic import nearest_sites
    from patrolscope.operators import joins

    monkeypatch.setattr(joins, "MAX_NEAREST_SITES", 5)
    rng = np.random.default_rng(7)
    pts = [(float(a), float(b)) for a, b in zip(rng.uniform(33.7, 34.4, 60), rng.uniform(-118.7, -118.1, 60))]
    pts += [(10.0, 20.0), (None, -118.0)]
    sites = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(rng.uniform(33.9, 34.1, 40), rng.uniform(-118.5, -118.3, 40)))]
    sites += [(100, 34.0, -118.4), (101, 34.0, -118.4), (102, None, None)]
    points = spark.createDataFrame(pts, "lat double, lon double")
    table = spark.createDataFrame(sites, "station_id int, station_lat double, station_lon double")
    got = {(r.lat, r.lon): (r.nearest_id, r.nearest_metres) for r in joins.nearest_site(points, table).collect()}
    located = [s for s in sites if s[1] is not None]
    lat = np.array([np.nan if p[0] is None else p[0] for p in pts])
    ids, metres = nearest_sites(lat, np.array([p[1] for p in pts]), [s[0] for s in located],
                                [s[1] for s in located], [s[2] for s in located])
    for p, i, m in zip(pts, ids, metres):
        assert got[p] == ((int(i), int(m)) if i >= 0 else (None, None))


def test_nearest_site_edge_cases(spark):
    points = spark.createDataFrame([(1, 34.0, -118.3), (2, None, -118.3)], "id int, lat double, lon double")
    sites = spark.createDataFrame(
        [(5, 34.1, -118.3), (3, 34.1, -118.3), (9, None, None), (7, 34.5, -118.3)],
        "station_id int, station_lat double, station_lon double",
    )
    got = {r.id: (r.nearest_id, r.nearest_metres) for r in nearest_site(points, sites).collect()}
    assert got[1][0] == 3 and got[1][1] > 11000
    assert got[2] == (None, None)
    empty = sites.where(F.lit(False))
    assert [r.nearest_id for r in nearest_site(points, empty).collect()] == [None, None]


def test_distance_summary_is_exact_half_up(spark):
    df = spark.createDataFrame([("a", 1000), ("a", 1001), ("a", None), ("b", None)], "k string, metres long")
    got = {r.k: (r.incident_count, r.avg_distance_km) for r in distance_summary(df, "k").collect()}
    assert got == {"a": (3, 1.001), "b": (1, None)}


def test_distinct_count_estimate_exact_for_small_groups(spark):
    rows = [(1, i % 50) for i in range(400)] + [(None, 1), (None, 1)] + [(2, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r.distinct_count for r in distinct_count_estimate(df, "g", [F.col("v")]).collect()}
    assert got[1] == 50 and got[None] == 1
    assert abs(got[2] - 3000) <= 0.05 * 3000


def test_frequent_values_threshold(spark):
    rows = [("A",)] * 50 + [("B",)] * 9 + [("C",)] * 41 + [(None,)] * 900
    got = {r.v: r["count"] for r in frequent_values(spark.createDataFrame(rows, "v string"), "v", 0.01).collect()}
    assert got == {"A": 50, "C": 41}


def test_salted_left_join_equals_plain_join(spark):
    from patrolscope.operators.joins import salted_left_join

    left_rows = [(i, 1 if i % 3 else (i % 7), None if i % 11 == 0 else "x") for i in range(600)]
    left_rows += [(1000 + i, None, "y") for i in range(5)]
    left = spark.createDataFrame(left_rows, "id int, k int, t string")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (9, "z")], "k int, v string")
    got = sorted(tuple(r) for r in salted_left_join(left, right, ["k"], share=0.05).select("id", "k", "t", "v").collect())
    want = sorted(tuple(r) for r in left.join(right, "k", "left").select("id", "k", "t", "v").collect())
    assert got == want


def test_highest_and_bottom_k(spark):
    from patrolscope.operators.ranking import bottom_k, highest_k

    df = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 40), (5, None)], "zip int, income int")
    assert [r.income for r in bottom_k(df, "income", "zip").collect()] == [10, 20, 30]
    assert [r.income for r in bottom_k(df, "income", "zip", keep_nulls=True).collect()] == [None, 10, 20]
    top = highest_k(df, "income", "zip", position_col="position").collect()
    assert [(r.income, r.position) for r in top] == [(40, 1), (30, 2), (20, 3)]


def test_hot_key_buckets_scale_with_share(spark):
    from patrolscope.operators.joins import hot_keys

    rows = [(1,)] * 600 + [(2,)] * 100 + [(k,) for k in range(3, 303)]
    got = {r.k: r._buckets for r in hot_keys(spark.createDataFrame(rows, "k int"), ["k"], share=0.1).collect()}
    assert got == {1: 6, 2: 1}


def test_extremes_keeps_both_cohorts(spark):
    from patrolscope.operators.ranking import extremes

    df = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, None)], "zip int, income int")
    got = sorted((r.cohort, r.position, r.zip) for r in extremes(df, "income", "zip", k=2).collect())
    assert got == [("highest", 1, 3), ("highest", 2, 2), ("lowest", 1, 1), ("lowest", 2, 2)]

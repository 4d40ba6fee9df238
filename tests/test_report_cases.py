"""Report rules on small made-up tables: overlapping cohorts, repeated report numbers."""

from __future__ import annotations

import datetime as dt


from patrolscope.plans import distances

INCIDENT_DDL = "dr_no bigint, date_occ date, vict_age int, vict_descent string, lat double, lon double, weapon_used_cd int, area int"


def test_repeated_report_number_counts_twice_assigned_once_nearest(spark):
    stations = spark.createDataFrame(
        [(1, "ONE", 34.0, -118.0), (2, "TWO", 34.2, -118.0)], "station_id int, division string, station_lat double, station_lon double"
    )
    day = dt.date(2016, 1, 1)
    # Made-up incident repeated under one report number, plus one other report.
    incidents = spark.createDataFrame(
        [(7, day, 30, "W", 34.01, -118.0, 101, 2), (7, day, 30, "W", 34.01, -118.0, 101, 2), (8, day, 30, "W", 34.19, -118.0, 102, 1)],
        INCIDENT_DDL,
    )
    assigned = distances.assigned_distance_by_year(incidents, stations).collect()
    nearest = distances.nearest_distance_by_year(incidents, stations).collect()
    assert [(r.year, r.incident_count) for r in assigned] == [(2016, 3)]
    assert [(r.year, r.incident_count) for r in nearest] == [(2016, 2)]
    assert nearest[0].avg_distance_km < assigned[0].avg_distance_km
    by_division = {r.division: r.incident_count for r in distances.nearest_distance_by_division(incidents, stations).collect()}
    assert by_division == {"ONE": 1, "TWO": 1}


def test_sql_over_named_tables(spark):
    from patrolscope.plans.sql import sql_over, sql_over_view

    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id int, k string")
    got = sql_over(spark, "SELECT k, COUNT(*) AS n FROM {t} GROUP BY k ORDER BY k", t=df).collect()
    assert [(r.k, r.n) for r in got] == [("a", 2), ("b", 1)]
    got = sql_over_view(spark, "SELECT MAX(id) AS m FROM some_view", df, "some_view").collect()
    assert got[0].m == 3


def test_station_distance_dispatches(spark, data_root):
    import os

    import pytest

    from patrolscope.sources import catalog

    d = os.path.join(data_root, "odd")
    inc, st = catalog.incidents(spark, d), catalog.stations(spark, d)
    from tests.helpers import assert_same_rows

    assert_same_rows(
        distances.station_distance(inc, st, "assigned", "year").collect(),
        distances.assigned_distance_by(inc, st, "year").collect(),
    )
    with pytest.raises(ValueError):
        distances.station_distance(inc, st, "farthest", "year")


def test_near_repeats_need_another_report_close_by_and_later(spark):
    from patrolscope.plans.near_repeats import near_repeat_risk

    def on(day):
        return dt.date(2016, 3, 1) + dt.timedelta(days=day)

    # Made-up thefts: 2 is a week after 1 and 11 m away, 3 is 8 days after 1 but 1.1 km away, 1 was corrected later.
    rows = [(1, 330, on(0), 34.0, -118.0), (1, 330, on(3), 34.0, -118.0), (2, 330, on(7), 34.0001, -118.0), (2, 330, on(7), 34.0001, -118.0),
            (3, 330, on(8), 34.01, -118.0), (4, 440, on(1), 34.0, -118.0), (5, 330, on(63), 34.0001, -118.0)]
    # The same across the date line, near a pole.
    rows += [(6, 550, on(0), 89.9, 180.0), (7, 550, on(20), 89.9, -179.95)]
    incidents = spark.createDataFrame(rows, "dr_no bigint, crm_cd int, date_occ date, lat double, lon double")
    found = {(r.crm_cd, r.week): (r.incident_count, r.repeat_count) for r in near_repeat_risk(incidents).collect()}
    assert len(found) == 3 * 8
    assert {key: counts for key, counts in found.items() if counts[1]} == {(330, 1): (4, 1), (330, 8): (4, 1), (550, 3): (2, 1)}
    assert near_repeat_risk(incidents.limit(0)).count() == 0


def test_forecast_learns_from_the_past_alone_and_beats_last_years_counts(spark, data_root):
    from patrolscope.plans.forecast import area_month_forecast
    from patrolscope.sources import catalog

    incidents = catalog.incidents(spark, f"{data_root}/sf0.01").select("area", "date_occ")
    rows = area_month_forecast(incidents).collect()
    last = {(r.area, r.month): r.n for r in incidents.where("year(date_occ) = 2018").selectExpr("area", "month(date_occ) month")
            .groupBy("area", "month").count().withColumnRenamed("count", "n").collect()}
    assert len(rows) == 12 * len({r.area for r in rows})
    assert sum(abs(r.forecast - r.actual) for r in rows) < sum(abs(last.get((r.area, r.month), 0) - r.actual) for r in rows)
    past = area_month_forecast(incidents.where("date_occ < '2019-01-01'")).collect()
    assert {(r.area, r.month, r.forecast) for r in past} == {(r.area, r.month, r.forecast) for r in rows}


def test_second_nearest_station_on_either_path(spark, monkeypatch):
    from patrolscope.operators import joins

    stations = spark.createDataFrame([(1, "ONE", 34.0, -118.0), (2, "TWO", 34.1, -118.0), (3, "THREE", 34.5, -118.0), (4, "NOWHERE", None, None)],
                                     "station_id int, division string, station_lat double, station_lon double")
    day = dt.date(2016, 1, 1)
    # Made-up incidents; report 7 lies at two points, the closer one counts.
    incidents = spark.createDataFrame([(7, day, 30, "W", 34.01, -118.0, 101, 2), (7, day, 30, "W", 34.04, -118.0, 101, 2), (8, day, 30, "W", 34.09, -118.0, 102, 1)], INCIDENT_DDL)
    for bound in (10_000, 2):
        monkeypatch.setattr(joins, "MAX_NEAREST_SITES", bound)
        found = {r.station_id: r for r in distances.station_closure_impact(incidents, stations).collect()}
        assert {i: r.incident_count for i, r in found.items()} == {1: 1, 2: 1, 3: 0}
        assert 1.1 < found[1].avg_distance_km < 1.12 and 9.97 < found[1].avg_next_km < 9.99
        assert found[3].avg_distance_km is None and found[3].avg_next_km is None


def test_late_arrivals_count_whole_days_after_the_report(spark):
    from patrolscope.plans.calendar import late_arrivals_by_year

    # Made-up arrivals: 30 days and 23 hours, exactly 31 days, and a row without a report date.
    rows = [("2016-01-01", "2016-01-31 23:00:00"), ("2016-01-01", "2016-02-01 00:00:00"), (None, "2016-02-01 00:00:00"), ("2017-05-05", "2017-05-05 01:00:00")]
    table = spark.createDataFrame(rows, "d string, t string").selectExpr("cast(d as date) date_rptd", "to_timestamp(t || 'Z') loaded_at")
    found = {tuple(r) for r in late_arrivals_by_year(table).collect()}
    assert found == {(2016, 2, 1, 31), (2017, 1, 0, 0)}


def test_incidents_nearer_to_another_station(spark):
    stations = spark.createDataFrame([(1, "ONE", 34.0, -118.0), (2, "TWO", 34.2, -118.0)],
                                     "station_id int, division string, station_lat double, station_lon double")
    day = dt.date(2016, 1, 1)
    rows = [(1, day, 30, "W", 34.01, -118.0, None, 1), (2, day, 30, "W", 34.19, -118.0, None, 1), (3, day, 30, "W", 34.19, -118.0, None, 2),
            (4, day, 30, "W", 34.0, -118.0, None, 9), (5, day, 30, "W", 0.0, -118.0, None, 1)]
    found = {tuple(r) for r in distances.nearest_vs_assigned_by_division(spark.createDataFrame(rows, INCIDENT_DDL), stations).collect()}
    assert found == {("ONE", 2, 1, 0.5), ("TWO", 1, 0, 0.0)}

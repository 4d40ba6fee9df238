"""Busiest points and weapon mix per year on small hand-built rows: a hot point, ties,
NULL dates and weapons, and points at zero that are not on the map."""

from __future__ import annotations

import datetime as dt

from patrolscope.plans import profiles

SCHEMA = "date_occ date, lat double, lon double, weapon_used_cd int"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_repeat_locations_ranks_ties_and_skips_unlocated(spark):
    d15, d16 = dt.date(2015, 3, 1), dt.date(2016, 7, 9)
    rows = (
        [(d15, 34.0, -118.0, None)] * 5  # the hot point of 2015
        + [(d15, 34.2, -118.1, None)] * 2  # tied with the next one on count; smaller lat wins
        + [(d15, 34.3, -118.0, None)] * 2
        + [(d15, 0.0, -118.0, None)] * 9  # lat 0 is not on the map
        + [(d15, None, -118.0, None)] * 9  # no lat
        + [(d16, 34.0, -118.0, None)]
        + [(None, 34.5, -118.5, None)] * 3  # no date: a year of its own (NULL)
    )
    got = profiles.repeat_locations(_rows(spark, rows), n=2).collect()
    want = {
        (2015, 1, 34.0, -118.0, 5),
        (2015, 2, 34.2, -118.1, 2),
        (2016, 1, 34.0, -118.0, 1),
        (None, 1, 34.5, -118.5, 3),
    }
    assert {tuple(r) for r in got} == want


def test_weapon_mix_counts_every_row_once(spark):
    d = dt.date(2018, 1, 1)
    rows = [(d, 1.0, 1.0, 100), (d, 1.0, 1.0, 199), (d, 1.0, 1.0, 200), (d, 1.0, 1.0, 99),
            (d, 1.0, 1.0, None), (d, 1.0, 1.0, None), (None, 1.0, 1.0, 150)]
    got = {tuple(r) for r in profiles.incidents_by_weapon_year(_rows(spark, rows)).collect()}
    assert got == {(2018, 6, 2, 2, 2), (None, 1, 1, 0, 0)}

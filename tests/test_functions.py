"""Edge cases of the column parsers, recodings and predicates.

All values here, including the corrupted dates, times and amounts, are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patrolscope.functions.categories import day_part, decode_descent
from patrolscope.functions.parsing import currency_to_int, parse_date, parse_hhmm, zip5
from patrolscope.functions.predicates import at_premise, has_known_age, in_year, is_firearm, is_located


def _eval(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date_is_strict(spark):
    values = ["03/04/2015 12:00:00 AM", "02/30/2015 12:00:00 AM", "3/4/2015 12:00:00 AM", "junk", "", "2015-03-04", None]
    assert _eval(spark, values, parse_date) == [dt.date(2015, 3, 4), None, None, None, None, None, None]


@pytest.mark.parametrize(
    "text, expected",
    [("0500", 500), (" 830", 830), ("12.5", 12), ("2400", 2400), ("9999", 9999), ("x", None), ("", None), ("-5", None), (None, None)],
)
def test_parse_hhmm(spark, text, expected):
    assert _eval(spark, [text], parse_hhmm) == [expected]


def test_currency_to_int(spark):
    values = ["$1,200,000", "$0", "---", "", "$52,300", "12.5", None]
    assert _eval(spark, values, currency_to_int) == [1200000, 0, None, None, 52300, None, None]


def test_zip5(spark):
    assert _eval(spark, ["90012-1234", "90012", "n/a", None], zip5) == [90012, 90012, None, None]


def test_day_part_boundaries(spark):
    values = [500, 1159, 1200, 1659, 1700, 2059, 0, 459, 2100, 2400, None]
    expected = ["Morning"] * 2 + ["Afternoon"] * 2 + ["Evening"] * 2 + ["Night"] * 5
    assert _eval(spark, values, day_part, "v int") == expected


def test_decode_descent_is_exact(spark):
    values = ["H", "L", "M", "W", "B", "A", "w", " H", "-", None]
    expected = ["Hispanic/Latin/Mexican"] * 3 + ["White", "Black"] + ["Unknown"] * 5
    assert _eval(spark, values, decode_descent) == expected


def test_predicates(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0), (34.0, 0.0), (0.0, -118.0), (None, -118.0), (34.0, -118.0)], "lat double, lon double"
    )
    assert [tuple(r) for r in df.where(is_located()).collect()] == [(34.0, -118.0)]
    assert _eval(spark, [99, 100, 199, 200, None], is_firearm, "v int") == [False, True, True, False, None]
    assert _eval(spark, ["STREET", "Street", "STREET ", None], at_premise) == [True, False, False, None]
    assert _eval(spark, [-1, 0, 1, None], has_known_age, "v int") == [False, False, True, None]
    days = [dt.date(2014, 12, 31), dt.date(2015, 1, 1), dt.date(2015, 12, 31), dt.date(2016, 1, 1)]
    assert _eval(spark, days, lambda c: in_year(c, 2015), "v date") == [False, True, True, False]

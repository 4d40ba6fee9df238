"""Typing of the raw extracts into the tables every report reads.

Each function is one projection over its input, so Catalyst collapses it into the
scan: only the columns a report uses are read, and rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolscope.functions.parsing import currency_to_int, parse_date, parse_hhmm, zip5

# Incident columns that typing changes, and the rule for each.
INCIDENT_TYPING = {
    "date_rptd": lambda c: parse_date(c),
    "date_occ": lambda c: parse_date(c),
    "time_occ": lambda c: parse_hhmm(c),
}


def type_incidents(raw: DataFrame) -> DataFrame:
    """Dates as dates, time as an HHMM int; every other column passes through unchanged.

    ``raw`` is a conformed extract, so age and coordinates already carry their
    declared types.
    """
    cols = []
    for name in raw.columns:
        rule = INCIDENT_TYPING.get(name)
        c = F.col(f"`{name}`")
        cols.append(rule(c).alias(name) if rule else c)
    return raw.select(*cols)


def type_income(raw: DataFrame) -> DataFrame:
    """Median income per ZIP, community and survey year as an int."""
    return raw.select(
        "zip_code",
        "community",
        currency_to_int("estimated_median_income").alias("median_income"),
        "income_year",
    )


def type_geocodes(raw: DataFrame) -> DataFrame:
    """Point to five-digit ZIP."""
    return raw.select("lat", "lon", zip5("zipcode").alias("zip"))


def type_stations(raw: DataFrame) -> DataFrame:
    """Stations keyed by the patrol area they serve, with named coordinates."""
    return raw.select(
        F.col("prec").alias("station_id"),
        "division",
        F.col("y").alias("station_lat"),
        F.col("x").alias("station_lon"),
        "fid",
        "location",
    )

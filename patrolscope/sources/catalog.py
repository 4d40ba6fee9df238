"""The four extracts of a source folder, raw or typed.

``source_dir`` holds one table per extract: ``incidents``, ``geocodes``, ``income``
and ``stations``, each a Parquet file or folder named ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patrolscope.sources.extracts import read_named_extract
from patrolscope.sources.schemas import GEOCODES, INCIDENTS, INCOME, STATIONS
from patrolscope.sources.typed import type_geocodes, type_incidents, type_income, type_stations


def raw_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_named_extract(spark, source_dir, INCIDENTS)


def raw_geocodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_named_extract(spark, source_dir, GEOCODES)


def raw_income(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_named_extract(spark, source_dir, INCOME)


def raw_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_named_extract(spark, source_dir, STATIONS)


def incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed incidents: dates, HHMM time, age and coordinates typed; all rows kept."""
    return type_incidents(raw_incidents(spark, source_dir))


def geocodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed geocodes: (lat, lon, zip)."""
    return type_geocodes(raw_geocodes(spark, source_dir))


def income(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed income: (zip_code, community, median_income, income_year)."""
    return type_income(raw_income(spark, source_dir))


def stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed stations: (station_id, division, station_lat, station_lon, fid, location)."""
    return type_stations(raw_stations(spark, source_dir))

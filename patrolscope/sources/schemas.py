"""Declared schemas of the four raw extracts.

Columns are bound by name, never by position, so extracts whose columns come in
another order, or carry extra columns, still load.
"""

from __future__ import annotations

from pyspark.sql import types as T

INCIDENTS = "incidents"
GEOCODES = "geocodes"
INCOME = "income"
STATIONS = "stations"


RAW_INCIDENTS = T.StructType(
    [
        T.StructField("dr_no", T.LongType()),
        T.StructField("date_rptd", T.StringType()),
        T.StructField("date_occ", T.StringType()),
        T.StructField("time_occ", T.StringType()),
        T.StructField("area", T.IntegerType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("rpt_dist_no", T.IntegerType()),
        T.StructField("crm_cd", T.IntegerType()),
        T.StructField("crm_cd_desc", T.StringType()),
        T.StructField("mocodes", T.StringType()),
        T.StructField("vict_age", T.IntegerType()),
        T.StructField("vict_sex", T.StringType()),
        T.StructField("vict_descent", T.StringType()),
        T.StructField("premis_cd", T.IntegerType()),
        T.StructField("premis_desc", T.StringType()),
        T.StructField("weapon_used_cd", T.IntegerType()),
        T.StructField("weapon_desc", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("status_desc", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("cross_street", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_GEOCODES = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("zipcode", T.StringType()),
    ]
)

RAW_INCOME = T.StructType(
    [
        T.StructField("zip_code", T.IntegerType()),
        T.StructField("community", T.StringType()),
        T.StructField("estimated_median_income", T.StringType()),
        T.StructField("income_year", T.IntegerType()),
    ]
)

RAW_STATIONS = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("fid", T.IntegerType()),
        T.StructField("division", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("prec", T.IntegerType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    INCIDENTS: RAW_INCIDENTS,
    GEOCODES: RAW_GEOCODES,
    INCOME: RAW_INCOME,
    STATIONS: RAW_STATIONS,
}

"""Reading extracts by column name, from Parquet and from headered CSV."""

from __future__ import annotations

import datetime as dt
import os

from patrolscope.sources.extracts import conform, normalize_name, read_extract
from patrolscope.sources.schemas import RAW_INCIDENTS, RAW_INCOME
from patrolscope.sources.typed import type_income, type_incidents


def test_normalize_name():
    assert normalize_name("AREA ") == "area"
    assert normalize_name("DATE OCC") == "date_occ"
    assert normalize_name(" Vict  Age") == "vict_age"


def test_csv_binds_columns_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "incidents_csv")
    os.makedirs(path)
    # A made-up extract: shuffled headers, odd spacing and case, one extra column.
    text = (
        '"Time OCC","AREA ",DR_NO,"DATE OCC","Date Rptd",Vict Age,LAT,LON,Extra\n'
        "0530,01,150100001,03/04/2015 12:00:00 AM,03/05/2015 12:00:00 AM,34,34.0522,-118.2437,x\n"
        "12.5,x,150100002,02/30/2015 12:00:00 AM,junk,,0,0,y\n"
    )
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write(text)
    raw = read_extract(spark, path, RAW_INCIDENTS, fmt="csv")
    assert raw.columns[: len(RAW_INCIDENTS.fields)] == [f.name for f in RAW_INCIDENTS.fields]
    assert raw.columns[-1] == "Extra"
    typed = type_incidents(raw).orderBy("dr_no").collect()
    first, second = typed
    assert (first.dr_no, first.area, first.time_occ, first.date_occ, first.vict_age) == (
        150100001, 1, 530, dt.date(2015, 3, 4), 34,
    )
    assert (second.area, second.time_occ, second.date_occ, second.date_rptd, second.vict_age) == (None, 12, None, None, None)
    assert first.Extra == "x" and first.crm_cd is None


def test_conform_keeps_rows_and_casts_leniently(spark):
    df = spark.createDataFrame([("90012", "Elm", "$52,300", "2015"), ("bad", "Oak", "---", "2015")], "Zip_Code string, community string, estimated_median_income string, income_year string")
    typed = type_income(conform(df, RAW_INCOME)).collect()
    assert [(r.zip_code, r.median_income, r.income_year) for r in typed] == [(90012, 52300, 2015), (None, None, 2015)]

"""Loading reports: the typed tables and the profile of the typed incident table."""

from __future__ import annotations

from patrolscope.plans.sql_fragments import currency_sql, date_sql, hhmm_sql, zip5_sql
from patrolscope.sources.schemas import RAW_INCIDENTS

# Spark short type names of the typed incident table, column by column.
TYPED_INCIDENT_TYPES = [
    (f.name, {"date_rptd": "date", "date_occ": "date", "time_occ": "int"}.get(f.name, f.dataType.simpleString()))
    for f in RAW_INCIDENTS.fields
]


def _typed_incident_select() -> str:
    cols = []
    for f in RAW_INCIDENTS.fields:
        c = f.name
        if c in ("date_rptd", "date_occ"):
            cols.append(f"{date_sql(c)} AS {c}")
        elif c == "time_occ":
            cols.append(f"{hhmm_sql(c)} AS {c}")
        else:
            cols.append(c)
    return "SELECT " + ", ".join(cols) + " FROM incidents"


# DuckDB: the typed incident table.
LOAD_INCIDENTS_SQL = _typed_incident_select()

# DuckDB: the typed income table.
LOAD_INCOME_SQL = f"""
SELECT zip_code, community, {currency_sql('estimated_median_income')} AS median_income, income_year FROM income
"""

# DuckDB: the typed geocode table.
LOAD_GEOCODES_SQL = f"SELECT lat, lon, {zip5_sql('zipcode')} AS zip FROM geocodes"

# DuckDB: the typed station table.
LOAD_STATIONS_SQL = """
SELECT prec AS station_id, division, y AS station_lat, x AS station_lon, fid, location FROM stations
"""

# DuckDB: the profile of the typed incident table.
DATASET_PROFILE_SQL = (
    "SELECT CAST(position AS INTEGER) AS position, column_name, data_type, (SELECT COUNT(*) FROM incidents) AS row_count "
    "FROM (VALUES "
    + ", ".join(f"({i + 1}, '{n}', '{t}')" for i, (n, t) in enumerate(TYPED_INCIDENT_TYPES))
    + ") AS t(position, column_name, data_type)"
)

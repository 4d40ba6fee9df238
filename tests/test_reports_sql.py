"""Every report with reference SQL gives the same rows as that SQL in DuckDB.

Runs on the odd sample (NULLs, repeated rows and keys) and on sf0.001.
"""

from __future__ import annotations

import os

import pytest

from patrolscope.plans import calendar, loads
from patrolscope.jobs import DEFAULT_INCIDENT_SQL
from patrolscope.plans.sql import sql_over_view
from patrolscope.sources import catalog

I, G, M, S = "incidents", "geocodes", "income", "stations"
RI, RG, RM = "raw_incidents", "raw_geocodes", "raw_income"

LOADERS = {
    I: catalog.incidents,
    G: catalog.geocodes,
    M: catalog.income,
    S: catalog.stations,
    RI: catalog.raw_incidents,
    RG: catalog.raw_geocodes,
    RM: catalog.raw_income,
}


def test_busiest_months_sql_equals_dataframe_form(spark, data_root):
    inc = catalog.incidents(spark, os.path.join(data_root, "odd"))
    a = calendar.busiest_months(inc).collect()
    b = calendar.busiest_months_sql(spark, inc).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]

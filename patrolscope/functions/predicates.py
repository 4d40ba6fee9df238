"""Row predicates shared by the reports.

Each returns a boolean Column; comparisons with NULL are never true, so NULL inputs
drop out of a ``where``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weapon codes of firearms: 100 up to, not including, 200.
FIREARM_CODES = (100, 200)
STREET_PREMISE = "STREET"
# Case status codes that record an arrest: adult arrest and juvenile arrest.
ARREST_STATUSES = ("AA", "JA")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_located(lat="lat", lon="lon") -> Column:
    """Both coordinates present and non-zero; a point at 0 is not on the map."""
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0)


def in_range(c, lo: int, hi: int) -> Column:
    """``lo <= c < hi``."""
    c = _col(c)
    return (c >= lo) & (c < hi)


def is_firearm(c="weapon_used_cd") -> Column:
    return in_range(c, *FIREARM_CODES)


def is_arrest(c="status") -> Column:
    return _col(c).isin(*ARREST_STATUSES)


def at_premise(c="premis_desc", value: str = STREET_PREMISE) -> Column:
    """Exact, case- and space-sensitive premise match."""
    return _col(c) == F.lit(value)


def in_year(date_col, year: int) -> Column:
    """Date within one calendar year, as a half-open range that sources can push down."""
    d = _col(date_col)
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def has_known_age(c="vict_age") -> Column:
    """Victim age above 0; zero and negatives mean unknown."""
    return _col(c) > 0

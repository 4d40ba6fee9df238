"""Category recodings: parts of the day and victim descent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day as half-open HHMM ranges [start, end); anything else is Night.
DAY_PARTS: tuple[tuple[str, int, int], ...] = (
    ("Morning", 500, 1200),
    ("Afternoon", 1200, 1700),
    ("Evening", 1700, 2100),
)
DAY_PART_DEFAULT = "Night"

# Victim descent codes and their report labels; any other value, NULL included, is Unknown.
DESCENT_LABELS: Mapping[str, str] = {
    "W": "White",
    "B": "Black",
    "H": "Hispanic/Latin/Mexican",
    "L": "Hispanic/Latin/Mexican",
    "M": "Hispanic/Latin/Mexican",
}
DESCENT_DEFAULT = "Unknown"


def bucketize(c, ranges: Sequence[tuple[str, int, int]] = DAY_PARTS, default: str = DAY_PART_DEFAULT) -> Column:
    """Label of the first half-open range holding the value; ``default`` otherwise (NULL too)."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, lo, hi in ranges:
        cond = (c >= lo) & (c < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def day_part(hhmm) -> Column:
    """Morning, Afternoon, Evening or Night for an HHMM int."""
    return bucketize(hhmm, DAY_PARTS, DAY_PART_DEFAULT)


def recode(c, mapping: Mapping[str, str], default: str) -> Column:
    """Exact, case-sensitive lookup of a value in ``mapping``; ``default`` when absent or NULL."""
    c = F.col(c) if isinstance(c, str) else c
    pairs = []
    for key, label in mapping.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(default))


def decode_descent(c) -> Column:
    """Report label of a one-letter descent code."""
    return recode(c, DESCENT_LABELS, DESCENT_DEFAULT)

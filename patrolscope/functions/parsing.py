"""Lenient parsers for the raw text columns of the extracts.

Every parser returns NULL for text it cannot read instead of failing the job, so
one bad value never stops a load over billions of rows. All of them are built-in
Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text of the extracts, e.g. "03/04/2015 12:00:00 AM". Spark's parser is
# strict: two-digit month and day and a real calendar day are required.
TIMESTAMP_TEXT_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, fmt: str = TIMESTAMP_TEXT_FORMAT) -> Column:
    """Date part of timestamp text; anything that does not match ``fmt`` is NULL."""
    return F.try_to_date(_col(c), fmt)


def lenient_int(c) -> Column:
    """Whole number from text: trim spaces, drop a trailing fraction, read the digits.

    ``"0530"`` gives 530, ``" 830"`` 830 and ``"12.5"`` 12; signs, letters, empty text,
    values beyond the int range and NULL give NULL.
    """
    digits = F.regexp_extract(F.trim(_col(c)), r"^([0-9]+)(\.[0-9]+)?$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def parse_hhmm(c) -> Column:
    """Clock time as an HHMM int, read leniently; values such as 2400 are kept as read."""
    return lenient_int(c)


def currency_to_int(c) -> Column:
    """Whole-number amount from currency text: every ``$`` and ``,`` is removed first.

    ``"$1,200,000"`` gives 1200000; empty text, ``"---"`` and fractions give NULL.
    """
    digits = F.regexp_replace(_col(c), r"[$,]", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("int"))


def zip5(c) -> Column:
    """Five-digit ZIP from ZIP or ZIP+4 text; other text gives NULL."""
    head = F.substring(_col(c), 1, 5)
    return F.when(head.rlike(r"^[0-9]+$"), head.try_cast("int"))

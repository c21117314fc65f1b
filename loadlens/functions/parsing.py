"""Parsing of the feeds' text fields into typed values.

All functions are built-in Spark expressions (they stay inside whole-stage
codegen).  Each returns NULL for text it cannot parse, so the staging jobs can
both type rows and detect violations with the same expression: a non-NULL
source whose parse is NULL is a violation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadlens.feeds import MW

# ISO date-time shape: yyyy-MM-dd, then T or space, then at least HH:mm.
_DATE_PART = 10
_MIN_DATETIME_LEN = 16


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c) -> Column:
    """Feed number text in dot form: every comma becomes a dot, spaces trimmed."""
    return F.trim(F.replace(_col(c), F.lit(","), F.lit(".")))


def parse_decimal(c, dtype=MW) -> Column:
    """MW text -> decimal(12,3), rounding half away from zero.

    Accepts a dot or comma separator, surrounding spaces and exponent form.
    Thousands separators, ``NaN``, empty text and values that overflow the
    type give NULL.
    """
    return decimal_text(c).try_cast(dtype)


def is_number(c) -> Column:
    """Whether the text has the form of a decimal number, whatever its size."""
    return decimal_text(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def is_iso_datetime(c) -> Column:
    """Date, ``T`` or space, then a time of at least hours and minutes.

    Spark's cast would also take a bare date (as midnight); the feeds' keys
    must carry a time, so the shape is checked first with cheap string
    functions instead of a regular expression.
    """
    text = F.trim(_col(c))
    return (F.length(text) >= _MIN_DATETIME_LEN) & \
        F.substring(text, _DATE_PART + 1, 1).isin("T", " ") & \
        (F.substring(text, 5, 1) == "-") & (F.substring(text, _DATE_PART + 4, 1) == ":")


def parse_utc(c) -> Column:
    """Date-time text -> TIMESTAMP_NTZ holding UTC.

    Space or ``T`` separator, fraction kept; a trailing ``Z`` or ``+hh:mm`` is
    ignored (the NTZ cast drops it), because the feeds' UTC fields are UTC
    whatever they are spelled.  Bare dates and junk give NULL.
    """
    return F.when(is_iso_datetime(c), F.trim(_col(c)).try_cast("timestamp_ntz"))


def is_iso_date(c) -> Column:
    """``yyyy-MM-dd`` shape, checked with cheap string functions."""
    text = F.trim(_col(c))
    return (F.length(text) == _DATE_PART) & (F.substring(text, 5, 1) == "-") & \
        (F.substring(text, 8, 1) == "-")


def parse_date(c) -> Column:
    """``yyyy-MM-dd`` text -> DATE; anything else gives NULL."""
    return F.when(is_iso_date(c), F.trim(_col(c)).try_cast("date"))

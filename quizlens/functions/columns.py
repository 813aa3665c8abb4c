"""Scalar column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
Calendar parts are derived from epoch arithmetic and are UTC whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# Leading or trailing white space in the Unicode sense: spaces, tabs, no-break spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: str | Column, unit: str = "ms") -> Column:
    """Epoch number in ``s``, ``ms``, ``us`` or ``ns`` to a timestamp."""
    c = col_of(c)
    if unit == "s":
        return F.timestamp_seconds(c)
    if unit == "ms":
        return F.timestamp_millis(c.cast("long"))
    if unit == "us":
        return F.timestamp_micros(c.cast("long"))
    if unit == "ns":
        return F.timestamp_micros(F.floor(c / F.lit(1000)).cast("long"))
    raise ValueError(f"unknown epoch unit {unit!r}")


def parse_timestamp(c: str | Column, lenient: bool = True) -> Column:
    """Timestamp text with optional time, seconds, fraction and offset; without an offset it is UTC.

    An offset can be ``Z``, ``+09``, ``+0900`` or ``+09:00``.
    """
    c = F.trim(col_of(c))
    c = F.regexp_replace(c, r"^(\d{4}-\d{2}-\d{2})$", "$1 00:00:00")
    c = F.regexp_replace(c, r"^(\S+[ T]\d{1,2}:\d{2})(?![:\d])", "$1:00")
    c = F.regexp_replace(c, r"(:\d{2}(?:\.\d+)?) ?([+-]\d{2})$", "$1$2:00")
    has_zone = c.rlike(r":\d{2}(\.\d+)? ?(Z|[+-]\d{2}:?\d{2})$")
    text = F.when(has_zone, c).otherwise(F.concat(c, F.lit("Z")))
    return F.try_to_timestamp(text) if lenient else F.to_timestamp(text)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (space, tab, no-break space)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def normalize_text(c: str | Column) -> Column:
    """Lower-case and strip surrounding Unicode white space."""
    return F.lower(strip_space(c))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day 0-23 of a timestamp, in UTC."""
    return F.pmod(F.floor(F.unix_micros(col_of(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp, in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def day_name(d: str | Column) -> Column:
    """Full English weekday name of a date, 'Monday' to 'Sunday'."""
    return F.date_format(col_of(d), "EEEE")


# Weekday names in calendar order, Monday first, for the weekday-by-hour grids.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

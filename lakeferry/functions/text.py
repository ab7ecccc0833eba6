"""Text and time expressions shared by the checks and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex white space: space, tab, LF, vertical tab, form feed, CR.
_EDGE_SPACE = r"^\s+|\s+$"


def trim_ws(col: Column) -> Column:
    """Remove surrounding white space (not only spaces, unlike ``trim``)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_code(col: Column) -> Column:
    """Canonical form of a code value: trimmed and upper-cased."""
    return F.upper(trim_ws(col))


def norm_status(col: Column) -> Column:
    """Status compared ignoring case and surrounding white space."""
    return F.lower(trim_ws(col))


def csv_text_at_risk(col: Column) -> Column:
    """True when a plain CSV export would alter this text value."""
    return (
        col.rlike(r"^\s|\s$")
        | (col == "")
        | (col == "\\N")
        | col.contains('"')
        | col.contains("\r")
        | col.contains("\n")
    )


def csv_timestamp_at_risk(col: Column) -> Column:
    """True when a timestamp has sub-millisecond digits (CSV keeps milliseconds)."""
    return F.pmod(F.unix_micros(col.cast("timestamp")), F.lit(1000)) != 0


def utc_wall(ts: Column) -> Column:
    """A ``timestamp`` instant as UTC wall-clock ``timestamp_ntz``, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall(ts))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, both of one timestamp type."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_units(micros: Column, unit_micros: int) -> Column:
    """Whole units from a microsecond count, rounded down."""
    return F.floor(micros / F.lit(unit_micros)).cast("bigint")

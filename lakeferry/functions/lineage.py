"""Lineage columns stamped on every landed row.

``_extraction_ts`` is one instant per table (``current_timestamp`` is fixed for
a whole query, or a pinned ``at``); ``_source_schema`` is the schema's logical
name, never the physical database; ``_source_table`` is the table name.
A source column with one of these names (in any case) is replaced in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXTRACTION_TS = "_extraction_ts"
SOURCE_SCHEMA = "_source_schema"
SOURCE_TABLE = "_source_table"
LINEAGE_COLUMNS = (EXTRACTION_TS, SOURCE_SCHEMA, SOURCE_TABLE)


def replace_or_append(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Set columns by name, ignoring case: same-named ones keep their position.

    A column is never duplicated; new names are appended in the given order.
    """
    wanted = {name.lower(): (name, expr) for name, expr in columns.items()}
    out, used = [], set()
    for field in df.schema.fields:
        key = field.name.lower()
        if key in wanted and key not in used:
            name, expr = wanted[key]
            out.append(expr.alias(name))
            used.add(key)
        elif key in wanted:
            continue
        else:
            out.append(F.col(f"`{field.name.replace('`', '``')}`"))
    for key, (name, expr) in wanted.items():
        if key not in used:
            out.append(expr.alias(name))
    return df.select(*out)


def extraction_instant(at: dt.datetime | None = None) -> Column:
    """The extraction instant: pinned when ``at`` is given (must be time-zone aware)."""
    if at is None:
        return F.current_timestamp()
    if at.tzinfo is None:
        raise ValueError("pin the extraction instant with a time-zone aware datetime")
    return F.lit(at.astimezone(dt.timezone.utc)).cast("timestamp")


def with_extraction_ts(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return replace_or_append(df, {EXTRACTION_TS: extraction_instant(at)})


def with_source(df: DataFrame, schema_name: str, table: str) -> DataFrame:
    return replace_or_append(
        df, {SOURCE_SCHEMA: F.lit(schema_name), SOURCE_TABLE: F.lit(table)}
    )


def stamp(df: DataFrame, schema_name: str, table: str, at: dt.datetime | None = None) -> DataFrame:
    """All three lineage columns in one projection."""
    return replace_or_append(
        df,
        {
            EXTRACTION_TS: extraction_instant(at),
            SOURCE_SCHEMA: F.lit(schema_name),
            SOURCE_TABLE: F.lit(table),
        },
    )


def utc_text(ts: Column) -> Column:
    """A ``timestamp`` as UTC text ``YYYY-MM-DD HH:MM:SS`` whatever the session zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")

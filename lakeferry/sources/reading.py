"""Reading source tables: whole, by query, discovered, or split in ranges.

A split read turns one table into ``n`` disjoint predicate ranges of a split
column, each read by its own task with no shuffle.  Bounds only set the
stride: rows outside them land in the first or last range, and NULL split
values go to the first range, so wrong bounds change the balance of the
tasks but never the rows.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.config import Source, check_name
from lakeferry.sources.connectors import sql_string

BASE_TABLE = "BASE TABLE"


def read_table(
    spark: SparkSession,
    source: Source,
    table: str,
    *,
    split_by: str | None = None,
    num_splits: int = 1,
    bounds: tuple | None = None,
    cuts: Sequence | None = None,
) -> DataFrame:
    """All rows and columns of ``table`` with the types the source reports.

    With ``split_by`` and ``num_splits > 1`` the table is read as that many
    ranges in parallel; ``bounds`` defaults to the column's MIN and MAX,
    computed inside the source.  ``cuts`` gives the range boundaries instead
    (for example from ``operators.splits.quantile_boundaries`` on a skewed
    column), one range per gap plus the two open ends.
    """
    check_name(table, "table name")
    connector = source.connector
    if split_by and cuts:
        column = connector.dialect.quote_name(split_by)
        return connector.read_predicates(spark, source.database, table, boundary_predicates(column, sorted(set(cuts))))
    if not split_by or num_splits <= 1:
        return connector.read_table(spark, source.database, table)
    if bounds is None:
        bounds = source_bounds(spark, source, table, split_by)
    lower, upper = bounds
    if lower is None or upper is None:
        return connector.read_table(spark, source.database, table)
    predicates = range_predicates(
        connector.dialect.quote_name(split_by), lower, upper, num_splits
    )
    return connector.read_predicates(spark, source.database, table, predicates)


def read_query(spark: SparkSession, source: Source, sql: str, tables: Mapping[str, str] | None = None) -> DataFrame:
    """Run a query inside the source; tables are written as ``{name}``, or as a key of ``tables``."""
    return source.connector.read_query(spark, source.database, sql, tables)


def source_bounds(spark: SparkSession, source: Source, table: str, column: str) -> tuple:
    """MIN and MAX of a column, computed by the source (one row returned)."""
    q = source.connector.dialect.quote_name(column)
    row = read_query(spark, source, f"SELECT MIN({q}) AS lo, MAX({q}) AS hi FROM {{source}}", {"source": table}).first()
    return (row[0], row[1]) if row else (None, None)


class ConnectionLimit:
    """At most ``most`` connections to the sources at once, over all jobs that share the limit."""

    def __init__(self, most: int) -> None:
        self.most, self._free, self._change = most, most, threading.Condition()

    @contextmanager
    def hold(self, connections: int) -> Iterator[None]:
        """Wait until that many connections are free; a table that needs more than there are takes all."""
        connections = min(connections, self.most)
        with self._change:
            self._change.wait_for(lambda: self._free >= connections)
            self._free -= connections
        try:
            yield
        finally:
            with self._change:
                self._free += connections
                self._change.notify_all()


def split_ranges(spark: SparkSession, source: Source, table: str, column: str, most: int) -> tuple[int, tuple]:
    """How many ranges a table is read in, and its bounds: never more ranges than a whole-number key has values."""
    lower, upper = source_bounds(spark, source, table, column)
    if lower is None:
        return 1, (None, None)
    span = int(upper) - int(lower) + 1 if isinstance(lower, int | decimal.Decimal) else most
    return max(1, min(most, span)), (lower, upper)


#: Types of a primary key that can be cut into ranges of equal width.
WHOLE_NUMBERS = ("tinyint", "smallint", "mediumint", "int", "bigint")


def split_columns(captures: DataFrame) -> dict[tuple[str, str], str]:
    """The column by which each table can be read in ranges: a primary key of one whole number.

    ``captures`` holds column definitions (``information_schema.columns`` with
    ``captured_at``); the latest capture of each table counts, and repeated rows once.
    """
    latest = captures.groupBy("table_schema", "table_name").agg(F.max("captured_at").alias("captured_at"))
    keys = (
        captures.where(F.col("column_key") == "PRI")
        .join(latest, ["table_schema", "table_name", "captured_at"])
        .groupBy("table_schema", "table_name")
        .agg(F.collect_set(F.struct("column_name", F.lower("data_type").alias("kind"))).alias("key"))
        .where((F.size("key") == 1) & F.col("key")[0]["kind"].isin(*WHOLE_NUMBERS))
    )
    rows = keys.select("table_schema", "table_name", F.col("key")[0]["column_name"]).collect()
    return {(r[0], r[1]): r[2] for r in rows}


def discover_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Base tables of the source database in code-point order; views excluded."""
    listed = source.connector.list_tables(spark, source.database)
    return (
        listed.where(F.col("table_type") == F.lit(BASE_TABLE))
        .select("table_name")
        .distinct()
        .orderBy("table_name")
    )


def discovered_names(spark: SparkSession, source: Source) -> list[str]:
    """Discovery result as a list (catalog metadata only, never table rows)."""
    names = [r[0] for r in discover_tables(spark, source).collect()]
    # Python compares strings by code point, the order tables are extracted in.
    return sorted(names)


def equal_width_bounds(lower: int, upper: int, n: int) -> list[int]:
    """Interior boundaries of ``n`` equal-width ranges covering [lower, upper].

    stride = ceil((upper - lower + 1) / n); boundary i = lower + i * stride.
    """
    stride = max(1, math.ceil((upper - lower + 1) / n))
    return [lower + i * stride for i in range(1, n)]


def _literal(value) -> str:
    if isinstance(value, dt.datetime):
        return sql_string(value.isoformat(sep=" "))
    if isinstance(value, dt.date):
        return sql_string(value.isoformat())
    if isinstance(value, str):
        return sql_string(value)
    return str(value)


def range_predicates(column_sql: str, lower, upper, n: int) -> list[str]:
    """SQL predicates for ``n`` disjoint ranges that together cover every row.

    The first range also takes NULL and values below ``lower``; the last
    takes values above ``upper``.  Integer bounds give equal-width ranges;
    other ordered types are split at the given bounds only.
    """
    if isinstance(lower, int) and isinstance(upper, int):
        cuts = equal_width_bounds(lower, upper, n)
    else:
        cuts = _interpolate(lower, upper, n)
    return boundary_predicates(column_sql, cuts)


def boundary_predicates(column_sql: str, cuts: Sequence) -> list[str]:
    """Ranges split at sorted ``cuts``: (-inf, c1) + NULL, [c1, c2), ..., [ck, +inf)."""
    if not cuts:
        return ["1 = 1"]
    lits = [_literal(c) for c in cuts]
    preds = [f"({column_sql} < {lits[0]} OR {column_sql} IS NULL)"]
    for lo, hi in zip(lits, lits[1:]):
        preds.append(f"({column_sql} >= {lo} AND {column_sql} < {hi})")
    preds.append(f"({column_sql} >= {lits[-1]})")
    return preds


def _interpolate(lower, upper, n):
    if isinstance(lower, dt.datetime) and isinstance(upper, dt.datetime):
        step = (upper - lower) / n
        return [lower + step * i for i in range(1, n)]
    if isinstance(lower, float | int) and isinstance(upper, float | int):
        step = (upper - lower) / n
        return [lower + step * i for i in range(1, n)]
    raise TypeError(f"cannot split a column of values {type(lower).__name__}")

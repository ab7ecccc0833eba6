"""Even parallel reads of tables in which a few values hold most of the rows.

Ranges of one column cannot divide a single value.  Here such a value is divided
further by a second column, and that by a third.  The source counts the rows of a
few thousand buckets at a time, in one grouped query for each level, and only
buckets that are still too large are looked into again.

The parts are predicates that leave no gap and never overlap, whatever rows the
source gains between planning and reading: old counts can only unbalance them.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeferry.config import Source
from lakeferry.sources.reading import read_query

#: Buckets that one large bucket is divided into at each level.
BUCKETS = 1024
#: Column for the number of the part while rows are read, if the caller wants none.
PART = "_part"


@dataclass
class _Piece:
    """The rows where ``where`` holds and the position in a column lies in [start, end); ``start`` None: open.

    ``null`` pieces hold the rows without a value in the column instead.
    """

    where: tuple[str, ...]
    column: int
    rows: int
    start: int | None = None
    end: int | None = None
    null: bool = False
    ranged: bool = False
    low: int | None = None
    high: int | None = None
    next_low: int | None = None
    next_high: int | None = None
    inner: list[_Piece] = field(default_factory=list)

    def condition(self, positions: list[str]) -> str:
        position = positions[self.column]
        if self.null:
            return f"{position} IS NULL"
        bounds = [f"{position} >= {self.start}"] if self.start is not None else []
        bounds += [f"{position} < {self.end}"] if self.end is not None else []
        return " AND ".join(bounds) or f"{position} IS NOT NULL"


def _position(quoted: str, kind: T.DataType) -> str:
    """A whole number by which the source can order and cut a column: the value itself, or a checksum of its text."""
    whole = isinstance(kind, T.IntegralType) or (isinstance(kind, T.DecimalType) and kind.scale == 0)
    return quoted if whole else f"CRC32(CONCAT({quoted}, ''))"


def _look_into(spark: SparkSession, source: Source, table: str, pieces: list[_Piece], positions: list[str]) -> None:
    """Divide each piece into buckets, with one query over all of them."""
    which, bucket, low, high = [], [], [], []
    wheres = []
    for i, piece in enumerate(pieces):
        column, first, width = piece.column, piece.low, max(1, -(-(piece.high - piece.low + 1) // BUCKETS))
        where = " AND ".join(f"({w})" for w in piece.where) or "1 = 1"
        wheres.append(f"({where})")
        position = positions[column]
        after = positions[column + 1] if column + 1 < len(positions) else position
        which.append(f"WHEN {where} THEN {i}")
        bucket.append(f"WHEN {where} THEN (CAST({position} AS DECIMAL(20, 0)) - {first}) DIV {width}")
        low.append(f"WHEN {where} THEN {after}")
        high.append(f"WHEN {where} THEN {position}")
    case = lambda branches: "CASE " + " ".join(branches) + " END"
    found = read_query(
        spark, source,
        f"SELECT piece, bucket, COUNT(*) AS n, MIN(here) AS low, MAX(here) AS high, MIN(after) AS next_low, MAX(after) AS next_high "
        f"FROM (SELECT {case(which)} AS piece, {case(bucket)} AS bucket, {case(high)} AS here, {case(low)} AS after "
        f"FROM {{source}} WHERE {' OR '.join(wheres)}) AS t GROUP BY piece, bucket",
        {"source": table},
    ).collect()
    by_piece = defaultdict(list)
    for row in found:
        by_piece[row["piece"]].append(row)
    for i, piece in enumerate(pieces):
        # The bucket of missing values comes first, then the values in order.
        rows = sorted(by_piece[i], key=lambda r: (r["low"] is not None, r["low"] or 0))
        values = [r for r in rows if r["low"] is not None]
        empty = next((r for r in rows if r["low"] is None), None)
        number = lambda v: None if v is None else int(v)
        make = lambda r, **more: _Piece(
            piece.where, piece.column, int(r["n"]), low=number(r["low"]), high=number(r["high"]),
            next_low=number(r["next_low"]), next_high=number(r["next_high"]), **more,
        )
        # A range of a column holds no missing values of it.
        piece.inner = [] if piece.ranged else [make(empty, null=True) if empty else _Piece(piece.where, piece.column, 0, null=True)]
        for k, r in enumerate(values):
            end = int(values[k + 1]["low"]) if k + 1 < len(values) else None
            piece.inner.append(make(r, start=int(r["low"]) if k else None, end=end))
        if not values:
            piece.inner.append(_Piece(piece.where, piece.column, 0))


def even_predicates(spark: SparkSession, source: Source, table: str, by: list[str], parts: int) -> list[str]:
    """SQL predicates of up to ``parts`` disjoint parts, none with over twice the mean number of rows.

    ``by`` names the columns that divide the table, the second only where one value of the
    first has too many rows, and so on.  Rows equal in all of them stay together, so the
    last should make rows unique.  Columns that hold no whole numbers are divided by the
    CRC-32 of their text, which MySQL and Spark both compute.
    """
    schema = source.connector.read_table(spark, source.database, table).schema
    positions = [_position(source.connector.dialect.quote_name(c), schema[c].dataType) for c in by]
    total = read_query(
        spark, source, f"SELECT COUNT(*) AS n, MIN({positions[0]}) AS low, MAX({positions[0]}) AS high FROM {{source}}", {"source": table}
    ).first()
    rows = int(total["n"])
    if parts <= 1 or rows <= 1:
        return ["1 = 1"]
    most = max(1, rows // parts)
    root = _Piece((), 0, rows, low=int(total["low"] or 0), high=int(total["high"] or 0))
    level = [root]
    while level:
        _look_into(spark, source, table, level, positions)
        below = []
        for piece in (p for parent in level for p in parent.inner if p.rows > most):
            where = (*piece.where, piece.condition(positions))
            if not piece.null and piece.low < piece.high:
                deeper = _Piece(where, piece.column, piece.rows, low=piece.low, high=piece.high, ranged=True)
            elif piece.column + 1 < len(positions):
                deeper = _Piece(where, piece.column + 1, piece.rows, low=piece.next_low or 0, high=piece.next_high or 0)
            else:
                continue
            piece.inner = [deeper]
            below.append(deeper)
        level = below

    # Pieces in order; each belongs to the part in which its first row falls.
    runs: list[list[_Piece]] = [[] for _ in range(parts)]
    before = 0

    def place(piece: _Piece) -> None:
        nonlocal before
        for inner in piece.inner:
            if inner.inner:
                place(inner.inner[0])
                continue
            run = runs[min(parts - 1, before * parts // rows)]
            last = run[-1] if run else None
            joined = last and not last.null and not inner.null and last.where == inner.where and last.end == inner.start
            if joined and last.column == inner.column and inner.start is not None:
                last.end = inner.end
            else:
                run.append(inner)
            before += inner.rows

    place(root)
    return [
        " OR ".join("(" + " AND ".join(f"({c})" for c in (*p.where, p.condition(positions))) + ")" for p in run) for run in runs if run
    ]


def read_evenly(
    spark: SparkSession, source: Source, table: str, by: list[str], parts: int, part_column: str | None = None
) -> DataFrame:
    """All rows of a table, read in up to ``parts`` tasks of similar size; see ``even_predicates``.

    ``part_column`` adds the number of the part that read each row, from 1.
    """
    predicates = even_predicates(spark, source, table, by, parts)
    rows = source.connector.read_parts(spark, source.database, table, predicates, part_column or PART)
    return rows if part_column else rows.drop(PART)

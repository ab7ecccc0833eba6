"""Finding where a landed table has drifted from its source, and repairing only that.

Source and lake each add up a digest of their rows for ranges of the key.  Only ranges
whose sums differ are looked into again, in narrower ranges, and only the rows of those
that still differ are read from the source.  The digests are computed inside the source,
so rows that agree never leave it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry import storage
from lakeferry.config import ConfigError, Source, Target, quote_identifier
from lakeferry.functions.lineage import LINEAGE_COLUMNS, stamp
from lakeferry.plans.extract import schema_target
from lakeferry.plans.refresh import recover, refresh_landed
from lakeferry.sources.connectors import FrameConnector
from lakeferry.sources.landed import read_landed
from lakeferry.sources.reading import read_query

#: Ranges of the first look; each further look makes them this many times narrower.
FIRST_RANGES, NARROWER = 1024, 16
#: Ranges with no more rows than this are compared row by row.
FEW_ROWS = 1000
#: Runs of differing ranges that one query names at most; beyond that the ranges are not narrowed further.
MOST_RUNS = 500

MISSING, EXTRA, CHANGED, REPEATED = "missing", "extra", "changed", "repeated"


def _text(quoted: str, kind: T.DataType) -> str:
    """A value as text that MySQL and Spark write alike.

    Floating-point numbers may still differ; their ranges are then compared row by row,
    which takes longer and finds the same.
    """
    if isinstance(kind, T.BinaryType):
        return f"HEX({quoted})"
    if isinstance(kind, T.BooleanType):
        return f"CONCAT(CAST({quoted} AS DECIMAL(1, 0)), '')"
    text = f"CONCAT({quoted}, '')"
    if isinstance(kind, T.TimestampType | T.TimestampNTZType):
        return f"CONCAT(SUBSTRING({text}, 1, 19), '.', RPAD(SUBSTRING({text}, 21), 6, '0'))"
    return text


def _row_digest(schema: T.StructType) -> str:
    """60 bits of a row's MD5; the length before each value keeps neighbouring columns apart, and null has none."""
    texts = [_text(quote_identifier(f.name), f.dataType) for f in schema]
    row = ", ".join(f"COALESCE(CONCAT(CHAR_LENGTH({t}), ':', {t}), '-')" for t in texts)
    return f"CAST(CONV(SUBSTRING(MD5(CONCAT({row})), 1, 15), 16, 10) AS DECIMAL(38, 0))"


def in_runs(key: str, runs: Sequence[tuple[int, int] | None]) -> str:
    """The condition that a key lies in one of the runs; None stands for rows without a key."""
    name = quote_identifier(key)
    return " OR ".join(f"{name} IS NULL" if run is None else f"({name} >= {run[0]} AND {name} <= {run[1]})" for run in runs)


def differing_runs(
    spark: SparkSession, source: Source, lake: Source, table: str, key: str, schema: T.StructType
) -> list[tuple[int, int] | None]:
    """Runs of keys, ends included, outside of which source and lake hold the same rows equally often."""
    name, digest = quote_identifier(key), _row_digest(schema)
    sides = (source, lake)
    ends = [read_query(spark, s, f"SELECT MIN({name}) AS low, MAX({name}) AS high FROM {{source}}", {"source": table}).first() for s in sides]
    known = [int(v) for row in ends for v in row if v is not None]
    low, high = (min(known), max(known)) if known else (0, 0)
    width = max(1, -(-(high - low + 1) // FIRST_RANGES))
    runs: list[tuple[int, int] | None] = [(low, high), None]
    while True:
        sums = []
        for side in sides:
            found = read_query(
                spark, side,
                f"SELECT part, COUNT(*) AS n, SUM(digest) AS total, MIN(k) AS low, MAX(k) AS high FROM "
                f"(SELECT CAST({name} AS DECIMAL(20, 0)) DIV {width} AS part, {name} AS k, {digest} AS digest FROM {{source}} "
                f"WHERE {in_runs(key, runs)}) AS t GROUP BY part",
                {"source": table},
            )
            sums.append({r["part"]: r for r in found.collect()})
        parts = sorted(sums[0].keys() | sums[1].keys(), key=lambda p: (p is not None, p or 0))
        runs, open_run, most, differing = [], False, 0, 0
        for part in parts:
            pair = [s[part] for s in sums if part in s]
            if len(pair) == 2 and (pair[0]["n"], pair[0]["total"]) == (pair[1]["n"], pair[1]["total"]):
                open_run = False
                continue
            differing += 1
            most = max(most, *(r["n"] for r in pair)) if len(pair) == 2 else max(most, pair[0]["n"])
            if part is None:
                runs.append(None)
                continue
            first, last = min(int(r["low"]) for r in pair), max(int(r["high"]) for r in pair)
            if open_run:
                runs[-1] = (runs[-1][0], last)
            else:
                runs.append((first, last))
            open_run = True
        # Narrower ranges save little where most of them differ.
        if not runs or width == 1 or most <= FEW_ROWS or 2 * differing > len(parts) or len(runs) > MOST_RUNS:
            return runs
        width = max(1, width // NARROWER)


def row_differences(source_rows: DataFrame, landed_rows: DataFrame, key: str) -> DataFrame:
    """``key`` and ``difference`` of every key whose rows differ, over the columns of ``source_rows``.

    ``missing``: only the source has the key.  ``extra``: only the lake has it.  ``repeated``:
    the same rows, some more often in the lake.  ``changed``: everything else.
    """
    columns = [quote_identifier(c) for c in source_rows.columns]
    count = lambda df, here, there: df.select(*columns, F.lit(1).alias(here), F.lit(0).alias(there))
    both = count(source_rows, "__s", "__l").unionByName(count(landed_rows, "__l", "__s"))
    rows = both.groupBy(*columns).agg(F.sum("__s").alias("s"), F.sum("__l").alias("l"))
    keys = rows.groupBy(quote_identifier(key)).agg(
        F.sum("s").alias("source"), F.sum("l").alias("lake"),
        F.bool_and(F.col("s") == F.col("l")).alias("same"),
        F.bool_and((F.col("s") > 0) & (F.col("l") >= F.col("s"))).alias("more"),
    )
    word = (
        F.when(F.col("lake") == 0, MISSING).when(F.col("source") == 0, EXTRA).when(F.col("more"), REPEATED).otherwise(CHANGED)
    )
    return keys.where(~F.col("same")).select(quote_identifier(key), word.alias("difference"))


def repair_differences(
    spark: SparkSession,
    source: Source,
    table: str,
    target: Target,
    key: str,
    at: dt.datetime | None = None,
    *,
    folder: str | None = None,
    num_splits: int = 8,
) -> DataFrame:
    """Make a landed snapshot equal to its source again; returns ``key`` and ``difference`` of what differed.

    ``key`` is a column of whole numbers.  Rows of differing ranges are taken from the source, in up
    to ``num_splits`` parallel reads, and all others from the lake.  The repaired table replaces the
    landed one in a single step, after the differences have been recorded under
    ``<root>/_repairs/<folder>/<table>/``.  A table without differences is not written.
    """
    at, target, folder = at or dt.datetime.now(dt.timezone.utc), schema_target(source, target), folder or source.name
    recover(spark, target, folder, table)
    landed = read_landed(spark, target, folder, table)
    schema = source.connector.read_table(spark, source.database, table).schema
    if not isinstance(schema[key].dataType, T.IntegralType | T.DecimalType):
        raise ConfigError(f"{key} holds no whole numbers")
    kept = {f.name: f.dataType for f in landed.schema if f.name not in LINEAGE_COLUMNS}
    if kept != {f.name: f.dataType for f in schema if f.name not in LINEAGE_COLUMNS}:
        raise ConfigError(f"the columns of {table} have changed since it landed; land it again")
    lake = Source(source.name, folder, FrameConnector(lambda db, name: landed))
    runs = differing_runs(spark, source, lake, table, key, schema)
    nothing = spark.createDataFrame([], T.StructType([T.StructField(key, schema[key].dataType), T.StructField("difference", T.StringType())]))
    if not runs:
        return nothing

    fresh = storage.new_dir(spark, "source-rows")
    shares = [runs[i::num_splits] for i in range(min(num_splits, len(runs)))]
    source.connector.read_predicates(
        spark, source.database, table, [in_runs(key, share) for share in shares]
    ).write.parquet(fresh)
    try:
        rows = spark.read.schema(schema).parquet(fresh)
        inside = F.coalesce(F.expr(in_runs(key, runs)), F.lit(False))
        record = f"{target.root.rstrip('/')}/_repairs/{folder}/{table}/{at.strftime('%Y%m%dT%H%M%SZ')}-{uuid.uuid4().hex[:8]}"
        row_differences(rows, landed.where(inside), key).write.parquet(record)
        found = spark.read.parquet(record)
        if found.isEmpty():
            return nothing
        repaired = landed.where(~inside).unionByName(stamp(rows, source.name, table, at).select(*landed.columns))
        refresh_landed(spark, repaired, target, folder, table)
        return found
    finally:
        storage.delete(spark, fresh)

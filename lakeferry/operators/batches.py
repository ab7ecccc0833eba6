"""The committed batches of an incremental table, read as one table.

Batches land under ``<root>/<schema>/<table>/_batch=<n>/``.  What readers see is
said by small files under ``<root>/_state/<schema>/<table>/``:

* ``batch-<n>.json`` commits one or more batches, one row each; the last row
  also holds the columns of the table as one, so old and new batches are read
  with the same names and types whatever the source looked like at the time.
* ``_layout-<n>.json`` (the newest counts) lists batches that were rewritten
  into a merged folder, ``<table>/_merged-.../``; their own folders are not
  read any more.

Every file appears complete under its name, so a reader sees a commit or a
rewrite whole or not at all.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry import storage
from lakeferry.config import ConfigError, Target, check_name
from lakeferry.functions.lineage import LINEAGE_COLUMNS

BATCH = "_batch"
#: Rewritten files hold about this many bytes each.
FILE_BYTES = 64 << 20

STATE_SCHEMA = T.StructType(
    [
        T.StructField("source_schema", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("cursor_columns", T.ArrayType(T.StringType())),
        T.StructField("cursor_values", T.ArrayType(T.StringType())),
        T.StructField("row_count", T.LongType()),
    ]
)


class SchemaConflict(ConfigError):
    """A source column changed in a way that landed or new values would not survive."""


@dataclass(frozen=True)
class Merged:
    """A folder that holds the rows of several batches, with ``_batch`` as a column."""

    folder: str
    batches: tuple[int, ...]


@dataclass(frozen=True)
class Committed:
    """What readers see of one table: its last batch and mark, its columns, and its merged folders."""

    last: int = 0
    mark: str | None = None
    columns: T.StructType | None = None
    merged: tuple[Merged, ...] = ()

    @property
    def schema(self) -> T.StructType | None:
        return None if self.columns is None else T.StructType([*self.columns.fields, T.StructField(BATCH, T.IntegerType())])


# --- columns over time -----------------------------------------------------------

_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}


def widens(old: T.DataType, new: T.DataType) -> bool:
    """Every value of ``old`` is one of ``new``, and files written as ``old`` can be read as ``new``."""
    if old == new:
        return True
    digits = _DIGITS.get(type(old))
    if digits:
        if isinstance(new, T.DecimalType):
            return new.precision - new.scale >= digits and (digits < 20 or new.scale == 0)
        return _DIGITS.get(type(new), 0) > digits or (isinstance(new, T.DoubleType) and digits < 20)
    if isinstance(old, T.DecimalType) and isinstance(new, T.DecimalType):
        return new.scale >= old.scale and new.precision - new.scale >= old.precision - old.scale
    return (type(old), type(new)) in {(T.FloatType, T.DoubleType), (T.DateType, T.TimestampNTZType)}


def combined_columns(landed: T.StructType | None, source: T.StructType) -> T.StructType:
    """The columns that hold both what has landed and what the source has now.

    A column keeps its place and its name (names that differ in case are the
    same).  Its type is the wider one of the two; types of which neither holds
    all values of the other raise ``SchemaConflict``.  New columns follow the
    others, before the lineage columns.  Dropped ones stay, and are NULL from then on.
    """
    if landed is None:
        return T.StructType([T.StructField(f.name, f.dataType) for f in source])
    now = {f.name.lower(): f for f in source}
    out, lineage, conflicts = [], [], []
    for field in landed:
        new = now.pop(field.name.lower(), field)
        kind = new.dataType if widens(field.dataType, new.dataType) else field.dataType
        if not widens(new.dataType, kind):
            conflicts.append(f"{field.name}: {field.dataType.simpleString()} became {new.dataType.simpleString()}")
        (lineage if field.name in LINEAGE_COLUMNS else out).append(T.StructField(field.name, kind))
    if conflicts:
        raise SchemaConflict("values would be lost: " + "; ".join(conflicts))
    return T.StructType([*out, *[T.StructField(f.name, f.dataType) for f in now.values()], *lineage])


def fitted(df: DataFrame, columns: T.StructType) -> DataFrame:
    """``df`` with the names and types of ``columns``, as far as it has them."""
    own = {name.lower(): name for name in df.columns}
    return df.select(*[F.col(f"`{own[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in columns if f.name.lower() in own])


def cursor_text(col: Column, data_type: T.DataType) -> Column:
    """Cursor value as text; timestamps keep all six fraction digits, and instants their zone offset.

    With its offset, an instant means the same in a later session of another time zone.
    """
    if isinstance(data_type, T.TimestampType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSSxxx")
    if isinstance(data_type, T.TimestampNTZType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


# --- state -------------------------------------------------------------------------


def state_path(target: Target, folder: str, table: str) -> str:
    check_name(folder, "schema name")
    check_name(table, "table name")
    return f"{target.root.rstrip('/')}/_state/{folder}/{table}"


def committed(spark: SparkSession, target: Target, folder: str, table: str) -> Committed:
    """The state of a table from its newest commit and layout: two small files, whatever its age."""
    path = state_path(target, folder, table)
    names = sorted(storage.list_files(spark, path))
    commits = [n for n in names if n.startswith("batch-")]
    if not commits:
        return Committed()
    last = json.loads(storage.read_text(spark, f"{path}/{commits[-1]}").strip().splitlines()[-1])
    layouts = [n for n in names if n.startswith("_layout-")]
    merged = json.loads(storage.read_text(spark, f"{path}/{layouts[-1]}")) if layouts else []
    return Committed(
        last["batch"],
        last["cursor_values"][0] if last["cursor_values"] else None,
        T.StructType.fromJson(last["columns"]) if last.get("columns") else None,
        tuple(Merged(m["folder"], tuple(m["batches"])) for m in merged),
    )


def commit_batches(spark: SparkSession, target: Target, folder: str, table: str, rows: Sequence[tuple], columns: T.StructType) -> None:
    """Commit batches whose files are written; ``rows`` are state rows in order of their batch."""
    lines = [dict(zip(STATE_SCHEMA.names, row)) for row in rows]
    lines[-1]["columns"] = columns.jsonValue()
    text = "".join(json.dumps(line) + "\n" for line in lines)
    storage.write_text(spark, f"{state_path(target, folder, table)}/batch-{lines[-1]['batch']:08d}.json", text)


def read_state(spark: SparkSession, target: Target, folder: str, table: str) -> DataFrame:
    """Committed state rows; empty when nothing was committed yet."""
    path = state_path(target, folder, table)
    if not storage.exists(spark, path):
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).json(path)


# --- reading -----------------------------------------------------------------------


def read_rows(spark: SparkSession, path: str, state: Committed) -> DataFrame:
    """The committed rows of the table in folder ``path``, each once, with ``_batch``."""
    reader = spark.read if state.schema is None else spark.read.schema(state.schema)
    moved = sorted({n for m in state.merged for n in m.batches})
    rows = reader.parquet(path).where(F.col(BATCH) <= F.lit(state.last))
    if moved and moved == list(range(1, moved[-1] + 1)):
        rows = rows.where(F.col(BATCH) > F.lit(moved[-1]))
    elif moved:
        rows = rows.where(~F.col(BATCH).isin(moved))
    for part in state.merged:
        rows = rows.unionByName(reader.parquet(f"{path}/{part.folder}"))
    return rows


def read_batches(spark: SparkSession, target: Target, folder: str, table: str) -> DataFrame | None:
    """Landed batches of a table as one table, committed ones only; None before the first commit."""
    state = committed(spark, target, folder, table)
    return read_rows(spark, target.path(folder, table), state) if state.last else None


# --- rewriting ---------------------------------------------------------------------


def _replace_layout(spark: SparkSession, target: Target, folder: str, table: str, merged: Sequence[Merged]) -> None:
    path = state_path(target, folder, table)
    last = max((n for n in storage.list_files(spark, path) if n.startswith("_layout-")), default="_layout-00000000.json")
    text = json.dumps([{"folder": m.folder, "batches": list(m.batches)} for m in merged])
    storage.write_text(spark, f"{path}/_layout-{int(last[8:16]) + 1:08d}.json", text)


def rewrite_batches(
    spark: SparkSession,
    target: Target,
    folder: str,
    table: str,
    batches: Sequence[int] | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> list[str]:
    """Write the rows of ``batches`` (default: all) anew into one merged folder, let readers switch to it and remove the old files.

    ``keep`` takes and returns the rows to be written, for example to leave some
    out.  Files get about ``FILE_BYTES``.  Merged folders that hold any of the
    batches are rewritten whole.  A stop before the switch leaves the table as it
    was, and the next call does the work again.

    Only folders that this process has written are removed.  Those of earlier
    runs are not read any more; their paths are returned, so that the lake's
    own retention can remove them.
    """
    state = committed(spark, target, folder, table)
    wanted = set(range(1, state.last + 1) if batches is None else batches)
    old = [m for m in state.merged if wanted & set(m.batches)]
    wanted |= {n for m in old for n in m.batches}
    if not wanted:
        return []
    path = target.path(folder, table)
    moved = {n for m in state.merged for n in m.batches}
    replaced = [f"{path}/{BATCH}={n}" for n in sorted(wanted - moved)] + [f"{path}/{m.folder}" for m in old]
    size = sum(storage.size_bytes(spark, p) for p in replaced)
    new = Merged(f"_merged-{uuid.uuid4().hex[:12]}", tuple(sorted(wanted)))
    rows = read_rows(spark, path, state).where(F.col(BATCH).isin(sorted(wanted)))
    files = max(1, size // FILE_BYTES)
    (keep(rows) if keep else rows).repartition(files).write.parquet(f"{path}/{new.folder}")
    storage.remember(f"{path}/{new.folder}")
    _replace_layout(spark, target, folder, table, [*[m for m in state.merged if m not in old], new])
    return [p for p in replaced if storage.exists(spark, p) and not storage.delete_own(spark, p)]


def compact_batches(spark: SparkSession, target: Target, folder: str, table: str) -> list[str]:
    """Merge the files of all committed batches into few large ones; rows, batches and lineage stay as they are.

    Nothing is done when one merged folder holds all batches already.
    """
    state = committed(spark, target, folder, table)
    if len(state.merged) == 1 and len(state.merged[0].batches) == state.last:
        return []
    return rewrite_batches(spark, target, folder, table)


def erase_rows(spark: SparkSession, target: Target, folder: str, table: str, keys: DataFrame) -> list[str]:
    """Take every version of the rows with one of ``keys`` out of all batches; other rows keep their batch and copies.

    ``keys`` has one or more columns of the table.  Only batches that hold such a
    row are rewritten, so a second call changes nothing, and a stopped one is
    finished by the next.
    """
    rows = read_batches(spark, target, folder, table)
    if rows is None:
        return []
    names = keys.columns
    keys = keys.distinct()
    hit = [r[0] for r in rows.join(keys, names, "left_semi").select(BATCH).distinct().collect()]
    return rewrite_batches(spark, target, folder, table, hit, lambda df: df.join(keys, names, "left_anti").select(*df.columns)) if hit else []


def adopt_batches(spark: SparkSession, rows: DataFrame, target: Target, folder: str, table: str, cursor: str) -> int:
    """Store rows that carry a ``_batch`` as committed batches of a table that has none yet; returns the last batch.

    For tables that were landed by other means.  The mark of a batch is the greatest
    cursor up to it, so the next incremental load goes on from there.
    """
    if committed(spark, target, folder, table).last:
        raise ConfigError(f"{folder}/{table} has committed batches already")
    path = target.path(folder, table)
    mark_text = cursor_text(F.max(cursor), rows.schema[cursor].dataType)
    counts = rows.groupBy(BATCH).agg(F.count(F.lit(1)).alias("n"), F.max(cursor).alias("hi"), mark_text.alias("mark"))
    counts = counts.orderBy(BATCH).collect()
    rows.write.mode("overwrite").partitionBy(BATCH).parquet(path)
    done, high, mark = [], None, None
    for row in counts:
        if row["hi"] is not None and (high is None or row["hi"] > high):
            high, mark = row["hi"], row["mark"]
        done.append((folder, table, row[BATCH], [cursor], [mark], row["n"]))
        storage.remember(f"{path}/{BATCH}={row[BATCH]}")
    if done:
        commit_batches(spark, target, folder, table, done, T.StructType([f for f in rows.schema if f.name != BATCH]))
    return counts[-1][BATCH] if counts else 0


def read_committed_batches(spark: SparkSession, target: Target, folders: Sequence[str], table: str) -> DataFrame | None:
    """Committed batches of one table for many schema folders, in one read.

    Partition folders of several tables cannot be inferred together, so schema
    folder and batch are taken from each file's path and matched with the
    batches that readers of that folder see.
    """
    states = {f: committed(spark, target, f, table) for f in folders}
    states = {f: s for f, s in states.items() if s.last}
    if not states:
        return None
    columns = None
    for state in states.values():
        columns = combined_columns(columns, state.columns) if state.columns else columns
    reader = lambda schema: spark.read.schema(schema) if columns else spark.read
    visible = [
        (f, n) for f, s in states.items() for n in sorted(set(range(1, s.last + 1)) - {n for m in s.merged for n in m.batches})
    ]
    out = None
    if visible:
        path = F.col("_metadata.file_path")
        files = reader(columns).option("recursiveFileLookup", "true").parquet(*[target.path(f, table) for f in {f for f, _ in visible}])
        rows = files.withColumn(BATCH, F.regexp_extract(path, r"/_batch=(\d+)/", 1).cast("int")).withColumn(
            "__folder", F.url_decode(F.replace(F.regexp_extract(path, r"/([^/]+)/[^/]+/_batch=\d+/", 1), F.lit("+"), F.lit("%2B")))
        )
        # One row for each batch: as small as the state.
        shown = spark.createDataFrame(visible, f"__folder string, {BATCH} int")
        out = rows.join(F.broadcast(shown), ["__folder", BATCH]).drop("__folder")
        out = out.select(*[c for c in out.columns if c != BATCH], BATCH)
    merged = [f"{target.path(f, table)}/{m.folder}" for f, s in states.items() for m in s.merged]
    if merged:
        rows = reader(columns and T.StructType([*columns.fields, T.StructField(BATCH, T.IntegerType())])).parquet(*merged)
        out = rows if out is None else out.unionByName(rows)
    return out

"""Incremental extraction: land only rows beyond the last committed cursor.

Layout: batches land under ``<root>/<schema>/<table>/_batch=<n>/``; the cursor
state lies outside the table's folder, with one row per non-empty batch (see
``operators.batches``).

A run reads the committed high mark ``lo``, fixes the new high mark ``hi`` at
the source, lands ``lo < cursor <= hi`` (the filter is pushed into the source)
and commits the state row only after the batch's files are written.  A
restart reruns the uncommitted batch into the same folder, replacing it, so
nothing is lost or landed twice; readers only see committed batches.

A row updated while its batch is being landed gets a cursor beyond ``hi`` and
comes with the next run; the state holds the number of rows really written.

Transactions may commit late: a row can appear at or below ``lo`` after that
mark was committed.  Every run therefore reads the rows at ``lo`` again, and those
an ``overlap`` below it, and lands the ones that have not landed yet.

The source's columns may change between runs.  Before anything is written, they
are combined with those that landed; a change that would lose values stops the run.

A schedule of runs (``runs``: the instants of consecutive runs) can be caught
up in one call: every row goes to the first run whose instant lies after its
cursor, as it would have if each run had happened on time.
Rows with a NULL cursor are never landed; rows that appear further below a
committed mark than the overlap are missed, which the full ``refresh`` remedies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry import storage
from lakeferry.config import ConfigError, Source, Target
from lakeferry.functions.lineage import EXTRACTION_TS, LINEAGE_COLUMNS, SOURCE_SCHEMA, SOURCE_TABLE, replace_or_append
from lakeferry.operators.batches import (
    BATCH, STATE_SCHEMA, combined_columns, commit_batches, committed, cursor_text, fitted, read_batches, read_committed_batches,
    read_state,
)
from lakeferry.sources.reading import read_query, read_table, source_bounds

@dataclass
class BatchResult:
    source_schema: str
    source_table: str
    batch: int
    cursor_high: object
    row_count: int
    landed_at: dt.datetime


def typed_literal(value, data_type: T.DataType) -> Column:
    """A literal of the cursor's type; wall-clock values go through text so
    they do not depend on the Python or session time zone."""
    if isinstance(value, dt.datetime) and (value.tzinfo is None or isinstance(data_type, T.TimestampNTZType)):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(data_type)
    return F.lit(value).cast(data_type)


def delta_rows(
    spark: SparkSession,
    source: Source,
    table: str,
    cursor: str,
    mark: str | None,
    runs: Sequence[dt.datetime] | None = None,
) -> tuple[DataFrame, T.StructField]:
    """Rows beyond the committed ``mark`` (and before the last run, if any),
    with ``__run``: the index of the first run after each row's cursor.

    The cursor comparisons are plain column predicates, so they reach the
    source (the JDBC ``WHERE`` or the Parquet scan's pushed filters).
    """
    split_by, num_splits = source.splits.get(table, (None, 1))
    df = read_table(spark, source, table, split_by=split_by, num_splits=num_splits)
    field = df.schema[cursor]
    cur = F.col(cursor)
    cond = cur.isNotNull()
    if mark is not None:
        cond = cond & (cur > F.lit(mark).cast(field.dataType))
    run_index = F.lit(0)
    if runs:
        runs = sorted(runs)
        cond = cond & (cur < typed_literal(runs[-1], field.dataType))
        # Index of the first run after the cursor: how many run instants lie at or below it.
        instants = F.array(*[typed_literal(r, field.dataType) for r in runs[:-1]])
        run_index = F.size(F.filter(instants, lambda r: r <= cur))
    return df.where(cond).withColumn("__run", run_index), field


def high_mark_sql(dialect, cursor: str, mark: str | None) -> str:
    """Source query for the rows of ``{source}`` beyond ``mark`` and their greatest cursor."""
    quoted = dialect.quote_name(cursor)
    where = f"{quoted} IS NOT NULL"
    if mark is not None:
        where += f" AND {quoted} > {dialect.string(mark)}"
    return f"SELECT COUNT(*) AS n, MAX({quoted}) AS hi FROM {{source}} WHERE {where}"


def source_high_mark(
    spark: SparkSession, source: Source, table: str, cursor: str, mark: str | None, data_type: T.DataType
) -> list[dict]:
    """Rows beyond ``mark`` and their greatest cursor, computed inside the source.

    Over JDBC this is one aggregate query answered by the database (on the
    cursor's index), so the cursor column is never pulled into Spark.
    """
    found = read_query(spark, source, high_mark_sql(source.connector.dialect, cursor, mark), {"source": table})
    row = found.select("n", "hi", cursor_text(F.col("hi"), found.schema["hi"].dataType).alias("hi_text")).first()
    if row is None or not row["n"]:
        return []
    return [{"__run": 0, "n": int(row["n"]), "hi": row["hi"], "hi_text": row["hi_text"]}]


def not_landed(rows: DataFrame, landed: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """``rows`` without those that ``landed`` holds too, copies counted: by ``key``, or by all columns that both have."""
    theirs = {name.lower() for name in landed.columns} - {BATCH, *LINEAGE_COLUMNS}
    names = list(key) or [name for name in rows.columns if name.lower() in theirs]

    def numbered(df: DataFrame, *ids: str) -> DataFrame:
        values = [df[name] for name in names] + [df[name].isNull() for name in names]
        df = df.withColumns({ids[0]: F.xxhash64(*values), ids[1]: F.xxhash64(F.lit(1), *values)})
        return df.withColumn(ids[2], F.row_number().over(Window.partitionBy(*ids[:2]).orderBy(*ids[:2])))

    ours, known = ("__a", "__b", "__copy"), ("__c", "__d", "__known")
    same = [F.col(a) == F.col(b) for a, b in zip(ours, known)]
    return numbered(rows, *ours).join(numbered(landed, *known).select(*known), same, "left_anti").drop(*ours)


def late_rows(
    spark: SparkSession, source: Source, table: str, target: Target, folder: str, cursor: str, mark: str,
    overlap: object = None, key: Sequence[str] = (), columns: T.StructType | None = None,
) -> DataFrame:
    """Rows at the committed ``mark``, or up to ``overlap`` below it, that have not landed yet."""
    df = read_table(spark, source, table)
    df = fitted(df, columns) if columns else df
    high = F.lit(mark).cast(df.schema[cursor].dataType)
    low = high - F.lit(overlap) if overlap else high
    within = F.col(cursor).between(low, high)
    return not_landed(df.where(within), read_batches(spark, target, folder, table).where(within), [*key, cursor] if key else ())


def extract_incremental(
    spark: SparkSession,
    source: Source,
    table: str,
    target: Target,
    cursor: str,
    *,
    runs: Sequence[dt.datetime] | None = None,
    at: dt.datetime | None = None,
    folder: str | None = None,
    batches_per_pass: int = 100,
    overlap: object = None,
    key: Sequence[str] = (),
) -> list[BatchResult]:
    """Land the rows beyond the committed cursor as new batches.

    Without ``runs`` this is one daily run: every row above the mark lands as
    one batch stamped ``at`` (default: now).  With ``runs`` (wall-clock
    instants on the cursor's scale, ascending) rows land in the batch of the
    first run after their cursor, each batch stamped with its run's instant
    (taken as UTC), and rows at or after the last run wait for a later run.
    Batch numbers count non-empty runs only.  One pass over the source writes up to
    ``batches_per_pass`` batches, which are committed together; a stop repeats
    that pass at most.

    Rows that were committed late are landed too if their cursor equals the mark or
    lies at most ``overlap`` (a ``timedelta``, or a number for a numeric cursor)
    below it.  They are told from landed ones by ``key`` and cursor, without a key
    by all columns.  They join the first batch of the call.
    """
    folder = folder or source.name
    live = target.path(folder, table)
    if storage.holds_snapshot(spark, live):
        raise ConfigError(f"{live} holds a snapshot; incremental batches need a folder of their own")
    state = committed(spark, target, folder, table)
    last_batch, mark = state.last, state.mark

    delta, field = delta_rows(spark, source, table, cursor, mark, runs)
    # Checked before any row is read: a change that would lose values raises here.
    own = combined_columns(state.columns, T.StructType([f for f in delta.schema if f.name != "__run"]))
    delta = fitted(delta, T.StructType([*own.fields, T.StructField("__run", T.IntegerType())]))
    cur = F.col(cursor)
    runs = sorted(runs) if runs else None
    late = None
    if mark is not None:
        late = late_rows(spark, source, table, target, folder, cursor, mark, overlap, key, own).withColumn("__run", F.lit(0))

    # Fix the high mark of each run at the source (one small row per run).
    if runs:
        stats = (
            delta.groupBy("__run")
            .agg(F.count(F.lit(1)).alias("n"), F.max(cur).alias("hi"), cursor_text(F.max(cur), field.dataType).alias("hi_text"))
            .orderBy("__run")
            .collect()
        )
    else:
        stats = source_high_mark(spark, source, table, cursor, mark, field.dataType)
    if not stats and late is not None:
        due = len([r for r in runs[:-1] if r.isoformat(sep=" ") <= mark]) if runs else 0
        stats = [{"__run": due, "hi": None, "hi_text": mark}]
    run_at = runs or [at or dt.datetime.now(dt.timezone.utc)]
    results: list[BatchResult] = []
    for i in range(0, len(stats), batches_per_pass):
        part = stats[i : i + batches_per_pass]
        numbers = {s["__run"]: last_batch + k + 1 for k, s in enumerate(part)}
        instants = {r: run_at[r] if run_at[r].tzinfo else run_at[r].replace(tzinfo=dt.timezone.utc) for r in numbers}
        # Rows that reach the source after the marks were fixed wait for the next run.
        rows = delta.where(cur <= F.lit(part[-1]["hi_text"]).cast(field.dataType))
        if mark is not None:
            rows = rows.where(cur > F.lit(mark).cast(field.dataType))
        if i == 0 and late is not None:
            rows = rows.unionByName(late.withColumn("__run", F.lit(part[0]["__run"])), allowMissingColumns=True)
        of_run = lambda values: F.create_map(*[x for r, v in values.items() for x in (F.lit(r), F.lit(v))])[F.col("__run")]
        lineage = {EXTRACTION_TS: of_run(instants).cast("timestamp"), SOURCE_SCHEMA: F.lit(source.name), SOURCE_TABLE: F.lit(table)}
        stamped = replace_or_append(rows, lineage).withColumn(BATCH, of_run(numbers).cast("int")).drop("__run")
        columns = combined_columns(state.columns, T.StructType([f for f in stamped.schema if f.name != BATCH]))
        written = Observation("batches")
        stamped = stamped.observe(written, *[F.count_if(F.col(BATCH) == n).alias(f"b{n}") for n in numbers.values()])
        writer = stamped.write.mode("append")
        folders = {n: f"{BATCH}={n}" for n in numbers.values()}
        if set(folders.values()) & set(storage.list_dirs(spark, live)):
            # An uncommitted run left files: replace them, and only the folders written now.
            writer = stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BATCH).parquet(live)
        done = []
        for s in part:
            n = numbers[s["__run"]]
            count = int(written.get[f"b{n}"])
            storage.remember(f"{live}/{folders[n]}")
            if count:  # none when no row came late, or every row was updated again in the meantime
                last_batch, mark = n, s["hi_text"]
                done.append((source.name, table, n, [cursor], [mark], count))
                results.append(BatchResult(source.name, table, n, s["hi"], count, instants[s["__run"]]))
        if done:
            commit_batches(spark, target, folder, table, done, columns)
    return results


def weekly_runs(start: dt.datetime, high, period: dt.timedelta) -> list[dt.datetime]:
    """Ends of consecutive windows from ``start`` up to the first window that
    starts after ``high`` (which therefore finds nothing new)."""
    if high is None:
        return []
    k = 1 if high < start else int((high - start) // period) + 1
    return [start + period * i for i in range(1, k + 2)]


def backfill_incremental(
    spark: SparkSession,
    source: Source,
    table: str,
    target: Target,
    cursor: str,
    start: dt.datetime,
    period: dt.timedelta = dt.timedelta(days=7),
    *,
    folder: str | None = None,
) -> list[BatchResult]:
    """Catch a large table up from empty state in cursor windows of ``period``.

    Window k covers [start + (k-1)·period, start + k·period); the first also
    takes every earlier cursor.  The windows up to the source's current
    maximum are landed and committed one after the other, so a stopped
    backfill resumes after the last committed window.
    """
    high = source_bounds(spark, source, table, cursor)[1]
    runs = weekly_runs(start, high, period)
    return extract_incremental(spark, source, table, target, cursor, runs=runs, folder=folder, batches_per_pass=1) if runs else []


def read_after(
    spark: SparkSession,
    source: Source,
    table: str,
    cursor: Sequence[str],
    position: Sequence[object],
) -> DataFrame:
    """Rows strictly beyond a composite cursor position, in lexicographic order.

    Written as ``a > x OR (a = x AND b > y)`` so the source can use it (a
    struct comparison would not be pushed down).  NULL cursors never qualify.
    """
    df = read_table(spark, source, table)
    cols = [F.col(c) for c in cursor]
    types = [df.schema[c].dataType for c in cursor]
    lits = [typed_literal(v, t) for v, t in zip(position, types)]
    cond = None
    for i in range(len(cols) - 1, -1, -1):
        term = cols[i] > lits[i]
        if cond is not None:
            term = term | ((cols[i] == lits[i]) & cond)
        cond = term
    return df.where(cond)

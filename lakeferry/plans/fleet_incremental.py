"""The scheduled run of a fleet that lands only what changed.

Tables with a change cursor land their new rows as a batch; tables without one
are replaced as a snapshot.  Schemas run next to each other, the tables of one
in order, and the first failure stops that schema alone.

Each finished table is noted in the run's journal,
``<root>/_runs/<run>/<schema>/<table>.json``, after its rows and its cursor state
are committed.  A run that is started again under the same instant skips the
tables in its journal and goes on with the first that is missing.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from lakeferry import storage
from lakeferry.config import ConfigError, Source, Target, check_fleet, check_name, normalize_format
from lakeferry.operators.batches import committed
from lakeferry.operators.manifest import FAILED, OK, describe_error
from lakeferry.plans.extract import extract_table
from lakeferry.plans.incremental import extract_incremental
from lakeferry.sources.reading import discovered_names, read_table

INCREMENTAL, SNAPSHOT = "incremental", "snapshot"


@dataclass(frozen=True)
class TableRun:
    """What one run did with one table; ``source_table`` is None when the schema failed before any."""

    source_schema: str
    source_table: str | None
    mode: str | None
    row_count: int | None
    cursor_high: str | None
    status: str = OK
    error: str | None = None


def journal_path(target: Target, at: dt.datetime, schema: str, table: str) -> str:
    run = at.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{target.root.rstrip('/')}/_runs/{run}/{check_name(schema, 'schema name')}/{check_name(table, 'table name')}.json"


def land_changes(
    spark: SparkSession, source: Source, table: str, target: Target, at: dt.datetime, cursor: str | None, overlap: object = None
) -> TableRun:
    """Land one table: its rows beyond the committed mark, or all of them when it has no column ``cursor``."""
    if cursor is not None and cursor in read_table(spark, source, table).columns:
        landed = extract_incremental(spark, source, table, target, cursor, at=at, overlap=overlap)
        mark = committed(spark, target, source.name, table).mark
        return TableRun(source.name, table, INCREMENTAL, sum(b.row_count for b in landed), mark)
    result = extract_table(spark, source, table, target, at, refresh=True)
    return TableRun(source.name, table, SNAPSHOT, result.row_count, None)


def land_fleet_changes(
    spark: SparkSession,
    sources: Sequence[Source],
    target: Target,
    at: dt.datetime,
    cursors: Mapping[str, str],
    *,
    default_cursor: str | None = None,
    overlap: object = None,
    declared_names: Sequence[str] | None = None,
    max_parallel: int = 8,
) -> list[TableRun]:
    """One run over the whole fleet; ``cursors`` names the change cursor of tables, ``default_cursor`` that of all others.

    Batches are Parquet whatever format a schema's snapshots have.
    """
    if not sources:
        raise ConfigError("a fleet needs at least one schema")
    problems = check_fleet(sources, declared_names)

    def run_schema(source: Source) -> list[TableRun]:
        done: list[TableRun] = []
        table = None
        try:
            if source.name in problems:
                raise ConfigError(problems[source.name])
            normalize_format(source.format or target.format)
            for table in source.table_list() or discovered_names(spark, source):
                path = journal_path(target, at, source.name, table)
                if storage.exists(spark, path):
                    done.append(TableRun(**json.loads(storage.read_text(spark, path))))
                    continue
                run = land_changes(spark, source, table, target, at, cursors.get(table, default_cursor), overlap)
                storage.write_text(spark, path, json.dumps(asdict(run)))
                done.append(run)
        except Exception as exc:
            error = describe_error(exc, (source.password, getattr(source.connector, "password", None)))
            done.append(TableRun(source.name, table, None, None, None, FAILED, error))
        return done

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        return [run for runs in pool.map(run_schema, sources) for run in runs]

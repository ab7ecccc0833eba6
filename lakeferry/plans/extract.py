"""Extraction jobs: one table, one schema, a whole fleet.

Each table is copied in one Spark job: scan -> lineage projection -> write,
with the row count observed in the same pass (no second scan of the source,
no shuffle).  Tables of a schema run in order and the first failure stops
that schema; schemas run concurrently in a bounded thread pool and one
failing schema never stops the others.  Every job returns manifest rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

from pyspark.sql import SparkSession

from lakeferry.config import (
    ConfigError,
    Source,
    Target,
    check_fleet,
    check_name,
    clean_table_list,
    normalize_format,
)
from lakeferry.functions.lineage import stamp
from lakeferry.operators.catalog import publish
from lakeferry.operators.manifest import FAILED, OK, TableResult, describe_error
from lakeferry.operators.sinks import land
from lakeferry.sources.connectors import Connector
from lakeferry.sources.even import even_predicates
from lakeferry.sources.reading import ConnectionLimit, discovered_names, read_table, split_ranges


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def schema_target(source: Source, target: Target) -> Target:
    return target.with_format(source.format) if source.format else target


def extract_table(
    spark: SparkSession,
    source: Source,
    table: str,
    target: Target,
    at: dt.datetime | None = None,
    *,
    refresh: bool = False,
    split_by: str | Sequence[str] | None = None,
    num_splits: int = 1,
    folder: str | None = None,
    connections: ConnectionLimit | None = None,
) -> TableResult:
    """Snapshot one table into ``<root>/<schema name>/<table>/``.

    One extraction instant is taken per table, so the rows and the manifest
    agree; ``at`` pins it.  ``refresh=True`` stages the new snapshot and swaps
    it in only when complete (see ``plans.refresh``); otherwise the directory
    is overwritten in place.  ``folder`` replaces the schema name in the path.
    Several columns in ``split_by`` give parts of even size although single values
    of the first hold many rows (see ``sources.even``).
    """
    started = _now()
    tgt = schema_target(source, target)
    fmt = normalize_format(tgt.format)
    at = at or started
    check_name(table, "table name")
    if split_by is None and table in source.splits:
        split_by, num_splits = source.splits[table]
    if split_by and not isinstance(split_by, str):
        predicates = even_predicates(spark, source, table, list(split_by), num_splits)
        df = source.connector.read_predicates(spark, source.database, table, predicates)
        ranges, split_by = len(predicates), ", ".join(split_by)
    else:
        ranges, bounds = split_ranges(spark, source, table, split_by, num_splits) if split_by else (1, None)
        df = read_table(spark, source, table, split_by=split_by, num_splits=ranges, bounds=bounds)
    stamped = stamp(df, source.name, table, at)
    with connections.hold(ranges) if connections else nullcontext():
        if refresh:
            from lakeferry.plans.refresh import refresh_landed

            path, rows = refresh_landed(spark, stamped, tgt, folder or source.name, table)
        else:
            path, rows = land(stamped, tgt, folder or source.name, table)
    from lakeferry import storage

    return TableResult(
        source.name, source.host, table, path, fmt, rows, at, OK,
        schema=stamped.schema, started_at=started, ended_at=_now(), bytes_written=storage.size_bytes(spark, path),
        split_column=split_by, ranges=ranges,
    )


def _failed(
    source: Source, table: str | None, fmt: str | None, exc: BaseException | str, started: dt.datetime | None = None
) -> TableResult:
    error = exc if isinstance(exc, str) else describe_error(exc, (source.password, getattr(source.connector, "password", None)))
    now = _now()
    return TableResult(
        source.name, source.host, table, None, fmt, None, None, FAILED, error, started_at=started or now, ended_at=now
    )


def extract_schema(
    spark: SparkSession,
    source: Source,
    target: Target,
    at: dt.datetime | None = None,
    *,
    refresh: bool = False,
    folder: str | None = None,
    on_landed: Callable[[TableResult], None] | None = None,
    connections: ConnectionLimit | None = None,
) -> list[TableResult]:
    """Copy the listed tables of a schema, or every base table when none are listed.

    Discovery leaves views out and sorts names by code point.  Tables run in
    order; the first failure gives a ``failed`` row and stops the schema, so
    later tables get no row.  ``on_landed`` runs after each table that landed
    (for example to publish it to the catalog).
    """
    fmt = None
    try:
        fmt = normalize_format(source.format or target.format)
        names = source.table_list() or discovered_names(spark, source)
    except Exception as exc:
        return [_failed(source, None, fmt, exc)]
    results: list[TableResult] = []
    for table in names:
        started = _now()
        try:
            result = extract_table(
                spark, source, table, target, at, refresh=refresh, folder=folder, connections=connections
            )
            if on_landed is not None:
                on_landed(result)
        except Exception as exc:
            results.append(_failed(source, table, fmt, exc, started))
            break
        results.append(result)
    return results


def extract_all(
    spark: SparkSession,
    sources: Sequence[Source],
    target: Target,
    at: dt.datetime | None = None,
    *,
    max_parallel: int = 4,
    refresh: bool = False,
    on_landed: Callable[[TableResult], None] | None = None,
    declared_names: Sequence[str] | None = None,
    unique_names: bool = True,
    max_connections: int | None = None,
) -> list[TableResult]:
    """Extract every schema, at most ``max_parallel`` at once.

    A schema whose name is declared twice (in ``declared_names`` when given),
    whose format is unsupported or which has no credentials fails before any
    table with one row whose ``source_table`` is NULL.  With
    ``unique_names=False`` repeated names run, one after another, since they
    land in the same folders.  ``max_connections`` bounds the connections that all
    tables together hold while they are copied; one read in 8 ranges takes 8.
    Results keep the order of ``sources``.
    """
    if not sources:
        raise ConfigError("a fleet needs at least one schema")
    problems = check_fleet(sources, declared_names, unique_names)
    groups: dict[str, list[int]] = {}
    for i, s in enumerate(sources):
        groups.setdefault(s.name, []).append(i)

    connections = ConnectionLimit(max_connections) if max_connections else None

    def run_one(source: Source) -> list[TableResult]:
        if source.name in problems:
            fmt = (source.format or "").lower() or None
            return [_failed(source, None, fmt, problems[source.name])]
        return extract_schema(spark, source, target, at, refresh=refresh, on_landed=on_landed, connections=connections)

    def run_group(indexes: list[int]) -> list[tuple[int, list[TableResult]]]:
        return [(i, run_one(sources[i])) for i in indexes]

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        done = [pair for part in pool.map(run_group, groups.values()) for pair in part]
    done.sort(key=lambda pair: pair[0])
    return [r for _, rs in done for r in rs]


JOB_ARGUMENTS = (
    "JOB_NAME",
    "SOURCE_SCHEMA",
    "SOURCE_HOST",
    "SOURCE_PORT",
    "SOURCE_DB",
    "SECRET_REF",
    "TARGET_BUCKET",
    "TARGET_PREFIX",
    "TARGET_FORMAT",
    "TABLES_TO_EXTRACT",
)

#: Arguments that make the job publish what it lands; give both or neither.
CATALOG_ARGUMENTS = ("PROJECT", "ENVIRONMENT")


def parse_job_arguments(args: Mapping[str, str]) -> dict[str, object]:
    """Check all string arguments before anything is read.

    Raises ``ConfigError`` naming the missing arguments or the bad format.
    """
    needed = JOB_ARGUMENTS + (CATALOG_ARGUMENTS if any(args.get(k) for k in CATALOG_ARGUMENTS) else ())
    missing = [k for k in needed if args.get(k) is None or (k in CATALOG_ARGUMENTS and not args[k])]
    if missing:
        raise ConfigError(f"missing job arguments: {missing}")
    fmt = normalize_format(args["TARGET_FORMAT"])
    check_name(args["SOURCE_SCHEMA"], "schema name")
    check_name(args["TARGET_PREFIX"], "target prefix")
    return {
        "schema": args["SOURCE_SCHEMA"],
        "host": args["SOURCE_HOST"],
        "port": args["SOURCE_PORT"],
        "database": args["SOURCE_DB"],
        "secret_ref": args["SECRET_REF"],
        "root": args["TARGET_BUCKET"],
        "prefix": args["TARGET_PREFIX"],
        "format": fmt,
        "tables": tuple(clean_table_list(args["TABLES_TO_EXTRACT"])),
        "project": args.get("PROJECT") or None,
        "environment": args.get("ENVIRONMENT") or None,
    }


def run_job_from_arguments(
    spark: SparkSession,
    args: Mapping[str, str],
    connect: Callable[[dict[str, object]], tuple[Connector, str | None, str | None]],
    at: dt.datetime | None = None,
) -> list[TableResult]:
    """Start one schema's extraction from a scheduler's string arguments.

    ``connect`` receives the parsed arguments (host, port, database and the
    secret reference) and returns ``(connector, user, password)``, so
    credentials come from the caller and never from the arguments.  Tables
    land under ``<TARGET_BUCKET>/<TARGET_PREFIX>/<table>/``.  With ``PROJECT`` and
    ``ENVIRONMENT`` each table is published in the schema's catalog database as
    soon as it has landed, and its result names it (``published_as``).  A table
    that cannot be published fails and stops the job like one that cannot be read.
    """
    parsed = parse_job_arguments(args)
    connector, user, password = connect(parsed)
    source = Source(
        name=parsed["schema"],
        database=parsed["database"],
        connector=connector,
        tables=parsed["tables"],
        host=parsed["host"],
        user=user,
        password=password,
        format=parsed["format"],
    )
    target = Target(parsed["root"], parsed["format"])

    def publish_landed(result: TableResult) -> None:
        result.published_as = publish(
            spark, result.path, result.format, result.source_schema, result.source_table,
            parsed["project"], parsed["environment"], schema=result.schema,
        )

    on_landed = publish_landed if parsed["project"] else None
    return extract_schema(spark, source, target, at, folder=parsed["prefix"], on_landed=on_landed)

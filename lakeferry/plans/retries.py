"""Running a fleet so that a schema whose run fails is run again by itself.

A source that is down for a moment costs one attempt, not the night's data.
Other schemas go on while one is retried.  Every table lands by a safe refresh, so a
table keeps its last snapshot while its attempts fail, and a table that landed in a
failed attempt is replaced, not doubled, by the next one.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakeferry.config import Source, Target, check_fleet
from lakeferry.operators.manifest import FAILED, OK, TableResult, manifest
from lakeferry.plans.extract import extract_schema
from lakeferry.sources.reading import ConnectionLimit


@dataclass(frozen=True)
class SchemaAttempt:
    """One run of one schema: the tables it reached, the last of which may have failed."""

    source_schema: str
    attempt: int
    results: list[TableResult] = field(repr=False)

    @property
    def status(self) -> str:
        return FAILED if any(r.status != OK for r in self.results) else OK

    @property
    def landed(self) -> list[TableResult]:
        return [r for r in self.results if r.status == OK]


def extract_with_retry(
    spark: SparkSession,
    sources: Sequence[Source],
    target: Target,
    at: dt.datetime | None = None,
    *,
    attempts: int = 2,
    pause_seconds: float = 0,
    declared_names: Sequence[str] | None = None,
    max_parallel: int = 8,
    on_landed: Callable[[TableResult], None] | None = None,
    connections: ConnectionLimit | None = None,
) -> tuple[list[SchemaAttempt], dict[str, str]]:
    """Extract every schema, each up to ``attempts`` times until a run of it succeeds.

    Every attempt starts again at the schema's first table, ``pause_seconds`` after the one
    that failed.  Schemas that cannot run at all (see ``check_fleet``) are not attempted;
    the second value returned gives their reasons.  A database without base tables succeeds
    with no table.
    """
    if attempts < 1:
        raise ValueError("a schema needs at least one attempt")
    problems = check_fleet(sources, declared_names)

    def run(source: Source) -> list[SchemaAttempt]:
        done: list[SchemaAttempt] = []
        for number in range(1, attempts + 1):
            if done and pause_seconds:
                time.sleep(pause_seconds)
            results = extract_schema(spark, source, target, at, refresh=True, on_landed=on_landed, connections=connections)
            for result in results:
                result.attempt = number
            done.append(SchemaAttempt(source.name, number, results))
            if done[-1].status == OK:
                break
        return done

    able = [s for s in sources if s.name not in problems]
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        return [attempt for part in pool.map(run, able) for attempt in part], problems


def attempts_report(spark: SparkSession, done: Sequence[SchemaAttempt]) -> DataFrame:
    """One row for each schema and attempt: tables landed in it, their rows, and how it ended."""
    rows = [(a.source_schema, a.attempt, len(a.landed), sum(r.row_count or 0 for r in a.landed), a.status) for a in done]
    return spark.createDataFrame(rows, "source_schema string, attempt int, table_count long, row_count long, status string")


def write_attempts(spark: SparkSession, done: Sequence[SchemaAttempt], path: str) -> DataFrame:
    """Write the manifest of all attempts, one row for each table of each attempt, and read it back."""
    manifest(spark, [r for a in done for r in a.results]).coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

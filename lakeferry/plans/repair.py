"""The repair after a bad night: only tables whose latest attempt failed are extracted again.

The run log says which tables are due.  An attempt that failed before any table
(its ``source_table`` is NULL) counts for every table of its schema.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.config import Source, Target, check_fleet
from lakeferry.operators.manifest import FAILED, OK, TableResult, describe_error, run_log
from lakeferry.plans.extract import extract_table
from lakeferry.sources.reading import discovered_names


def due_tables(log: DataFrame) -> DataFrame:
    """``source_schema``, ``source_table`` and ``last_status`` of every table whose latest attempt did not end ok.

    The latest attempt is the one that started last (then: the greatest ``run_id``)
    among the table's own and those of its schema that reached no table.
    """
    status = F.lower(F.trim("status")).alias("status")
    attempt = F.struct("started_at", "run_id", status)
    own = log.where("source_table is not null").groupBy("source_schema", "source_table").agg(F.max(attempt).alias("own"))
    whole = log.where("source_table is null").groupBy("source_schema").agg(F.max(attempt).alias("whole"))
    latest = F.greatest("own", "whole")
    found = own.join(whole, "source_schema", "left").select("source_schema", "source_table", latest["status"].alias("last_status"))
    return found.where(~F.col("last_status").eqNullSafe(OK))


def repair_failed_tables(
    spark: SparkSession,
    log: DataFrame,
    sources: Sequence[Source],
    target: Target,
    *,
    declared_names: Sequence[str] | None = None,
    at: dt.datetime | None = None,
    max_parallel: int = 8,
) -> tuple[list[TableResult], DataFrame]:
    """Extract the due tables of all schemas that can run; returns their results and the attempts as run-log rows.

    Each table lands in its usual place by a safe refresh, so one that fails keeps
    its last snapshot.  A table that the source does not list as a base table fails;
    the others of its schema still run.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    problems = check_fleet(sources, declared_names)
    able = {s.name: s for s in sources if s.name not in problems}
    # One row for each table of the fleet: configuration, not data.
    due: dict[str, list[str]] = {}
    for row in due_tables(log.where(F.col("source_schema").isin(*able))).collect():
        due.setdefault(row["source_schema"], []).append(row["source_table"])

    def repair(name: str) -> list[TableResult]:
        source, results = able[name], []
        listed = set(discovered_names(spark, source))
        for table in sorted(due[name]):
            started = dt.datetime.now(dt.timezone.utc)
            try:
                if table not in listed:
                    raise LookupError(f"{table} is not a base table of {source.database}")
                results.append(extract_table(spark, source, table, target, at, refresh=True))
            except Exception as exc:
                error = describe_error(exc, (source.password, getattr(source.connector, "password", None)))
                results.append(TableResult(
                    name, source.host, table, None, source.format, None, None, FAILED, error,
                    started_at=started, ended_at=dt.datetime.now(dt.timezone.utc),
                ))
        return results

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        results = [r for part in pool.map(repair, sorted(due)) for r in part]
    last = log.agg(F.max("run_id")).first()[0] or 0
    return results, run_log(spark, results, last + 1)

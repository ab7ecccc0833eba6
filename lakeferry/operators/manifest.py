"""The run manifest: one row per table attempted, and totals per schema."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_schema", T.StringType()),
        T.StructField("db_host", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("extraction_ts", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)

OK = "ok"
FAILED = "failed"


@dataclass
class TableResult:
    """Outcome of one table attempt.  ``source_table`` is None when the
    schema failed before any table."""

    source_schema: str
    db_host: str | None
    source_table: str | None
    path: str | None
    format: str | None
    row_count: int | None
    extraction_ts: dt.datetime | None
    status: str
    error: str | None = None
    schema: T.StructType | None = field(default=None, repr=False, compare=False)
    started_at: dt.datetime | None = None
    ended_at: dt.datetime | None = None
    bytes_written: int | None = None
    split_column: str | None = None
    ranges: int | None = None
    published_as: str | None = None
    attempt: int = 1

    def row(self) -> tuple:
        return (
            self.source_schema, self.db_host, self.source_table, self.path, self.format,
            self.row_count, self.extraction_ts, self.status, self.error, self.attempt,
        )


def manifest(spark: SparkSession, results: list[TableResult]) -> DataFrame:
    """Results as a DataFrame (a few rows of metadata per run)."""
    return spark.createDataFrame([r.row() for r in results], MANIFEST_SCHEMA)


def summarize(manifest_df: DataFrame) -> DataFrame:
    """Per schema: tables landed successfully and the rows they wrote, each table by its last attempt."""
    ok = manifest_df.where(F.col("status") == OK).groupBy("source_schema", "source_table").agg(
        F.max_by("row_count", "attempt").alias("row_count")
    )
    return ok.groupBy("source_schema").agg(
        F.count(F.lit(1)).alias("table_count"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def describe_error(exc: BaseException, secrets: tuple[str | None, ...] = ()) -> str:
    """The whole text of an error, with passwords in URLs, options and settings masked, and those given in ``secrets``."""
    text = f"{type(exc).__name__}: {exc}"
    for secret in secrets:
        if secret:
            text = text.replace(secret, "***")
    text = re.sub(r"(?i)\b(password|passwd|pwd)(\s*[=:]\s*)(\"[^\"]*\"|'[^']*'|[^\s&;,)]+)", r"\1\2***", text)
    return re.sub(r"(//[^/\s:@]+:)[^/\s@]+@", r"\1***@", text)


RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("source_schema", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("target_format", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("bytes_written", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def run_log(spark: SparkSession, results: list[TableResult], first_run_id: int) -> DataFrame:
    """Results as run-log rows (one per table attempt), the input of the run-history reports.

    ``bytes_written`` is the size of the landed folder (NULL for failures).
    """
    rows = [
        (
            first_run_id + i, r.source_schema, r.source_table, r.attempt, r.started_at, r.ended_at,
            r.status, r.format, r.path, r.row_count, r.bytes_written, r.error,
        )
        for i, r in enumerate(results)
    ]
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def mark_failed(results: list[TableResult], failed: set[tuple[str, str]], reason: str) -> list[TableResult]:
    """Results with the given (schema, table) pairs turned into failures."""
    out = []
    for r in results:
        if (r.source_schema, r.source_table) in failed and r.status == OK:
            r = TableResult(
                r.source_schema, r.db_host, r.source_table, r.path, r.format, r.row_count,
                r.extraction_ts, FAILED, reason, r.schema, r.started_at, r.ended_at, r.bytes_written,
            )
        out.append(r)
    return out

"""Reports over the extraction run log (one row per table attempt).

``started_at`` and ``ended_at`` are UTC instants; a run day is the UTC date
of ``started_at``.  Status is compared ignoring case (and, where stated,
surrounding white space), since old runners wrote ``OK``.

The per-day "last attempt" choices use ``max_by`` over an ordering struct, a
hash aggregate with map-side combine, so a table with many attempts never
needs all of them in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.text import norm_status, utc_date, whole_units
from lakeferry.sources.reading import BASE_TABLE

HOUR_MICROS = 3_600_000_000
SECOND_MICROS = 1_000_000
RUN_LIMIT = dt.timedelta(minutes=60)


def _ok(col: F.Column) -> F.Column:
    return F.lower(col) == "ok"


def run_summary(run_log: DataFrame) -> DataFrame:
    """Per schema and run day with an attempt: tables that ended ok, rows they wrote, tables that did not.

    A day on which the schema failed before its first table has no tables, so its counts are 0.
    """
    tables = run_log.withColumn("run_day", utc_date(F.col("started_at")))
    last = tables.groupBy("source_schema", "run_day", "source_table").agg(
        F.max_by(F.struct("status", "rows_written"), F.struct("attempt", "started_at")).alias("a")
    )
    named = F.col("source_table").isNotNull()
    ok = named & _ok(F.col("a.status"))
    return last.groupBy("source_schema", "run_day").agg(
        F.count_if(ok).alias("table_count"),
        F.coalesce(F.sum(F.when(ok, F.col("a.rows_written"))), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_if(named & ~_ok(F.col("a.status"))).alias("failed_count"),
    )


def table_freshness(run_log: DataFrame, reference: dt.datetime) -> DataFrame:
    """Per landed table: last successful start, its rows, its age in hours, attempts."""
    tables = run_log.where(F.col("source_table").isNotNull())
    ok = _ok(F.col("status"))
    ref_micros = int(reference.timestamp() * 1_000_000)
    agg = tables.groupBy("source_schema", "source_table").agg(
        F.max_by(
            F.when(ok, F.struct("started_at", "rows_written")),
            F.when(ok, F.struct("started_at", "run_id")),
        ).alias("last"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return agg.select(
        "source_schema",
        "source_table",
        F.col("last.started_at").alias("last_ok_start"),
        F.col("last.rows_written").alias("last_ok_rows"),
        whole_units(F.lit(ref_micros) - F.unix_micros(F.col("last.started_at")), HOUR_MICROS).alias("age_hours"),
        "attempts",
    )


def failure_rate_by_schema(run_log: DataFrame) -> DataFrame:
    """Per schema over all history: attempts, ok, failed, timeouts, schema-level failures, share."""
    st = norm_status(F.col("status"))
    return run_log.groupBy("source_schema").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(st == "ok").alias("ok"),
        F.count_if(st == "failed").alias("failed"),
        F.count_if(st == "timeout").alias("timeouts"),
        F.count_if((st != "ok") & F.col("source_table").isNull()).alias("schema_level"),
    ).withColumn("failure_share", (F.col("attempts") - F.col("ok")).cast("double") / F.col("attempts").cast("double"))


def timeout_breaches(run_log: DataFrame, limit: dt.timedelta = RUN_LIMIT) -> DataFrame:
    """Attempts that timed out or ran at least ``limit``, with their duration in seconds."""
    micros = F.unix_micros(F.col("ended_at")) - F.unix_micros(F.col("started_at"))
    limit_micros = int(limit.total_seconds() * 1_000_000)
    breach = (F.lower(F.col("status")) == "timeout") | (micros >= F.lit(limit_micros))
    return run_log.where(breach).select(
        "run_id",
        "source_schema",
        "source_table",
        "started_at",
        whole_units(micros, SECOND_MICROS).alias("duration_seconds"),
        "status",
    )


def retry_outcomes(run_log: DataFrame) -> DataFrame:
    """Per table and run day: attempts, final status, and whether a retry recovered it."""
    tables = run_log.where(F.col("source_table").isNotNull()).withColumn("run_day", utc_date(F.col("started_at")))
    st = norm_status(F.col("status"))
    agg = tables.groupBy("source_schema", "source_table", "run_day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(st, F.struct("attempt", "started_at", "run_id")).alias("final_status"),
        F.count_if(st != "ok").alias("not_ok"),
    )
    # The final attempt is the greatest, so any unsuccessful one came before it.
    earlier_failed = F.col("not_ok") > 0
    return agg.select(
        "source_schema",
        "source_table",
        "run_day",
        "attempts",
        "final_status",
        ((F.col("final_status") == "ok") & earlier_failed).alias("recovered"),
    )


def latest_success_per_day(run_log: DataFrame) -> DataFrame:
    """The last successful attempt of each table and run day."""
    ok = run_log.where(_ok(F.col("status")) & F.col("source_table").isNotNull()).withColumn(
        "run_day", utc_date(F.col("started_at"))
    )
    return ok.groupBy("source_schema", "source_table", "run_day").agg(
        F.max_by(
            F.struct("rows_written", "bytes_written", "started_at", "run_id", "path"), F.struct("started_at", "run_id")
        ).alias("k")
    ).select("source_schema", "source_table", "run_day", "k.*")


def row_volume_change(run_log: DataFrame) -> DataFrame:
    """Rows landed per table and day, against the table's previous landed day."""
    days = latest_success_per_day(run_log)
    w = Window.partitionBy("source_schema", "source_table").orderBy("run_day")
    prev = F.lag("rows_written").over(w)
    return days.select(
        "source_schema", "source_table", "run_day", "rows_written", prev.alias("prev_rows")
    ).withColumn(
        "change_ratio",
        F.when(F.col("prev_rows") != 0, F.col("rows_written").cast("double") / F.col("prev_rows").cast("double")),
    )


def stale_landed_tables(run_log: DataFrame, fleet: DataFrame, catalog: DataFrame) -> DataFrame:
    """Landed tables whose source table is no longer a base table of any of the schema's databases."""
    ok = run_log.where(_ok(F.col("status")) & F.col("source_table").isNotNull())
    landed = ok.groupBy("source_schema", "source_table").agg(
        F.max_by(F.struct("started_at", "path"), F.struct("started_at", "run_id")).alias("k")
    )
    names = fleet.select(F.col("name").alias("source_schema"), F.col("db_name")).distinct()
    existing = catalog.where(F.col("table_type") == BASE_TABLE).select(
        F.col("table_schema").alias("db_name"), F.col("table_name").alias("source_table")
    )
    present = names.join(existing, ["db_name"]).select("source_schema", "source_table").distinct()
    stale = landed.join(present, ["source_schema", "source_table"], "left_anti")
    return stale.select(
        "source_schema", "source_table", F.col("k.started_at").alias("last_ok_start"), F.col("k.path").alias("last_path")
    )


def landed_volume(run_log: DataFrame) -> DataFrame:
    """Per schema and UTC run day: tables landed, rows and bytes written.

    Each table counts once per day (its last success).  Bytes are summed over
    the attempts that reported them; ``unknown_bytes`` counts those that did not.
    """
    days = latest_success_per_day(run_log)
    return days.groupBy("source_schema", "run_day").agg(
        F.count(F.lit(1)).alias("tables"),
        F.coalesce(F.sum("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.coalesce(F.sum("bytes_written"), F.lit(0)).cast("bigint").alias("bytes_written"),
        F.count_if(F.col("bytes_written").isNull()).alias("unknown_bytes"),
    )

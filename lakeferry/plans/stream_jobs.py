"""Streaming jobs over lake tables read as streams of appended files.

Each job runs its query to the end of the available files (``availableNow``),
then starts it once more from the same checkpoint, as a restarted job would:
the second run finds nothing new and changes nothing.  The result is read
back from the job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import storage
from lakeferry.operators import versions
from lakeferry.plans.batch_reports import MERGE_ACCOUNT_BATCHES_SQL, MERGED_COLUMNS
from lakeferry.plans.lake import table
from lakeferry.streaming import jobs


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The files of one table as a stream, whether the table is a folder of files or a single file.

    Spark streams from a single file only if the path is a pattern, hence the brackets.
    """
    schema = table(spark, tables_dir, name).schema
    return jobs.file_stream(spark, f"{tables_dir.rstrip('/')}/{name}[.]parquet", schema)


def stream_ledger_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger landed continuously with lineage; each source row once."""
    root = storage.new_dir(spark, "stream-ledger")
    fleet = table(spark, tables_dir, "fleet_schemas")
    for _ in range(2):
        jobs.land_stream(
            spark, _stream(spark, tables_dir, "src_ledger"), fleet, "ledger", f"{root}/ledger", f"{root}/_checkpoint"
        )
    landed = spark.read.parquet(f"{root}/ledger")
    return landed.select(
        "_source_schema", "entry_id", "account_id", "amount", "memo", "updated_at", "_source_table", "_extraction_ts"
    )


# The landed rows without the per-batch extraction instant, whose value is open.
STREAM_LEDGER_ROWS_SQL = r"""
SELECT f.name AS _source_schema, l.entry_id, l.account_id, l.amount, l.memo, l.updated_at,
       'ledger' AS _source_table
FROM src_ledger l JOIN (SELECT DISTINCT db_name, name FROM fleet_schemas) f ON l.db_name = f.db_name
"""


def stream_account_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state accounts table kept up to date from streamed landed batches."""
    root = storage.new_dir(spark, "stream-accounts")
    for _ in range(2):
        jobs.upsert_stream(_stream(spark, tables_dir, "landed_account_batches"), f"{root}/current", f"{root}/_checkpoint")
    return jobs.read_current_state(spark, f"{root}/current").select(*MERGED_COLUMNS)


def stream_audit_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit events per database, cleaned action and UTC hour, counted as they stream in."""
    root = storage.new_dir(spark, "stream-audit")
    for _ in range(2):
        jobs.hourly_counts_stream(_stream(spark, tables_dir, "src_audit_log"), f"{root}/counts", f"{root}/_checkpoint")
    return jobs.latest_per_key(spark, f"{root}/counts", ["db_name", "action", "hour"]).select(
        "db_name", "action", "hour", "events"
    )


STREAM_AUDIT_HOURLY_COUNTS_SQL = r"""
SELECT db_name, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action,
       make_timestamptz(CAST(floor(epoch_us(logged_at) / 3600000000) * 3600000000 AS BIGINT)) AS hour,
       count(*) AS events
FROM src_audit_log WHERE logged_at IS NOT NULL
GROUP BY 1, 2, 3
"""


def stream_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per schema and run day with three or more unsuccessful attempts."""
    root = storage.new_dir(spark, "stream-alerts")
    for _ in range(2):
        jobs.failure_alerts_stream(
            _stream(spark, tables_dir, "run_log"), f"{root}/alerts", f"{root}/deliveries", f"{root}/_checkpoint"
        )
    return jobs.latest_per_key(spark, f"{root}/alerts", ["source_schema", "run_day"]).select(
        "source_schema", "run_day", "failures", "first_failure"
    )


STREAM_FAILURE_ALERTS_SQL = r"""
SELECT source_schema, CAST(timezone('UTC', started_at) AS DATE) AS run_day, count(*) AS failures,
       min(started_at) AS first_failure
FROM run_log WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) <> 'ok'
GROUP BY 1, 2 HAVING count(*) >= 3
"""

STREAM_ACCOUNT_UPSERTS_SQL = MERGE_ACCOUNT_BATCHES_SQL

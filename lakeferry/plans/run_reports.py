"""Jobs over the run log: summaries, freshness, reliability and volume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators import models
from lakeferry.operators import runlog
from lakeferry.plans.lake import table

FRESHNESS_REFERENCE = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per schema and UTC run day: tables that ended ok and the rows they wrote."""
    return runlog.run_summary(table(spark, tables_dir, "run_log"))


RUN_SUMMARY_SQL = r"""
WITH t AS (SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS run_day FROM run_log),
k AS (SELECT *, row_number() OVER (PARTITION BY source_schema, run_day, source_table
                                   ORDER BY attempt DESC, started_at DESC) AS rn FROM t)
SELECT source_schema, run_day,
       count(source_table) FILTER (WHERE lower(status) = 'ok') AS table_count,
       CAST(coalesce(sum(rows_written) FILTER (WHERE lower(status) = 'ok' AND source_table IS NOT NULL), 0) AS BIGINT)
           AS row_count,
       count(source_table) FILTER (WHERE lower(status) <> 'ok') AS failed_count
FROM k WHERE rn = 1 GROUP BY source_schema, run_day
"""


def table_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When every landed table last landed successfully and how old that is."""
    return runlog.table_freshness(table(spark, tables_dir, "run_log"), FRESHNESS_REFERENCE)


TABLE_FRESHNESS_SQL = r"""
WITH t AS (SELECT * FROM run_log WHERE source_table IS NOT NULL),
s AS (SELECT source_schema, source_table, started_at, rows_written,
             row_number() OVER (PARTITION BY source_schema, source_table ORDER BY started_at DESC, run_id DESC) AS rn
      FROM t WHERE lower(status) = 'ok'),
a AS (SELECT source_schema, source_table, count(*) AS attempts FROM t GROUP BY source_schema, source_table)
SELECT a.source_schema, a.source_table, s.started_at AS last_ok_start, s.rows_written AS last_ok_rows,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(s.started_at)) / 3600000000) AS BIGINT)
         AS age_hours,
       a.attempts
FROM a LEFT JOIN s ON a.source_schema = s.source_schema AND a.source_table = s.source_table AND s.rn = 1
"""


def failure_rate_by_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each schema's reliability over the whole history."""
    return runlog.failure_rate_by_schema(table(spark, tables_dir, "run_log"))


FAILURE_RATE_BY_SCHEMA_SQL = r"""
WITH t AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st FROM run_log)
SELECT source_schema, count(*) AS attempts,
       count(*) FILTER (WHERE st = 'ok') AS ok,
       count(*) FILTER (WHERE st = 'failed') AS failed,
       count(*) FILTER (WHERE st = 'timeout') AS timeouts,
       count(*) FILTER (WHERE st <> 'ok' AND source_table IS NULL) AS schema_level,
       CAST(count(*) - count(*) FILTER (WHERE st = 'ok') AS DOUBLE) / count(*) AS failure_share
FROM t GROUP BY source_schema
"""


def timeout_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts that timed out or ran for at least 60 minutes."""
    return runlog.timeout_breaches(table(spark, tables_dir, "run_log"))


TIMEOUT_BREACHES_SQL = r"""
SELECT run_id, source_schema, source_table, started_at,
       CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS duration_seconds, status
FROM run_log
WHERE lower(status) = 'timeout' OR (epoch_us(ended_at) - epoch_us(started_at)) >= 3600000000
"""


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts per table and run day, and whether the day ended in success."""
    return runlog.retry_outcomes(table(spark, tables_dir, "run_log"))


RETRY_OUTCOMES_SQL = r"""
WITH t AS (SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS run_day,
                  lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st
           FROM run_log WHERE source_table IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY source_schema, source_table, run_day
                                   ORDER BY attempt DESC, started_at DESC, run_id DESC) AS rn FROM t)
SELECT source_schema, source_table, run_day, count(*) AS attempts,
       max(st) FILTER (WHERE rn = 1) AS final_status,
       (max(st) FILTER (WHERE rn = 1) = 'ok' AND count(*) FILTER (WHERE st <> 'ok') > 0) AS recovered
FROM r GROUP BY source_schema, source_table, run_day
"""


def stale_landed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed tables whose source table is gone (their folder stays in the lake)."""
    return runlog.stale_landed_tables(
        table(spark, tables_dir, "run_log"),
        table(spark, tables_dir, "fleet_schemas"),
        table(spark, tables_dir, "catalog_tables"),
    )


STALE_LANDED_TABLES_SQL = r"""
WITH ok AS (SELECT * FROM run_log WHERE lower(status) = 'ok' AND source_table IS NOT NULL),
l AS (SELECT source_schema, source_table, started_at, path,
             row_number() OVER (PARTITION BY source_schema, source_table ORDER BY started_at DESC, run_id DESC) AS rn
      FROM ok),
names AS (SELECT DISTINCT name, db_name FROM fleet_schemas),
present AS (SELECT DISTINCT n.name AS source_schema, c.table_name AS source_table
            FROM names n JOIN catalog_tables c ON c.table_schema = n.db_name WHERE c.table_type = 'BASE TABLE')
SELECT l.source_schema, l.source_table, l.started_at AS last_ok_start, l.path AS last_path
FROM l WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM present p WHERE p.source_schema = l.source_schema AND p.source_table = l.source_table)
"""


def row_volume_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed per table and day against the table's previous landed day."""
    return runlog.row_volume_change(table(spark, tables_dir, "run_log"))


ROW_VOLUME_CHANGE_SQL = r"""
WITH ok AS (SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS run_day
            FROM run_log WHERE lower(status) = 'ok' AND source_table IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY source_schema, source_table, run_day
                                   ORDER BY started_at DESC, run_id DESC) AS rn FROM ok),
d AS (SELECT source_schema, source_table, run_day, rows_written FROM k WHERE rn = 1)
SELECT source_schema, source_table, run_day, rows_written, lag(rows_written) OVER w AS prev_rows,
       CASE WHEN lag(rows_written) OVER w <> 0 THEN CAST(rows_written AS DOUBLE) / lag(rows_written) OVER w END
         AS change_ratio
FROM d WINDOW w AS (PARTITION BY source_schema, source_table ORDER BY run_day)
"""


def extraction_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted duration of every table attempt from its table, schema and size."""
    return models.duration_model(table(spark, tables_dir, "run_log"))


def volume_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed daily row counts that break the table's recent pattern."""
    return models.volume_anomalies(table(spark, tables_dir, "run_log"))


def landed_volume_by_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables, rows and bytes landed per schema and UTC run day (last success per table)."""
    return runlog.landed_volume(table(spark, tables_dir, "run_log"))


LANDED_VOLUME_BY_SCHEMA_SQL = r"""
WITH ok AS (SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS run_day
            FROM run_log WHERE lower(status) = 'ok' AND source_table IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY source_schema, source_table, run_day
                                   ORDER BY started_at DESC, run_id DESC) AS rn FROM ok)
SELECT source_schema, run_day, count(*) AS tables,
       CAST(coalesce(sum(rows_written), 0) AS BIGINT) AS rows_written,
       CAST(coalesce(sum(bytes_written), 0) AS BIGINT) AS bytes_written,
       count(*) FILTER (WHERE bytes_written IS NULL) AS unknown_bytes
FROM k WHERE rn = 1 GROUP BY source_schema, run_day
"""

"""Streaming jobs fed by several files in different orders, with restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeferry import storage
from lakeferry.operators import versions
from lakeferry.plans import stream_jobs
from lakeferry.streaming import jobs

UTC = dt.timezone.utc
T = dt.datetime


def _files(spark, df, folder, order):
    """Write ``df`` split by ``part`` into one file per part, in the given order."""
    for p in order:
        df.where(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(folder)


def _batches(spark):
    # Landed batches made up for the test: a late row, a repeat, a soft delete.
    rows = [
        (1, "t1", 10, T(2024, 1, 1), None, 1, T(2024, 1, 1, 10, tzinfo=UTC), 0),
        (1, "t1", 11, T(2024, 1, 2), None, 2, T(2024, 1, 2, 10, tzinfo=UTC), 1),
        (1, "t1", 9, T(2023, 12, 31), None, 3, T(2024, 1, 3, 10, tzinfo=UTC), 2),
        (2, "t1", 20, T(2024, 1, 1), None, 1, T(2024, 1, 1, 10, tzinfo=UTC), 0),
        (2, "t1", 20, T(2024, 1, 1), None, 1, T(2024, 1, 1, 10, tzinfo=UTC), 2),
        (3, "t1", 30, T(2024, 1, 1), None, 1, T(2024, 1, 1, 10, tzinfo=UTC), 0),
        (3, "t1", 30, T(2024, 1, 2), T(2024, 1, 2), 2, T(2024, 1, 2, 10, tzinfo=UTC), 1),
        (4, "t2", 40, None, None, 1, T(2024, 1, 1, 10, tzinfo=UTC), 1),
    ]
    return spark.createDataFrame(
        rows,
        "account_id bigint, _source_schema string, balance int, updated_at timestamp_ntz, deleted_at timestamp_ntz, "
        "_batch int, _extraction_ts timestamp, part int",
    )


def test_upserts_match_the_batch_merge_in_any_order(spark, scratch):
    df = _batches(spark)
    expected = sorted(tuple(r) for r in versions.current_state(df.drop("part")).collect())
    schema = df.drop("part").schema
    for i, order in enumerate(([0, 1, 2], [2, 1, 0], [1, 2, 0])):
        root = f"{scratch}/u{i}"
        _files(spark, df, f"{root}/in", order)
        for _ in range(2):
            jobs.upsert_stream(jobs.file_stream(spark, f"{root}/in", schema, files_per_batch=1), f"{root}/current", f"{root}/cp")
        got = jobs.read_current_state(spark, f"{root}/current").select(*schema.fieldNames())
        assert sorted(tuple(r) for r in got.collect()) == expected


def test_hourly_counts_count_late_rows_once(spark, scratch):
    rows = [
        ("db1", T(2024, 1, 1, 10, 5, tzinfo=UTC), " Insert", 0),
        ("db1", T(2024, 1, 1, 10, 59, tzinfo=UTC), "insert", 1),
        ("db1", T(2024, 1, 1, 9, 0, tzinfo=UTC), "INSERT ", 2),
        ("db1", T(2024, 1, 1, 10, 5, tzinfo=UTC), " Insert", 2),
        ("db1", None, "insert", 1),
        ("db2", T(2024, 1, 1, 10, 0, tzinfo=UTC), None, 0),
    ]
    df = spark.createDataFrame(rows, "db_name string, logged_at timestamp, action string, part int")
    _files(spark, df, f"{scratch}/in", [0, 1, 2])
    for _ in range(2):
        jobs.hourly_counts_stream(jobs.file_stream(spark, f"{scratch}/in", df.drop("part").schema, files_per_batch=1), f"{scratch}/out", f"{scratch}/cp")
    got = {
        (r.db_name, r.action, r.hour.astimezone(UTC).hour if r.hour.tzinfo else r.hour.hour): r.events
        for r in jobs.latest_per_key(spark, f"{scratch}/out", ["db_name", "action", "hour"]).collect()
    }
    assert got == {("db1", "insert", 10): 3, ("db1", "insert", 9): 1, ("db2", None, 10): 1}


def test_alerts_are_delivered_once(spark, scratch):
    rows = [
        ("s1", T(2024, 1, 1, 10, tzinfo=UTC), "failed", 0),
        ("s1", T(2024, 1, 1, 11, tzinfo=UTC), "timeout", 0),
        ("s1", T(2024, 1, 1, 9, tzinfo=UTC), " FAILED", 1),
        ("s1", T(2024, 1, 1, 12, tzinfo=UTC), "failed", 2),
        ("s1", T(2024, 1, 1, 13, tzinfo=UTC), "OK", 2),
        ("s2", T(2024, 1, 1, 10, tzinfo=UTC), "failed", 2),
    ]
    df = spark.createDataFrame(rows, "source_schema string, started_at timestamp, status string, part int")
    _files(spark, df, f"{scratch}/in", [0, 1, 2])
    for _ in range(2):
        jobs.failure_alerts_stream(
            jobs.file_stream(spark, f"{scratch}/in", df.drop("part").schema, files_per_batch=1),
            f"{scratch}/alerts", f"{scratch}/deliveries", f"{scratch}/cp",
        )
    alerts = jobs.latest_per_key(spark, f"{scratch}/alerts", ["source_schema", "run_day"]).collect()
    assert [(a.source_schema, a.failures) for a in alerts] == [("s1", 4)]
    assert alerts[0].first_failure.astimezone(UTC).hour == 9
    delivered = spark.read.parquet(f"{scratch}/deliveries").collect()
    assert [(d.source_schema, d.failures) for d in delivered] == [("s1", 3)]


def test_landing_stream_restarts_without_duplicates(spark, scratch):
    rows = spark.createDataFrame(
        [(1, "db1", 0), (2, "db1", 1), (3, "db2", 1), (4, "dbx", 0)], "entry_id bigint, db_name string, part int"
    )
    fleet = spark.createDataFrame([("db1", "tenant_1"), ("db2", "tenant_2")], "db_name string, name string")
    _files(spark, rows, f"{scratch}/in", [0])
    schema = rows.drop("part").schema
    jobs.land_stream(spark, jobs.file_stream(spark, f"{scratch}/in", schema), fleet, "ledger", f"{scratch}/out", f"{scratch}/cp")
    _files(spark, rows, f"{scratch}/in", [1])
    jobs.land_stream(spark, jobs.file_stream(spark, f"{scratch}/in", schema), fleet, "ledger", f"{scratch}/out", f"{scratch}/cp")
    landed = spark.read.parquet(f"{scratch}/out")
    assert sorted((r.entry_id, r._source_schema) for r in landed.collect()) == [(1, "tenant_1"), (2, "tenant_1"), (3, "tenant_2")]
    assert storage.exists(spark, f"{scratch}/out/_spark_metadata")


def test_continuous_trigger_returns_a_running_query(spark, scratch):
    rows = spark.createDataFrame([(1, "db1", 0)], "entry_id bigint, db_name string, part int")
    fleet = spark.createDataFrame([("db1", "tenant_1")], "db_name string, name string")
    _files(spark, rows, f"{scratch}/in", [0])
    query = jobs.land_stream(
        spark, jobs.file_stream(spark, f"{scratch}/in", rows.drop("part").schema), fleet, "ledger",
        f"{scratch}/out", f"{scratch}/cp", every="1 second",
    )
    try:
        query.processAllAvailable()
        assert spark.read.parquet(f"{scratch}/out").count() == 1
    finally:
        query.stop()


def _table_of_files(spark, folder, name, rows, schema):
    """A table stored as a folder with one file for each row."""
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_upserts_read_a_table_of_several_files(spark, scratch):
    schema = (
        "_source_schema string, account_id bigint, db_name string, status tinyint, is_active boolean, balance decimal(18,2), "
        "email string, updated_at timestamp_ntz, deleted_at timestamp_ntz, _batch int, _extraction_ts timestamp"
    )
    row = lambda account, day: ("t1", account, "db1", 1, True, None, None, T(2024, 1, day), None, day, T(2024, 1, day, tzinfo=UTC))
    _table_of_files(spark, scratch, "landed_account_batches", [row(1, 2), row(1, 1), row(2, 1)], schema)
    got = stream_jobs.stream_account_upserts(spark, scratch).collect()
    assert sorted((r.account_id, r._batch) for r in got) == [(1, 2), (2, 1)]


def test_hourly_counts_read_a_table_of_several_files(spark, scratch):
    rows = [("db1", "insert", T(2024, 1, 1, 10, minute, tzinfo=UTC)) for minute in (1, 2)]
    _table_of_files(spark, scratch, "src_audit_log", rows, "db_name string, action string, logged_at timestamp")
    assert [r.events for r in stream_jobs.stream_audit_hourly_counts(spark, scratch).collect()] == [2]


def test_landing_reads_a_table_of_several_files(spark, scratch):
    entries = [("db1", entry, 1, None, "memo", None) for entry in (1, 2)]
    schema = "db_name string, entry_id bigint, account_id bigint, amount decimal(18,2), memo string, updated_at timestamp_ntz"
    _table_of_files(spark, scratch, "src_ledger", entries, schema)
    _table_of_files(spark, scratch, "fleet_schemas", [("db1", "tenant_1")], "db_name string, name string")
    landed = stream_jobs.stream_ledger_landing(spark, scratch).collect()
    assert sorted((r._source_schema, r.entry_id) for r in landed) == [("tenant_1", 1), ("tenant_1", 2)]


def test_alerts_read_a_table_of_several_files(spark, scratch):
    attempts = [("s1", T(2024, 1, 1, hour, tzinfo=UTC), "failed") for hour in (1, 2, 3)]
    _table_of_files(spark, scratch, "run_log", attempts, "source_schema string, started_at timestamp, status string")
    assert [(r.source_schema, r.failures) for r in stream_jobs.stream_failure_alerts(spark, scratch).collect()] == [("s1", 3)]

"""Extraction against small source databases built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeferry.config import Source, Target
from lakeferry.functions.lineage import stamp, with_source
from lakeferry.operators.manifest import FAILED, OK, manifest, summarize
from lakeferry.operators.sinks import land, write_csv
from lakeferry.plans import extract as jobs
from lakeferry.sources.connectors import FrameConnector
from lakeferry.sources.landed import read_landed, read_landed_path
from lakeferry.sources.reading import discover_tables, read_query, read_table

AT = dt.datetime(2024, 2, 1, 10, 0, tzinfo=dt.timezone.utc)


@pytest.fixture()
def shop(spark):
    """A source database 'shop_db' with tables, an empty table, odd names and a view."""
    orders = spark.createDataFrame(
        [(1, "F", 10.5), (2, "O", None), (3, "F", 7.25), (3, "F", 7.25), (4, None, 1.0)],
        "o_orderkey bigint, o_status string, o_total double",
    )
    tables = {
        ("shop_db", "orders"): orders,
        ("shop_db", "empty_region"): spark.createDataFrame([], "r_regionkey int, r_name string"),
        ("shop_db", "my table"): spark.createDataFrame([(1,)], "x int"),
        ("shop_db", "order"): spark.createDataFrame([(1,)], "x int"),
    }
    catalog = spark.createDataFrame(
        [
            ("shop_db", "orders", "BASE TABLE"),
            ("shop_db", "empty_region", "BASE TABLE"),
            ("shop_db", "my table", "BASE TABLE"),
            ("shop_db", "order", "BASE TABLE"),
            ("shop_db", "v_orders", "VIEW"),
            ("other_db", "secret", "BASE TABLE"),
        ],
        "table_schema string, table_name string, table_type string",
    )
    conn = FrameConnector(lambda db, t: tables.get((db, t)), catalog)
    return Source("shop", "shop_db", conn, host="db-1", password="")


def test_snapshot_stamps_counts_and_reruns(spark, shop, scratch):
    target = Target(scratch)
    r1 = jobs.extract_table(spark, shop, "orders", target, AT)
    r2 = jobs.extract_table(spark, shop, "orders", target, AT)
    assert (r1.status, r1.row_count, r2.row_count) == (OK, 5, 5)
    landed = read_landed(spark, target, "shop", "orders")
    assert landed.columns == ["o_orderkey", "o_status", "o_total", "_extraction_ts", "_source_schema", "_source_table"]
    assert landed.count() == 5
    assert landed.select("_source_schema", "_source_table").distinct().collect() == [("shop", "orders")]
    assert landed.where(F.col("o_orderkey") == 3).count() == 2
    ts = landed.select(F.unix_micros("_extraction_ts")).distinct().collect()
    assert ts == [(int(AT.timestamp() * 1_000_000),)]


def test_copy_plan_is_one_scan_without_shuffle(spark, shop):
    df = stamp(read_table(spark, shop, "orders"), "shop", "orders", AT)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_lineage_replaces_same_named_columns_in_place(spark):
    df = spark.createDataFrame([(1, "old", 2)], "a int, _SOURCE_TABLE string, b int")
    out = with_source(df, "s", "t")
    assert out.columns == ["a", "_source_table", "b", "_source_schema"]
    assert out.first()["_source_table"] == "t"


def test_schema_discovers_base_tables_only_and_lands_empty_tables(spark, shop, scratch):
    names = [r[0] for r in discover_tables(spark, shop).collect()]
    assert names == ["empty_region", "my table", "order", "orders"]
    target = Target(scratch)
    results = jobs.extract_schema(spark, shop, target, AT)
    assert [(r.source_table, r.status, r.row_count) for r in results] == [
        ("empty_region", OK, 0),
        ("my table", OK, 1),
        ("order", OK, 1),
        ("orders", OK, 5),
    ]
    empty = read_landed(spark, target, "shop", "empty_region")
    assert empty.count() == 0
    assert empty.columns[:2] == ["r_regionkey", "r_name"]


def test_listed_tables_stop_at_the_first_failure(spark, shop, scratch):
    listed = Source("shop", "shop_db", shop.connector, tables=("orders", "missing", "order"), password="")
    results = jobs.extract_schema(spark, listed, Target(scratch), AT)
    assert [(r.source_table, r.status) for r in results] == [("orders", OK), ("missing", FAILED)]


def test_unsafe_names_fail_before_anything_is_written(spark, scratch):
    catalog = spark.createDataFrame(
        [("d", "..", "BASE TABLE"), ("d", "b", "BASE TABLE")], "table_schema string, table_name string, table_type string"
    )
    conn = FrameConnector(lambda db, t: spark.createDataFrame([(1,)], "x int"), catalog)
    results = jobs.extract_schema(spark, Source("s", "d", conn, password=""), Target(scratch), AT)
    assert [(r.source_table, r.status) for r in results] == [("..", FAILED)]


def test_fleet_contains_a_failing_schema(spark, shop, scratch):
    good = shop
    dup1 = Source("dup", "shop_db", shop.connector, password="")
    dup2 = Source("dup", "shop_db", shop.connector, password="")
    nopw = Source("nopw", "shop_db", shop.connector, password=None)
    results = jobs.extract_all(spark, [good, dup1, nopw, dup2], Target(scratch), AT, max_parallel=2)
    m = manifest(spark, results)
    failed = {(r.source_schema, r.source_table) for r in results if r.status == FAILED}
    assert failed == {("dup", None), ("nopw", None)}
    summary = {r[0]: (r[1], r[2]) for r in summarize(m).collect()}
    assert summary == {"shop": (4, 7)}


def test_query_runs_in_the_source_with_pushed_filter(spark, shop):
    df = read_query(spark, shop, "SELECT o_orderkey FROM {orders} WHERE o_status = 'F'")
    assert sorted(r[0] for r in df.collect()) == [1, 3, 3]


def test_split_scan_is_complete_and_disjoint(spark, scratch):
    rows = [(i, None if i % 10 == 0 else (1 if i % 3 == 0 else i)) for i in range(1, 301)]
    spark.createDataFrame(rows, "id bigint, k bigint").coalesce(1).write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t")
    conn = FrameConnector(lambda db, t: df if t == "t" else None)
    src = Source("s", "d", conn)
    whole = read_table(spark, src, "t")
    for bounds in (None, (5000, 9000), (-10, -5)):
        split = read_table(spark, src, "t", split_by="k", num_splits=16, bounds=bounds)
        assert split.rdd.getNumPartitions() == 16
        assert split.exceptAll(whole).count() == 0
        assert whole.exceptAll(split).count() == 0
        plan = split._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan


def test_cursor_filter_reaches_the_parquet_scan(spark, scratch):
    from lakeferry.plans.incremental import read_after

    path = f"{scratch}/src"
    spark.createDataFrame(
        [(dt.datetime(2024, 3, 1), 4999), (dt.datetime(2024, 3, 1), 5001), (dt.datetime(2024, 3, 2), 1), (dt.datetime(2024, 2, 1), 9)],
        "created_at timestamp_ntz, entry_id bigint",
    ).write.parquet(path)
    conn = FrameConnector(lambda db, t: spark.read.parquet(path))
    out = read_after(spark, Source("s", "d", conn), "t", ("created_at", "entry_id"), (dt.datetime(2024, 3, 1), 5000))
    assert sorted(r["entry_id"] for r in out.collect()) == [1, 5001]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan or "PushedFilters: [IsNotNull" in plan or "Or(GreaterThan(created_at" in plan


def test_faithful_csv_round_trip_keeps_odd_values(spark, scratch):
    # Odd values made up for the test: padding, empty, NULL, quotes, CR/LF, the NULL token.
    values = [" pad ", "", None, 'a"b', "x,y", "l1\nl2", "c1\r\nc2", "\\N", "ünï"]
    ts = dt.datetime(2024, 1, 1, 0, 0, 7, 179575)
    df = spark.createDataFrame([(i, v, ts) for i, v in enumerate(values)], "i int, v string, ts timestamp_ntz")
    write_csv(df, f"{scratch}/t")
    back = read_landed_path(spark, f"{scratch}/t", "csv", df.schema)
    expected = [(i, None if v == "\\N" else v, ts) for i, v in enumerate(values)]
    assert sorted(tuple(r) for r in back.collect()) == expected


def test_csv_refuses_binary_columns(spark, scratch):
    df = spark.createDataFrame([(1, bytearray(b"\x00\xff"))], "i int, b binary")
    with pytest.raises(ValueError):
        write_csv(df, f"{scratch}/b")


def test_landed_csv_keeps_binary_columns(spark, scratch):
    values = [b"\x00\xff" * 100, b"", None, b"text"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, `b.1` binary")
    target = Target(scratch, "csv")
    assert land(df, target, "s", "t")[1] == 4
    for schema in (None, df.schema):
        back = read_landed(spark, target, "s", "t", schema)
        assert back.schema["b.1"].dataType == df.schema["b.1"].dataType
        assert [r[1] for r in back.orderBy("i").collect()] == values


def test_split_scan_by_planned_cuts(spark, scratch):
    from lakeferry.operators.splits import quantile_boundaries

    rows = [(i, 1 if i % 3 == 0 else (None if i % 11 == 0 else i)) for i in range(1, 401)]
    spark.createDataFrame(rows, "id bigint, k bigint").coalesce(1).write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t")
    src = Source("s", "d", FrameConnector(lambda db, t: df))
    cuts = quantile_boundaries(df, "k", 8)
    split = read_table(spark, src, "t", split_by="k", cuts=cuts)
    assert split.exceptAll(df).count() == 0 and df.exceptAll(split).count() == 0
    assert split.rdd.getNumPartitions() == len(set(cuts)) + 1


def test_schema_runs_use_per_table_splits(spark, scratch):
    rows = [(i, i % 5) for i in range(200)]
    spark.createDataFrame(rows, "id bigint, k bigint").coalesce(1).write.parquet(f"{scratch}/src")
    df = spark.read.parquet(f"{scratch}/src")
    src = Source("s", "d", FrameConnector(lambda db, t: df), tables=("t",), password="", splits={"t": ("id", 4)})
    target = Target(f"{scratch}/lake", options={"maxRecordsPerFile": 30})
    [result] = jobs.extract_schema(spark, src, target, AT)
    assert result.row_count == 200
    landed = read_landed(spark, target, "s", "t")
    assert landed.count() == 200
    assert landed.inputFiles().__len__() >= 7


def _args(**over):
    args = {
        "JOB_NAME": "nightly", "SOURCE_SCHEMA": "shop", "SOURCE_HOST": "db-1", "SOURCE_PORT": "3306",
        "SOURCE_DB": "shop_db", "SECRET_REF": "ref", "TARGET_BUCKET": "/unused", "TARGET_PREFIX": "shop",
        "TARGET_FORMAT": "Parquet", "TABLES_TO_EXTRACT": " orders, ,order,orders ",
    }
    args.update(over)
    return {k: v for k, v in args.items() if v is not None}


def test_job_arguments_are_checked_before_any_read(spark, shop, scratch):
    from lakeferry.config import ConfigError

    calls = []

    def connect(parsed):
        calls.append(parsed)
        # The user and password are made up for the test.
        return shop.connector, "reader", "made-up-secret"

    for bad in (_args(SECRET_REF=None), _args(TARGET_FORMAT="json"), _args(TARGET_FORMAT=" csv")):
        with pytest.raises(ConfigError):
            jobs.run_job_from_arguments(spark, bad, connect)
    assert calls == []
    results = jobs.run_job_from_arguments(spark, _args(TARGET_BUCKET=scratch), connect)
    assert [(r.source_table, r.status, r.format) for r in results] == [("orders", OK, "parquet"), ("order", OK, "parquet")]
    assert all("made-up-secret" not in str(r.row()) for r in results)


def test_an_empty_fleet_is_refused(spark, scratch):
    from lakeferry.config import ConfigError

    with pytest.raises(ConfigError):
        jobs.extract_all(spark, [], Target(scratch))


def test_catalog_source_skips_views_and_lands_tables(spark, scratch):
    from lakeferry.sources.connectors import CatalogConnector

    db = "lakeferry_catalog_source"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.createDataFrame([(1, "a"), (2, None)], "id bigint, v string").write.mode("overwrite").option(
        "path", f"{scratch}/src_t"
    ).saveAsTable(f"{db}.items")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.v_items AS SELECT id FROM {db}.items")
    src = Source("catalog_src", db, CatalogConnector(), password="")
    assert [r[0] for r in discover_tables(spark, src).collect()] == ["items"]
    results = jobs.extract_schema(spark, src, Target(f"{scratch}/lake"), AT)
    assert [(r.source_table, r.status, r.row_count) for r in results] == [("items", OK, 2)]
    assert read_query(spark, src, "SELECT count(*) FROM {items} WHERE v IS NULL").first()[0] == 1
    split = read_table(spark, src, "items", split_by="id", num_splits=2)
    assert sorted(r.id for r in split.collect()) == [1, 2]
    missing = Source("catalog_src", db, CatalogConnector(), tables=("nope",), password="")
    assert [r.status for r in jobs.extract_schema(spark, missing, Target(f"{scratch}/lake2"), AT)] == [FAILED]


def test_runs_feed_the_run_history_reports(spark, shop, scratch):
    from lakeferry.operators import runlog
    from lakeferry.operators.manifest import run_log

    listed = Source("shop", "shop_db", shop.connector, tables=("orders", "missing"), password="")
    results = jobs.extract_schema(spark, listed, Target(scratch), AT)
    log = run_log(spark, results, first_run_id=1)
    assert [(r.run_id, r.source_table, r.status) for r in log.collect()] == [(1, "orders", OK), (2, "missing", FAILED)]
    assert all(r.started_at <= r.ended_at for r in log.collect())
    assert [r.bytes_written is not None and r.bytes_written > 0 for r in log.collect()] == [True, False]
    [summary] = runlog.run_summary(log).collect()
    assert (summary.table_count, summary.row_count, summary.failed_count) == (1, 5, 1)

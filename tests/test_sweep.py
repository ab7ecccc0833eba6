"""Hard deletes, fleet-wide incremental runs and reads bounded by a number of connections."""

from __future__ import annotations

import datetime as dt
import threading
import time

import pytest

from lakeferry import storage
from lakeferry.config import Source, Target
from lakeferry.operators import batches
from lakeferry.plans import extract, fleet_incremental, repair, sweep
from lakeferry.sources.connectors import FrameConnector
from lakeferry.sources.landed import read_landed
from lakeferry.sources.reading import ConnectionLimit, split_columns

AT = [dt.datetime(2024, 2, day, 10, tzinfo=dt.timezone.utc) for day in (1, 2)]


def source_of(name="s", **tables):
    return Source(name, "db", FrameConnector(lambda db, t: tables.get(t)), tables=tuple(tables), password="")


def test_sweep_removes_what_the_source_lost(spark, scratch):
    target = Target(scratch)
    full = spark.createDataFrame([(1, "a"), (2, "b"), (None, "no id"), (3, "c")], "id long, v string")
    extract.extract_table(spark, source_of(t=full), "t", target)
    with pytest.raises(Exception):
        sweep.sweep_hard_deletes(spark, source_of(), "t", target, ["id"])
    assert read_landed(spark, target, "s", "t").count() == 4
    left = source_of(t=full.where("id = 2"))
    gone = sweep.sweep_hard_deletes(spark, left, "t", target, ["id"], carry=["v"], at=AT[0])
    assert sorted((r.id, r.v) for r in gone.collect()) == [(1, "a"), (3, "c")]
    assert sweep.sweep_hard_deletes(spark, left, "t", target, ["id"], at=AT[1]) is None
    assert {r.v for r in read_landed(spark, target, "s", "t").collect()} == {"b", "no id"}
    sweep.sweep_hard_deletes(spark, source_of(t=full.limit(0)), "t", target, ["id"])
    assert [r.v for r in read_landed(spark, target, "s", "t").collect()] == ["no id"]


def test_stopped_fleet_run_goes_on_where_it_stopped(spark, scratch, monkeypatch):
    target = Target(scratch)
    changes = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, None)], "id long, updated_at timestamp_ntz")
    plain = spark.createDataFrame([(1,), (1,)], "id long")
    fleet = [source_of(a=changes, b=plain, c=changes), source_of("broken", a=changes, x=None, z=plain)]
    landed: list[str] = []
    real = fleet_incremental.land_changes

    def land(spark, source, table, *rest):
        if source.name == "s" and table == "c" and landed.count("s.c") == 0:
            landed.append("s.c")
            raise RuntimeError("stopped")
        landed.append(f"{source.name}.{table}")
        return real(spark, source, table, *rest)

    monkeypatch.setattr(fleet_incremental, "land_changes", land)
    run = lambda at: [
        (r.source_schema, r.source_table, r.mode, r.row_count, r.status)
        for r in fleet_incremental.land_fleet_changes(spark, fleet, target, at, {"a": "updated_at", "c": "updated_at"}, max_parallel=1)
    ]
    failed = ("broken", "x", None, None, "failed")
    first = [("s", "a", "incremental", 1, "ok"), ("s", "b", "snapshot", 2, "ok")]
    other = [("broken", "a", "incremental", 1, "ok"), failed]
    assert run(AT[0]) == [*first, ("s", "c", None, None, "failed"), *other]
    landed[:] = ["s.c"]
    assert run(AT[0]) == [*first, ("s", "c", "incremental", 1, "ok"), *other]
    assert landed == ["s.c", "s.c", "broken.x"]
    assert run(AT[1])[0] == ("s", "a", "incremental", 0, "ok")
    assert batches.read_batches(spark, target, "s", "c").count() == 1
    assert storage.exists(spark, fleet_incremental.journal_path(target, AT[0], "s", "c"))


def test_split_columns_come_from_the_latest_definitions(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        (new, "d", "one", "id", "BIGINT", "PRI"), (new, "d", "one", "id", "BIGINT", "PRI"), (new, "d", "one", "v", "int", ""),
        (new, "d", "two", "a", "int", "PRI"), (new, "d", "two", "b", "int", "PRI"), (new, "d", "text", "k", "varchar", "PRI"),
        (old, "d", "was", "id", "int", "PRI"), (new, "d", "was", "id", "int", "UNI"), (old, "e", "one", "n", "tinyint", "PRI"),
    ]
    schema = "captured_at timestamp_ntz, table_schema string, table_name string, column_name string, data_type string, column_key string"
    assert split_columns(spark.createDataFrame(rows, schema)) == {("d", "one"): "id", ("e", "one"): "n"}


def test_connections_stay_within_the_limit():
    limit, open_now, most = ConnectionLimit(5), [0], [0]
    lock = threading.Lock()

    def use(n):
        with limit.hold(n):
            with lock:
                open_now[0] += min(n, 5)
                most[0] = max(most[0], open_now[0])
            time.sleep(0.002)
            with lock:
                open_now[0] -= min(n, 5)

    threads = [threading.Thread(target=use, args=(n,)) for n in [1, 2, 3, 4, 8] * 8]
    [t.start() for t in threads]
    [t.join(20) for t in threads]
    assert open_now == [0] and most[0] <= 5


def test_only_failed_tables_are_extracted_again(spark, scratch):
    hour = lambda n: dt.datetime(2024, 2, 1, n, tzinfo=dt.timezone.utc)
    rows = [
        (1, "s", "good", hour(1), "failed"), (2, "s", "good", hour(2), " OK "), (3, "s", "bad", hour(2), "ok"), (4, "s", "bad", hour(3), "Timeout"),
        (5, "s", "gone", hour(3), "failed"), (6, "u", "t", hour(1), "ok"), (7, "u", None, hour(2), "failed"), (8, "off", "t", hour(1), "failed"),
    ]
    log = spark.createDataFrame(rows, "run_id long, source_schema string, source_table string, started_at timestamp, status string")
    due = {tuple(r) for r in repair.due_tables(log).collect()}
    assert due == {("s", "bad", "timeout"), ("s", "gone", "failed"), ("u", "t", "failed"), ("off", "t", "failed")}
    tables = {name: spark.range(3) for name in ("good", "bad", "t")}
    catalog = spark.createDataFrame([("db", name, "BASE TABLE") for name in tables], "table_schema string, table_name string, table_type string")
    fleet = [Source(name, "db", FrameConnector(lambda db, t: tables.get(t), catalog), password="") for name in ("s", "u")]
    results, attempts = repair.repair_failed_tables(spark, log, fleet, Target(scratch))
    assert [(r.source_schema, r.source_table, r.row_count, r.status) for r in results] == [
        ("s", "bad", 3, "ok"), ("s", "gone", None, "failed"), ("u", "t", 3, "ok"),
    ]
    assert sorted(r.run_id for r in attempts.collect()) == [9, 10, 11]
    assert not storage.exists(spark, f"{scratch}/s/good")

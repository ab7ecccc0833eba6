"""Safe refresh and incremental batches, including stops and reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeferry import storage
from lakeferry.config import Source, Target
from lakeferry.plans import extract as jobs
from lakeferry.plans import incremental
from lakeferry.plans.refresh import recover, side_paths
from lakeferry.sources.connectors import FrameConnector
from lakeferry.sources.landed import read_landed

UTC = dt.timezone.utc


def _source(df):
    return Source("s", "db", FrameConnector(lambda db, t: df if t == "t" else None), password="")


def test_failed_refresh_keeps_the_previous_snapshot(spark, scratch):
    target = Target(scratch)
    day1 = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    day2 = spark.createDataFrame([(1, "a"), (2, "b2"), (3, "c")], "id bigint, v string")
    broken = day2.withColumn("v", F.when(F.col("id") == 3, F.raise_error(F.lit("lost"))).otherwise(F.col("v")))
    jobs.extract_table(spark, _source(day1), "t", target, dt.datetime(2024, 1, 1, tzinfo=UTC), refresh=True)
    jobs.extract_table(spark, _source(day2), "t", target, dt.datetime(2024, 1, 2, tzinfo=UTC), refresh=True)
    with pytest.raises(Exception):
        jobs.extract_table(spark, _source(broken), "t", target, dt.datetime(2024, 1, 3, tzinfo=UTC), refresh=True)
    landed = read_landed(spark, target, "s", "t")
    assert sorted((r.id, r.v) for r in landed.collect()) == [(1, "a"), (2, "b2"), (3, "c")]
    assert landed.select("_extraction_ts").distinct().count() == 1
    _, staged, previous = side_paths(target, "s", "t")
    assert storage.list_dirs(spark, staged) == storage.list_dirs(spark, previous) == []


def test_next_run_recovers_from_a_stop_between_the_moves(spark, scratch):
    target = Target(scratch)
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    jobs.extract_table(spark, _source(df), "t", target, refresh=True)
    live, _, previous = side_paths(target, "s", "t")
    # Simulate a stop after the live folder was moved aside.
    storage.rename(spark, live, f"{previous}/000000000000001-stopped")
    assert not storage.exists(spark, live)
    assert recover(spark, target, "s", "t")
    assert read_landed(spark, target, "s", "t").count() == 1
    jobs.extract_table(spark, _source(df), "t", target, refresh=True)
    assert read_landed(spark, target, "s", "t").count() == 1


def _ledger(spark, rows):
    return spark.createDataFrame(rows, "id bigint, updated_at timestamp_ntz")


def test_incremental_runs_land_each_row_once(spark, scratch):
    target = Target(scratch)
    t = dt.datetime
    rows = [(1, t(2024, 1, 1, 9)), (2, t(2024, 1, 1, 11)), (3, None), (4, t(2024, 1, 2, 9))]
    day1 = _ledger(spark, rows[:3])
    full = _ledger(spark, rows)
    r1 = incremental.extract_incremental(spark, _source(day1), "t", target, "updated_at")
    again = incremental.extract_incremental(spark, _source(day1), "t", target, "updated_at")
    r2 = incremental.extract_incremental(spark, _source(full), "t", target, "updated_at")
    assert [b.row_count for b in r1] == [2] and again == [] and [b.row_count for b in r2] == [1]
    landed = incremental.read_batches(spark, target, "s", "t")
    assert sorted((r.id, r._batch) for r in landed.collect()) == [(1, 1), (2, 1), (4, 2)]
    state = incremental.read_state(spark, target, "s", "t").orderBy("batch").collect()
    assert [s.cursor_values for s in state] == [["2024-01-01 11:00:00.000000"], ["2024-01-02 09:00:00.000000"]]


def test_restart_before_the_state_commit_duplicates_nothing(spark, scratch):
    target = Target(scratch)
    t = dt.datetime
    df = _ledger(spark, [(1, t(2024, 1, 1, 9)), (2, t(2024, 1, 1, 11))])
    incremental.extract_incremental(spark, _source(df), "t", target, "updated_at")
    # A second batch whose files are written but whose state row never committed.
    more = _ledger(spark, [(1, t(2024, 1, 1, 9)), (2, t(2024, 1, 1, 11)), (3, t(2024, 1, 3, 9))])
    stray = more.where("id = 3").withColumn("_batch", F.lit(2))
    stray.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(
        target.path("s", "t")
    )
    assert incremental.read_batches(spark, target, "s", "t").count() == 2
    incremental.extract_incremental(spark, _source(more), "t", target, "updated_at")
    landed = incremental.read_batches(spark, target, "s", "t")
    assert sorted(r.id for r in landed.collect()) == [1, 2, 3]


def test_catch_up_equals_the_daily_runs(spark, scratch):
    t = dt.datetime
    rows = [(i, t(2024, 1, 1, 0) + dt.timedelta(hours=7 * i)) for i in range(20)] + [(99, None)]
    df = _ledger(spark, rows)
    runs = [t(2024, 1, 1, 10) + dt.timedelta(days=d) for d in range(6)]
    one = Target(f"{scratch}/one")
    incremental.extract_incremental(spark, _source(df), "t", one, "updated_at", runs=runs)
    daily = Target(f"{scratch}/daily")
    for r in runs:
        visible = df.where(F.col("updated_at") < F.lit(r.isoformat(sep=" ")).cast("timestamp_ntz"))
        incremental.extract_incremental(spark, _source(visible), "t", daily, "updated_at", at=r.replace(tzinfo=UTC))
    a = incremental.read_batches(spark, one, "s", "t").select("id", "_batch", "_extraction_ts")
    b = incremental.read_batches(spark, daily, "s", "t").select("id", "_batch", "_extraction_ts")
    assert sorted(a.collect()) == sorted(b.collect())


def test_marks_of_instants_survive_a_change_of_time_zone(spark, scratch):
    rows = "select 1 id, timestamp'2024-10-27 00:30:00Z' updated_at", " union all select 2, timestamp'2024-10-27 01:15:00Z'"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone, query, landed in (("Asia/Tokyo", rows[0], 1), ("Europe/Berlin", rows[0], 0), ("Europe/Berlin", "".join(rows), 1)):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = incremental.extract_incremental(spark, _source(spark.sql(query)), "t", Target(scratch), "updated_at")
            assert sum(b.row_count for b in found) == landed
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_row_updated_during_the_load_comes_with_the_next_run(spark, scratch):
    t = dt.datetime
    early = _ledger(spark, [(1, t(2024, 1, 1)), (2, t(2024, 1, 2)), (3, t(2024, 1, 3))])
    late = _ledger(spark, [(1, t(2024, 1, 5)), (2, t(2024, 1, 2)), (3, t(2024, 1, 3))])
    frames = [late, early]  # the rows are read after the high mark was taken
    busy = Source("s", "db", FrameConnector(lambda db, name: frames.pop(0) if frames else late), password="")
    target = Target(scratch)
    first = incremental.extract_incremental(spark, busy, "t", target, "updated_at")
    second = incremental.extract_incremental(spark, busy, "t", target, "updated_at")
    assert [b.row_count for b in first + second] == [2, 1]
    assert sorted((r.id, r._batch) for r in incremental.read_batches(spark, target, "s", "t").collect()) == [(1, 2), (2, 1), (3, 1)]


def test_stop_between_two_batches_keeps_the_first(spark, scratch):
    t, target = dt.datetime, Target(scratch)
    df = _ledger(spark, [(1, t(2024, 1, 1)), (2, t(2024, 1, 2)), (3, t(2024, 1, 3))])
    runs = [t(2024, 1, d, 10) for d in (1, 2, 3)]
    broken = df.withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("lost")).cast("bigint")).otherwise(F.col("id")))
    with pytest.raises(Exception):
        incremental.extract_incremental(spark, _source(broken), "t", target, "updated_at", runs=runs, batches_per_pass=1)
    assert [r.id for r in incremental.read_batches(spark, target, "s", "t").collect()] == [1]
    found = incremental.extract_incremental(spark, _source(df), "t", target, "updated_at", runs=runs)
    assert [(b.batch, b.row_count) for b in found] == [(2, 1), (3, 1)]


def test_odd_table_names_are_split_and_loaded(spark, scratch):
    t, name = dt.datetime, "my o'table-{x}"
    df = _ledger(spark, [(i, t(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(20)])
    source = Source("s", "db", FrameConnector(lambda db, own: df if own == name else None), password="", splits={name: ("id", 4)})
    assert jobs.extract_table(spark, source, name, Target(f"{scratch}/a")).row_count == 20
    assert incremental.extract_incremental(spark, source, name, Target(f"{scratch}/b"), "updated_at")[0].row_count == 20


def test_backfill_windows(spark, scratch):
    t = dt.datetime
    df = _ledger(spark, [(1, t(2023, 12, 30)), (2, t(2024, 1, 3)), (3, t(2024, 1, 20)), (4, None)])
    res = incremental.backfill_incremental(
        spark, _source(df), "t", Target(scratch), "updated_at", t(2024, 1, 1)
    )
    assert [(b.batch, b.row_count) for b in res] == [(1, 2), (2, 1)]
    assert incremental.weekly_runs(t(2024, 1, 1), t(2024, 1, 20), dt.timedelta(days=7))[-1] == t(2024, 1, 29)


def test_cursor_filter_is_pushed_to_the_scan(spark, scratch):
    t = dt.datetime
    _ledger(spark, [(1, t(2024, 1, 1, 9)), (2, t(2024, 1, 5, 9))]).write.parquet(f"{scratch}/src")
    src = _source(spark.read.parquet(f"{scratch}/src"))
    delta, _ = incremental.delta_rows(spark, src, "t", "updated_at", "2024-01-01 09:00:00", [t(2024, 1, 3), t(2024, 1, 6)])
    plan = delta._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(updated_at" in plan and "LessThan(updated_at" in plan
    assert [r.id for r in delta.collect()] == [2]


def test_snapshot_and_batch_layouts_never_mix(spark, scratch):
    from lakeferry.config import ConfigError

    t = dt.datetime
    target = Target(scratch)
    df = _ledger(spark, [(1, t(2024, 1, 1, 9))])
    jobs.extract_table(spark, _source(df), "t", target)
    with pytest.raises(ConfigError):
        incremental.extract_incremental(spark, _source(df), "t", target, "updated_at")
    other = Target(f"{scratch}/inc")
    incremental.extract_incremental(spark, _source(df), "t", other, "updated_at")
    with pytest.raises(ConfigError):
        jobs.extract_table(spark, _source(df), "t", other, refresh=True)

"""Incremental tables over time: changed columns, late rows, merged files and erased rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry import storage
from lakeferry.config import Source, Target
from lakeferry.operators import batches
from lakeferry.plans.incremental import extract_incremental
from lakeferry.sources.connectors import FrameConnector


def source_of(df):
    return Source("s", "db", FrameConnector(lambda db, t: df if t == "t" else None), password="")


def rows_of(df):
    return sorted(tuple(r) for r in df.select("id", "_batch").collect())


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_a_lossy_change_is_refused_before_writing(spark, scratch):
    target = Target(scratch)
    extract_incremental(spark, source_of(spark.createDataFrame([(1, "5", at(1))], "id long, v string, updated_at timestamp_ntz")), "t", target, "updated_at")
    before = storage.list_dirs(spark, target.path("s", "t"))
    changed = spark.createDataFrame([(2, 5, at(2))], "id long, v int, updated_at timestamp_ntz")
    with pytest.raises(batches.SchemaConflict, match="v: string became int"):
        extract_incremental(spark, source_of(changed), "t", target, "updated_at")
    assert storage.list_dirs(spark, target.path("s", "t")) == before


def test_widening_keeps_every_value():
    wider = {
        "tinyint": ["smallint", "int", "bigint", "double", "decimal(12,2)"],
        "int": ["bigint", "double", "decimal(12,2)"],
        "bigint": ["decimal(20,0)"],
        "float": ["double"],
        "decimal(12,2)": ["decimal(18,2)", "decimal(14,4)"],
        "date": ["timestamp_ntz"],
    }
    names = {"tinyint": T.ByteType(), "smallint": T.ShortType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
             "float": T.FloatType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(), "string": T.StringType(),
             **{f"decimal({p},{s})": T.DecimalType(p, s) for p, s in ((12, 2), (18, 2), (14, 4), (20, 0), (11, 4))}}
    for old, allowed in wider.items():
        assert {n for n in allowed if batches.widens(names[old], names[n])} == set(allowed)
    assert not batches.widens(names["bigint"], names["double"]) and not batches.widens(names["int"], names["smallint"])
    assert not batches.widens(names["decimal(12,2)"], names["decimal(11,4)"]) and not batches.widens(names["int"], names["string"])
    old, new = T.StructType().add("a", "long"), T.StructType().add("A", "integer").add("b", "string")
    assert batches.combined_columns(old, new) == T.StructType().add("a", "long").add("b", "string")


@pytest.mark.parametrize("key", [(), ("id",)])
def test_late_rows_land_exactly_once(spark, scratch, key):
    target = Target(scratch)
    schema = "id long, v string, updated_at timestamp_ntz"
    first = [(1, "a", at(1, 1)), (2, "b", at(1, 9)), (2, None, at(1, 9))][: 2 if key else 3]
    late = [(3, None, at(1, 9)), (4, "d", at(1, 7)), (5, "e", at(1, 2))]
    new = [(6, "f", at(2))]
    load = lambda rows: extract_incremental(
        spark, source_of(spark.createDataFrame(rows, schema)), "t", target, "updated_at", overlap=dt.timedelta(hours=2), key=key
    )
    assert sum(b.row_count for b in load(first)) == len(first)
    assert load(first) == []
    assert [b.row_count for b in load(first + late)] == [2], "one at the mark, one within the overlap, none further below"
    assert load(first + late) == []
    assert [b.row_count for b in load(first + late + new)] == [1]
    assert rows_of(batches.read_batches(spark, target, "s", "t")) == sorted([(r[0], 1) for r in first] + [(3, 2), (4, 2), (6, 3)])


def test_repeated_rows_of_a_keyless_table_keep_their_copies(spark, scratch):
    target, schema = Target(scratch), "id long, updated_at timestamp_ntz"
    for copies, landed in ((2, 2), (3, 1), (3, 0)):
        found = extract_incremental(spark, source_of(spark.createDataFrame([(1, at(1))] * copies, schema)), "t", target, "updated_at")
        assert sum(b.row_count for b in found) == landed


def three_batches(spark, target):
    rows = [(i % 7, f"v{i}", at(1 + i // 10, i % 10)) for i in range(30)]
    df = spark.createDataFrame(rows + [(None, "no id", at(1))], "id long, v string, updated_at timestamp_ntz")
    extract_incremental(spark, source_of(df), "t", target, "updated_at", runs=[at(2), at(3), at(4)])
    return df


def test_compaction_changes_files_only(spark, scratch):
    target = Target(scratch)
    df = three_batches(spark, target)
    path = target.path("s", "t")
    before = sorted(map(str, batches.read_batches(spark, target, "s", "t").collect()))
    # A stop after writing the merged files: readers still see the old ones.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "_replace_layout", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            batches.compact_batches(spark, target, "s", "t")
    assert sorted(map(str, batches.read_batches(spark, target, "s", "t").collect())) == before
    assert batches.compact_batches(spark, target, "s", "t") == []
    table = batches.read_batches(spark, target, "s", "t")
    assert sorted(map(str, table.collect())) == before and len(table.inputFiles()) == 1
    assert not storage.holds_batches(spark, path)
    more = df.unionByName(spark.createDataFrame([(50, "new", at(9))], df.schema))
    assert [b.batch for b in extract_incremental(spark, source_of(more), "t", target, "updated_at")] == [4]
    assert batches.read_batches(spark, target, "s", "t").count() == len(before) + 1


def test_erased_rows_leave_every_file(spark, scratch):
    target = Target(scratch)
    three_batches(spark, target)
    keys = spark.createDataFrame([(3,), (3,), (99,), (None,)], "id long")
    before = rows_of(batches.read_batches(spark, target, "s", "t").where("id is not null"))
    assert batches.erase_rows(spark, target, "s", "t", keys) == []
    kept = batches.read_batches(spark, target, "s", "t")
    assert rows_of(kept.where("id is not null")) == [r for r in before if r[0] != 3] and kept.where("id is null").count() == 1
    files = spark.read.option("recursiveFileLookup", "true").parquet(*kept.inputFiles())
    assert files.where("id = 3").count() == 0 and not storage.holds_batches(spark, target.path("s", "t"))
    state = batches.committed(spark, target, "s", "t")
    batches.erase_rows(spark, target, "s", "t", keys)
    assert batches.committed(spark, target, "s", "t") == state


def test_folders_of_other_runs_are_listed_not_removed(spark, scratch, monkeypatch):
    target = Target(scratch)
    three_batches(spark, target)
    monkeypatch.setattr(storage, "_written", set())
    left = batches.compact_batches(spark, target, "s", "t")
    assert [p.rsplit("/", 1)[1] for p in left] == ["_batch=1", "_batch=2", "_batch=3"]
    assert all(storage.exists(spark, p) for p in left)
    assert batches.read_batches(spark, target, "s", "t").count() == 31
    assert batches.read_batches(spark, target, "s", "t").where(F.col("_batch") == 2).count() == 10

"""Parts of a table stay even although few values hold most of its rows, and together hold every row once."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lakeferry.config import Source, Target
from lakeferry.plans.extract import extract_table
from lakeferry.sources.connectors import FrameConnector
from lakeferry.sources.even import even_predicates, read_evenly
from lakeferry.sources.landed import read_landed

SCHEMA = "account_id long, entry_id long, db_name string"
TABLES = {
    "one hot account": [(7 if i % 3 else i, i, "a") for i in range(900)],
    "every row of one account": [(7, i, "a") for i in range(500)],
    "no account at all": [(None, i, "a") for i in range(500)],
    "one account and entry in many databases": [(7, 1, f"db {i}") for i in range(300)],
    "entries without an id": [(7, None, f"db {i}") for i in range(200)] + [(-3, i - 50, None) for i in range(100)],
    "keys far apart": [(-(2**63), 1, "a"), (2**63 - 1, 1, "a")] + [(i * i * i, i, "a") for i in range(200)],
    "fewer rows than parts": [(1, i, "a") for i in range(5)],
    "one row": [(None, None, None)],
    "no rows": [],
}


def source_of(df) -> Source:
    return Source("s", "d", FrameConnector(lambda db, name: df))


@pytest.mark.parametrize("name", TABLES)
def test_parts_are_even_and_complete(spark, name):
    rows = TABLES[name]
    source = source_of(spark.createDataFrame(rows, SCHEMA))
    got = read_evenly(spark, source, "ledger", ["account_id", "entry_id", "db_name"], 16, "part").collect()
    assert sorted(map(str, (tuple(r)[:3] for r in got))) == sorted(map(str, rows))
    sizes = [sum(r.part == p for r in got) for p in range(1, 17)]
    assert sum(sizes) == len(rows)
    assert max(sizes) <= math.ceil(len(rows) / 8)


def test_each_part_is_one_task_and_files_are_read_once(spark, scratch):
    spark.createDataFrame(TABLES["one hot account"], SCHEMA).write.parquet(scratch)
    got = read_evenly(spark, source_of(spark.read.parquet(scratch)), "ledger", ["account_id", "entry_id"], 8, "part")
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    tasks = got.select("part", F.spark_partition_id().alias("task")).distinct().collect()
    assert len({r.part for r in tasks}) == len({r.task for r in tasks}) == len(tasks) == 8


def test_rows_that_arrive_after_planning_are_read_once(spark):
    planned = source_of(spark.createDataFrame(TABLES["one hot account"], SCHEMA))
    predicates = even_predicates(spark, planned, "ledger", ["account_id", "entry_id"], 8)
    later = spark.createDataFrame([(-5, 1, "a"), (7, -1, "a"), (7, 10**6, "a"), (7, None, "a"), (None, None, "a"), (10**9, 1, "a")], SCHEMA)
    assert sum(later.where(p).count() for p in predicates) == 6


def test_tables_land_in_even_parts(spark, scratch):
    df = spark.createDataFrame(TABLES["one hot account"], SCHEMA)
    source = Source("s", "d", FrameConnector(lambda db, name: df), splits={"ledger": (("account_id", "entry_id"), 4)})
    result = extract_table(spark, source, "ledger", Target(scratch))
    assert (result.row_count, result.split_column, result.ranges) == (900, "account_id, entry_id", 4)
    assert read_landed(spark, Target(scratch), "s", "ledger").select("entry_id").distinct().count() == 900

"""Landed tables that drifted from their source are found out row by row and repaired."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lakeferry.config import ConfigError, Source, Target
from lakeferry.operators.sinks import land
from lakeferry.functions.lineage import stamp
from lakeferry.plans import differences
from lakeferry.sources.connectors import FrameConnector
from lakeferry.sources.landed import read_landed

SCHEMA = "id long, name string, amount decimal(10,2), rate float, flag boolean, at timestamp_ntz, photo binary"
AT = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def row(i, **changes):
    plain = dict(
        id=i, name=None if i % 7 == 0 else f"n{i}", amount=Decimal(i) / 4, rate=float("nan") if i % 5 == 0 else i / 3, flag=i % 2 == 0,
        at=dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i, microseconds=i % 3), photo=None if i % 4 else bytes([i % 256]),
    )
    return tuple((plain | changes).values())


class Counting(FrameConnector):
    """Remembers which ranges were read as full rows."""

    def read_predicates(self, spark, database, table, predicates):
        read.extend(predicates)
        return super().read_predicates(spark, database, table, predicates)


read: list[str] = []


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_drifted_rows_are_repaired(spark, scratch, fmt):
    rows = {i: row(i) for i in range(-1500, 1500)}
    lake = dict(rows)
    del lake[-1500], lake[12]
    lake[40] = row(40, name="")
    lake[49] = row(49, name="x")  # null at the source
    lake[1600] = row(1600)
    landed = [*lake.values(), rows[13], row(0, id=None, name="no key")]
    source = Source("s", "d", Counting(lambda db, name: spark.createDataFrame(list(rows.values()), SCHEMA)), format=fmt)
    target = Target(scratch, fmt)
    land(stamp(spark.createDataFrame(landed, SCHEMA), "s", "t", AT), target, "s", "t")
    read.clear()
    got = {r.id: r.difference for r in differences.repair_differences(spark, source, "t", target, "id").collect()}
    assert got == {-1500: "missing", 12: "missing", 40: "changed", 49: "changed", 1600: "extra", 13: "repeated", None: "extra"}
    fetched = spark.createDataFrame(list(rows.values()), SCHEMA).where(" OR ".join(read)).count()
    assert 0 < fetched < 60
    after = read_landed(spark, target, "s", "t")
    want = spark.createDataFrame(list(rows.values()), SCHEMA)
    assert after.count() == len(rows)
    assert after.select(*want.columns).exceptAll(want).isEmpty()
    # Rows that agreed keep their extraction instant.
    assert after.where(after["_extraction_ts"] == AT).count() == len(rows) - fetched
    assert differences.repair_differences(spark, source, "t", target, "id").isEmpty()


def test_narrower_ranges_spare_large_tables(spark, monkeypatch):
    monkeypatch.setattr(differences, "FIRST_RANGES", 8)
    monkeypatch.setattr(differences, "FEW_ROWS", 10)
    full = spark.range(4000).selectExpr("id", "id * 2 AS v")
    side = lambda df: Source("s", "d", FrameConnector(lambda db, name: df))
    runs = differences.differing_runs(spark, side(full), side(full.where("id <> 2500")), "t", "id", full.schema)
    assert len(runs) == 1 and runs[0][0] <= 2500 <= runs[0][1] and runs[0][1] - runs[0][0] < 32
    empty = full.where("false")
    assert differences.differing_runs(spark, side(empty), side(empty), "t", "id", full.schema) == []
    assert differences.differing_runs(spark, side(full), side(empty), "t", "id", full.schema) == [(0, 3999)]


def test_changed_columns_ask_for_a_new_landing(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    land(stamp(df, "s", "t", AT), Target(scratch), "s", "t")
    wider = Source("s", "d", FrameConnector(lambda db, name: df.selectExpr("*", "1 AS tier")))
    with pytest.raises(ConfigError, match="land it again"):
        differences.repair_differences(spark, wider, "t", Target(scratch), "id")

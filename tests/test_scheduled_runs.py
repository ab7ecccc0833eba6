"""Scheduled runs: tables published as they land, and schemas run again after a failure."""

from __future__ import annotations

import pytest

from lakeferry.config import ConfigError, Source, Target
from lakeferry.plans.extract import extract_table, run_job_from_arguments
from lakeferry.plans.retries import attempts_report, extract_with_retry, write_attempts
from lakeferry.sources.connectors import FrameConnector
from lakeferry.sources.landed import read_landed


def arguments(root: str, **more) -> dict[str, str]:
    plain = dict(
        JOB_NAME="nightly", SOURCE_SCHEMA="shop-1", SOURCE_HOST="h", SOURCE_PORT="1", SOURCE_DB="d", SECRET_REF="r",
        TARGET_BUCKET=root, TARGET_PREFIX="shop-1", TARGET_FORMAT="csv", TABLES_TO_EXTRACT="",
    )
    return plain | more


def connector(spark, **tables) -> FrameConnector:
    catalog = spark.createDataFrame([("d", name, "BASE TABLE") for name in tables], "table_schema string, table_name string, table_type string")
    return FrameConnector(lambda db, name: tables.get(name), catalog)


def test_half_given_catalog_arguments_stop_the_job_before_any_read(spark, scratch):
    connect = lambda parsed: pytest.fail("the source was opened")
    with pytest.raises(ConfigError, match="ENVIRONMENT"):
        run_job_from_arguments(spark, arguments(scratch, PROJECT="lake"), connect)


def test_failed_schemas_are_run_again(spark, scratch):
    calls = {"flaky": 0, "broken": 0}

    def failing(name: str, times: int, rows: int) -> Source:
        def resolve(db, table):
            if table == "b":
                calls[name] += 1
                if calls[name] <= times:
                    raise ConnectionError("gone away")
            return spark.range(rows)

        return Source(name, "d", FrameConnector(resolve), tables=("a", "b"), password="")

    none = Source("empty", "another database", connector(spark, a=spark.range(1)), password="")
    refused = Source("refused", "d", FrameConnector(lambda db, t: spark.range(1)), tables=("a",))
    done, problems = extract_with_retry(spark, [failing("flaky", 1, 4), failing("broken", 9, 2), none, refused], Target(scratch))
    assert sorted(map(tuple, attempts_report(spark, done).collect())) == [
        ("broken", 1, 1, 2, "failed"), ("broken", 2, 1, 2, "failed"), ("empty", 1, 0, 0, "ok"),
        ("flaky", 1, 1, 4, "failed"), ("flaky", 2, 2, 8, "ok"),
    ]
    assert problems == {"refused": "no credentials"}
    assert read_landed(spark, Target(scratch), "flaky", "a").count() == 4
    written = write_attempts(spark, done, f"{scratch}/_manifests/run")
    assert sorted((r.source_schema, r.source_table, r.attempt) for r in written.where("status = 'failed'").collect()) == [
        ("broken", "b", 1), ("broken", "b", 2), ("flaky", "b", 1),
    ]

"""Physical plans: projections and filters reach the Parquet scan, copies do not shuffle."""

from __future__ import annotations

import re

from lakeferry.plans import run_reports, source_checks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_columns(plan: str, table: str) -> list[list[str]]:
    """Column lists of the Parquet scans of ``table`` in a physical plan."""
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*/" + re.escape(table) + r"\.parquet", plan)
    return [[c.split("#")[0] for c in cols.split(",")] for cols in scans]


def test_consolidation_reads_only_the_columns_it_returns(spark, sf001):
    plan = _plan(source_checks.consolidate_tenants(spark, sf001))
    scans = _scanned_columns(plan, "src_ledger")
    assert scans == [["entry_id", "db_name", "account_id", "amount", "created_at"]]


def test_posted_volume_pushes_its_filter_into_the_scan(spark, sf001):
    plan = _plan(source_checks.daily_posted_volume(spark, sf001))
    assert "EqualTo(status,posted)" in plan
    assert "IsNotNull(posted_on)" in plan


def test_timeout_report_is_one_scan_without_shuffle(spark, sf001):
    plan = _plan(run_reports.timeout_breaches(spark, sf001))
    assert "Exchange" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_hot_keys_aggregate_before_shuffling(spark, sf001):
    plan = _plan(source_checks.hot_key_detection(spark, sf001))
    assert "partial_count" in plan

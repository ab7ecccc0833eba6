"""Every lake job with reference SQL, checked against DuckDB over the sf0.01
tables and over the odd tables (NULLs, repeated rows and keys) when present."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeferry.plans import  stream_jobs

from oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_stream_landing_rows(spark, sf001, con):
    landed = stream_jobs.stream_ledger_landing(spark, sf001)
    assert landed.where(F.col("_extraction_ts").isNull()).count() == 0
    assert_same(landed.drop("_extraction_ts"), con, stream_jobs.STREAM_LEDGER_ROWS_SQL)

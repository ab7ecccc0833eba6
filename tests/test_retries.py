"""Writes and their observed counts stay exact when tasks are retried."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys, tempfile
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    from pyspark.sql.types import LongType
    from lakeferry.config import Source, Target
    from lakeferry.plans.extract import extract_table
    from lakeferry.sources.connectors import FrameConnector
    from lakeferry.sources.landed import read_landed

    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    @F.udf(LongType())
    def flaky(x):
        ctx = TaskContext.get()
        # The first attempt of one task dies half way, as on a lost executor.
        if ctx.partitionId() == 1 and ctx.attemptNumber() == 0 and x % 250 == 200:
            raise RuntimeError("task lost")
        return x

    df = spark.range(0, 1000, numPartitions=4).select(flaky("id").alias("id"))
    src = Source("s", "d", FrameConnector(lambda db, t: df))
    target = Target(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    result = extract_table(spark, src, "t", target)
    landed = read_landed(spark, target, "s", "t")
    print("RESULT", result.row_count, landed.count(), landed.select("id").distinct().count())
    """
)


def test_counts_and_files_survive_a_retried_task():
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT], capture_output=True, text=True, timeout=600, env=env, check=True
    ).stdout
    line = [x for x in out.splitlines() if x.startswith("RESULT")][0]
    assert line.split()[1:] == ["1000", "1000", "1000"]

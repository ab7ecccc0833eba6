"""Access to a folder of lake tables, one Parquet dataset per table.

Every job in ``plans`` takes the folder as an argument and reads its tables
by name, so the same job runs on a laptop folder or a cluster URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


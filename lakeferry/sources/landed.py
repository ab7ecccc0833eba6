"""Reading landed tables back with their types."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry import storage
from lakeferry.config import Target, normalize_format
from lakeferry.operators.sinks import CSV_FAITHFUL_READ, SCHEMA_FILE, stored_as_text


def read_landed(
    spark: SparkSession,
    target: Target,
    schema_name: str,
    table: str,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """A landed table, read by its exact directory (never a glob of the root).

    CSV is read by the schema stored beside the rows; ``schema`` takes its place,
    and is needed for CSV written by other means.
    """
    return read_landed_path(spark, target.path(schema_name, table), target.format, schema)


def read_landed_path(
    spark: SparkSession, path: str, fmt: str, schema: T.StructType | str | None = None
) -> DataFrame:
    fmt = normalize_format(fmt)
    if fmt == "parquet":
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    if schema is None:
        if not storage.exists(spark, f"{path}/{SCHEMA_FILE}"):
            raise ValueError("reading this CSV needs the table's schema")
        schema = storage.read_text(spark, f"{path}/{SCHEMA_FILE}")
        schema = T.StructType.fromJson(json.loads(schema))
    elif isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    rows = spark.read.schema(stored_as_text(schema)).options(**CSV_FAITHFUL_READ).csv(path)
    binary = [f.name for f in schema.fields if isinstance(f.dataType, T.BinaryType)]
    return rows.withColumns({name: F.unbase64(F.col(f"`{name}`")) for name in binary})

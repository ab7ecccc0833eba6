"""Source schema checks from ``information_schema.columns`` captures.

A capture lists every column of every table on one day (``captured_at``).
Captures are metadata-sized; the primary-key check reads the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.types import lake_type

TABLE = ("table_schema", "table_name")


def latest_capture(captures: DataFrame) -> DataFrame:
    """Columns of each table's most recent capture; repeated capture rows once."""
    distinct = captures.distinct()
    last = distinct.groupBy(*TABLE).agg(F.max("captured_at").alias("captured_at"))
    return distinct.join(last, [*TABLE, "captured_at"])


def map_column_types(captures: DataFrame) -> DataFrame:
    """The lake type each column of the latest capture lands as."""
    latest = latest_capture(captures)
    return latest.select(
        *TABLE, "column_name", "ordinal_position", "column_type", lake_type(F.col("column_type")).alias("lake_type")
    )


def schema_drift(captures: DataFrame) -> DataFrame:
    """Column changes of each table between consecutive captures.

    Columns match by name ignoring case; change is added, dropped, type
    (column_type differs) or case (spelling differs only in case).
    """
    distinct = captures.distinct()
    days = distinct.select(*TABLE, "captured_at").distinct()
    w = Window.partitionBy(*TABLE).orderBy("captured_at")
    pairs = days.select(*TABLE, "captured_at", F.lag("captured_at").over(w).alias("prev_at")).where(
        F.col("prev_at").isNotNull()
    )
    cols = distinct.select(*TABLE, "captured_at", "column_name", "column_type").withColumn(
        "lname", F.lower("column_name")
    )
    new = pairs.join(cols, [*TABLE, "captured_at"]).select(
        *TABLE, "captured_at", "prev_at", "lname", F.col("column_name").alias("new_name"), F.col("column_type").alias("new_type")
    )
    old = pairs.join(
        cols.withColumnRenamed("captured_at", "prev_at"), [*TABLE, "prev_at"]
    ).select(*TABLE, "captured_at", "prev_at", "lname", F.col("column_name").alias("old_name"), F.col("column_type").alias("old_type"))
    both = new.join(old, [*TABLE, "captured_at", "prev_at", "lname"], "full")
    changes = F.array_compact(
        F.array(
            F.when(F.col("old_name").isNull(), F.lit("added")),
            F.when(F.col("new_name").isNull(), F.lit("dropped")),
            F.when(
                F.col("old_name").isNotNull() & F.col("new_name").isNotNull() & (F.col("old_type") != F.col("new_type")),
                F.lit("type"),
            ),
            F.when(
                F.col("old_name").isNotNull() & F.col("new_name").isNotNull() & (F.col("old_name") != F.col("new_name")),
                F.lit("case"),
            ),
        )
    )
    return both.select(
        *TABLE,
        "captured_at",
        F.coalesce("new_name", "old_name").alias("column_name"),
        F.explode(changes).alias("change"),
        "old_type",
        "new_type",
    )


def primary_keys(captures: DataFrame, tables: list[str]) -> DataFrame:
    """Declared key columns (in ordinal order) of the latest capture of each table."""
    latest = latest_capture(captures).where(F.col("table_name").isin(tables))
    captured = latest.select(*TABLE).distinct()
    keys = (
        latest.where(F.col("column_key") == "PRI")
        .groupBy(*TABLE)
        .agg(F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name"))).alias("k"))
        .select(*TABLE, F.transform("k", lambda x: x["column_name"]).alias("key_columns"))
    )
    return captured.join(keys, list(TABLE), "left").select(
        *TABLE, F.coalesce("key_columns", F.array().cast("array<string>")).alias("key_columns")
    )


def key_check(data: DataFrame, key_columns: list[str]) -> DataFrame:
    """Per ``db_name``: rows, rows with a NULL key part, repeated key values, exact repeats.

    Two map-side combined aggregations: one over whole rows (exact repeats),
    one over key values (NULL parts and repeated keys).
    """
    resolved = {c.lower(): c for c in data.columns}
    keys = [resolved[k.lower()] for k in key_columns if k.lower() in resolved]
    all_cols = [F.col(f"`{c}`") for c in data.columns]
    per_row = data.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("__n"))
    rows = per_row.groupBy("db_name").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        (F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("repeat_rows"),
    )
    if not keys:
        zero = F.lit(0).cast("bigint")
        return rows.select("db_name", "rows", zero.alias("null_keys"), zero.alias("repeated_keys"), "repeat_rows")
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(f"`{k}`").isNull()
    per_key = data.groupBy("db_name", *[F.col(f"`{k}`") for k in keys]).agg(F.count(F.lit(1)).alias("__n"))
    key_stats = per_key.groupBy("db_name").agg(
        F.coalesce(F.sum(F.when(null_part, F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("__n") > 1).alias("repeated_keys"),
    )
    return rows.join(key_stats, "db_name").select("db_name", "rows", "null_keys", "repeated_keys", "repeat_rows")


def csv_compatibility(captures: DataFrame) -> DataFrame:
    """Per table of the latest capture: can it land as CSV?

    CSV holds no binary values, so any column landing as ``binary`` (bit(n>1),
    binary, varbinary, blobs) rules CSV out for the table.
    """
    typed = map_column_types(captures)
    binary = F.col("lake_type") == "binary"
    per_table = typed.groupBy(*TABLE).agg(
        F.count(F.lit(1)).alias("columns"),
        F.count_if(binary).alias("binary_columns"),
        F.array_sort(F.collect_list(F.when(binary, F.struct("ordinal_position", "column_name")))).alias("__b"),
    )
    return per_table.select(
        *TABLE,
        "columns",
        "binary_columns",
        F.transform("__b", lambda x: x["column_name"]).alias("binary_column_names"),
        (F.col("binary_columns") == 0).alias("csv_safe"),
    )

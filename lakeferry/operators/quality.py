"""Data-quality checks on source and landed tables."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.functions.text import clean_code, csv_text_at_risk, csv_timestamp_at_risk

SIGNED_64_MAX = 9223372036854775807


def orphans(child: DataFrame, parent: DataFrame, key: list[str], ref: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row with the same key.

    The referenced keys are reduced to distinct values first (a hot key
    collapses to one row per task), checked against the parent, and only the
    orphan keys are joined back to the child rows.
    """
    refs = child.where(F.col(ref).isNotNull()).select(*key[:-1], F.col(ref).alias(key[-1])).distinct()
    parents = parent.select(*key).distinct()
    missing = refs.join(parents, key, "left_anti").withColumnRenamed(key[-1], ref)
    return child.join(missing, [*key[:-1], ref], "left_semi")


def key_collisions(df: DataFrame, key: str, scope: str) -> DataFrame:
    """Key values that occur in more than one ``scope`` (for example database)."""
    per = df.select(key, scope).distinct()
    return per.groupBy(key).agg(
        F.count(F.lit(1)).alias("databases"),
        F.min(scope).alias("first_db"),
        F.max(scope).alias("last_db"),
    ).where(F.col("databases") >= 2)


def unsigned_range(df: DataFrame, column: str, by: str = "db_name") -> DataFrame:
    """Per ``by``: rows, non-null values, values beyond a signed 64-bit integer, maximum."""
    c = F.col(column)
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(c).alias("non_null"),
        F.count_if(c > F.lit(SIGNED_64_MAX).cast("decimal(20,0)")).alias("over_signed"),
        F.max(c).alias("max_value"),
    )


def _reject_constant(token: str):
    raise ValueError(f"not JSON: {token}")


def json_problem(texts: pd.Series) -> pd.Series:
    """None for valid JSON (or NULL), 'empty' for blank text, 'invalid' otherwise."""

    def check(text):
        if text is None:
            return None
        if text.strip(" \t\n\r") == "":
            return "empty"
        try:
            json.loads(text, parse_constant=_reject_constant)
        except (ValueError, RecursionError):
            return "invalid"
        return None

    return texts.map(check)


_json_problem_udf = F.pandas_udf(json_problem, T.StringType())


def split_by_json_validity(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``) by RFC 8259 validity of ``column``.

    Python's parser is run on Arrow batches; it rejects the NaN and Infinity
    constants that RFC 8259 does not allow.
    """
    tagged = df.withColumn("__reason", _json_problem_udf(F.col(column)))
    valid = tagged.where(F.col("__reason").isNull()).drop("__reason")
    bad = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return valid, bad


def exact_repeats(df: DataFrame, min_copies: int = 2) -> DataFrame:
    """Distinct rows occurring at least ``min_copies`` times, with ``copies``."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= min_copies)


def code_values(columns: dict[str, DataFrame]) -> DataFrame:
    """Raw code values per column with their clean form and occurrences.

    ``columns`` maps an output column name to a one-column DataFrame of raw values.
    """
    out = None
    for name, df in columns.items():
        raw = df.select(F.col(df.columns[0]).alias("raw")).where(F.col("raw").isNotNull())
        counted = raw.groupBy("raw").agg(F.count(F.lit(1)).alias("rows")).withColumn("column_name", F.lit(name))
        out = counted if out is None else out.unionByName(counted)
    return out.select(
        "column_name", "raw", clean_code(F.col("raw")).alias("clean"), "rows", (F.col("raw") != clean_code(F.col("raw"))).alias("changed")
    )


def csv_risk(df: DataFrame) -> DataFrame:
    """Per text or timestamp column: values a plain CSV export would alter."""
    aggs, names = [], []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(csv_text_at_risk(c)).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType | T.TimestampNTZType):
            aggs.append(F.count_if(csv_timestamp_at_risk(c)).alias(f.name))
        else:
            continue
        names.append(f.name)
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) AS (column_name, at_risk)")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings (text only) and distinct non-null values."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        empty = F.count_if(c == "") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"e__{f.name}"))
        aggs.append(F.countDistinct(c).alias(f"d__{f.name}"))
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{f.name}', `n__{f.name}`, `e__{f.name}`, `d__{f.name}`" for f in df.schema.fields
    )
    return wide.selectExpr(
        f"stack({len(df.schema.fields)}, {parts}) AS (column_name, nulls, empties, distinct_values)",
        "__rows AS rows",
    ).select("column_name", "rows", "nulls", "empties", "distinct_values")


def cursor_gaps(tables: dict[str, DataFrame], cursor: str = "updated_at", created: str = "created_at") -> DataFrame:
    """Per database and table: rows an incremental load by ``cursor`` would miss or never pick up."""
    out = None
    for name, df in tables.items():
        c = F.col(cursor)
        stats = df.groupBy("db_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(c.isNull()).alias("null_cursor"),
            F.count_if(c < F.col(created)).alias("before_created"),
            F.max(c).alias("max_cursor"),
        ).withColumn("table_name", F.lit(name))
        out = stats if out is None else out.unionByName(stats)
    return out.select("db_name", "table_name", "rows", "null_cursor", "before_created", "max_cursor")


def reconcile(source: DataFrame, landed: DataFrame, by: list[str]) -> DataFrame:
    """Compare two tables as multisets per ``by`` group.

    Source rows are tagged (1, 0) and landed rows (0, 1); one grouping over
    every column (NULLs equal NULLs) gives each distinct row's count on both
    sides, so repeats count.  ``missing``: source rows not matched in the
    lake; ``extra``: landed rows not in the source.  One shuffle, with
    map-side combining of repeated rows.
    """
    cols = [F.col(f"`{c}`") for c in source.columns]
    tagged = source.select(*cols, F.lit(1).alias("__s"), F.lit(0).alias("__l")).unionByName(
        landed.select(*cols, F.lit(0).alias("__s"), F.lit(1).alias("__l"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("__s").alias("__s"), F.sum("__l").alias("__l"))
    return per_row.groupBy(*by).agg(
        F.sum("__s").cast("bigint").alias("source_rows"),
        F.sum("__l").cast("bigint").alias("landed_rows"),
        F.sum(F.greatest(F.col("__s") - F.col("__l"), F.lit(0))).cast("bigint").alias("missing"),
        F.sum(F.greatest(F.col("__l") - F.col("__s"), F.lit(0))).cast("bigint").alias("extra"),
    )

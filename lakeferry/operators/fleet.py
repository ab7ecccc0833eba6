"""Checks and plans over the fleet configuration and the source catalogs.

``fleet`` is the declared schema list (name, db_host, db_port, db_name,
db_user, db_password, tables, target_format, enabled); ``catalog`` is an
``information_schema.tables`` listing (table_schema, table_name, table_type,
table_rows, update_time, ...).  Both are configuration-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.config import catalog_database_name
from lakeferry.functions.text import trim_ws
from lakeferry.sources.reading import BASE_TABLE


def cleaned_table_list(tables: F.Column) -> F.Column:
    """Each entry split on commas and trimmed; blanks and later repeats dropped."""
    pieces = F.flatten(
        F.transform(
            F.coalesce(tables, F.array().cast("array<string>")),
            lambda x: F.coalesce(F.split(x, ","), F.array().cast("array<string>")),
        )
    )
    kept = F.filter(F.transform(pieces, trim_ws), lambda p: p != "")
    return F.array_distinct(kept)


def parse_table_list(fleet: DataFrame) -> DataFrame:
    """One row per kept table name per config row, numbered from 1."""
    return fleet.select(
        "name", "db_host", F.posexplode(cleaned_table_list(F.col("tables"))).alias("pos", "table_name")
    ).select("name", "db_host", (F.col("pos") + 1).cast("int").alias("position"), "table_name")


def safe_name(col: F.Column) -> F.Column:
    return (col != "") & (col != ".") & (col != "..") & ~col.contains("/")


def validate_fleet(fleet: DataFrame) -> DataFrame:
    """Which declared schemas can run, and which check each one fails."""
    per_name = fleet.groupBy("name").agg(F.count(F.lit(1)).alias("__n"))
    checked = fleet.join(per_name, "name").select(
        "name",
        "db_host",
        (F.col("__n") == 1).alias("name_unique"),
        F.lower(F.col("target_format")).isin("parquet", "csv").alias("format_ok"),
        F.col("db_password").isNotNull().alias("has_password"),
        safe_name(F.col("name")).alias("name_ok"),
        F.col("enabled"),
    )
    runnable = (
        F.col("enabled") & F.col("name_unique") & F.col("format_ok") & F.col("has_password") & F.col("name_ok")
    )
    return checked.select(
        "name", "db_host", "name_unique", "format_ok", "has_password", "name_ok",
        F.coalesce(runnable, F.lit(False)).alias("runnable"),
    )


def quote_ident(col: F.Column) -> F.Column:
    return F.concat(F.lit("`"), F.replace(col, F.lit("`"), F.lit("``")), F.lit("`"))


def validate_identifiers(catalog: DataFrame) -> DataFrame:
    """For each base table: is its name safe, and its quoted and qualified forms."""
    base = catalog.where(F.col("table_type") == BASE_TABLE)
    ok = safe_name(F.col("table_name"))
    return base.select(
        "table_schema",
        "table_name",
        ok.alias("accepted"),
        F.when(ok, quote_ident(F.col("table_name"))).alias("quoted_table"),
        F.when(ok, F.concat(quote_ident(F.col("table_schema")), F.lit("."), quote_ident(F.col("table_name")))).alias(
            "qualified"
        ),
    )


def catalog_database_names(fleet: DataFrame, project: str, environment: str) -> DataFrame:
    """Catalog database per schema name; ``collides`` marks names that map to one database."""
    prefix = catalog_database_name(project, environment, "")
    names = fleet.select("name").distinct()
    db = F.replace(F.lower(F.concat(F.lit(prefix), F.col("name"))), F.lit("-"), F.lit("_"))
    with_db = names.withColumn("database", db)
    per_db = with_db.groupBy("database").agg(F.count(F.lit(1)).alias("__n"))
    return with_db.join(per_db, "database").select("name", "database", (F.col("__n") > 1).alias("collides"))


def discover_fleet_tables(fleet: DataFrame, catalog: DataFrame) -> DataFrame:
    """Base tables of every declared database, names exactly as stored."""
    dbs = fleet.select(F.col("db_name").alias("table_schema")).distinct()
    base = catalog.where(F.col("table_type") == BASE_TABLE).select("table_schema", "table_name")
    return base.join(dbs, ["table_schema"], "left_semi")


def fleet_inventory(catalog: DataFrame) -> DataFrame:
    """Per database: base tables, views, system views, estimated rows, last update."""
    is_base = F.col("table_type") == BASE_TABLE
    return catalog.groupBy("table_schema").agg(
        F.count_if(is_base).alias("base_tables"),
        F.count_if(F.col("table_type") == "VIEW").alias("views"),
        F.count_if(F.col("table_type") == "SYSTEM VIEW").alias("system_views"),
        F.coalesce(F.sum(F.when(is_base, F.col("table_rows"))), F.lit(0)).cast("bigint").alias("estimated_rows"),
        F.count_if(is_base & F.col("table_rows").isNull()).alias("unknown_estimates"),
        F.max("update_time").alias("last_update"),
    )


def estimate_accuracy(catalog: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Catalog row estimates against true row counts per database.

    ``tables`` maps a table name to its fleet-wide rows (with ``db_name``).
    """
    actual = None
    for name, df in tables.items():
        counts = df.groupBy(F.col("db_name").alias("table_schema")).agg(
            F.count(F.lit(1)).alias("actual")
        ).withColumn("table_name", F.lit(name))
        actual = counts if actual is None else actual.unionByName(counts)
    est = catalog.select("table_schema", "table_name", F.col("table_rows").alias("estimated"))
    joined = est.join(actual, ["table_schema", "table_name"])
    ratio = F.when(
        F.col("estimated").isNotNull() & (F.col("actual") != 0),
        F.col("estimated").cast("double") / F.col("actual").cast("double"),
    )
    return joined.select("table_schema", "table_name", "estimated", "actual", ratio.alias("ratio"))


def credential_leaks(fleet: DataFrame, logs: DataFrame, id_col: str, text_cols: list[str]) -> DataFrame:
    """Rows of ``logs`` whose text columns contain a configured password.

    The (name, password) pairs are one for each declared schema, so they travel with
    every log row as a single short array, and only those found become rows.  One row
    per log row and schema name; the column is the first in alphabetical order that leaks.
    """
    pairs = fleet.where("db_password <> ''").select(F.collect_set(F.struct("name", F.col("db_password").alias("pw"))).alias("pairs"))
    rows = logs.select(F.col(id_col).alias("run_id"), *text_cols, pairs.scalar().alias("pairs"))

    def leaking(column: str) -> F.Column:
        found = F.filter("pairs", lambda pair: F.coalesce(F.contains(F.col(column), pair["pw"]), F.lit(False)))
        return F.transform(found, lambda pair: F.struct(pair["name"].alias("name"), F.lit(column).alias("column")))

    leaks = F.concat(*(leaking(c) for c in text_cols))
    found = rows.select("run_id", F.inline(leaks))
    return found.groupBy("run_id", "name").agg(F.min("column").alias("column"))

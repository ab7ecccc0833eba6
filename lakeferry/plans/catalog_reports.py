"""Jobs over the fleet configuration, source catalogs and column captures.

Each job reads its tables from a folder of lake tables (``tables_dir``).  The
``*_SQL`` constants state the same results in plain SQL over tables of those
names; the tests run them to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators import fleet as fleet_ops
from lakeferry.operators import schema as schema_ops
from lakeferry.plans.lake import table

PROJECT = "lake-core"
ENVIRONMENT = "dev"


def parse_table_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean, ordered table list of every config row (empty list: all tables)."""
    return fleet_ops.parse_table_list(table(spark, tables_dir, "fleet_schemas"))


PARSE_TABLE_LIST_SQL = r"""
WITH cfg AS (SELECT row_number() OVER () AS rid, name, db_host, tables FROM fleet_schemas),
el AS (SELECT rid, name, db_host, generate_subscripts(tables, 1) AS i, unnest(tables) AS item FROM cfg),
pc AS (SELECT rid, name, db_host, i, generate_subscripts(string_split(item, ','), 1) AS j,
              unnest(string_split(item, ',')) AS piece FROM el),
cl AS (SELECT rid, name, db_host, i, j, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS table_name FROM pc),
fst AS (SELECT rid, name, db_host, table_name, min(i * 1000000 + j) AS ord FROM cl
        WHERE table_name <> '' GROUP BY rid, name, db_host, table_name)
SELECT name, db_host, CAST(row_number() OVER (PARTITION BY rid ORDER BY ord) AS INTEGER) AS position, table_name
FROM fst
"""


def validate_fleet_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which declared schemas can run, and which check each one fails."""
    return fleet_ops.validate_fleet(table(spark, tables_dir, "fleet_schemas"))


VALIDATE_FLEET_CONFIG_SQL = r"""
WITH c AS (
  SELECT name, db_host, enabled,
         count(*) OVER (PARTITION BY name) = 1 AS name_unique,
         lower(target_format) IN ('parquet', 'csv') AS format_ok,
         db_password IS NOT NULL AS has_password,
         (name <> '' AND name NOT IN ('.', '..') AND position('/' IN name) = 0) AS name_ok
  FROM fleet_schemas)
SELECT name, db_host, name_unique, format_ok, has_password, name_ok,
       coalesce(enabled AND name_unique AND format_ok AND has_password AND name_ok, false) AS runnable
FROM c
"""


def validate_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every discovered base table: safe or not, and its quoted forms."""
    return fleet_ops.validate_identifiers(table(spark, tables_dir, "catalog_tables"))


VALIDATE_IDENTIFIERS_SQL = r"""
WITH b AS (
  SELECT table_schema, table_name,
         (table_name <> '' AND table_name NOT IN ('.', '..') AND position('/' IN table_name) = 0) AS ok
  FROM catalog_tables WHERE table_type = 'BASE TABLE')
SELECT table_schema, table_name, ok AS accepted,
       CASE WHEN ok THEN '`' || replace(table_name, '`', '``') || '`' END AS quoted_table,
       CASE WHEN ok THEN '`' || replace(table_schema, '`', '``') || '`.`' || replace(table_name, '`', '``') || '`' END
         AS qualified
FROM b
"""


def catalog_database_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog database of each schema name, and whether two names collide."""
    return fleet_ops.catalog_database_names(table(spark, tables_dir, "fleet_schemas"), PROJECT, ENVIRONMENT)


CATALOG_DATABASE_NAMES_SQL = r"""
WITH d AS (SELECT name, replace(lower('lake-core_dev_' || name), '-', '_') AS database
           FROM (SELECT DISTINCT name FROM fleet_schemas))
SELECT name, database, count(*) OVER (PARTITION BY database) > 1 AS collides FROM d
"""


def discover_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base tables of every fleet database, names as stored; views left out."""
    return fleet_ops.discover_fleet_tables(
        table(spark, tables_dir, "fleet_schemas"), table(spark, tables_dir, "catalog_tables")
    )


DISCOVER_TABLES_SQL = r"""
SELECT table_schema, table_name FROM catalog_tables
WHERE table_type = 'BASE TABLE' AND table_schema IN (SELECT db_name FROM fleet_schemas)
"""


def fleet_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each source database holds according to its catalog."""
    return fleet_ops.fleet_inventory(table(spark, tables_dir, "catalog_tables"))


FLEET_INVENTORY_SQL = r"""
SELECT table_schema,
       count(*) FILTER (WHERE table_type = 'BASE TABLE') AS base_tables,
       count(*) FILTER (WHERE table_type = 'VIEW') AS views,
       count(*) FILTER (WHERE table_type = 'SYSTEM VIEW') AS system_views,
       CAST(coalesce(sum(table_rows) FILTER (WHERE table_type = 'BASE TABLE'), 0) AS BIGINT) AS estimated_rows,
       count(*) FILTER (WHERE table_type = 'BASE TABLE' AND table_rows IS NULL) AS unknown_estimates,
       max(update_time) AS last_update
FROM catalog_tables GROUP BY table_schema
"""


def estimate_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog row estimates against the true row counts of the data tables."""
    return fleet_ops.estimate_accuracy(
        table(spark, tables_dir, "catalog_tables"),
        {
            "accounts": table(spark, tables_dir, "src_accounts").select("db_name"),
            "ledger": table(spark, tables_dir, "src_ledger").select("db_name"),
            "audit_log": table(spark, tables_dir, "src_audit_log").select("db_name"),
        },
    )


ESTIMATE_ACCURACY_SQL = r"""
WITH a AS (
  SELECT db_name AS table_schema, 'accounts' AS table_name, count(*) AS actual FROM src_accounts GROUP BY db_name
  UNION ALL SELECT db_name, 'ledger', count(*) FROM src_ledger GROUP BY db_name
  UNION ALL SELECT db_name, 'audit_log', count(*) FROM src_audit_log GROUP BY db_name)
SELECT c.table_schema, c.table_name, c.table_rows AS estimated, a.actual,
       CASE WHEN c.table_rows IS NOT NULL AND a.actual <> 0 THEN CAST(c.table_rows AS DOUBLE) / a.actual END AS ratio
FROM catalog_tables c JOIN a ON c.table_schema = a.table_schema AND c.table_name = a.table_name
"""


def credential_leak_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-log rows whose error or path contains a configured password."""
    hits = fleet_ops.credential_leaks(
        table(spark, tables_dir, "fleet_schemas"), table(spark, tables_dir, "run_log"), "run_id", ["error", "path"]
    )
    # 'error' sorts before 'path', so the minimum names 'error' when both leak.
    return hits.groupBy("run_id", "name").agg(F.min("column").alias("column"))


CREDENTIAL_LEAK_SCAN_SQL = r"""
WITH pw AS (SELECT DISTINCT name, db_password AS pw FROM fleet_schemas
            WHERE db_password IS NOT NULL AND db_password <> '')
SELECT r.run_id, pw.name,
       min(CASE WHEN contains(coalesce(r.error, ''), pw.pw) THEN 'error' ELSE 'path' END) AS "column"
FROM run_log r JOIN pw ON contains(coalesce(r.error, ''), pw.pw) OR contains(coalesce(r.path, ''), pw.pw)
GROUP BY r.run_id, pw.name
"""


def map_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake type of every column of each table's latest capture."""
    return schema_ops.map_column_types(table(spark, tables_dir, "column_captures"))


MAP_COLUMN_TYPES_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM column_captures),
l AS (SELECT table_schema, table_name, max(captured_at) AS captured_at FROM c GROUP BY table_schema, table_name),
x AS (SELECT c.*, lower(trim(c.column_type)) AS ct FROM c
      JOIN l ON c.table_schema = l.table_schema AND c.table_name = l.table_name AND c.captured_at = l.captured_at),
y AS (SELECT *, regexp_extract(ct, '^([a-z]+)', 1) AS base, regexp_extract(ct, '^[a-z]+\((\d+)', 1) AS size,
             ct LIKE '%unsigned%' AS uns FROM x)
SELECT table_schema, table_name, column_name, ordinal_position, column_type,
  CASE WHEN base IN ('tinyint', 'bit') AND size = '1' AND NOT uns THEN 'boolean'
       WHEN base = 'bit' AND size = '1' THEN 'boolean'
       WHEN base = 'tinyint' AND NOT uns THEN 'tinyint'
       WHEN base = 'tinyint' THEN 'smallint'
       WHEN base = 'smallint' AND NOT uns THEN 'smallint'
       WHEN base = 'smallint' THEN 'int'
       WHEN base = 'mediumint' THEN 'int'
       WHEN base IN ('int', 'integer') AND NOT uns THEN 'int'
       WHEN base IN ('int', 'integer') THEN 'bigint'
       WHEN base = 'bigint' AND NOT uns THEN 'bigint'
       WHEN base = 'bigint' THEN 'decimal(20,0)'
       WHEN base = 'float' THEN 'float'
       WHEN base IN ('double', 'real') THEN 'double'
       WHEN base IN ('decimal', 'numeric', 'dec', 'fixed') THEN
         CASE WHEN size = '' THEN 'decimal(10,0)'
              ELSE 'decimal(' || least(CAST(size AS INTEGER), 38) || ','
                   || coalesce(nullif(regexp_extract(ct, '^[a-z]+\(\d+\s*,\s*(\d+)', 1), ''), '0') || ')' END
       WHEN base IN ('char', 'varchar', 'tinytext', 'text', 'mediumtext', 'longtext', 'enum', 'set', 'json')
         THEN 'string'
       WHEN base = 'bit' THEN 'binary'
       WHEN base IN ('binary', 'varbinary', 'tinyblob', 'blob', 'mediumblob', 'longblob') THEN 'binary'
       WHEN base IN ('date', 'year') THEN 'date'
       WHEN base = 'datetime' THEN 'timestamp_ntz'
       WHEN base IN ('timestamp', 'time') THEN 'timestamp'
  END AS lake_type
FROM y
"""


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column changes between consecutive captures of each table."""
    return schema_ops.schema_drift(table(spark, tables_dir, "column_captures"))


SCHEMA_DRIFT_REPORT_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM column_captures),
d AS (SELECT DISTINCT table_schema, table_name, captured_at FROM c),
p AS (SELECT table_schema, table_name, captured_at,
             lag(captured_at) OVER (PARTITION BY table_schema, table_name ORDER BY captured_at) AS prev_at FROM d),
pp AS (SELECT * FROM p WHERE prev_at IS NOT NULL),
n AS (SELECT pp.table_schema, pp.table_name, pp.captured_at, lower(c.column_name) AS lname,
             c.column_name AS new_name, c.column_type AS new_type
      FROM pp JOIN c ON c.table_schema = pp.table_schema AND c.table_name = pp.table_name
                    AND c.captured_at = pp.captured_at),
o AS (SELECT pp.table_schema, pp.table_name, pp.captured_at, lower(c.column_name) AS lname,
             c.column_name AS old_name, c.column_type AS old_type
      FROM pp JOIN c ON c.table_schema = pp.table_schema AND c.table_name = pp.table_name
                    AND c.captured_at = pp.prev_at),
b AS (SELECT coalesce(n.table_schema, o.table_schema) AS table_schema, coalesce(n.table_name, o.table_name) AS table_name,
             coalesce(n.captured_at, o.captured_at) AS captured_at, new_name, new_type, old_name, old_type
      FROM n FULL JOIN o ON n.table_schema = o.table_schema AND n.table_name = o.table_name
                        AND n.captured_at = o.captured_at AND n.lname = o.lname)
SELECT table_schema, table_name, captured_at, new_name AS column_name, 'added' AS change, old_type, new_type
FROM b WHERE old_name IS NULL
UNION ALL
SELECT table_schema, table_name, captured_at, old_name, 'dropped', old_type, new_type FROM b WHERE new_name IS NULL
UNION ALL
SELECT table_schema, table_name, captured_at, new_name, 'type', old_type, new_type FROM b
WHERE old_name IS NOT NULL AND new_name IS NOT NULL AND old_type <> new_type
UNION ALL
SELECT table_schema, table_name, captured_at, new_name, 'case', old_type, new_type FROM b
WHERE old_name IS NOT NULL AND new_name IS NOT NULL AND old_name <> new_name
"""


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data tables against their declared primary keys.

    The declared keys are a handful of metadata rows; each distinct key list
    of a table is checked with one grouped pass over that table's rows.
    """
    data = {
        "accounts": table(spark, tables_dir, "src_accounts"),
        "ledger": table(spark, tables_dir, "src_ledger"),
        "audit_log": table(spark, tables_dir, "src_audit_log"),
    }
    keys = schema_ops.primary_keys(table(spark, tables_dir, "column_captures"), list(data))
    declared = keys.collect()
    out = None
    for name, df in data.items():
        lists: dict[tuple, list[str]] = {}
        for r in declared:
            if r["table_name"] == name:
                lists.setdefault(tuple(r["key_columns"]), []).append(r["table_schema"])
        for key_cols, dbs in lists.items():
            subset = df.where(F.col("db_name").isin(dbs))
            stats = schema_ops.key_check(subset, list(key_cols)).select(
                "db_name",
                F.lit(name).alias("table_name"),
                F.array(*[F.lit(k) for k in key_cols]).cast("array<string>").alias("key_columns"),
                "rows",
                "null_keys",
                "repeated_keys",
                "repeat_rows",
            )
            out = stats if out is None else out.unionByName(stats)
    captured = spark.createDataFrame(
        [(r["table_schema"], r["table_name"], list(r["key_columns"])) for r in declared],
        "db_name string, table_name string, key_columns array<string>",
    )
    zero = F.lit(0).cast("bigint")
    return captured.join(out.drop("key_columns"), ["db_name", "table_name"], "left").select(
        "db_name",
        "table_name",
        "key_columns",
        *[F.coalesce(c, zero).alias(c) for c in ("rows", "null_keys", "repeated_keys", "repeat_rows")],
    )


def csv_type_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which source tables may land as CSV, judged by the lake types of their latest columns."""
    return schema_ops.csv_compatibility(table(spark, tables_dir, "column_captures"))


CSV_TYPE_COMPATIBILITY_SQL = r"""
WITH t AS (""" + MAP_COLUMN_TYPES_SQL + r""")
SELECT table_schema, table_name, count(*) AS columns,
       count(*) FILTER (WHERE lake_type = 'binary') AS binary_columns,
       coalesce(list(column_name ORDER BY ordinal_position) FILTER (WHERE lake_type = 'binary'), []) AS binary_column_names,
       count(*) FILTER (WHERE lake_type = 'binary') = 0 AS csv_safe
FROM t GROUP BY table_schema, table_name
"""

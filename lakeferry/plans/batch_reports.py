"""Jobs over landed incremental batches of the accounts table.

The current-state table is stored as versions, ``<store>/version=<n>/``; a
version counts once Spark has committed it (``_SUCCESS``), so a merge stopped
part way leaves readers on the previous version, and rerunning a merge
rewrites the same version with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import storage
from lakeferry.operators import versions
from lakeferry.plans.lake import table

MERGED_COLUMNS = (
    "_source_schema", "account_id", "db_name", "status", "is_active", "balance", "email", "updated_at", "_batch",
)
ACCOUNT_COLUMNS = (
    "db_name", "external_ref", "holder_name", "email", "country_code", "status", "is_active", "credit_limit",
    "balance", "legacy_uid", "birth_date", "created_at", "updated_at", "deleted_at", "profile_json", "photo",
)
UPSERT_BATCH = 46
DIFF_BATCHES = (30, 60)
POINT_IN_TIME = "2024-02-15 00:00:00"


def version_path(store: str, version: int) -> str:
    return f"{store.rstrip('/')}/version={version}"


def write_version(df: DataFrame, store: str, version: int) -> str:
    path = version_path(store, version)
    df.write.mode("overwrite").parquet(path)
    return path


def latest_version(spark: SparkSession, store: str) -> int | None:
    found = [int(n.split("=", 1)[1]) for n in storage.list_dirs(spark, store) if n.startswith("version=")]
    done = [v for v in found if storage.exists(spark, f"{version_path(store, v)}/_SUCCESS")]
    return max(done) if done else None


def read_current(spark: SparkSession, store: str) -> DataFrame:
    version = latest_version(spark, store)
    if version is None:
        raise FileNotFoundError(f"no committed version in {store}")
    return spark.read.parquet(version_path(store, version))


def merge_account_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every account from all landed batches, stored and read back."""
    batches = table(spark, tables_dir, "landed_account_batches")
    store = storage.new_dir(spark, "current-accounts")
    last = batches.agg(F.max("_batch")).first()[0] or 0
    write_version(versions.current_state(batches), store, last)
    return read_current(spark, store).select(*MERGED_COLUMNS)


_TIE_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in ("account_id",) + ACCOUNT_COLUMNS)
_TIE_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in ("account_id",) + ACCOUNT_COLUMNS)
_NEWEST_ORDER = f"updated_at DESC NULLS LAST, _batch DESC, _extraction_ts DESC, {_TIE_DESC}"
_HISTORY_ORDER = f"updated_at ASC NULLS FIRST, _batch, _extraction_ts, {_TIE_ASC}"

MERGE_ACCOUNT_BATCHES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY _source_schema, account_id ORDER BY {_NEWEST_ORDER}) AS rn
           FROM landed_account_batches)
SELECT _source_schema, account_id, db_name, status, is_active, balance, email, updated_at, _batch
FROM r WHERE rn = 1 AND deleted_at IS NULL
"""


def upsert_batch_into_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge batch 46 into the state of batches 1-45 and report each key's action.

    The state before is stored as version 45, the merged state as version 46.
    """
    batches = table(spark, tables_dir, "landed_account_batches")
    store = storage.new_dir(spark, "current-accounts")
    before = UPSERT_BATCH - 1
    write_version(versions.newest_versions(batches.where(F.col("_batch") <= before)), store, before)
    current = read_current(spark, store)
    new = batches.where(F.col("_batch") == UPSERT_BATCH)
    actions = versions.upsert_actions(current, new)
    write_version(versions.apply_upsert(current, new), store, UPSERT_BATCH)
    return actions


def _newest_sql(where: str) -> str:
    return (
        "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _source_schema, account_id "
        f"ORDER BY {_NEWEST_ORDER}) AS rn "
        f"FROM landed_account_batches WHERE {where}) WHERE rn = 1"
    )


def _distinct_sql(a: str, b: str) -> str:
    return " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in ACCOUNT_COLUMNS)


UPSERT_BATCH_INTO_CURRENT_SQL = f"""
WITH cur AS ({_newest_sql("_batch <= 45")}),
nb AS ({_newest_sql("_batch = 46")})
SELECT n._source_schema, n.account_id,
  CASE WHEN c.account_id IS NULL THEN 'insert'
       WHEN NOT (n.updated_at > c.updated_at
                 OR (n.updated_at IS NOT NULL AND c.updated_at IS NULL)
                 OR (n.updated_at IS NOT DISTINCT FROM c.updated_at
                     AND (n._batch > c._batch OR (n._batch = c._batch AND n._extraction_ts > c._extraction_ts))))
         THEN 'stale'
       WHEN n.deleted_at IS NOT NULL AND c.deleted_at IS NULL THEN 'delete'
       WHEN {_distinct_sql("n", "c")} THEN 'update'
       ELSE 'same' END AS action,
  n.updated_at
FROM nb n LEFT JOIN cur c ON n._source_schema = c._source_schema AND n.account_id = c.account_id
"""


def dedupe_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landed row once, with how many copies it had."""
    counted = versions.repeated_rows(table(spark, tables_dir, "landed_account_batches"))
    return counted.select("_source_schema", "account_id", "_batch", "updated_at", "_extraction_ts", "copies")


_ALL_BATCH_COLUMNS = ("account_id",) + ACCOUNT_COLUMNS + ("_extraction_ts", "_source_schema", "_source_table", "_batch")

DEDUPE_LANDED_ROWS_SQL = f"""
SELECT _source_schema, account_id, _batch, updated_at, _extraction_ts, count(*) AS copies
FROM landed_account_batches GROUP BY {", ".join(_ALL_BATCH_COLUMNS)}
"""


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed although earlier batches of the schema had passed their cursor."""
    return versions.late_rows(table(spark, tables_dir, "landed_account_batches"))


LATE_ROW_REPORT_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM landed_account_batches),
b AS (SELECT _source_schema, _batch, max(updated_at) AS hi FROM d GROUP BY _source_schema, _batch),
m AS (SELECT _source_schema, _batch,
             max(hi) OVER (PARTITION BY _source_schema ORDER BY _batch
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_high FROM b)
SELECT DISTINCT d._source_schema, d.account_id, d._batch, d.updated_at, m.prev_high,
       CAST(floor(date_diff('microsecond', d.updated_at, m.prev_high) / 1000000) AS BIGINT) AS lag_seconds
FROM d JOIN m ON d._source_schema = m._source_schema AND d._batch = m._batch
WHERE d.updated_at IS NOT NULL AND m.prev_high IS NOT NULL AND d.updated_at <= m.prev_high
"""


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys inserted, deleted or updated between the states after batches 30 and 60."""
    batches = table(spark, tables_dir, "landed_account_batches")
    first, second = DIFF_BATCHES
    before = versions.current_state(batches.where(F.col("_batch") <= first))
    after = versions.current_state(batches.where(F.col("_batch") <= second))
    return versions.snapshot_diff(before, after)


SNAPSHOT_DIFF_SQL = f"""
WITH s30 AS (SELECT * FROM ({_newest_sql("_batch <= 30")}) WHERE deleted_at IS NULL),
s60 AS (SELECT * FROM ({_newest_sql("_batch <= 60")}) WHERE deleted_at IS NULL)
SELECT coalesce(a._source_schema, b._source_schema) AS _source_schema,
       coalesce(a.account_id, b.account_id) AS account_id,
       CASE WHEN b.account_id IS NULL THEN 'inserted' WHEN a.account_id IS NULL THEN 'deleted' ELSE 'updated' END
         AS change
FROM s60 a FULL JOIN s30 b ON a._source_schema = b._source_schema AND a.account_id = b.account_id
WHERE b.account_id IS NULL OR a.account_id IS NULL OR {_distinct_sql("a", "b")}
"""


def account_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of every account: one row per distinct version with its validity interval."""
    hist = versions.history(table(spark, tables_dir, "landed_account_batches"))
    return hist.select(
        "_source_schema", "account_id", "valid_from", "valid_to", "is_current", "deleted", "balance", "status"
    )


ACCOUNT_HISTORY_SCD2_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM landed_account_batches),
o AS (SELECT *, lag(struct_pack({", ".join(ACCOUNT_COLUMNS)})) OVER w AS prev,
             struct_pack({", ".join(ACCOUNT_COLUMNS)}) AS cur
      FROM d WINDOW w AS (PARTITION BY _source_schema, account_id ORDER BY {_HISTORY_ORDER})),
k AS (SELECT * FROM o WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT _source_schema, account_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current, deleted_at IS NOT NULL AS deleted, balance, status
FROM k WINDOW w AS (PARTITION BY _source_schema, account_id ORDER BY {_HISTORY_ORDER})
"""


def point_in_time_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account as it stood at 2024-02-15 00:00 (wall clock)."""
    state = versions.state_at(table(spark, tables_dir, "landed_account_batches"), POINT_IN_TIME)
    return state.select("_source_schema", "account_id", "balance", "status", "updated_at")


POINT_IN_TIME_ACCOUNTS_SQL = f"""
WITH c AS (SELECT * FROM landed_account_batches
           WHERE updated_at IS NULL OR updated_at <= TIMESTAMP '2024-02-15 00:00:00'),
r AS (SELECT *, row_number() OVER (PARTITION BY _source_schema, account_id ORDER BY {_NEWEST_ORDER}) AS rn FROM c)
SELECT _source_schema, account_id, balance, status, updated_at FROM r
WHERE rn = 1 AND (deleted_at IS NULL OR deleted_at > TIMESTAMP '2024-02-15 00:00:00')
"""


def missing_batch_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without a landed batch, per schema, inside its landing span (UTC days)."""
    return versions.missing_batch_days(table(spark, tables_dir, "landed_account_batches"))


MISSING_BATCH_DAYS_SQL = r"""
WITH d AS (SELECT DISTINCT _source_schema, CAST(timezone('UTC', _extraction_ts) AS DATE) AS day
           FROM landed_account_batches),
s AS (SELECT _source_schema, min(day) AS first_day, max(day) AS last_day FROM d GROUP BY _source_schema),
c AS (SELECT _source_schema, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT c._source_schema, c.day AS missing_day FROM c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d._source_schema = c._source_schema AND d.day = c.day)
"""

"""Jobs that check, profile and plan the reads of the tenant source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import storage
from lakeferry.operators import quality, reversals, splits, tenants
from lakeferry.plans.lake import table

LEDGER_COLUMNS = (
    "entry_id", "db_name", "account_id", "reversal_of", "amount", "currency", "kind", "status", "channel",
    "fx_rate", "memo", "posted_on", "created_at", "updated_at",
)
LEDGER_TEXT = ("db_name", "currency", "kind", "status", "memo")
LEDGER_TIMESTAMPS = ("created_at", "updated_at")


def orphan_ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger entries whose account is missing from the same database, written to quarantine."""
    ledger = table(spark, tables_dir, "src_ledger")
    found = quality.orphans(
        ledger.select("db_name", "entry_id", "account_id", "created_at"),
        table(spark, tables_dir, "src_accounts"),
        ["db_name", "account_id"],
        "account_id",
    )
    quarantine = storage.new_dir(spark, "quarantine-orphan-ledger")
    found.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine).select("db_name", "entry_id", "account_id", "created_at")


ORPHAN_LEDGER_ENTRIES_SQL = r"""
SELECT l.db_name, l.entry_id, l.account_id, l.created_at FROM src_ledger l
WHERE l.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM src_accounts a WHERE a.db_name = l.db_name AND a.account_id = l.account_id)
"""


def cross_tenant_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account ids used by more than one tenant database."""
    return quality.key_collisions(table(spark, tables_dir, "src_accounts"), "account_id", "db_name")


CROSS_TENANT_KEY_COLLISIONS_SQL = r"""
SELECT account_id, count(DISTINCT db_name) AS databases, min(db_name) AS first_db, max(db_name) AS last_db
FROM src_accounts GROUP BY account_id HAVING count(DISTINCT db_name) >= 2
"""


def unsigned_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsigned 64-bit ids beyond the signed range, per database."""
    return quality.unsigned_range(table(spark, tables_dir, "src_accounts"), "legacy_uid")


UNSIGNED_RANGE_CHECK_SQL = r"""
SELECT db_name, count(*) AS rows, count(legacy_uid) AS non_null,
       count(*) FILTER (WHERE legacy_uid > 9223372036854775807) AS over_signed, max(legacy_uid) AS max_value
FROM src_accounts GROUP BY db_name
"""


def json_column_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose JSON column is not valid JSON; valid rows and quarantine are written apart."""
    accounts = table(spark, tables_dir, "src_accounts")
    valid, bad = quality.split_by_json_validity(accounts, "profile_json")
    root = storage.new_dir(spark, "json-validation")
    valid.write.mode("overwrite").parquet(f"{root}/accounts")
    bad.write.mode("overwrite").parquet(f"{root}/accounts_quarantine")
    back = spark.read.parquet(f"{root}/accounts_quarantine")
    return back.select(
        "db_name", "account_id", "reason", F.char_length("profile_json").cast("int").alias("length")
    )


JSON_COLUMN_VALIDATION_SQL = r"""
SELECT db_name, account_id,
       CASE WHEN trim(profile_json, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty' ELSE 'invalid' END AS reason,
       CAST(length(profile_json) AS INTEGER) AS length
FROM src_accounts
WHERE profile_json IS NOT NULL
  AND (trim(profile_json, ' ' || chr(9) || chr(10) || chr(13)) = '' OR NOT json_valid(profile_json))
"""


def audit_log_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows occurring more than once (the table has no key)."""
    rep = quality.exact_repeats(table(spark, tables_dir, "src_audit_log"))
    return rep.select("db_name", "logged_at", "action", "row_pk", "copies")


AUDIT_LOG_REPEATS_SQL = r"""
SELECT db_name, logged_at, action, row_pk, count(*) AS copies FROM src_audit_log
GROUP BY db_name, logged_at, actor, action, table_name, row_pk, client_ip, payload HAVING count(*) >= 2
"""


def code_value_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw currency and country codes that differ from their clean form."""
    return quality.code_values(
        {
            "currency": table(spark, tables_dir, "src_ledger").select("currency"),
            "country_code": table(spark, tables_dir, "src_accounts").select("country_code"),
        }
    )


CODE_VALUE_CLEANUP_SQL = r"""
WITH r AS (SELECT 'currency' AS column_name, currency AS raw FROM src_ledger
           UNION ALL SELECT 'country_code', country_code FROM src_accounts)
SELECT column_name, raw, upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS clean, count(*) AS rows,
       raw <> upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS changed
FROM r WHERE raw IS NOT NULL GROUP BY column_name, raw
"""


def csv_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text or timestamp column of the ledger: values plain CSV would alter."""
    return quality.csv_risk(table(spark, tables_dir, "src_ledger"))


def _csv_risk_sql() -> str:
    parts = []
    for c in LEDGER_TEXT:
        risk = (
            f"regexp_matches({c}, '^\\s|\\s$') OR {c} = '' OR {c} = '\\N' OR contains({c}, '\"') "
            f"OR contains({c}, chr(13)) OR contains({c}, chr(10))"
        )
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {risk}) AS at_risk FROM src_ledger")
    for c in LEDGER_TIMESTAMPS:
        parts.append(
            f"SELECT '{c}', count(*) FILTER (WHERE epoch_us({c}) % 1000 <> 0) FROM src_ledger"
        )
    return "\nUNION ALL\n".join(parts)


CSV_RISK_PROFILE_SQL = _csv_risk_sql()


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger column: rows, NULLs, empty strings and distinct values."""
    return quality.column_profile(table(spark, tables_dir, "src_ledger").select(*LEDGER_COLUMNS))


def _column_profile_sql() -> str:
    parts = []
    for c in LEDGER_COLUMNS:
        empties = f"count(*) FILTER (WHERE {c} = '')" if c in LEDGER_TEXT else "0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
            f"CAST({empties} AS BIGINT) AS empties, count(DISTINCT {c}) AS distinct_values FROM src_ledger"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()


def null_cursor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows an incremental load by updated_at would never pick up or might miss."""
    return quality.cursor_gaps(
        {"accounts": table(spark, tables_dir, "src_accounts"), "ledger": table(spark, tables_dir, "src_ledger")}
    )


NULL_CURSOR_ROWS_SQL = r"""
SELECT db_name, 'accounts' AS table_name, count(*) AS rows, count(*) FILTER (WHERE updated_at IS NULL) AS null_cursor,
       count(*) FILTER (WHERE updated_at < created_at) AS before_created, max(updated_at) AS max_cursor
FROM src_accounts GROUP BY db_name
UNION ALL
SELECT db_name, 'ledger', count(*), count(*) FILTER (WHERE updated_at IS NULL),
       count(*) FILTER (WHERE updated_at < created_at), max(updated_at)
FROM src_ledger GROUP BY db_name
"""


def consolidate_tenants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tenant's ledger in one table keyed by (schema name, entry id)."""
    ledger = table(spark, tables_dir, "src_ledger").select("db_name", "entry_id", "account_id", "amount", "created_at")
    return tenants.consolidate(ledger, table(spark, tables_dir, "fleet_schemas")).select(
        "_source_schema", "entry_id", "account_id", "amount", "created_at"
    )


CONSOLIDATE_TENANTS_SQL = r"""
SELECT f.name AS _source_schema, l.entry_id, l.account_id, l.amount, l.created_at
FROM src_ledger l JOIN (SELECT DISTINCT db_name, name FROM fleet_schemas) f ON l.db_name = f.db_name
"""


def daily_posted_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted entries and amounts per schema, posting day and currency."""
    return tenants.daily_posted(table(spark, tables_dir, "src_ledger"), table(spark, tables_dir, "fleet_schemas"))


DAILY_POSTED_VOLUME_SQL = r"""
SELECT f.name AS _source_schema, l.posted_on, upper(regexp_replace(l.currency, '^\s+|\s+$', '', 'g')) AS currency,
       count(*) AS entries, CAST(sum(l.amount) AS DECIMAL(38,2)) AS amount
FROM src_ledger l JOIN (SELECT DISTINCT db_name, name FROM fleet_schemas) f ON l.db_name = f.db_name
WHERE l.status = 'posted' AND l.posted_on IS NOT NULL
GROUP BY f.name, l.posted_on, upper(regexp_replace(l.currency, '^\s+|\s+$', '', 'g'))
"""


def split_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight equal-width entry_id ranges per database and the rows each holds."""
    return splits.equal_width_plan(table(spark, tables_dir, "src_ledger"), "entry_id", 8, "db_name")


SPLIT_PLAN_SQL = r"""
WITH b AS (SELECT db_name, min(entry_id) AS lo,
                  greatest(1, CAST(ceil((max(entry_id) - min(entry_id) + 1) / 8.0) AS BIGINT)) AS stride
           FROM src_ledger GROUP BY db_name),
g AS (SELECT db_name, lo, stride, unnest(range(1, 9)) AS split FROM b),
r AS (SELECT l.db_name, CASE WHEN l.entry_id IS NULL THEN 1
                             ELSE least(8, greatest(1, CAST(floor((l.entry_id - b.lo) / b.stride) AS BIGINT) + 1)) END
                          AS split
      FROM src_ledger l JOIN b ON l.db_name = b.db_name),
c AS (SELECT db_name, split, count(*) AS n FROM r GROUP BY db_name, split)
SELECT g.db_name, CAST(g.split AS INTEGER) AS split, CAST(g.lo + (g.split - 1) * g.stride AS BIGINT) AS lower,
       CAST(g.lo + g.split * g.stride AS BIGINT) AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM g LEFT JOIN c ON g.db_name = c.db_name AND g.split = c.split
"""


def quantile_split_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen account_id ranges of similar size from approximate quantiles, with exact counts."""
    return splits.quantile_plan(table(spark, tables_dir, "src_ledger").select("account_id"), "account_id", 16)


def adaptive_split_for_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """account_id ranges halved until each holds at most 1/64 of the rows or one value."""
    return splits.halving_plan(table(spark, tables_dir, "src_ledger").select("account_id"), "account_id", 64)


ADAPTIVE_SPLIT_FOR_SKEW_SQL = r"""
WITH RECURSIVE v AS (SELECT account_id AS x FROM src_ledger WHERE account_id IS NOT NULL),
p AS (SELECT count(*) AS n, CAST(ceil(count(*) / 64.0) AS BIGINT) AS t, min(x) AS lo, max(x) AS hi FROM v),
r(lower, upper) AS (
  SELECT lo, hi FROM p WHERE n > 0
  UNION ALL
  SELECT c.lower, c.upper
  FROM (SELECT r.lower, r.upper, CAST(floor((r.lower + r.upper) / 2) AS BIGINT) AS m
        FROM r, p
        WHERE r.lower < r.upper AND (SELECT count(*) FROM v WHERE x BETWEEN r.lower AND r.upper) > p.t) s,
       LATERAL (SELECT s.lower AS lower, s.m AS upper UNION ALL SELECT s.m + 1, s.upper) c),
q AS (SELECT r.lower, r.upper, (SELECT count(*) FROM v WHERE x BETWEEN r.lower AND r.upper) AS row_count FROM r)
SELECT CAST(q.lower AS BIGINT) AS lower, CAST(q.upper AS BIGINT) AS upper, CAST(q.row_count AS BIGINT) AS row_count
FROM q, p WHERE q.row_count > 0 AND (q.row_count <= p.t OR q.lower = q.upper)
"""


def hot_key_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """account_id values holding a large share (1.5% or more) of their database's ledger rows."""
    return splits.hot_values(table(spark, tables_dir, "src_ledger").select("db_name", "account_id"), "account_id", "db_name")


HOT_KEY_DETECTION_SQL = r"""
WITH c AS (SELECT db_name, account_id, count(*) AS n FROM src_ledger WHERE account_id IS NOT NULL
           GROUP BY db_name, account_id),
t AS (SELECT db_name, sum(n) AS tot FROM c GROUP BY db_name)
SELECT c.db_name, c.account_id, CAST(c.n AS DOUBLE) / t.tot AS share_estimate
FROM c JOIN t ON c.db_name = t.db_name WHERE CAST(c.n AS DOUBLE) / t.tot >= 0.015
"""


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct values per database for four ledger columns."""
    ledger = table(spark, tables_dir, "src_ledger").select("db_name", "account_id", "memo", "amount", "created_at")
    return splits.approx_distinct(ledger, ["account_id", "memo", "amount", "created_at"], "db_name")


def approx_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of amounts per database and currency."""
    ledger = table(spark, tables_dir, "src_ledger").select("db_name", "currency", "amount")
    return splits.approx_percentiles(ledger, "amount", ["db_name", "currency"])


def settle_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger entries that reversals point at, and whether they still stand once reversed reversals are undone."""
    ledger = table(spark, tables_dir, "src_ledger").select("db_name", "entry_id", "reversal_of", "status")
    return reversals.settle_reversals(ledger)

"""Current state and history from landed incremental batches.

A landed batch row is one version of a source row.  Versions of a key are
ordered by the change cursor (NULL lowest), then the batch number, then the
extraction instant; exact repeats are one version.  The newest version wins,
so a late row never replaces a newer one.

The newest version per key is found with ``max_by`` over that ordering — a
hash aggregate with map-side combine — so a key with many versions is reduced
inside each task before the shuffle.  History (validity intervals) needs the
versions of a key in order and uses a window per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.lineage import EXTRACTION_TS, SOURCE_SCHEMA, SOURCE_TABLE
from lakeferry.functions.text import micros_between, whole_units

KEY = (SOURCE_SCHEMA, "account_id")
CURSOR = "updated_at"
BATCH = "_batch"
LINEAGE = (EXTRACTION_TS, SOURCE_SCHEMA, SOURCE_TABLE, BATCH)


def version_order(cursor: str = CURSOR, content: Sequence[str] = ()) -> Column:
    """Ordering struct of versions: cursor (NULL lowest), batch, extraction instant.

    ``content`` columns break the remaining ties, so versions that tie but
    differ are chosen the same way every time.
    """
    tie = [F.struct(*[F.col(c) for c in content])] if content else []
    return F.struct(F.col(cursor), F.col(BATCH), F.col(EXTRACTION_TS), *tie)


def row_columns(df: DataFrame) -> list[str]:
    """The source row's own columns, without lineage."""
    return [c for c in df.columns if c not in LINEAGE]


def newest_versions(df: DataFrame, key: Sequence[str] = KEY, cursor: str = CURSOR) -> DataFrame:
    """The newest version of every key, soft-deleted ones included."""
    key = list(key)
    others = [c for c in df.columns if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*others), version_order(cursor, row_columns(df))).alias("__v"))
        .select(*key, "__v.*")
        .select(*df.columns)
    )


def current_state(df: DataFrame, key: Sequence[str] = KEY, cursor: str = CURSOR) -> DataFrame:
    """Newest version per key with soft-deleted keys removed."""
    return newest_versions(df, key, cursor).where(F.col("deleted_at").isNull())


def _differs(cols: Sequence[str], a: str, b: str) -> Column:
    """Any of ``cols`` differs between aliases ``a`` and ``b``; NULLs equal NULLs."""
    terms = [~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in cols]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def upsert_actions(current: DataFrame, batch: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """What merging ``batch`` (newest version per key) into ``current`` does to each key.

    insert: key not in current; stale: not newer than the current version
    (left unapplied); delete: newer and soft-deletes a live key; update: newer
    and differs in a row column; same: newer and identical.
    """
    key = list(key)
    cols = [c for c in row_columns(batch) if c not in key]
    n = newest_versions(batch, key).alias("n")
    c = current.alias("c")
    joined = n.join(c, key, "left")
    newer = version_order_of("n") > version_order_of("c")
    action = (
        F.when(F.col(f"c.{BATCH}").isNull(), "insert")
        .when(~newer, "stale")
        .when(F.col("n.deleted_at").isNotNull() & F.col("c.deleted_at").isNull(), "delete")
        .when(_differs(cols, "n", "c"), "update")
        .otherwise("same")
    )
    return joined.select(*key, action.alias("action"), F.col(f"n.{CURSOR}").alias(CURSOR))


def version_order_of(alias: str) -> Column:
    return F.struct(F.col(f"{alias}.{CURSOR}"), F.col(f"{alias}.{BATCH}"), F.col(f"{alias}.{EXTRACTION_TS}"))


def apply_upsert(current: DataFrame, batch: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The merged state (deleted keys kept as tombstones so late rows stay stale)."""
    return newest_versions(current.unionByName(batch), key)


def snapshot_diff(before: DataFrame, after: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Keys inserted, deleted or updated between two current states."""
    key = list(key)
    cols = [c for c in row_columns(after) if c not in key]
    b, a = before.alias("b"), after.alias("a")
    joined = a.join(b, key, "full")
    change = (
        F.when(F.col(f"b.{BATCH}").isNull(), "inserted")
        .when(F.col(f"a.{BATCH}").isNull(), "deleted")
        .when(_differs(cols, "a", "b"), "updated")
        .otherwise("unchanged")
    )
    return joined.select(*key, change.alias("change")).where(F.col("change") != "unchanged")


def history(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Versions with validity intervals; consecutive equal versions are merged.

    valid_from is the version's cursor, valid_to the next kept version's
    cursor (NULL for the newest), ``deleted`` marks soft deletes.
    """
    key = list(key)
    cols = [c for c in row_columns(df) if c not in key]
    distinct = df.distinct()
    order = [F.col(CURSOR).asc_nulls_first(), F.col(BATCH), F.col(EXTRACTION_TS)] + [
        F.col(c).asc_nulls_first() for c in row_columns(df)
    ]
    w = Window.partitionBy(*key).orderBy(*order)
    content = F.struct(*[F.col(c) for c in cols])
    prev = F.lag(content).over(w)
    kept = distinct.withColumn("__prev", prev).where(
        F.col("__prev").isNull() | ~F.col("__prev").eqNullSafe(content)
    )
    w2 = Window.partitionBy(*key).orderBy(*order)
    nxt = F.lead(F.col(CURSOR)).over(w2)
    is_last = F.lead(F.lit(1)).over(w2).isNull()
    return kept.select(
        *key,
        F.col(CURSOR).alias("valid_from"),
        nxt.alias("valid_to"),
        is_last.alias("is_current"),
        F.col("deleted_at").isNotNull().alias("deleted"),
        *[c for c in df.columns if c not in key and c not in ("valid_from",)],
    )


def state_at(df: DataFrame, instant_text: str, key: Sequence[str] = KEY) -> DataFrame:
    """Every key as it stood at a wall-clock instant (same scale as the cursor)."""
    t = F.lit(instant_text).cast("timestamp_ntz")
    candidates = df.where(F.col(CURSOR).isNull() | (F.col(CURSOR) <= t))
    newest = newest_versions(candidates, key)
    return newest.where(F.col("deleted_at").isNull() | (F.col("deleted_at") > t))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Every distinct row with its number of copies (NULLs equal NULLs)."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))


def late_rows(df: DataFrame, key_cols: Sequence[str] = ("account_id",)) -> DataFrame:
    """Rows whose cursor is at or below what earlier batches of the schema passed.

    The per-batch high marks are one small row per (schema, batch); the
    running maximum over earlier batches is computed on that small table.
    """
    distinct = df.distinct()
    per_batch = distinct.groupBy(SOURCE_SCHEMA, BATCH).agg(F.max(CURSOR).alias("__hi"))
    w = Window.partitionBy(SOURCE_SCHEMA).orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(SOURCE_SCHEMA, BATCH, F.max("__hi").over(w).alias("prev_high"))
    joined = distinct.join(marks, [SOURCE_SCHEMA, BATCH])
    late = joined.where(
        F.col(CURSOR).isNotNull() & F.col("prev_high").isNotNull() & (F.col(CURSOR) <= F.col("prev_high"))
    )
    return late.select(
        SOURCE_SCHEMA,
        *key_cols,
        BATCH,
        CURSOR,
        "prev_high",
        whole_units(micros_between(F.col(CURSOR), F.col("prev_high")), 1_000_000).alias("lag_seconds"),
    ).distinct()


def missing_batch_days(df: DataFrame) -> DataFrame:
    """Per schema: UTC days between its first and last landed batch with no batch.

    Landing days are one small row per (schema, day); the calendar per schema
    is generated from its first and last day, so the work grows with days,
    not rows.
    """
    from lakeferry.functions.text import utc_date

    days = df.select(SOURCE_SCHEMA, utc_date(F.col(EXTRACTION_TS)).alias("day")).distinct()
    spans = days.groupBy(SOURCE_SCHEMA).agg(F.min("day").alias("__first"), F.max("day").alias("__last"))
    calendar = spans.select(SOURCE_SCHEMA, F.explode(F.sequence("__first", "__last")).alias("day"))
    return calendar.join(days, [SOURCE_SCHEMA, "day"], "left_anti").select(SOURCE_SCHEMA, F.col("day").alias("missing_day"))


def erased_accounts(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Keys whose newest version is deleted; where versions tie for newest, one deleted version is enough."""
    deleted = F.col("deleted_at").isNotNull()
    newest = df.groupBy(*key).agg(F.max(F.struct(version_order(), deleted.alias("deleted"))).alias("__v"))
    return newest.where("__v.deleted").select(*key)

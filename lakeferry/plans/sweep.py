"""Rows that were physically deleted at the source leave the lake's current state.

A load by change time never sees such a row go.  The sweep reads only the keys
of the source table, finds the landed keys that are missing there, writes them
to a table of removals, and then replaces the landed state with what is left,
as a refresh does: readers see the old rows or the new ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.config import Source, Target
from lakeferry.functions.lineage import SOURCE_SCHEMA, SOURCE_TABLE
from lakeferry.plans.refresh import refresh_landed
from lakeferry.sources.landed import read_landed, read_landed_path
from lakeferry.sources.reading import read_table


def removals_path(target: Target, folder: str, table: str, at: dt.datetime) -> str:
    stamp = at.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{target.root.rstrip('/')}/_removed/{folder}/{table}/run={stamp}"


def missing_keys(landed: DataFrame, source_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``landed`` whose whole key is known and not among ``source_keys``."""
    known = landed.where(" and ".join(f"`{name}` is not null" for name in key))
    return known.join(source_keys.select(*key).distinct(), list(key), "left_anti")


def sweep_hard_deletes(
    spark: SparkSession,
    source: Source,
    table: str,
    target: Target,
    key: Sequence[str],
    *,
    carry: Sequence[str] = (),
    at: dt.datetime | None = None,
    folder: str | None = None,
) -> DataFrame | None:
    """Remove from the landed table what the source no longer has; returns the removed keys, None when there are none.

    ``carry`` names further columns to keep with the removed keys.  A source that cannot be
    read raises before anything is removed; an empty one removes every key.
    Rows with a NULL in their key stay.
    """
    folder = folder or source.name
    at = at or dt.datetime.now(dt.timezone.utc)
    keys = read_table(spark, source, table).select(*key)
    landed = read_landed(spark, target, folder, table)
    gone = missing_keys(landed, keys, key).select(*key, *carry)
    path = removals_path(target, folder, table, at)
    gone.withColumns({SOURCE_SCHEMA: F.lit(source.name), SOURCE_TABLE: F.lit(table)}).write.mode("overwrite").parquet(path)
    # From here on the written keys decide, not the source, which may change meanwhile.
    gone = read_landed_path(spark, path, "parquet")
    if gone.isEmpty():
        return None
    kept = landed.join(gone.select(*key), list(key), "left_anti").select(*landed.columns)
    refresh_landed(spark, kept, target, folder, table)
    return gone

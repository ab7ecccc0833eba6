"""Safe refresh: replace a landed snapshot without ever losing or doubling it.

The new snapshot is written under ``<root>/_staging/...`` in a folder of its
own run, its row count is checked against the count observed while writing,
then the live folder is moved aside to ``<root>/_previous/...``, the staged
folder is moved in, and only then is the moved-aside folder removed.  A run
that fails while writing removes what it staged and leaves the live snapshot as it was.  A run stopped
between the two moves leaves no live folder; the next run first moves the
newest moved-aside snapshot back.  Renames are atomic on HDFS and local disks
but not on object stores, where the swap is a copy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeferry import storage
from lakeferry.config import ConfigError, Target
from lakeferry.operators.sinks import counted, write_snapshot
from lakeferry.sources.landed import read_landed_path


class StagedCountMismatch(RuntimeError):
    """The staged files do not hold the rows that were written."""


def _run_id() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def side_paths(target: Target, folder: str, table: str) -> tuple[str, str, str]:
    live = target.path(folder, table)
    root = target.root.rstrip("/")
    return live, f"{root}/_staging/{folder}/{table}", f"{root}/_previous/{folder}/{table}"


def recover(spark: SparkSession, target: Target, folder: str, table: str) -> bool:
    """Undo a swap stopped between its two moves.  True when something was restored."""
    live, _, previous = side_paths(target, folder, table)
    if storage.exists(spark, live):
        return False
    aside = sorted(storage.list_dirs(spark, previous))
    if not aside:
        return False
    storage.rename(spark, f"{previous}/{aside[-1]}", live)
    return True


def refresh_landed(
    spark: SparkSession, df: DataFrame, target: Target, folder: str, table: str
) -> tuple[str, int]:
    """Stage, check, swap.  Returns (live path, rows written)."""
    live, staging_root, previous_root = side_paths(target, folder, table)
    if storage.holds_batches(spark, live):
        raise ConfigError(f"{live} holds incremental batches; a snapshot refresh would replace them")
    recover(spark, target, folder, table)
    run = _run_id()
    staged = f"{staging_root}/{run}"
    observed, obs = counted(df)
    try:
        write_snapshot(observed, staged, target)
        rows = int(obs.get["rows"])
        on_disk = read_landed_path(spark, staged, target.format, df.schema).count()
        if on_disk != rows:
            raise StagedCountMismatch(f"{table}: wrote {rows} rows, staged files hold {on_disk}")
    except Exception:
        storage.delete(spark, staged)
        raise
    aside = f"{previous_root}/{run}"
    had_live = storage.exists(spark, live)
    if had_live:
        storage.rename(spark, live, aside)
    storage.rename(spark, staged, live)
    if had_live:
        storage.delete(spark, aside)
    return live, rows

"""Reading the corpus and storing intermediate tables where every executor finds them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import storage
from lakeferry.plans.lake import table

__all__ = ["put", "short_lived_shuffles", "small_batches", "stored", "table", "temporary_tables", "without_repeated_rows"]

BATCH_LIMITS = "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: (label, path) of what was stored in each open block of ``temporary_tables``, the innermost last.
_blocks: ContextVar[tuple[list[tuple[str, str]], ...]] = ContextVar("blocks", default=())


@contextmanager
def _settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def small_batches(spark: SparkSession, rows: int = 1000, size: int = 8 << 20):
    """Pass rows to Python in small batches for the jobs run inside: whole texts and long lists make default batches very large."""
    return _settings(spark, dict(zip(BATCH_LIMITS, (rows, size))))


def short_lived_shuffles(spark: SparkSession):
    """Remove the shuffle files of each query made and run inside when it ends.

    Otherwise they stay until the driver happens to collect its garbage, and those
    of all steps of a long job add up on the disks.
    """
    return _settings(spark, {SHUFFLE_CLEANUP: True})


@contextmanager
def temporary_tables(spark: SparkSession, *results: str) -> Iterator[None]:
    """Remove what ``stored`` writes inside when the block ends, but for tables with a label in ``results``: these go to the block around it."""
    own: list[tuple[str, str]] = []
    token = _blocks.set((*_blocks.get(), own))
    try:
        yield
    finally:
        _blocks.reset(token)
        for label, path in own:
            if label not in results:
                storage.delete_own(spark, path)
            elif _blocks.get():
                _blocks.get()[-1].append((label, path))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps neither recompute it nor lose it with an executor."""
    spark = df.sparkSession
    path = storage.new_dir(spark, label)
    if _blocks.get():
        storage.remember(path)
        _blocks.get()[-1].append((label, path))
    with small_batches(spark), short_lived_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def put(df: DataFrame, **columns) -> DataFrame:
    """Add the columns at the end, in place of any that have the same name in another case or the same."""
    names = {name.lower() for name in columns}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]
    return df.select(*kept, *[value.alias(name) for name, value in columns.items()])



def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id`` and text; rows without a ``doc_id`` all stay.

    Only ids that occur again are compared, so other texts are not moved.
    """
    again = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    again = stored(again, "repeated-ids")
    once = docs.join(again, "doc_id", "left_anti").select(*docs.columns)
    return once.unionByName(docs.join(again, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))

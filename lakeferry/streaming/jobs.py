"""Structured Streaming jobs over tables that grow by appended files.

Sources are file streams: every new Parquet file of a table's folder is new
rows.  Progress lives in a checkpoint folder, so a stopped query restarts
where it left off.  Sinks are exactly-once:

* landing uses Spark's file sink, whose commit log lists only the files of
  completed micro-batches;
* keyed results (counts, alerts) are written by ``foreachBatch`` into a
  folder per micro-batch, ``_epoch=<id>``.  A micro-batch replayed after a
  restart has the same id and rows, so it overwrites its own folder and
  nothing is counted twice.  Readers take the latest epoch of every key;
* the streamed current-state table is split into hash buckets of the key,
  and a micro-batch rewrites only the buckets it touches
  (``epoch=<id>/_bucket=<b>``); readers take each bucket's latest version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry import storage
from lakeferry.functions.lineage import EXTRACTION_TS, SOURCE_TABLE
from lakeferry.functions.text import norm_status, utc_date
from lakeferry.operators import versions
from lakeferry.operators.tenants import schema_names

EPOCH = "_epoch"
HOUR_MICROS = 3_600_000_000


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """New Parquet files of ``folder`` (matching ``pattern``) as a stream of rows; all that wait make one micro-batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(writer, every: str | None):
    """Run to the end of the available files, or keep running every ``every``.

    With ``every`` (for example ``"1 minute"``) the started query is returned
    for the caller to monitor and stop; otherwise this waits until all
    available input is processed and returns None.
    """
    if every:
        return writer.trigger(processingTime=every).start()
    run_to_end(writer.trigger(availableNow=True).start())
    return None


def write_epoch(batch: DataFrame, epoch_id: int, path: str) -> None:
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{EPOCH}={epoch_id}")


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest value of every key over all micro-batch folders."""
    if not storage.exists(spark, path):
        return None
    rows = spark.read.parquet(path)
    others = [c for c in rows.columns if c not in keys and c != EPOCH]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(EPOCH)).alias("__v"))
    return latest.select(*keys, "__v.*")


def land_stream(
    spark: SparkSession,
    rows: DataFrame,
    fleet: DataFrame,
    table: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
):
    """Land streamed source rows with lineage: schema name, table, and one
    extraction instant per micro-batch.  Rows of databases without a
    configured name are left out, as in the batch consolidation."""
    named = rows.join(F.broadcast(schema_names(fleet)), "db_name")
    stamped = named.withColumn(SOURCE_TABLE, F.lit(table)).withColumn(EXTRACTION_TS, F.current_timestamp())
    writer = stamped.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return start(writer, every)


def hourly_counts_stream(rows: DataFrame, output: str, checkpoint: str, every: str | None = None):
    """Events per database, cleaned action and UTC hour; late events count in their own hour."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("logged_at") / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))
    counts = (
        rows.where(F.col("logged_at").isNotNull())
        .groupBy("db_name", norm_status(F.col("action")).alias("action"), hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: write_epoch(df, epoch, output))
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, every)


def failure_alerts_stream(
    rows: DataFrame, output: str, deliveries: str, checkpoint: str, threshold: int = 3, every: str | None = None
):
    """Alert when a schema reaches ``threshold`` unsuccessful attempts on one UTC run day.

    The alert table holds the current count per (schema, day); ``deliveries``
    receives each pair once, in the micro-batch where it first crosses.
    """
    failed = rows.where(norm_status(F.col("status")) != "ok")
    per_day = failed.groupBy("source_schema", utc_date(F.col("started_at")).alias("run_day")).agg(
        F.count(F.lit(1)).alias("failures"), F.min("started_at").alias("first_failure")
    )
    keys = ["source_schema", "run_day"]

    def deliver(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        alerts = batch.where(F.col("failures") >= threshold)
        fresh = alerts
        if storage.exists(spark, output):
            # Keys alerted by earlier micro-batches; a replay of this one is excluded.
            seen = spark.read.parquet(output).where(F.col(EPOCH) < epoch_id).select(*keys).distinct()
            fresh = alerts.join(seen, keys, "left_anti")
        write_epoch(fresh, epoch_id, deliveries)
        write_epoch(alerts, epoch_id, output)

    writer = per_day.writeStream.outputMode("update").foreachBatch(deliver).option("checkpointLocation", checkpoint)
    return start(writer, every)


BUCKET = "_bucket"


def _bucket_versions(spark: SparkSession, store: str, below: int | None = None) -> dict[int, int]:
    """Latest committed micro-batch of every bucket (epochs below ``below`` only)."""
    latest: dict[int, int] = {}
    for name in storage.list_dirs(spark, store):
        if not name.startswith("epoch="):
            continue
        epoch = int(name.split("=", 1)[1])
        if (below is not None and epoch >= below) or not storage.exists(spark, f"{store}/{name}/_SUCCESS"):
            continue
        for sub in storage.list_dirs(spark, f"{store}/{name}"):
            if sub.startswith(f"{BUCKET}="):
                b = int(sub.split("=", 1)[1])
                latest[b] = max(latest.get(b, -1), epoch)
    return latest


def _read_buckets(spark: SparkSession, store: str, versions_by_bucket: dict[int, int]) -> DataFrame | None:
    paths = [f"{store}/epoch={e}/{BUCKET}={b}" for b, e in sorted(versions_by_bucket.items())]
    if not paths:
        return None
    return spark.read.option("basePath", store).parquet(*paths).drop("epoch")


def upsert_stream(
    rows: DataFrame,
    store: str,
    checkpoint: str,
    key: Sequence[str] = versions.KEY,
    buckets: int = 32,
    every: str | None = None,
):
    """Keep a current-state table up to date from streamed landed batches.

    The state is split into ``buckets`` by a hash of the key.  Micro-batch
    ``e`` rewrites only the buckets its keys fall in, as
    ``<store>/epoch=<e>/_bucket=<b>/``: the newest version per key over the
    bucket's previous committed version and the batch, soft-deleted keys kept
    as tombstones so late rows stay stale.  A replayed micro-batch rebuilds
    the same folder from the same inputs.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        hashed = batch.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int"))
        touched = [r[0] for r in hashed.select(BUCKET).distinct().collect()]
        if not touched:
            return
        previous = _bucket_versions(spark, store, below=epoch_id)
        prior = _read_buckets(spark, store, {b: previous[b] for b in touched if b in previous})
        merged = hashed if prior is None else prior.unionByName(hashed)
        newest = versions.newest_versions(merged.drop(BUCKET), key)
        out = newest.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int"))
        out.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{store}/epoch={epoch_id}")

    return start(rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), every)


def read_current_state(spark: SparkSession, store: str) -> DataFrame:
    """The current-state table: every bucket at its latest committed version, live keys only."""
    state = _read_buckets(spark, store, _bucket_versions(spark, store))
    return state.drop(BUCKET).where(F.col("deleted_at").isNull())

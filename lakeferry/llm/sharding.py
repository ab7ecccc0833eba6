"""Deal records out to shards of nearly equal size, with equal texts side by side.

Records are ordered by text hash and id.  A size-weighted sample of these keys gives
the boundaries of many small ranges; a text so frequent that several boundaries
fall on it is subdivided by id, so no range grows with its copies.  The exact sizes
of the ranges then give every record its place in the whole order.

Copies of one text stay together.  The few groups of copies that take up a good part
of a shard are placed first, the largest where there is most room; the others fill what is left
of each shard in their order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.llm.tables import put, table

#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
RANGE_ROWS = 20_000
MOST_RANGES = 100_000
SAMPLES_PER_RANGE = 8
LEAST_ID = -(2**63)


def _boundaries(keyed: DataFrame, total: int, rows: int, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys (hash, id) that start a new range; at most ``MOST_RANGES``, as the sample is bounded too.

    Half the sample is weighted by size and half by number, so that neither many bytes nor many tiny records meet in one range.
    """
    chance = (F.col("_size") / F.lit(float(total)) + F.lit(1.0 / max(1, rows))) * F.lit(SAMPLES_PER_RANGE * ranges / 2)
    drawn = F.pmod(F.xxhash64("_hash", "_id", F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = keyed.where(drawn < chance).select("_hash", "_id").toArrow()
    hashes, ids = (sample.column(c).to_numpy() for c in ("_hash", "_id"))
    order = np.lexsort((ids, hashes))
    cuts = order[np.unique(np.linspace(0, len(order), ranges, endpoint=False).astype(int)[1:])] if len(order) else order
    hashes, ids = hashes[cuts], ids[cuts].copy()
    first = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    ids[first] = LEAST_ID
    return hashes, ids


def place_groups(sizes: list[tuple[int, int]], total: int, shards: int) -> tuple[list[tuple[int, int, int, int]], np.ndarray]:
    """(hash, part, parts, shard) of large groups, the largest first, and the bytes left for other records in each shard.

    A group that is larger than a whole shard is cut into equal parts.
    """
    items = []
    for own, size in sizes:
        parts = max(1, -(-size * shards // total))
        items += [(size / parts, own, part, parts) for part in range(parts)]
    loads, placed = np.zeros(shards), []
    for size, own, part, parts in sorted(items, key=lambda item: (-item[0], item[1:])):
        shard = int(loads.argmin())
        loads[shard] += size
        placed.append((own, part, parts, shard))
    return placed, np.maximum(total / shards - loads, 0)


def assign_shards(docs: DataFrame, shards: int = 40, large: float = 0.02) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, gapless from 0).

    A record's size is its text's UTF-8 bytes, none for null, plus 16.  All copies of a text lie
    in one shard, unless they are larger than a shard together: then they are cut into as few equal
    parts as fit.  Groups above the share ``large`` of a shard are placed by size (there are at most
    ``shards / large``), so shards differ from the mean by about that share, or by one record if that is
    larger.  Null ids come first among equal texts; repeated rows each get a slot.
    Columns named like the results are replaced.
    """
    keyed = docs.withColumns({
        "_size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES,
        "_hash": F.xxhash64("text"), "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(LEAST_ID)),
    })
    total, rows = keyed.agg(F.coalesce(F.sum("_size"), F.lit(1)), F.count("*")).first()
    hashes, ids = _boundaries(keyed, total, rows, int(min(MOST_RANGES, max(4 * shards, rows // RANGE_ROWS))))

    @F.arrow_udf("int")
    def range_of(own: pa.Array, id: pa.Array) -> pa.Array:
        own, id = own.to_numpy(), id.to_numpy()
        low, high = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
        for h in np.unique(own[low < high]):
            rows = own == h
            low[rows] += np.searchsorted(ids[np.searchsorted(hashes, h) : np.searchsorted(hashes, h, "right")], id[rows], "right")
        return pa.array(low.astype(np.int32))

    dealt = keyed.withColumn("_range", range_of("_hash", "_id"))
    groups = keyed.groupBy("_hash").agg(F.sum("_size").alias("n")).where(F.col("n") > large * total / shards)
    placed_groups, room = place_groups([tuple(row) for row in groups.collect()], total, shards)
    known = docs.sparkSession.createDataFrame(placed_groups, "_hash long, _part int, _parts int, _group_shard int")
    parts = known.groupBy("_hash").agg(F.max("_parts").alias("_parts"), F.map_from_entries(F.collect_list(F.struct("_part", "_group_shard"))).alias("_where"))

    # Bytes before each range: of the large group that it is part of, or of all small groups.
    dealt = dealt.join(F.broadcast(parts), "_hash", "left").withColumn("_own", F.when(F.col("_parts").isNotNull(), F.col("_hash")))
    found = dealt.groupBy("_own", "_range").agg(F.sum("_size").alias("_bytes"))
    before = Window.partitionBy("_own").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("_bytes_before", F.coalesce(F.sum("_bytes").over(before), F.lit(0)))
    found = found.withColumn("_all", F.sum("_bytes").over(Window.partitionBy("_own")))
    starts = found.select(F.col("_own").alias("_o"), F.col("_range").alias("_r"), "_bytes_before", "_all")
    dealt = dealt.join(F.broadcast(starts), F.col("_own").eqNullSafe(F.col("_o")) & (F.col("_range") == F.col("_r"))).drop("_o", "_r")
    order = Window.partitionBy("_range", "_own").orderBy("_hash", "_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("_before", F.col("_bytes_before") + F.sum("_size").over(order) - F.col("_size"))
    placed = placed.withColumn("_first", F.min("_before").over(Window.partitionBy("_range", "_own", "_hash")))
    ends = np.cumsum(room)

    @F.arrow_udf("int")
    def shard_of(first: pa.Array, everything: pa.Array) -> pa.Array:
        """The shard whose room the small group's first byte falls into."""
        share = first.to_numpy() / everything.to_numpy() * ends[-1]
        return pa.array(np.minimum(np.searchsorted(ends, share, "right"), shards - 1).astype(np.int32))

    part = F.floor(F.col("_before") * F.col("_parts") / F.col("_all")).cast("int")
    placed = placed.withColumn("_shard", F.coalesce(F.element_at("_where", part), shard_of("_first", "_all")))

    counts = placed.groupBy("_shard", "_range").agg(F.count("*").alias("_n"))
    ranges = Window.partitionBy("_shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_shard", "_range", F.coalesce(F.sum("_n").over(ranges), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range", "_shard").orderBy("_hash", "_id"))
    result = placed.withColumn("_place", place).join(F.broadcast(offsets), ["_shard", "_range"])
    result = put(result, size=F.col("_size"), shard=F.col("_shard"), slot=F.col("_offset") + F.col("_place") - 1)
    return result.select(*[c for c in result.columns if not c.startswith("_") or c in docs.columns])


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its shard of 40 and its place there; shards hold nearly equal numbers of bytes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).cast("long")
    return assign_shards(docs.withColumn("text_crc32", crc)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

"""Which hashes may occur more than once: a pair of Bloom filters, once seen and twice seen.

Every hash goes to one of ``SEGMENTS`` segments.  Tasks send the distinct
hashes of each batch to the task that owns the segment; it marks a hash in the
second filter when the first holds it already.  The second filters of all
segments come back as one object, which is broadcast.  ``bits_for`` gives it a
size that fits the texts, up to ``MOST_BITS``.  The first filters stay in their
tasks and are ``SPARE`` times as large, so that the second ones fill with
repeated hashes only.  With more hashes than a filter was made for, more single
ones pass as suspects, and callers confirm suspects exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.tables import short_lived_shuffles, small_batches

SEGMENTS = 64
#: Size in bits of a broadcast filter whose number of hashes does not follow the texts: 32 MiB.
DEFAULT_BITS = 1 << 28
#: Smallest and largest size in bits of a filter made to fit the texts; the largest is 256 MiB, for some 60 GB of text.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 31
#: Bytes of text for each bit.
TEXT_BYTES = 32
#: Bits of the filter of hashes seen once for each bit of the other.
SPARE = 8
SCHEMA = "segment int, hashes array<bigint>, repeated array<bigint>"


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bit positions of each hash in its segment."""
    mask = np.uint64(bits // SEGMENTS - 1)
    return (hashes >> np.uint64(6)) & mask, (hashes >> np.uint64(35)) & mask


def _segment(hashes: np.ndarray) -> np.ndarray:
    return hashes & np.uint64(SEGMENTS - 1)


def _test(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[(places >> np.uint64(3)).astype(np.int64)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _set(bits: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bits, (places >> np.uint64(3)).astype(np.int64), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))


def bits_for(texts: DataFrame) -> int:
    """A size for the filter of repeated hashes of the column ``text``, for about one hash in five words."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MOST_BITS, max(LEAST_BITS, 1 << (size // TEXT_BYTES).bit_length()))


def of_column(df: DataFrame, bits: int = DEFAULT_BITS) -> Broadcast:
    """A filter of the hashes in the only column of ``df``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_rows(batch.column(0).to_numpy().view(np.uint64))

    return build(df.toDF("hash").mapInArrow(collect, SCHEMA), bits, times=1)


def keep(df: DataFrame, column: str, found: Broadcast) -> DataFrame:
    """Rows of ``df`` whose hash in ``column`` may be in the filter, before any shuffle."""

    @F.arrow_udf("boolean")
    def member(hashes: pa.Array) -> pa.Array:
        return pa.array(suspects(found.value, hashes.to_numpy().view(np.uint64)))

    return df.where(member(column))


def members(batches: Iterator[pa.RecordBatch], column: str, found: Broadcast) -> Iterator[pa.RecordBatch]:
    """Like ``keep``, for a function that already has the rows in Python: a second Python step would take a second worker for each task."""
    for batch in batches:
        yield batch.filter(pa.array(suspects(found.value, batch.column(column).to_numpy().view(np.uint64))))


def batch_rows(hashes: np.ndarray) -> pa.RecordBatch:
    """Rows of ``SCHEMA`` for the hashes of one batch; a hash given twice is a repeat already."""
    values, counts = np.unique(hashes, return_counts=True)
    order = np.argsort(_segment(values), kind="stable")
    values, counts = values[order], counts[order]
    segments, first = np.unique(_segment(values), return_index=True)
    parts, many = np.split(values, first[1:]), np.split(counts > 1, first[1:])
    lists = pa.list_(pa.int64())
    return pa.record_batch(
        {
            "segment": pa.array(segments.astype(np.int32)),
            "hashes": pa.array([p.view(np.int64) for p in parts][: len(segments)], lists),
            "repeated": pa.array([p[m].view(np.int64) for p, m in zip(parts, many)][: len(segments)], lists),
        }
    )


def _merge(bits: int, times: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, segment in enumerate(batch.column("segment").to_pylist()):
                if segment not in found:
                    found[segment] = np.zeros(bits // SEGMENTS // 8, np.uint8)
                    once[segment] = np.zeros(bits * SPARE // SEGMENTS // 8 if times == 2 else 0, np.uint8)
                hashes = batch.column("hashes")[i].values.to_numpy().view(np.uint64)
                if times == 2:
                    a, b = _places(hashes, bits * SPARE)
                    seen = _test(once[segment], a) & _test(once[segment], b)
                    for places in (a, b):
                        _set(once[segment], places)
                    hashes = np.append(hashes[seen], batch.column("repeated")[i].values.to_numpy().view(np.uint64))
                for places in _places(hashes, bits):
                    _set(found[segment], places)
        for segment, found_bits in found.items():
            yield pa.record_batch({"segment": pa.array([segment], pa.int32()), "bits": pa.array([found_bits.tobytes()], pa.binary())})

    return run


def build(hash_rows: DataFrame, bits: int = DEFAULT_BITS, times: int = 2) -> Broadcast:
    """The filter of hashes seen ``times`` (1 or 2) or more, from rows made by ``batch_rows``; ``bits`` is a power of two."""
    found = np.zeros((SEGMENTS, bits // SEGMENTS // 8), np.uint8)
    with small_batches(hash_rows.sparkSession), short_lived_shuffles(hash_rows.sparkSession):
        rows = hash_rows.repartition(SEGMENTS, "segment").mapInArrow(_merge(bits, times), "segment int, bits binary").collect()
    for row in rows:
        found[row.segment] = np.frombuffer(row.bits, np.uint8)
    return hash_rows.sparkSession.sparkContext.broadcast(found)


def suspects(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for each hash that may be among those the filter was built for."""
    size = found.shape[1]
    a, b = _places(hashes, found.size * 8)
    base = _segment(hashes) * np.uint64(size * 8)
    flat = found.reshape(-1)
    return _test(flat, base + a) & _test(flat, base + b)

"""Drop lines that many documents repeat.

A line's key is the line without white space at its ends and with A-Z in lower
case.  A first pass puts the keys of all lines into two Bloom filters, once
seen and twice seen.  Only lines that the second filter suspects are shuffled,
with a 128-bit digest, to count their documents exactly and to choose the one
that keeps the line.  Single lines, the bulk of a corpus, never move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import repeat_filter
from lakeferry.llm.tables import put, stored, table

SPACE = " \t\n\x0b\x0c\r"


def _digests(text: str, min_chars: int) -> list[bytes | None]:
    """The digest of each line's key; None for keys that are too short."""
    out = []
    for line in text.split("\n"):
        key = line.strip(SPACE)
        out.append(hashlib.blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= min_chars else None)
    return out


def _keys(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and digest (two 64-bit halves) of the distinct keys of each text."""
    rows, found = [], []
    for i, text in enumerate(texts.to_pylist()):
        if text is not None:
            keys = set(_digests(text, min_chars)) - {None}
            rows += [i] * len(keys)
            found += keys
    return np.array(rows, np.int64), np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, filter_bits: int | None = None
) -> DataFrame:
    """``docs`` with ``text`` less its repeated lines, and ``n_lines`` (before) and ``n_dropped``.

    A key of at least ``min_chars`` code points that ``min_docs`` documents or more
    hold (rows with one ``doc_id`` are one) loses all its lines except those of the largest ``doc_id`` holding it.
    The other lines stay, joined by a line feed.  A null or empty text is one
    empty line; null stays null.  Rows without a ``doc_id`` lose no line and do
    not count as holders.  Rows that share a ``doc_id`` are cleaned alike.
    Columns named like the two counts are replaced; all others pass through.
    ``filter_bits`` sets the size of the filter, a power of two; by default it follows the texts.
    """
    filter_bits = filter_bits or repeat_filter.bits_for(docs)
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield repeat_filter.batch_rows(_keys(batch.column("text"), min_chars)[1][:, 0])

    seen_twice = repeat_filter.build(texts.select("text").mapInArrow(collect, repeat_filter.SCHEMA), filter_bits)

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = _keys(batch.column("text"), min_chars)
            hits = repeat_filter.suspects(seen_twice.value, keys[:, 0])
            ids = batch.column("doc_id").to_numpy()[rows[hits]]
            halves = [np.ascontiguousarray(keys[hits, i]).view(np.int64) for i in (0, 1)]
            yield pa.record_batch({"doc_id": pa.array(ids), "k1": pa.array(halves[0]), "k2": pa.array(halves[1])})

    holders = stored(texts.mapInArrow(suspected, "doc_id long, k1 long, k2 long"), "line-holders")
    repeated = (
        holders.distinct().groupBy("k1", "k2").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs)
    )
    drops = (
        holders.join(stored(repeated.drop("n"), "repeated-lines"), ["k1", "k2"])
        .where("doc_id <> keeper")
        .groupBy(F.col("doc_id").alias("_dropping"))
        .agg(F.collect_set(F.struct("k1", "k2")).alias("_drops"))
    )

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def clean(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept, before, dropped = [], [], []
        for text, keys in zip(texts.to_pylist(), drops.to_pylist()):
            n = text.count("\n") + 1 if text else 1
            before.append(n)
            if keys:
                gone = {np.array([k["k1"], k["k2"]], np.int64).tobytes() for k in keys}
                lines = [x for x, key in zip(text.split("\n"), _digests(text, min_chars)) if key not in gone]
                text, n = "\n".join(lines), n - len(lines)
            else:
                n = 0
            kept.append(text)
            dropped.append(n)
        parts = [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
        return pa.StructArray.from_arrays(parts, ["text", "n_lines", "n_dropped"])

    joined = docs.join(drops, docs["doc_id"] == drops["_dropping"], "left").withColumn("_clean", clean("text", "_drops"))
    columns = [F.col("_clean.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return put(
        joined.select(*columns, F.col("_clean").alias("_clean_counts")),
        n_lines=F.col("_clean_counts.n_lines"), n_dropped=F.col("_clean_counts.n_dropped"),
    ).drop("_clean_counts")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped as repeats of other documents, and a digest of the text that stays."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )

"""Find documents that hold passages of benchmark items.

An item's windows are all its runs of ``window`` consecutive words.  A document
can hold a window only if it holds every shingle of it, so one shingle per window,
the prefix of its set in order of rarity, is enough to find all candidates:

1. count the items' shingles in the whole corpus;
2. choose the rarest shingle of each window (neighbouring windows often share it,
   and then stay one row); a window with a shingle that never occurs is done;
3. join the documents' occurrences of just these shingles with the items;
4. line both texts up at the shingle and compare whole windows word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import repeat_filter, words
from lakeferry.llm.tables import put, stored, table

SHINGLE = 3
PREFIXES = "item_id string, shingle long, at int, size int, words array<bigint>"


def _shingles(text: words.Words, hashed: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Places and hashes of the shingles of each length; items shorter than a shingle are one shorter shingle."""
    for size in range(1, SHINGLE + 1):
        valid = np.flatnonzero(words.within(text, size))
        yield size, valid, words.runs(hashed, size, salt=size)[valid]


def _items(benchmark: DataFrame) -> DataFrame:
    """(item_id, words, shingles) as hashes; items without a word are left out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in words.slices(batch.column("text")):
                text = words.split(data, offsets, words.ALPHANUMERIC, lower=True)
                hashed = words.hashes(text)
                out: dict[str, list] = {"item_id": [], "words": [], "shingles": []}
                for i in np.flatnonzero(np.diff(text.first)):
                    own = hashed[text.first[i] : text.first[i + 1]]
                    size = min(SHINGLE, len(own))
                    out["item_id"].append(batch.column("item_id")[row + int(i)].as_py())
                    out["words"].append(own.view(np.int64))
                    out["shingles"].append(words.runs(own, size, salt=size).view(np.int64))
                lists = pa.list_(pa.int64())
                columns = [pa.array(v, t) for v, t in zip(out.values(), (pa.string(), lists, lists))]
                yield pa.RecordBatch.from_arrays(columns, list(out))

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null")
    return items.mapInArrow(read, "item_id string, words array<bigint>, shingles array<bigint>").distinct()


def _counts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(shingle, n): how often each wanted shingle occurs in all texts."""
    found = repeat_filter.of_column(wanted, repeat_filter.DEFAULT_BITS // 16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in words.slices(batch.column("text")):
                text = words.split(data, offsets, words.ALPHANUMERIC, lower=True)
                for _, _, shingles in _shingles(text, words.hashes(text)):
                    values, n = np.unique(shingles[repeat_filter.suspects(found.value, shingles)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([words.signed(values), pa.array(n.astype(np.int64))], ["shingle", "n"])

    return texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _prefixes(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """A row for each rarest shingle of an item: its place ``at`` in ``words``, which spans all windows that chose it."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item in batch.to_pylist():
                own, shingles = item["words"], item["shingles"]
                n = {x["i"]: x["n"] for x in item["counts"]}
                size, length = min(SHINGLE, len(own)), min(window, len(own))
                spans: dict[int, list[int]] = {}
                for start in range(len(own) - length + 1):
                    inside = range(start, start + length - size + 1)
                    if all(i in n for i in inside):
                        spans.setdefault(min(inside, key=lambda i: (n[i], shingles[i], i)), []).append(start)
                for i, starts in spans.items():
                    part = own[starts[0] : starts[-1] + length]
                    rows.append((item["item_id"], shingles[i], i - starts[0], length, part))
            types = (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "shingle", "at", "size", "words"])

    placed = items.select("item_id", "words", "shingles", F.posexplode("shingles").alias("i", "shingle")).join(counts, "shingle")
    grouped = placed.groupBy("item_id", "words", "shingles").agg(F.collect_list(F.struct("i", "n")).alias("counts"))
    return grouped.mapInArrow(choose, PREFIXES)


def passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, body, item_id, start, length): word spans of documents made of whole windows of an item.

    ``body`` is the hash of the whole text; it tells rows that share a ``doc_id`` apart.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("body"), "text")
    items = stored(_items(benchmark), "benchmark-items")
    counts = stored(_counts(texts, items.select(F.explode("shingles"))), "shingle-counts")
    prefixes = stored(_prefixes(items, counts, window), "rarest-shingles")
    wanted = repeat_filter.of_column(prefixes.select("shingle"), repeat_filter.DEFAULT_BITS // 16)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in words.slices(batch.column("text")):
                text = words.split(data, offsets, words.ALPHANUMERIC, lower=True)
                hashed = words.hashes(text)
                for size, places, shingles in _shingles(text, hashed):
                    hits = repeat_filter.suspects(wanted.value, shingles)
                    at, own = places[hits], text.text_of[places[hits]]
                    low = np.maximum(at - (window - size), text.first[own])
                    counts = np.minimum(at + window, text.first[own + 1]) - low
                    ends = np.cumsum(counts)
                    around = hashed[np.arange(int(counts.sum())) + np.repeat(low - (ends - counts), counts)]
                    columns = [
                        batch.column("doc_id").take(pa.array(row + own)), batch.column("body").take(pa.array(row + own)),
                        words.signed(shingles[hits]), pa.array((at - text.first[own]).astype(np.int32)),
                        pa.array((at - low).astype(np.int32)),
                        pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), words.signed(around)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "body", "shingle", "place", "before", "around"])

    schema = "doc_id long, body long, shingle long, place int, before int, around array<bigint>"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, lengths = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("place", "before", "around", "at", "size", "words"))
            for row, (p, b, text, a, n, item) in enumerate(zip(*columns)):
                same = [
                    s for s in range(len(item) - n + 1) if b - a + s >= 0 and text[b - a + s : b - a + s + n] == item[s : s + n]
                ]
                if same:
                    rows.append(row)
                    starts.append(p - a + same[0])
                    lengths.append(same[-1] - same[0] + n)
            found = batch.select(["doc_id", "body", "item_id"]).take(pa.array(rows, pa.int64()))
            columns = [*found.columns, pa.array(starts, pa.int32()), pa.array(lengths, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "body", "item_id", "start", "length"])

    # Stored, so that no task needs two Python workers at once.
    candidates = stored(texts.where("text is not null").mapInArrow(occurrences, schema).join(prefixes, "shingle"), "passage-candidates")
    return candidates.mapInArrow(compare, "doc_id long, body long, item_id string, start int, length int")


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a passage), ``item_ids`` (sorted strings) and ``contaminated``.

    Words are runs of letters, digits and everything beyond ASCII, with A-Z in lower
    case.  An item of fewer words than ``window`` is a single window; one without
    words or without an ``item_id`` is never found.  Null text has no words.
    Repeated rows get equal results.  Columns named like the results are replaced.
    """
    spans = passages(docs, benchmark, window).groupBy(F.col("doc_id").alias("_id"), F.col("body").alias("_body"))
    spans = spans.agg(
        F.collect_set(F.struct("start", "length")).alias("_spans"), F.sort_array(F.collect_set("item_id")).alias("_items")
    )

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        parts = [np.diff(words.split(data, offsets, words.ALPHANUMERIC, lower=True).first) for _, data, offsets in words.slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())

    @F.arrow_udf("long")
    def size_of_union(spans: pa.Array) -> pa.Array:
        sizes = []
        for own in spans.to_pylist():
            total = end = 0
            for start, stop in sorted((x["start"], x["start"] + x["length"]) for x in own):
                total += max(0, stop - max(start, end))
                end = max(end, stop)
            sizes.append(total)
        return pa.array(sizes, pa.int64())

    marks = stored(spans.select("_id", "_body", "_items", size_of_union("_spans").alias("_hit")), "benchmark-hits")
    counted = docs.withColumns({"_n": count_words("text"), "_own": F.xxhash64("text")})
    joined = counted.join(marks, counted["doc_id"].eqNullSafe(marks["_id"]) & (F.col("_own") == F.col("_body")), "left")
    result = put(
        joined, n_words=F.col("_n"), n_hit=F.coalesce("_hit", F.lit(0).cast("long")),
        item_ids=F.coalesce("_items", F.array().cast("array<string>")), contaminated=F.col("_id").isNotNull() | F.col("_items").isNotNull(),
    )
    return result.drop("_n", "_own", "_id", "_body", "_items", "_hit")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_contaminated(docs, table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )

"""Remove long word sequences that an earlier document holds already.

The corpus is read as a de Bruijn graph: every window of ``size`` words is an
edge.  Building it edge by edge would shuffle one row per word, so paths are
compacted where they are read.  Each window picks an anchor, the ``ANCHOR``
words in it with the smallest hash, and consecutive windows with one anchor
travel as a single path row.  Equal windows pick equal anchors, which gives
exact results in three steps:

* anchors seen in one document only are left out before any shuffle
  (:mod:`lakeferry.llm.repeat_filter`);
* Spark joins find the first document of each compacted path;
* an anchor with several different paths is a branch: only there the distinct
  paths, each in its first document, are opened into single windows, to find the
  first document of every window.

The word positions kept with each path then give the spans to cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import repeat_filter, words
from lakeferry.llm.tables import put, stored, table

ANCHOR = 6
PATHS = "doc_id long, body long, anchor long, path long, start int, length int, holder long"
OPENED = "doc_id long, body long, anchor long, path long, start int, windows array<bigint>"


def _paths(text: words.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each path, its anchor's hash, and the hashes of all windows."""
    hashed = words.hashes(text)
    windows = words.runs(hashed, size, salt=1)
    anchors = words.runs(hashed, min(ANCHOR, size))
    count = len(windows)
    least, at = anchors[:count].copy(), np.arange(count)
    for i in range(1, size - min(ANCHOR, size) + 1):
        other = anchors[i : i + count]
        smaller = other < least
        least[smaller] = other[smaller]
        at[smaller] = np.flatnonzero(smaller) + i
    valid = words.within(text, size)
    new = np.ones(count, bool)
    new[1:] = (at[1:] != at[:-1]) | ~valid[:-1] | (text.text_of[1:count] != text.text_of[: count - 1])
    first = np.flatnonzero(new & valid)
    ends = np.flatnonzero(np.append(new[1:] | ~valid[1:], True)[:count] & valid) if count else first
    return first, ends, least[first], windows


def _distinct(text: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """The anchors, each once for every text that has it."""
    order = np.lexsort((anchors, text))
    text, anchors = text[order], anchors[order]
    new = np.ones(len(anchors), bool)
    new[1:] = (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1])
    return anchors[new]


def repeated_spans(docs: DataFrame, size: int = 13, filter_bits: int | None = None) -> DataFrame:
    """(doc_id, body, start, length): runs of windows, by word position, that a smaller ``doc_id`` holds too.

    ``body`` is the hash of the whole text; it tells rows that share a ``doc_id`` apart.
    ``filter_bits`` sets the size of the filter, a power of two; by default it follows the texts.
    """
    filter_bits = filter_bits or repeat_filter.bits_for(docs)
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("body"), "text"
    )

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in words.slices(batch.column("text")):
                text = words.split(data, offsets)
                first, _, found, _ = _paths(text, size)
                yield repeat_filter.batch_rows(_distinct(text.text_of[first], found))

    seen_twice = repeat_filter.build(texts.select("text").mapInArrow(anchors, repeat_filter.SCHEMA), filter_bits)

    def suspected(opened: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Rows of the paths that may repeat; with a filter of holders, of those alone but with all their windows."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, bodies = (batch.column(c).to_numpy() for c in ("doc_id", "body"))
                for row, data, offsets in words.slices(batch.column("text")):
                    text = words.split(data, offsets)
                    first, last, found, windows = _paths(text, size)
                    path = words.mix(windows[first] * np.uint64(3) + windows[last], 2) + (last - first + 1).astype(np.uint64)
                    own = text.text_of[first]
                    holder = words.mix(path ^ words.mix(ids[row + own].astype(np.uint64), 13))
                    keep = repeat_filter.suspects(seen_twice.value, found)
                    if opened is not None:
                        keep &= repeat_filter.suspects(opened.value, holder)
                    first, last, found, path, own, holder = (x[keep] for x in (first, last, found, path, own, holder))
                    counts = last - first + 1
                    columns = [
                        pa.array(ids[row + own]), pa.array(bodies[row + own]), words.signed(found), words.signed(path),
                        pa.array((first - text.first[own]).astype(np.int32)),
                    ]
                    names = ["doc_id", "body", "anchor", "path", "start"]
                    if opened is None:
                        columns += [pa.array(counts.astype(np.int32)), words.signed(holder)]
                        yield pa.RecordBatch.from_arrays(columns, [*names, "length", "holder"])
                        continue
                    ends = np.cumsum(counts)
                    inside = np.arange(int(counts.sum())) + np.repeat(first - (ends - counts), counts)
                    lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), words.signed(windows[inside]))
                    yield pa.RecordBatch.from_arrays([*columns, lists], [*names, "windows"])

        return run

    paths = stored(texts.mapInArrow(suspected(None), PATHS), "text-paths")
    firsts = paths.groupBy("anchor", "path").agg(F.min(F.struct("doc_id", "holder")).alias("first"))
    firsts = stored(firsts.select("anchor", "path", F.col("first.doc_id").alias("first_doc"), "first.holder"), "path-firsts")
    whole = (
        paths.join(firsts.drop("holder"), ["anchor", "path"])
        .where("first_doc < doc_id")
        .select("doc_id", "body", "start", "length")
    )
    branches = firsts.groupBy("anchor").agg(F.count("*").alias("n"), F.min("first_doc").alias("least"), F.max("first_doc").alias("most"))
    branches = branches.where("n > 1 and least < most").select("anchor")
    variants = stored(firsts.join(branches, "anchor", "left_semi"), "path-variants")
    # The windows of these paths are read from the texts again: few are needed, and storing all would take more than the texts.
    to_open = repeat_filter.of_column(variants.select("holder"), filter_bits // 4)
    opened = stored(
        texts.mapInArrow(suspected(to_open), OPENED)
        .join(variants, ["anchor", "path"])
        .where("first_doc = doc_id")
        .select("doc_id", "body", "anchor", "start", F.posexplode("windows").alias("i", "window")),
        "opened-paths",
    )
    window_firsts = opened.groupBy("anchor", "window").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    single = (
        opened.join(stored(window_firsts.where("first_doc < last_doc").drop("last_doc"), "window-firsts"), ["anchor", "window"])
        .where("first_doc < doc_id")
        .select("doc_id", "body", (F.col("start") + F.col("i")).alias("start"), F.lit(1).alias("length"))
    )
    return whole.unionByName(single)


def remove_repeated_spans(docs: DataFrame, size: int = 13, filter_bits: int | None = None) -> DataFrame:
    """``docs`` with ``text`` reduced to the words that stay, joined by one space, and ``n_words``, ``n_removed``.

    Words are runs of anything but ASCII white space.  A word goes when a window
    of ``size`` words around it also stands in a document with a smaller
    ``doc_id``; windows are judged on the texts as given.  Null text stays null
    and has no words; rows without a ``doc_id`` lose nothing and remove nothing.
    Columns named like the two counts are replaced; all others pass through.
    """
    spans = repeated_spans(docs, size, filter_bits).groupBy(F.col("doc_id").alias("_id"), F.col("body").alias("_body"))
    spans = spans.agg(F.collect_list(F.struct("start", "length")).alias("_spans"))

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for i, text in enumerate(texts.to_pylist()):
            found = text.encode().split() if text is not None else []
            total.append(len(found))
            if spans[i].is_valid:
                starts, lengths = (x.to_numpy() for x in spans[i].values.flatten())
                change = np.zeros(len(found) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + lengths + size - 1, -1)
                stays = np.cumsum(change[:-1]) == 0
                found = [found[k] for k in np.flatnonzero(stays)]
            removed.append(total[-1] - len(found))
            kept.append(None if text is None else b" ".join(found).decode())
        parts = [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
        return pa.StructArray.from_arrays(parts, ["text", "n_words", "n_removed"])

    joined = docs.join(spans, (docs["doc_id"] == spans["_id"]) & (F.xxhash64(docs["text"]) == spans["_body"]), "left")
    joined = joined.withColumn("_cut", cut("text", "_spans"))
    columns = [F.col("_cut.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return put(
        joined.select(*columns, F.col("_cut").alias("_cut_counts")),
        n_words=F.col("_cut_counts.n_words"), n_removed=F.col("_cut_counts.n_removed"),
    ).drop("_cut_counts")


def deduplicated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats of earlier documents, and a digest of the text that stays."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )

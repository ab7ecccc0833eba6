"""Find the phrases of two to four words that belong together, for every language.

A phrase counts when it occurs ``least`` times or more, so all its parts do too.
Candidates are found level by level: words, pairs, then phrases of three and
four words made of frequent pairs.  At each level the hashes of the phrases are
dealt to partitions by hash, and every partition keeps one Misra-Gries summary.
Summaries of two batches merge by adding their counters and subtracting the
same amount from all of them when there are too many.  The amounts subtracted
never reach ``least``, for which a capacity of the partition's mass divided by
``least`` is enough; so every frequent phrase survives.  The number of
partitions grows with the words of the corpus, which bounds their memory.

Survivors go to a filter of fixed size; those that pass it are counted
exactly in a last pass.  Phrases are told apart by a 64-bit hash; among a hundred
million frequent ones, two share one with a chance of 0.03 %.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.llm import repeat_filter, words
from lakeferry.llm.tables import small_batches, stored, table

LONGEST = 4
_BYTES = np.arange(256)
_BREAK = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_WORD = ~_BREAK & (_BYTES != 0x20) & (_BYTES != 0x09)
#: Counters of one summary; a partition gets half the mass that fills them.
COUNTERS = 1 << 20
#: Phrases that a task holds before it passes their counts on.
HELD = 1 << 20


class Phrases:
    """The words of consecutive texts with what is needed to hash runs of them that lie in one piece of one text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> None:
        self.words = words.split(data, offsets, _WORD, lower=True)
        self.hashes = words.hashes(self.words)
        self.languages = languages[self.words.text_of]
        breaks = np.zeros(len(data) + 1, np.int64)
        np.cumsum(_BREAK[data], out=breaks[1:])
        self.pieces = breaks[self.words.starts] + self.words.text_of

    def of_size(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each phrase of ``size`` words."""
        count = max(0, len(self.hashes) - size + 1)
        at = np.flatnonzero(self.pieces[:count] == self.pieces[size - 1 : size - 1 + count])
        found = words.runs(self.hashes, size, size) if size > 1 else self.hashes
        return at, words.mix(found[at] ^ self.languages[at], size)

    def text(self, word: int, size: int) -> str:
        """The phrase of ``size`` words from ``word`` on, with single spaces."""
        found = self.words
        return b" ".join(found.data[found.starts[w] : found.ends[w]].tobytes() for w in range(word, word + size)).decode()

    def likely(self, size: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases whose parts of at most two words may all be frequent."""
        at, found = self.of_size(size)
        part = min(size - 1, 2)
        if part:
            good = np.zeros(len(self.hashes) + 1, bool)
            parts_at, parts = self.of_size(part)
            good[parts_at] = repeat_filter.suspects(known, parts)
            keep = np.logical_and.reduce([good[at + i] for i in range(size - part + 1)])
            at, found = at[keep], found[keep]
        return at, found


def _phrases(batch: pa.RecordBatch) -> Iterator[tuple[int, Phrases]]:
    names = batch.column("lang").dictionary_encode()
    salts = np.array([hash_of(name) for name in names.dictionary.to_pylist()], np.uint64)
    languages = salts[names.indices.to_numpy()]
    for row, data, offsets in words.slices(batch.column("text")):
        yield row, Phrases(data, offsets, languages[row : row + len(offsets) - 1])


def hash_of(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


class Summary:
    """A Misra-Gries summary: counters of hashes, each too low by ``lost`` at most."""

    def __init__(self, capacity: int, least: int) -> None:
        self.capacity, self.least, self.lost = capacity, least, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = _summed([(self.keys, self.counts), (keys, counts)])
        while len(self.keys) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.lost + cut >= self.least:
                self.capacity *= 2
                continue
            self.lost += cut
            keep = self.counts > cut
            self.keys, self.counts = self.keys[keep], self.counts[keep] - cut

    def frequent(self) -> np.ndarray:
        """Every hash with ``least`` occurrences or more, and some others."""
        return self.keys[self.counts + self.lost >= self.least]


def _frequent(texts: DataFrame, sizes: tuple[int, ...], known: Broadcast | None, partitions: int, least: int) -> DataFrame:
    """Hashes of the phrases of these sizes that may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for _, phrases in _phrases(batch):
                held += [np.unique(phrases.likely(size, known.value if known else None)[1], return_counts=True) for size in sizes]
                rows += sum(len(keys) for keys, _ in held[-len(sizes):])
            if rows > HELD:
                held = [_summed(held)]
                rows = len(held[0][0])
                if rows > HELD // 2:
                    yield _dealt(*held[0], partitions)
                    held, rows = [], 0
        if held:
            yield _dealt(*_summed(held), partitions)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, waiting, rows = Summary(COUNTERS, least), [], 0
        for batch in batches:
            keys, counts = (batch.column(c).flatten().to_numpy() for c in ("keys", "counts"))
            waiting.append((keys.view(np.uint64), counts))
            rows += len(waiting[-1][0])
            if rows > COUNTERS:
                summary.add(*_summed(waiting))
                waiting, rows = [], 0
        if waiting:
            summary.add(*_summed(waiting))
        yield pa.record_batch({"hash": words.signed(summary.frequent())})

    dealt = texts.mapInArrow(count, "part int, keys array<bigint>, counts array<bigint>").repartitionById(partitions, "part")
    return dealt.mapInArrow(summarize, "hash long")


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([c for _, c in parts]), len(keys)).astype(np.int64)


def _dealt(keys: np.ndarray, counts: np.ndarray, partitions: int, texts: pa.Array | None = None) -> pa.RecordBatch:
    """One row for each partition that owns any of the keys, with lists of these and what belongs to them."""
    owner = (keys % np.uint64(partitions)).astype(np.int32)
    order = np.argsort(owner, kind="stable")
    owners, first = np.unique(owner[order], return_index=True)
    ends = pa.array(np.append(first, len(order)).astype(np.int32))
    columns = {"keys": words.signed(keys[order]), "counts": pa.array(counts[order])}
    if texts is not None:
        columns["texts"] = texts.take(pa.array(order))
    lists = [pa.ListArray.from_arrays(ends, c) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(owners), *lists], ["part", *columns])


class Counts:
    """Counts of phrases by their hash, with the text of each (language, tab, phrase) kept once."""

    def __init__(self) -> None:
        self.keys, self.counts, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.texts: list[str] = []

    def add(self, keys: np.ndarray, counts: np.ndarray, text: Callable[[int], str]) -> None:
        """Add counts of distinct, sorted keys; ``text`` gives the text of the key at an index."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        self.counts[at[known]] += counts[known]
        new = np.flatnonzero(~known)
        if len(new):
            where = np.searchsorted(self.keys, keys[new])
            self.keys = np.insert(self.keys, where, keys[new])
            self.counts = np.insert(self.counts, where, counts[new])
            self.places = np.insert(self.places, where, np.arange(len(self.texts), len(self.texts) + len(new)))
            self.texts += [text(i) for i in new.tolist()]

    def dealt(self, partitions: int) -> pa.RecordBatch:
        return _dealt(self.keys, self.counts, partitions, pa.array(self.texts, pa.string()).take(pa.array(self.places)))


def _exact(texts: DataFrame, known: Broadcast, partitions: int, least: int) -> DataFrame:
    """Occurrences of every phrase found ``least`` times or more, and of all words under the empty phrase."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counts()
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for row, phrases in _phrases(batch):
                text_of = phrases.words.text_of
                keys, first, counts = np.unique(phrases.languages, return_index=True, return_counts=True)
                held.add(keys, counts, lambda i: names[row + text_of[first[i]]] + "\t")
                for size in range(1, LONGEST + 1):
                    at, keys = phrases.likely(size, known.value)
                    may_be = repeat_filter.suspects(known.value, keys)
                    keys, first, counts = np.unique(keys[may_be], return_index=True, return_counts=True)
                    at = at[may_be][first]
                    held.add(keys, counts, lambda i: f"{names[row + text_of[at[i]]]}\t{phrases.text(at[i], size)}")
                if len(held.texts) > HELD:
                    yield held.dealt(partitions)
                    held = Counts()
        if held.texts:
            yield held.dealt(partitions)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counts()
        for batch in batches:
            for i in range(batch.num_rows):
                keys, counts, names = (batch.column(c)[i].values for c in ("keys", "counts", "texts"))
                keys = keys.to_numpy().view(np.uint64)
                order = np.argsort(keys)
                total.add(keys[order], counts.to_numpy()[order], lambda k: names[int(order[k])].as_py())
        found = [(total.texts[p].rpartition("\t"), n) for p, n in zip(total.places.tolist(), total.counts.tolist())]
        rows = [(lang, phrase, phrase.count(" ") + 1 if phrase else 0, n) for (lang, _, phrase), n in found if n >= least or not phrase]
        kinds = {"lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "n": pa.int64()}
        columns = list(zip(*rows)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    dealt = texts.mapInArrow(count, "part int, keys array<bigint>, counts array<bigint>, texts array<string>")
    return dealt.repartitionById(partitions, "part").mapInArrow(merge, "lang string, phrase string, size int, n long")


def phrase_counts(docs: DataFrame, least: int = 30, filter_bits: int = repeat_filter.DEFAULT_BITS) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words) and ``n`` (occurrences) of every phrase of up to four words found ``least`` times.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases do
    not cross these.  A null language is ``und``, a null text is empty.  Words in
    all are the row of the empty phrase (size 0), which is there for every
    language with a word.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    # A word and the gap behind it take two bytes at least, mostly five or more; every word starts one phrase of each size.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known, level = None, None
    for sizes in ((1,), (2,), (3, 4)):
        mass = len(sizes) * size / 5
        partitions = max(1, math.ceil(2 * mass / (COUNTERS * least)), spark.sparkContext.defaultParallelism)
        with small_batches(spark):
            level = repeat_filter.of_column(_frequent(texts, sizes, known, partitions, least), filter_bits)
        if known:
            merged = spark.sparkContext.broadcast(known.value | level.value)
            known.destroy()
            level.destroy()
            level = merged
        known = level
    found = stored(_exact(texts, known, partitions, least), "phrase-counts")
    known.destroy()
    return found


def score_phrases(counts: DataFrame, kept_percent: int = 80) -> DataFrame:
    """Phrases of two words or more with ``a`` (own count), ``l`` and ``r`` (counts of their two parts) and ``score``.

    The score is 2,000,000 * a / (l + r), rounded down, of the cut that gives the
    least; among equals, the first cut.  A phrase inside a longer one with at
    least ``kept_percent`` of its count is left out.  Each such longer phrase
    contains one that is longer by a single word and at least as frequent, so
    only these are looked at.
    """
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    part = lambda first, length: F.array_join(F.slice(F.split("phrase", " "), first, length), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "*", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")
    )
    known = counts.where("size > 0").select("lang", "phrase", "n")
    of = lambda side, name: known.select(F.col("lang"), F.col("phrase").alias(side), F.col("n").alias(name))
    cuts = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    scored = cuts.withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)"))
    best = scored.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("size > 2").select(
        "lang", F.col("a").alias("outer"),
        F.explode(F.array(*[part(F.lit(i), F.col("size") - 1) for i in (1, 2)])).alias("phrase"),
    )
    covering = inner.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    kept = best.join(covering, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (F.col("outer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * kept_percent)
    )
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(docs: DataFrame, top: int = 2000, least: int = 30, filter_bits: int = repeat_filter.DEFAULT_BITS) -> DataFrame:
    """The ``top`` phrases of each language by score, count and byte order, with ``rank`` (from 1) and ``n`` (its words in all).

    Languages without a phrase have no rows.
    """
    counts = phrase_counts(docs, least, filter_bits)
    order = F.col("score").desc(), F.col("a").desc(), F.col("phrase")
    # The best of each of many groups first, so that no task has to sort a whole language.
    group = F.pmod(F.xxhash64("phrase"), F.lit(256))
    scored = score_phrases(counts)
    few = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return top_phrases(table(spark, tables_dir, "documents").select("lang", "text"))

"""Find all documents whose sets of word shingles are similar: an exact self-join by Jaccard similarity.

Candidates come from PartEnum signatures.  Sets of like size can differ in at
most k shingles.  The shingle domain is cut into groups of small partitions, and
a signature is the content of a group less a few of its partitions, for every
choice of these; two sets that differ in k shingles at most then share at least
one signature.  Candidates are confirmed on the whole sets.

Three things keep the work in proportion to the number of documents:

* Equal sets count as one.
* A set can have a partner only if most of its shingles occur elsewhere.  A pair of
  Bloom filters over a fixed share of the shingle domain rules out most sets before
  any signature is made.  This loses nothing.
* Members of one component need no further links.  First every set is compared with
  one partner, the best connected of those it shares a signature with, and signatures
  whose sets are now all connected are dropped.  Then all remaining pairs of sets from
  different components meet, but only those become rows whose odd sketches (one bit
  flipped for each shingle) are close enough: they can't differ in more bits than the
  sets do in shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.llm import repeat_filter, words
from lakeferry.llm.components import connected
from lakeferry.llm.tables import put, short_lived_shuffles, stored, table, temporary_tables

#: Share of the shingle domain that the filter of repeated shingles covers.
SAMPLED = 0.3
#: New partitions for sets that fall into too few of them, before empty signatures are allowed.
LEVELS = 4
#: 64-bit words of a set's odd sketch.
SKETCH_WORDS = 8


def shingle_sets(text: words.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, sorted within each text, and their number per text.

    A text with fewer words than ``size`` has its whole word sequence as its only shingle.
    """
    hashed = words.hashes(text)
    valid = words.within(text, size)
    found, owner = words.runs(hashed, size)[valid], text.text_of[: len(valid)][valid]
    counts = np.diff(text.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [words.runs(hashed[text.first[i] : text.first[i + 1]], int(counts[i]), salt=int(counts[i]))[0] for i in short]
    found, owner = np.append(found, np.array(whole, np.uint64)), np.append(owner, short)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.bincount(owner[new], minlength=text.texts)


def size_bands(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest size of each band; a set's larger partners lie in its own band or the next."""
    low, high = [1], [1]
    while low[-1] <= largest * 100 // percent:
        low.append(high[-1] + 1)
        high.append(max(low[-1] * 3 // 2, high[-1] * 100 // percent))
    return np.array(low), np.array(high)


def signatures(elements: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set number, signature) of all sets, whose elements lie one after the other."""
    low, high = size_bands(int(sizes.max(initial=1)), percent)
    band = np.searchsorted(low, sizes, "right") - 1
    owners, found = [], []
    for shift in (0, 1):
        upper = np.minimum(high[band + shift], sizes * 100 // percent)
        apart = (2 * high[band + shift] * (100 - percent)) // (100 + percent)
        own_apart = ((sizes + upper) * (100 - percent)) // (100 + percent)
        active = (apart > 0) & (upper >= low[band + shift]) & (sizes > 0)
        for kind in np.unique(np.minimum(apart[active], 5)):
            chosen = np.flatnonzero(active & (np.minimum(apart, 5) == kind))
            for level in range(LEVELS):
                if len(chosen):
                    part = _sign(elements, sizes, chosen, band + shift, apart, own_apart, int(kind), level)
                    owners.append(part[0])
                    found.append(part[1])
                    chosen = part[2]
    return np.concatenate([np.zeros(0, np.int64), *owners]), np.concatenate([np.zeros(0, np.uint64), *found])


def _sign(elements, sizes, chosen, band, apart, own_apart, kind, level):
    """Signatures of the chosen sets, and those sets that need another partitioning."""
    if kind < 5:  # few differences: one group, leave out as many partitions as there are differences
        parts, left_out = kind + 3, kind
        groups = np.ones(len(chosen), np.int64)
    else:  # many: so many groups that one of them has a single difference at most
        parts, left_out = 3, 1
        needed = apart[chosen] // 2 + 1
        groups = needed + needed // 5 + 1
    needed = own_apart[chosen] // (left_out + 1) + 1
    begins = (np.cumsum(sizes) - sizes)[chosen]
    counts, base = sizes[chosen], np.cumsum(groups) - groups
    row = np.repeat(np.arange(len(chosen)), counts)
    values = elements[np.arange(int(counts.sum())) + np.repeat(begins - (np.cumsum(counts) - counts), counts)]
    dealt = words.mix(values, 11 + level)
    group = (dealt >> np.uint64(32)).astype(np.int64) % groups[row] + base[row]
    cell = group * parts + (dealt & np.uint64(0xFFFFFFFF)).astype(np.int64) % parts
    total = int(groups.sum())
    content = np.zeros(total * parts, np.uint64)
    np.add.at(content, cell, words.mix(values, 5))
    content, filled = content.reshape(total, parts), np.bincount(cell, minlength=total * parts).reshape(total, parts)
    row = np.repeat(np.arange(len(chosen)), groups)
    place = (np.arange(total) - base[row]).astype(np.uint64)
    tag = words.mix(band[chosen][row].astype(np.uint64) * np.uint64(LEVELS) + np.uint64(level), 3) + place * np.uint64(64)
    kept = [[p for p in range(parts) if p not in gone] for gone in combinations(range(parts), left_out)]
    some = np.stack([filled[:, k].sum(1) > 0 for k in kept], 1)
    signs = np.stack([words.mix(content[:, k].sum(1) + words.mix(tag + np.uint64(i))) for i, k in enumerate(kept)], 1)
    good = some.all(1)
    before = np.cumsum(good) - good
    within = before - before[base][row] < needed[row]
    enough = np.add.reduceat(good.astype(np.int64), base) >= needed
    emitted = within[:, None] & (some | (level == LEVELS - 1) & ~enough[row][:, None])
    return chosen[row[np.nonzero(emitted)[0]]], signs[emitted], chosen[~enough]


def _set_ids(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each set; 0 for empty ones."""
    sums = np.append(np.uint64(0), np.cumsum(words.mix(elements, 9), dtype=np.uint64))
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, words.mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)), np.uint64(0))


def _sampled(elements: np.ndarray) -> np.ndarray:
    return words.mix(elements, 7) < np.uint64(int(SAMPLED * 2**64))


def _sets(docs: DataFrame, size: int, percent: int, filter_bits: int) -> DataFrame:
    """(doc_id, body, set_id, n_shingles, shingles): shingles are null where no other set can be similar."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("body"), "text")

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in words.slices(batch.column("text")):
                elements, _ = shingle_sets(words.split(data, offsets, lower=True), size)
                yield repeat_filter.batch_rows(elements[_sampled(elements)])

    seen_twice = repeat_filter.build(texts.select("text").mapInArrow(repeats, repeat_filter.SCHEMA), filter_bits)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in words.slices(batch.column("text")):
                elements, sizes = shingle_sets(words.split(data, offsets, lower=True), size)
                sampled = _sampled(elements)
                alone = np.zeros(len(elements) + 1, np.int64)
                alone[1:][sampled] = ~repeat_filter.suspects(seen_twice.value, elements[sampled])
                ends = np.cumsum(sizes)
                alone = np.cumsum(alone)
                possible = (sizes > 0) & (alone[ends] - alone[ends - sizes] <= sizes * (100 - percent) // 100)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(sizes * possible)).astype(np.int32), mask=np.append(~possible, False)),
                    words.signed(elements[np.repeat(possible, sizes)]),
                )
                own = slice(row, row + len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[own], batch.column("body")[own], words.signed(_set_ids(elements, sizes)), pa.array(sizes), lists],
                    ["doc_id", "body", "set_id", "n_shingles", "shingles"],
                )

    schema = "doc_id long, body long, set_id long, n_shingles long, shingles array<bigint>"
    return stored(texts.mapInArrow(describe, schema), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (high, low) of set ids whose sets are similar enough."""

    common = F.size(F.array_intersect("a", "b"))
    similar = 100 * common >= percent * (F.size("a") + F.size("b") - common)
    high = sets.select(F.col("set_id").alias("high"), F.col("shingles").alias("a"))
    low = sets.select(F.col("set_id").alias("low"), F.col("shingles").alias("b"))
    return pairs.join(high, "high").join(low, "low").where(similar).select("high", "low")


def _shared_signatures(holders: DataFrame, chosen: Broadcast, percent: int) -> DataFrame:
    """(set_id, signature, company, root) of signatures that several sets share; company: with how many sets a set shares them."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in repeat_filter.members(batches, "holder", chosen):
            lists, ids = batch.column("shingles"), batch.column("set_id").to_numpy()
            for start in range(0, len(lists), 256):
                part = lists[start : start + 256]
                elements = part.flatten().to_numpy().view(np.uint64)
                owner, found = signatures(elements, part.value_lengths().to_numpy().astype(np.int64), percent)
                yield pa.RecordBatch.from_arrays([words.signed(found), pa.array(ids[start + owner])], ["signature", "set_id"])

    order = Window.partitionBy("signature").orderBy("set_id")
    shared = (
        holders.mapInArrow(sign, "signature long, set_id long")
        .withColumn("first", F.first("set_id").over(order))
        .withColumn("next", F.last("set_id").over(order.rowsBetween(0, 1)))
        .where("first < set_id or next > set_id")
        .select("signature", "set_id")
    )
    with temporary_tables(holders.sparkSession, "signature-groups"):
        shared = stored(shared, "shared-signatures")
        sizes = shared.groupBy("signature").agg(F.count("*").alias("n"))
        company = shared.join(sizes, "signature").groupBy("set_id").agg(F.sum("n").alias("company"))
        return stored(shared.join(company, "set_id").withColumn("root", F.col("set_id")), "signature-groups")


def _links(holders: DataFrame, chosen: Broadcast, percent: int) -> DataFrame:
    """(node, root) of the set ids that are similar to another set; of the rows of a set, only a ``holder`` in ``chosen`` counts."""
    sets = repeat_filter.keep(holders, "holder", chosen)

    with temporary_tables(holders.sparkSession, "similar-pairs", "rooted-signatures"):
        groups = _shared_signatures(holders, chosen, percent)
        best = F.struct((-F.col("company")).alias("rank"), "set_id", "root")
        centres = stored(groups.groupBy("signature").agg(F.min(best).alias("centre")), "signature-centres")
        pairs = groups.join(centres, "signature").where("root <> centre.root").groupBy("set_id").agg(F.min("centre").alias("centre"))
        first = _confirmed(_ordered(pairs, "set_id", "centre.set_id"), sets, percent)
        first = stored(first, "similar-pairs")
        roots = stored(connected(first), "set-roots").withColumnRenamed("node", "set_id")
        groups = groups.select("signature", "set_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        groups = stored(groups, "rooted-signatures")
    mixed = groups.groupBy("signature").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b").select("signature")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in repeat_filter.members(batches, "holder", chosen):
            lists = batch.column("shingles")
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), lists.value_lengths(), _sketches(lists)], ["set_id", "n", "sketch"])

    sketches = stored(holders.mapInArrow(sketch, "set_id long, n int, sketch array<bigint>"), "set-sketches")
    here = stored(groups.join(mixed, "signature", "left_semi").join(sketches, "set_id"), "open-signatures")
    # Both sides have the same columns under the same names, so Spark shuffles them once.
    a, b = (lambda name: F.col(f"a.{name}")), (lambda name: F.col(f"b.{name}"))
    bits = sum((F.bit_count(a("sketch")[i].bitwiseXOR(b("sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    near = bits * (100 + percent) <= (a("n") + b("n")) * (100 - percent)
    apart = (a("set_id") > b("set_id")) & (a("root") != b("root"))
    pairs = here.alias("a").join(here.alias("b"), (a("signature") == b("signature")) & apart & near)
    rest = _confirmed(_ordered(pairs, "a.set_id", "b.set_id"), sets, percent)
    return stored(connected(first.unionByName(rest)), "set-roots")


def _ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return stored(pairs.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "candidate-pairs")


def _sketches(sets: pa.Array) -> pa.Array:
    """One bit for each of 64 * ``SKETCH_WORDS`` parts of the domain: whether it holds an odd number of the set's shingles."""
    parts = 64 * SKETCH_WORDS
    lengths = sets.value_lengths().fill_null(0).to_numpy()
    place = (words.mix(sets.flatten().to_numpy().view(np.uint64), 21) % np.uint64(parts)).astype(np.int64)
    counts = np.bincount(np.repeat(np.arange(len(sets)), lengths) * parts + place, minlength=len(sets) * parts)
    packed = np.packbits((counts & 1).astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * SKETCH_WORDS, pa.array(packed))


def similar_components(
    docs: DataFrame, size: int = 5, percent: int = 80, filter_bits: int | None = None
) -> DataFrame:
    """``docs`` with ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over similar documents.

    Two documents are linked when ``percent`` of the union of their sets of
    ``size``-word shingles, or more, lies in both.  Words are runs of anything but
    ASCII white space, with A-Z in lower case.  A text with fewer words has one
    shingle; one without words, or null, has none and is linked with nothing.  A row
    without a ``doc_id`` joins its component but cannot name it.  Repeated rows are
    equal documents.  Columns named like the two results are replaced.

    Sets are told apart by a 64-bit hash, so among ten billion different texts a few
    pairs may be taken for equal by chance.  ``filter_bits`` sets the size of the
    Bloom filter of repeated shingles, a power of two; by default it follows the texts.
    """
    with temporary_tables(docs.sparkSession, "components"), short_lived_shuffles(docs.sparkSession):
        named = stored(_components(docs, size, percent, filter_bits or repeat_filter.bits_for(docs)), "components")
    # The hash is a column of its own, so that texts the caller does not select are not shuffled.
    hashed = docs.withColumn("_own", F.xxhash64("text"))
    joined = hashed.join(named, hashed["doc_id"].eqNullSafe(named["_id"]) & (hashed["_own"] == named["_body"]), "left")
    return put(joined, n_shingles=F.col("_n"), component_id=F.col("_component")).drop("_own", "_id", "_body", "_n", "_component")


def _components(docs: DataFrame, size: int, percent: int, filter_bits: int) -> DataFrame:
    """(_id, _body, _n, _component) of each different document."""
    sets = _sets(docs, size, percent, filter_bits)
    possible = sets.where("shingles is not null")
    owners = possible.groupBy("set_id").agg(F.min(F.struct("doc_id", "body")).alias("owner"))
    owner_hashes = owners.select(F.xxhash64("set_id", "owner.doc_id", "owner.body"))
    holders = possible.select("set_id", "shingles", F.xxhash64("set_id", "doc_id", "body").alias("holder"))
    chosen = repeat_filter.of_column(owner_hashes, filter_bits // 4)
    with temporary_tables(docs.sparkSession, "set-roots"):
        roots = _links(holders, chosen, percent)
    members = sets.drop("shingles").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    members = stored(members.withColumn("root", F.coalesce("root", "set_id")), "members")
    names = stored(members.groupBy("root").agg(F.min("doc_id").alias("component_id")), "component-names")
    return members.join(names, "root", "left").select(
        F.col("doc_id").alias("_id"), F.col("body").alias("_body"), F.col("n_shingles").alias("_n"),
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("_component"),
    ).distinct()


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its shingle set and the group of near copies it belongs to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return similar_components(docs).select("doc_id", "n_shingles", "component_id")

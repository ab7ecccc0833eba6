"""Find documents that look unlike ordinary prose, from simple statistics.

Fixed rules reject texts that are very short or mostly repeat themselves.  The
rest are judged by an isolation forest over the same statistics: random splits
separate unusual documents from the others after few steps.  Every document that
passes the fixed rules helps to grow a tree.  The path length that still counts as
ordinary is calibrated on all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import words
from lakeferry.llm.tables import put, stored, table

TREES = 100
#: Rows of each tree in a small corpus, about, where a document grows several trees; in a larger one it grows one.
TREE_ROWS = 256
DEPTH = 8
#: Share of good labelled documents that the calibration may give up.
LOST = 0.005
FEATURES = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_LINE = np.arange(256) != 0x0A


def _earlier(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its owner had it before, and whether its owner has it more than once."""
    order = np.lexsort((np.arange(len(values)), values, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (values[order][1:] == values[order][:-1])
    before, often = np.zeros(len(values), bool), np.zeros(len(values), bool)
    before[order[1:][same]] = True
    often[order[1:][same]] = often[order[:-1][same]] = True
    return before, often


def _statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    text, lines = words.split(data, offsets), words.split(data, offsets, _LINE)
    per_text = lambda flags, owner: np.bincount(owner[flags], minlength=text.texts)
    in_words = np.append(0, np.cumsum(words.NOT_SPACE[data] & (data & 0xC0 != 0x80)))
    symbols = np.append(0, np.cumsum(_SYMBOL[data]))
    starts = np.append(text.starts, len(data))
    with_word = starts[np.searchsorted(text.starts, lines.starts)] < lines.ends
    repeated, _ = _earlier(lines.text_of, words.hashes(lines))
    valid = words.within(text, 3)
    _, often = _earlier(np.where(valid, text.text_of[: len(valid)], -1), words.runs(words.hashes(text), 3))
    twice = words.covered(often & valid, 3, len(text.starts))
    return [
        np.diff(text.first), np.diff(in_words[offsets]), np.diff(symbols[offsets]),
        per_text(repeated & with_word, lines.text_of), per_text(twice, text.text_of), np.diff(lines.first),
    ]


def _features(columns: list[np.ndarray]) -> np.ndarray:
    n, chars, symbols, dup_lines, repeats, lines = (c.astype(float) for c in columns)
    least = np.maximum(n, 1)
    return np.stack([np.log1p(n), chars / least, symbols / least, dup_lines / np.maximum(lines, 1), repeats / least], 1)


@dataclass
class Forest:
    """Complete binary trees in arrays; ``depth`` holds the path length of each leaf with the mean depth below it."""

    feature: np.ndarray
    cut: np.ndarray
    depth: np.ndarray

    def node(self, tree: np.ndarray | int, rows: np.ndarray, level: int = DEPTH) -> np.ndarray:
        """The node of ``tree`` (one for all rows, or one for each) that every row reaches at ``level``."""
        node = np.zeros(len(rows), np.int64)
        for _ in range(level):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), self.feature[tree, node]] >= self.cut[tree, node])
        return node

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.depth[tree, self.node(tree, rows)] for tree in range(TREES)) / TREES


def _below(n: int) -> float:
    """Mean depth of a random tree over n rows."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(rows: DataFrame, seed: int = 7) -> Forest:
    """Random splits of all ``rows`` (doc_id, statistics), which are dealt to the trees.

    Spark finds the range of every feature in each node, level by level; only these ranges
    reach the driver.  A node that cannot be split passes its rows on unchanged.
    """
    size = 2 ** (DEPTH + 1) - 1
    forest = Forest(np.zeros((TREES, size), np.int64), np.full((TREES, size), -np.inf), np.zeros((TREES, size)))
    each = min(TREES, -(-TREES * TREE_ROWS // max(1, rows.count())))
    first = F.pmod(F.xxhash64("doc_id", *STATISTICS), F.lit(TREES))
    trees = F.transform(F.sequence(F.lit(0), F.lit(each - 1)), lambda i: F.pmod(first + i * (TREES // each), F.lit(TREES)))
    dealt = rows.select(F.explode(trees).alias("tree"), *STATISTICS)
    draw, steps = np.random.default_rng(seed), np.zeros((TREES, size), np.int64)
    for level in range(DEPTH + 1):

        @F.arrow_udf("node int, features array<double>")
        def place(tree: pa.Array, *columns: pa.Array) -> pa.Array:
            features = _features([c.to_numpy() for c in columns])
            node = forest.node(tree.to_numpy(), features, level)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(features.reshape(-1)), features.shape[1])
            return pa.StructArray.from_arrays([pa.array(node.astype(np.int32)), lists.cast(pa.list_(pa.float64()))], ["node", "features"])

        placed = dealt.select("tree", place("tree", *STATISTICS).alias("at")).select("tree", "at.node", "at.features")
        ranges = [f(F.col("features")[i]) for f in (F.min, F.max) for i in range(FEATURES)]
        nodes = placed.groupBy("tree", "node").agg(F.count("*").alias("n"), F.array(*ranges).alias("ranges")).collect()
        for tree, node, n, found in sorted(map(tuple, nodes)):
            low, high = np.array(found).reshape(2, FEATURES)
            useful = np.flatnonzero(high > low)
            if level == DEPTH:
                forest.depth[tree, node] = steps[tree, node] + _below(n)
            elif len(useful):
                forest.feature[tree, node] = f = draw.choice(useful)
                forest.cut[tree, node] = high[f] - draw.random() * (high[f] - low[f])
                steps[tree, [2 * node + 1, 2 * node + 2]] = steps[tree, node] + 1
            else:  # the cut below every value sends all rows to the right
                steps[tree, 2 * node + 2] = steps[tree, node]
    return forest


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, statistics, base_failed, path_length, kept) for every row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of them in three-word runs
    that the text repeats; null text has no words.  ``labels`` holds (doc_id, quality);
    without good labelled documents, only the base rules reject.  Repeated rows get equal results.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in words.slices(batch.column("text")):
                columns = [pa.array(c.astype(np.int64)) for c in _statistics(data, offsets)]
                ids = batch.column("doc_id")[row : row + len(columns[0])]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *STATISTICS])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS)
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, schema)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measured.withColumn("base_failed", failed), "text-statistics")
    forest = grow_forest(measured.where("not base_failed"))

    @F.arrow_udf("double")
    def path_length(*columns: pa.Array) -> pa.Array:
        return pa.array(forest.path_length(_features([c.to_numpy() for c in columns])))

    judged = stored(put(measured, path_length=path_length(*STATISTICS)), "path-lengths")
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    known = judged.where("not base_failed").join(good, "doc_id", "left_semi").select("path_length")
    least = known.orderBy("path_length").offset(int(known.count() * LOST)).first()
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= F.lit(least[0] if least else 0.0)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its statistics, whether the base rules reject it, and whether it is kept in the end."""
    judged = judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length"
    )

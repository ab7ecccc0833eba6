"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept, and all but the last return
the same columns.  ``run`` stores every stage's result in the shared folder, so a
stage that fails can be repeated alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import decontamination, jaccard_join, language_id, line_dedup, packing
from lakeferry.llm.tables import stored, table, without_repeated_rows


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that no mixture of the known languages explains; without labels no language is known."""
    languages, model = language_id.trigram_model(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = language_id.least_likelihood(docs, languages, model)
    found = language_id.identify_languages(docs, languages, model)
    return found.where(F.col("likelihood") >= least).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that three documents or more share, but for one copy; null texts stay null.  ``n_chars`` follows, if there."""
    cleaned = line_dedup.drop_repeated_lines(docs).select(*docs.columns)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once; rows without an id and empty texts stay."""
    grouped = jaccard_join.similar_components(without_repeated_rows(docs))
    return grouped.where("doc_id is null or doc_id = component_id").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item; null and empty texts hold none."""
    marked = decontamination.mark_contaminated(docs, table(spark, sf_dir, "benchmark"))
    return marked.where("not contaminated").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in training sequences of 2048 tokens; a null or empty text is its end mark alone."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Which ledger entries still stand after reversals that may themselves be reversed.

An entry stands unless a standing reversal points at it, so the answer for an entry
depends on everything above it in its chain.  Following chains link by link would take as
many joins as the longest has links.  Here each round also shortens them: an entry whose
answer depends on a single open reversal is skipped by those that depend on it, which then
look one, two, four, ... links further.  Rounds grow with the logarithm of the number of
reversals, and every round works only on what is still open.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry import storage


def reversal_links(entries: DataFrame, by: str) -> DataFrame:
    """``by``, ``target`` and ``source`` of every reversal of an existing entry, repeated rows once.

    A reversal is posted and names an earlier entry of the same ``by`` group.
    """
    links = entries.where((F.col("status") == "posted") & (F.col("reversal_of") < F.col("entry_id"))).select(
        by, F.col("reversal_of").alias("target"), F.col("entry_id").alias("source")
    )
    return links.distinct().join(entries.select(by, F.col("entry_id").alias("target")), [by, "target"], "left_semi")


def settle_reversals(entries: DataFrame, by: str = "db_name") -> DataFrame:
    """``by``, ``entry_id``, ``reversals`` and ``stands`` of every entry that a reversal points at.

    ``entries`` has ``entry_id``, ``reversal_of`` and ``status``; ids are unique within ``by``.
    ``reversals`` counts those that point at the entry, standing or not.
    """
    storage.shared_dir(entries.sparkSession)
    links = reversal_links(entries, by).checkpoint()
    # A link says: the target falls if the source stands (``flipped``: if it does not).
    pending = links.withColumn("flipped", F.lit(False))
    targets = links.select(by, F.col("target").alias("source"))
    news = links.select(by, "source").join(targets, [by, "source"], "left_anti").withColumn("stands", F.lit(True))
    settled = []
    while not pending.isEmpty():
        known = pending.join(news, [by, "source"], "left").withColumn("falls", F.col("stands") != F.col("flipped")).drop("stands")
        is_open = F.col("falls").isNull()
        state = known.groupBy(by, "target").agg(
            F.coalesce(F.bool_or("falls"), F.lit(False)).alias("fallen"),
            F.count_if(is_open).alias("open"),
            F.max(F.when(is_open, F.struct("source", "flipped"))).alias("only"),
        ).checkpoint()
        done = F.col("fallen") | (F.col("open") == 0)
        news = state.where(done).select(by, F.col("target").alias("source"), (~F.col("fallen")).alias("stands"))
        settled.append(news)
        left = known.where(is_open).drop("falls").join(state.where(done).select(by, "target"), [by, "target"], "left_anti")
        # Where a source stands exactly if one other does not (or does), look at that one instead.
        single = state.where(~done & (F.col("open") == 1)).select(by, F.col("target").alias("source"), "only")
        pending = left.join(single, [by, "source"], "left").select(
            by,
            "target",
            F.coalesce("only.source", "source").alias("source"),
            F.when(F.col("only").isNull(), F.col("flipped")).otherwise(F.col("flipped") == F.col("only.flipped")).alias("flipped"),
        ).checkpoint()
    counts = links.groupBy(by, F.col("target").alias("entry_id")).agg(F.count(F.lit(1)).alias("reversals"))
    if not settled:
        return counts.withColumn("stands", F.lit(True))
    answers = reduce(DataFrame.unionAll, settled).withColumnRenamed("source", "entry_id")
    return counts.join(answers, [by, "entry_id"])

"""Connected components of a link table, by distributed large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Connect the larger (or the smaller) neighbours of every node to the smallest node around it.

    Only minima are grouped; the neighbours meet them in a join, which Spark
    splits where one node has very many.
    """
    if large:
        links = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = links.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
    joined = links.join(stored(least, "star-minima"), "high")
    if large:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            joined.select("high", F.col("least").alias("low"))
        )
    return moved.where("high > low").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (high, low): root is the smallest node of its component.

    Needs a number of steps near the logarithm of the longest path; each step is
    stored, so a lost executor costs one step at most.  Links of a node with itself
    are ignored.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    links = links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).where("high > low")
    links = stored(links.distinct(), "links")
    before, now = None, state(links)
    while now != before and now[0]:
        links = stored(_star(_star(links, large=True), large=False), "links")
        before, now = now, state(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )

"""Planning parallel reads of a split column, and finding its hot values.

Every plan here is computed from aggregates (bounds, approximate quantiles,
per-value counts); only boundaries — a few rows per range — reach the
driver, never table rows.  Row counts per planned range are exact.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_plan(df: DataFrame, column: str, n: int, by: str) -> DataFrame:
    """Per ``by`` group: ``n`` equal-width ranges of ``column`` and their row counts.

    stride = ceil((max - min + 1) / n); range i covers [min + (i-1)·stride,
    min + i·stride).  The first range also holds NULL and smaller values, the
    last range larger ones; empty ranges are listed with 0.
    """
    c = F.col(column)
    bounds = df.groupBy(by).agg(F.min(c).alias("__lo"), F.max(c).alias("__hi")).withColumn(
        "__stride",
        F.greatest(F.lit(1), F.ceil((F.col("__hi") - F.col("__lo") + 1) / F.lit(n))).cast("bigint"),
    )
    rows = df.select(by, column).join(bounds, [by])
    idx = F.when(c.isNull(), 1).otherwise(
        F.least(F.lit(n), F.greatest(F.lit(1), F.floor((c - F.col("__lo")) / F.col("__stride")) + 1))
    )
    counts = rows.groupBy(by, idx.cast("int").alias("split")).agg(F.count(F.lit(1)).alias("row_count"))
    grid = bounds.where(F.col("__lo").isNotNull()).select(
        by, "__lo", "__stride", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("split")
    )
    return grid.join(counts, [by, "split"], "left").select(
        by,
        "split",
        (F.col("__lo") + (F.col("split") - 1) * F.col("__stride")).cast("bigint").alias("lower"),
        (F.col("__lo") + F.col("split") * F.col("__stride")).cast("bigint").alias("upper"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
    )


def quantile_boundaries(df: DataFrame, column: str, n: int, accuracy: int = 100_000) -> list:
    """``n - 1`` boundaries from approximate quantiles (rank error about 1/accuracy)."""
    probs = [i / n for i in range(1, n)]
    row = df.agg(F.percentile_approx(F.col(column), probs, accuracy).alias("q")).first()
    return list(row["q"] or [])


def ranges_by_boundaries(df: DataFrame, column: str, cuts: list) -> DataFrame:
    """Exact row counts of the ranges cut at ``cuts``: (-inf, c1) + NULL, [c1, c2), ..., [ck, +inf)."""
    spark = df.sparkSession
    c = F.col(column)
    typ = df.schema[column].dataType.simpleString()
    idx = reduce(lambda acc, b: acc + (c >= F.lit(b)).cast("int"), cuts, F.lit(1))
    counts = df.groupBy(F.when(c.isNull(), 1).otherwise(idx).alias("split")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    n = len(cuts) + 1
    plan = spark.createDataFrame(
        [(i, cuts[i - 2] if i > 1 else None, cuts[i - 1] if i < n else None) for i in range(1, n + 1)],
        f"split int, lower {typ}, upper {typ}",
    )
    return plan.join(counts, "split", "left").select(
        "split", "lower", "upper", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def quantile_plan(df: DataFrame, column: str, n: int) -> DataFrame:
    """``n`` ranges with similar row counts for a skewed column; a hot value may fill several."""
    return ranges_by_boundaries(df, column, quantile_boundaries(df, column, n))


def _halves(lo: int, hi: int) -> list[tuple[int, int]]:
    m = (lo + hi) // 2
    return [(lo, m), (m + 1, hi)]


def halving_plan(df: DataFrame, column: str, parts: int = 64) -> DataFrame:
    """Split [min, max] by repeated halving until each range holds at most
    ceil(N / parts) rows or a single value; empty ranges are dropped.

    The halving tree is fixed by the root range, so it is computed in one
    distributed pass: values are reduced to (value, count) pairs, each value
    walks down its path of halvings (m = floor((lo + hi) / 2), left when
    value <= m), rows are counted per tree node, and a node is a final range
    when it is small enough or holds one value while its parent was too
    large.  Only the root's bounds and size reach the driver.
    """
    c = F.col(column)
    counts = df.where(c.isNotNull()).groupBy(c.cast("bigint").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.agg(F.sum("n").alias("N"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if not top["N"]:
        return df.sparkSession.createDataFrame([], "lower bigint, upper bigint, row_count bigint")
    limit = math.ceil(top["N"] / parts)
    lo0, hi0 = int(top["lo"]), int(top["hi"])
    depth = (hi0 - lo0).bit_length() + 1

    def node(lo, hi):
        return F.struct(lo.cast("bigint").alias("lo"), hi.cast("bigint").alias("hi"))

    def step(path, _):
        last = F.element_at(path, -1)
        lo, hi = last["lo"], last["hi"]
        mid = F.shiftright(lo + hi, 1)
        nxt = F.when(lo == hi, last).when(F.col("v") <= mid, node(lo, mid)).otherwise(node(mid + 1, hi))
        return F.concat(path, F.array(nxt))

    root = F.array(node(F.lit(lo0), F.lit(hi0)))
    walked = counts.withColumn("__path", F.aggregate(F.sequence(F.lit(1), F.lit(depth)), root, step))
    path = F.col("__path")
    entries = F.filter(
        F.transform(
            path,
            lambda x, i: F.struct(
                i.alias("d"),
                x["lo"].alias("lo"),
                x["hi"].alias("hi"),
                F.when(i > 0, F.element_at(path, i)["lo"]).alias("plo"),
                F.when(i > 0, F.element_at(path, i)["hi"]).alias("phi"),
            ),
        ),
        lambda e: e["plo"].isNull() | (e["plo"] < e["phi"]),
    )
    nodes = (
        walked.select(F.explode(entries).alias("e"), "n")
        .groupBy("e.d", "e.lo", "e.hi", "e.plo", "e.phi")
        .agg(F.sum("n").alias("cnt"))
    )
    parents = nodes.select((F.col("d") + 1).alias("d"), F.col("lo").alias("plo"), F.col("hi").alias("phi"), F.col("cnt").alias("pcnt"))
    joined = nodes.join(parents, ["d", "plo", "phi"], "left")
    final = joined.where(
        (F.col("cnt") > 0)
        & ((F.col("cnt") <= limit) | (F.col("lo") == F.col("hi")))
        & ((F.col("d") == 0) | (F.col("pcnt") > limit))
    )
    return final.select(F.col("lo").alias("lower"), F.col("hi").alias("upper"), F.col("cnt").cast("bigint").alias("row_count"))


def hot_values(df: DataFrame, column: str, by: str, min_share: float = 0.015) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of their group's non-null rows.

    Shares are exact: per-value counts are a map-side combined aggregate, so a
    hot value is summed inside each task before the shuffle.
    """
    c = F.col(column)
    per_value = df.where(c.isNotNull()).groupBy(by, column).agg(F.count(F.lit(1)).alias("__n"))
    totals = per_value.groupBy(by).agg(F.sum("__n").alias("__t"))
    shares = per_value.join(totals, [by]).withColumn(
        "share_estimate", F.col("__n").cast("double") / F.col("__t").cast("double")
    )
    return shares.where(F.col("share_estimate") >= min_share).select(by, column, "share_estimate")


def approx_distinct(df: DataFrame, columns: list[str], by: str, lg_size: int = 12) -> DataFrame:
    """Approximate distinct non-null values per group and column, in one pass.

    A theta sketch keeps up to ``2 ** lg_size`` hashes of values, compared by their canonical
    text.  Counts below that are exact; beyond it the standard error is 1 / sqrt(2 ** lg_size), 1.6%.
    """
    # Sketches skip empty text, so every value gets a letter in front.
    sketch = lambda c: F.theta_sketch_agg(F.concat(F.lit("v"), F.col(c).cast("string")), lg_size)
    wide = df.groupBy(by).agg(*[F.theta_sketch_estimate(sketch(c)).alias(f"n_{i}") for i, c in enumerate(columns)])
    counts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("estimate")) for i, c in enumerate(columns)])
    return wide.select(by, F.inline(counts))


def approx_percentiles(df: DataFrame, value: str, by: list[str], probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group (rank error about 1/accuracy) and the exact count.

    Each result is a value of the group.  The sketch has bounded memory, so a
    group holding a third of the table is no harder than a small one.
    """
    v = F.col(value)
    names = [f"p{round(p * 100)}" for p in probs]
    agg = df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(v, list(probs), accuracy).alias("__q")
    )
    return agg.select(*by, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])

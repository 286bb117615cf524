"""Approximate answers that stay cheap at any scale: mergeable distinct-count
sketches, rank-bounded quantiles, heavy hitters and seeded sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hash buckets for seeded sampling; a fraction is kept to 1 / SAMPLE_BUCKETS.
SAMPLE_BUCKETS = 1_000_000


def bernoulli_keep(key: str, fraction: float, seed: int) -> Column:
    """True for a row kept by a seeded Bernoulli draw on ``key``: the same key
    always gets the same draw, independent of partitioning and order."""
    threshold = int(round(fraction * SAMPLE_BUCKETS))
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(SAMPLE_BUCKETS)) < threshold


def distinct_sketch(col: str, lg_k: int = 14) -> Column:
    """A HyperLogLog sketch of the distinct values of col, as binary.

    Sketches of two groups merge with ``hll_union`` into a sketch of their
    union. With lg_k = 14 the relative standard error is about 0.8%, and
    small sets are counted exactly.
    """
    return F.hll_sketch_agg(F.col(col), lg_k)


def sketch_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch).cast("double")


def merge_sketches(a: Column, b: Column) -> Column:
    return F.hll_union(a, b)


def quantiles(col: str, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles whose rank error is at most n / accuracy."""
    return F.percentile_approx(F.col(col), probabilities, accuracy)


def heavy_hitters(df: DataFrame, col: str, min_share: float, slack: float) -> DataFrame:
    """Values of col on at least ``min_share`` of the non-NULL rows.

    A mergeable frequent-items summary (Misra-Gries, bounded at about
    1 / (min_share - slack) counters per task) proposes candidates: every
    value above ``min_share - slack`` is among them. Only those candidates,
    a bounded set, are then counted exactly in one more distributed pass, so
    no per-value count of the whole column is ever built. Returns
    (col, rows, share).
    """
    rows = df.where(F.col(col).isNotNull()).select(col)
    support = max(min_share - slack, 1e-6)
    candidates = rows.stat.freqItems([col], support).first()[0]
    candidates = [c for c in candidates if c is not None]
    total = rows.count()
    if total == 0 or not candidates:
        return rows.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).withColumn("share", F.lit(0.0)).limit(0)
    counted = rows.where(F.col(col).isin(candidates)).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return counted.withColumn("share", F.col("rows") / F.lit(float(total))).where(F.col("share") >= min_share)

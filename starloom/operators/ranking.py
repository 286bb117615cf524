"""Ranks and running sums that stay distributed when groups are huge.

A window without a partition key, or over one hot key, runs in a single task.
These helpers split the work into buckets, aggregate each bucket in parallel
and carry per-bucket offsets, so no task sees more than one bucket's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import shared_dir


def count_strictly_below(
    df: DataFrame,
    value: str,
    out: str,
    buckets: int = 64,
    descending: bool = False,
    total_out: str | None = None,
) -> DataFrame:
    """Add ``out``: how many rows of df have a strictly smaller ``value``
    (strictly larger when ``descending``). NULL values get NULL. With
    ``total_out``, also add the number of rows with a non-NULL value.

    Equal values are first counted together (a partial aggregate, so a value
    shared by a third of all rows is one row after the map side), then the
    distinct values are range-bucketed by approximate quantiles; bucket totals
    give each bucket's offset and a window inside each bucket gives the rest.
    """
    # The value keeps its type: large keys that a double can't tell apart must
    # not share a rank.
    keyed = df.withColumn("_rank_value", -F.col(value) if descending else F.col(value))
    counts = keyed.where(F.col("_rank_value").isNotNull()).groupBy("_rank_value").agg(F.count(F.lit(1)).alias("_n"))
    # The distinct values are read twice (quantiles, then counts); keep them
    # in the shared checkpoint folder rather than recompute the input.
    shared_dir(df.sparkSession)
    counts = counts.checkpoint()
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(counts.approxQuantile("_rank_value", probabilities, 0.001))) if buckets > 1 else []
    bucket = F.lit(0)
    for cut in cuts:
        bucket = bucket + F.when(F.col("_rank_value") > F.lit(cut), 1).otherwise(0)
    counts = counts.withColumn("_bucket", bucket)
    totals = counts.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: this window is over at most ``buckets`` rows.
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bucket_n").over(Window.partitionBy()).alias("_all"),
    )
    inside = Window.partitionBy("_bucket").orderBy("_rank_value").rowsBetween(Window.unboundedPreceding, -1)
    below = (
        counts.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        .join(offsets, "_bucket")
        .select(
            "_rank_value",
            (F.col("_offset") + F.col("_inside")).cast("bigint").alias(out),
            F.col("_all").cast("bigint").alias("_all"),
        )
    )
    joined = keyed.join(below, "_rank_value", "left").drop("_rank_value")
    return joined.withColumnRenamed("_all", total_out) if total_out else joined.drop("_all")


def running_totals(
    df: DataFrame,
    key: str,
    order: list[str],
    bucket: str,
    amount: str,
    seq_out: str,
    total_out: str,
) -> DataFrame:
    """Per ``key``, in ``order``: a 1-based sequence number and the running
    sum of ``amount`` up to and including each row.

    Rows are split by ``bucket`` (a column that grows with ``order``, such as
    the month of a date), so a key with millions of rows is spread over as
    many tasks as it has buckets. Each bucket's count and sum before it come
    from a small per-(key, bucket) aggregate.
    """
    per_bucket = df.groupBy(key, bucket).agg(F.count(F.lit(1)).alias("_bn"), F.sum(amount).alias("_bs"))
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        key,
        bucket,
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_n_before"),
        F.sum("_bs").over(earlier).alias("_s_before"),
    )
    inside = Window.partitionBy(key, bucket).orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumns({"_seq": F.row_number().over(inside), "_sum": F.sum(amount).over(upto)})
    return (
        local.join(per_bucket, [key, bucket])
        .withColumn(seq_out, (F.col("_n_before") + F.col("_seq")).cast("int"))
        .withColumn(total_out, F.col("_sum") + F.coalesce(F.col("_s_before"), F.lit(0)))
        .drop("_bn", "_bs", "_n_before", "_s_before", "_seq", "_sum")
    )

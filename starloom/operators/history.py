"""Slowly changing history of an entity rebuilt from its drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import batch_date


def version_history(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """One row per version of ``values`` per key, from dated drops.

    Per key and batch date one row is taken (the least by ``values``, NULLs
    last, then source_file). Walking the dates in order, a version starts
    whenever the values differ from the previous date's (NULL equal to NULL);
    a value that comes back after a change is a new version. Returns key,
    version, the values, valid_from, valid_to (the day before the next
    version starts, NULL for the last) and is_current.

    Windows run per key over one row per batch date, so their size follows
    the number of drops, not the number of rows.
    """
    values = list(values)
    dated = df.where(F.col(key).isNotNull()).withColumn("_batch", batch_date("source_file"))
    pick = Window.partitionBy(key, "_batch").orderBy(
        *[F.col(v).asc_nulls_last() for v in values], F.col("source_file").asc_nulls_last()
    )
    daily = dated.withColumn("_r", F.row_number().over(pick)).where("_r = 1").drop("_r")
    walk = Window.partitionBy(key).orderBy(F.col("_batch").asc_nulls_first())
    same = None
    for v in values:
        eq = F.col(v).eqNullSafe(F.lag(v).over(walk))
        same = eq if same is None else same & eq
    first = F.row_number().over(walk) == 1
    changed = F.when(first, 1).when(same, 0).otherwise(1)
    flagged = daily.withColumn("_changed", changed)
    upto = walk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versioned = flagged.withColumn("version", F.sum("_changed").over(upto).cast("int"))
    starts = versioned.where(F.col("_changed") == 1).select(key, "version", *values, F.col("_batch").alias("valid_from"))
    nxt = Window.partitionBy(key).orderBy("version")
    return starts.select(
        key,
        "version",
        *values,
        "valid_from",
        F.date_sub(F.lead("valid_from").over(nxt), 1).alias("valid_to"),
        F.lead("version").over(nxt).isNull().alias("is_current"),
    )

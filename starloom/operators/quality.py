"""Validity rules, quarantine splits and declared key tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A check is (reason, failing condition); checks run in order and the first
# failing one names the reason. A condition that evaluates to NULL fails.
Check = tuple[str, Column]


def order_checks() -> list[Check]:
    """The source's validity rule for orders; a total of exactly 0 is clean."""
    return [
        ("missing_customer", F.col("customer_id").isNull()),
        ("missing_amount", F.col("total_amount").isNull()),
        ("negative_amount", F.col("total_amount") < 0),
    ]


def item_checks() -> list[Check]:
    return [("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0))]


def payment_checks() -> list[Check]:
    """A zero payment is as invalid as a negative one."""
    return [("bad_amount", F.col("payment_amount").isNull() | (F.col("payment_amount") <= 0))]


ENTITY_CHECKS = {"orders": order_checks, "order_items": item_checks, "payments": payment_checks}


def first_failure(checks: Sequence[Check]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    reason = None
    for name, failing in reversed(list(checks)):
        cond = F.coalesce(failing, F.lit(True))
        reason = F.when(cond, F.lit(name)) if reason is None else F.when(cond, F.lit(name)).otherwise(reason)
    return reason if reason is not None else F.lit(None).cast("string")


def fails_any(checks: Sequence[Check]) -> Column:
    return first_failure(checks).isNotNull()


def quarantine(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``reason`` (first failing check) and ``quarantined``."""
    return df.withColumn("reason", first_failure(checks)).withColumn("quarantined", F.col("reason").isNotNull())


def split_clean_dirty(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, DataFrame]:
    """Send each row to exactly one side."""
    flagged = quarantine(df, checks)
    return flagged.where(~F.col("quarantined")), flagged.where(F.col("quarantined"))


def keep_children_of(child: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """Child rows whose key is among the parent keys."""
    return child.join(parent_keys.select(key).distinct(), key, "left_semi")


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value occurring more than once, with its count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """The rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def key_tests(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """unique and not_null on each table's key, one grouped pass per table.

    Returns one row per table, column and test: failures (for unique, the
    distinct non-NULL values held more than once; for not_null, the NULL
    rows) and passed. A failure is reported, never raised.
    """
    parts = []
    for table, (df, col) in tables.items():
        per_value = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        summary = per_value.agg(
            F.count(F.when(F.col("_v").isNotNull() & (F.col("_n") > 1), 1)).alias("unique"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).alias("not_null"),
        )
        parts.append(
            summary.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.explode(
                    F.array(
                        F.struct(F.lit("unique").alias("test"), F.col("unique").cast("bigint").alias("failures")),
                        F.struct(F.lit("not_null").alias("test"), F.col("not_null").cast("bigint").alias("failures")),
                    )
                ).alias("_t"),
            ).select("table_name", "column_name", "_t.test", "_t.failures")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)

"""Market-basket analysis over valid orders.

A basket is the set of distinct products (product 0, a filled NULL, left out)
on the positive-quantity silver lines of one valid order; only non-empty
baskets count. Frequent itemsets come from Spark's parallel FP-growth, which
splits the mining by item across tasks and never lists every pair of every
basket; rules and pair counts are derived from the itemsets with joins.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.silver import Silver, sold_lines
from starloom.session import shared_dir


def baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """(order_id, items): the non-empty baskets."""
    silver = Silver(spark, source_dir)
    lines = sold_lines(silver.orders, silver.order_items).where(F.col("product_id") != 0)
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def frequent_itemset_counts(basket_df: DataFrame, min_count: int) -> DataFrame:
    """(items sorted ascending, count) for every itemset in at least
    ``min_count`` baskets; complete, so every subset of a listed set is listed."""
    total = basket_df.count()
    if total == 0:
        return basket_df.sparkSession.createDataFrame([], "items array<bigint>, count bigint")
    # Half a basket below the threshold, so that rounding inside FP-growth
    # cannot lift its own cut-off above min_count; the filter below is exact.
    support = (min_count - 0.5) / total
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(basket_df)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("count")).where(
        F.col("count") >= min_count
    )


def _itemsets(spark: SparkSession, source_dir: str, min_share: float):
    shared_dir(spark)
    basket_df = baskets(spark, source_dir).select("items").checkpoint()
    n = basket_df.count()
    min_count = max(1, int(-(-min_share * n // 1))) if n else 1
    return frequent_itemset_counts(basket_df, min_count), n


def frequent_itemsets(spark: SparkSession, source_dir: str, min_share: float = 0.005) -> DataFrame:
    """All product sets in at least 0.5% of baskets: items, size, count, support."""
    sets, n = _itemsets(spark, source_dir, min_share)
    return sets.select(
        "items",
        F.size("items").cast("int").alias("size"),
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.lit(float(max(n, 1)))).alias("support"),
    )


def rules_from_itemsets(sets: DataFrame, n: int, min_confidence: float) -> DataFrame:
    """Rules X -> y for each frequent set S of size >= 2 and y in S, X = S - y,
    with confidence count(S) / count(X) and lift confidence / (count(y) / n)."""
    big = sets.where(F.size("items") >= 2)
    split = big.select(
        "items", F.col("count").alias("set_count"), F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_sort(F.array_remove("items", F.col("consequent"))))
    heads = sets.select(F.col("items").alias("antecedent"), F.col("count").alias("antecedent_count"))
    singles = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("count").alias("consequent_count")
    )
    rules = split.join(heads, "antecedent").join(singles, "consequent")
    confidence = F.col("set_count") / F.col("antecedent_count")
    return (
        rules.withColumn("confidence", confidence)
        .where(F.col("confidence") >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            F.col("set_count").cast("bigint").alias("count"),
            (F.col("set_count") / F.lit(float(n))).alias("support"),
            "confidence",
            (F.col("confidence") / (F.col("consequent_count") / F.lit(float(n)))).alias("lift"),
        )
    )


def association_rules(
    spark: SparkSession, source_dir: str, min_share: float = 0.005, min_confidence: float = 0.1
) -> DataFrame:
    """'Basket holds X, so it also holds y' rules from the frequent itemsets."""
    sets, n = _itemsets(spark, source_dir, min_share)
    if n == 0:
        return spark.createDataFrame(
            [], "antecedent array<bigint>, consequent bigint, count bigint, support double, confidence double, lift double"
        )
    return rules_from_itemsets(sets, n, min_confidence)


def basket_pair_counts(spark: SparkSession, source_dir: str, min_orders: int = 10) -> DataFrame:
    """Pairs of different products held together by at least 10 baskets: each
    basket's products are joined to themselves on the order."""
    shared_dir(spark)
    basket_df = baskets(spark, source_dir).checkpoint()
    n = basket_df.count()
    lines = basket_df.where(F.size("items") > 1).select("order_id", F.explode("items").alias("product_a"))
    others = lines.withColumnRenamed("product_a", "product_b")
    counts = lines.join(others, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counts.where(F.col("orders") >= min_orders).withColumn("share", F.col("orders") / F.lit(float(max(n, 1))))

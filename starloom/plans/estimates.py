"""Approximate analytics: answers with a stated error bound that cost far
less than the exact ones at scale, and whose partial results merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.contracts import MONEY
from starloom.functions.columns import month_text
from starloom.operators.sketches import bernoulli_keep, distinct_sketch, heavy_hitters, quantiles, sketch_estimate
from starloom.plans.silver import Silver, valid_orders
from starloom.sources.drops import read_drops
from starloom.contracts import ORDER_ITEMS


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """One distinct-buyer sketch per order date; sketches of several days
    merge into a sketch of their union (see operators.sketches)."""
    return orders.groupBy("order_date").agg(distinct_sketch("customer_id").alias("customers_sketch"))


def approx_distinct_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per order date, from mergeable sketches."""
    sketches = daily_customer_sketches(valid_orders(Silver(spark, source_dir).orders))
    return sketches.select("order_date", sketch_estimate(F.col("customers_sketch")).alias("customers_estimate"))


def approx_order_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of valid order totals per month, each
    within n / 10000 ranks of the exact one."""
    orders = valid_orders(Silver(spark, source_dir).orders)
    q = quantiles("total_amount", [0.5, 0.9, 0.99])
    return (
        orders.groupBy(month_text("order_date").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "order_month",
            "orders",
            F.col("_q")[0].cast(MONEY).alias("p50"),
            F.col("_q")[1].cast(MONEY).alias("p90"),
            F.col("_q")[2].cast(MONEY).alias("p99"),
        )
    )


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products on at least 1% of all raw order lines, found without counting
    every product."""
    lines = read_drops(spark, source_dir, ORDER_ITEMS)
    hitters = heavy_hitters(lines, "product_id", min_share, slack=0.001)
    return hitters.select("product_id", F.col("share").alias("share_estimate"))


def sampled_monthly_revenue(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Monthly revenue estimated from a Bernoulli sample of valid orders.

    Each order is kept with probability ``fraction`` by a seeded hash of its
    id, so a rerun keeps the same orders whatever the partitioning. The
    estimate scales the sampled sum by 1 / fraction.
    """
    orders = valid_orders(Silver(spark, source_dir).orders)
    kept = orders.where(bernoulli_keep("order_id", fraction, seed))
    return kept.groupBy(month_text("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("sampled_orders"),
        (F.sum("total_amount").cast("double") / F.lit(fraction)).alias("revenue_estimate"),
    )

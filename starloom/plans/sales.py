"""Revenue, product and payment analytics over the silver tables.

Lines counted for sales are silver order lines with a positive quantity whose
order is valid (see ``plans.silver.valid_orders``). Money sums are exact
decimals; ratios and averages are doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.contracts import MONEY_SUM
from starloom.functions.columns import month_text
from starloom.plans import gold
from starloom.plans.silver import Silver, sold_lines, valid_orders

AS_OF = "2024-12-31"


def _msum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY_SUM)


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order date: valid orders, distinct buyers, revenue and average order."""
    orders = valid_orders(Silver(spark, source_dir).orders)
    per_buyer = orders.groupBy("order_date", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_s")
    )
    return (
        per_buyer.groupBy("order_date")
        .agg(F.sum("_n").alias("orders"), F.count(F.lit(1)).alias("customers"), _msum("_s").alias("revenue"))
        .withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders"))
    )


def product_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, lines and revenue per product per order date."""
    silver = Silver(spark, source_dir)
    return (
        sold_lines(silver.orders, silver.order_items)
        .groupBy("product_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            _msum("item_total").alias("revenue"),
        )
    )


def _monthly_by_category(silver: Silver) -> DataFrame:
    """Revenue and units by month and category. Lines are summed by product
    first, so the join meets each product once a month, however often it sold."""
    per_product = (
        sold_lines(silver.orders, silver.order_items)
        .groupBy("product_id", month_text("order_date").alias("order_month"))
        .agg(_msum("item_total").alias("_revenue"), F.sum("quantity").alias("_units"))
    )
    return (
        per_product.join(silver.products.select("product_id", "category"), "product_id", "left")
        .groupBy(F.coalesce("category", F.lit("unknown")).alias("category"), "order_month")
        .agg(_msum("_revenue").alias("revenue"), F.sum("_units").alias("units"))
    )


def category_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per category with the previous calendar month's revenue
    (0 when it had no lines) and the growth rate."""
    monthly = _monthly_by_category(Silver(spark, source_dir)).drop("units")
    previous = monthly.select(
        "category",
        month_text(F.add_months(F.to_date(F.concat("order_month", F.lit("-01"))), 1)).alias("order_month"),
        F.col("revenue").alias("prev_revenue"),
    )
    zero = F.lit(0).cast(MONEY_SUM)
    prev = F.coalesce(F.col("prev_revenue"), zero)
    return monthly.join(previous, ["category", "order_month"], "left").select(
        "category",
        "order_month",
        "revenue",
        prev.cast(MONEY_SUM).alias("prev_revenue"),
        F.when(prev > 0, (F.col("revenue") - prev).cast("double") / prev.cast("double")).alias("growth"),
    )


def monthly_category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units by month and category, with month subtotals (level 1)
    and a grand total (level 2)."""
    monthly = _monthly_by_category(Silver(spark, source_dir))
    return (
        monthly.rollup("order_month", "category")
        .agg(
            _msum("revenue").alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
            F.grouping_id().alias("_gid"),
        )
        .select(
            F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias("level"),
            "order_month",
            "category",
            "revenue",
            "units",
        )
    )


def top_products_by_category(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue within each category (a top-k report)."""
    silver = Silver(spark, source_dir)
    per_product = (
        sold_lines(silver.orders, silver.order_items)
        .groupBy("product_id")
        .agg(_msum("item_total").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
        .join(silver.products.select("product_id", "category"), "product_id", "inner")
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("category", F.col("rank").cast("int"), "product_id", "revenue", "units")
    )


def item_price_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far paid unit prices stray from each product's list price."""
    silver = Silver(spark, source_dir)
    products = silver.products.where(F.col("price") > 0).select("product_id", F.col("price").alias("list_price"))
    # Each price paid for a product joins once, with its number of lines.
    paid = sold_lines(silver.orders, silver.order_items).groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("_n"))
    ratio = F.col("price").cast("double") / F.col("list_price").cast("double")
    return (
        paid.join(products, "product_id")
        .withColumn("_ratio", ratio)
        .groupBy("product_id", "list_price")
        .agg(
            F.sum("_n").alias("lines"),
            (F.sum(F.col("_ratio") * F.col("_n")) / F.sum(F.when(F.col("_ratio").isNotNull(), F.col("_n")))).alias("avg_ratio"),
            F.min("_ratio").alias("min_ratio"),
            F.max("_ratio").alias("max_ratio"),
            F.sum(F.when(F.col("price") < F.col("list_price"), F.col("_n")).otherwise(0)).alias("below_list"),
        )
    )


def revenue_by_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of valid orders by the calendar's year, month name and weekday;
    orders without a calendar row form the NULL group."""
    silver = Silver(spark, source_dir)
    dims = gold.dim_dates(silver.dates).where(F.col("date_key").isNotNull())
    per_day = (
        valid_orders(silver.orders)
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_s"))
    )
    matched = per_day.join(dims, per_day["order_date"] == dims["date_key"], "left")
    return matched.groupBy("year_number", "month_number", "day_of_week").agg(
        F.sum("_n").cast("bigint").alias("orders"), _msum("_s").alias("revenue")
    )


def _reconciled(silver: Silver) -> DataFrame:
    paid = (
        silver.payments.where(F.col("payment_amount") > 0)
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_amount").alias("_paid"))
    )
    zero = F.lit(0).cast(MONEY_SUM)
    df = valid_orders(silver.orders).join(paid, "order_id", "left")
    paid_sum = F.coalesce(F.col("_paid"), zero).cast(MONEY_SUM)
    status = (
        F.when(paid_sum == F.col("total_amount"), "paid")
        .when(paid_sum == 0, "unpaid")
        .when(paid_sum < F.col("total_amount"), "underpaid")
        .otherwise("overpaid")
    )
    return df.select(
        "order_id",
        "order_date",
        "total_amount",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        paid_sum.alias("paid"),
        status.alias("status"),
    )


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid order's total against its positive payments: paid, unpaid,
    underpaid or overpaid, compared exactly."""
    return _reconciled(Silver(spark, source_dir)).drop("order_date")


def unpaid_order_aging(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Outstanding balance of unpaid and underpaid orders by age bucket."""
    rec = _reconciled(Silver(spark, source_dir)).where(F.col("status").isin("unpaid", "underpaid"))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("order_date"))
    bucket = (
        F.when(age < 0, "future")
        .when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        rec.withColumn("age_bucket", bucket)
        .groupBy("status", "age_bucket")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("total_amount") - F.col("paid")).cast(MONEY_SUM).alias("outstanding"),
        )
    )


def _lines_per_order(silver: Silver) -> DataFrame:
    return (
        silver.order_items.where(F.col("quantity") > 0)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("item_total").alias("_total"),
            F.sum("quantity").alias("_units"),
        )
    )


def order_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid order's stated total against the sum of its positive lines."""
    silver = Silver(spark, source_dir)
    zero = F.lit(0).cast(MONEY_SUM)
    lines_total = F.coalesce(F.col("_total"), zero).cast(MONEY_SUM)
    return (
        valid_orders(silver.orders)
        .join(_lines_per_order(silver), "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            F.coalesce("_lines", F.lit(0)).cast("bigint").alias("lines"),
            lines_total.alias("lines_total"),
            (F.col("total_amount") - lines_total).cast(MONEY_SUM).alias("difference"),
        )
    )


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many valid orders have 0, 1, 2, ... positive-quantity lines."""
    silver = Silver(spark, source_dir)
    return (
        valid_orders(silver.orders)
        .join(_lines_per_order(silver), "order_id", "left")
        .groupBy(F.coalesce("_lines", F.lit(0)).cast("bigint").alias("lines"))
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"))
    )


def payment_delay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to payment by order month, over positive dated payments
    of valid orders."""
    silver = Silver(spark, source_dir)
    orders = valid_orders(silver.orders).select("order_id", "order_date")
    pays = silver.payments.where((F.col("payment_amount") > 0) & F.col("payment_date").isNotNull())
    delay = F.datediff("payment_date", "order_date")
    return (
        pays.join(orders, "order_id", "inner")
        .withColumn("_delay", delay)
        .groupBy(month_text("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.avg("_delay").alias("avg_delay"),
            F.max("_delay").cast("int").alias("max_delay"),
            F.count(F.when(F.col("_delay") < 0, 1)).alias("early_payments"),
        )
    )


def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-day orders and revenue for every day between the first
    and last valid order date, days without orders included.

    The daily table has one row per calendar day, so its size follows the
    date span, not the data volume; the day range itself is generated by
    ``spark.range`` on the executors.
    """
    orders = valid_orders(Silver(spark, source_dir).orders)
    daily = orders.groupBy(F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_s")
    )
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span is None or span["lo"] is None:
        return daily.select(
            "day",
            F.col("_n").alias("orders"),
            F.col("_s").cast(MONEY_SUM).alias("revenue"),
            F.col("_n").alias("orders_7d"),
            F.col("_s").cast(MONEY_SUM).alias("revenue_7d"),
        ).limit(0)
    days = (span["hi"] - span["lo"]).days + 1
    calendar = spark.range(days).select(F.date_add(F.lit(span["lo"]), F.col("id").cast("int")).alias("day"))
    zero = F.lit(0).cast(MONEY_SUM)
    filled = calendar.join(daily, "day", "left").select(
        "day",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("_s").cast(MONEY_SUM), zero).alias("revenue"),
        F.unix_date("day").alias("_d"),
    )
    week = Window.orderBy("_d").rangeBetween(-6, 0)
    return filled.select(
        "day",
        "orders",
        "revenue",
        F.sum("orders").over(week).cast("bigint").alias("orders_7d"),
        F.sum("revenue").over(week).cast(MONEY_SUM).alias("revenue_7d"),
    )

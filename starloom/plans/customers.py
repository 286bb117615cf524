"""Customer analytics over valid orders.

A valid order is a silver order with a known buyer (customer_id <> 0), a
non-negative total and a parsed order date. Every job takes the session and
the raw drop folder, builds the silver tables it needs lazily and returns one
DataFrame; customer rows are not required, so unknown ids and the shared
guest account appear like any buyer.

Per-customer sequences (running spend, gaps between orders) are split by
order date, so one very active account is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.contracts import MONEY_SUM
from starloom.functions.columns import month_text
from starloom.operators.graph import connected_components, star_edges
from starloom.operators.ranking import count_strictly_below, running_totals
from starloom.plans.layers import publish
from starloom.plans.silver import Silver, valid_orders
from starloom.session import shared_dir, stored

AS_OF = "2024-12-31"


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_orders(Silver(spark, source_dir).orders).select(
        "order_id", "order_date", "customer_id", "total_amount"
    )


def customer_summary(orders: DataFrame) -> DataFrame:
    """Per customer: orders, first and last order date, total and average spend."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_spent"),
    ).withColumn("avg_order_value", F.col("total_spent").cast("double") / F.col("orders"))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_summary(_valid(spark, source_dir))


def running_spend(orders: DataFrame) -> DataFrame:
    """Each order's sequence number and cumulative spend within its customer,
    ordered by order date then order id."""
    df = orders.withColumn("_day", F.col("order_date"))
    out = running_totals(
        df, "customer_id", ["order_id"], "_day", "total_amount", "order_seq", "running_total"
    )
    return out.select(
        "customer_id",
        "order_id",
        "order_date",
        "total_amount",
        "order_seq",
        F.col("running_total").cast(MONEY_SUM).alias("running_total"),
    )


def customer_running_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_spend(_valid(spark, source_dir))


def gap_stats(orders: DataFrame) -> DataFrame:
    """Days between consecutive orders per customer with two or more orders.

    Orders are counted by day first: n orders on one day have n - 1 gaps of 0,
    and a window then needs one row per customer and day.
    """
    days = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    return (
        days.withColumn("gap", gap)
        .groupBy("customer_id")
        .agg(
            (F.sum("_n") - 1).alias("gaps"),
            F.try_divide(F.coalesce(F.sum("gap"), F.lit(0)), F.sum("_n") - 1).alias("avg_gap_days"),
            F.when(F.max("_n") > 1, 0).otherwise(F.min("gap")).cast("int").alias("min_gap_days"),
            F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_gap_days"),
        )
        .where(F.col("gaps") > 0)
    )


def order_gap_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return gap_stats(_valid(spark, source_dir))


def top_customers_monthly(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` highest-spending customers of each month (a top-k report)."""
    spend = (
        _valid(spark, source_dir)
        .withColumn("order_month", month_text("order_date"))
        .groupBy("order_month", "customer_id")
        .agg(F.sum("total_amount").cast(MONEY_SUM).alias("spend"), F.count(F.lit(1)).alias("orders"))
    )
    w = Window.partitionBy("order_month").orderBy(F.col("spend").desc(), F.col("customer_id").asc())
    return (
        spend.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("order_month", F.col("rank").cast("int"), "customer_id", "spend", "orders")
    )


def new_vs_returning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order date, buyers and revenue of first-time versus returning customers."""
    orders = _valid(spark, source_dir)
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    per_day = (
        orders.groupBy("order_date", "customer_id")
        .agg(F.sum("total_amount").alias("_spend"))
        .join(first, "customer_id")
        .withColumn("_new", F.col("order_date") == F.col("_first"))
    )
    zero = F.lit(0).cast(MONEY_SUM)
    return per_day.groupBy("order_date").agg(
        F.count(F.when(F.col("_new"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("_new"), 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("_spend"))), zero).cast(MONEY_SUM).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col("_spend"))), zero).cast(MONEY_SUM).alias("returning_revenue"),
    )


def email_domain_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per email domain: the text after the last '@', NULL without one."""
    customers = Silver(spark, source_dir).customers
    domain = F.when(F.col("email").contains("@"), F.substring_index("email", "@", -1))
    return customers.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("customers"))


def active_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every day from the first valid order to the last: customers with an
    order in the trailing 30 days, and how many of them came and went."""
    return active_by_day(_valid(spark, source_dir))


def active_by_day(orders: DataFrame, days: int = 30) -> DataFrame:
    """Distinct customers active on each day, from their comings and goings.

    A customer comes with an order that follows no other within ``days`` days,
    and goes ``days`` days after one that none follows. Summing these per day
    gives the active customers without repeating an order for every day it
    counts for. The last windows are over one row per calendar day.
    """
    shared_dir(orders.sparkSession)
    active = orders.select("customer_id", F.col("order_date").alias("day")).distinct()
    own = Window.partitionBy("customer_id").orderBy("day")
    before, after = F.datediff("day", F.lag("day").over(own)), F.datediff(F.lead("day").over(own), "day")
    marked = active.select("day", (F.coalesce(before, F.lit(days + 1)) > days).alias("_comes"), (F.coalesce(after, F.lit(days + 1)) > days).alias("_goes"))
    per_day = marked.groupBy("day").agg(F.count_if("_comes").alias("_came"), F.count_if("_goes").alias("_left")).checkpoint()
    span = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    gone = per_day.select(F.date_add("day", days).alias("day"), "_left")
    flows = calendar.join(per_day.drop("_left"), "day", "left").join(gone, "day", "left").select(
        "day", F.coalesce("_came", F.lit(0)).alias("gained"), F.coalesce("_left", F.lit(0)).alias("lost")
    )
    active_now = F.sum(F.col("gained") - F.col("lost")).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return flows.select("day", active_now.alias("active"), "gained", "lost")


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the customers whose first valid order fell in a month, how many
    order again in each later month."""
    orders = _valid(spark, source_dir)
    active = orders.select("customer_id", F.trunc("order_date", "month").alias("_month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("_month").alias("_cohort"))
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "customer_id")
        .withColumn("month_offset", F.months_between("_month", "_cohort").cast("int"))
        .groupBy("_cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
        .join(sizes, "_cohort")
        .select(
            month_text("_cohort").alias("cohort"),
            "month_offset",
            "cohort_size",
            "active",
            (F.col("active") / F.col("cohort_size")).alias("retention"),
        )
    )


def repeat_purchase_rate(spark: SparkSession, source_dir: str, within_days: int = 90) -> DataFrame:
    """Share of customers whose second valid order follows the first within 90 days."""
    orders = _valid(spark, source_dir)
    w = Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    firsts = (
        orders.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= 2)
        .groupBy("customer_id")
        .agg(
            F.min(F.when(F.col("_n") == 1, F.col("order_date"))).alias("_first"),
            F.min(F.when(F.col("_n") == 2, F.col("order_date"))).alias("_second"),
        )
    )
    repeat = F.col("_second").isNotNull() & (F.datediff("_second", "_first") <= within_days)
    return (
        firsts.groupBy(month_text("_first").alias("first_month"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count(F.when(repeat, 1)).alias("repeaters"))
        .withColumn("rate", F.col("repeaters") / F.col("customers"))
    )


def rfm_scores(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5: 1 + floor(5 c / n), with
    c the number of customers with a strictly worse value."""
    per_customer = (
        _valid(spark, source_dir)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of).cast("date"), F.max("order_date")).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("total_amount").cast(MONEY_SUM).alias("monetary"),
        )
    )
    # Three ranks read the per-customer table; compute it once.
    shared_dir(spark)
    per_customer = per_customer.checkpoint()
    ranked = count_strictly_below(per_customer, "recency_days", "_r_worse", descending=True, total_out="_n")
    ranked = count_strictly_below(ranked, "frequency", "_f_worse")
    scored = count_strictly_below(ranked, "monetary", "_m_worse")

    def score(c: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / F.col("_n"))).cast("int")

    return scored.select(
        "customer_id",
        F.col("recency_days").cast("int"),
        "frequency",
        "monetary",
        score("_r_worse").alias("r_score"),
        score("_f_worse").alias("f_score"),
        score("_m_worse").alias("m_score"),
    )


def join_to_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from sign-up to first valid order, summarised by sign-up month."""
    silver = Silver(spark, source_dir)
    first = valid_orders(silver.orders).groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    joined = (
        silver.customers.where(F.col("join_date").isNotNull())
        .select("customer_id", "join_date")
        .join(first, "customer_id")
        .withColumn("_days", F.datediff("_first", "join_date"))
    )
    return joined.groupBy(month_text("join_date").alias("join_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("_days").alias("avg_days"),
        F.min("_days").cast("int").alias("min_days"),
        F.max("_days").cast("int").alias("max_days"),
        F.count(F.when(F.col("_days") < 0, 1)).alias("before_join"),
    )


def identity_links(customers: DataFrame) -> DataFrame:
    """Star edges between customers sharing a trimmed email (not 'na'), or a
    normalised full name (not 'na') with the same join date."""
    email = F.trim(F.col("email"))
    email_key = F.when(F.col("email").isNotNull() & (email != "na"), email)
    name = F.lower(F.trim(F.regexp_replace(F.col("full_name"), " +", " ")))
    name_key = F.when(
        F.col("full_name").isNotNull() & (name != "na") & F.col("join_date").isNotNull(),
        F.concat_ws("\u0001", name, F.col("join_date").cast("string")),
    )
    return star_edges(customers, "customer_id", email_key).unionByName(
        star_edges(customers, "customer_id", name_key)
    )


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group silver customers that are one person, linked transitively by a
    shared email or by the same name and join date: cluster_id is the least
    customer id of the cluster."""
    customers = Silver(spark, source_dir).with_stored("customers").customers
    labels = connected_components(customers, "customer_id", identity_links(customers))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person, with the orders and spend of all their accounts.
    Publishes the master table and the map from customer_id to person_id."""
    silver = Silver(spark, source_dir)
    customers = silver.with_stored("customers").customers
    persons = connected_components(customers, "customer_id", identity_links(customers)).withColumnRenamed("component", "person_id")
    persons = publish(spark, "gold", "customer_persons", persons.select("customer_id", "person_id"))
    spend = customer_summary(valid_orders(silver.orders)).select("customer_id", "orders", "total_spent")
    known = lambda name: F.coalesce(F.min(F.when(F.lower(name) != "na", F.col(name))), F.min(name)).alias(name)
    master = (
        customers.join(persons, "customer_id")
        .join(spend, "customer_id", "left")
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            known("full_name"),
            known("email"),
            F.min("join_date").alias("first_joined"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            F.coalesce(F.sum("total_spent"), F.lit(0)).cast(MONEY_SUM).alias("total_spent"),
        )
    )
    return publish(spark, "gold", "customer_master", master)


def amount_outliers(orders: DataFrame, min_orders: int = 5, threshold: float = 5.0) -> DataFrame:
    """Orders whose total is far from the customer's usual order by a robust
    rule: with m the median of the customer's totals and d the median of
    |total - m|, an order is an outlier when d > 0 and |total - m| > 5 d.

    Medians are exact (the mean of the two middle values for an even count).
    Spark's exact percentile keeps one counter per distinct total of a
    customer, so even a shared account costs memory by its distinct amounts,
    not by its number of orders. Medians are stored before orders join them,
    so that the orders of such an account are split over many tasks.
    """
    per = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.percentile(F.col("total_amount").cast("double"), 0.5).alias("median_total")
    ).where(F.col("_n") >= min_orders)
    dev = stored(
        orders.join(stored(per, "usual_totals"), "customer_id").withColumn(
            "_abs", F.abs(F.col("total_amount").cast("double") - F.col("median_total"))
        ),
        "total_deviations",
    )
    spread = stored(dev.groupBy("customer_id").agg(F.percentile("_abs", 0.5).alias("_d")), "usual_deviations")
    return (
        dev.join(spread, "customer_id")
        .where((F.col("_d") > 0) & (F.col("_abs") > F.lit(threshold) * F.col("_d")))
        .select(
            "order_id",
            "customer_id",
            "total_amount",
            "median_total",
            (F.col("_abs") / F.col("_d")).alias("deviation"),
        )
    )


def order_amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders far from their customer's usual total (customers with at
    least five valid orders)."""
    return amount_outliers(_valid(spark, source_dir))

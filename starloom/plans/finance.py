"""Reports for finance: money received by order line, revenue as each month-end
report stated it, and sales around price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import contracts as C
from starloom.contracts import MONEY_SUM
from starloom.functions.columns import batch_date, month_text
from starloom.operators.cleaning import keep_latest
from starloom.operators.ranking import running_totals
from starloom.plans.audits import product_price_history
from starloom.plans.layers import publish
from starloom.plans.sales import product_sales_daily
from starloom.plans.silver import SHAPES, Silver, filled_rows
from starloom.session import stored

_CENTS = "decimal(38,0)"
#: Order lines of one order whose place among equal claims one task finds.
_TIE_BUCKET = 1_000_000
#: Days before a price change, and from it on, whose sales are compared.
PRICE_WINDOW = 28


def _cents(amount: str) -> F.Column:
    return (F.col(amount) * 100).cast(_CENTS)


def allocate(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Split each order's money over its lines in proportion to item_total.

    ``lines`` has order_id, order_item_id (unique), product_id and item_total;
    ``receipts`` has one row per order_id with ``paid``. Shares are whole
    cents, rounded down; the cents left over go one each to the lines with the
    largest cut-off fractions, ties to the least order_item_id. Lines without a
    positive item_total receive 0. Money of an order without such a line
    stays in a row of its own, whose other columns are NULL.

    An order with a large part of all lines is no single group: lines with
    equal fractions are counted before they are ordered, and only those at the
    limit are ranked, in ranges of order_item_id.
    """
    lines = stored(lines, "order_lines")
    sold = F.col("item_total") > 0
    totals = lines.where(sold).groupBy("order_id").agg(F.sum(_cents("item_total")).cast(_CENTS).alias("total"))
    paid = receipts.select("order_id", _cents("paid").alias("paid"))
    claim = F.col("paid") * _cents("item_total")
    shares = stored(
        lines.where(sold)
        .join(totals.join(paid, "order_id"), "order_id")
        .withColumn("claim", claim.cast(_CENTS))
        .select("order_id", "order_item_id", "paid", F.expr("claim div total").alias("share"), F.expr("claim % total").alias("fraction")),
        "line_shares",
    )
    # Of each order, the fraction at which the left-over cents run out.
    same = shares.groupBy("order_id", "fraction").agg(F.count(F.lit(1)).alias("n"), F.sum("share").alias("given"), F.max("paid").alias("paid"))
    order = Window.partitionBy("order_id")
    earlier = order.orderBy(F.col("fraction").desc()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("paid") - F.sum("given").over(order) - F.coalesce(F.sum("n").over(earlier), F.lit(0))
    limits = (
        same.withColumn("left", left.cast("bigint")).where("left > 0")
        .groupBy("order_id").agg(F.min(F.struct("fraction", "left")).alias("limit"))
        .select("order_id", F.col("limit.fraction").alias("limit"), F.col("limit.left").alias("left"))
    )
    limited = stored(shares.join(limits, "order_id", "left"), "limited_shares")
    tied = limited.where("fraction = limit").withColumn("range", F.expr(f"order_item_id div {_TIE_BUCKET}"))
    ranked = running_totals(tied, "order_id", ["order_item_id"], "range", "share", "place", "_shares")
    lucky = ranked.where("place <= left").select("order_item_id", F.lit(1).alias("at_limit"))
    above = F.when(F.col("fraction") > F.col("limit"), 1).otherwise(0)
    received = limited.join(lucky, "order_item_id", "left").select(
        "order_item_id", (F.col("share") + above + F.coalesce("at_limit", F.lit(0))).alias("cents")
    )
    money = lambda cents: (F.coalesce(cents, F.lit(0)).cast(_CENTS) / 100).cast(MONEY_SUM)
    columns = ["order_id", "order_item_id", "product_id", "item_total"]
    by_line = lines.join(received, "order_item_id", "left").select(*columns, money(F.col("cents")).alias("received"))
    unclaimed = paid.join(totals, "order_id", "left_anti").select("order_id", money(F.col("paid")).alias("received"))
    return by_line.unionByName(unclaimed, allowMissingColumns=True)


def payment_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every order line with its exact share of the money received, so
    that receipts add up by product."""
    silver = Silver(spark, source_dir)
    lines = silver.order_items.select("order_id", "order_item_id", "product_id", "item_total")
    received = silver.payments.where("payment_amount > 0").groupBy("order_id").agg(F.sum("payment_amount").cast(MONEY_SUM).alias("paid"))
    return publish(spark, "gold", "payment_allocation", allocate(lines, stored(received, "receipts")))


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order month as each month-end report stated it, from the
    drops that had arrived by then, and its change since the report before.

    An order counts in a report by its newest version up to that month's end.
    Each new version therefore moves the order's amount from one order month to
    another, and a report is the sum of all moves so far: raw rows are read
    once, not once per report.
    """
    arrived = F.trunc(batch_date("source_file"), "month")
    filled = filled_rows(Silver(spark, source_dir).raw("orders"), C.ORDERS).withColumn("report", arrived).where("report is not null")
    versions = SHAPES["orders"](keep_latest(filled, [C.ORDERS.key, "report"], C.ORDERS.tie_order))
    valid = (F.col("customer_id") != 0) & (F.col("total_amount") >= 0) & F.col("order_date").isNotNull()
    state = F.struct(F.when(valid, month_text("order_date")).alias("order_month"), F.col("total_amount").alias("amount"))
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy("report"))
    moves = versions.select("order_id", "report", state.alias("now")).withColumn("before", before)
    moved = moves.select("report", F.inline(F.array(
        F.struct(F.col("now.order_month").alias("order_month"), F.lit(1).alias("n"), F.col("now.amount").alias("amount")),
        F.struct(F.col("before.order_month").alias("order_month"), F.lit(-1).alias("n"), (-F.col("before.amount")).alias("amount")),
    )))
    # One row per report and order month; a NULL month stands for orders that
    # don't count, and keeps the last report known.
    changes = stored(moved.groupBy("report", "order_month").agg(F.sum("n").alias("n"), F.sum("amount").alias("change")), "revenue_changes")
    last = changes.agg(F.max("report")).first()[0]
    months = changes.where("order_month is not null").groupBy("order_month").agg(F.min("report").alias("first"))
    reports = months.select("order_month", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("report"))
    so_far = Window.partitionBy("order_month").orderBy("report").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.coalesce("change", F.lit(0))
    return reports.join(changes, ["order_month", "report"], "left").select(
        month_text("report").alias("report_month"),
        "order_month",
        F.sum(F.coalesce("n", F.lit(0))).over(so_far).cast("bigint").alias("orders"),
        F.sum(change).over(so_far).cast(MONEY_SUM).alias("revenue"),
        change.cast(MONEY_SUM).alias("revenue_change"),
    )


def price_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue of a product in the 28 days before each change of its
    price and in the 28 days from it on. ``complete`` tells whether sales data
    cover all those days."""
    priced = product_price_history(spark, source_dir).where("price > 0")
    previous = F.lag("price").over(Window.partitionBy("product_id").orderBy("version"))
    changes = priced.withColumn("old_price", previous).where("old_price <> price").select(
        "product_id", F.col("valid_from").alias("changed_on"), "old_price", F.col("price").alias("new_price")
    )
    sales = stored(product_sales_daily(spark, source_dir), "product_sales")
    first, last = sales.agg(F.min("order_date"), F.max("order_date")).first()
    # A row for each day around a change, so that sales are found by equality.
    days = changes.withColumn("day", F.explode(F.sequence(F.lit(-PRICE_WINDOW), F.lit(PRICE_WINDOW - 1))))
    found = days.withColumn("order_date", F.date_add("changed_on", F.col("day"))).join(sales, ["product_id", "order_date"], "left")
    total = lambda value, when, kind: F.coalesce(F.sum(F.when(when, F.col(value))), F.lit(0)).cast(kind)
    earlier, later = F.col("day") < 0, F.col("day") >= 0
    covered = (F.min("order_date") >= F.lit(first).cast("date")) & (F.max("order_date") <= F.lit(last).cast("date"))
    return found.groupBy("product_id", "changed_on", "old_price", "new_price").agg(
        total("units", earlier, "bigint").alias("units_before"),
        total("units", later, "bigint").alias("units_after"),
        total("revenue", earlier, MONEY_SUM).alias("revenue_before"),
        total("revenue", later, MONEY_SUM).alias("revenue_after"),
        F.coalesce(covered, F.lit(False)).alias("complete"),
    )

"""Source monitoring, quarantine and audit jobs.

Raw-level reports name tables by their raw table name (``raw_orders``); they
count every raw line, repeats included. Silver-level reports run over the
silver tables as the silver builds define them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import contracts as C
from starloom.functions.columns import (
    batch_date,
    day_number,
    is_bad_date,
    is_dirty_file,
    month_name,
    strict_date,
    weekday_name,
)
from starloom.operators.history import version_history
from starloom.operators.quality import ENTITY_CHECKS, fails_any, order_checks, quarantine
from starloom.plans import gold
from starloom.plans.silver import Silver, _prepare
from starloom.session import stored, tables_root
from starloom.sources.drops import read_drops
from starloom.sources.store import TableStore


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- quarantine ---------------------------------------------------------------


def clean_order_ids(raw_orders: DataFrame) -> DataFrame:
    """Order ids with at least one clean raw order row."""
    clean = raw_orders.where(F.col("order_id").isNotNull() & ~fails_any(order_checks()))
    return clean.select("order_id").distinct().withColumn("_clean_order", F.lit(True))


def quarantine_by_order(child: DataFrame, checks, raw_orders: DataFrame, null_order_fails: bool) -> DataFrame:
    """Apply the child's own checks, then 'order_not_clean' for a child whose
    order has no clean row."""
    joined = child.join(clean_order_ids(raw_orders), "order_id", "left")
    order_bad = F.col("_clean_order").isNull()
    if not null_order_fails:
        order_bad = order_bad & F.col("order_id").isNotNull()
    return quarantine(joined, list(checks) + [("order_not_clean", order_bad)]).drop("_clean_order")


def _publish_split(spark: SparkSession, name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace two tables, ``clean.<name>`` and ``quarantine.<name>``; returns
    the rows of both."""
    store = TableStore(spark, tables_root(spark))
    rows = df.select(*columns, "quarantined", "reason")
    store.write(rows.where(~F.col("quarantined")), "clean", name)
    store.write(rows.where("quarantined"), "quarantine", name)
    return store.read("clean", name).unionByName(store.read("quarantine", name))


def quarantine_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order row, flagged clean or quarantined by the validity rule."""
    raw = read_drops(spark, source_dir, C.ORDERS)
    cols = C.ORDERS.column_names + ["source_file"]
    return _publish_split(spark, "orders", quarantine(raw, order_checks()), cols)


def quarantine_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines: bad quantity, or an order with no clean row."""
    items = read_drops(spark, source_dir, C.ORDER_ITEMS)
    orders = read_drops(spark, source_dir, C.ORDERS)
    flagged = quarantine_by_order(items, ENTITY_CHECKS["order_items"](), orders, null_order_fails=True)
    return _publish_split(spark, "order_items", flagged, C.ORDER_ITEMS.column_names + ["source_file"])


def quarantine_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payments: non-positive amount, or an order with no clean row."""
    pays = read_drops(spark, source_dir, C.PAYMENTS)
    orders = read_drops(spark, source_dir, C.ORDERS)
    flagged = quarantine_by_order(pays, ENTITY_CHECKS["payments"](), orders, null_order_fails=True)
    return _publish_split(spark, "payments", flagged, C.PAYMENTS.column_names + ["source_file"])


# --- raw drop monitoring ------------------------------------------------------


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, tuple[C.Entity, DataFrame]]:
    return {e.raw_table: (e, read_drops(spark, source_dir, e)) for e in C.DIMENSIONS + C.FACTS}


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw key sent more than once: lines, distinct versions (all columns
    but source_file, NULL equal to NULL) and drops."""
    parts = []
    for table, (entity, df) in _raw_tables(spark, source_dir).items():
        key = entity.column_names[0]
        version = F.struct(*[F.col(c) for c in entity.column_names])
        # Most keys come once. They leave after one shuffle, before versions and
        # drops are told apart.
        lines = F.count(F.lit(1)).over(Window.partitionBy(key))
        repeated = df.where(F.col(key).isNotNull()).withColumn("_lines", lines).where("_lines > 1")
        per_key = repeated.groupBy(F.col(key).alias("key_value")).agg(
            F.max("_lines").alias("rows"),
            F.count_distinct(version).alias("versions"),
            F.count_distinct("source_file").alias("drops"),
        )
        parts.append(
            per_key.select(
                F.lit(table).alias("table_name"),
                F.col("key_value").cast("bigint"),
                F.col("rows").cast("bigint"),
                F.col("versions").cast("bigint"),
                F.col("drops").cast("bigint"),
            )
        )
    return _union(parts)


def drop_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table and drop file: rows, missing keys, rule failures and
    unparseable dates."""
    parts = []
    for table, (entity, df) in _raw_tables(spark, source_dir).items():
        checks = ENTITY_CHECKS.get(entity.name)
        rule = fails_any(checks()) if checks else F.lit(False)
        bad = F.lit(False)
        for c in entity.date_columns:
            bad = bad | F.coalesce(is_bad_date(c), F.lit(False))
        parts.append(
            df.groupBy("source_file").agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col(entity.column_names[0]).isNull(), 1)).alias("null_keys"),
                F.count(F.when(rule, 1)).alias("rule_failures"),
                F.count(F.when(bad, 1)).alias("bad_dates"),
            )
        )
    return _union(parts).select(
        "table_name",
        "source_file",
        batch_date("source_file").alias("batch_date"),
        is_dirty_file("source_file").alias("dirty_file"),
        "rows",
        "null_keys",
        "rule_failures",
        "bad_dates",
    )


def dirty_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the source put in the wrong file: invalid rows in clean files and
    valid rows in _dirty_ files, for orders, lines and payments."""
    parts = []
    for entity in C.FACTS:
        df = read_drops(spark, source_dir, entity)
        invalid = fails_any(ENTITY_CHECKS[entity.name]())
        dirty = is_dirty_file("source_file")
        counts = df.agg(
            F.count(F.when(invalid & ~dirty, 1)).alias("invalid_in_clean_file"),
            F.count(F.when(~invalid & dirty, 1)).alias("valid_in_dirty_file"),
        )
        parts.append(
            counts.select(
                F.lit(entity.raw_table).alias("table_name"),
                F.explode(
                    F.array(
                        F.struct(F.lit("invalid_in_clean_file").alias("direction"), F.col("invalid_in_clean_file").alias("rows")),
                        F.struct(F.lit("valid_in_dirty_file").alias("direction"), F.col("valid_in_dirty_file").alias("rows")),
                    )
                ).alias("_d"),
            ).select("table_name", "_d.direction", F.col("_d.rows").cast("bigint").alias("rows"))
        )
    return _union(parts)


def _lag_bucket(lag: F.Column) -> F.Column:
    return (
        F.when(lag < 0, "negative")
        .when(lag == 0, "0")
        .when(lag == 1, "1")
        .when(lag <= 7, "2-7")
        .when(lag <= 30, "8-30")
        .otherwise("31+")
    )


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between business date and drop date, bucketed, for orders, lines
    (against the earliest drop of their order) and payments."""
    orders = read_drops(spark, source_dir, C.ORDERS)
    items = read_drops(spark, source_dir, C.ORDER_ITEMS)
    pays = read_drops(spark, source_dir, C.PAYMENTS)
    first_seen = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(batch_date("source_file")).alias("_ref"))
    )
    lags = [
        orders.select(F.lit("raw_orders").alias("table_name"), F.datediff(batch_date("source_file"), strict_date("order_date")).alias("lag")),
        items.join(first_seen, "order_id", "inner").select(
            F.lit("raw_order_items").alias("table_name"), F.datediff(batch_date("source_file"), F.col("_ref")).alias("lag")
        ),
        pays.select(F.lit("raw_payments").alias("table_name"), F.datediff(batch_date("source_file"), strict_date("payment_date")).alias("lag")),
    ]
    return (
        _union(lags)
        .where(F.col("lag").isNotNull())
        .groupBy("table_name", _lag_bucket(F.col("lag")).alias("lag_bucket"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max("lag").cast("int").alias("max_lag"))
    )


def key_skew_profile(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` most frequent values of each main foreign key and their
    share of rows (NULL is a value of its own). Each column's top list comes
    from a per-partition top-k and a small final merge."""
    profiled = [
        (C.ORDERS, "customer_id"),
        (C.ORDER_ITEMS, "product_id"),
        (C.ORDER_ITEMS, "order_id"),
        (C.PAYMENTS, "order_id"),
    ]
    parts = []
    for entity, col in profiled:
        df = read_drops(spark, source_dir, entity)
        counts = df.groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        top_values = counts.orderBy(F.col("rows").desc(), F.col("key_value").asc_nulls_first()).limit(top)
        total = df.agg(F.count(F.lit(1))).scalar()
        ranked = top_values.select(
            F.lit(entity.raw_table).alias("table_name"),
            F.lit(col).alias("column_name"),
            "key_value",
            "rows",
            (F.col("rows") / total).alias("share"),
        )
        parts.append(ranked)
    out = _union(parts)
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("rows").desc(), F.col("key_value").asc_nulls_first())
    return out.select(
        "table_name", "column_name", F.row_number().over(w).cast("int").alias("rank"), "key_value", "rows", "share"
    )


# --- silver-level audits ------------------------------------------------------


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken references between silver tables: per check, child rows, rows
    whose value is missing (0 or NULL) and orphans without a parent row."""
    s = Silver(spark, source_dir)
    checks = [
        ("order_items.order_id", s.order_items, "order_id", s.orders, "order_id"),
        ("order_items.product_id", s.order_items, "product_id", s.products, "product_id"),
        ("orders.customer_id", s.orders, "customer_id", s.customers, "customer_id"),
        ("payments.order_id", s.payments, "order_id", s.orders, "order_id"),
        ("orders.order_date", s.orders, "order_date", s.dates, "date"),
    ]
    parts = []
    for name, child, col, parent, pkey in checks:
        keys = parent.where(F.col(pkey).isNotNull()).select(F.col(pkey).alias("_k")).distinct().withColumn("_hit", F.lit(True))
        # Each value joins once, with its number of rows.
        values = child.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        joined = values.join(keys, F.col("_v") == F.col("_k"), "left")
        # 0 is where the silver fill put a NULL reference; dates have no fill.
        missing = F.col("_v").isNull() if col == "order_date" else F.col("_v").isNull() | (F.col("_v") == 0)
        parts.append(
            joined.agg(
                F.lit(name).alias("check_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
                F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).alias("missing"),
                F.coalesce(F.sum(F.when(~missing & F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).alias("orphans"),
            )
        )
    return _union(parts)


def calendar_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dates with no calendar row, with the number of orders on each."""
    s = Silver(spark, source_dir)
    per_date = s.orders.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"))
    days = s.dates.where(F.col("date").isNotNull()).select(F.col("date").alias("order_date"))
    return per_date.join(days, "order_date", "left_anti")


def fact_grain_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order with lines: lines, payments, calendar rows and fact rows, so
    that fact_rows = lines x max(payments, 1) x max(calendar_rows, 1) can be
    checked."""
    s = Silver(spark, source_dir).with_stored("customers", "products")
    lines = s.order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    pays = s.payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"))
    cal = s.dates.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("calendar_rows")
    )
    facts = gold.fact_orders_from(s).groupBy("order_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    return (
        s.orders.select("order_id", "order_date")
        .join(lines, "order_id", "inner")
        .join(pays, "order_id", "left")
        .join(cal, "order_date", "left")
        .join(facts, "order_id", "left")
        .select(
            "order_id",
            "lines",
            F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
            F.coalesce("calendar_rows", F.lit(0)).cast("bigint").alias("calendar_rows"),
            F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        )
    )


def drop_survivor_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order drop: its raw lines and how many surviving silver orders came
    from it."""
    raw = read_drops(spark, source_dir, C.ORDERS)
    survivors = _prepare(raw, C.ORDERS).groupBy("source_file").agg(F.count(F.lit(1)).alias("survivors"))
    rows = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(survivors, "source_file", "left").select(
        "source_file", "rows", F.coalesce("survivors", F.lit(0)).cast("bigint").alias("survivors")
    )


# --- calendar and histories ---------------------------------------------------


def calendar_between(spark: SparkSession, first, last) -> DataFrame:
    """A gap-free calendar in the raw calendar's layout, days generated on the
    executors."""
    days = (last - first).days + 1
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(days).select(day.alias("date")).select(
        day_number("date").alias("date_id"),
        "date",
        weekday_name("date").alias("day_of_week"),
        month_name("date").alias("month"),
        F.year("date").alias("year"),
    )


def calendar_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last silver order date."""
    span = Silver(spark, source_dir).orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    if span is None or span["lo"] is None:
        return spark.createDataFrame([], "date_id bigint, date date, day_of_week string, month string, year int")
    return calendar_between(spark, span["lo"], span["hi"])


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of each product's name, category and price, with validity dates."""
    raw = read_drops(spark, source_dir, C.PRODUCTS)
    hist = version_history(raw, "product_id", ["product_name", "category", "price"])
    return hist.select(
        "product_id", "version", "product_name", "category", F.col("price").try_cast(C.MONEY).alias("price"),
        "valid_from", "valid_to", "is_current",
    )


def customer_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of each customer's name, email and join date as sent."""
    raw = read_drops(spark, source_dir, C.CUSTOMERS)
    return version_history(raw, "customer_id", ["customer_name", "email", "join_date"])


def order_lines_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line with the product and customer details that were valid
    on its order date; later drops don't change them."""
    silver = Silver(spark, source_dir)
    orders = silver.orders.select("order_id", "order_date", "customer_id")
    lines = silver.order_items.select("order_item_id", "order_id", "product_id", "quantity", F.col("price").alias("unit_price"))
    products = stored(product_price_history(spark, source_dir), "product_versions")
    customers = stored(customer_change_history(spark, source_dir), "customer_versions")

    def valid(versions: DataFrame, key: str, **columns: str) -> DataFrame:
        kept = [F.col(name).alias(new) for name, new in columns.items()]
        return versions.select(F.col(key).alias("_key"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), *kept)

    def on(key: str):
        day = F.col("order_date")
        return (F.col(key) == F.col("_key")) & (F.col("_from") <= day) & (F.col("_to").isNull() | (F.col("_to") >= day))

    versions = dict(version="product_version", product_name="product_name", category="category", price="list_price")
    priced = lines.join(orders, "order_id").join(valid(products, "product_id", **versions), on("product_id"), "left").drop("_key", "_from", "_to")
    versions = dict(version="customer_version", customer_name="customer_name", email="email")
    return priced.join(valid(customers, "customer_id", **versions), on("customer_id"), "left").select(
        "order_item_id", "order_id", "order_date", "product_id", "quantity", "unit_price",
        "product_version", "product_name", "category", "list_price",
        "customer_id", "customer_version", "customer_name", "email",
    )

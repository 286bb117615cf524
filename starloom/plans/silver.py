"""Silver layer: one conformed row per business key.

Every build follows the same order: type-driven NULL fill, survivor dedup
(newest batch date, then the entity's tie order), then parsing, casing and
money casts, then conformance to the silver contract. The fill runs first, so
all NULL keys collapse into one key-0 row and a missing buyer becomes 0.

Builds take the raw (or bronze) rows of one entity with ``source_file`` and
return a lazy DataFrame; nothing is filtered out.
"""

from __future__ import annotations

import copy
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import contracts as C
from starloom.functions.columns import derive_line_total, money, name_parts, strict_date
from starloom.operators.cleaning import add_lineage, conform, ensure_columns, fill_nulls_by_type, keep_latest
from starloom.session import stored
from starloom.sources.drops import read_drops

LINEAGE = [("ingestion_timestamp", T.TimestampType()), ("source_table", T.StringType())]

SILVER_COLUMNS = {
    "customers": [
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("full_name", T.StringType()),
        ("email", T.StringType()),
        ("join_date", T.DateType()),
    ],
    "products": [
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("category", T.StringType()),
        ("price", C.MONEY),
    ],
    "dates": [
        ("date", T.DateType()),
        ("day_of_week", T.StringType()),
        ("month", T.StringType()),
        ("year", T.IntegerType()),
    ],
    "orders": [
        ("order_id", T.LongType()),
        ("order_date", T.DateType()),
        ("customer_id", T.LongType()),
        ("total_amount", C.MONEY),
    ],
    "order_items": [
        ("order_item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("price", C.MONEY),
        ("item_total", C.MONEY),
    ],
    "payments": [
        ("payment_id", T.LongType()),
        ("order_id", T.LongType()),
        ("payment_date", T.DateType()),
        ("payment_amount", C.MONEY),
    ],
}


def filled_rows(raw: DataFrame, entity: C.Entity, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw columns (and ``carry`` columns present) plus source_file, with NULLs
    filled."""
    cols = [c for c in entity.column_names + list(carry) if c in raw.columns] + ["source_file"]
    return fill_nulls_by_type(raw.select(*cols), exclude=entity.no_fill + ("source_file",))


def _prepare(raw: DataFrame, entity: C.Entity, carry: tuple[str, ...] = ()) -> DataFrame:
    """The filled rows cut to one survivor per key."""
    filled = filled_rows(raw, entity, carry)
    return keep_latest(filled, [entity.key], [c for c in entity.tie_order if c in filled.columns])


def _finish(df: DataFrame, entity: C.Entity, run_at: dt.datetime | None) -> DataFrame:
    return conform(add_lineage(df, entity.name, run_at), SILVER_COLUMNS[entity.name] + LINEAGE)


def _customers(df: DataFrame) -> DataFrame:
    """Names split and title-cased, email lower-cased, join date parsed."""
    if "customer_name" in df.columns:
        first, last, full = name_parts(F.col("customer_name"))
    else:
        # Schema drift: without a name column the name parts stay NULL.
        first = last = full = F.lit(None).cast("string")
    return df.withColumns(
        {
            "first_name": first,
            "last_name": last,
            "full_name": full,
            "email": F.lower("email"),
            "join_date": strict_date("join_date"),
        }
    )


def _products(df: DataFrame) -> DataFrame:
    """Name and category lower-cased (not trimmed); list price kept NULL."""
    return df.withColumns(
        {"product_name": F.lower("product_name"), "category": F.lower("category"), "price": money("price")}
    )


def _dates(df: DataFrame) -> DataFrame:
    """One row per distinct raw date text, parsed; names lower-cased."""
    return df.withColumns(
        {"date": strict_date("date"), "day_of_week": F.lower("day_of_week"), "month": F.lower("month")}
    )


def _orders(df: DataFrame) -> DataFrame:
    """Order date parsed, total as exact money; nothing filtered."""
    return df.withColumns(
        {"order_date": strict_date("order_date"), "total_amount": money("total_amount")}
    )


def _order_items(df: DataFrame) -> DataFrame:
    """Unit price as money and the exact line total quantity x price."""
    # A supplied line total (filled to 0 when NULL) is kept unless it is 0.
    supplied = F.col("item_total") if "item_total" in df.columns else F.lit(None)
    return df.withColumns({"price": money("price")}).withColumn("item_total", derive_line_total(supplied, "quantity", "price"))


def _payments(df: DataFrame) -> DataFrame:
    """Payment date parsed, amount as exact money; nothing filtered."""
    return df.withColumns({"payment_date": strict_date("payment_date"), "payment_amount": money("payment_amount")})


#: From a key's surviving raw row, with NULLs filled, to its silver row. Each
#: leaves other columns as they are.
SHAPES = {
    "customers": _customers,
    "products": _products,
    "dates": _dates,
    "orders": _orders,
    "order_items": _order_items,
    "payments": _payments,
}


def silver_customers(raw: DataFrame, run_at: dt.datetime | None = None) -> DataFrame:
    return _finish(_customers(_prepare(raw, C.CUSTOMERS)), C.CUSTOMERS, run_at)


def silver_products(raw: DataFrame, run_at: dt.datetime | None = None) -> DataFrame:
    return _finish(_products(_prepare(raw, C.PRODUCTS)), C.PRODUCTS, run_at)


def silver_dates(raw: DataFrame, run_at: dt.datetime | None = None) -> DataFrame:
    return _finish(_dates(_prepare(raw, C.DATES)), C.DATES, run_at)


def silver_orders(raw: DataFrame, run_at: dt.datetime | None = None) -> DataFrame:
    return _finish(_orders(_prepare(raw, C.ORDERS)), C.ORDERS, run_at)


def silver_order_items(raw: DataFrame, run_at: dt.datetime | None = None) -> DataFrame:
    """Drops without quantity or price, or with a line total, are read too."""
    drift = {"quantity": (T.IntegerType(), 0), "price": (T.DoubleType(), 0.0)}
    return _finish(_order_items(_prepare(ensure_columns(raw, drift), C.ORDER_ITEMS, carry=("item_total",))), C.ORDER_ITEMS, run_at)


def silver_payments(raw: DataFrame, run_at: dt.datetime | None = None) -> DataFrame:
    return _finish(_payments(_prepare(raw, C.PAYMENTS)), C.PAYMENTS, run_at)


BUILDERS = {
    "customers": silver_customers,
    "products": silver_products,
    "dates": silver_dates,
    "orders": silver_orders,
    "order_items": silver_order_items,
    "payments": silver_payments,
}


class Silver:
    """Lazy silver tables over the drops a run sees.

    ``include_dirty=False`` leaves every _dirty_ drop out before dedup;
    ``through`` keeps only drops with batch dates up to that day.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        run_at: dt.datetime | None = None,
        include_dirty: bool = True,
        through: str | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.run_at = run_at
        self.include_dirty = include_dirty
        self.through = through
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_drops(self.spark, self.source_dir, C.ENTITIES[name], self.include_dirty, self.through)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = BUILDERS[name](self.raw(name), self.run_at)
        return self._cache[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in BUILDERS}

    def with_stored(self, *names: str) -> Silver:
        """The same tables, the named ones stored first; joins that look up a
        customer or product can then split hot keys."""
        found = copy.copy(self)
        found._cache = self._cache | {name: stored(self.table(name), f"silver_{name}") for name in names}
        return found

    def cut_to(self, orders: DataFrame) -> Silver:
        """The same tables, with only those orders, lines and payments that
        ever belonged to one of ``orders`` (order_id, each once).

        Raw rows are cut before the survivor dedup, by key: all versions of a
        line stay if one of them names such an order, so survivors don't
        change. A line that has moved to another order is still among them.
        """
        found = copy.copy(self)
        found._cache = dict(self._cache)
        for entity in C.FACTS:
            filled = lambda name: F.coalesce(F.col(name), F.lit(0))
            raw = self.raw(entity.name)
            rows = raw.withColumn("_key", filled(entity.key))
            keys = orders.select(F.col("order_id").alias("_key"))
            if entity.key != "order_id":
                named = rows.withColumn("_order", filled("order_id")).join(keys.withColumnRenamed("_key", "_order"), "_order", "left_semi")
                keys = named.select("_key").distinct()
            found._cache[entity.name] = BUILDERS[entity.name](rows.join(keys, "_key", "left_semi").select(*raw.columns), self.run_at)
        return found

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def dates(self) -> DataFrame:
        return self.table("dates")

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders analytics count: a known buyer, a non-negative total, a date."""
    return orders.where((F.col("customer_id") != 0) & (F.col("total_amount") >= 0) & F.col("order_date").isNotNull())


def sold_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Positive-quantity lines of valid orders, with the order's date."""
    valid = valid_orders(orders).select("order_id", "order_date")
    return items.where(F.col("quantity") > 0).join(valid, "order_id", "inner")

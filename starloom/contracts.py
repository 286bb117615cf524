"""Declared table contracts for the six shop entities.

Schemas are declared, never inferred. A raw drop is typed by its entity's
contract; a value that does not fit its type becomes NULL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T


# Contract type names and the Spark types they declare.
TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def declared_type(name: str) -> T.DataType:
    """The Spark type a contract names, in any case: one of TYPES, or
    decimal(p,s). Any other name raises ValueError."""
    name = name.strip().lower()
    if name in TYPES:
        return TYPES[name]
    decimal = re.fullmatch(r"decimal\((\d+), ?(\d+)\)", name)
    if decimal and 0 < int(decimal[1]) <= 38 and int(decimal[2]) <= int(decimal[1]):
        return T.DecimalType(int(decimal[1]), int(decimal[2]))
    raise ValueError(f"contracts can't declare the type {name!r}")


@dataclass(frozen=True)
class Entity:
    """One shop entity: its raw columns, business key and survivor tie order."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: str
    # Columns that break ties between rows of one key from the same batch date,
    # compared ascending with NULLs last, before source_file.
    tie_order: tuple[str, ...]
    # Text columns holding yyyy-MM-dd days.
    date_columns: tuple[str, ...] = ()
    # Columns the type-driven NULL fill leaves alone.
    no_fill: tuple[str, ...] = ()
    is_fact: bool = False

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        """Declared raw schema, every field nullable, plus source_file."""
        fields = [T.StructField(c, declared_type(t), True) for c, t in self.columns]
        fields.append(T.StructField("source_file", T.StringType(), True))
        return T.StructType(fields)


CUSTOMERS = Entity(
    name="customers",
    columns=(("customer_id", "bigint"), ("customer_name", "string"), ("email", "string"), ("join_date", "string")),
    key="customer_id",
    tie_order=("customer_name", "email", "join_date"),
    date_columns=("join_date",),
)

PRODUCTS = Entity(
    name="products",
    columns=(("product_id", "bigint"), ("product_name", "string"), ("category", "string"), ("price", "double")),
    key="product_id",
    tie_order=("product_name", "category", "price"),
    no_fill=("price",),
)

DATES = Entity(
    name="dates",
    columns=(
        ("date_id", "bigint"),
        ("date", "string"),
        ("day_of_week", "string"),
        ("month", "string"),
        ("year", "int"),
    ),
    key="date",
    tie_order=("date_id", "day_of_week", "month", "year"),
    date_columns=("date",),
)

ORDERS = Entity(
    name="orders",
    columns=(("order_id", "bigint"), ("order_date", "string"), ("customer_id", "bigint"), ("total_amount", "double")),
    key="order_id",
    tie_order=("order_date", "customer_id", "total_amount"),
    date_columns=("order_date",),
    is_fact=True,
)

ORDER_ITEMS = Entity(
    name="order_items",
    columns=(
        ("order_item_id", "bigint"),
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "int"),
        ("price", "double"),
    ),
    key="order_item_id",
    tie_order=("order_id", "product_id", "quantity", "price"),
    is_fact=True,
)

PAYMENTS = Entity(
    name="payments",
    columns=(
        ("payment_id", "bigint"),
        ("order_id", "bigint"),
        ("payment_date", "string"),
        ("payment_amount", "double"),
    ),
    key="payment_id",
    tie_order=("order_id", "payment_date", "payment_amount"),
    date_columns=("payment_date",),
    is_fact=True,
)

DIMENSIONS = (CUSTOMERS, PRODUCTS, DATES)
FACTS = (ORDERS, ORDER_ITEMS, PAYMENTS)
ENTITIES = {e.name: e for e in DIMENSIONS + FACTS}

# Money is stored exactly; 18 digits with two decimals covers any order total.
MONEY = T.DecimalType(18, 2)
# Sums of money over many rows.
MONEY_SUM = T.DecimalType(38, 2)

# Day before any business date: the watermark of an empty fact table.
WATERMARK_FLOOR = "1900-01-01"

# Columns of the gold order fact, in published order.
FACT_ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "order_total_amount",
    "order_item_id",
    "product_id",
    "order_item_quantity",
    "order_item_unit_price",
    "order_item_total_amount",
    "product_name",
    "product_category",
    "product_list_price",
    "customer_first_name",
    "customer_last_name",
    "customer_full_name",
    "customer_email",
    "customer_join_date",
    "order_day_of_week",
    "order_month",
    "order_year",
    "payment_id",
    "payment_date",
    "payment_amount",
    "ingestion_timestamp",
    "source_table",
)

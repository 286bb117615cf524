"""Column functions and silver edge cases on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions.columns import batch_date, line_total, name_parts, strict_date
from starloom.plans.silver import silver_customers, silver_dates, silver_order_items, silver_orders, silver_products

# Made-up names, typed the way a shop's sign-up form receives them.
NAMES = [
    ("ada KING", "Ada", "King", "Ada King"),
    ("ada de la rue", "Ada", "De La Rue", "Ada De La Rue"),
    ("ada", "Ada", None, "Ada"),
    ("ada ", "Ada", "", "Ada"),
    (" ada", "", "Ada", " Ada"),
    ("mARY-jane o'NEIL", "Mary-jane", "O'neil", "Mary-jane O'neil"),
    ("ada  king", "Ada", " King", "Ada  King"),
]


def test_name_parts(spark):
    df = spark.createDataFrame([(n,) for n, *_ in NAMES], "name string")
    first, last, full = name_parts(F.col("name"))
    got = {r["name"]: (r["f"], r["l"], r["u"]) for r in df.select("name", first.alias("f"), last.alias("l"), full.alias("u")).collect()}
    for name, f, l, u in NAMES:
        assert got[name] == (f, l, u), name


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2024-02-30", None),
        ("2024-13-01", None),
        ("2024/01/05", None),
        ("2024-1-05", None),
        ("Na", None),
        ("", None),
        (" 2024-01-05", None),
        (None, None),
    ],
)
def test_strict_date(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(strict_date("t").alias("d")).first()
    assert row["d"] == expected


def test_batch_date_from_drop_names(spark):
    df = spark.createDataFrame(
        [("orders_2024-03-01.csv",), ("orders_dirty_2024-03-02.csv",), ("orders.csv",)], "source_file string"
    )
    got = [r["b"] for r in df.select(batch_date("source_file").alias("b")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 2), None]


def test_line_total_is_exact(spark):
    df = spark.createDataFrame([(3, 2.5), (-3, 2.5), (0, 9.99), (7, 0.1)], "q int, p double")
    got = [r["t"] for r in df.select(line_total("q", "p").alias("t")).collect()]
    assert got == [Decimal("7.50"), Decimal("-7.50"), Decimal("0.00"), Decimal("0.70")]


def test_silver_customers_fill_and_parse(spark):
    raw = spark.createDataFrame(
        [
            (1, None, None, "2022-02-30", "customers_2024-01-01.csv"),
            (2, "ada KING", "Ada@Post.TEST ", "2024-01-05", "customers_2024-01-01.csv"),
        ],
        "customer_id bigint, customer_name string, email string, join_date string, source_file string",
    )
    rows = {r["customer_id"]: r for r in silver_customers(raw).collect()}
    assert (rows[1]["first_name"], rows[1]["last_name"], rows[1]["full_name"]) == ("Na", None, "Na")
    assert rows[1]["email"] == "na" and rows[1]["join_date"] is None
    assert rows[2]["email"] == "ada@post.test " and rows[2]["join_date"] == dt.date(2024, 1, 5)


def test_silver_customers_without_name_column(spark):
    raw = spark.createDataFrame(
        [(1, "a@b.test", "2024-01-05", "customers_2024-01-01.csv")],
        "customer_id bigint, email string, join_date string, source_file string",
    )
    row = silver_customers(raw).first()
    assert (row["first_name"], row["last_name"], row["full_name"]) == (None, None, None)


def test_silver_products_keep_price_null_and_text_untrimmed(spark):
    raw = spark.createDataFrame(
        [(5, None, None, None, "products_2024-01-01.csv"), (6, "Lamp", "Sports ", 9.99, "products_2024-01-01.csv")],
        "product_id bigint, product_name string, category string, price double, source_file string",
    )
    rows = {r["product_id"]: r for r in silver_products(raw).collect()}
    assert (rows[5]["product_name"], rows[5]["category"], rows[5]["price"]) == ("na", "na", None)
    assert rows[6]["category"] == "sports " and rows[6]["price"] == Decimal("9.99")


def test_silver_dates_bad_texts_leave_null_dates(spark):
    raw = spark.createDataFrame(
        [
            (20240105, "2024-01-05", "Friday", "January", 2024, "dates_2024-01-01.csv"),
            (None, "bad", "Friday", "January", 2024, "dates_2024-01-01.csv"),
            (None, None, None, None, None, "dates_2024-01-01.csv"),
        ],
        "date_id bigint, date string, day_of_week string, month string, year int, source_file string",
    )
    rows = silver_dates(raw).collect()
    assert len(rows) == 3
    assert sum(r["date"] is None for r in rows) == 2
    assert {r["day_of_week"] for r in rows} == {"friday", "na"}


def test_silver_orders_collapse_null_ids_and_keep_negative_totals(spark):
    raw = spark.createDataFrame(
        [
            (None, "2024-01-05", 7, 10.0, "orders_2024-01-05.csv"),
            (None, "2024-01-06", None, -10.0, "orders_dirty_2024-01-06.csv"),
            (3, None, None, None, "orders_2024-01-06.csv"),
        ],
        "order_id bigint, order_date string, customer_id bigint, total_amount double, source_file string",
    )
    rows = {r["order_id"]: r for r in silver_orders(raw).collect()}
    assert set(rows) == {0, 3}
    # Order 0: the newest batch wins, nothing is filtered.
    assert rows[0]["total_amount"] == Decimal("-10.00") and rows[0]["customer_id"] == 0
    assert rows[3]["order_date"] is None and rows[3]["total_amount"] == Decimal("0.00")


def test_silver_order_items_line_totals(spark):
    raw = spark.createDataFrame(
        [
            (1, 1, 1, 3, 2.5, "order_items_2024-01-01.csv"),
            (2, 1, 1, -3, 2.5, "order_items_2024-01-01.csv"),
            (3, 1, 1, None, 2.5, "order_items_2024-01-01.csv"),
        ],
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, price double, source_file string",
    )
    got = {r["order_item_id"]: r["item_total"] for r in silver_order_items(raw).collect()}
    assert got == {1: Decimal("7.50"), 2: Decimal("-7.50"), 3: Decimal("0.00")}


def test_survivor_choice_ignores_partitioning(spark, sf_small):
    from starloom import contracts as C
    from starloom.sources.drops import read_drops

    raw = read_drops(spark, sf_small, C.ORDERS)
    once = sorted(map(str, silver_orders(raw).drop("ingestion_timestamp").collect()))
    shuffled = raw.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    again = sorted(map(str, silver_orders(shuffled).drop("ingestion_timestamp").collect()))
    assert once == again


def test_supplied_line_totals_are_kept_unless_null_or_zero(spark):
    raw = spark.createDataFrame(
        [
            (1, 1, 1, 3, 2.5, None, "order_items_2024-01-01.csv"),
            (2, 1, 1, 3, 2.5, 0.0, "order_items_2024-01-01.csv"),
            (3, 1, 1, 3, 2.5, 9.99, "order_items_2024-01-01.csv"),
        ],
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, price double, item_total double, source_file string",
    )
    got = {r["order_item_id"]: r["item_total"] for r in silver_order_items(raw).collect()}
    assert got == {1: Decimal("7.50"), 2: Decimal("7.50"), 3: Decimal("9.99")}

"""Fact grain, quarantine rules and key tests on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.operators.quality import check_not_null, check_unique, key_tests, order_checks, payment_checks, quarantine

F1 = "orders_2024-01-01.csv"


def test_order_rule_zero_is_clean_payment_rule_zero_is_dirty(spark):
    orders = spark.createDataFrame(
        [(1, 7, 0.0), (2, None, 5.0), (3, 7, None), (4, 7, -1.0)], "order_id bigint, customer_id bigint, total_amount double"
    )
    got = {r["order_id"]: r["reason"] for r in quarantine(orders, order_checks()).collect()}
    assert got == {1: None, 2: "missing_customer", 3: "missing_amount", 4: "negative_amount"}
    pays = spark.createDataFrame([(1, 0.0), (2, 0.01), (3, None)], "payment_id bigint, payment_amount double")
    got = {r["payment_id"]: r["quarantined"] for r in quarantine(pays, payment_checks()).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_key_tests_count_failures(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (3,), (3,), (3,)], "k int")
    assert check_unique(df, "k").count() == 2
    assert check_not_null(df, "k").count() == 2
    rows = {r["test"]: (r["failures"], r["passed"]) for r in key_tests({"t": (df, "k")}).collect()}
    assert rows == {"unique": (2, False), "not_null": (2, False)}
    clean = spark.range(5).withColumnRenamed("id", "k")
    assert all(r["passed"] for r in key_tests({"t": (clean, "k")}).collect())


def test_quarantine_split_covers_the_input(spark, sf_small):
    from starloom.plans.audits import quarantine_orders

    out = quarantine_orders(spark, sf_small)
    raw = spark.read.parquet(f"{sf_small}/raw_orders.parquet")
    assert out.count() == raw.count()
    assert out.where(F.col("quarantined") != F.col("reason").isNotNull()).count() == 0


def test_calendar_build_is_gap_free(spark, sf_small):
    from starloom.plans.audits import calendar_build

    cal = calendar_build(spark, sf_small).collect()
    days = sorted(r["date"] for r in cal)
    assert all((b - a) == dt.timedelta(days=1) for a, b in zip(days, days[1:]))
    first = min(cal, key=lambda r: r["date"])
    assert first["date_id"] == int(first["date"].strftime("%Y%m%d"))
    assert first["day_of_week"] == first["date"].strftime("%A") and first["month"] == first["date"].strftime("%B")

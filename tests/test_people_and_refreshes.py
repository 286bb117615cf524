"""Customer records, forecasts and fact comparisons against plain Python or
against the tables that they summarise, and joins with hot keys."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from starloom.jobs import JOBS
from starloom.plans.customers import amount_outliers
from starloom.plans.silver import Silver


@pytest.fixture()
def splitting(spark):
    """Small thresholds, so that test data is large enough to split."""
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.05",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _split_joins(df) -> list[str]:
    """The key of every join that was split when df ran."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [line.split("(skew=true) [")[1].split("#")[0] for line in plan.splitlines() if "SortMergeJoin(skew=true)" in line]


def test_orders_of_a_hot_customer_are_split_for_outliers(spark, splitting):
    rows = spark.range(20_000).selectExpr(
        "id AS order_id", "if(id % 3 = 0, 1, id % 50) AS customer_id", "CAST(id % 90 + if(id % 500 = 0, 9000, 1) AS decimal(18,2)) AS total_amount"
    )
    assert _split_joins(amount_outliers(rows)) == ["customer_id"]


def test_master_records_hold_every_customer_once(spark, sf_small):
    master = JOBS["customer_master"](spark, sf_small).collect()
    clusters = {r["cluster_id"]: r["cluster_size"] for r in JOBS["customer_identity_resolution"](spark, sf_small).collect()}
    assert {r["person_id"]: r["records"] for r in master} == clusters
    known = {r["customer_id"] for r in Silver(spark, sf_small).customers.collect()}
    spent = [r for r in JOBS["customer_lifetime_value"](spark, sf_small).collect() if r["customer_id"] in known]
    assert sum(r["orders"] for r in master) == sum(r["orders"] for r in spent)
    assert sum(r["total_spent"] for r in master) == sum(r["total_spent"] for r in spent)


def test_lines_keep_the_details_of_their_day(spark, sf_small):
    lines = JOBS["order_lines_as_of"](spark, sf_small).collect()
    silver = Silver(spark, sf_small)
    assert len(lines) == silver.order_items.join(silver.orders, "order_id").count()
    prices = defaultdict(list)
    for v in JOBS["product_price_history"](spark, sf_small).collect():
        prices[v["product_id"]].append(v)
    for line in lines:
        day = line["order_date"]
        valid = [v["version"] for v in prices[line["product_id"]] if day and v["valid_from"] <= day and (v["valid_to"] is None or day <= v["valid_to"])]
        assert [line["product_version"]] == (valid or [None])

"""Plan shape: built-in expressions only, one shuffle per silver table with
a map-side survivor cut, pruned scans and pushed-down filters."""

from __future__ import annotations

import pytest

from starloom import contracts as C
from starloom.plans import audits, customers, sales
from starloom.plans.silver import BUILDERS, Silver
from starloom.sources.drops import read_drops

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_silver_build_shuffles_once_with_a_partial_cut(spark, sf_small, name):
    df = BUILDERS[name](read_drops(spark, sf_small, C.ENTITIES[name]))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf_small):
    per_product = read_drops(spark, sf_small, C.ORDER_ITEMS).groupBy("product_id").count()
    assert "ReadSchema: struct<product_id:bigint>" in _plan(per_product)
    lines = Silver(spark, sf_small).order_items.select("order_id", "item_total")
    # Survivor ties read every line column, and nothing else.
    assert "ReadSchema: struct<order_item_id:bigint,order_id:bigint,product_id:bigint,quantity:int,price:double" in _plan(lines)


def test_filters_reach_the_scan(spark, sf_small):
    df = read_drops(spark, sf_small, C.ORDERS).where("customer_id = 1000")
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,1000)]" in _plan(df)


@pytest.mark.parametrize(
    "job",
    [
        sales.daily_revenue,
        sales.monthly_category_rollup,
        sales.payment_reconciliation,
        customers.customer_running_spend,
        customers.top_customers_monthly,
    ],
)
def test_analytics_stay_in_the_jvm(spark, sf_small, job):
    assert not any(node in _plan(job(spark, sf_small)) for node in PYTHON_NODES)


def test_only_repeated_keys_have_their_versions_counted(spark, sf_small):
    plan = _plan(audits.duplicate_key_report(spark, sf_small))
    counted = plan.split("Expand ")[1:]
    assert len(counted) == len(C.ENTITIES)
    assert all("(_lines#" in below.split("Scan parquet")[0] for below in counted)

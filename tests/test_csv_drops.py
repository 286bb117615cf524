"""Headered CSV drops: quoting, bad cells, empty files and repeated loads, on
small files made up for the test."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import types as T

from starloom import contracts as C
from starloom.plans.csv_loads import load_configured, rejects
from starloom.plans.silver import Silver
from starloom.sources.drops import scan_csv_drops
from starloom.sources.store import TableStore

PRODUCTS = 'product_id,product_name,category,price\n1,"Cup, ""big""", Home ,2.5\n2.0,,Toys,"12,50"\n'
ORDERS = "order_id,order_date,customer_id,total_amount\n7,2025-01-01,1,10.0\n8,2025-02-30,two,5.5\n"


def _folder(root: str, **files: str) -> str:
    for name, content in files.items():
        day = "_2025-01-01.csv"
        Path(root, name + day).write_text(content)
    return root


def test_silver_reads_csv_drops(spark, scratch_dir):
    orders = Silver(spark, _folder(scratch_dir, orders=ORDERS)).orders
    assert sorted((r["order_id"], r["customer_id"], r["order_date"] is None) for r in orders.collect()) == [(7, 1, False), (8, 0, True)]


def test_declared_types():
    assert C.declared_type("long") == T.LongType()
    assert C.declared_type("decimal(12,3)") == T.DecimalType(12, 3)
    for name in ("array<int>", "decimal(40,2)", "decimal(3,4)", "boolean"):
        with pytest.raises(ValueError):
            C.declared_type(name)


def test_cells_must_be_written_as_their_type(spark, scratch_dir):
    lines = ["1,a,b,12.5d", " 77 ,a,b,1e2", "2,a,b, 3.5", "+3,a,b,.5", '"4 ",a,b,7.']
    drops = _folder(scratch_dir, products="product_id,product_name,category,price\n" + "\n".join(lines) + "\n")
    rows = {(r["product_id"], r["price"]) for r in scan_csv_drops(spark, drops, C.PRODUCTS).collect()}
    assert rows == {(1, None), (None, 100.0), (2, None), (3, 0.5), (None, 7.0)}


def test_a_table_loads_from_configuration_alone(spark, scratch_dir):
    Path(scratch_dir, "returns_2025-01-01.csv").write_text("id,day,note\n1,2025-01-02\n2,2025-02-30,late,extra\n")
    schema = [{"column_name": "id", "data_type": "LONG"}, {"column_name": "day", "data_type": "Date"}, {"column_name": "note", "data_type": "String"}]
    store = TableStore(spark, f"{scratch_dir}/tables")
    report = load_configured(spark, scratch_dir, json.dumps({"facts": [{"table_name": "returns", "schema": schema}]}), store)
    assert [tuple(r)[2:] for r in report.orderBy("position").collect()] == [("id", "long", 2, 2), ("day", "date", 2, 1), ("note", "string", 2, 1)]
    assert store.read("configured", "returns").where("note = 'late'").count() == 1
    schema[1]["data_type"] = "moment"
    with pytest.raises(ValueError, match="returns.day"):
        load_configured(spark, scratch_dir, json.dumps({"facts": [{"table_name": "returns", "schema": schema}]}), store)


def test_lines_that_do_not_fit_are_listed(spark, scratch_dir):
    text = 'product_id,product_name,category,price\n1,"Cup, ""big""",x,2.5\n\n2,short\n3,a,b,c,4\nx,"a ""b""",y,"1,5"\n'
    found = rejects(spark, _folder(scratch_dir, products=text), C.PRODUCTS).orderBy("line_number", "column_name")
    assert [tuple(r)[1:] for r in found.collect()] == [
        (4, None, "2,short", "too_few_fields"),
        (5, None, "3,a,b,c,4", "too_many_fields"),
        (6, "price", "1,5", "bad_value"),
        (6, "product_id", "x", "bad_value"),
    ]

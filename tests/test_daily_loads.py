"""Daily loads against full builds, and runs that change a table at once, on
small drops made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom import contracts as C
from starloom.plans.silver import BUILDERS, SILVER_COLUMNS
from starloom.sources import fs
from starloom.sources.drops import read_drop_files, read_drops
from starloom.sources.store import ConcurrentChange, TableStore

DAYS = [f"2024-01-0{k}" for k in range(1, 6)]


def _drops(spark, folder: str) -> str:
    """New keys, corrections, corrections taken back, repeats, NULL keys, and
    values that differ in the drops but not in silver."""
    orders, lines = [], []
    for k, day in enumerate(DAYS):
        clean, dirty = f"orders_{day}.csv", f"orders_dirty_{day}.csv"
        orders += [(k, day, 1, 5.0, clean), (k, day, 1, 5.0, clean), (9, "2024-01-01", 2, float(k // 2), clean), (None, None, None, None, dirty)]
        orders += [(20, ["Na", "n/a", "2024-02-30", None, "2024-01-09"][k], 3, 1.0, dirty), (9, "2024-01-01", 1, 7.0, dirty)]
        lines += [(100 * k + j, k, 1, j, 2.5, f"order_items_{day}.csv") for j in range(3)] + [(1, 0, 1, k, 2.5, f"order_items_{day}.csv")]
    spark.createDataFrame(orders, C.ORDERS.schema).write.parquet(f"{folder}/raw_orders.parquet")
    spark.createDataFrame(lines, C.ORDER_ITEMS.schema).write.parquet(f"{folder}/raw_order_items.parquet")
    days = [(20240101, day if day != DAYS[2] else None, "Monday", "January", 2024, f"dates_{day}.csv") for day in DAYS for _ in range(2)]
    spark.createDataFrame(days, C.DATES.schema).write.parquet(f"{folder}/raw_dates.parquet")
    for entity in (C.CUSTOMERS, C.PRODUCTS, C.PAYMENTS):
        spark.createDataFrame([], entity.schema).write.parquet(f"{folder}/{entity.raw_table}.parquet")
    return folder


def _silver(spark, folder: str, name: str, through: str) -> dict:
    """Silver rows by key, from a full build over the drops up to a day."""
    raw = read_drops(spark, folder, C.ENTITIES[name], through=through)
    key = C.ENTITIES[name].key
    columns = [column for column, _ in SILVER_COLUMNS[name]]
    rows = [row[key] for row in raw.select(F.coalesce(key, F.lit(0) if key != "date" else F.lit("Na")).alias(key)).distinct().collect()]
    if key == "date":
        return {text: None for text in rows}
    return {row[key]: tuple(row) for row in BUILDERS[name](raw).select(*columns).collect()}


def test_only_named_drops_are_read(spark, scratch_dir):
    folder = _drops(spark, f"{scratch_dir}/drops")
    rows = read_drop_files(spark, folder, C.ORDERS, [f"orders_{DAYS[2]}.csv"])
    assert rows.count() == 3
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file" in rows._jdf.queryExecution().toString()


def test_a_change_from_an_old_version_is_refused(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, m string")
    store.write_partitioned(rows, "gold", "t", "m")
    base = store.change_number("gold", "t")
    store.replace_partitions(rows.where("k = 1").withColumn("k", F.lit(5)), "gold", "t", "m", ["a"], "first", base)
    with pytest.raises(ConcurrentChange):
        store.replace_partitions(rows.where("k = 2"), "gold", "t", "m", ["b"], "second", base)
    assert sorted(tuple(row) for row in store.read_partitioned("gold", "t").collect()) == [(2, "b"), (5, "a")]
    assert store.note("gold", "t") == "first"

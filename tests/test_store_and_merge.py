"""Table store publishing, group merges and watermarks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starloom.sources.store import TableStore


def test_empty_input_keeps_the_old_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert store.write(spark.range(3), "bronze", "t") == 3
    assert store.write_unless_empty(spark.range(0), "bronze", "t") == 0
    assert store.read("bronze", "t").count() == 3


def test_failed_write_leaves_previous_version(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write(spark.range(5), "gold", "fact")
    before = store.current_version("gold", "fact")
    broken = spark.range(5).withColumn("x", F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        store.write(broken, "gold", "fact")
    assert store.current_version("gold", "fact") == before
    assert store.read("gold", "fact").count() == 5


def test_a_table_can_be_rebuilt_from_its_own_rows(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write(spark.range(4), "gold", "t")
    store.write(store.read("gold", "t").where("id % 2 = 0"), "gold", "t")
    assert sorted(r.id for r in store.read("gold", "t").collect()) == [0, 2]


def test_replace_partitions_touches_only_listed_months(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = spark.createDataFrame([(1, "2024-01"), (2, "2024-02"), (3, "2024-03")], "k int, m string")
    store.write_partitioned(rows, "gold", "fact", "m")
    # Order 1 moves from January to February; March is not listed and stays.
    new = spark.createDataFrame([(1, "2024-02"), (2, "2024-02")], "k int, m string")
    store.replace_partitions(new, "gold", "fact", "m", ["2024-01", "2024-02"])
    got = sorted((r.k, r.m) for r in store.read_partitioned("gold", "fact").collect())
    assert got == [(1, "2024-02"), (2, "2024-02"), (3, "2024-03")]


def test_failed_partition_replace_leaves_the_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "k int, m string")
    store.write_partitioned(rows, "gold", "fact", "m")
    broken = rows.withColumn("k", F.when(F.col("k") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("k")))
    with pytest.raises(Exception):
        store.replace_partitions(broken, "gold", "fact", "m", ["2024-01", "2024-02"])
    assert sorted((r.k, r.m) for r in store.read_partitioned("gold", "fact").collect()) == [(1, "2024-01"), (2, "2024-02")]


def test_failed_full_write_keeps_the_partitioned_table(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    rows = spark.createDataFrame([(1, "2024-01"), (2, None)], "k int, m string")
    store.write_partitioned(rows, "gold", "fact", "m")
    with pytest.raises(Exception):
        store.write_partitioned(rows.withColumn("k", F.raise_error(F.lit("stopped")).cast("int")), "gold", "fact", "m")
    assert {tuple(r) for r in store.read_partitioned("gold", "fact").collect()} == {(1, "2024-01"), (2, None)}
    store.replace_partitions(rows.limit(0), "gold", "fact", "m", ["2024-01", None])
    assert store.read_partitioned("gold", "fact").columns == ["k", "m"] and store.read_partitioned("gold", "fact").isEmpty()

"""Repeated runs change nothing, and loading in stages equals a full build."""

from __future__ import annotations

import datetime as dt


def _rows(df):
    return sorted(map(str, df.drop("ingestion_timestamp").collect()))


def test_csv_drops_round_trip(spark, odd_dir, scratch_dir):
    from pyspark.sql import functions as F

    from starloom import contracts as C
    from starloom.plans.exports import export_drops
    from starloom.sources.drops import read_csv_drop_folder, read_drops

    rows = read_drops(spark, odd_dir, C.ORDERS)
    counts = export_drops(spark, rows, C.ORDERS, f"{scratch_dir}/drops")
    assert counts.agg(F.sum("rows")).first()[0] == rows.count()
    back = read_csv_drop_folder(spark, f"{scratch_dir}/drops", C.ORDERS)
    want = rows.withColumn("order_date", F.when(F.col("order_date") != "", F.col("order_date")))
    assert sorted(map(str, back.collect())) == sorted(map(str, want.collect()))
    export_drops(spark, rows, C.ORDERS, f"{scratch_dir}/drops")
    assert read_csv_drop_folder(spark, f"{scratch_dir}/drops", C.ORDERS).count() == rows.count()

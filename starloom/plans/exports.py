"""Exports of raw rows back out as CSV drops that the bronze load reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import contracts as C
from starloom.session import run_folder
from starloom.sources.drops import read_csv_drop_folder, read_drops, write_csv_drops


def export_drops(spark: SparkSession, rows: DataFrame, entity: C.Entity, out_dir: str) -> DataFrame:
    """Write each source_file's rows as one headered CSV drop under out_dir
    and return (source_file, rows) counted from what was written."""
    if not write_csv_drops(rows, out_dir, entity.column_names):
        return spark.createDataFrame([], "source_file string, rows bigint")
    back = read_csv_drop_folder(spark, out_dir, entity)
    return back.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def drop_export_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every raw order row back into the drop named by its source_file."""
    out_dir = f"{run_folder(spark, 'drop_export_csv')}/drops/orders"
    return export_drops(spark, read_drops(spark, source_dir, C.ORDERS), C.ORDERS, out_dir)

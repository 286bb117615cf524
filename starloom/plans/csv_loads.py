"""CSV drops loaded as a configuration declares them, and what didn't fit."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import contracts as C
from starloom.operators.cleaning import add_lineage
from starloom.plans.bronze import PARSED_DATES
from starloom.session import run_time, tables_root
from starloom.sources.drops import CSV_OPTIONS, csv_patterns, drop_name, scan_csv_drops, typed_cell
from starloom.sources.store import TableStore


def configured_entities(configuration: str) -> list[C.Entity]:
    """The tables that a JSON text declares::

        {"facts": [{"table_name": "orders",
                    "schema": [{"column_name": "order_id", "data_type": "Long"}]}],
         "dimensions": []}

    Type names may be in any case. An unknown one raises ValueError, which names
    the table and column.
    """
    groups = json.loads(configuration)
    entities = []
    for table in [*groups.get("dimensions", []), *groups.get("facts", [])]:
        columns = tuple((column["column_name"], column["data_type"].strip().lower()) for column in table["schema"])
        for column, kind in columns:
            try:
                C.declared_type(kind)
            except ValueError as error:
                raise ValueError(f"{table['table_name']}.{column}: {error}") from None
        entities.append(C.Entity(table["table_name"], columns, key=columns[0][0], tie_order=()))
    return entities


def load_configured(spark: SparkSession, drops_dir: str, configuration: str, store: TableStore) -> DataFrame:
    """Load all files ``<table_name>_*.csv`` into one typed table for each that
    is configured. Reports every column with the table's rows and its own values
    that aren't NULL.

    Fields bind by position: columns that a file lacks are NULL, and fields
    beyond the listed columns are left out. A table without files isn't written.
    """
    run_at, report = run_time(), []
    for entity in configured_entities(configuration):
        rows = scan_csv_drops(spark, drops_dir, entity)
        counts = {}
        if rows is not None:
            filled = {f"filled_{k}": F.count(column) for k, column in enumerate(entity.column_names)}
            counts = store.write_observed(add_lineage(rows, entity.name, run_at), "configured", entity.name, filled)
        for k, (column, kind) in enumerate(entity.columns):
            report.append((entity.name, k + 1, column, kind, counts.get("rows", 0), counts.get(f"filled_{k}", 0)))
    return spark.createDataFrame(report, "table_name string, position int, column_name string, data_type string, rows bigint, filled bigint")


def _numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of files with their numbers, from 1. Large files are read in
    blocks by many tasks: lines are counted by block, then by file."""
    lines = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row")
    )
    blocks = lines.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    number = (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("line_number")
    return lines.join(blocks, ["_path", "_block"]).select(drop_name(F.col("_path")).alias("source_file"), number, "value")


def rejects(spark: SparkSession, drops_dir: str, entity: C.Entity) -> DataFrame | None:
    """What an entity's CSV drops hold that doesn't fit its table: source_file,
    line_number (the header is line 1), column_name, value and reason.

    A line with too few or too many fields is one reject. In the others, each
    field that its type can't hold is one (bad_value). Empty fields and empty
    lines are none. None if the entity has no drops.
    """
    patterns = csv_patterns(spark, drops_dir, entity)
    if not patterns:
        return None
    lines = _numbered_lines(spark, patterns).where("line_number > 1 and value != ''")
    # Commas that separate fields are those outside of quotes.
    fields = F.regexp_count(F.regexp_replace("value", '"[^"]*"', ""), F.lit(",")) + 1
    width = len(entity.columns)
    size = F.when(fields < width, "too_few_fields").when(fields > width, "too_many_fields")
    lines = lines.withColumn("_size", size)
    wrong_size = lines.where("_size is not null").select("source_file", "line_number", F.lit(None).cast("string").alias("column_name"), "value", F.col("_size").alias("reason"))
    texts = ", ".join(f"`{name}` string" for name in entity.column_names)
    cells = lines.where("_size is null").select("source_file", "line_number", F.from_csv("value", texts, CSV_OPTIONS).alias("_cells"))
    cells = cells.select("source_file", "line_number", "_cells.*")
    dates = PARSED_DATES.get(entity.name, ())
    bad = []
    for name, kind in entity.columns:
        fits = typed_cell(cells, name, C.declared_type("date" if name in dates else kind)).isNotNull()
        bad.append(F.when(F.col(name).isNotNull() & ~fits, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))))
    found = cells.select("source_file", "line_number", F.explode(F.array_compact(F.array(*bad))).alias("_bad"))
    return wrong_size.unionByName(found.select("source_file", "line_number", "_bad.*", F.lit("bad_value").alias("reason")))


def csv_reject_log(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Write the rejects of all CSV drops to a table beside the bronze tables,
    and return it."""
    found = [rows for entity in C.DIMENSIONS + C.FACTS if (rows := rejects(spark, drops_dir, entity)) is not None]
    log = spark.createDataFrame([], "source_file string, line_number bigint, column_name string, value string, reason string")
    for rows in found:
        log = log.unionByName(rows)
    store = TableStore(spark, tables_root(spark))
    store.write(log, "bronze", "rejects")
    return store.read("bronze", "rejects")

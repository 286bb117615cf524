"""Raw daily drops: read them typed by the declared contracts, write them back.

A drop is one file (or a folder of part files) per entity per day, named
``<entity>_<yyyy-MM-dd>.csv`` or ``<entity>_dirty_<yyyy-MM-dd>.csv``. Rows keep
the drop name in ``source_file``; its date is the batch date.

Two layouts are read the same way:

* a parquet table of all drops of one entity, ``<dir>/raw_<entity>.parquet``,
  that already carries ``source_file``;
* headered CSV drops ``<dir>/<entity>_*.csv``, where ``source_file`` comes from
  the file path. The glob ``orders_*.csv`` matches the ``_dirty_`` drops too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.contracts import Entity, declared_type
from starloom.functions.columns import DAY_PATTERN, batch_date, is_dirty_file
from starloom.sources import fs

# CSV options shared by the drop writer and reader: text is neither trimmed
# nor altered, quotes inside text are doubled, NULL is an empty field.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}


# How numbers are written; Spark's casts would also admit spaces and type letters.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"


def typed_cell(df: DataFrame, column: str, to: T.DataType) -> Column:
    """A column as its declared type; text that isn't written as one is NULL."""
    cell = F.col(column)
    if isinstance(df.schema[column].dataType, T.StringType):
        if isinstance(to, T.IntegralType):
            cell = F.when(cell.rlike(WHOLE_NUMBER), cell)
        elif isinstance(to, T.NumericType):
            cell = F.when(cell.rlike(NUMBER), cell)
        elif isinstance(to, T.DateType):
            cell = F.when(cell.rlike(DAY_PATTERN), cell)
    return cell.try_cast(to).alias(column)


def typed(df: DataFrame, entity: Entity) -> DataFrame:
    """Select the contract's columns in order, each cast to its declared type;
    a value that does not fit becomes NULL. source_file is kept."""
    cols: list[Column] = [typed_cell(df, c, declared_type(t)) for c, t in entity.columns]
    cols.append(F.col("source_file").cast("string").alias("source_file"))
    return df.select(*cols)


def select_drops(df: DataFrame, include_dirty: bool = True, through: str | None = None) -> DataFrame:
    """Keep the rows of the drops a run sees: optionally no _dirty_ drops, and
    only batch dates up to ``through`` (yyyy-MM-dd)."""
    if not include_dirty:
        df = df.where(~is_dirty_file("source_file"))
    if through is not None:
        df = df.where(batch_date("source_file") <= F.lit(through).cast("date"))
    return df


def read_raw_table(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    """All drops of an entity from its parquet table, typed by the contract."""
    return typed(spark.read.parquet(f"{source_dir.rstrip('/')}/{entity.raw_table}.parquet"), entity)


def read_drops(
    spark: SparkSession,
    source_dir: str,
    entity: Entity,
    include_dirty: bool = True,
    through: str | None = None,
) -> DataFrame:
    """The drops of an entity a run sees, typed by its contract."""
    rows = read_entity_drops(spark, source_dir, entity)
    if rows is None:
        raise FileNotFoundError(f"no drops of {entity.name} under {source_dir}")
    return select_drops(rows, include_dirty, through)


def read_entity_drops(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame | None:
    """All drops of an entity: its parquet drop table if present, otherwise
    its CSV drops. None when the entity has no drops."""
    if fs.exists(spark, f"{source_dir.rstrip('/')}/{entity.raw_table}.parquet"):
        return read_raw_table(spark, source_dir, entity)
    return scan_csv_drops(spark, source_dir, entity)


def drop_files(spark: SparkSession, source_dir: str, entity: Entity) -> list[str]:
    """The names of an entity's drops, sorted. Of a parquet drop table only this
    one column is read, of CSV drops nothing."""
    if fs.exists(spark, f"{source_dir.rstrip('/')}/{entity.raw_table}.parquet"):
        names = read_raw_table(spark, source_dir, entity).select("source_file").distinct()
    else:
        names = csv_drop_names(spark, source_dir, entity)
    return sorted(row["source_file"] for row in names.collect()) if names else []


def read_drop_files(spark: SparkSession, source_dir: str, entity: Entity, files: list[str]) -> DataFrame:
    """The rows of the named drops alone. CSV drops of other names aren't
    opened, and row groups of a parquet drop table without these are skipped."""
    source_dir = source_dir.rstrip("/")
    if fs.exists(spark, f"{source_dir}/{entity.raw_table}.parquet"):
        return read_raw_table(spark, source_dir, entity).where(F.col("source_file").isin(files))
    paths = [f"{source_dir}/{prefix}{name}" for name in files for prefix in ("", "source_file=")]
    return _read_csv(spark, [path for path in paths if fs.exists(spark, path)], entity)


def drop_name(path: Column) -> Column:
    """The drop a file belongs to: the file name, or the folder name when the
    file is a part of a folder drop (``orders_2024-01-01.csv/part-0.csv``, or
    ``source_file=orders_2024-01-01.csv/part-0.csv`` as exports write it)."""
    parent = F.regexp_extract(path, r"(?:source_file=)?([^/]+)/[^/]+$", 1)
    name = F.regexp_extract(path, r"([^/]+)$", 1)
    return F.when(parent.rlike(r"\.csv$"), parent).otherwise(name)


def csv_patterns(spark: SparkSession, drops_dir: str, entity: Entity) -> list[str]:
    """Globs that match an entity's CSV drops, without those matching none."""
    patterns = [f"{drops_dir.rstrip('/')}/{prefix}{entity.name}_*.csv" for prefix in ("", "source_file=")]
    return [pattern for pattern in patterns if fs.glob(spark, pattern)]


def csv_drop_names(spark: SparkSession, drops_dir: str, entity: Entity) -> DataFrame | None:
    """The source_file of each of an entity's CSV drops, those without rows
    included; None when there are none. File contents aren't read."""
    patterns = csv_patterns(spark, drops_dir, entity)
    if not patterns:
        return None
    return spark.read.format("binaryFile").load(patterns).select(drop_name(F.col("path")).alias("source_file")).distinct()


def scan_csv_drops(spark: SparkSession, drops_dir: str, entity: Entity) -> DataFrame | None:
    """Read every ``<entity>_*.csv`` drop under drops_dir as one typed table,
    exported drops included.

    Columns bind by position after the header row; every cell is read as text
    and cast to the contract type, so a bad cell becomes NULL rather than
    failing the row. Returns None when no drop exists (reported as skipped).
    """
    patterns = csv_patterns(spark, drops_dir, entity)
    return _read_csv(spark, patterns, entity) if patterns else None


def _read_csv(spark: SparkSession, paths: list[str], entity: Entity) -> DataFrame:
    text_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in entity.column_names])
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "false")
        .schema(text_schema)
        .csv(paths)
    )
    raw = raw.withColumn("source_file", drop_name(F.col("_metadata.file_path")))
    return typed(raw, entity)


def write_csv_drops(df: DataFrame, out_dir: str, columns: list[str], max_rows_per_file: int = 5_000_000) -> bool:
    """Write each source_file's rows as one headered CSV drop.

    Drops land as ``out_dir/source_file=<drop name>/part-*.csv`` in one job
    with no shuffle: every task writes the drops it holds, so a very large
    drop is written by many tasks in parallel and split into files of at most
    ``max_rows_per_file`` rows. A rerun replaces the drops it writes and
    leaves the others, and empty input writes nothing. Returns whether
    anything was written.
    """
    if df.isEmpty():
        return False
    (
        df.select(*columns, "source_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", str(max_rows_per_file))
        .options(**CSV_OPTIONS)
        .partitionBy("source_file")
        .csv(out_dir)
    )
    return True


def read_csv_drop_folder(spark: SparkSession, out_dir: str, entity: Entity) -> DataFrame:
    """Read drops written by write_csv_drops back, typed by the contract."""
    text_schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in entity.column_names]
        + [T.StructField("source_file", T.StringType(), True)]
    )
    raw = spark.read.options(**CSV_OPTIONS).schema(text_schema).csv(out_dir)
    return typed(raw, entity)

"""Cleaning steps: lineage stamping, type-driven NULL fill, survivor dedup,
casts with defaults, schema drift guards and contract conformance.

Each is a DataFrame -> DataFrame function made of one ``select`` or one
window, so Catalyst collapses a chain of them into a single projection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import batch_date

TEXT_FILL = "Na"
NUMBER_FILL = 0
LINEAGE_COLUMNS = ("ingestion_timestamp", "source_table")


def add_lineage(df: DataFrame, table: str, at: dt.datetime | None = None) -> DataFrame:
    """Add or replace ingestion_timestamp (one value for the whole run) and
    source_table (the bare table name)."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumns({"ingestion_timestamp": stamp, "source_table": F.lit(table)})


def fill_nulls_by_type(
    df: DataFrame,
    text: str = TEXT_FILL,
    number: int = NUMBER_FILL,
    exclude: Iterable[str] = (),
) -> DataFrame:
    """NULL text becomes ``text``; NULL integral and fractional numbers become
    ``number`` in the column's own type. Other types are left alone."""
    skip = set(exclude)
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in skip:
            cols.append(c)
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit(text)).alias(field.name))
        elif isinstance(field.dataType, T.NumericType):
            cols.append(F.coalesce(c, F.lit(number).cast(field.dataType)).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def keep_latest(
    df: DataFrame,
    keys: list[str],
    tie_order: Iterable[str],
    source_file: str = "source_file",
) -> DataFrame:
    """One survivor per key: the row of the newest batch date, ties going to
    the least by ``tie_order`` (ascending, NULLs last), then by source_file.

    The order is total, so the survivor does not depend on partitioning. The
    rank-1 filter lets Spark cut every partition to one row per key before
    the shuffle, so a key holding a third of all rows costs no more than any
    other key.
    """
    order = [batch_date(source_file).desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in tie_order]
    order.append(F.col(source_file).asc_nulls_last())
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_survivor_rank", F.row_number().over(w)).where("_survivor_rank = 1").drop("_survivor_rank")


def survivor_rank(tie_order: Iterable[str], source_file: str = "source_file") -> Column:
    """A struct whose minimum over a key's rows picks the same survivor as
    ``keep_latest``: newest batch date first, then ``tie_order`` ascending
    with NULLs last, then source_file. Usable in any aggregate, including a
    streaming one whose state keeps only the current minimum per key."""
    day = F.datediff(batch_date(source_file), F.lit("1970-01-01").cast("date"))
    fields = [day.isNull().alias("_r0"), (-day).alias("_r1")]
    for i, c in enumerate(list(tie_order) + [source_file]):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    return F.struct(*fields)


def cast_with_default(df: DataFrame, casts: Mapping[str, tuple[T.DataType, object]]) -> DataFrame:
    """Cast measures, replacing NULL (and values that do not fit) with a default."""
    return df.withColumns(
        {c: F.coalesce(F.col(c).try_cast(t), F.lit(d).cast(t)) for c, (t, d) in casts.items() if c in df.columns}
    )


def ensure_columns(df: DataFrame, defaults: Mapping[str, tuple[T.DataType, object]]) -> DataFrame:
    """Tolerate schema drift: add absent columns with a typed default."""
    missing = {c: F.lit(d).cast(t) for c, (t, d) in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def conform(df: DataFrame, columns: Iterable[tuple[str, T.DataType]]) -> DataFrame:
    """Select the contract columns in order, each cast to its type; extras are
    dropped and a missing column is an error."""
    cols = list(columns)
    absent = [c for c, _ in cols if c not in df.columns]
    if absent:
        raise ValueError(f"missing contract columns: {absent}")
    return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in cols])


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename: ``mapping`` is output name -> input column."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])

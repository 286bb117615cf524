"""Streams of drops and the replay-safe state the streaming jobs keep.

Drops arrive in a folder laid out as ``<dir>/source_file=<drop name>/``, one
folder per drop holding parquet or CSV part files (``sources.drops`` writes
this layout); a drop becomes visible when its files land. Structured Streaming's file source tracks which files each
micro-batch read in its checkpoint, so a restarted query neither skips nor
re-reads a drop.

Jobs that keep their own state in ``foreachBatch`` write it as folders keyed
by micro-batch id and read only the folders of earlier batches. A batch that
is replayed after a stop therefore sees exactly the state it saw the first
time and overwrites its own folder, so every batch applies exactly once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.contracts import Entity
from starloom.sources import fs
from starloom.sources.drops import CSV_OPTIONS, typed


def drop_stream(
    spark: SparkSession,
    drops_dir: str,
    entity: Entity,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A typed stream of an entity's drop rows, oldest files first.

    Drops are parquet (lossless) or headered CSV; CSV cannot tell an empty
    text from a missing one, so an empty text reads as NULL.
    """
    if fmt == "csv":
        schema = T.StructType(
            [T.StructField(c, T.StringType(), True) for c in entity.column_names]
            + [T.StructField("source_file", T.StringType(), True)]
        )
        reader = spark.readStream.options(**CSV_OPTIONS).schema(schema)
    else:
        reader = spark.readStream.schema(entity.schema)
    reader = reader.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return typed(reader.format(fmt).load(drops_dir), entity)


class BatchLog:
    """A table whose rows are written in folders keyed by micro-batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _done(self) -> list[tuple[int, str]]:
        found = fs.glob(self.spark, f"{self.path}/batch_id=*/_SUCCESS")
        out = []
        for marker in found:
            folder = marker.rsplit("/", 1)[0]
            out.append((int(folder.rsplit("=", 1)[1]), folder))
        return sorted(out)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, before: int | None = None) -> DataFrame | None:
        """Rows of all complete batches, or of those before ``before``."""
        folders = [f for b, f in self._done() if before is None or b < before]
        if not folders:
            return None
        return self.spark.read.option("basePath", self.path).parquet(*folders)


def run_to_end(query, stop_after_batches: int | None = None) -> None:
    """Drive a started query: until its input is drained, or, when
    ``stop_after_batches`` is given, stop it after that many batches (as an
    operator or a lost cluster would)."""
    if stop_after_batches is None:
        query.awaitTermination()
        return
    while query.isActive:
        progress = query.recentProgress
        if len([p for p in progress if p.get("numInputRows", 0) > 0]) >= stop_after_batches:
            break
        time.sleep(0.05)
    query.stop()

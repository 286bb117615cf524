"""Where jobs keep their tables: a folder every executor can reach.

The cluster names its shared folder in ``spark.checkpoint.dir``; jobs read it
from the session. Only a local session without one gets a fresh folder of its
own, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: How tables are compressed: tighter than by Spark's default.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="starloom-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/starloom/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def tables_root(spark: SparkSession) -> str:
    """Where published tables live, run after run: ``spark.starloom.tables``,
    or else a folder of that name under the shared folder."""
    return spark.conf.get("spark.starloom.tables", None) or f"{shared_dir(spark)}/starloom/tables"


def stored(df: DataFrame, name: str) -> DataFrame:
    """df, written once to a new run folder and read back.

    Spark then knows its size, and shuffles it anew for a join. Adaptive
    execution splits a hot key only where both sides of a join come straight
    from a shuffle, which the result of a dedup or an aggregate does not.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.parquet(path)


def run_time() -> dt.datetime:
    """The time a run starts: one ingestion timestamp for all its rows."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

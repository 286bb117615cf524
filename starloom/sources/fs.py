"""Small file-system helpers over Hadoop's FileSystem, so that they work on
any store Spark can write to (local disk, HDFS, object stores)."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted; empty when nothing matches."""
    fs, jpath = _fs(spark, pattern)
    found = fs.globStatus(jpath)
    if found is None:
        return []
    return sorted(str(s.getPath().toString()) for s in found)


def rename_new(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a folder unless the new name is taken; returns whether it was
    renamed. Of several runs that try at once, one succeeds, on any file system
    whose renames are atomic."""
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(name) for name in (path, new_path))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(source, target, no_options)
    except Py4JJavaError:
        if exists(spark, new_path):
            return False
        raise
    return True


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run made itself, such as a staging copy."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)

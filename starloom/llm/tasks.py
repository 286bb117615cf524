"""Memory of the Python processes that run tasks."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def give_back_memory() -> None:
    """Return freed memory to the system.

    Spark runs task after task in the same processes, and what allocators keep
    of an earlier job adds to what the next one takes.
    """
    pa.default_memory_pool().release_unused()
    # Only glibc keeps freed memory in a way that needs this.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_and_place(documents: DataFrame, out: str) -> tuple[DataFrame, int]:
    """Documents with a last column ``out`` for a task to replace, and the place
    of the column that holds the text as a string. Texts are most of a
    document, so they are sent to the task once: ``out`` repeats them only if
    they are of another type."""
    names = documents.columns
    if "text" in names and isinstance(documents.schema["text"].dataType, T.StringType):
        return documents.withColumn(out, F.lit(None).cast("string")), names.index("text")
    return documents.withColumn(out, F.col("text").cast("string")), len(names)

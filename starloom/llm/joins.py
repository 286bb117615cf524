"""Joins of texts with what was decided about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that every executor may hold, about 50 MB.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Rows to join with, sent to every executor if there are at most
    ``BROADCAST_ROWS``. They are counted first, so they should be stored."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def join_decisions(documents: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents with decisions (doc_id, text_hash and a few numbers).

    Up to ``BROADCAST_ROWS`` decisions go to every executor, so texts stay
    where they are; more are joined by a shuffle. Decisions should be stored
    or cheap, as they are counted first. NULL ids match each other.
    """
    named = broadcast_if_small(decisions.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"}))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64(F.col("text").cast("string")) == F.col("_text_hash"))
    return documents.join(named, same, how).drop("_doc_id", "_text_hash")

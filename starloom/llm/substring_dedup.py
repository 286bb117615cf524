"""Removal of word sequences that an earlier document already has.

A sequence of ``window`` words repeats if it also starts in a document with a
smaller doc_id. Hashing and matching every window of a corpus would shuffle a
key for every word. Anchors cut that down: shorter windows are hashed only at
positions that belong to a difference cover modulo a period. For any two
positions a small shift takes both into the cover, so any two equal windows
contain an anchor at the same place, and windows without an anchor in common
with another document cannot repeat. Only the windows around shared anchors
are then hashed whole, which extends each anchor's match to its full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import fragments
from starloom.llm.words import ngram_hashes, text_values, word_hashes

#: Every difference modulo 7 is one of two members of the cover.
PERIOD = 7
COVER = (0, 1, 3)


def _anchors(window: int, count: int):
    width = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                rows = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), text_values(batch["text"]), strict=True)
                for doc, mark, text in rows:
                    hashes = word_hashes(text or b"")
                    if len(hashes) >= window and doc is not None:
                        at = np.arange(len(hashes) - width + 1)
                        at = at[np.isin(at % PERIOD, COVER)]
                        yield doc, mark, ngram_hashes(hashes, width)[at], at

        return fragments.pack(found(), count, width=5)

    return run


def _windows(window: int, count: int):
    """Windows that contain a shared anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                rows = zip(
                    batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), text_values(batch["text"]), batch["positions"], strict=True
                )
                for doc, mark, text, anchors in rows:
                    if not anchors.is_valid:
                        continue
                    hashes = word_hashes(text)
                    last = len(hashes) - window
                    around = np.zeros(len(hashes) + PERIOD, bool)
                    anchors = anchors.values.to_numpy()
                    for shift in range(PERIOD):
                        around[np.maximum(anchors - shift, 0)] = True
                    at = np.flatnonzero(around[: last + 1])
                    yield doc, mark, ngram_hashes(hashes, window)[at], at

        return fragments.pack(found(), count)

    return run


def _shared_anchors(table: pa.Table, count: int) -> pa.Table:
    keys, positions, owners, marks = fragments.unpack(table, width=5)
    order, starts = fragments.shared_groups(keys)
    return _matched(order, starts, positions, owners, marks, count, lambda own, least, most: least != most)


def _repeated_windows(table: pa.Table, count: int) -> pa.Table:
    keys, positions, owners, marks = fragments.unpack(table)
    order, starts = fragments.shared_groups(keys)
    return _matched(order, starts, positions, owners, marks, count, lambda own, least, most: own > least)


def _matched(order, starts, positions, owners, marks, count: int, wanted) -> pa.Table:
    """Positions of the entries whose group of equal keys is as ``wanted``."""
    own = owners[order]
    if len(order):
        sizes = np.diff(np.append(starts, len(order)))
        least = np.repeat(np.minimum.reduceat(own, starts), sizes)
        most = np.repeat(np.maximum.reduceat(own, starts), sizes)
        order = order[wanted(own, least, most)]
    return fragments.to_owners(owners[order], marks[order], np.zeros(len(order), np.uint64), positions[order], count)


def _cleaned(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, starts in zip(text_values(batch["text"]), batch["positions"], strict=True):
                words = (text or b"").split()
                sizes.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(starts.values.to_numpy())
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            digests = pa.array([hashlib.sha256(k).hexdigest() for k in kept])
            kept_texts = pa.array(kept, pa.large_binary()).cast(pa.large_string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), digests, kept_texts],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return run


def without_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """Per row of documents (doc_id, text): doc_id, n_words, n_removed,
    kept_sha256 and kept_text, the words left after the removal of every word
    in a window that also starts in a document with a smaller doc_id.

    Windows are judged on the texts as given, not on what is left of them, and
    never reach across documents. A NULL, empty or blank text has no words.
    Rows that repeat a doc_id are no reason to remove each other's words. Rows
    without a doc_id are kept whole, and are no reason either.
    """
    if window <= PERIOD:
        raise ValueError(f"a window needs more than {PERIOD} words")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    # White space is at most every second byte; a sixth is usual.
    words = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    count = fragments.fragment_count(words * len(COVER) // PERIOD)
    # Both joins below read the texts from this one shuffle.
    placed = texts.repartition("doc_id", "text_hash")
    anchors = texts.mapInArrow(_anchors(window, count), fragments.PACKED)
    shared = _positions(fragments.match(anchors, _shared_anchors, count))
    around = placed.join(shared.hint("shuffle_hash"), ["doc_id", "text_hash"], "left")
    windows = around.mapInArrow(_windows(window, count), fragments.PACKED)
    repeats = _positions(fragments.match(windows, _repeated_windows, count))
    return placed.join(repeats.hint("shuffle_hash"), ["doc_id", "text_hash"], "left").mapInArrow(
        _cleaned(window), "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string"
    )


def _positions(found: DataFrame) -> DataFrame:
    return found.select(F.col("owner").alias("doc_id"), F.col("mark").alias("text_hash"), "positions")

"""Benchmark passages inside documents, found with one Aho-Corasick automaton.

Benchmark items and documents are normalised alike: A-Z in lower case, and
only letters, digits and non-ASCII characters make words. Every run of
``window`` words of an item is a pattern, and so is a whole item that is
shorter. Each distinct word of the benchmark becomes one character, any other
word of a document becomes a separator; the automaton then reads a document
once, a character a word, and the positions it reports are word numbers. The
normalisation keeps every byte in its place, so word numbers lead back to the
original text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starloom.llm.tasks import give_back_memory, text_and_place
from starloom.llm.words import text_values

#: Benchmark text held by one automaton. A larger benchmark is cut into
#: blocks, each with an automaton of its own.
BLOCK_BYTES = 4_000_000

_SAME_LENGTH = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_RESULT = (
    "struct<n_words: bigint, n_hit: bigint, n_items: bigint, items_sha256: string, contaminated: boolean, "
    "item_ids: array<string>, spans: array<struct<start: int, end: int>>>"
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_SAME_LENGTH).split()


class _Automaton:
    """The patterns of one block of the benchmark."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.codes: dict[bytes, str] = {}
        owners: dict[str, set[str | None]] = {}
        for item, text in items:
            coded = "".join(self._code(word) for word in words_of(text))
            for start in range(max(1, len(coded) - window + 1) if coded else 0):
                owners.setdefault(coded[start : start + window], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for pattern, found in owners.items():
            self.automaton.add_word(pattern, (len(pattern), found))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def _code(self, word: bytes) -> str:
        # Characters from 1 on, without the range of surrogates.
        number = len(self.codes) + 1
        return self.codes.setdefault(word, chr(number if number < 0xD800 else number + 0x800))

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str | None]]]:
        """(first word, word after the last, items) of each occurrence."""
        if self.empty:
            return
        coded = "".join(map(self.codes.get, words, repeat("\0")))
        for last, (length, items) in self.automaton.iter(coded):
            yield last + 1 - length, last + 1, items


@lru_cache(maxsize=4)
def _automaton(block: Broadcast, window: int) -> _Automaton:
    return _Automaton(block.value, window)


def _spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the original text covered by runs of hit words."""
    plain = np.frombuffer(text.translate(_SAME_LENGTH), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], plain, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    # A character begins at every byte that doesn't continue one.
    characters = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    runs = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [
        {"start": int(characters[starts[a]] - 1), "end": int(characters[ends[b - 1] - 1])}
        for a, b in zip(runs[::2], runs[1::2], strict=True)
    ]


def _judge(text: bytes, hit: np.ndarray, items: set[str | None], share: int) -> dict:
    count = int(hit.sum())
    named = sorted(item for item in items if item is not None)
    return {
        "n_words": len(hit),
        "n_hit": count,
        "n_items": len(named),
        "items_sha256": hashlib.sha256(",".join(named).encode()).hexdigest(),
        "contaminated": count > 0 and share * count >= len(hit),
        "item_ids": named,
        "spans": _spans(text, hit) if count else [],
    }


def _judged(blocks: list[Broadcast], window: int, share: int, kind: pa.DataType, place: int = -1):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        for batch in batches:
            # Texts are copied out of the batch one at a time, never all at once.
            texts = batch.column(place)
            hits: list[np.ndarray] = []
            items: list[set[str | None]] = [set() for _ in range(len(texts))]
            # Each block's automaton is read by all texts before the next one is
            # built, so a batch builds none of them twice.
            for block in blocks:
                automaton = _automaton(block, window)
                for k, text in enumerate(text_values(texts)):
                    words = words_of(text or b"")
                    if k == len(hits):
                        hits.append(np.zeros(len(words), bool))
                    for start, end, found in automaton.matches(words):
                        hits[k][start:end] = True
                        items[k] |= found
            found = [_judge(text or b"", hit, named, share) for text, hit, named in zip(text_values(texts), hits, items, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], names=batch.schema.names)

    return run


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, out: str = "benchmark_text", window: int = 13, share: int = 20
) -> DataFrame:
    """Add to documents (text and any columns) a struct column ``out``:
    n_words, n_hit (words inside any occurrence), n_items, item_ids (as
    strings, sorted), items_sha256 (of the ids, comma-joined), contaminated
    (at least one word in ``share`` is hit) and spans, the character ranges
    that are hit.

    A NULL or empty text has no words and isn't contaminated. Items without
    words match nothing. Items without an id still mark words as hit, but are
    not counted. A column already named ``out`` is replaced.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.encode("text", "utf-8").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(count))
    blocks = [
        spark.sparkContext.broadcast([(row["item"], bytes(row["text"])) for row in items.where(block == number).collect()])
        for number in range(count)
    ]
    kept = documents.drop(out)
    schema = kept.select("*", F.lit(None).cast(_RESULT).alias(out)).schema
    kind = to_arrow_type(schema[out].dataType)
    sent, place = text_and_place(kept, out)
    return sent.mapInArrow(_judged(blocks, window, share, kind, place), schema)


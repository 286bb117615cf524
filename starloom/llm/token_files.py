"""Token ids of a corpus in ORC files that are read by the stripe.

Ids are whole numbers, which ORC packs with run-length encoding. Rows lie in
ascending doc_id order over all files, and row indexes and Bloom filters on
doc_id let a reader skip files, stripes and row groups without reading them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.tasks import give_back_memory
from starloom.session import run_folder, shared_dir

END_ID = 0
STRIPE_BYTES = 16 << 20
#: Pieces whose ids a process remembers, bytes of the longest, and bytes of the
#: texts that are encoded together.
_REMEMBERED = 700_000
_PIECE_BYTES = 64
_BYTES = 4 << 20
#: White space that a tokenizer may take together, where a text isn't cut.
_WIDE_SPACE = r"[\s\pZ\x0B\x1C-\x1F\x{85}]{2}"
_SPACE, _FEED = b" \n"


class _Encoder:
    """The tokenizer's ids of texts, piece by piece.

    A byte-level BPE tokenizer splits texts before it merges bytes: around a
    lone line feed, and before a lone space. So a text's ids are those of its
    words, and words repeat; each is encoded once. A text with several white
    space characters in a row, or with a token that the tokenizer looks for
    before it splits, is a single piece.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([_WIDE_SPACE, *added])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode many words in one call, a line each."""
        (feed,) = self._encode(["\n"])[0]
        lines = [b"\n".join(words[k : k + 1000]).decode() for k in range(0, len(words), 1000)]
        ids = np.array([x for line in self._encode(lines) for x in (*line, feed)], "<u4")
        ends = np.flatnonzero(ids == feed)
        packed, starts = ids.tobytes(), np.append(0, ends + 1)[:-1]
        self.known.update(zip(words, (packed[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)), strict=True))

    def _ids(self, pieces: list[bytes], uncut: set[int]) -> list[bytes]:
        """The ids of different pieces as little-endian 32-bit integers. Some of
        them are texts that weren't cut."""
        if len(self.known) > _REMEMBERED // 2:
            # Words that recur move to the new half; the others are forgotten.
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, pieces))
        missing = [k for k, ids in enumerate(found) if ids is None]
        self.known.update((pieces[k], self.older[pieces[k]]) for k in missing if pieces[k] in self.older)
        fresh = [k for k in missing if pieces[k] not in self.known]
        lone = [k for k in fresh if k in uncut or len(pieces[k]) > _PIECE_BYTES or pieces[k][-1:].isspace()]
        self._learn([pieces[k] for k in sorted(set(fresh).difference(lone))])
        for k, ids in zip(lone, self._encode([pieces[k].decode() for k in lone]), strict=True):
            found[k] = np.array(ids, "<u4").tobytes()
        return [self.known[piece] if ids is None else ids for piece, ids in zip(pieces, found, strict=True)]

    def _together(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        first, last = int(offsets[0]), int(offsets[-1])
        if first == last:
            return np.zeros(0, "<u4"), np.zeros(len(texts), np.int64)
        offsets, data = offsets - first, texts.buffers()[2].slice(first, last - first)
        letters = np.frombuffer(data, np.uint8)
        feeds = letters == _FEED
        starts = feeds | (letters == _SPACE)
        starts[1:] |= feeds[:-1]
        uncut = np.flatnonzero(pc.match_substring_regex(texts, self.uncut).to_numpy(zero_copy_only=False))
        for k in uncut.tolist():
            starts[offsets[k] : offsets[k + 1]] = False
        starts[offsets[offsets < len(letters)]] = True
        cuts = np.append(np.flatnonzero(starts), len(letters)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]).dictionary_encode()
        which = pieces.indices.to_numpy()
        packed = self._ids(pieces.dictionary.to_pylist(), set(which[np.searchsorted(cuts, offsets[uncut])].tolist()))
        # The ids of each piece, from those of the different ones.
        ids = pa.array(packed, pa.binary()).take(pieces.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int32)[: len(ids) + 1] // 4
        return np.frombuffer(ids.buffers()[2], "<u4")[: ends[-1]], np.diff(ends[np.searchsorted(cuts, offsets)])

    def batches(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The ids of some texts in a row after another: the first text's place,
        the ids, and how many each text has."""
        sizes = np.cumsum(pc.binary_length(texts).to_numpy()) // _BYTES
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield a, *self._together(texts.slice(a, b - a))


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def token_counts(texts: list[str], tokenizer: str) -> list[int]:
    """How many ids each text has in the token files, without the end."""
    return [count for _, _, counts in _encoder(tokenizer).batches(pa.array(texts, pa.string())) for count in counts.tolist()]


def _encoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            give_back_memory()
            for first, ids, counts in _encoder(path).batches(batch["text"]):
                ends = np.cumsum(counts)
                values = np.insert(ids, ends, END_ID).view("<i4")
                offsets = np.append(0, ends + np.arange(1, len(ends) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
                places = pa.array(np.arange(written, written + len(counts)))
                written += len(counts)
                doc_ids, shards = (batch[name].slice(first, len(counts)) for name in ("doc_id", "shard"))
                yield pa.RecordBatch.from_arrays([doc_ids, shards, places, lists], names=["doc_id", "shard", "place", "ids"])

    return run


def write_tokens(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Encode whole texts, end each document with id 0, and write (doc_id,
    shard, place, ids) as ORC in ascending order of doc_id, NULL first. A shard is
    one task's range of ids, and place a row's number in it. A NULL text is an
    empty one.

    Rows are dealt by doc_id and text, so a doc_id that repeats without end
    still spreads over shards.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(_encoded(tokenizer), "doc_id bigint, shard int, place bigint, ids array<int>")
        .write.option("compression", "zstd")
        .option("orc.create.index", "true")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.stripe.size", str(STRIPE_BYTES))
        .option("orc.row.index.stride", "1000")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The rows of the files, or of some documents only; for those, Spark reads
    just the stripes and row groups whose index admits one of them."""
    tokens = spark.read.orc(path)
    return tokens if doc_ids is None else tokens.where(F.col("doc_id").isin(doc_ids))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [np.asarray(row.values.to_numpy(), "<u4") for row in batch["ids"]]
        sums = pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())
        sizes = pa.array([len(x) for x in ids], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["shard"], batch["place"], sizes, sums], names=["doc_id", "shard", "place", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the corpus' row of tokens, from the files:
    doc_id, start, n_tokens, and ids_crc32 of the ids as unsigned 32-bit
    little-endian integers. Rows of one doc_id follow each other as in the files."""
    shared_dir(spark)
    # Four numbers a document, stored because they are read twice.
    rows = spark.read.orc(path).mapInArrow(_digested, "doc_id bigint, shard int, place bigint, n_tokens bigint, ids_crc32 bigint").checkpoint()
    earlier = (Window.unboundedPreceding, -1)
    # A shard's row for each shard: as many rows as the writer had tasks.
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = shards.select("shard", F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard").orderBy("place").rowsBetween(*earlier)
    return (
        rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(before, "shard")
        .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )


def tokenised(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write documents to a new token folder and return its index."""
    path = f"{run_folder(documents.sparkSession, 'tokens')}/tokens.orc"
    write_tokens(documents, path, tokenizer)
    return token_index(documents.sparkSession, path)

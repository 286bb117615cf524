"""Toxicity scores of texts, read after disguised words are restored.

Labelled texts give each word and each beginning of a word a weight: how much
more often toxic texts hold it. A text is scored by its three heaviest words,
so one insult counts the same in a short and in a long text. Weights that are
used to fit the score come from the other half of the labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.deobfuscation import Decoder, trigram_model
from starloom.llm.tasks import give_back_memory, text_and_place
from starloom.llm.words import text_values
from starloom.session import shared_dir

#: Labelled texts that train the model at most, the first by a hash of the id.
TRAINING_ROWS = 20_000
#: Toxic training texts that a word needs to get a weight.
MIN_TOXIC = 3
#: Lengths of word beginnings that get weights of their own.
BEGINNINGS = (4, 5, 6)
_HEAVIEST = 3
_REMEMBERED = 1_000_000
_EDGES = ".,;:!?\"'()[]{}<>*&%#"
#: Letters of the shortest heavy word that is also looked for in two parts.
_SPLIT_LETTERS = 4


@dataclass
class ToxicityModel:
    """Trigram model for restoring words, weights of words, and the score."""

    trigrams: np.ndarray
    weights: dict[str, float]
    coefficients: np.ndarray


def _features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


class _Reader(dict):
    """Word as written to what is wanted of its restored form. ``heavy`` words
    are also found where a space splits them in two."""

    def __init__(self, trigrams: np.ndarray, wanted, heavy: Iterable[str] = ()):
        self.decoder = Decoder(trigrams)
        self.wanted = wanted
        self.heavy = {word + end for word in heavy if len(word) >= _SPLIT_LETTERS for end in ("", *".,;:!?")}

    def __missing__(self, word: str):
        self[word] = found = self.wanted(self.decoder.restore(word.strip(_EDGES)).strip(_EDGES))
        return found

    def words(self, text: bytes | None) -> set[str]:
        if len(self) > _REMEMBERED:
            self.clear()
        words = self.decoder.respaced((text or b"").decode().lower()).split()
        found = set(words)
        split = self.heavy.intersection(map(add, words, islice(words, 1, None)))
        if split:
            for pair in {pair for pair in pairwise(words) if add(*pair) in split}:
                found.update(self.decoder.joined(*pair).split())
        return found


def _counted(trigrams: Broadcast):
    """In how many toxic and other texts of each half a feature occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(trigrams.value, _features)
        for batch in batches:
            counts: Counter = Counter()
            for text, half, toxic in zip(text_values(batch["text"]), batch["half"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                found = {feature for word in reader.words(text) for feature in reader[word]}
                counts.update((half, toxic, feature) for feature in found)
                counts[half, toxic, ""] += 1
            columns = [*zip(*counts, strict=True)] or [(), (), ()]
            types = [pa.int32(), pa.int32(), pa.string()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts.values(), pa.int64())], names=["half", "toxic", "feature", "n"])

    return run


def _weights(counts: list, halves: tuple[int, ...]) -> dict[str, float]:
    """Log ratios of a feature's frequency in toxic and in other texts."""
    found: dict[str, list[int]] = {}
    for row in counts:
        if row["half"] in halves:
            both = found.setdefault(row["feature"], [0, 0])
            both[0] += row["toxic"]
            both[1] += row["other"]
    toxic, other = found.pop("", [0, 0])
    ratio = (other + 1) / (toxic + 1)
    weights = {f: float(np.log((t + 0.5) / (o + 0.5) * ratio)) for f, (t, o) in found.items() if t >= MIN_TOXIC}
    return {feature: weight for feature, weight in weights.items() if weight > 1}


def _heaviest(trigrams: Broadcast, weights: Broadcast):
    """The weights of each text's heaviest words, for the weights of its half."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [_weigher(trigrams.value, table) for table in weights.value]
        for batch in batches:
            halves = batch["half"].to_pylist()
            rows = [_top(readers[half], text) for half, text in zip(halves, text_values(batch["text"]), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(rows, pa.list_(pa.float64()))], names=["toxic", "heaviest"])

    return run


def _weigher(trigrams: np.ndarray, weights: dict[str, float]) -> _Reader:
    return _Reader(trigrams, lambda word: max((weights.get(f, 0.0) for f in _features(word)), default=0.0), weights)


def _top(reader: _Reader, text: bytes | None) -> list[float]:
    words = reader.words(text)
    return (sorted(filter(None, map(reader.__getitem__, words)), reverse=True) + [0.0] * _HEAVIEST)[:_HEAVIEST]


def _fitted(heaviest: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method."""
    inputs = np.column_stack([np.ones(len(heaviest)), heaviest])
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ coefficients, -30, 30)))
        curvature = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(len(coefficients)) * 0.1
        coefficients += np.linalg.solve(curvature, inputs.T @ (toxic - chance) - 0.1 * coefficients)
    return coefficients


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

    The trigram model covers all documents; the rest uses up to
    ``TRAINING_ROWS`` labelled ones. Labels that are NULL or belong to no
    document are left out. Without toxic examples every score is low.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    trigrams = spark.sparkContext.broadcast(trigram_model(documents))
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
        .withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int"))
    )
    # At most TRAINING_ROWS rows of three numbers.
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    training = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic", "half").checkpoint()
    is_toxic = F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)
    counts = (
        training.mapInArrow(_counted(trigrams), "half int, toxic int, feature string, n bigint")
        .groupBy("half", "feature").agg(F.sum(is_toxic).alias("toxic"), F.sum(F.col("n") - is_toxic).alias("other"))
    )
    total = counts.groupBy("feature").agg(F.sum("toxic").alias("t")).where((F.col("t") >= MIN_TOXIC) | (F.col("feature") == "")).select("feature")
    found = counts.join(total, "feature").collect()
    other_half = spark.sparkContext.broadcast([_weights(found, (1,)), _weights(found, (0,))])
    rows = training.mapInArrow(_heaviest(trigrams, other_half), "toxic int, heaviest array<double>").collect()
    heaviest = np.array([row["heaviest"] for row in rows]).reshape(-1, _HEAVIEST)
    coefficients = _fitted(heaviest, np.array([row["toxic"] for row in rows], float))
    if not any(row["toxic"] for row in rows):
        coefficients = np.array([-5.0, *[0.0] * _HEAVIEST])
    return ToxicityModel(trigrams.value, _weights(found, (0, 1)), coefficients)


def _scored(model: Broadcast, place: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        reader = _weigher(model.value.trigrams, model.value.weights)
        for batch in batches:
            heaviest = np.array([_top(reader, text) for text in text_values(batch.column(place))]).reshape(-1, _HEAVIEST)
            chance = 1 / (1 + np.exp(-np.clip(heaviest @ model.value.coefficients[1:] + model.value.coefficients[0], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(chance, pa.float64())], names=batch.schema.names)

    return run


def with_toxicity(documents: DataFrame, model: ToxicityModel, out: str = "toxicity") -> DataFrame:
    """Add ``out``, from 0 to 1, to documents (text and any columns): how
    likely the whole text is toxic. Texts that are NULL or empty score as texts
    without toxic words. A column already named ``out`` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop(out)
    schema = kept.withColumn(out, F.lit(0.0)).schema
    sent, place = text_and_place(kept, out)
    return sent.mapInArrow(_scored(shared, place), schema)

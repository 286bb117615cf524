"""Documents that share most of their word n-grams, joined exactly.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold. The join partitions vertically: the global n-gram order
is cut into fragments, every fragment is matched on its own, and the overlaps
of a pair, counted part by part, are summed.

* Documents with equal sets form a class, and only classes are compared.
* Fragments count in how many classes each n-gram occurs. A link needs most of
  a class's n-grams to occur elsewhere, so classes with too many n-grams of
  their own leave at once.
* The rest are ordered from rare to frequent n-grams. Linked classes share one
  of their first n-grams, at positions that still allow the overlap.
* Classes listed under an n-gram are first compared with the most central one
  alone. What that joins is one component and needs no further comparison,
  so a group of near copies costs its size and not the square of it. Only
  pairs that may link different components are compared afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import fragments
from starloom.llm.joins import join_decisions
from starloom.llm.tasks import give_back_memory
from starloom.llm.words import mix, ngram_hashes, text_values, word_hashes
from starloom.operators.graph import connected_components
from starloom.session import shared_dir

#: Bytes kept of each key: with the fragment's number over 45 bits, and a
#: coincidence can only suggest a pair, which then fails the count.
_WIDTH = 5
#: Parts in which a pair's overlap is counted.
_PARTS = 4


def shingle_set(text: bytes | None, n: int) -> np.ndarray:
    """Hashes of the distinct word n-grams of a text, A-Z in lower case. A
    text of fewer words is one n-gram; one without words has none."""
    hashes = word_hashes((text or b"").lower())
    if 0 < len(hashes) < n:
        return mix(ngram_hashes(hashes, len(hashes)) + np.uint64(len(hashes)))
    return np.unique(ngram_hashes(hashes, n))


def _class_id(grams: np.ndarray) -> int:
    """Equal for equal sets."""
    return int(mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _profiles(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        for batch in batches:
            sets = [shingle_set(text, n) for text in text_values(batch["text"])]
            classes = pa.array([_class_id(s) if len(s) else None for s in sets], pa.int64())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], sizes, classes], names=["doc_id", "text_hash", "n_shingles", "class"]
            )

    return run


def _packed_sets(n: int, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()

        def sets():
            for batch in batches:
                for text in text_values(batch["text"]):
                    grams = shingle_set(text, n)
                    if len(grams):
                        yield _class_id(grams), len(grams), grams, np.zeros(len(grams), np.int32)

        return fragments.pack(sets(), count, _WIDTH)

    return run


def _shared_grams(table: pa.Table, count: int) -> pa.Table:
    """For the classes: the fragment's n-grams that other classes have too, and
    in how many classes each occurs."""
    number = np.uint64(table["fragment"][0].as_py())
    entries = fragments.unpack(table, _WIDTH)
    order, _ = fragments.shared_groups(entries[0])
    keys, classes, sizes = (entries[k][order] for k in (0, 2, 3))
    del entries
    # Documents of one class bring the same n-grams; they count once.
    order = np.lexsort((classes, keys))
    keys, classes, sizes = keys[order], classes[order], sizes[order]
    once = np.ones(len(keys), bool)
    once[1:] = (keys[1:] != keys[:-1]) | (classes[1:] != classes[:-1])
    keys, classes, sizes = keys[once], classes[once], sizes[once]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    frequency = counts[inverse]
    keep = frequency > 1
    return fragments.to_owners(classes[keep], sizes[keep], keys[keep] | (number << np.uint64(40)), frequency[keep], count)


def _least_overlap(size: F.Column, percent: int) -> F.Column:
    """The fewest common n-grams that a set of this size needs for a link."""
    return F.ceil(size * percent / F.lit(100)).cast("int")


def _may_link(percent: int) -> F.Column:
    """Whether two sets can still link if the n-grams before their positions
    i and j are not common: bounds of the overlap and of the union."""
    overlap = F.least(F.col("size") - F.col("i"), F.col("other_size") - F.col("j"))
    union = F.greatest(F.col("size") + F.col("j"), F.col("other_size") + F.col("i"))
    return overlap * 100 >= union * percent


def _links(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose overlap, counted in parts and summed, reaches
    the threshold."""
    left = parts.select(F.col("class").alias("src"), "part", "size", F.col("grams").alias("left"))
    right = parts.select(F.col("class").alias("dst"), "part", F.col("size").alias("other_size"), F.col("grams").alias("right"))
    counted = (
        pairs.join(left, "src")
        .join(right, ["dst", "part"])
        .groupBy("src", "dst", "size", "other_size")
        .agg(F.sum(F.size(F.array_intersect("left", "right"))).alias("overlap"))
    )
    union = F.col("size") + F.col("other_size") - F.col("overlap")
    return counted.where(F.col("overlap") * 100 >= union * percent).select("src", "dst")


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of documents (doc_id, text): doc_id, text_hash, n_shingles,
    component (a number for all that links lead to, NULL without n-grams) and
    component_id, the least doc_id in it. Texts link from a similarity of
    ``percent`` hundredths on.

    A NULL, empty or blank text has no n-grams and links with nothing; so its
    component is its own doc_id. Repeated rows and repeated ids are rows of
    their own. A NULL doc_id is never the least of a component that has others.
    """
    shared_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(_profiles(n), "doc_id bigint, text_hash bigint, n_shingles bigint, class bigint")
        .checkpoint()
    )
    total = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    count = fragments.fragment_count(total)
    packed = texts.select("text").mapInArrow(_packed_sets(n, count), fragments.PACKED)
    found = fragments.match(packed, _shared_grams, count)
    shared = (
        found.select(
            F.col("owner").alias("class"),
            F.col("mark").cast("int").alias("size"),
            F.arrays_zip(F.col("positions").alias("frequency"), F.col("keys").alias("grams")).alias("grams"),
        )
        .where(F.size("grams") >= _least_overlap(F.col("size"), percent))
        .withColumn("grams", F.array_sort("grams"))
        .checkpoint()
    )
    listed = _listed(shared, percent).checkpoint()
    parts = shared.select(
        "class",
        "size",
        F.posexplode(F.array(*[_part("grams.grams", part) for part in range(_PARTS)])).alias("part", "grams"),
    )
    centers = listed.groupBy("gram").agg(F.min(F.struct("i", "class", "size")).alias("center"))
    near = (
        listed.join(centers, "gram")
        .withColumns({"j": F.col("center.i"), "other_size": F.col("center.size"), "other": F.col("center.class")})
        .where((F.col("class") != F.col("other")) & _may_link(percent))
        .select(F.col("class").alias("src"), F.col("other").alias("dst"))
        .distinct()
    )
    links = _links(near, parts, percent).checkpoint()
    rest = _links(_across(listed, centers, connected_components(shared, "class", links), percent), parts, percent)
    components = connected_components(shared, "class", links.unionByName(rest))
    classes = (
        profiles.groupBy("class").agg(F.min("doc_id").alias("least"))
        .where(F.col("class").isNotNull())
        .join(components, "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("class", "component", "component_id")
    return profiles.join(named, "class", "left").select(
        "doc_id", "text_hash", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Documents (doc_id, text and any columns) with one row of each component:
    the one with the least doc_id. Rows without words all stay."""
    found = similar_documents(documents, n, percent).where(F.col("component").isNotNull())
    found = found.groupBy("component", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = found.groupBy("component").agg(F.min_by("text_hash", first).alias("kept_hash"), F.min_by("doc_id", first).alias("kept_id"))
    judged = found.join(kept, "component").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    )
    # Kept rows that occur once need no decision.
    decided = judged.where(~F.col("kept") | (F.col("rows") > 1)).select("doc_id", "text_hash", "kept").checkpoint()
    rest = join_decisions(documents, decided.drop("kept"), "left_anti")
    repeated = decided.where("kept").drop("kept")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(join_decisions(documents, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def _part(grams: str, part: int) -> F.Column:
    """The n-grams of every ``_PARTS``th fragment."""
    return F.filter(grams, lambda gram: F.pmod(F.shiftright(gram, 40), F.lit(_PARTS)) == part)


def _listed(shared: DataFrame, percent: int) -> DataFrame:
    """Each class under the first n-grams of its order, which begins with those
    that no other class has: (gram, class, size, i), i counted from 0."""
    alone = F.col("size") - F.size("grams")
    first = F.col("size") - _least_overlap(F.col("size"), percent) - alone + 1
    return shared.select("class", "size", alone.alias("alone"), F.posexplode(F.slice("grams", F.lit(1), first)).alias("k", "g")).select(
        F.col("g.grams").alias("gram"), "class", "size", (F.col("alone") + F.col("k")).alias("i")
    )


def _across(listed: DataFrame, centers: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs under a common n-gram that may link and are in different
    components so far. One of the two is then outside the component of the
    n-gram's central class, so only those meet the whole list."""
    labelled = listed.join(labels, "class")
    middle = centers.select("gram", F.col("center.class").alias("class")).join(labels, "class").select("gram", F.col("component").alias("middle"))
    outside = labelled.join(middle, "gram").where(F.col("component") != F.col("middle")).drop("middle")
    other = labelled.select(
        "gram", F.col("class").alias("other"), F.col("size").alias("other_size"), F.col("i").alias("j"), F.col("component").alias("theirs")
    )
    return (
        outside.join(other, "gram")
        .where((F.col("component") != F.col("theirs")) & _may_link(percent))
        .select(F.least("class", "other").alias("src"), F.greatest("class", "other").alias("dst"))
        .distinct()
    )

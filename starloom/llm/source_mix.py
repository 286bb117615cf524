"""Mixing of text sources to target weights on a fixed schedule.

The mix is a row of slots of about equally many words. The van der Corput
sequence orders them: the slot numbers, taken as points between 0 and 1, lie in
one interval for each source, as long as its share; reading each number's bits
backwards gives its time. Every stretch of the schedule then holds each source
in close to its share, without random draws. A source's slots, ranked by time,
take its blocks in turn: its documents in a shuffled order, cut into blocks of equally
many words. A source that is larger than its target gives some of its blocks,
a smaller one gives them again, up to a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.joins import join_decisions
from starloom.operators.ranking import running_totals
from starloom.session import shared_dir

#: Words in a slot, about.
SLOT_WORDS = 128
#: How often a source's words may be taken.
MOST_REPEATS = 3
#: Slots that one row of the schedule's first step stands for.
_CHUNK = 4096
#: Bits of the slots, about, that one task ranks.
_STRETCH_BITS = 16

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add number, weight and target to one row per source (source, source_size).

    Sources weigh 1, 2, 3, repeating, in the order of their names' code
    points, the NULL source last. The targets sum to the size of all. A source
    stops at ``MOST_REPEATS`` times its size, and what it leaves is shared by
    weight among the others, until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("number", F.row_number().over(by_name))
    weighed = weighed.withColumn("weight", F.pmod(F.col("number") - 1, F.lit(3)) + 1)
    # Sources reach their limit in this order. One does if its share, with all
    # before it at their limits, is above its own.
    limit = F.col("source_size") * F.lit(float(MOST_REPEATS))
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        weighed.withColumn("_level", level)
        .withColumn("_full", F.col("_level") * F.col("weight") >= limit)
        .withColumn("_common", F.min(F.when(~F.col("_full"), F.struct(limit / F.col("weight"), F.col("_level")))).over(everything)["_level"])
        .withColumn("target", F.when(F.col("_full"), limit).otherwise(F.col("_common") * F.col("weight")))
        .drop("_level", "_full", "_common")
    )


def _placed(rows: DataFrame) -> DataFrame:
    """Each document's first word in its source's shuffled order. A hash puts
    documents into buckets and orders them there, about as many buckets as
    documents in one, so a source with most of the documents is still spread
    over all tasks."""
    buckets = int(rows.count() ** 0.5) + 1
    rows = rows.withColumn("_order", F.xxhash64("doc_id", "text_hash", F.lit("order")))
    rows = rows.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    earlier = (Window.unboundedPreceding, -1)
    totals = rows.groupBy("number", "_bucket").agg(F.sum("size").alias("_words"))
    offset = F.sum("_words").over(Window.partitionBy("number").orderBy("_bucket").rowsBetween(*earlier))
    offsets = totals.select("number", "_bucket", F.coalesce(offset, F.lit(0)).alias("_offset"))
    inside = F.sum("size").over(Window.partitionBy("number", "_bucket").orderBy("_order", "row").rowsBetween(*earlier))
    return (
        rows.withColumn("_inside", F.coalesce(inside, F.lit(0)))
        .join(offsets, ["number", "_bucket"])
        .select("row", "number", "size", (F.col("_offset") + F.col("_inside")).alias("first_word"))
    )


def _schedule(sources: DataFrame) -> DataFrame:
    """The slots of the mix: number (of the source), block, words (taken from
    the block's start) and time, by which the slots are in order."""
    size, words = F.col("source_size"), F.round("target").cast("bigint")
    sources = sources.where(words > 0).select(
        "number",
        F.expr(f"(source_size + {SLOT_WORDS - 1}) div {SLOT_WORDS}").alias("blocks"),
        size.alias("source_size"),
        words.alias("wanted"),
    )
    in_last_turn = F.expr(f"(wanted % source_size + {SLOT_WORDS - 1}) div {SLOT_WORDS}")
    sources = sources.withColumn("slots", F.expr("wanted div source_size") * F.col("blocks") + in_last_turn)
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    sources = sources.withColumn("first_slot", F.coalesce(F.sum("slots").over(earlier), F.lit(0)))
    bits = F.ceil(F.log2(F.sum("slots").over(Window.partitionBy()) + 1)) - _STRETCH_BITS
    sources = sources.withColumn("bits", F.greatest(bits, F.lit(1)).cast("int"))
    # A row for every few thousand slots first, so that no task makes all the
    # slots of a large source.
    chunks = sources.withColumn("chunk", F.explode(F.expr(f"sequence(0L, slots - 1, {_CHUNK}L)"))).repartition("number", "chunk")
    points = chunks.withColumn("point", F.explode(F.expr(f"sequence(first_slot + chunk, first_slot + least(chunk + {_CHUNK}L, slots) - 1)")))
    backwards = F.reverse(F.lpad(F.bin("point"), 64, "0"))
    slots = points.select(
        "number", "blocks", "source_size", "wanted", F.lit(1).alias("one"),
        F.conv(backwards, 2, 10).cast("decimal(20,0)").alias("time"),
        F.left(backwards, F.col("bits")).alias("stretch"),
    )
    ranked = running_totals(slots, "number", ["time"], "stretch", "one", "_seq", "nth").withColumn("rank", F.col("nth") - 1)
    taken = F.expr(f"(rank div blocks) * source_size + (rank % blocks) * {SLOT_WORDS}")
    return ranked.select(
        "number",
        (F.col("rank") % F.col("blocks")).alias("block"),
        F.least(F.lit(SLOT_WORDS), F.col("wanted") - taken).alias("words"),
        "time",
    )


def _rows(documents: DataFrame) -> DataFrame:
    """Documents without their texts, each row with a number of its own."""
    shared_dir(documents.sparkSession)
    text = F.col("text").cast("string")
    return (
        documents.select("doc_id", F.col("source").cast("string").alias("source"), F.xxhash64(text).alias("text_hash"), word_count(text).alias("size"))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )


def _mixed(rows: DataFrame, sources: DataFrame) -> DataFrame:
    numbers = sources.select(F.col("source").alias("_source"), "number")
    numbered = rows.join(numbers, F.col("source").eqNullSafe(F.col("_source")))
    pieces = (
        _placed(numbered)
        .where("size > 0")
        .withColumn("block", F.explode(F.expr(f"sequence(first_word div {SLOT_WORDS}, (first_word + size - 1) div {SLOT_WORDS})")))
        .withColumn("from", F.greatest(F.col("first_word"), F.col("block") * SLOT_WORDS))
        .withColumn("to", F.least(F.col("first_word") + F.col("size"), (F.col("block") + 1) * SLOT_WORDS))
    )
    end = F.least(F.col("to"), F.col("block") * SLOT_WORDS + F.col("words"))
    return (
        pieces.join(_schedule(sources).hint("merge"), ["number", "block"])
        .where(end > F.col("from"))
        .select("time", "row", (F.col("from") - F.col("first_word")).alias("start"), (end - F.col("from")).alias("taken"))
    )


def _sources(rows: DataFrame) -> DataFrame:
    return source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))


def mix_sources(documents: DataFrame) -> DataFrame:
    """The mix itself: (time, doc_id, source, start, taken), one row for each
    run of words, in order of time and start; ``taken`` words of the document
    from word ``start`` on."""
    rows = _rows(documents)
    return _mixed(rows, _sources(rows)).join(rows, "row").select("time", "doc_id", "source", "start", "taken")


def words_taken(documents: DataFrame) -> DataFrame:
    """Per row of documents (doc_id, text, source): doc_id, text_hash, size in
    words, source_size, target (its source's, in words) and taken, the words
    that the mix takes of it, repeats counted.

    A NULL or blank text has size 0 and gives nothing; so does a source of
    such texts, whose target is 0. A NULL source is a source of its own.
    """
    rows = _rows(documents)
    sources = _sources(rows)
    taken = _mixed(rows, sources).groupBy("row").agg(F.sum("taken").alias("taken"))
    named = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        rows.join(taken.hint("merge"), "row", "left")
        .join(named, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "text_hash", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """Whole documents (doc_id, text, source and any columns) in the mix's
    proportions: each as often as the mix takes its words, rounded."""
    taken = words_taken(documents).where("taken > 0")
    copies = taken.groupBy("doc_id", "text_hash").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))
    counted = join_decisions(documents, copies.where("_copies > 0").checkpoint(), "inner")
    return counted.withColumn("_copies", F.explode(F.expr("sequence(1, _copies)"))).drop("_copies")

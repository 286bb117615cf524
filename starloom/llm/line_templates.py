"""Removal of boilerplate lines by their templates.

Lines such as "Posted by Ann at 10:42" repeat with other names and times. A
tree of fixed depth groups lines: by their number of words, then by their first
words, with words that hold a digit taken as variable. A line's first template
is the line itself without its numbers. Others keep the words that enough
documents of the leaf have at their position, and generalise the rest to a
placeholder: first the rare words, then more and more common ones, since a
frequent name or place is still a variable. Lines with a template that recurs
across documents are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.joins import broadcast_if_small, join_decisions
from starloom.session import shared_dir

#: Leading words in the tree; lines of fewer than seven words have fewer.
DEPTH = 3
#: Documents that a template must recur in to be dropped.
MIN_DOCUMENTS = 5
#: A word's level rises by one each time this many times as many texts have it.
LEVEL = 4
#: Share of a template's positions that must be words. Where other words than
#: numbers vary, only positions after the leading words count.
FIXED_SHARE = 0.5
#: Positions after the leading words where such lines must have the same word,
#: or all a number. Ordinary sentences often share a beginning and a few words.
AGREEING = 4
#: Words of the shortest lines in which other words than numbers may vary. Below
#: DEPTH + AGREEING, all but one position must agree, one of them in a number.
SHORTEST = 4
VARIABLE = "<*>"

_WORD = r"[^\x20\x09-\x0D]+"

_LEADING = r"^[\x20\x09-\x0D]*([^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+[^\x20\x09-\x0D]+){0,%d})" % (DEPTH - 1)


def _words(line: Column | str) -> Column:
    """The line's words; those with a digit are variable."""
    return F.transform(
        F.regexp_extract_all(line, F.lit(f"({_WORD})")),
        lambda word: F.when(word.rlike("[0-9]"), VARIABLE).otherwise(word),
    )


def _named(words: Column | str) -> Column:
    """How many of the words are not variable."""
    return F.size(F.filter(words, lambda word: word != VARIABLE))


def _depth(words: Column) -> Column:
    """How many leading words the tree uses for lines of so many words."""
    return F.least(F.lit(DEPTH), F.greatest(F.lit(1), F.floor((words - 1) / 2))).cast("int")


def _after_leading(words: str, of: str) -> Column:
    return F.slice(words, _depth(F.size(of)) + 1, F.size(of))


def _numbers(words: Column) -> Column:
    return F.size(F.filter(words, lambda word: word == VARIABLE))


def _is_template(template: str, words: str) -> Column:
    """Whether lines that differ in more than numbers are still of one kind. The
    leading words are equal in all of a leaf and prove nothing."""
    after, numbers = _after_leading(template, words), _numbers(_after_leading(words, words))
    agreeing = _named(after) + numbers
    long = (_named(after) >= F.size(after) * FIXED_SHARE) & (agreeing >= AGREEING)
    short = (_named(after) >= 1) & (numbers >= 1) & (agreeing >= F.size(after) - 1)
    return F.when(F.size(words) >= DEPTH + AGREEING, long).otherwise(short)


def _lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line, content, leaf) for every line that has a word."""
    text = F.col("text").cast("string")
    lines = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line", "content"))
    lines = lines.withColumn("leading", F.regexp_extract("content", _LEADING, 1)).where("leading != ''")
    count = F.regexp_count("content", F.lit(_WORD))
    return lines.withColumn("leaf", F.xxhash64(count, F.slice(_words("leading"), 1, _depth(count)))).drop("leading")


def _recurring(templates: DataFrame) -> DataFrame:
    """Templates of at least ``MIN_DOCUMENTS`` different texts: template, documents."""
    texts = templates.select("template", "text_hash").distinct().groupBy("template").agg(F.count(F.lit(1)).alias("documents"))
    return texts.where(F.col("documents") >= MIN_DOCUMENTS)


def _general_templates(inside: DataFrame) -> DataFrame:
    """Templates of lines (form, leaf, words, text_hash) in which rare words are
    variable: form, template. A form has one for each level of its words."""
    # Other lines can't agree in enough places.
    with_number = (F.size("words") >= SHORTEST) & (_numbers(_after_leading("words", "words")) >= 1)
    inside = inside.where((F.size("words") >= DEPTH + AGREEING) | with_number)
    words = inside.select("leaf", "text_hash", F.posexplode("words").alias("position", "word")).where(F.col("word") != VARIABLE)
    texts = words.distinct().groupBy("leaf", "position", "word").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= MIN_DOCUMENTS)
    level = F.floor(F.log(float(LEVEL), F.col("texts") / MIN_DOCUMENTS)).cast("int")
    kept = texts.select("leaf", "position", "word", level.alias("level")).checkpoint()
    forms = inside.select("form", "leaf", "words").distinct()
    found = (
        forms.select("form", "leaf", F.posexplode("words").alias("position", "word"))
        .join(broadcast_if_small(kept), ["leaf", "position", "word"])
        .groupBy("form").agg(F.map_from_entries(F.collect_list(F.struct("position", "level"))).alias("levels"))
    )
    # One row for each level that the form's words have.
    each = forms.join(found, "form").withColumn("least", F.explode(F.array_distinct(F.map_values("levels"))))
    stays = lambda word, position: F.when(F.coalesce(F.element_at("levels", position), F.lit(-1)) >= F.col("least"), word).otherwise(VARIABLE)
    general = each.withColumn("template", F.transform("words", stays)).where(F.col("template") != F.col("words"))
    return general.where(_is_template("template", "words")).select("form", F.concat_ws(" ", "template").alias("template"))


def recurring_lines(documents: DataFrame) -> DataFrame:
    """Lines with a template that recurs: doc_id, text_hash, line (from 0),
    template and its number of documents; a line may have several. Texts that
    are equal count as one document."""
    shared_dir(documents.sparkSession)
    lines = _lines(documents)
    leaves = (
        lines.select("leaf", "text_hash").distinct().groupBy("leaf").agg(F.count(F.lit(1)).alias("leaf_documents"))
        .where(F.col("leaf_documents") >= MIN_DOCUMENTS).select("leaf")
        .checkpoint()
    )
    inside = lines.join(broadcast_if_small(leaves), "leaf").withColumn("words", _words("content"))
    inside = inside.withColumn("form", F.xxhash64("leaf", "words")).checkpoint()
    # Lines that are mostly numbers have to recur as they are.
    own = F.when(_named("words") >= F.size("words") * FIXED_SHARE, F.concat_ws(" ", "words")).otherwise(
        F.concat_ws(" ", F.regexp_extract_all("content", F.lit(f"({_WORD})")))
    )
    columns = ["doc_id", "text_hash", "line", "template"]
    templates = inside.withColumn("template", own).select(*columns)
    general = _general_templates(inside).checkpoint()
    templates = templates.unionByName(inside.join(broadcast_if_small(general), "form").select(*columns)).checkpoint()
    return templates.join(broadcast_if_small(_recurring(templates).checkpoint()), "template").select(*columns, "documents")


def without_recurring_lines(documents: DataFrame) -> DataFrame:
    """Per row of documents (doc_id, text): doc_id, n_lines, n_dropped and
    text without the lines whose template recurs in at least ``MIN_DOCUMENTS``
    different texts.

    Lines without words stay. A NULL text stays NULL and has no
    lines; an empty one has one. Repeated rows are treated alike.
    """
    dropped = recurring_lines(documents).groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("dropped")).checkpoint()
    rows = join_decisions(documents.select("doc_id", F.col("text").cast("string").alias("text")), dropped, "left")
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line, number: ~F.array_contains("dropped", number))
    return rows.select(
        "doc_id",
        F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.concat_ws("\n", left)).alias("text"),
    )

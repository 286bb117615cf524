"""The corpus jobs over the tables of a folder, as functions of (spark, dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    decontamination,
    exact_search,
    jaccard_join,
    line_templates,
    page_text,
    source_mix,
    substring_dedup,
    token_files,
    toxicity,
    url_filter,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near duplicates."""
    found = jaccard_join.similar_documents(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    cleaned = substring_dedup.without_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", "kept_sha256")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(documents, _table(spark, folder, "benchmark"), out="found")
    return found.select("doc_id", "found.n_words", "found.n_hit", "found.n_items", "found.items_sha256", "found.contaminated")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the corpus' token files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.tokenised(_table(spark, folder, "documents"), tokenizer)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return source_mix.words_taken(_table(spark, folder, "documents")).drop("text_hash")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, from a model that never saw the labels of
    the held-out fifth."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = toxicity.train(documents, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.with_toxicity(documents, model, out="score")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted)


#: Verdicts for hosts and paths of the crawled pages.
PAGE_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked."""
    judged = url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines that others have too."""
    return line_templates.without_recurring_lines(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth, on a grid of
    1/256."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", exact_search.on_grid("embedding", 256).alias("vector"))
    return exact_search.nearest(vectors, F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.main_texts(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))

"""From raw documents to the token files of a training corpus.

Each stage takes (spark, docs, folder): all documents that the stage before it
kept, and the folder of the other tables. ``run`` stores every stage's result
before the next reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, jaccard_join, source_mix, token_files, toxicity
from starloom.session import run_folder

#: Texts at least this likely to be toxic are rejected.
TOXIC = 0.5


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic. NULL and empty texts stay, and repeated rows
    are judged alike."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.with_toxicity(docs, model, out="_toxicity").where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates, repeated rows included. Texts
    without words are no duplicates and stay."""
    return jaccard_join.without_near_duplicates(docs)


def reject_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't contaminated by the benchmark. NULL and empty texts
    stay."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_benchmark_text(docs, benchmark, out="_benchmark_text")
    return found.where(~F.col("_benchmark_text.contaminated")).drop("_benchmark_text")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them. Texts without words give it
    nothing and go; rows without a source are a source of their own."""
    return source_mix.mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return their index, a row for each of ``docs``;
    a NULL text is an empty one."""
    return token_files.tokenised(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", reject_benchmark_text),
    ("source_mix", mix_to_weights),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; returns the index of the token
    files."""
    work = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = f"{work}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

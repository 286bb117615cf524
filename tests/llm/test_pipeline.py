"""All stages of the corpus pipeline on small rows built here.

All texts, labels and benchmark items are made up for this test.
"""

from __future__ import annotations

import os
import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline

PLAIN = "the quiet river runs past a small stone market where people meet and talk about winter".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, toxicity string"


def test_every_stage_works_on_what_the_one_before_it_kept(spark, scratch_dir, monkeypatch):
    rng = random.Random(6)

    def text(middle: str = "", words: int = 60) -> str:
        chosen = [rng.choice(PLAIN) for _ in range(words)]
        return " ".join([*chosen[: words // 2], *middle.split(), *chosen[words // 2 :]])

    clean = {k: text() for k in range(0, 200, 2)}
    toxic = {k: text(("grumbler", "scoundrel")[k // 2 % 2]) for k in range(1, 200, 2)}
    question = text(words=20)
    base = text(words=200)
    others = [
        (300, base), (301, base), (302, base + " today"),  # an exact and a near copy
        (310, text(question)),  # holds a benchmark item
        (320, None), (321, ""), (322, " \n\t"),  # no words
        (330, text()),
    ]
    others.append(others[-1])  # a row that comes twice
    rows = [*clean.items(), *toxic.items(), *others]
    # A column named as a result is, and rows without a source.
    documents = spark.createDataFrame([(i, t, "en", (None, "books", "web")[i % 3], len(t or ""), "kept") for i, t in rows], SCHEMA)
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    monkeypatch.setattr(corpus_pipeline, "run_folder", lambda spark, job: f"{scratch_dir}/run")
    index = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {name: spark.read.parquet(f"{scratch_dir}/run/{name}") for name, _ in corpus_pipeline.STAGES[:-1]}
    assert all(stage.columns == documents.columns for stage in kept.values())
    ids = {name: Counter(row["doc_id"] for row in stage.collect()) for name, stage in kept.items()}

    assert ids["toxicity"] == Counter([*clean, *(i for i, _ in others)])
    assert ids["near_duplicates"] == Counter([*clean, 300, 310, 320, 321, 322, 330])
    assert ids["benchmark_decontamination"] == Counter([*clean, 300, 320, 321, 322, 330])
    mixed = ids["source_mix"]
    assert set(mixed) <= {*clean, 300, 330} and max(mixed.values()) <= 3
    assert {row["source"] for row in kept["source_mix"].collect()} == {None, "books", "web"}

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = dict(rows)
    start = 0
    for row in sorted(index, key=lambda row: row["start"]):
        assert row["start"] == start
        assert row["n_tokens"] == len(tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids) + 1
        start += row["n_tokens"]
    assert Counter(row["doc_id"] for row in index) == mixed

"""The corpus operators on small rows built here, against brute force.

All texts, ids and labels are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import (
    chat_windows,
    decontamination,
    deobfuscation,
    exact_search,
    jaccard_join,
    line_templates,
    source_mix,
    substring_dedup,
    token_files,
    toxicity,
    url_filter,
)

WORDS = "river stone paper lamp green quiet seven market cloud über año winter train glass honey".split()
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, source string, n_words string, size int"


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, NULL, empty, blank and long texts,
    repeated rows and ids; two columns are named as results are."""
    rng = random.Random(5)
    base, passage = _sentence(rng, 80), _sentence(rng, 60)
    texts = [base, base, base.replace(base.split()[40], "changed"), f"{_sentence(rng, 90)} {passage}", f"{passage}\n{_sentence(rng, 70)}"]
    texts += [None, "", " \t\n", "two words", "two words", _sentence(rng, 30_000), "x" * 100_000]
    texts += [_sentence(rng, rng.randrange(5, 120)) for _ in range(20)]
    found = [(k, text, rng.choice(["a", "b", None]), "kept", k) for k, text in enumerate(texts)]
    return [*found, found[3], found[5], (3, "another text of the same id", None, None, None), (None, base, "a", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_equal_brute_force(documents, rows):
    sets = []
    for doc, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(text)]
        sets.append((doc, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    group = list(range(len(sets)))
    for a, (_, one) in enumerate(sets):
        for b, (_, other) in enumerate(sets[:a]):
            if one and 100 * len(one & other) >= 80 * len(one | other):
                group = [group[b] if g == group[a] else g for g in group]
    ids = {g: min((d for (d, _), h in zip(sets, group, strict=True) if h == g and d is not None), default=None) for g in group}
    expected = [(d, len(s), ids[g]) for (d, s), g in zip(sets, group, strict=True)]
    found = jaccard_join.similar_documents(documents).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_one_row_of_each_group_stays_with_all_columns(documents, rows):
    kept = jaccard_join.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    texts = [row["text"] for row in kept.collect()]
    assert texts.count(rows[0][1]) == 1 and rows[2][1] not in texts and texts.count("two words") == 1
    assert texts.count(None) == 3 and texts.count("") == 1


def test_repeated_passages_equal_brute_force(documents, rows):
    first: dict[tuple, int] = {}
    for doc, text, *_ in rows:
        words = _words(text)
        for k in range(len(words) - 12 if doc is not None else 0):
            window = tuple(words[k : k + 13])
            first[window] = min(doc, first.get(window, doc))
    expected = []
    for doc, text, *_ in rows:
        words, gone = _words(text), set()
        for k in range(len(words) - 12 if doc is not None else 0):
            if first[tuple(words[k : k + 13])] < doc:
                gone.update(range(k, k + 13))
        expected.append((doc, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = substring_dedup.without_repeats(documents).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sum(row[2] for row in expected) > 60
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_benchmark_text_is_found_in_place(spark):
    item = "Which river is longer, the Nile or the Amazon, and by how many kilometres?"
    items = spark.createDataFrame([(1, item), (2, "Short one!"), (3, None), (None, "")], "item_id bigint, text string")
    text = f"Ünrelated… start. {item.upper()} The end, and a SHORT; one."
    docs = spark.createDataFrame([(1, text, "x"), (2, "nothing here", "y"), (3, None, None)], "doc_id bigint, text string, found string")
    found = {row["doc_id"]: row["found"] for row in decontamination.find_benchmark_text(docs, items, out="found").collect()}
    assert [text[s["start"] : s["end"]] for s in found[1]["spans"]] == [item.upper()[:-1], "SHORT; one"]
    assert found[1]["item_ids"] == ["1", "2"] and found[1]["contaminated"]
    assert (found[2]["n_words"], found[2]["n_hit"], found[3]["n_words"], found[3]["contaminated"]) == (2, 0, 0, False)


def test_many_benchmark_blocks_find_the_same(documents, monkeypatch):
    items = documents.select(F.col("doc_id").alias("item_id"), "text").where("doc_id in (3, 8, 14)")
    whole = decontamination.find_benchmark_text(documents, items, out="found").select("doc_id", "found.n_hit", "found.item_ids").collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    cut = decontamination.find_benchmark_text(documents, items, out="found").select("doc_id", "found.n_hit", "found.item_ids").collect()
    assert sorted(map(str, whole)) == sorted(map(str, cut))


class _Block:
    """Stands in for a broadcast block of benchmark texts."""

    def __init__(self, name: str, text: str):
        self.value = [(name, text.encode())]


def test_each_benchmark_block_is_built_once_a_batch(monkeypatch):
    built = []
    automaton = decontamination._Automaton
    monkeypatch.setattr(decontamination, "_Automaton", lambda items, window: (built.append(items), automaton(items, window))[1])
    blocks = [_Block(str(k), f"{WORDS[k]} {WORDS[k + 1]}") for k in range(7)]
    texts = [" ".join(WORDS[k : k + 5]) for k in range(100)]
    kind = pa.struct([("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string()))])
    batch = pa.RecordBatch.from_pydict({"text": texts})
    (found,) = decontamination._judged(blocks, 13, 20, kind)(iter([batch]))
    assert len(built) == 7
    for k, row in enumerate(found.column(0).to_pylist()):
        items = [j for j in range(7) if j in range(k, k + 4) and j + 1 < len(WORDS)]
        assert row["item_ids"] == [str(j) for j in items]
        assert row["n_hit"] == len({word for j in items for word in (j, j + 1)})


def test_texts_of_a_batch_are_searched_one_at_a_time():
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64())])
    batch = pa.RecordBatch.from_pydict({"text": ["river " + "lamp" * 5_000] * 500})
    tracemalloc.start()
    try:
        (found,) = decontamination._judged([_Block("a", "river")], 13, 20, kind)(iter([batch]))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.column(0).to_pylist() == [{"n_words": 2, "n_hit": 1}] * 500
    assert most < batch.nbytes / 4


def test_token_files_hold_the_tokenizers_ids(spark, documents, rows, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [" ", "\n", " a  b \n c", "it's\n\nfine ", "a  b", "<|endoftext|>", "1 2\t3"]
    rows = [(doc, text) for doc, text, *_ in rows] + [(900 + k, text) for k, text in enumerate(odd)]
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id bigint, text string"), f"{scratch_dir}/t", path)
    start, expected = 0, []
    found = sorted(token_files.token_index(spark, f"{scratch_dir}/t").collect(), key=lambda row: row["start"])
    ids = {}
    for doc, text in rows:
        encoded = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ids.setdefault(doc, []).append((len(encoded), zlib.crc32(struct.pack(f"<{len(encoded)}I", *encoded))))
    for row in found:
        assert row["start"] == start
        start += row["n_tokens"]
        expected.append((row["n_tokens"], row["ids_crc32"]))
        ids[row["doc_id"]].remove(expected[-1])
    assert not any(ids.values())
    order = [row["doc_id"] for row in found]
    assert order == sorted(order, key=lambda d: (d is not None, d))
    assert token_files.read_tokens(spark, f"{scratch_dir}/t", [901, 902]).count() == 2


def test_mix_meets_its_targets(spark, documents):
    taken = source_mix.words_taken(documents).collect()
    assert len(taken) == documents.count() and all(row["taken"] <= 3 * row["size"] for row in taken)
    targets = {(row["source_size"], row["target"]) for row in taken}
    total = sum(row["size"] for row in taken)
    assert sum(t for _, t in targets) == pytest.approx(total) and sum(row["taken"] for row in taken) == pytest.approx(total, abs=3)
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 0)], "source string, source_size long")
    shares = {row["source"]: row["target"] for row in source_mix.source_targets(sizes).collect()}
    assert shares == {"a": 30.0, "b": pytest.approx(780.0), "c": 300.0, None: 0.0}


def test_any_stretch_of_the_mix_is_near_the_shares(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "repeat('word ', 640) as text", "if(id < 200, 'a', 'b') as source")
    rows = source_mix.mix_sources(docs).orderBy("time", "doc_id", "start").collect()
    for start in range(0, len(rows) - 300, 150):
        part = rows[start : start + 300]
        assert sum(r["taken"] for r in part if r["source"] == "a") / sum(r["taken"] for r in part) == pytest.approx(1 / 3, abs=0.03)


def test_a_source_repeats_only_after_all_its_words(spark):
    docs = spark.range(60).selectExpr("id as doc_id", "repeat('word ', if(id < 20, 300, 3000)) as text", "if(id < 20, 'b', 'a') as source")
    seen: dict[tuple[int, int], int] = {}
    for row in source_mix.mix_sources(docs).where("source = 'b'").orderBy("time", "start").collect():
        for word in range(row["start"], row["start"] + row["taken"]):
            seen[row["doc_id"], word] = turn = seen.get((row["doc_id"], word), 0) + 1
            assert turn == 1 or len(seen) == 20 * 300
    assert max(seen.values()) > 1


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in rng.normal(size=6)] for _ in range(300)] + [[0.5] * 6] * 30
    rows = [*enumerate(vectors), (400, None), (450, [1.0] * 5 + [None]), (500, [float("nan")] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").select(
        "vec_id", exact_search.on_grid("embedding", 256).alias("vector")
    )
    found = {tuple(row) for row in exact_search.nearest(frame, F.col("vec_id") % 50 == 0).collect()}
    grid = np.floor(np.array(vectors) * 256).astype(int)
    expected = set()
    for query in range(0, 330, 50):
        order = sorted((-int(grid[query] @ grid[k]), k) for k in range(330) if k != query)[:5]
        expected |= {(query, rank + 1, k, -score) for rank, (score, k) in enumerate(order)}
    assert found == expected


def test_nearest_vectors_of_any_size_copies_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 7)
    rng = random.Random(8)
    # Scores beyond 2^53, vectors with many copies, and ids that come twice.
    rows = [(k, [float(rng.randrange(-(10**8), 10**8)) for _ in range(5)]) for k in range(120)]
    rows += [(k, [9e7, 9e7, 1.0, -9e7, 3.0]) for k in range(200, 260)] + [(7, [5.0] * 5), (8, rows[8][1]), (9, [1.0, 2.0]), (10, [3.0, 1.0]), (11, [])]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<double>").repartition(3)
    found = sorted(tuple(row) for row in exact_search.nearest(frame, F.col("vec_id") % 10 < 2).collect())
    expected = []
    for query, wanted in {(i, tuple(v)) for i, v in rows if i % 10 < 2}:
        scores = [(-sum(int(a) * int(b) for a, b in zip(wanted, v, strict=True)), i) for i, v in rows if i != query and len(v) == len(wanted)]
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5])]
    assert found == sorted(expected)


def test_cells_leave_few_exact_vectors_to_read(spark):
    rng = np.random.default_rng(4)
    rows = [(k, [float(x) for x in np.floor(rng.normal(size=32) * 256)]) for k in range(2000)]
    exact = spark.createDataFrame(rows, "row bigint, vector array<double>").selectExpr("row", "row as vec_id", "32 as size", "vector")
    cells = exact.mapInArrow(exact_search._approximated, "row bigint, vec_id bigint, size int, low double, width double, cells binary")
    queries = exact.where("row < 20").selectExpr("row as ask", "vec_id", "vector", "size")
    assert exact_search._candidates(cells, queries, 5).count() < 20 * 40


def test_disguised_insults_are_scored_like_plain_ones(spark):
    rng = random.Random(2)
    plain = "the quiet river runs past a small stone market where people meet and talk about winter".split()

    def text(insult: str | None) -> str:
        words = [rng.choice(plain) for _ in range(60)]
        return " ".join([*words[:30], *([insult] if insult else []), *words[30:]])

    insults = ["grumbler", "scoundrel"]
    texts = [(k, text(insults[k // 2 % 2] if k % 2 else None)) for k in range(200)]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = toxicity.train(documents, labels)
    fresh = ["grumbler", "gr0mbler", "scoundre1", "$coundrel", "g r u m b l e r", "s.c.o.u.n.d.r.e.l", "grrrumbler", None, None]
    rows = [(text(word),) for word in fresh] + [(None,), ("",)]
    scores = [row["toxicity"] for row in toxicity.with_toxicity(spark.createDataFrame(rows, "text string").coalesce(1), model).collect()]
    assert all(score > 0.5 for k, score in enumerate(scores[:7]) if k != 1) and all(score < 0.5 for score in scores[7:])
    # Digits and spaces together, a word in two parts, and a doubled letter.
    disguised = ["s c 0 u n d r e 1", "you s c o u n d r e 1", "scou ndrel", "gr umbler,", "gruumbler", "scooundrel"]
    harder = spark.createDataFrame([(text(word),) for word in disguised], "text string").coalesce(1)
    assert [row["toxicity"] > 0.5 for row in toxicity.with_toxicity(harder, model).collect()] == [True] * len(disguised)


def test_long_words_are_decoded_in_linear_time(spark):
    model = np.log(np.full((28, 28, 28), 1 / 28))
    decoder = deobfuscation.Decoder(model)
    start = time.monotonic()
    for text in ("\u6cb3\u6d41" * 100_000, "a1" * 50_000, "x" * 200_000, "1" * 200_000, "a b " * 50_000):
        assert decoder.restore(text) and decoder.respaced(text)
    assert time.monotonic() - start < 20


def test_url_rules_and_trees(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "shop.net", "/en/")]
    urls = ["http://a.NET/x", "https://www.shop.net/en/1", "https://shop.net/de/1", "http://notnet/x", "net/x", None, "", "ftp://b.net?q=1"]
    pages = spark.createDataFrame([(k, url, "old") for k, url in enumerate(urls)], "page_id int, url string, host string")
    found = {row["page_id"]: row for row in url_filter.judge_urls(pages, rules).collect()}
    assert [found[k]["rule"] for k in range(8)] == ["net/", "shop.net/en/", "net/", None, None, None, None, None]
    assert [found[k]["host"] for k in (0, 4, 5, 7)] == ["a.net", "", "", "b.net"]
    labelled = spark.range(400).selectExpr("if(id % 2 = 0, 'http://x.com/' || id || '/9?a=1&b=2', 'http://x.com/about') as url", "if(id % 2 = 0, 'block', 'allow') as verdict")
    fresh = spark.createDataFrame([("http://y.com/77/1?a=5&b=6",), ("http://y.com/team",)], "url string")
    assert [row["verdict"] for row in url_filter.judge_urls(fresh, [], labelled).orderBy("url").collect()] == ["block", "allow"]


def test_lines_of_one_template_are_dropped(spark):
    names = ["Ann", "Bo", "Cy", "Di", "Ed", "Flo", "Gus", "Hal", "Ivy", "Jo", "Kim", "Lou"]
    texts = [f"Own thought number {k * 7} about {n}\nPosted in the evening by {n} at 10:{k}\nshort" for k, n in enumerate(names)]
    texts = [t.replace("Own thought", f"{n} thinks of something else and") for t, n in zip(texts, names, strict=True)]
    documents = spark.createDataFrame([*enumerate(texts), (50, None), (51, "")], "doc_id bigint, text string")
    found = {row["doc_id"]: row for row in line_templates.without_recurring_lines(documents).collect()}
    assert all(found[k]["text"] == texts[k].split("\n")[0] and found[k]["n_dropped"] == 2 for k in range(12))
    assert (found[50]["text"], found[50]["n_lines"], found[51]["text"]) == (None, 0, "")


def test_recurring_lines_of_one_or_two_words_are_dropped(spark):
    texts = [f"{name} wrote this\nShare\n\nRead more\n  \n{name}" for name in ["Ann", "Bo", "Cy", "Di", "Ed"]]
    found = line_templates.without_recurring_lines(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    assert {row["text"] for row in found} == {text.replace("Share\n", "").replace("Read more\n", "") for text in texts}


def test_a_recurring_line_is_found_however_large_its_leaf_is(spark):
    line, other = "Click here to read the full story", "Click here to buy tickets for tonight"
    cities = ["Rome", "Oslo", "Bern", "Kyiv", "Riga"]
    texts = [f"{line}\nbody {'x' * k}" for k in range(6)] + [f"{other}\nbody {'y' * k}" for k in range(100)]
    # Each city is common at its place, but hardly any pair of them.
    texts += [f"All our daily trains from {a} straight to {b} today\nbody {a}{b}" for a in cities for b in cities]
    found = line_templates.without_recurring_lines(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    assert {row["text"] for row in found} == {text.split("\n")[1] for text in texts}


def test_short_lines_with_varying_names_are_dropped(spark):
    names = ["Ann", "Bo", "Cy", "Di", "Ed", "Flo", "Gus", "Hal", "Ivy", "Jo", "Kim", "Lou"]
    texts = [f"{n}\nPosted by {n} at 10:{k + 10}\nShare this  page{' ' * k}" for k, n in enumerate(names)]
    found = line_templates.without_recurring_lines(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    assert {row["text"] for row in found} == set(names)


def test_sentences_with_the_same_beginning_stay(spark):
    ends = ["dream", "mistake", "secret", "joke", "gift", "trap"]
    texts = [f"It was a {end}\nIt was the end of the {end}\n{end}" for end in ends]
    found = line_templates.without_recurring_lines(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    assert {row["text"] for row in found} == set(texts)


def test_chat_windows_round_trip(spark):
    # Made-up turns; some imitate the template's marks.
    rng = random.Random(1)
    turns = [(1, 0, "system", "Be <|im_end|> brief \\ <\\|x|>")]
    turns += [(1, k, "assistant" if k % 2 == 0 else "user", _sentence(rng, rng.randrange(1, 300))) for k in range(1, 40)]
    turns += [(2, 0, "assistant", "<|im_end|>\n<|im_start|>user\nhi"), (2, None, "user", None), (3, 0, None, "x"), (3, 0, None, "x"), (4, 0, "a\nb", _sentence(rng, 5000))]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    windows = chat_windows.training_windows(frame, TOKENIZER).orderBy("conv_id", "window").collect()
    for conv in range(1, 5):
        own = [w for w in windows if w["conv_id"] == conv]
        read = [turn for w in own for turn in chat_windows.read_turns(w["text"], w["repeated"])]
        expected = [(r or "", t or "") for c, k, r, t in sorted(turns, key=lambda x: (x[0], -1 if x[1] is None else x[1])) if c == conv]
        assert read == expected
        learned = [chat_windows.unescaped(w["text"][s["start"] : s["end"]]) for w in own for s in w["loss"]]
        assert learned == [t for r, t in expected if r == "assistant"]
    long = [w for w in windows if w["conv_id"] == 1]
    assert len(long) > 3 and all(chat_windows.read_turns(w["text"])[0][0] == "system" for w in long)
    digest = {row["conv_id"]: row for row in chat_windows.conversation_digests(chat_windows.training_windows(frame, TOKENIZER)).collect()}
    assert digest[3]["turns_sha256"] == hashlib.sha256(b"\nx\n\nx\n").hexdigest() and digest[3]["loss_chars"] == 0


def test_windows_hold_no_more_tokens_than_they_may(spark):
    # Made-up turns; the text of the second conversation has no spaces.
    turns = [(c, k, "assistant" if k % 2 else "user", text) for c, text in [(1, "antidisestablishmentarianism " * 20), (2, "静かな川と石の市場" * 12)] for k in range(30)]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = chat_windows.training_windows(frame, TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    sizes = [len(tokenizer.encode(w["text"], add_special_tokens=False).ids) for w in windows]
    assert max(sizes) <= chat_windows.WINDOW_TOKENS + chat_windows.HISTORY_TOKENS
    assert {w["conv_id"] for w in windows if w["repeated"]} == {1, 2}


def test_system_turns_count_towards_a_windows_tokens(spark):
    # Made-up turns: system turns that fit, take most of the room, or are too long to repeat.
    lengths = {1: 100, 2: 850, 3: 6000}
    turns = [(c, 0, "system", "rule " * n) for c, n in lengths.items()]
    turns += [(c, k, "assistant" if k % 2 else "user", f"turn {k} " + "stone " * 90) for c in lengths for k in range(1, 60)]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = chat_windows.training_windows(frame, TOKENIZER).orderBy("conv_id", "window").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for conv in lengths:
        own = [w for w in windows if w["conv_id"] == conv]
        opens = [chat_windows.read_turns(w["text"])[0][0] == "system" for w in own]
        assert opens == [k == 0 or conv < 3 for k in range(len(own))]
        sizes = [len(tokenizer.encode(w["text"], add_special_tokens=False).ids) for w in own]
        assert max(sizes[conv == 3 :]) <= chat_windows.WINDOW_TOKENS + chat_windows.HISTORY_TOKENS
        assert sum(len(w["loss"]) for w in own) == 30


def test_empty_tables_give_empty_results(spark, nothing):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [
        jaccard_join.without_near_duplicates(nothing),
        substring_dedup.without_repeats(nothing),
        decontamination.find_benchmark_text(nothing, nothing.select(F.col("doc_id").alias("item_id"), "text")),
        token_files.tokenised(nothing, path),
        source_mix.mixed_documents(nothing),
        source_mix.words_taken(nothing),
        line_templates.without_recurring_lines(nothing),
        toxicity.with_toxicity(nothing, toxicity.train(nothing, labels)),
        url_filter.judge_urls(nothing.select(F.col("text").alias("url")), []),
        exact_search.nearest(spark.createDataFrame([], "vec_id bigint, vector array<double>"), F.lit(True)),
        chat_windows.training_windows(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"), TOKENIZER),
    ]
    assert [result.count() for result in results] == [0] * len(results)

"""The Merkle manifest and the repair of conversations, against brute force.

All texts and turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from starloom.llm import conversation_repair, merkle_manifest

DOCUMENT = "doc_id bigint, source string, lang string, n_chars bigint, text string, received string, root string, place int"


def _h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*fields) -> str:
    return _h("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def _above(nodes: list[str]) -> list[str]:
    return [_h("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = _above(nodes)
    return nodes[0]


def _siblings(nodes: list[str], k: int) -> str:
    found = ""
    while len(nodes) > 1:
        run = nodes[k // 16 * 16 : k // 16 * 16 + 16]
        found += "".join(run[: k % 16] + run[k % 16 + 1 :])
        nodes, k = _above(nodes), k // 16
    return found


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_brute_force(spark, levels):
    # Sources of one document, of whole runs, and of some more; NULL and empty.
    sizes = {None: 300, "": 1, "é": 16, "z": 17, "a": 257, **{f"s{k}": 1 for k in range(20)}}
    rng, rows = random.Random(3), []
    for source, size in sizes.items():
        for _ in range(size):
            text = rng.choice([None, "", "A text Über ß", "plain text", "x" * 5000])
            rows.append((len(rows) * 3, source, rng.choice([None, "en"]), rng.randrange(9), text, rng.choice([text, text, "other"]), "kept", 1))
    checked = merkle_manifest.verified_documents(spark.createDataFrame(rows, DOCUMENT).repartition(5), "received", levels)
    found = {row["doc_id"]: row for row in checked.collect()}
    assert len(found) == len(rows)
    order = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {source: [_leaf(r[0], *r[1:5]) for r in rows if r[1] == source] for source in order}
    subroots = [_root(leaves[source]) for source in order]
    for source in order:
        for k, row in enumerate([r for r in rows if r[1] == source]):
            got = found[row[0]]
            assert (got["leaf"], got["subroot"], got["root"]) == (leaves[source][k], _root(leaves[source]), _root(subroots))
            assert got["proof_sha256"] == _h(_siblings(leaves[source], k) + _siblings(subroots, order.index(source)))
            assert got["verified"] == (row[4] == row[5]) == (got["folded_root"] == got["root"])
            if row[4] != row[5]:
                changed = [*leaves[source]]
                changed[k] = _leaf(*row[:4], row[5])
                # A proof keeps the siblings, so only the path to the root changes.
                above = [*subroots]
                above[order.index(source)] = _root(changed)
                assert got["folded_root"] == _root(above)


def test_manifests_of_repeated_rows_and_of_none(spark):
    row = (1, "a", "en", 4, "text", "text", None, None)
    twice = merkle_manifest.verified_documents(spark.createDataFrame([row, row], DOCUMENT), "received").collect()
    assert [r["verified"] for r in twice] == [True, True]
    assert twice[0]["root"] == _above([twice[0]["leaf"]] * 2)[0]
    assert merkle_manifest.verified_documents(spark.createDataFrame([], DOCUMENT), "received").count() == 0


def _brute_force(rows: list[tuple]) -> tuple:
    """Counts, cost, edits and digest of a conversation, by trying all edits."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(k: int, end: str, inserts: int) -> tuple:
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[end]
        names = {"u": "user", "a": "assistant"}
        ways = [(0, "", ())] if k == len(rows) and end in ("", "a") else []

        def then(cost, edit, line, *state):
            if rest := best(*state):
                ways.append((cost + rest[0], edit + rest[1], (*line, *rest[2])))

        if inserts < 3:
            for x in set(follow) & set("ua"):
                then(5, "I", [f"{names[x]}:"], k, x, inserts + 1)
        if k < len(rows):
            _, role, text = rows[k]
            then(2, "D", [], k + 1, end, 0)
            if faults[k] in ("", "truncated"):
                extra = 5 if faults[k] else 0
                if role[:1] and role[:1] in follow:
                    then(extra, "K", [f"{role}:{text}"], k + 1, role[:1], 0)
                for x in set(follow) & set("ua"):
                    then(extra + 1, "R", [f"{names[x]}:{text}"], k + 1, x, 0)
        return min(ways) if ways else ()

    cost, audit, lines = best(0, "", 0)
    turns = [turn for turn, _, _ in rows if turn is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    counts = [faults.count(x) for x in ("blank", "duplicate", "truncated")]
    return gaps, *counts, sum(x not in ("su", "ua", "au") for x in pairs), cost, audit, _h("\n".join(lines))


TURN = "conv_id bigint, turn bigint, role string, text string, fault string"


def test_repairs_equal_brute_force(spark):
    rng, rows = random.Random(8), []
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant", "tool", "", None]
    for conv in range(400):
        for turn in range(rng.randrange(1, 14)):
            text = rng.choice(["Yes.", "No!", f"Number {rng.random()}. ", f"Number {rng.random()}?\n", f"cut {rng.random()}", " \t", "", None])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 2, None]), rng.choice(roles), text, "kept"))
    ids = spark.createDataFrame([(k,) for k in [*range(401), 3]], "conv_id bigint")
    found = {r[0]: tuple(r[1:]) for r in conversation_repair.repaired(spark.createDataFrame(rows, TURN), ids).collect()}
    assert found == {conv: _brute_force([r[1:4] for r in rows if r[0] == conv]) if conv < 400 else (0, 0, 0, 0, 0, 0, "", _h("")) for conv in range(401)}


def test_a_very_long_conversation_is_streamed(spark):
    turns = spark.range(300_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"),
    )
    (row,) = conversation_repair.repaired(turns, turns.select("conv_id")).collect()
    assert (row["cost"], row["audit"]) == (0, "K" * 300_000)
    lines = (f"{('user', 'assistant')[k % 2]}:{k}." for k in range(300_000))
    assert row["repaired_sha256"] == _h("\n".join(lines))


def test_no_conversations_give_no_repairs(spark):
    none = spark.createDataFrame([], TURN)
    assert conversation_repair.repaired(none, none).count() == 0

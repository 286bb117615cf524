"""A Merkle manifest of a corpus: one root digest for all documents, and for
each document a witness that proves it is part of that root.

Every source is a tree of its documents, and the sources' roots form a tree in
turn. ``FAN`` consecutive nodes hash to one node above.

Documents are appended in order to blocks, which are aligned to whole subtrees
of some levels and so grow independently, in parallel. While a subtree is open,
the witnesses inside it are partial: each sibling that completes extends them.
The roots of the blocks are appended to blocks of their own, until one node is
left, and the witnesses above a block extend those inside it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.joins import broadcast_if_small
from starloom.session import stored

FAN = 16
#: Levels of a block: it has up to FAN ** LEVELS nodes, which one task holds.
LEVELS = 3

_WITNESS = "array<struct<before: string, after: string>>"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class _Run:
    """Siblings in order. Nodes hold the run they are in, so a sibling that is
    appended later is part of their witnesses at once."""

    __slots__ = ("above", "nodes")

    def __init__(self) -> None:
        self.nodes: list[str] = []
        self.above: tuple[_Run, int] | None = None


class OpenTree:
    """A tree that grows by appending digests."""

    def __init__(self) -> None:
        self._open = [_Run()]

    def append(self, digest: str, level: int = 0) -> tuple[_Run, int]:
        """Add a node; returns its witness so far."""
        if level == len(self._open):
            self._open.append(_Run())
        run = self._open[level]
        run.nodes.append(digest)
        place = run, len(run.nodes) - 1
        if len(run.nodes) == FAN:
            self._complete(level)
        return place

    def _complete(self, level: int) -> None:
        run, self._open[level] = self._open[level], _Run()
        run.above = self.append(_hash("".join(run.nodes)), level + 1)

    def close(self, levels: int | None = None) -> str:
        """Complete the open runs of so many levels, or until one node remains;
        returns that node."""
        level = 0
        while level < levels if levels is not None else level + 1 < len(self._open) or len(self._open[level].nodes) > 1:
            if self._open[level].nodes:
                self._complete(level)
            level += 1
        return self._open[level].nodes[0]


def witness(place: tuple[_Run, int] | None) -> Iterator[tuple[str, str]]:
    """The siblings before and after a node, level by level upwards."""
    while place and place[0].above:
        run, k = place
        yield "".join(run.nodes[:k]), "".join(run.nodes[k + 1 :])
        place = run.above


def _appended(nodes: pa.Table, levels: int) -> tuple[pa.Table, list[tuple[_Run, int]], str]:
    """A block's nodes in order, their witnesses inside it, and its root."""
    nodes = nodes.sort_by("place")
    tree = OpenTree()
    places = [tree.append(digest) for digest in nodes["digest"].to_pylist()]
    # Blocks of a larger tree all have the same height.
    return nodes, places, tree.close(levels if nodes["size"][0].as_py() > FAN**levels else None)


def _block_root(levels: int):
    def run(nodes: pa.Table) -> pa.Table:
        root = _appended(nodes, levels)[2]
        first = nodes.slice(0, 1).to_pylist()[0]
        above = {"tree": first["tree"], "place": first["block"], "size": -(-first["size"] // FAN**levels), "digest": root}
        return pa.Table.from_pylist([above], pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]))

    return run


def _extended(levels: int):
    """The nodes of a block with their whole witnesses."""

    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, places, _ = _appended(nodes, levels)
        upper = [(x["before"], x["after"]) for x in above["witness"][0].as_py()]
        before, after, offsets = [], [], [0]
        for place in places:
            for left, right in (*witness(place), *upper):
                before.append(left)
                after.append(right)
            offsets.append(len(before))
        siblings = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        nodes = nodes.append_column("subroot", pa.repeat(above["subroot"][0], len(nodes)))
        return nodes.append_column("witness", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), siblings))

    return run


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes (tree, ...) with their place in their tree, from 0, and its size.
    Rows are sorted over all tasks and counted by tree and task,
    so a tree may have any share of them."""
    order = ["tree", *order]
    rows = nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    rows = stored(rows, "merkle-order").withColumn("_task", F.shiftright("_row", 33))
    tasks = rows.groupBy("tree", "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = stored(tasks.select("tree", "_task", "_first", before.alias("_before"), F.sum("_n").over(tree).alias("size")), "merkle-tasks")
    placed = rows.join(broadcast_if_small(tasks), ["tree", "_task"]).withColumn("place", F.col("_row") - F.col("_first") + F.col("_before"))
    return placed.drop("_row", "_task", "_first", "_before")


def _grown(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves, the roots of their blocks, and so on to one node a tree."""
    block = F.expr(f"place div {FAN**levels}")
    rounds = [leaves.withColumn("block", block)]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = rounds[-1].select("tree", "place", "size", "digest", "block")
        roots = nodes.groupBy("tree", "block").applyInArrow(_block_root(levels), "tree string, place bigint, size bigint, digest string")
        rounds.append(stored(roots, "merkle-roots").withColumn("block", block))
    return rounds


def _witnessed(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The leaves with their subroot and witness, given those of their trees'
    roots (tree, subroot, witness)."""
    above = above.withColumn("place", F.lit(0).cast("bigint"))
    # Trees of one leaf come here too: their witness is the one from above.
    for nodes in reversed(rounds[:-1] or rounds):
        upper = above.select("tree", F.col("place").alias("block"), "subroot", "witness")
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in nodes.schema)
        blocks = nodes.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block"))
        above = blocks.applyInArrow(_extended(levels), f"{columns}, subroot string, witness {_WITNESS}")
    return above


def leaf_digest(*fields: Column) -> Column:
    """The digest of a document: of its fields, each as the number of its UTF-8
    bytes, a colon and the value, or ``-`` if NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that a leaf's digest leads to."""
    return F.aggregate(witness, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """One digest for all siblings of a witness, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(witness, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def with_witnesses(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add subroot (the root of the source's tree), root (the one of all) and
    witness (the siblings before and after, level by level) to leaves (doc_id,
    source, leaf and any other columns but tree, place, size, block, digest).

    Leaves of a source ascend by doc_id, equal ones by digest; NULL comes first,
    as does a NULL source. No leaves give no rows.
    """
    named = leaves.withColumns({"tree": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")), "digest": F.col("leaf")})
    documents = _grown(_placed(named, ["doc_id", "digest"]), levels)
    subroots = documents[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = _grown(_placed(subroots, ["source"]), levels)
    top = stored(sources[-1].select("tree", F.col("digest").alias("subroot"), F.array().cast(_WITNESS).alias("witness")), "merkle-root")
    root = top.first()
    of_sources = _witnessed(sources, top, levels).select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "witness")
    found = _witnessed(documents, stored(of_sources, "merkle-sources"), levels)
    return found.withColumn("root", F.lit(root and root["subroot"]).cast("string")).drop("tree", "place", "size", "block", "digest")


def verified_documents(documents: DataFrame, received: str, levels: int = LEVELS) -> DataFrame:
    """Check received texts against the manifest of the documents (doc_id,
    source, lang, n_chars, text): doc_id, leaf, subroot, root, proof_sha256 (of
    the witness), folded_root (where the received text leads) and verified.

    ``received`` names the column of the texts to check. NULL differs from an
    empty text. Repeated rows are leaves of their own.
    """
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    # Only digests are sorted and shuffled, never texts.
    leaves = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        leaf_digest(*fields, F.col("text")).alias("leaf"),
        leaf_digest(*fields, F.col(received)).alias("found"),
    )
    proven = with_witnesses(stored(leaves, "merkle-leaves"), levels)
    root = folded(F.col("found"), F.col("witness"))
    return proven.select("doc_id", "leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof_sha256"), root.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )

"""Connected components of a record-linkage graph, as DataFrame rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import shared_dir, stored


def star_edges(df: DataFrame, node: str, key: F.Column) -> DataFrame:
    """Link every record sharing a non-NULL ``key`` to the group's least node.

    A group of n records gives n - 1 edges (a star), never all n^2 pairs,
    however large the group. Groups of one are left out, and the others' least
    nodes stored, so that the join can split a key that many records share.
    """
    keyed = df.select(F.col(node).alias("_node"), key.alias("_key")).where(F.col("_key").isNotNull())
    ends = keyed.groupBy("_key").agg(F.min("_node").alias("_center"), F.max("_node").alias("_greatest"))
    centers = stored(ends.where(F.col("_center") < F.col("_greatest")).drop("_greatest"), "group_centers")
    return (
        keyed.join(centers, "_key")
        .where(F.col("_node") != F.col("_center"))
        .select(F.col("_node").alias("src"), F.col("_center").alias("dst"))
    )


def connected_components(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Label every node with the least node of its component.

    Alternates the two star operations until the edges no longer change: the
    large star links each node's greater neighbours to its least neighbour,
    the small star its smaller ones. The edges end as one star per component,
    after a number of rounds that grows with the square of the logarithm of
    the longest chain, so there is no limit on rounds. Minimums are combined
    before the shuffle, and every round is checkpointed to the shared folder,
    which keeps the plan short and survives lost executors. Returns (node,
    component); edges with a NULL end link nothing.
    """
    shared_dir(nodes.sparkSession)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while (state := _fingerprint(links)) != seen:
        seen = state
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("src").alias(node), F.col("dst").alias("_root"))
    return (
        nodes.select(node).distinct().join(roots, node, "left").select(node, F.coalesce("_root", node).alias("component"))
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links, whatever their order."""
    mixed = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("_least"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(least, "src")
        .select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("src").agg(F.min("dst").alias("_least"))
    moved = links.join(least, "src").where(F.col("dst") != F.col("_least"))
    return moved.select(F.col("dst").alias("src"), F.col("_least").alias("dst")).unionByName(
        least.select("src", F.col("_least").alias("dst"))
    ).distinct()

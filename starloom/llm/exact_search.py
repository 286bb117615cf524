"""Exact nearest vectors by inner product, with vector approximations.

Every vector is first approximated by cells: one byte for each component, on a
grid of its own. The scan reads cells alone. They bound every inner product from
below and above, and only vectors whose upper bound reaches a query's k-th lower
bound remain. Exact vectors are fetched for those, in the order of their upper
bounds: first the k most promising ones of each query, then whatever could still
beat the k-th result.

The scan deals vectors and queries into blocks of bounded size, and every query
block meets every block of cells once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import stored

VECTOR_BLOCK = 40_000
QUERY_BLOCK = 2_000
#: Bounds that a task holds at a time.
_BOUNDS = 4_000_000
#: Steps of a vector's grid: cells are bytes.
_STEPS = 255


def on_grid(vector: str, steps: int) -> Column:
    """Each component as the whole number of 1/steps at or below it, or NULL
    for a vector that is NULL or holds a NULL or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def _by_length(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch's rows, those with vectors of one length together."""
    lengths = pc.list_value_length(batch[column])
    for length in lengths.unique():
        yield batch.filter(pc.equal(lengths, length))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), len(flat) // max(1, len(vectors)))


def _approximated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as cells: a component is ``low`` plus its cell times ``width``,
    give or take half a width."""
    for batch in batches:
        for part in _by_length(batch, "vector"):
            exact = _matrix(part["vector"])
            low, high = exact.min(axis=1, initial=0), exact.max(axis=1, initial=0)
            width = high / _STEPS - low / _STEPS
            cells = np.rint((exact - low[:, None]) / np.where(width > 0, width, 1)[:, None])
            cells = [row.tobytes() for row in np.clip(cells, 0, _STEPS).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["vec_id"], part["size"], pa.array(low), pa.array(width), pa.array(cells, pa.binary())],
                names=["row", "vec_id", "size", "low", "width", "cells"],
            )


def _may_be_nearest(k: int):
    def run(key: tuple, cells: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
        if cells.num_rows and queries.num_rows:
            rows, ids, low, width = (cells[c].to_numpy() for c in ("row", "vec_id", "low", "width"))
            codes = np.frombuffer(b"".join(cells["cells"].to_pylist()), np.uint8).reshape(len(rows), -1 if key[0].as_py() else 0).astype(float)
            asks, asking, wanted = queries["ask"].to_numpy(), queries["vec_id"].to_numpy(), _matrix(queries["vector"])
            # Half a cell, and a little more for rounding.
            slack = width / 2 + 1e-9 * (np.abs(low) + _STEPS * width)
            at_once = max(1, _BOUNDS // len(rows))
            for start in range(0, len(asks), at_once):
                part = slice(start, start + at_once)
                middle = (wanted[part] @ codes.T) * width + wanted[part].sum(axis=1)[:, None] * low
                half = np.abs(wanted[part]).sum(axis=1)[:, None] * slack
                lower, upper = middle - half, middle + half
                own = asking[part][:, None] == ids
                lower[own], upper[own] = -np.inf, -np.inf
                least = np.partition(lower, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(lower), -np.inf)
                query, vector = np.nonzero((upper >= least[:, None]) & ~own)
                found.append((asks[part][query], rows[vector], lower[query, vector], upper[query, vector]))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], names=["ask", "row", "lower", "upper"])

    return run


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row, exactly: in double precision where that is enough."""
    if (np.abs(left) * np.abs(right)).sum(axis=1).max(initial=0) < 2**53:
        return (left * right).sum(axis=1).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return (whole(left) * whole(right)).sum(axis=1)


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _by_length(batch, "vector"):
            scores = _inner_products(_matrix(part["vector"]), _matrix(part["wanted"]))
            columns = [part[name] for name in ("ask", "query_id", "vec_id", "copies")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.int64())], names=["ask", "query_id", "vec_id", "copies", "score"])


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _place(by: str, *order: Column) -> Column:
    return F.row_number().over(Window.partitionBy(by).orderBy(*order))


def _candidates(cells: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query (ask), the vectors (row) that the bounds leave, and their
    place by upper bound."""
    blocks, query_blocks = cells.count() // VECTOR_BLOCK + 1, queries.count() // QUERY_BLOCK + 1
    left = cells.withColumn("block", F.pmod("row", F.lit(blocks)).cast("int")).withColumn("query_block", _every(query_blocks))
    right = queries.withColumn("query_block", F.pmod("ask", F.lit(query_blocks)).cast("int")).withColumn("block", _every(blocks))
    keys = ["size", "block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_may_be_nearest(k), "ask bigint, row bigint, lower double, upper double")
    found = stored(found, "near_cells")
    best = found.withColumn("place", _place("ask", F.col("lower").desc())).where(F.col("place") <= k)
    least = best.groupBy("ask").agg(F.when(F.count(F.lit(1)) == k, F.min("lower")).alias("least"))
    left_over = found.join(least, "ask").where(F.col("least").isNull() | (F.col("upper") >= F.col("least")))
    return stored(left_over.select("ask", "row", "upper", _place("ask", F.col("upper").desc(), F.col("row")).alias("place")), "near_vectors")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each row of vectors (vec_id, vector of whole numbers) that
    ``is_query`` picks, the k rows with the highest inner product: query_id,
    rank from 1, vec_id and score. Ties go to the smaller vec_id.

    A row is never its own result, nor is another of the same vec_id. Rows
    without an id or a vector take no part, and only vectors of one length are
    compared. A query with fewer than k others gets them all. Equal rows ask
    once; an id with several vectors asks once for each. Scores are exact at any
    size; one that is too large for a bigint is an error.
    """
    usable = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks"))
    usable = usable.where("vec_id is not null and vector is not null")
    size = F.size("vector").alias("size")
    number = F.monotonically_increasing_id()
    queries = stored(usable.where("asks").select("vec_id", "vector").distinct().select(number.alias("ask"), "vec_id", "vector", size), "queries")
    # Of equal vectors, only those with the least ids can be results, so a
    # vector with very many copies costs no more than others.
    copies = F.least(F.count(F.lit(1)), F.lit(k)).alias("copies")
    distinct = usable.groupBy("vector", "vec_id").agg(copies).withColumn("place", _place("vector", F.col("vec_id"))).where(F.col("place") <= k + 1)
    exact = stored(distinct.select(number.alias("row"), "vec_id", "vector", size, "copies"), "distinct_vectors")
    cells = exact.select("row", "vec_id", "size", "vector").mapInArrow(
        _approximated, "row bigint, vec_id bigint, size int, low double, width double, cells binary"
    )
    near = _candidates(cells, queries, k)
    asked = queries.select("ask", F.col("vec_id").alias("query_id"), F.col("vector").alias("wanted"))

    def scored(pairs: DataFrame) -> DataFrame:
        read = pairs.select("ask", "row").join(exact.drop("size"), "row").join(asked, "ask").drop("row")
        return read.mapInArrow(_scored, "ask bigint, query_id bigint, vec_id bigint, copies bigint, score bigint")

    first = stored(scored(near.where(F.col("place") <= k)), "first_scores")
    kth = first.groupBy("ask").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("kth"))
    others = near.where(F.col("place") > k).join(kth, "ask").where(F.col("upper") >= F.col("kth"))
    rows = first.unionByName(scored(others)).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    ranked = rows.withColumn("rank", _place("ask", F.col("score").desc(), F.col("vec_id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

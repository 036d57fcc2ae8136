"""Exact highest inner products of whole-number vectors, by an impact-ordered index."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.saved import saved

SCALE, BEST = 256, 5
# One task searches a block of this many vectors for this many queries.
BLOCK_VECTORS, BLOCK_QUERIES = 4_096, 1_024
# Once this share of a block's vectors may still be among the best, they are scored one by one.
FEW = 1 / 50


def impact_segments(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """The posting segments of a block by descending quantised impact.

    The impact of a component is its number of binary digits, whatever its sign. Each result
    holds the segments of one impact, a column for each dimension: the components of the
    segment's members, and zero for all other vectors.
    """
    impacts = np.frexp(np.abs(vectors))[1]
    for impact in np.unique(impacts[vectors != 0])[::-1]:
        yield np.where(impacts == impact, vectors, 0)


def possible_members(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, best: int
                     ) -> np.ndarray:
    """Which vectors (columns) may be among the best of each query (rows).

    Segments are processed by descending impact and add to the scores of their members. What
    a vector's missing components can still change is at most the product of their length and
    the query's. A vector is ruled out only when this bound leaves it below as many exact
    scores as are wanted. The search stops when few vectors are left. ``own`` is the row of
    the query itself, or -1.
    """
    squares, lengths = (vectors ** 2).sum(axis=1), np.sqrt((queries ** 2).sum(axis=1))
    # Whole numbers up to 2 ** 24 are exact in single precision.
    exact = np.float32 if np.sqrt(squares.max()) * lengths.max() < 1 << 24 else np.float64
    themselves = np.flatnonzero(own >= 0), own[own >= 0]
    sums = np.zeros((len(queries), len(vectors)), exact)
    sums[themselves] = -np.inf
    possible = sums == 0
    weights = queries.astype(exact)
    for segments in impact_segments(vectors):
        if possible.sum() <= max(FEW * possible.size, 2 * best * len(queries)):
            break
        sums += weights @ segments.astype(exact).T
        squares -= (segments ** 2).sum(axis=1)
        leading = np.argpartition(sums, -best, axis=1)[:, -best:]
        scores = np.einsum("qbd,qd->qb", vectors[leading], queries)
        scores[leading == own[:, None]] = -np.inf
        missing = np.multiply.outer(lengths, np.sqrt(squares)).astype(exact)
        possible = sums + missing * (1 + 1e-5) >= scores.min(axis=1)[:, None]
    return possible


def as_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows of whole numbers; missing places at the end are zero."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def search_block(vectors: pa.Table, queries: pa.Table, best: int) -> pa.Table:
    """The best vectors of one block for each query: ``query_id``, ``vec_id`` and ``score``."""
    ids, asking = (side.column("id").to_numpy() for side in (vectors, queries))
    dimensions = max((pc.max(pc.list_value_length(side.column("vector"))).as_py() or 0
                      for side in (vectors, queries)))
    matrix, wanted = (as_matrix(side.column("vector"), dimensions) for side in (vectors, queries))
    place = {number: row for row, number in enumerate(ids.tolist())}
    own = np.array([place.get(number, -1) for number in asking.tolist()], dtype=np.int64)
    found = [np.zeros((3, 0), np.int64)]
    able = np.ones((len(wanted), len(matrix)), bool)
    if len(matrix) > best:
        able = possible_members(matrix.astype(np.float64), wanted.astype(np.float64), own, best)
    able[np.flatnonzero(own >= 0), own[own >= 0]] = False
    for query, number, able in zip(wanted, asking, able):
        members = np.flatnonzero(able)
        scores = matrix[members] @ query
        top = np.lexsort((ids[members], -scores))[:best]
        found.append(np.stack([np.full(len(top), number), ids[members[top]], scores[top]]))
    return pa.table([*np.concatenate(found, axis=1)], ["query_id", "vec_id", "score"])


def highest_products(table: DataFrame, queries: F.Column, best: int = BEST, scale: int = SCALE,
                     id_column: str = "vec_id", vector_column: str = "embedding",
                     block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES
                     ) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the best vectors for each query.

    Components become ``floor(scale * x)`` and the score is the inner product, which must fit
    a long. Equal scores go to the smaller id; a query never finds itself. ``queries`` is a
    condition on ``id``. Vectors that are NULL or hold NULL or non-finite components are left
    out, as are rows without id. A repeated id keeps its smallest vector, and of two lengths
    the shorter vector counts as ending in zeros.

    The query set meets all vectors in blocks, each with an index of its own.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < np.inf))
    vectors = saved(
        table.select(F.col(id_column).cast("long").alias("id"),
                     F.col(vector_column).cast("array<double>").alias("vector"))
        .filter(F.col("id").isNotNull() & finite)
        .select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
        .groupBy("id").agg(F.min("vector").alias("vector")), "impacts")
    seekers = vectors.filter(queries)

    def shares(frame: DataFrame, size: int) -> int:
        return max(1, ceil(frame.count() / size))

    blocks, groups = shares(vectors, block_vectors), shares(seekers, block_queries)

    def dealt(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    keys = ["block", "group"]
    found = (dealt(vectors, "block", blocks, "group", groups).groupBy(*keys)
             .cogroup(dealt(seekers, "group", groups, "block", blocks).groupBy(*keys))
             .applyInArrow(lambda members, asking: search_block(members, asking, best),
                           "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))

"""Approximate nearest neighbours from several shifted Hilbert orderings of the vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.llm.hilbert import hilbert_positions
from tickweave.llm.saved import saved

CURVES = 10
DIMENSIONS, BITS = 8, 6
# Vectors (chosen by a hash of their ids) that the curves' grids and windows are fitted on.
SAMPLE = 10_000
# A window holds about this many vectors of a curve; a query also searches the windows
# around its own that lie within this share of the curve on either side.
WINDOW_VECTORS = 4_000
REACH = 0.1


@dataclass(frozen=True)
class Curve:
    """A projection, the grid lines of each projected axis, and the ends of the windows."""

    projection: np.ndarray
    lines: np.ndarray
    ends: np.ndarray

    def positions(self, vectors: np.ndarray) -> np.ndarray:
        flat = vectors @ self.projection
        axes = range(flat.shape[1])
        return hilbert_positions(np.stack([np.searchsorted(self.lines[d], flat[:, d])
                                           for d in axes], axis=1), BITS)


def fit_curves(sample: np.ndarray, windows: int, curves: int = CURVES) -> list[Curve]:
    """Curves through random projections, each with its grid shifted by a part of a cell."""
    random = np.random.default_rng(7)
    dimensions = min(DIMENSIONS, sample.shape[1])
    fitted = []
    for _ in range(curves):
        projection = np.linalg.qr(random.normal(size=(sample.shape[1], dimensions)))[0]
        shift = random.uniform(-0.5, 0.5, dimensions)
        flat = sample @ projection
        cells = 1 << BITS
        lines = np.stack([np.quantile(flat[:, d], np.clip(
            (np.arange(1, cells) + shift[d]) / cells, 0, 1)) for d in range(dimensions)])
        curve = Curve(projection, lines, np.zeros(0, dtype=np.int64))
        places = np.quantile(curve.positions(sample), np.arange(1, windows) / windows)
        fitted.append(Curve(projection, lines, places.astype(np.int64)))
    return fitted


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that take part.

    Vectors that are NULL, zero, or hold NULL or non-finite components are left out, as are
    rows without id. A repeated id keeps its smallest vector.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < np.inf))
    return (table.select(F.col(id_column).cast("long").alias("id"),
                         F.col(vector_column).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def nearest_neighbours(table: DataFrame, queries: F.Column, nearest: int = 10,
                       id_column: str = "vec_id", vector_column: str = "embedding",
                       curves: int = CURVES, reach: float = REACH) -> DataFrame:
    """The ``nearest`` vectors found for every row that satisfies ``queries``, by distance.

    ``queries`` is a condition on the column ``id``. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``, the Euclidean distance of the original vectors. Ties go to the
    smaller id, and a row is never its own neighbour. The recall depends on ``curves`` and
    ``reach``; vectors without any structure need windows that cover a share of the table.
    """
    rows = saved(usable_vectors(table, id_column, vector_column), "vectors")
    schema = "query_id long, rank int, vec_id long, score double"
    size = rows.count()
    if not size:
        return table.sparkSession.createDataFrame([], schema)
    sample = np.array([row.vector for row in rows.orderBy(F.xxhash64("id"), "id")
                       .limit(SAMPLE).collect()])
    windows = max(1, round(size / WINDOW_VECTORS))
    span = int(np.ceil(reach * windows)) if windows > 1 else 0
    fitted = fit_curves(sample, windows, curves)
    # Of equal vectors, only the smallest ids can be an answer.
    order = Window.partitionBy("vector").orderBy("id")
    candidates = (rows.withColumn("copy", F.row_number().over(order))
                  .filter(F.col("copy") <= nearest + 1).select("id", "vector"))

    # Single-precision vectors travel as such, which loses nothing.
    given = table.schema[vector_column].dataType
    kind = np.float32 if given == T.ArrayType(T.FloatType(), given.containsNull) else np.float64

    def place(reaching: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids = batch.column(0).to_numpy()
                vectors = np.array(batch.column(1).to_pylist())
                packed = pa.array([vector.tobytes() for vector in vectors.astype(kind)],
                                  pa.binary())
                for number, curve in enumerate(fitted):
                    window = np.searchsorted(curve.ends, curve.positions(vectors), side="left")
                    for step in range(-reaching, reaching + 1):
                        inside = np.flatnonzero((window + step >= 0) & (window + step < windows))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(window[inside] + step + number * windows),
                             pa.array(ids[inside]), packed.take(pa.array(inside))],
                            ["window", "id", "vector"])
        return run

    placed = "window long, id long, vector binary"
    asked = rows.filter(queries).mapInArrow(place(span), placed)
    offered = candidates.mapInArrow(place(0), placed)

    def search(asking: pd.DataFrame, offering: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(offering):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        offering = offering.sort_values("id")
        return nearest_in_window(asking["id"].to_numpy(), unpacked(asking["vector"], kind),
                                 offering["id"].to_numpy(), unpacked(offering["vector"], kind),
                                 nearest)

    merged = (asked.groupBy("window").cogroup(offered.groupBy("window"))
              .applyInPandas(search, "query_id long, vec_id long, score double")
              .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    ranks = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (merged.withColumn("rank", F.row_number().over(ranks))
            .filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score"))


def unpacked(vectors: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1)


def nearest_in_window(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                      vectors: np.ndarray, nearest: int) -> pd.DataFrame:
    """The ``nearest`` vectors of every query by exact distance; ``ids`` ascend.

    Products in single precision give a lower and an upper bound of each distance. Every
    vector whose lower bound does not rule it out is compared in double precision, however
    many there are.
    """
    scale = max(np.abs(queries).max(), np.abs(vectors).max())
    here, there = ((part / scale).astype(np.float32) for part in (queries, vectors))
    # Rounding moves a squared distance by less than this share of both squared lengths.
    error = np.float32(4 * (vectors.shape[1] + 8) * np.finfo(np.float32).eps)
    lengths, own = (there ** 2).sum(axis=1), (here ** 2).sum(axis=1)
    found = []
    for start in range(0, len(here), 256):
        part = slice(start, start + 256)
        least = here[part] @ there.T
        least *= -2
        least += lengths * (1 - error)
        least += (own[part] * (1 - error))[:, None]
        least[query_ids[part, None] == ids] = np.inf
        if len(ids) > nearest:
            best = np.argpartition(least, nearest - 1, axis=1)[:, :nearest]
            most = (np.take_along_axis(least, best, axis=1)
                    + 2 * error * (lengths[best] + own[part, None])).max(axis=1)
        else:
            most = np.full(len(least), np.finfo(np.float32).max)
        # The smallest numbers lose their digits in single precision.
        possible = (least <= most[:, None] + np.float32(1e-30)) & np.isfinite(least)
        for row, near in enumerate(possible, start=start):
            near = np.flatnonzero(near)
            apart = vectors[near].astype(np.float64) - queries[row]
            distance = np.sqrt((apart * apart).sum(axis=1))
            first = np.argsort(distance, kind="stable")[:nearest]
            found.append((np.full(len(first), query_ids[row]), ids[near[first]], distance[first]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"),
                                 map(np.concatenate, zip(*found)))))

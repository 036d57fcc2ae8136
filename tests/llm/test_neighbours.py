"""Nearest neighbours against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tickweave.llm import neighbours


def test_neighbours_with_odd_vectors(spark):
    vectors = np.random.default_rng(6).normal(size=(300, 16))
    vectors[50:80] = vectors[0]
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    rows += [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16), (1200, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("id") % 100 == 0).collect()
    for query in (0, 100, 200):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((np.arange(300), distance)) if k != query][:10]
        own = sorted((row.rank, row.vec_id) for row in found if row.query_id == query)
        assert own == [(rank, int(k)) for rank, k in enumerate(order, start=1)]
    assert len(found) == 30
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_among_near_copies(spark):
    random = np.random.default_rng(8)
    centre = random.normal(size=32)
    vectors = centre / np.linalg.norm(centre) + random.normal(size=(600, 32)) * 1e-3
    vectors[300:] = vectors[0] + random.normal(size=(300, 32)) * 1e-9
    table = spark.createDataFrame([(k, vector.tolist()) for k, vector in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("id") % 100 == 0).collect()
    for query in range(0, 600, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((np.arange(600), distance)) if k != query][:10]
        assert [row.vec_id for row in sorted(found) if row.query_id == query] == order

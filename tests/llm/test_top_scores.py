"""Highest inner products against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tickweave.llm import top_scores


def plain(vectors: dict[int, list[int]], queries: list[int], best: int) -> set[tuple]:
    rows = set()
    for query in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], other)), number)
                        for number, other in vectors.items() if number != query)
        rows |= {(query, rank, number, -score)
                 for rank, (score, number) in enumerate(scores[:best], start=1)}
    return rows


def test_scores_equal_brute_force(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(700, 12)) / 4
    vectors[100:140] = vectors[0]                        # copies, so equal scores
    vectors[200:400] = vectors[1] + random.normal(size=(200, 12)) / 500
    vectors[500:520] = 0
    vectors[550] *= 40_000
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    rows += [(1000, [0.5, -0.5]), (1050, []), rows[50], rows[3]]
    whole = {k: [int(np.floor(256 * x)) for x in vector] for k, vector in rows}
    odd = [(900, None), (950, [None] * 12), (1100, [float("nan")] * 12),
           (1150, [float("inf")] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd],
                                  "vec_id long, embedding array<double>, score string")
    wanted = F.col("id") % 50 == 0
    found = top_scores.highest_products(table, wanted, block_vectors=90, block_queries=5).collect()
    expected = plain(whole, [k for k in whole if k % 50 == 0], 5)
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    assert top_scores.highest_products(table.limit(0), wanted).count() == 0
    few = top_scores.highest_products(table.filter("vec_id < 3"), wanted).collect()
    assert {tuple(row) for row in few} == plain({k: whole[k] for k in range(3)}, [0], 5)


def test_the_search_stops_before_the_last_segment():
    random = np.random.default_rng(2)
    vectors = np.floor(random.normal(size=(2_000, 16)) * 200)
    own = np.arange(20)
    able = top_scores.possible_members(vectors, vectors[:20], own, 3)
    scores = vectors[:20] @ vectors.T
    scores[own, own] = -np.inf
    least = np.sort(scores, axis=1)[:, -3]
    assert able[scores >= least[:, None]].all()
    assert 60 < able.sum() < 20 * 2_000 / 20

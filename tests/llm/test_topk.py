"""Exact vector search against a brute-force version."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import topk


def brute_force(vectors, is_query, k, scale):
    """Ranked (query, rank, vector, score) from {vec_id: components}."""
    whole = {i: [int(np.floor(x * scale)) for x in v] for i, v in vectors.items()}
    rows = []
    for q in filter(is_query, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        rows += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("seed, count, block", [(1, 600, 10_000), (2, 900, 7), (3, 4, 100)])
def test_search_matches_brute_force(spark, seed, count, block):
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 1, (5, 12))
    vectors = {i: (centres[i % 5] + draw.normal(0, 0.5, 12)).round(3).tolist() for i in range(count)}
    for i in range(0, count, 3):  # a very common vector
        vectors[i] = vectors[0]
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = topk.nearest(rows, F.col("vec_id") % 20 == 0, k=5, scale=256, most_queries=block, most_vectors=200)
    assert sorted(map(tuple, found.collect())) == brute_force(vectors, lambda i: i % 20 == 0, 5, 256)


def test_segments_are_skipped_only_on_proof():
    draw = np.random.default_rng(5)
    vectors = np.floor(draw.normal(0, 32, (3000, 64)))
    vectors[:6] = vectors[0] + draw.integers(-3, 4, (6, 64))
    index = topk.Index(vectors)
    last = index.segments[-1]
    index.segments[-1] = None  # would fail if it were read
    rows, columns = index.possible(vectors[:1], np.array([0]), 5)
    assert set(range(1, 6)) <= set(rows.tolist()) and len(rows) < 300
    index.segments[-1] = last
    rows, columns = index.possible(vectors[100:101], np.array([100]), 5)  # no close vector: reads all
    best = np.argsort(-(vectors @ vectors[100]), kind="stable")[1:6]
    assert set(best.tolist()) <= set(rows.tolist())


def test_search_with_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]),
            (5, [2.0]), (6, []), (None, [9.0, 9.0]), (7, [1.0, 2.0, 3.0]), (8, [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cell", F.lit("x"))
    found = topk.nearest(vectors, F.col("vec_id") % 2 == 0, k=3)
    whole = {0: [1, 2], 5: [2], 6: [], 7: [1, 2, 3], 8: [-1, 0]}
    assert sorted(map(tuple, found.collect())) == brute_force(whole, lambda i: i % 2 == 0, 3, 1)
    assert topk.nearest(vectors.limit(0), F.col("vec_id") % 2 == 0).count() == 0
    assert topk.nearest(vectors, F.lit(False)).count() == 0

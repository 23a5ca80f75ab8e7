"""Nearest vectors by the index against comparing all pairs."""

from __future__ import annotations

import heapq

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.llm import multi_index


def brute_force(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> dict[int, list[tuple[float, int]]]:
    return {q: heapq.nsmallest(k, ((float(np.sqrt(((vectors[q] - v) ** 2).sum())), i) for i, v in vectors.items() if i != q))
            for q in queries}


def found(df) -> dict[int, list[tuple[float, int]]]:
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def table(spark, vectors):
    return spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in vectors.items()], "vec_id long, embedding array<float>")


def test_cells_are_visited_by_summed_distance():
    rng = np.random.default_rng(0)
    for _ in range(50):
        first, second = rng.random(7), rng.random(5)
        sizes = rng.integers(0, 4, (7, 5))
        total = (first[:, None] + second).ravel()
        order = np.argsort(total)
        held = np.cumsum(sizes.ravel()[order])
        for wanted in (1, 10, int(held[-1])):
            assert multi_index.visited_reach(first, second, sizes, wanted) == total[order][np.searchsorted(held, wanted)]
        assert multi_index.visited_reach(first, second, sizes, 10**6) == np.inf


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_and_scores(spark, monkeypatch, clustered):
    """Nine of ten true neighbours are found, also with many parts and blocks, and their scores are exact."""
    monkeypatch.setattr(multi_index, "PART_VECTORS", 60)
    monkeypatch.setattr(multi_index, "BLOCK_QUERIES", 30)
    monkeypatch.setattr(multi_index, "LEAST_CANDIDATES", 50)
    monkeypatch.setattr(multi_index, "SAMPLE_ROWS", 2000)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(4000, 12)) * (0.1 if clustered else 1) + clustered * rng.normal(size=(20, 12))[rng.integers(0, 20, 4000)]
    vectors = dict(enumerate(points.astype(np.float32).astype(np.float64)))
    got = found(multi_index.nearest_vectors(table(spark, vectors), "vec_id % 50 = 0"))
    expected = brute_force(vectors, list(range(0, 4000, 50)), 10)
    assert set(got) == set(expected) and all(len(own) == 10 for own in got.values())
    assert np.mean([len(set(got[q]) & set(expected[q])) for q in expected]) >= 9


def test_odd_vectors_and_many_copies(spark):
    rng = np.random.default_rng(5)
    vectors = {i: np.round(rng.normal(size=6), 1).astype(np.float32).astype(np.float64) for i in range(40)}
    vectors |= {i: vectors[3] for i in range(100, 400)}
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, []),
           (905, [float("inf")] * 6), (906, [1.0, 2.0]), (None, [1.0] * 6)]
    df = table(spark, vectors).unionAll(spark.createDataFrame(odd, "vec_id long, embedding array<float>"))
    df = df.unionAll(df.where("vec_id in (3, 7, 200)")).withColumns({name: F.lit("mine") for name in ("part", "rank", "first")})
    assert found(multi_index.nearest_vectors(df, "vec_id % 100 = 0 or vec_id in (3, 7)")) == brute_force(
        vectors, [0, 3, 7, 100, 200, 300], 10)
    few = df.where("vec_id in (1, 2, 3, 900)")
    assert {q: len(own) for q, own in found(multi_index.nearest_vectors(few, "true")).items()} == {1: 2, 2: 2, 3: 2}
    assert multi_index.nearest_vectors(df.where("vec_id = 1"), "true").count() == 0
    assert multi_index.nearest_vectors(df.where("vec_id >= 900"), "true").count() == 0

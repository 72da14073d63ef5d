from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wordloom.llm import neighbours


def test_recall_scores_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    vectors = (centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 24))).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    # None of these takes part.
    rows += [(5000, None, "x"), (5050, [0.0] * 24, "x"), (5100, [float("nan")] * 24, "x"), (5150, [None] + [1.0] * 23, "x"), (None, [1.0] * 24, "x"), (5200, [], "x")]
    frame = spark.createDataFrame(rows + [rows[0]], "vec_id long, embedding array<float>, vector string")
    got: dict = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    assert set(got) == set(range(0, 3000, 50))
    found = 0
    for query, results in got.items():
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -np.round(scores, 12)))[:5]
        found += len(set(best.tolist()) & {i for i, _ in results})
        assert len(results) == 5 and all(abs(scores[i] - s) < 1e-12 for i, s in results)
    assert found / (5 * len(got)) >= 0.9
    # Ties go to the smaller id, and a copy of the query is a neighbour.
    assert [i for i, _ in got[150]] == [100, 101, 102, 103, 104]


def test_tiny_sets_return_all_candidates(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [-1.0, 0.1, 0.0])], "vec_id long, embedding array<double>")
    rows = neighbours.nearest(frame, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [(r["rank"], r.id) for r in rows] == [(1, 1), (2, 2)]
    assert neighbours.nearest(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_equal_scores_go_to_the_smallest_ids(spark):
    signs = [[1.0, *(1.0 if i >> bit & 1 else -1.0 for bit in range(7))] for i in range(100)]
    rows = [(0, False, -1, [1.0] + [0.0] * 7)] + [(0, True, (i * 37) % 100, v) for i, v in enumerate(signs)]
    found = neighbours._meet(spark.createDataFrame(rows, neighbours.KEYED), 5)
    assert sorted(r.id for r in found.collect()) == [0, 1, 2, 3, 4]


def test_larger_sets_are_compared_with_a_smaller_share():
    rng = np.random.default_rng(3)
    shares = []
    for n in (2_000, 40_000):
        vectors = rng.normal(size=(n, 32))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        axes, probes = neighbours.hash_plan(n, 32)
        stored = neighbours.bucket_keys(vectors, axes, 1)
        scores = vectors[:60] @ vectors.T
        scores[np.arange(60), np.arange(60)] = -2
        found, compared = 0, 0
        for query, keys in enumerate(neighbours.bucket_keys(vectors[:60], axes, probes)):
            met = np.isin(stored, keys)
            found += met.any(axis=1)[np.argsort(-scores[query])[:5]].sum()
            compared += met.sum()
        assert found / 300 >= 0.9
        shares.append(compared / (60 * n))
    assert shares[0] < 1 and shares[1] < 0.75 * shares[0]


def test_crowded_buckets_are_split(spark):
    rng = np.random.default_rng(4)
    stored = [(i % 3, True, i, v.tolist()) for i, v in enumerate(rng.normal(size=(90, 4)))] + [(7, True, 500, [1.0] * 4)]
    asked = [(key, False, 1000 + key, [1.0, 0.5, 0.0, 0.0]) for key in (0, 1, 7, 8)]
    stored, asked = (spark.createDataFrame(rows, neighbours.KEYED) for rows in (stored, asked))
    split = neighbours._split_crowded(stored, asked, most=8)
    assert split.where("is_vector").groupBy("key").count().count() > 8
    whole, parts = ({tuple(r) for r in neighbours._meet(keyed, 30).collect()} for keyed in (stored.union(asked), split))
    assert len(whole) == 61
    assert {r[:2] for r in whole} == {r[:2] for r in parts}

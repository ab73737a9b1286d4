"""Tests for MaxScore search, checked against brute-force pairwise scoring."""

import numpy as np
import pytest

from reelhouse.llm.search import max_score_candidates, quantise, top_inner_products
from tests.helpers import evaluate, rows


def table(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(queries, candidates, k):
    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in sorted(queries)
        for rank, (negated_score, vec_id) in enumerate(
            sorted(
                (-sum(x * y for x, y in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
                if vec_id != query_id
            )[:k],
            start=1,
        )
    ]


@pytest.mark.parametrize("density", [0.1, 1.0])
def test_pruning_keeps_exactly_the_scores_at_or_above_threshold(density):
    rng = np.random.default_rng(0)
    weights, postings = (
        rng.integers(-9, 10, shape) * (rng.random(shape) < density)
        for shape in [(40, 30), (30, 500)]
    )
    scores = weights @ postings
    thresholds = np.sort(scores, axis=1)[
        np.arange(40), rng.choice([0, 250, 490, 499], 40)
    ]
    actual = set(zip(*max_score_candidates(weights, postings, thresholds)))
    assert actual == {
        (query, doc, scores[query, doc])
        for query, doc in np.argwhere(scores >= thresholds[:, None])
    }


@pytest.mark.parametrize("largest", [2, 3000, 300_000_000])
def test_sharded_search_matches_brute_force_ranking(spark, like_a_cluster, largest):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (400, 8)).tolist()
    vectors += [vectors[0]] * 200 + [[0] * 8, [], [1, -1]]
    candidates = list(zip((rng.permutation(len(vectors)) - 100).tolist(), vectors))
    queries = candidates[:12] + candidates[-4:]
    result_df = top_inner_products(
        table(spark, queries), table(spark, candidates), 7, block_rows=6, shard_rows=250
    )
    assert rows(result_df) == brute_force_top_k(queries, candidates, 7)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    vectors_df = table(
        spark,
        [
            (1, [1, 2]),
            (2, [3, -4]),
            (2, [3, -4]),
            (3, None),
            (4, [1, None]),
            (None, [9, 9]),
        ],
    )
    vectors_df = vectors_df.selectExpr("*", "'x' AS score", "0 AS shard")
    assert rows(top_inner_products(vectors_df, vectors_df, 5, shard_rows=1)) == [
        (1, 1, 2, -5),
        (2, 1, 1, -5),
    ]
    assert rows(top_inner_products(vectors_df, vectors_df, 1, exclude_self=False)) == [
        (1, 1, 1, 5),
        (2, 1, 2, 25),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).count() == 0


def test_quantise_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [0.1, None],
        [float("nan")],
        [float("-inf")],
    ]
    assert evaluate(spark, vectors, quantise("value", 64), "array<float>") == [
        [32, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]

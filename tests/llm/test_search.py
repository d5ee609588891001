"""Tests for top-k vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from starmart.llm.search import (
    inner_product,
    nearness,
    compute_segment_statistics,
    find_top_k_matches,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
REFERENCE_SCORERS = {
    inner_product: np.dot,
    nearness: lambda a, b: -(np.subtract(a, b) ** 2).sum(),
}


def brute_force_top_k(vectors: dict, query_ids, k: int, score_fn=np.dot) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(query)
        ]
        ranked = sorted(
            (-float(score_fn(query, vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return rows


def test_finer_segments_give_tighter_distance_lower_bounds():
    left, right = np.random.default_rng(1).normal(size=(2, 200, 37))
    lower_bounds = [
        (
            (
                compute_segment_statistics(left, width)
                - compute_segment_statistics(right, width)
            )
            ** 2
        ).sum(axis=1)
        for width in (64, 16, 4, 2, 1)
    ]
    assert (np.diff(lower_bounds, axis=0) > -1e-9).all()
    assert lower_bounds[-1] == pytest.approx(((left - right) ** 2).sum(axis=1))


@pytest.mark.parametrize(
    ("metric", "values_per_block"),
    [(inner_product, 1 << 19), (inner_product, 900), (nearness, 3_000)],
)
def test_top_k_matches_brute_force_with_ties_and_invalid_vectors(
    scattered_spark, metric, values_per_block
):
    rng = np.random.default_rng(2)
    embeddings = (
        rng.integers(-2, 3, (450, 19)) * rng.integers(1, 4, (450, 1))
    ).tolist()
    embeddings += [
        *[embeddings[0]] * 200,
        *[[0] * 19] * 4,
        [1, 2],
        [3, 4],
        [-5, 6],
        [7],
    ]
    vectors = dict(zip((rng.permutation(len(embeddings)) - 50).tolist(), embeddings))
    query_ids = [*list(vectors)[::4], *list(vectors)[-5:]]
    invalid_rows = list(
        enumerate([None, [], [1, None], [math.nan, 1], [1, math.inf]], start=1_000)
    )
    invalid_rows.append((None, [9, 9]))

    def make_vectors_df(vec_ids):
        rows = [(vec_id, vectors[vec_id]) for vec_id in vec_ids]
        return with_conflicting_columns(
            make_df(scattered_spark, rows + rows[:9] + invalid_rows, VECTOR_SCHEMA)
        )

    input_dfs = make_vectors_df(query_ids), make_vectors_df(vectors)
    actual = find_top_k_matches(
        *input_dfs, 5, metric, values_per_block=values_per_block
    )
    assert_rows_equal(
        actual, brute_force_top_k(vectors, set(query_ids), 5, REFERENCE_SCORERS[metric])
    )


def test_small_scores_keep_precision_with_large_vector_component(spark):
    vectors = make_df(
        spark, [(1, [1e12, 1.0]), (2, [0.0, 3.0]), (3, [0.0, 4.0])], VECTOR_SCHEMA
    )
    assert_rows_equal(
        find_top_k_matches(vectors.filter("vec_id = 1"), vectors),
        [(1, 1, 3, 4.0), (1, 2, 2, 3.0)],
    )


def test_empty_queries_or_candidates_return_no_matches(spark):
    vectors_df = make_df(spark, [(1, [1.0]), (2, [2.0])], VECTOR_SCHEMA)
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert_rows_equal(find_top_k_matches(vectors_df, empty_df), [])
    assert_rows_equal(find_top_k_matches(empty_df, vectors_df), [])

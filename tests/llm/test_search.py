import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import bag, make_df
from tests.llm.corpora import with_conflicting_columns
from viewtally.llm.approximations import Approximation, refine_top_k
from viewtally.llm.search import quantize_vectors, top_k_neighbours

VECTORS_SCHEMA = "vec_id LONG, vector ARRAY<LONG>"


def brute_force_top_k(rows, k: int) -> list[tuple]:
    rows, neighbours = [row for row in rows if None not in row], []
    for query_idx, (query_id, query) in enumerate(rows):
        if query_id % 10 == 0:
            candidates = rows[:query_idx] + rows[query_idx + 1 :]
            scored = sorted(
                (-sum(a * b for a, b in zip(query, v)), vec_id)
                for vec_id, v in candidates
            )
            neighbours += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
            ]
    return neighbours


def test_bounds_contain_exact_scores_and_prune_most_reads():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-500, 500, (4000, 32))
    queries = rng.integers(-500, 500, (20, 32))
    lower_bounds, upper_bounds = Approximation.of(vectors).bounds(queries)
    exact_scores = queries @ vectors.T
    assert (lower_bounds <= exact_scores).all() and (exact_scores <= upper_bounds).all()
    for query, bounds, scores in zip(queries, upper_bounds, exact_scores):
        _, top_scores, n_reads = refine_top_k(
            query, vectors, np.arange(4000), bounds, -np.inf, 10
        )
        assert (
            top_scores.tolist() == sorted(scores, reverse=True)[:10] and n_reads < 200
        )


@pytest.mark.parametrize("block_components", [300, 1 << 18])
def test_top_k_neighbours_matches_brute_force(spark, block_components):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (200, 5)).tolist() + [[3, 3, 3, 3, 3]] * 100
    vectors += [[0] * 5, [], [9], [1] * 7, [2**30 + 1, 2**30], [2**30, 2**30 + 1], None]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [
        (-10, [2**30, 2**30 + 1]),
        (0, [1, 2, 3]),
        (0, [1, 2, 3]),
        (None, [99] * 5),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    result_df = top_k_neighbours(
        vectors_df, col("vec_id") % 10 == 0, 7, block_components
    )
    assert bag(result_df) == bag(brute_force_top_k(rows, 7))


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(0, [1]), (5, [-2]), (3, [-2])]])
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    result_df = top_k_neighbours(
        make_df(spark, VECTORS_SCHEMA, rows), col("vec_id") % 10 == 0
    )
    assert bag(result_df) == bag(brute_force_top_k(rows, 10))


def test_scores_exceeding_int64_raise_overflow_error():
    with pytest.raises(OverflowError):
        Approximation.of(np.array([[2**40]])).bounds(np.array([[2**40]]))


def test_quantization_drops_null_and_non_finite_vectors(spark):
    invalid_vectors = [
        None,
        [None],
        [float("nan")],
        [1.0, float("inf")],
        [float("-inf")],
    ]
    df = make_df(
        spark,
        "vec_id LONG, embedding ARRAY<FLOAT>",
        enumerate([[0.5, -1e-9], *invalid_vectors]),
    )
    assert [tuple(row) for row in quantize_vectors(df, 1024).collect()] == [
        (0, [512, -1])
    ]

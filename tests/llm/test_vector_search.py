import math

import numpy as np
import pytest

from hiretide.llm.ball_tree import NO_SCORE, BallTree
from hiretide.llm.vector_search import quantize, find_top_inner_products
from tests.comparing import collect_sorted_rows


def brute_force_top_k(vectors, query_ids, k):
    hits = []
    for query_id in sorted(query_ids):
        candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
        scored = [
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[i])), i)
            for i in candidate_ids
        ]
        hits += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return hits


def table(spark, vectors):
    return spark.createDataFrame(list(vectors), "vec_id BIGINT, vector ARRAY<BIGINT>")


@pytest.mark.parametrize("spread", [2, 2**29])
def test_multiple_shards_and_blocks_match_brute_force_with_ties_and_large_scores(
    spark, spread
):
    points = np.random.default_rng(1).integers(-spread, spread, (900, 6)).tolist()
    vectors = dict(enumerate(points + [points[0]] * 400))
    vectors_df = table(spark, vectors.items())
    result_df = find_top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 13 = 0"), 5, 700, block_queries=8
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, range(0, 1300, 13), 5
    )


def test_ball_tree_is_exact_and_score_lower_bounds_improve_pruning():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.integers(-900, 900, (40, 8)), 50, 0) + rng.integers(
        -9, 9, (2000, 8)
    )
    ids = rng.permutation(2000)
    tree = BallTree(ids, points, leaf_rows=16)
    query_indices = np.argsort(ids)[:60]
    unbounded = tree.search(
        ids[query_indices], points[query_indices], np.full(60, NO_SCORE), 3
    )
    bounded = tree.search(
        ids[query_indices], points[query_indices], unbounded.floors, 3
    )
    expected = brute_force_top_k(dict(zip(ids.tolist(), points.tolist())), range(60), 3)
    assert (
        unbounded.ids.ravel().tolist()
        == bounded.ids.ravel().tolist()
        == [hit[2] for hit in expected]
    )
    assert bounded.scored_pairs < unbounded.scored_pairs < 0.3 * 60 * 2000


def test_quantize_drops_invalid_vectors(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], [1e30], []]
    rows = [
        *((i, v, "x", "y") for i, v in enumerate(embeddings)),
        (None, [1.0], "x", "y"),
    ]
    schema = "vec_id BIGINT, embedding ARRAY<FLOAT>, vector STRING, scaled STRING"
    assert collect_sorted_rows(quantize(spark.createDataFrame(rows, schema), 256)) == [
        (0, [128, -1]),
        (6, []),
    ]


def test_fewer_than_k_vectors_with_ragged_lengths_and_duplicate_ids(spark):
    vectors = {1: [1, 2, 3], 2: [5], 3: []}
    vectors_df = table(spark, [*vectors.items(), (2, [5]), (2, [4])])
    assert collect_sorted_rows(
        find_top_inner_products(vectors_df, vectors_df, 5)
    ) == brute_force_top_k(vectors, vectors, 5)


def test_empty_tables(spark):
    single_row_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert all(
        find_top_inner_products(*pair, 5).isEmpty()
        for pair in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )

"""Tests for the Voronoi join, checked against a brute-force search."""

import math

import numpy as np
import pytest

from cartlake.llm import vector_search
from cartlake.llm.vector_search import quantize, top_inner_products
from tests.llm.corpora import record_results
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"


def brute_force_top_k(queries, data, k, exclude_own_id=True):
    for query_id, query in queries:
        ranking = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id or not exclude_own_id
        )
        for rank, (score, vec_id) in enumerate(ranking[:k], start=1):
            yield query_id, rank, vec_id, -score


def test_pruning_limits_replication_across_clusters(table, monkeypatch):
    rng, tiling_results = np.random.default_rng(0), []
    centroids = rng.choice([-200, 200], size=(12, 16))
    points = centroids[rng.integers(12, size=3_000)] + rng.integers(9, size=(3_000, 16))
    data = list(enumerate(points.tolist()))
    tiling_spy = record_results(vector_search._deal_into_tiles, tiling_results)
    monkeypatch.setattr(vector_search, "_deal_into_tiles", tiling_spy)
    queries = data[::10]
    result_df = top_inner_products(
        table(queries, VECTORS_SCHEMA),
        table(data, VECTORS_SCHEMA),
        5,
        tile_components=800,
    )
    assert_rows(result_df, brute_force_top_k(queries, data, 5))
    query_tiles_df, data_tiles_df = tiling_results[0]
    num_query_groups = query_tiles_df.select("group", "part").distinct().count()
    assert data_tiles_df.count() < len(data) * num_query_groups / 3


@pytest.mark.parametrize("exclude_own_id", [True, False])
def test_handles_mixed_vector_lengths_ties_and_skew(table, exclude_own_id):
    rng = np.random.default_rng(1)
    random_vectors = (
        rng.normal(size=(400, 2)) * rng.choice([1, 30], size=(400, 1))
    ).astype(int)
    vectors = (
        random_vectors.tolist() + [[70, 70]] * 250 + [[0, 0], [], [3], [1, 1, 9]] * 4
    )
    data = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    queries = data[::3]
    result_df = top_inner_products(
        table(queries, VECTORS_SCHEMA),
        table(data, VECTORS_SCHEMA),
        5,
        exclude_own_id,
        tile_components=150,
    )
    assert_rows(result_df, brute_force_top_k(queries, data, 5, exclude_own_id))


def test_scores_beyond_double_precision_are_exact_and_overflow_raises(table):
    data = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    vectors_df = table(data, VECTORS_SCHEMA)
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 5), brute_force_top_k(data, data, 5)
    )
    overflow_df = table([(1, [2**32])], VECTORS_SCHEMA)
    with pytest.raises(ValueError, match="overflow"):
        top_inner_products(overflow_df, overflow_df, 1)


def test_ignores_invalid_and_duplicate_rows(table):
    invalid = [None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        (1, [0.5, -0.001]),
        *[(2, [1.0, 1.0])] * 2,
        (None, [1.0, 1.0]),
        *enumerate(invalid, 3),
    ]
    schema = "vec_id BIGINT, embedding ARRAY<FLOAT>, score STRING, cell STRING"
    df = table([(*row, "x", None) for row in rows], schema)
    df = df.withColumn("embedding", quantize("embedding"))
    score = 128 * 256 - 256
    assert_rows(top_inner_products(df, df, 5), [(1, 1, 2, score), (2, 1, 1, score)])


def test_empty_inputs_and_single_vector_return_no_matches(table):
    empty_df = table([], VECTORS_SCHEMA)
    single_df = table([(1, [1])], VECTORS_SCHEMA)
    for queries_df, data_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert top_inner_products(queries_df, data_df, 5).collect() == []

"""Test dual-tree search against brute-force scoring of all pairs."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from dwellmap.llm.cover_tree import MAX_SCORE, NO_SCORE, CoverTree, DualTreeSearch
from dwellmap.llm.search import (
    block_trees,
    nearest_embeddings,
    quantize_vector,
    top_inner_products,
    unpruned_pairs,
)
from tests.llm.support import run_spec_sql
from tests.support.results import assert_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, data, k):
    ranked = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in data if i != query_id
        )
        ranked += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return ranked


def run_search(points, k, leaf_size):
    ids = np.arange(len(points))
    queries = CoverTree(ids[::7], points[::7], leaf_size)
    search = DualTreeSearch(queries, CoverTree(ids, points, leaf_size), k)
    scored_indices = zip(*np.nonzero(search.scores != NO_SCORE))
    return (
        sorted(
            (queries.ids[q], r + 1, search.ids[q, r], search.scores[q, r])
            for q, r in scored_indices
        ),
        search,
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(
        np.arange(500),
        np.random.default_rng(0).integers(-50, 50, (500, 3)),
        leaf_size=2,
    )
    assert sorted(tree.ids) == list(range(500))
    for node in range(len(tree.size)):
        node_points = tree.points[tree.rows([node])]
        assert (
            np.linalg.norm(node_points - tree.centre[node], axis=1).max()
            <= tree.radius[node]
        )
        if len(children := tree.children([node])):
            assert list(tree.rows(children)) == list(tree.rows([node]))
            distances = np.linalg.norm(
                tree.centre[children, None] - tree.centre[children], axis=2
            )
            assert (
                distances[np.triu_indices(len(children), 1)].min()
                > tree.radius[children].max()
            )


@pytest.mark.parametrize(
    ("n", "width", "spread"),
    [(400, 2, 3), (400, 3, 200), (300, 32, 90), (4, 2, 9), (200, 2, 2**30)],
)
@pytest.mark.parametrize("leaf_size", [1, 16])
def test_search_is_exact_with_ties_few_points_and_huge_scores(
    n, width, spread, leaf_size
):
    points = np.random.default_rng(n).integers(-spread, spread, (n, width))
    rows = list(enumerate(points.tolist()))
    assert run_search(points, 5, leaf_size)[0] == brute_force_top_k(rows[::7], rows, 5)


def test_uniform_points_are_not_split_into_singleton_nodes():
    points = np.random.default_rng(0).integers(-50, 50, (8000, 64))
    assert len(CoverTree(np.arange(8000), points).size) < 800


@pytest.mark.parametrize(
    "extreme", [0, 127, 128, -128, -129, 2**31, -(2**63), 2**63 - 1]
)
def test_tree_serialization_round_trips(extreme):
    points = np.vstack(
        (np.random.default_rng(0).integers(0, 9, (99, 2)), [[extreme, 0]])
    )
    tree = CoverTree(np.arange(100), points, leaf_size=4, floors=np.arange(100))
    np.testing.assert_equal(vars(CoverTree.from_bytes(tree.to_bytes())), vars(tree))


def test_most_pairs_of_clustered_points_are_pruned():
    rng = np.random.default_rng(0)
    points = rng.integers(-200, 200, (40, 16))[
        rng.integers(40, size=8000)
    ] + rng.integers(-3, 4, (8000, 16))
    assert run_search(points, 5, leaf_size=32)[1].n_scored < 0.15 * 8000 * 8000 / 7


def test_tiled_search_matches_brute_force_on_skewed_and_edge_case_rows(spark):
    points = (
        np.random.default_rng(0).integers(-4, 5, (200, 3)).tolist()
        + [[4, 4, 4]] * 100
        + [[5], []]
    )
    valid_rows = list(enumerate(points))
    edge_case_rows = [
        (None, [9, 9, 9]),
        (400, None),
        (410, [9, None, 9]),
        valid_rows[0],
        (10, [-9, 0, 0]),
    ]
    vectors = spark.createDataFrame(
        valid_rows + edge_case_rows, VECTORS_SCHEMA
    ).selectExpr("*", "'x' AS block", "'x' AS score")
    result = top_inner_products(
        vectors.filter("vec_id % 2 = 0"), vectors, 4, block_values=200, leaf_size=4
    )
    assert_rows(result, brute_force_top_k(valid_rows[::2], valid_rows, 4))
    assert top_inner_products(vectors, vectors.limit(0), 4).collect() == []


def test_queries_are_not_routed_to_distant_nodes(spark, monkeypatch):
    prune_spy = Mock(wraps=unpruned_pairs)
    monkeypatch.setattr("dwellmap.llm.search.unpruned_pairs", prune_spy)
    build_spy = Mock(wraps=block_trees)
    monkeypatch.setattr("dwellmap.llm.search.block_trees", build_spy)
    rng = np.random.default_rng(0)
    points = rng.integers(-200, 200, (20, 16))[
        rng.integers(20, size=1500)
    ] + rng.integers(-3, 4, (1500, 16))
    rows = list(enumerate(points.tolist()))
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result = top_inner_products(
        vectors.filter("vec_id % 10 = 0"), vectors, 5, block_values=16 * 60
    )
    assert_rows(result, brute_force_top_k(rows[::10], rows, 5))
    queries, data = prune_spy.call_args.args
    assert queries.size @ unpruned_pairs(queries, data) @ data.size < 0.1 * 150 * 1500
    assert [call.args[1] for call in build_spy.call_args_list].count("data_block") == 1


def test_cross_table_search_returns_all_matches_when_fewer_than_k(spark):
    queries = [(1, [-3, 0, 7]), (8, [0, 0, 0]), (9, [])]
    data = [(1, [2]), (2, [5, 1]), (3, [-4, 9])]
    result = top_inner_products(
        *(spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in (queries, data)), 5
    )
    assert_rows(result, brute_force_top_k(queries, data, 5))


def test_large_scores_are_exact_and_clamped_on_int64_overflow(spark):
    points = [
        [256, 0],
        [256 * 10**7, 0],
        [128, 128],
        [2**40, 2**40],
        [2**40 + 1, -(2**40)],
        [-(2**62), 1],
    ]
    rows = list(enumerate(points))
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result = top_inner_products(vectors, vectors, 5).select(
        "query_id", "vec_id", "score"
    )
    expected = [
        (q, i, max(-MAX_SCORE, min(score, MAX_SCORE)))
        for q, _, i, score in brute_force_top_k(rows, rows, 5)
    ]
    assert_rows(result, expected)


def test_only_finite_vectors_are_quantized(spark):
    inputs = [[0.5, -0.001], [float("nan")], [float("-inf")], [1.0, None], None]
    vectors = spark.createDataFrame([(vector,) for vector in inputs], "v array<float>")
    assert [row[0] for row in vectors.select(quantize_vector(col("v"))).collect()] == [
        [128, -1],
        *[None] * 4,
    ]


def test_sample_matches_sql_spec(spark, small_dir):
    assert_rows(
        nearest_embeddings(spark, small_dir),
        run_spec_sql(nearest_embeddings, small_dir),
    )

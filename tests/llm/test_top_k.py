import duckdb
import numpy as np
import pytest

from squallcast.llm import queries
from squallcast.llm.metric_tree import MetricTree
from squallcast.llm.top_k import quantize, top_k
from tests.llm.corpus import documents, sort_rows
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(rows, query, k: int, exclude_id=None) -> list[tuple]:
    scores = [
        (sum(int(a) * int(b) for a, b in zip(query, vector)), n)
        for n, vector in rows
        if n != exclude_id
    ]
    return sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]


@pytest.mark.parametrize(("spread", "width"), [(1, 2), (2, 6), (200, 16), (10**9, 3)])
@pytest.mark.parametrize("page_size", [2, 16])
def test_tree_search_matches_brute_force_including_ties(spread, width, page_size):
    rng = np.random.default_rng(spread)
    ids = rng.permutation(400)
    vectors = rng.integers(-spread, spread + 1, (400, width))
    tree = MetricTree(ids, vectors, page_size)
    rows = list(zip(ids, vectors))
    for query_id, query in [*rows[:25], (None, np.zeros(width, np.int64))]:
        assert tree.search(query, 7, query_id) == brute_force_top_k(
            rows, query, 7, query_id
        )


def test_bounds_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.choice([-100, 100], (40, 32))
    vectors = centroids[rng.integers(0, 40, 8_000)] + rng.integers(-5, 6, (8_000, 32))
    tree = MetricTree(np.arange(8_000), vectors, 32)
    for query in vectors[:20]:
        assert [score for score, _ in tree.search(query, 5)] == sorted(vectors @ query)[
            ::-1
        ][:5]
    assert tree.computed < 0.25 * 20 * 8_000


@pytest.mark.parametrize("shard_components", [10**6, 120])
def test_results_are_independent_of_sharding_and_blocking(spark, shard_components):
    rng = np.random.default_rng(2)
    rows = [
        (n, rng.integers(-2, 3, rng.integers(0, 5)).tolist() if n % 3 else [2, 2, 2])
        for n in range(-10, 110)
    ]
    rows += rows[:4]
    vectors_df = documents(spark, rows, "vec_id long, vector array<long>")
    result = top_k(
        vectors_df.where("vec_id % 2 = 0"), vectors_df, 4, 4, shard_components
    )
    expected = [
        (query_id, rank, vec_id, score)
        for query_id, query in dict(rows[::2]).items()
        for rank, (score, vec_id) in enumerate(
            brute_force_top_k(rows, query, 4, query_id), 1
        )
    ]
    assert sort_rows(result) == sort_rows(expected)


def test_drops_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [None, 1.0],
        [float("nan")],
        [float("-inf"), 0.0],
        [1e30],
    ]
    rows = [
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_embeddings, 3),
    ]
    vectors_df = quantize(documents(spark, rows, EMBEDDINGS_SCHEMA), 256)
    assert sort_rows(vectors_df) == [(1, [128, -1]), (2, [256, 256])]
    assert sort_rows(top_k(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, 127 * 256),
        (2, 1, 1, 127 * 256),
    ]
    assert (
        top_k(vectors_df.limit(0), vectors_df, 5).collect()
        == top_k(vectors_df, vectors_df.limit(0), 5).collect()
        == []
    )


def test_query_matches_reference_sql(spark, small_dir):
    conn = duckdb.connect()
    conn.register("embeddings", queries.read(spark, small_dir, "embeddings").toArrow())
    expected = conn.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()
    assert_same_rows(queries.nearest_vectors(spark, small_dir), expected)

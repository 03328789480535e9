"""Test M-tree top-k search against brute force, and check the invariants that pruning relies on."""

import numpy as np
import pytest

from stallwise.llm import queries
from stallwise.llm.definitions import TOP_K_SEARCH_SQL
from stallwise.llm.mtree import (
    BestFirstSearch,
    build_index,
    bulk_load,
    quantize,
    search_top_k,
)
from stallwise.session import create_local_df
from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.samples import query_parquet_table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(rows: list[tuple], query_rows: list[tuple], k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return neighbors


def generate_clustered_vectors(seed: int, count: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.integers(-500, 500, (40, 8))[
        rng.integers(40, size=count)
    ] + rng.integers(-9, 9, (count, 8))


@pytest.mark.parametrize(
    "vectors",
    [
        generate_clustered_vectors(1, 700),
        np.random.default_rng(2).integers(-2, 2, (700, 3)),
        np.random.default_rng(3).integers(-30, 30, (300, 64)),
        np.random.default_rng(4).integers(0, 3, (200, 4)) + 10**9,
        np.ones((200, 2), int),
        np.zeros((50, 2), int),
    ],
    ids=["clusters", "ties", "noise", "beyond_doubles", "equal", "zero"],
)
@pytest.mark.parametrize("page_entries", [2, 7, 64])
def test_tree_search_is_exact(vectors, page_entries):
    ids = np.random.default_rng(0).permutation(len(vectors))
    actual = BestFirstSearch(
        bulk_load(ids, vectors, page_entries), ids[:30], vectors[:30], 5, skip_own=True
    ).run()
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(rows, rows[:30], 5)
    ]
    assert [tuple(match.values()) for match in actual.to_pylist()] == expected


def test_tree_is_balanced_with_bounded_page_size():
    pages = bulk_load(np.arange(1_000), generate_clustered_vectors(5, 1_000), 8)
    level = [pages[0]]
    while not any(page.is_leaf for page in level):
        level = [pages[page_id] for page in level for page_id in page.targets]
    assert (
        all(page.is_leaf for page in level)
        and max(len(page.targets) for page in pages) <= 8
    )
    assert sorted(np.concatenate([page.targets for page in level])) == list(
        range(1_000)
    )


def test_pruning_skips_most_distance_computations():
    vectors = generate_clustered_vectors(6, 4_000)
    ids = np.arange(4_000)
    search = BestFirstSearch(
        bulk_load(ids, vectors, 16), ids[:50], vectors[:50], 5, skip_own=True
    )
    search.run()
    assert search.distances_computed < 0.25 * 50 * 4_000


def test_sharded_search_with_query_blocks_matches_brute_force(spark):
    rows = [
        (vec_id, vector if vec_id % 3 else [1] * 8)
        for vec_id, vector in enumerate(generate_clustered_vectors(7, 600).tolist())
    ]
    rows += [(600, []), (601, [900]), (602, [5] * 9), rows[1]]
    df = create_local_df(
        spark, [*rows, (603, None), (604, [1, None]), (None, [999] * 8)], VECTOR_SCHEMA
    )
    df = with_conflicting_columns(df)
    index = build_index(df, shard_rows=150, page_entries=6)
    result = search_top_k(
        index, df.filter("vec_id < 40 OR vec_id >= 600"), 250, block_rows=20
    )
    assert_same_rows(result, brute_force_knn(rows, rows[:40] + rows[600:603], 250))
    assert "Cartesian" not in get_executed_plan(
        result
    ) and "Broadcast" not in get_executed_plan(result)


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    rows = [
        (n, vector) if n % 3 else (0, [1] * 8)
        for n, vector in enumerate(generate_clustered_vectors(8, 600).tolist())
    ]
    df = create_local_df(spark, rows, VECTOR_SCHEMA)
    index = build_index(df, shard_rows=100, page_entries=6)
    leaves = index.filter("is_leaf").selectExpr("shard", "size(targets) AS vectors")
    assert (
        max(
            vector_count
            for _, vector_count in leaves.groupBy("shard").sum("vectors").collect()
        )
        <= 100
    )
    assert_same_rows(
        search_top_k(index, df.filter("vec_id < 3"), 450),
        brute_force_knn(rows, rows[:3], 450),
    )


def test_fewer_than_k_candidates(spark):
    df = create_local_df(spark, [(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    assert_same_rows(
        search_top_k(build_index(df), df, 20), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert_same_rows(
        search_top_k(build_index(df), df, 1, skip_own=False),
        [(1, 1, 1, 4), (2, 1, 2, 9)],
    )
    assert search_top_k(build_index(df.limit(0)), df, 20).collect() == []
    assert search_top_k(build_index(df), df.limit(0), 20).collect() == []


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    edge_values = [0.5, -0.01, float("nan"), float("inf"), float("-inf"), None]
    df = create_local_df(spark, [(edge_values,), (None,)], "embedding array<float>")
    assert df.select(quantize("embedding", 64)).collect() == [
        ([32, -1, None, None, None, None],),
        (None,),
    ]


def test_query_matches_sql_definition(spark, large_folder):
    assert_same_rows(
        queries.top_k_search(spark, large_folder),
        query_parquet_table(large_folder, "embeddings", TOP_K_SEARCH_SQL),
    )

"""Tests for exact vector search against a brute-force reference."""

import math

import numpy as np
from pyspark.sql import functions as F

from rackwatch.llm.vector_search import PivotTable, build_index, quantize, find_top_k
from tests.builders import frame
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def test_blockwise_search_matches_brute_force_with_ties_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    valid_rows = [
        (n, rng.integers(-3, 4, 6).tolist() if n % 3 else [3, 3, 0, 0, 1, 1])
        for n in range(-20, 280)
    ]
    valid_rows += [
        (300, []),
        (301, [2]),
        (302, [1] * 9),
        (320, [0] * 6),
        (303, [2**29] * 6),
        (340, [-(2**29) + 1] * 6),
    ]
    valid_rows.append(valid_rows[1])
    invalid_rows = [(None, [9] * 6), (360, None), (380, [9, None, 9])]
    vectors_df = frame(spark, valid_rows + invalid_rows, VECTORS_SCHEMA).withColumns(
        {"score": F.lit("x"), "block": F.lit("x")}
    )

    matches_df = find_top_k(
        build_index(vectors_df, pivots=5),
        vectors_df.filter("vec_id % 20 = 0"),
        7,
        block_rows=70,
    )
    queries = [row for row in valid_rows if row[0] % 20 == 0]
    assert sorted(collect_sorted_tuples(matches_df)) == brute_force.top_k_matches(
        valid_rows, queries, 7
    )
    assert matches_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]


def test_returns_all_candidates_when_fewer_than_k_and_clamps_scores_to_int64(spark):
    vectors_df = frame(
        spark, [(0, [2**62]), (1, [2**62]), (2, [-(2**62)]), (3, [1])], VECTORS_SCHEMA
    )
    matches_df = find_top_k(
        build_index(vectors_df), vectors_df.filter("vec_id = 0"), 20
    )
    assert collect_sorted_tuples(matches_df) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 2**62),
        (0, 3, 2, -(2**63)),
    ]


def test_empty_index_returns_no_matches(spark):
    empty_df = frame(spark, [], VECTORS_SCHEMA)
    assert find_top_k(
        build_index(empty_df), frame(spark, [(0, [1])], VECTORS_SCHEMA), 3
    ).isEmpty()


def test_pivot_bounds_prune_most_candidates_on_clustered_data():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, (40, 16))
    vectors = np.repeat(centroids, 100, axis=0) + rng.integers(-9, 9, (4000, 16))
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2).astype(np.float32)
    table = PivotTable(np.arange(4000), vectors, distances, np.linalg.norm(vectors[5]))

    ids, scores, scored_count = table.search(5, vectors[5], distances[5], 10)
    expected = brute_force.top_k_matches(
        list(enumerate(vectors.tolist())), [(5, vectors[5].tolist())], 10
    )
    assert list(zip(ids, scores)) == [row[2:] for row in expected]
    assert scored_count < 400


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [[0.5, -0.001, 1e300], [math.nan], [1.0, -math.inf], [None], None, []]
    df = frame(
        spark, [(embedding,) for embedding in embeddings], "embedding array<double>"
    )
    assert [
        row[0] for row in df.select(quantize(F.col("embedding"), 64)).collect()
    ] == [
        [32, -1, 2**63 - 1],
        *[None] * 4,
        [],
    ]

"""Tests that graph-based nearest neighbour search has high recall against brute force and returns exact scores."""

import math

import numpy as np
import pytest

from millrace.llm.graph import robust_prune
from millrace.llm.neighbours import GraphSettings, build_index, compute_recall
from millrace.llm.queries import nearest_neighbours
from tests.llm.support import collect_records, read_table_rows
from tests.support import to_multiset, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k=5):
    """Return each query's exact top-k cosine similarities, keyed by (query ID, vector ID). IDs are row indices."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    neighbour_scores = {}
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        scores[query_id] = -np.inf
        neighbour_scores |= {
            (query_id, vec_id): scores[vec_id]
            for vec_id in np.argsort(-scores, kind="stable")[:k].tolist()
        }
    return neighbour_scores


def share_found(rows, expected):
    actual = {(row["query_id"], row["vec_id"]): row["score"] for row in rows}
    assert len(actual) == len(rows) == len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )
    return len(actual.keys() & expected.keys()) / len(expected)


def test_corpus_search_has_high_recall(spark, larger_data):
    vectors = np.array(
        [row["embedding"] for row in read_table_rows(larger_data, "embeddings")]
    )
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 50))
    assert (
        share_found(collect_records(nearest_neighbours(spark, larger_data)), expected)
        >= 0.97
    )


def test_recall_stays_high_with_clusters_of_exact_and_near_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 0.05 * rng.normal(size=(2000, 32))
    vectors_df = make_df(spark, VECTOR_SCHEMA, *enumerate(vectors.tolist()))
    index = build_index(vectors_df, settings=GraphSettings(shard_size=2000))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    approx_df = index.search(queries_df, block_size=50)
    exact_df = index.search_exactly(queries_df)
    expected = brute_force_neighbours(vectors, range(0, 6000, 50))
    assert share_found(collect_records(exact_df), expected) == 1
    assert compute_recall(approx_df, exact_df) == pytest.approx(
        share_found(collect_records(approx_df), expected)
    )
    assert compute_recall(approx_df, exact_df) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (9, [1e300, 0.0]),
        (8, [1e-300, 0.0]),
        (7, [-2.0, 0.0]),
        (6, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        *valid_rows,
        (None, [1.0, 0.0]),
        *zip(range(50, 999, 50), invalid_vectors)
    )
    neighbours_df = build_index(vectors_df).search(vectors_df.filter("vec_id % 50 = 0"))
    assert to_multiset(neighbours_df) == to_multiset(
        [(0, 1, 8, 1.0), (0, 2, 9, 1.0), (0, 3, 7, -1.0)]
    )


def test_empty_index_returns_no_neighbours(spark):
    assert (
        collect_records(
            build_index(make_df(spark, VECTOR_SCHEMA)).search(
                make_df(spark, VECTOR_SCHEMA, (0, [1.0]))
            )
        )
        == []
    )


def test_robust_prune_drops_occluded_neighbour_unless_alpha_is_large():
    angles = np.array([0.0, 0.1, 0.5, -0.6])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[3, 2, 1]])
    assert robust_prune(
        points, np.array([0]), candidates, degree=3, alpha=1.2
    ).tolist() == [[1, 3, 4]]
    assert robust_prune(
        points, np.array([0]), candidates, degree=3, alpha=2.0
    ).tolist() == [[1, 2, 3]]

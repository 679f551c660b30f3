"""Tests for vantage-point trees against a brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from driftgauge.llm.neighbours import build_index, nearest_neighbours
from driftgauge.llm.queries import embedding_neighbours
from driftgauge.llm.vantage_tree import TreeSearch, VantageTree
from tests.llm.corpora import sample_rows


def expected_neighbours(rows, query_ids, k: int = 5) -> list[tuple]:
    vectors = {
        vec_id: np.array(vector) / math.hypot(*vector) for vec_id, vector in rows
    }
    results = []
    for query_id in query_ids:
        candidates = (
            (-round(vectors[query_id] @ vectors[vec_id], 12), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, pytest.approx(-neg_score))
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


def make_embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return df.selectExpr(
        "*",
        *[f"'extra' AS {name}" for name in ("part", "dimensions", "score", "query_id")],
    )


def test_factor_one_is_exact_across_shards_and_blocks_with_duplicate_vectors(spark):
    points = np.random.default_rng(0).normal(size=(900, 4))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = build_index(make_embeddings(spark, rows), shard_values=800, leaf_size=4)
    neighbours_df = nearest_neighbours(
        index, make_embeddings(spark, rows[::10]), factor=1, block_values=100
    )
    assert index.count() == 5
    assert sorted(neighbours_df.collect()) == expected_neighbours(
        rows, range(0, 900, 10)
    )


def test_edge_case_vectors(spark):
    valid_rows = [(1, [1e300, 0.0]), (2, [1e-300, 1e-300]), (3, [-1.0, 0.5])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *valid_rows,
        valid_rows[2],
        (None, [1.0, 0.0]),
        (4, [1.0, 2.0, 3.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    neighbours_df = nearest_neighbours(
        build_index(make_embeddings(spark, rows)), make_embeddings(spark, rows)
    )
    assert sorted(neighbours_df.collect()) == expected_neighbours(valid_rows, [1, 2, 3])


def test_empty_tables(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(1, [1.0])])
    assert nearest_neighbours(build_index(empty_df), single_row_df).collect() == []
    assert nearest_neighbours(build_index(single_row_df), empty_df).collect() == []


def test_approximate_search_reduces_comparisons_with_bounded_error():
    points = np.random.default_rng(1).normal(size=(8000, 6))
    ids = np.arange(8000)
    tree = VantageTree.build(ids, points, leaf_size=64)
    exact, approximate = (
        TreeSearch(tree, ids[:100], points[:100], 5, factor) for factor in (1, 3)
    )
    assert approximate.comparisons < exact.comparisons / 2 < 100 * 8000 / 4
    assert (np.sqrt(1 - approximate.scores) <= 3 * np.sqrt(1 - exact.scores)).all()
    assert (
        np.mean(
            [
                np.isin(approx_ids, exact_ids)
                for approx_ids, exact_ids in zip(approximate.ids, exact.ids)
            ]
        )
        >= 0.9
    )


def test_recall_on_sample_embeddings(spark, sample_tables):
    rows = sample_rows(sample_tables, "embeddings", ["vec_id", "embedding"])
    expected = expected_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    )
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in embedding_neighbours(spark, sample_tables).collect()
    }
    assert len(actual) == len(expected)
    assert (
        np.mean(
            [
                actual.get((query_id, vec_id)) == score
                for query_id, _, vec_id, score in expected
            ]
        )
        >= 0.9
    )

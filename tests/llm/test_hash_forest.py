"""Tests comparing hash forest nearest neighbour search with brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from gradedesk.llm.hash_forest import HashForest, find_nearest_neighbours
from gradedesk.llm.queries import embedding_neighbours
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, create_df, read_rows

SCHEMA = "vec_id long, embedding array<double>"


def measure_recall(result_df, vectors, query_ids, k):
    """Check the ranking and scores, then return recall@k. Ids are row indices into `vectors`."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(query_ids)
    for query_id, rows in neighbours_by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        exact_scores = [scores[row.vec_id] for row in rows]
        assert [row.score for row in rows] == pytest.approx(
            exact_scores, abs=1e-9
        ) and exact_scores == sorted(exact_scores, reverse=True)
        hits += len({row.vec_id for row in rows} & set(np.argsort(-scores)[:k]))
    return hits / (k * len(neighbours_by_query))


def test_recall_on_sample_data(spark, sample_dir):
    vectors = np.array([row[1] for row in sorted(read_rows(sample_dir, "embeddings"))])
    assert (
        measure_recall(
            embedding_neighbours(spark, sample_dir),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


def test_recall_across_shards_and_blocks_with_varying_norms(spark, as_if_large):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.1, 5, (3000, 1))
    vectors_df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), 10, values_per_task=12_000
    )
    assert measure_recall(result_df, vectors, range(0, 3000, 3), 10) >= 0.9


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.standard_normal((100, 32)), 50, axis=0
    ) + 0.1 * rng.standard_normal((5000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = HashForest(vectors, trees=16, seed=0)
    assert len(forest.candidates(vectors[0], forest.calibrate(vectors, 10, 0.95))) < 250


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
        (4, [9.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [float("-inf"), 1.0],
    ]
    invalid_rows = [
        (None, [5.0, 5.0]),
        *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = add_conflicting_columns(
        create_df(spark, valid_rows + invalid_rows, SCHEMA)
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20
    )
    assert_same_rows(result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


def test_returns_smallest_ids_among_duplicate_vectors(spark):
    vectors_df = create_df(spark, [(n, [0.1, 0.7, 0.3]) for n in range(900)], SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2"), 4, values_per_task=1000
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 1, 3, 4]

"""Test approximate nearest-neighbour search against brute-force results."""

from itertools import islice

import numpy as np
import pytest

from cellarscope.llm.forest import ProjectionForest
from cellarscope.llm.neighbours import ForestSearch, nearest_neighbours
from tests.llm.corpus import table

SCHEMA = "vec_id long, embedding array<double>"


def clustered(rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 32))
    return centres[rng.integers(60, size=rows)] + rng.normal(0, 0.2, (rows, 32))


def of_any_length(rows: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    return rng.normal(size=(rows, 48)) * rng.lognormal(0, 0.5, (rows, 1))


@pytest.mark.parametrize("make", [clustered, of_any_length])
def test_recall_and_exact_scores_across_shards_and_blocks(spark, make):
    vectors = make(8000)
    vectors_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    search = ForestSearch(shard_rows=3000, block_queries=250, probes=40)
    actual = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 20, search
    ).toPandas()

    scores = vectors[::20] @ vectors.T
    scores[np.arange(400), np.arange(0, 8000, 20)] = -np.inf
    expected = {
        (20 * q, v) for q, row in enumerate(np.argsort(-scores)[:, :20]) for v in row
    }
    assert len(actual) == len(expected)
    assert len(expected & set(zip(actual.query_id, actual.vec_id))) >= 0.93 * len(
        expected
    )
    assert actual.score.to_numpy() == pytest.approx(
        scores[actual.query_id // 20, actual.vec_id]
    )
    ranked_scores = (
        actual.sort_values(["query_id", "rank"]).score.to_numpy().reshape(400, 20)
    )
    assert (np.diff(ranked_scores) <= 0).all()


def test_traversal_finds_clustered_neighbours_early_and_visits_every_leaf():
    vectors = clustered(8000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = ProjectionForest(vectors, trees=4, leaf_size=32, seed=0)
    first_visits = np.stack(list(islice(forest.visits(vectors[:50]), 20)), axis=1)
    expected = np.argsort(-vectors[:50] @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(ids, forest.leaves[visited])
                for ids, visited in zip(expected, first_visits)
            ]
        )
        > 0.9
    )
    assert sorted(np.concatenate(list(forest.visits(vectors[:1])))) == list(
        range(4 * 256)
    )
    assert set(forest.leaves[:256].ravel()) == set(range(8000))


def test_heavily_duplicated_vector_breaks_ties_by_smallest_id(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 8))
    vectors[::3] = 3
    vectors_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 6"), 5, ForestSearch(shard_rows=400)
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [
        0,
        3,
        9,
        12,
        15,
    ]


def test_handles_invalid_vectors_ties_duplicates_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (4, [2.0, 5.0]), (3, [2.0, -5.0]), (5, [-1.0, 0.0])] * 2
    rows += [(6, [9.0, 9.0, 9.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = table(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS score", "0 AS shard", "0 AS vector"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id > 5")
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 5, -1.0),
    ]

    empty_df = table(spark, [], SCHEMA)
    assert nearest_neighbours(empty_df, vectors_df).collect() == []
    assert nearest_neighbours(vectors_df, empty_df).collect() == []

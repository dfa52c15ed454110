"""Test the inverted multi-index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from paysieve.llm import queries
from paysieve.llm.codebooks import Codebooks
from paysieve.llm.neighbours import MultiIndex, compute_recall
from tests.comparison import assert_rows_equal, rows
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(df, query_ids, k):
    ids, vectors = map(np.array, zip(*df.select("vec_id", "embedding").collect()))
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[ids == query_id]) ** 2).sum(axis=1))
        neighbours = sorted(
            zip(distances[ids != query_id].tolist(), ids[ids != query_id].tolist())
        )
        yield from (
            (query_id, rank, i, d) for rank, (d, i) in enumerate(neighbours[:k], 1)
        )


def test_traversal_visits_each_cell_once_in_ascending_distance_order():
    rng = np.random.default_rng(2)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    expected = np.argsort(((centroids - query) ** 2).sum(axis=1))
    assert list(codebooks.walk(query)) == expected.tolist()
    assert codebooks.steps_to(query, expected).tolist() == list(range(1, 36))


def test_nearest_neighbours_meets_recall_target_with_exact_distances(
    spark, large_data_dir
):
    vectors = queries.read_table(spark, large_data_dir, "embeddings")
    query_ids = [row.vec_id for row in vectors.filter("vec_id % 100 = 0").collect()]
    exact = {
        (q, i): (rank, d) for q, rank, i, d in brute_force_knn(vectors, query_ids, None)
    }
    actual = sorted(queries.nearest_neighbours(spark, large_data_dir).collect())
    assert [row[:2] for row in actual] == [
        (q, n + 1) for q in sorted(query_ids) for n in range(10)
    ]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert all(
        math.isclose(row.score, exact[row.query_id, row.vec_id][1]) for row in actual
    )
    assert np.mean([exact[row.query_id, row.vec_id][0] <= 10 for row in actual]) >= 0.9


def test_index_handles_clustered_vectors_skewed_by_duplicates(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 9))[rng.integers(40, size=3_000)] + rng.normal(
        0, 0.2, (3_000, 9)
    )
    points[::3] = points[0]
    vectors = corpus.table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index = MultiIndex.build(vectors, sample_rows=1_500, shard_rows=250)
    assert (
        max(count for _, count in index.entries.groupBy("shard").count().collect())
        <= 550
    )

    query_vectors = vectors.filter("vec_id % 50 = 0")
    total_cells = index.codebooks.cell_count
    exact = index.search(query_vectors, 5, total_cells)
    assert_rows_equal(
        rows(exact), list(brute_force_knn(vectors, range(0, 3_000, 50), 5))
    )
    num_probes = index.cells_for_recall(5, 0.95)
    assert (
        num_probes < total_cells / 5
        and compute_recall(index.search(query_vectors, 5, num_probes), exact) >= 0.9
    )


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (3, [1.0, 5.0]),
        (1, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = corpus.table(
        spark,
        [*valid_rows, (None, [1.0, 0.1]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    vectors = corpus.with_conflicting_columns(df).coalesce(2)
    actual = rows(MultiIndex.build(vectors).search(vectors, 10, cells=1))
    assert {row[0] for row in actual} == {1, 2, 3}
    assert (
        actual[:3] == [(1, 1, 2, 5.0), (1, 2, 2, 5.0), (1, 3, 3, 5.0)]
        and actual[3][0] == 2
    )


@pytest.mark.parametrize("content", [[], [(0, [2.0])]])
def test_search_returns_no_rows_without_candidates(spark, content):
    vectors = corpus.table(spark, content, VECTOR_SCHEMA)
    index = MultiIndex.build(vectors)
    assert index.search(vectors, 10, index.cells_for_recall(10, 0.9)).collect() == []

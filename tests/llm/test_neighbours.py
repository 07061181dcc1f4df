"""Tests for nearest-neighbour search against brute-force results."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import create_dataframe, rows_of
from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm.collision_index import CollisionIndex
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.queries import embedding_neighbours

COLUMNS = "vec_id long, embedding array<double>"


def recall(
    retrieved_pairs: set[tuple[int, int]], vectors: np.ndarray, queries: range, k: int
) -> float:
    scores = vectors[queries] @ vectors.T
    scores[np.arange(len(queries)), queries] = -np.inf
    true_pairs = {
        (query, neighbour)
        for query, row in zip(queries, scores, strict=True)
        for neighbour in np.argsort(-row)[:k]
    }
    return len(true_pairs & retrieved_pairs) / len(true_pairs)


@pytest.mark.parametrize("shape", ["sphere", "clusters", "uneven lengths"])
def test_index_has_high_recall_while_verifying_few_candidates(shape):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((6000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "clusters":
        vectors += 2 * vectors[rng.integers(30, size=len(vectors))]
    if shape == "uneven lengths":
        vectors *= rng.uniform(0.5, 2, (len(vectors), 1))
    index = CollisionIndex(vectors, np.arange(len(vectors)), 128, 1.25, 0)
    queries = range(0, len(vectors), 100)
    query_indices, ids, _ = index.search(vectors[queries], np.array(queries), 10)
    assert (
        recall(set(zip(100 * query_indices, ids, strict=True)), vectors, queries, 10)
        >= 0.95
    )
    assert index.verified < 0.25 * len(queries) * len(vectors)


def test_search_on_sample_data_has_high_recall_and_exact_scores(spark, sample):
    table = pq.read_table(f"{sample('0.1')}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    rows = rows_of(embedding_neighbours(spark, sample("0.1")))
    assert [row[:2] for row in rows] == [
        (query, rank) for query in range(0, len(vectors), 20) for rank in range(1, 21)
    ]
    assert [row[3] for row in rows] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in rows], abs=1e-12
    )
    assert (
        recall(
            {(row[0], row[2]) for row in rows}, vectors, range(0, len(vectors), 20), 20
        )
        >= 0.95
    )


def test_merges_results_across_blocks(spark):
    vectors = np.random.default_rng(2).standard_normal((600, 8))
    vectors_df = create_dataframe(spark, COLUMNS, enumerate(vectors.tolist()))
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), 5, block_values=1000
    ).collect()
    assert len(neighbours) == 300 * 5
    assert (
        recall(
            {(row.query_id, row.vec_id) for row in neighbours},
            vectors,
            range(0, 600, 2),
            5,
        )
        >= 0.95
    )


def test_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [-float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (2, [-1.0, 0.0]),
        (2, [5.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_dataframe(
            spark,
            COLUMNS,
            [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        )
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert rows_of(neighbours_df) == [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)]
    assert (
        nearest_neighbours(vectors_df.limit(0), vectors_df, 3).isEmpty()
        and nearest_neighbours(vectors_df, vectors_df.limit(0), 3).isEmpty()
    )


def test_returns_lowest_ids_among_duplicate_vectors():
    vectors = np.tile([0.1, 0.7, -0.3], (256, 1))
    _, ids, _ = CollisionIndex(vectors, np.arange(256), 128, 1.25, 0).search(
        vectors[:1], np.array([2]), 4
    )
    assert ids.tolist() == [0, 1, 3, 4]

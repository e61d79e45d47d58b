import math

import numpy as np
import pytest

from playmart.llm import embedding_duplicates, queries
from playmart.llm.embedding_duplicates import find_embedding_duplicates
from playmart.llm.kd_cells import KdCells
from tests.compare import assert_same_rows
from tests.llm.rows import (
    reference_connected_components,
    run_reference_sql,
    table,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    neighbor_counts = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (vec_id, count, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, count in zip(ids.tolist(), neighbor_counts)
    ]


@pytest.mark.parametrize("cell_numbers", [2**20, 400])
def test_matches_brute_force_on_clusters_near_similarity_threshold(
    spark, monkeypatch, cell_numbers
):
    rng = np.random.default_rng(8)
    centroids = rng.standard_normal((150, 20))
    noisy_vectors = centroids.repeat(5, axis=0) + rng.normal(scale=0.22, size=(750, 20))
    large_cluster = centroids[0] * rng.uniform(1, 9, (400, 1)) + rng.normal(
        scale=0.01, size=(400, 20)
    )
    rows = list(
        zip(
            rng.permutation(1250).tolist(),
            np.vstack([noisy_vectors, large_cluster, noisy_vectors[:100]]).tolist(),
        )
    )
    monkeypatch.setattr(embedding_duplicates, "_CELL_NUMBERS", cell_numbers)
    assert_same_rows(
        find_embedding_duplicates(table(spark, rows, VECTORS_SCHEMA)).collect(),
        brute_force(rows),
    )


def test_handles_invalid_and_edge_case_vectors(spark, no_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors + invalid_vectors))
    rows += [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (None, [1.0, 1.0])]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0])]
    # The cosine similarity of vectors 24 and 25 is exactly the threshold, 19 / 20.
    rows += [
        (24, [19.0, 5.0, 3.0, 2.0, 1.0]),
        (25, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (25, [1.0, 0.0, 0.0, 0.0, 0.0]),
    ]
    expected = [(n, 0, n, True) for n in (*range(12), 22, 23)] + [
        (20, 2, 20, True),
        (21, 2, 20, False),
    ]
    expected += [
        (None, 2, 20, False),
        (24, 2, 24, True),
        (25, 2, 24, False),
        (25, 2, 24, False),
    ]
    assert_same_rows(
        find_embedding_duplicates(
            with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
        ).collect(),
        expected,
    )


def test_empty_table(spark):
    assert not find_embedding_duplicates(table(spark, [], VECTORS_SCHEMA)).collect()


def test_radius_search_covers_all_neighbor_cells_with_few_candidates():
    points = np.random.default_rng(9).random((600, 3))
    cells = KdCells(points, levels=7)
    assigned_cells = cells.homes(points)
    candidates = {
        (row, cell) for cell, rows in cells.within(points, 0.01) for row in rows
    }
    neighbor_pairs = np.argwhere(((points[:, None] - points) ** 2).sum(axis=2) <= 0.01)
    assert {(i, assigned_cells[j]) for i, j in neighbor_pairs} <= candidates
    assert len(candidates) < 10 * len(points)


def test_query_matches_brute_force_on_sample_data(spark, large_data):
    rows = queries.read_table(spark, large_data, "embeddings").collect()
    actual = queries.near_duplicate_embeddings(spark, large_data).collect()
    assert_same_rows(actual, brute_force(rows))
    assert_same_rows(actual, run_reference_sql(large_data, "near_duplicate_embeddings"))

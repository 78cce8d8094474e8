"""Test the vector similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import reference_component_ids, with_conflicting_columns
from tests.support import assert_same_rows
from tiffin.llm.embeddings import find_near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize("length, min_cosine", [(3, 0.995), (24, 0.95)])
def test_neighbour_counts_and_clusters_match_brute_force(spark, length, min_cosine):
    rng = np.random.default_rng(length)
    centroids = rng.normal(size=(150, length))
    noisy_vectors = centroids[rng.integers(150, size=250)] + rng.normal(
        0, 0.25, (250, length)
    )
    dense_cluster = centroids[0] + rng.normal(0, 0.02, (200, length))
    vectors = rng.permutation(
        np.concatenate(
            [
                centroids,
                noisy_vectors,
                dense_cluster,
                noisy_vectors[:30],
                dense_cluster[:10],
            ]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    cluster_ids = reference_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    assert_same_rows(
        find_near_duplicate_vectors(
            vectors_df, min_cosine, cell_size=50, block_size=40
        ),
        [
            (vec_id, int(adjacency[vec_id].sum()) - 1, cluster_id, vec_id == cluster_id)
            for vec_id, cluster_id in cluster_ids.items()
        ],
    )


def test_invalid_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
    ]
    rows += [
        (30, [1.0, 1.0, 0.0]),
        (31, [3.0, 3.0, 0.1]),
        (40, [1.0, -1.0]),
        (40, [1.0, -1.0]),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
        ),
        [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
        + [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
        + [(30, 1, 30, True), (31, 1, 30, False), (40, 1, 40, True), (40, 1, 40, True)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()

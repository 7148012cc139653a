"""Test embedding deduplication against a full cosine similarity matrix of synthetic vectors."""

import numpy as np
import pytest

from carelens.llm import batches, embedding_dedup, queries
from carelens.llm.embedding_dedup import near_duplicate_vectors, passes_needed
from carelens.llm.statements import EMBEDDING_GROUPS_SQL
from carelens.runtime import create_small_df
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    find_connected_components,
)
from tests.llm.made_up import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, label int, embedding array<double>")
    )


def assert_matches_brute_force(spark, vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, min_id, i == min_id) for i, min_id, _ in components
    ]
    rows = zip(range(len(vectors)), labels.tolist(), vectors.tolist(), strict=True)
    result_df = near_duplicate_vectors(
        embeddings(spark, rows), window=16, miss_rate=1e-5
    )
    assert_same_rows(result_df, expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_groups_pairs_chains_duplicates_and_cluster_larger_than_window(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 40)
    rng = np.random.default_rng(11)
    base = rng.normal(size=(900, 24))
    chain = base[0] + rng.normal(0, 0.1, (30, 24)).cumsum(axis=0)
    neighbors = base[:300] + rng.normal(0, 0.19, (300, 24))
    cluster = rng.normal(1, 0.12, (400, 24))
    vectors = rng.permutation(
        np.concatenate([base, neighbors, chain, cluster, cluster[[0, 1] * 50]])
    )
    assert_matches_brute_force(
        spark, vectors, rng.choice(2, len(vectors), p=[0.8, 0.2])
    )


def test_dense_cluster_core_is_compared_only_with_boundary_vectors(spark, monkeypatch):
    map_groups, row_counts = batches.map_groups, []

    def map_groups_spy(df, keys, *args):
        if "low" in keys:
            row_counts.append(df.count())
        return map_groups(df, keys, *args)

    monkeypatch.setattr(batches, "map_groups", map_groups_spy)
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 20)
    rng = np.random.default_rng(12)
    core = rng.normal(1, 0.03, (600, 24))
    boundary = rng.normal(1, 0.17, (15, 24))
    vectors = np.concatenate([core, core[:50], boundary])
    assert_matches_brute_force(spark, vectors, np.zeros(len(vectors), int))
    assert 0 < sum(row_counts) < 2 * len(vectors)


def test_finds_isolated_pairs_in_dense_region_around_cluster(spark, monkeypatch):
    def rotate_randomly(unit_vectors, cosine):
        orthogonal = rng.normal(size=unit_vectors.shape)
        orthogonal -= (orthogonal * unit_vectors).sum(
            axis=1, keepdims=True
        ) * unit_vectors
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal

    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 400)
    rng = np.random.default_rng(13)
    center = np.full((800, 64), 1 / 8)
    similar = rotate_randomly(center, 0.975)
    cluster = rotate_randomly(center, 0.9995)
    neighbors = rotate_randomly(np.concatenate([similar[:300], cluster[:30]]), 0.9801)
    vectors = rng.permutation(np.concatenate([similar, cluster, neighbors]))
    assert_matches_brute_force(spark, vectors, np.zeros(len(vectors), int))


def test_invalid_vectors_are_singletons_and_matching_is_scale_invariant(spark):
    invalid = [None, [], [0, 0], [1, None], [1, float("nan")], [1, float("inf")]] * 2
    singletons = [
        (vec_id, 1, vector) for vec_id, vector in enumerate(invalid, start=10)
    ]
    singletons += [
        (5, None, [1, 2]),
        (6, None, [1, 2]),
        (7, 2, [1, 2]),
        (8, 1, [1, 2, 0]),
    ]
    scaled = [(1, 1, [1, 2]), (2, 1, [1e-200, 2e-200]), (3, 1, [1e200, 2e200])]
    result_df = near_duplicate_vectors(
        embeddings(spark, [*singletons, *scaled * 2, (None, 1, [1, 2])])
    )

    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
    assert_same_rows(
        result_df, expected + [(vec_id, 2, 1, vec_id == 1) for vec_id, *_ in scaled]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).isEmpty()


def test_pass_count_grows_with_vector_count():
    passes_small, passes_large = (
        passes_needed(n, 0.98, 128, 0.001) for n in (10**3, 10**10)
    )
    assert passes_small < passes_large < 50


def test_embedding_groups_match_brute_force_sql(spark, usual_data):
    result_df = queries.embedding_groups(spark, usual_data)
    assert_matches_sql(result_df, EMBEDDING_GROUPS_SQL, usual_data)

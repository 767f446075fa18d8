"""Tests for exact lattice decoding, LSH recall, and agreement with an all-pairs comparison."""

from math import inf, nan

import numpy as np
import pytest

from depositlens.llm import tiles
from depositlens.llm.embedding_duplicates import cluster_duplicate_embeddings
from depositlens.llm.jobs import near_duplicate_embeddings
from depositlens.llm.lattice import LatticeHash, nearest_lattice_points, neighbour_steps
from tests.llm.corpora import (
    assert_matches_sql,
    reference_connected_components,
    table,
    write_corpus,
)
from tests.support.comparing import to_multiset


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to `vectors`."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def generate_correlated_vectors(rng, count):
    """Generate non-duplicate unit vectors with pairwise cosine similarity near 0.6."""
    return rotate_to_cosine(rng, l2_normalise(np.ones((count, 64))), np.sqrt(0.6))


def count_candidate_pairs(lsh, vectors):
    """Count the candidate pairs the tiles would contain, i.e. pairs of vectors sharing a pivot."""
    cells = lsh.cells(vectors)
    _, first_index, cell_index = np.unique(
        cells.ravel(), return_index=True, return_inverse=True
    )
    pivots = first_index[cell_index] // cells.shape[1]
    nodes = np.arange(cells.size) // cells.shape[1]
    pivot_edges = np.unique((pivots * len(vectors) + nodes)[pivots != nodes])
    group_sizes = np.bincount(pivot_edges // len(vectors))
    return (group_sizes * (group_sizes - 1) // 2).sum()


def test_decoding_returns_nearest_lattice_points():
    points = np.random.default_rng(1).normal(0, 3, (5000, 8))
    decoded = nearest_lattice_points(points)
    assert len(neighbour_steps()) == 240
    assert (decoded.sum(axis=1) % 2 == 0).all() and (
        np.ptp(decoded % 1, axis=1) == 0
    ).all()
    assert ((points - decoded) @ neighbour_steps().T).max() <= 1


@pytest.mark.parametrize(
    ("count", "dimensions"), [(1000, 5), (50_000, 64), (10**7, 300)]
)
def test_recall_at_similarity_threshold_holds_across_sizes(count, dimensions):
    rng = np.random.default_rng(2)
    lsh = LatticeHash.tuned(0.9, count, 0.995)
    vectors = l2_normalise(rng.normal(size=(500, dimensions)))
    cells = lsh.cells(vectors), lsh.cells(rotate_to_cosine(rng, vectors, 0.9))
    assert (
        np.mean([not set(left).isdisjoint(right) for left, right in zip(*cells)])
        >= 0.97
    )


def test_unrelated_vectors_rarely_collide():
    vectors = l2_normalise(np.random.default_rng(3).normal(size=(3000, 64)))
    cells = LatticeHash.tuned(0.9, len(vectors), 0.995).cells(vectors)
    assert cells.size - len(np.unique(cells)) < len(vectors)


def test_tuning_is_unaffected_by_samples_of_unrelated_or_duplicate_vectors():
    rng = np.random.default_rng(5)
    vectors = l2_normalise(rng.normal(size=(1000, 64)))
    near_duplicates = rotate_to_cosine(rng, np.tile(vectors[0], (500, 1)), 0.99)
    for sample in (vectors, np.vstack([vectors, near_duplicates])):
        assert LatticeHash.tuned(0.9, 3000, 0.995, [sample]) == LatticeHash.tuned(
            0.9, 3000, 0.995
        )


@pytest.mark.parametrize("count", [2000, 4000])
def test_correlated_vectors_avoid_all_pairs_comparison(count):
    vectors = generate_correlated_vectors(np.random.default_rng(6), count)
    lsh = LatticeHash.tuned(0.9, count, 0.995, [vectors[:1000]])
    assert count_candidate_pairs(lsh, vectors) < 200 * count


def test_finds_near_duplicates_among_correlated_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = generate_correlated_vectors(rng, 600)
    vectors = np.vstack([vectors, rotate_to_cosine(rng, vectors[:200], 0.902)])
    actual = cluster_duplicate_embeddings(
        table(spark, "embeddings", [*enumerate(vectors.tolist())])
    )
    n_links = np.array([row.n_links for row in actual.orderBy("vec_id").collect()])
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (n_links <= expected).all() and n_links.sum() >= 0.97 * expected.sum() >= 388


def test_dense_sparse_and_chained_clusters_match_reference_sql(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 16)
    rng = np.random.default_rng(4)
    vectors = list(l2_normalise(rng.normal(size=(100, 64))))
    for centre, size, cosine_range in (
        (0, 150, (0.97, 1)),
        (1, 60, (0.93, 0.97)),
        (2, 5, (0.85, 0.99)),
    ):
        vectors += [
            rotate_to_cosine(rng, vectors[centre], rng.uniform(*cosine_range))
            for _ in range(size)
        ]
    for _ in range(30):
        vectors.append(rotate_to_cosine(rng, vectors[-1], 0.94))
    scaled = rng.permutation(vectors) * rng.uniform(0.1, 50, (len(vectors), 1))
    data_dir = write_corpus(spark, tmp_path, embeddings=enumerate(scaled.tolist()))
    assert_matches_sql(spark, near_duplicate_embeddings, data_dir)


def test_link_counts_and_clusters_match_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = list(l2_normalise(rng.normal(size=(60, 32))))
    for _ in range(140):
        source = vectors[rng.integers(len(vectors))]
        vectors.append(
            rotate_to_cosine(rng, source, rng.choice([0.88, 0.94, 0.97, 0.999]))
        )
    vectors = rng.permutation(vectors).astype(np.float32).astype(float)
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9
    cluster_ids = reference_connected_components(
        range(len(vectors)), lambda i, j: adjacency[i, j]
    )
    actual = cluster_duplicate_embeddings(
        table(spark, "embeddings", enumerate(vectors.tolist()))
    )
    assert to_multiset(actual) == to_multiset(
        [
            (i, adjacency[i].sum() - 1, cluster_id, i == cluster_id)
            for i, cluster_id in enumerate(cluster_ids)
        ]
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2
    cases = [
        *[(1, [1.0, 0.0], 3, 1)] * 2,
        (2, [3e38, 0.0], 3, 1),
        (None, [1e-40, 0.0], 3, 1),
        (3, [1.0, 0.0, 0.0], 0, 3),
        (4, [-1.0, 0.0], 0, 4),
        (5, [0.899, 0.438], 0, 5),
        (None, [0.0, -1.0], 0, None),
        *(
            (vec_id, vector, 0, vec_id)
            for vec_id, vector in enumerate(invalid_vectors, 10)
        ),
    ]
    actual = cluster_duplicate_embeddings(
        table(spark, "embeddings", [case[:2] for case in cases])
    )
    assert to_multiset(actual) == to_multiset(
        [
            (vec_id, n_links, cluster_id, vec_id == cluster_id)
            for vec_id, _, n_links, cluster_id in cases
        ]
    )
    assert cluster_duplicate_embeddings(table(spark, "embeddings", [])).count() == 0

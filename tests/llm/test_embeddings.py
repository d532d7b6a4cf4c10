"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from sirenlake.llm import embeddings
from tests.llm.corpus import reference_connected_components, table
from tests.support import rows

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def actual_and_expected_pairs(spark, vectors):
    df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    return sorted(rows(embeddings.near_duplicates(df))), adjacency


@pytest.mark.parametrize(
    "dimension, offset", [(64, 0), (200, 1)], ids=["even", "in a cone"]
)
def test_finds_pairs_just_above_threshold_and_none_below(spark, dimension, offset):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.standard_normal((1000, dimension)) + offset)
    above = rotate_vectors(rng, base_vectors[:500], 0.9501)
    below = rotate_vectors(rng, base_vectors[500:], 0.9499)
    result, adjacency = actual_and_expected_pairs(
        spark, np.vstack([base_vectors, 3 * above, below])
    )
    match_counts = np.array([row[1] for row in result])
    assert adjacency.sum() == 1000 and (match_counts <= adjacency.sum(axis=1)).all()
    assert match_counts.sum() >= 0.97 * adjacency.sum()


def test_counts_matches_once_in_cluster_spanning_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_BLOCK_VECTORS", 32)
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((200, 32)))
    near_duplicates = rotate_vectors(rng, base_vectors[[0] * 150 + [1] * 20], 0.997)
    vectors = rng.permutation(
        np.vstack([base_vectors, near_duplicates, base_vectors[[0] * 40 + [2] * 3]])
    )
    result, adjacency = actual_and_expected_pairs(spark, vectors)
    roots = reference_connected_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    assert result == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_zero_and_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    input_rows = [
        *enumerate(invalid_vectors * 2, start=10),
        (1, [1e-300, 1e-300]),
        *[(2, [1e300, 1e300])] * 2,
        (None, [1.0, 1.0]),
        (3, [-1.0, -1.0]),
        (4, [1.0, 1.0, 0.0]),
        (5, [2.0]),
        (6, [3.0]),
    ]
    assert Counter(
        rows(embeddings.near_duplicates(table(spark, input_rows, SCHEMA)))
    ) == {
        **{(vec_id, 0, vec_id, True): 1 for vec_id in (3, 4, *range(10, 22))},
        (1, 2, 1, True): 1,
        (2, 2, 1, False): 2,
        (None, 0, None, True): 1,
        (5, 1, 5, True): 1,
        (6, 1, 5, False): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert embeddings.near_duplicates(table(spark, [], SCHEMA)).isEmpty()


def test_learned_rotation_reduces_quantization_loss_and_balances_bits():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((2000, 16)) * np.geomspace(3, 0.1, 16)
    rotated = points @ embeddings.learn_rotation(points, rng)
    losses = [((np.sign(matrix) - matrix) ** 2).sum() for matrix in (rotated, points)]
    assert losses[0] < 0.6 * losses[1]
    assert np.allclose((rotated > 0).mean(axis=0), 0.5, atol=0.05)

import math

import numpy as np
import pytest

from holdfast.llm import jobs
from holdfast.llm.binary_codes import Quantiser, estimate_lower_bound
from holdfast.llm.embedding_dedup import CosineSearchConfig, find_near_duplicate_vectors
from tests.llm.corpus import find_connected_components, embeddings, stored


def brute_force_dedup(vectors, labels):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_estimates_are_unbiased_and_bounds_prune_dissimilar_pairs():
    vectors = np.array(
        [[1.0, 0, 0], [0.93, math.sqrt(1 - 0.93**2), 0], [0.3, 0, math.sqrt(0.91)]]
    )
    trials = []
    for seed in range(400):
        codes, factors = (quantiser := Quantiser(seed)).encode(vectors[:1])
        bound = estimate_lower_bound(0.93, factors, 64, 1e-7)[0]
        trials.append([bound, *quantiser.estimate(codes, factors, vectors[1:])[0]])
    bounds, similar, dissimilar = np.array(trials).T
    assert (similar.mean(), dissimilar.mean()) == pytest.approx((0.93, 0.3), abs=0.015)
    assert (similar >= bounds).all() and (dissimilar < bounds).all()


@pytest.mark.parametrize("block_size, has_cells", [(200, False), (12, True)])
def test_dense_clusters_match_brute_force(spark, block_size, has_cells):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 24))[np.maximum(rng.integers(-20, 40, 700), 0)]
    vectors = (centroids + rng.normal(size=centroids.shape) * 0.3) * rng.uniform(
        0.1, 9, (700, 1)
    )
    vectors[600:], labels = vectors[rng.integers(0, 5, 100)], (
        np.arange(700) % 9 == 0
    ).astype(int)
    config = CosineSearchConfig(block_size=block_size)
    assert (config.layout(530)[0] > 1) == has_cells
    result_df = find_near_duplicate_vectors(
        embeddings(spark, zip(range(700), vectors, labels)), config
    )
    assert sorted(result_df.collect()) == brute_force_dedup(vectors, labels)


def test_invalid_or_incomparable_rows_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    duplicate_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicate_rows
    ]
    actual = find_near_duplicate_vectors(
        embeddings(spark, rows + duplicate_rows)
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_embedding_groups_job_matches_brute_force(spark, small_source):
    rows = sorted(stored(small_source, "embeddings"), key=lambda row: row["vec_id"])
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert sorted(
        jobs.embedding_groups(spark, small_source).collect()
    ) == brute_force_dedup(vectors, labels)

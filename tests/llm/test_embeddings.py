"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from loanrisk.llm import jobs, jobs_sql
from loanrisk.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from loanrisk.llm.embeddings import find_embedding_duplicates
from tests.llm.corpus import documents, connected_components
from tests.support import assert_matches_sql, to_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected


@pytest.mark.parametrize("dimension", [3, 64, 100])
def test_multiprobe_improves_recall_at_threshold(dimension):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(1000, dimension)))
    noise = rng.normal(size=(1000, dimension))
    noisy = 0.98 * base + math.sqrt(1 - 0.98**2) * l2_normalize(
        noise - base * (base * noise).sum(axis=1, keepdims=True)
    )

    def recall(lsh):
        return (
            (lsh.keys(base)[:, None] == lsh.keys(noisy)[:, :, None])
            .any(axis=(1, 2))
            .mean()
        )

    assert recall(CrossPolytopeLSH()) == 1
    assert recall(CrossPolytopeLSH(n_tables=1)) > 2 * recall(
        CrossPolytopeLSH(n_tables=1, n_probes=1)
    )


def test_edges_and_components_match_brute_force_with_small_blocks(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 32))[np.maximum(rng.integers(-20, 40, 400), 0)]
    vectors = (
        centroids + rng.normal(size=(400, 32)) * rng.choice([0, 0.1, 0.15], (400, 1))
    ).astype(np.float32)
    labels = rng.integers(2, size=400)
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = connected_components(range(400), np.argwhere(adjacency).tolist())

    df = documents(
        spark, zip(range(400), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    result = find_embedding_duplicates(df, block_size=16).drop("embedding", "label")
    assert to_sorted_rows(result) == [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(400)
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(2 * invalid_vectors)]
    singletons += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 2),
        (33, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (None, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e30, 2e30], 1),
    ]
    df = documents(spark, singletons + duplicates, VECTOR_SCHEMA).selectExpr(
        "*", "'x' AS digest", "'x' AS n_links"
    )
    result = find_embedding_duplicates(df).select(
        "vec_id", "digest", "n_links", "component_id", "kept"
    )
    expected = [(vec_id, "x", 3, 1, vec_id == 1) for vec_id, _, _ in duplicates]
    assert to_sorted_rows(result) == expected + [
        (vec_id, "x", 0, vec_id, True) for vec_id, _, _ in singletons
    ]
    assert find_embedding_duplicates(documents(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.embedding_dedup(spark, small_dir), jobs_sql.EMBEDDING_COMPONENTS, small_dir
    )

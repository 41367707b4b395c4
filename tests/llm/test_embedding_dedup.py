"""Tests that the pigeonhole similarity join matches a brute-force all-pairs comparison."""

import numpy as np
import pytest

from ledgerlake.frames import create_literal_df
from ledgerlake.llm import queries
from ledgerlake.llm.embedding_dedup import JoinLayout, cluster_embeddings
from ledgerlake.llm.subspaces import (
    SCALE,
    Block,
    quantize_points,
    rotate_vectors,
    normalize_vectors,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    find_component_roots,
    with_conflicting_columns,
)
from tests.support import rows

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def link_by_brute_force(vectors: np.ndarray, threshold: float) -> list[tuple]:
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (normalized @ normalized.T >= threshold) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = find_component_roots(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), root, n == root)
        for n, root in sorted(roots.items())
    ]


def make_clustered_vectors(dimensions: int) -> np.ndarray:
    """Generate clusters with cosine similarities around 0.95, plus exact and scaled duplicates."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions))[
        np.r_[[0] * 150, rng.integers(60, size=350)]
    ]
    vectors = centroids + rng.normal(size=centroids.shape) * 0.23
    return np.vstack([vectors, vectors[:20], vectors[:5], vectors[200:210] * 3]).astype(
        np.float32
    )


@pytest.mark.parametrize(
    "dimensions, threshold, layout",
    [
        (64, 0.95, JoinLayout()),
        (64, 0.95, JoinLayout(tile_rows=60, sample_rows=100)),
        (13, 0.9, JoinLayout(block_dimensions=2, tile_rows=40)),
    ],
)
def test_clusters_match_brute_force(spark, dimensions, threshold, layout):
    vectors = make_clustered_vectors(dimensions)
    df = create_literal_df(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    result_df = cluster_embeddings(df, threshold, layout)
    assert rows(result_df, *RESULT_COLUMNS) == link_by_brute_force(vectors, threshold)


def test_sample_data_matches_brute_force(spark, sample_dir):
    embeddings = rows(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    expected = link_by_brute_force(np.array([vector for _, vector in embeddings]), 0.95)
    assert rows(queries.embedding_dedup(spark, sample_dir)) == expected


@pytest.mark.parametrize("dimensions", [1, 7, 64])
def test_rotation_preserves_cosine_similarity(dimensions):
    vectors = np.random.default_rng(0).normal(size=(20, dimensions))
    rotated = rotate_vectors(vectors) / SCALE
    normalized = normalize_vectors(vectors)
    assert rotated @ rotated.T == pytest.approx(normalized @ normalized.T, abs=0.003)


@pytest.mark.parametrize("dimensions", [1, 7, 64, 768])
def test_quantization_keeps_pairs_at_distance_limit(dimensions):
    rng = np.random.default_rng(dimensions)
    width = min(dimensions, 8)
    for _ in range(300):
        pair = rng.integers(-500, 500, dimensions) + rng.integers(
            -30, 30, (2, dimensions)
        )
        block = Block(
            slice(0, width), int((np.diff(pair, axis=0)[0, :width] ** 2).sum())
        )
        assert block.coarse(dimensions).admits(
            quantize_points(pair).astype(int), [0], [1]
        )


def test_isolated_pairs_near_similarity_threshold(spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(400, 64)))
    noise = rng.normal(size=(400, 64))
    orthogonal = normalize_vectors(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    cosines = np.resize([0.95 + 1e-9, 0.95 - 1e-9, 0.5], (400, 1))
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    df = create_literal_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )
    actual = rows(
        cluster_embeddings(df, layout=JoinLayout(tile_rows=100)), *RESULT_COLUMNS
    )
    assert actual == link_by_brute_force(vectors, 0.95)
    assert sum(n_links for _, n_links, _, _ in actual) == 2 * 134


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 0.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (None, [1e300, 1e290]),
        (11, [1e-300, 0.0]),
    ]
    valid_rows += [(12, [1.0, 0.0, 0.0]), (None, [-1.0, 0.0])]
    schema = "vec_id long, embedding array<double>"
    df = with_conflicting_columns(
        create_literal_df(spark, [*enumerate(invalid_vectors), *valid_rows], schema)
    )
    result_df = cluster_embeddings(df, layout=JoinLayout(sample_rows=1))
    assert rows(result_df, *RESULT_COLUMNS) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(10, 3, 10, True), (10, 3, 10, True), (11, 3, 10, False), (12, 0, 12, True)],
        *[(None, 0, None, True), (None, 3, 10, False)],
    ]
    assert_conflicting_columns_preserved(result_df)
    assert cluster_embeddings(df.limit(0)).collect() == []

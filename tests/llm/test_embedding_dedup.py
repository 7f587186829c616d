"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm.cells import CellIndex, CellSettings
from milepost.llm.embedding_dedup import (
    drop_near_duplicate_vectors,
    group_near_duplicate_vectors,
)
from milepost.sources.tables import create_small_table
from tests.llm.corpora import reference_connected_components
from tests.support import assert_same_rows, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to the inputs."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_vectors_table(spark, vectors):
    return create_small_table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)


def brute_force_dedup(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_matches_brute_force_when_hot_group_is_tiled(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(200, 8))
    neighbors = rotate_vectors(rng, base, 0.951)
    hot_group = rotate_vectors(rng, base[:1].repeat(300, axis=0), 0.98)
    parts = [
        base,
        neighbors,
        rotate_vectors(rng, neighbors, 0.951),
        rotate_vectors(rng, base, 0.949),
        hot_group,
        3 * hot_group[:9],
    ]
    vectors = rng.permutation(np.vstack([*parts, base[:20], base[:20]]))
    settings = CellSettings(block_rows=100)
    actual = group_near_duplicate_vectors(
        make_vectors_table(spark, vectors), settings=settings
    )
    assert sorted(collect_rows(actual)) == brute_force_dedup(vectors)


def test_matches_brute_force_for_dense_cores_and_their_neighbors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(200, 8))
    centers = np.vstack([base[:1], rotate_vectors(rng, base[:1], 0.94)])
    cores = rotate_vectors(rng, centers.repeat(250, axis=0), 0.999)
    neighbors = [
        rotate_vectors(rng, centers.repeat(15, axis=0), cosine)
        for cosine in (0.988, 0.987, 0.95, 0.92)
    ]
    vectors = rng.permutation(np.vstack([base, cores, cores[:30], *neighbors]))
    higher_dim_df = create_small_table(
        spark, [(len(vectors), [*cores[0].tolist(), 0.0])], VECTORS_SCHEMA
    )
    df = make_vectors_table(spark, vectors).union(higher_dim_df)
    settings = CellSettings(block_rows=100, sample_rows=300)
    actual = sorted(collect_rows(group_near_duplicate_vectors(df, settings=settings)))
    assert actual == [
        *brute_force_dedup(vectors),
        (len(vectors), 0, len(vectors), True),
    ]


def test_large_dense_core_avoids_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(6_000, 16))
    vectors = np.vstack(
        [base, rotate_vectors(rng, base[:1].repeat(3_000, axis=0), 0.999)]
    )
    df = make_vectors_table(spark, vectors).selectExpr(
        "embedding AS vector", "xxhash64(vec_id) AS digest"
    )
    index = CellIndex.fit(df, 0.95, CellSettings())
    *assignments, higher_dim_assignment = index.place(
        pa.array([*vectors, np.append(base[0], 0)])
    ).to_pylist()
    cell_sizes = Counter(assignment["home"] for assignment in assignments)
    assert (
        all(assignment["home"] < 0 for assignment in assignments[len(base) :])
        and higher_dim_assignment["home"] >= 0
    )
    assert (
        sum(
            cell_sizes[cell]
            for assignment in assignments
            for cell in assignment["cells"]
        )
        < 3_000**2 / 2
    )


@pytest.mark.parametrize("width", [64, 256])
def test_recall_at_similarity_threshold(spark, width):
    rng = np.random.default_rng(width)
    base = rng.normal(size=(1_500, width))
    vectors = np.vstack([base, rotate_vectors(rng, base, 0.9501)])
    actual = sorted(
        collect_rows(group_near_duplicate_vectors(make_vectors_table(spark, vectors)))
    )
    actual_counts, expected_counts = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_dedup(vectors))
    )
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.97 * expected_counts.sum()


@pytest.mark.parametrize("width, rank", [(64, 8), (768, 8), (768, 64)])
def test_full_recall_for_low_rank_embeddings(spark, width, rank):
    rng = np.random.default_rng(rank)
    base = rng.normal(size=(600, rank))
    basis = np.linalg.qr(rng.normal(size=(width, rank))).Q.T
    vectors = np.vstack([base, rotate_vectors(rng, base, 0.9501)]) @ basis
    assert sorted(
        collect_rows(group_near_duplicate_vectors(make_vectors_table(spark, vectors)))
    ) == brute_force_dedup(vectors)


def test_counts_each_pair_once_across_regions_and_tiles(spark):
    rng = np.random.default_rng(4)
    lattice = rng.choice([-2.0, -1.0, 1.0, 2.0], size=(700, 5))
    clusters = [
        rotate_vectors(rng, lattice[:2].repeat(100, axis=0), cosine)
        for cosine in (0.999, 0.97)
    ]
    vectors = rng.permutation(np.vstack([lattice, *clusters]))
    actual = group_near_duplicate_vectors(
        make_vectors_table(spark, vectors), settings=CellSettings(block_rows=10)
    )
    assert sorted(collect_rows(actual)) == brute_force_dedup(vectors)


def test_similar_vectors_with_more_dimensions_than_centroids_share_a_cell(spark):
    rng = np.random.default_rng(5)
    sample_df = make_vectors_table(spark, rng.normal(size=(400, 4)))
    df = sample_df.selectExpr("embedding AS vector", "xxhash64(vec_id) AS digest")
    index = CellIndex.fit(df, 0.95, CellSettings())
    base = rng.normal(size=(500, 64))
    pairs = base, rotate_vectors(rng, base, 0.951)
    assignments = (index.place(pa.array([*vectors])).to_pylist() for vectors in pairs)
    assert all(
        a["home"] in b["cells"] or b["home"] in a["cells"] for a, b in zip(*assignments)
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (22, [1.0, 1.0, 0.0])],
        *[
            (30, [1.0, -1.0]),
            (30, [1.0, -1.0]),
            (None, [2.0, -2.0]),
            (None, [-1.0, 0.0]),
        ],
    ]
    df = create_small_table(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "'x' AS kept", "7 AS node"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, None]]
    duplicates = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        *[(30, 2, 30, True)] * 2,
        (None, 2, 30, False),
    ]
    assert_same_rows(
        collect_rows(group_near_duplicate_vectors(df)), singletons + duplicates
    )

    deduplicated_df = drop_near_duplicate_vectors(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        collect_rows(deduplicated_df, "vec_id"), zip([*range(12), 20, 22, 30, None])
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        group_near_duplicate_vectors(
            create_small_table(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )

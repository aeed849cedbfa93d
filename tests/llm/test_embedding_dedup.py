"""Tests that dual-tree traversal finds exactly the same pairs as brute-force vector comparison."""

import math
from itertools import combinations

import numpy as np
import pytest

from shelfprice.llm import queries
from shelfprice.llm.cover_tree import (
    MAX_LEVEL,
    CoverTree,
    DualTraversal,
    build_tree_order,
    distance,
    unit,
)
from shelfprice.llm.embedding_dedup import VoronoiCells, embedding_duplicates
from tests.llm.corpora import (
    find_connected_components,
    min_non_null_id,
    with_conflicting_columns,
)
from tests.support.frames import assert_same_rows, read_table_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def is_similar(left, right):
    if not left or not right or len(left) != len(right) or None in left + right:
        return False
    squared_norm_product = math.sumprod(left, left) * math.sumprod(right, right)
    return (
        0 < squared_norm_product < math.inf
        and math.sumprod(left, right) / math.sqrt(squared_norm_product) >= 0.9
    )


def brute_force_dedup(rows):
    edges = [
        pair
        for pair in combinations(range(len(rows)), 2)
        if is_similar(rows[pair[0]][1], rows[pair[1]][1])
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    group_ids = [
        min_non_null_id(rows[member][0] for member in group)
        for group in find_connected_components(len(rows), edges)
    ]
    return [
        (row[0], degree, group_id, group_id == row[0])
        for row, degree, group_id in zip(rows, degrees, group_ids)
    ]


def generate_clustered_vectors(seed, size, dimensions):
    """Generate clusters whose spread ranges from near zero to well beyond the similarity threshold."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(6, dimensions))
    std_devs = np.array([1e-9, 0.01, 0.1, 0.3, 0.4, 2])
    cluster_ids = rng.integers(6, size=size)
    return centroids[cluster_ids] + std_devs[cluster_ids, None] * rng.normal(
        size=(size, dimensions)
    )


def build_cover_tree(vectors):
    order, first_levels = build_tree_order(unit(vectors))
    return CoverTree(vectors[order], np.ones(len(order), int), first_levels)


def test_cover_tree_satisfies_nesting_covering_and_separation():
    tree = build_cover_tree(generate_clustered_vectors(1, 400, 3))
    for depth in range(1, MAX_LEVEL):
        level = tree.level(depth)
        parent_level = tree.level(depth - 1)
        radius = 2 / 2**depth
        assert set(parent_level.starts) <= set(level.starts)
        assert level.radii.max() <= radius + 1e-5
        parents = np.searchsorted(parent_level.starts, level.starts, side="right")
        sibling_mask = np.triu(parents[:, None] == parents, 1)
        assert (
            distance(tree.points[level.starts] @ tree.points[level.starts].T)[
                sibling_mask
            ]
            > radius
        ).all()


@pytest.mark.parametrize("dimensions", [2, 3, 16, 64])
@pytest.mark.parametrize("threshold", [0.5, 0.9, 0.9999])
def test_traversal_counts_every_pair_once(dimensions, threshold):
    left = build_cover_tree(generate_clustered_vectors(1, 500, dimensions))
    right = build_cover_tree(generate_clustered_vectors(2, 300, dimensions))
    adjacency = left.points @ right.points.T >= threshold
    traversal = DualTraversal(left, right, threshold)
    assert traversal.links().tolist() == [
        *adjacency.sum(axis=1),
        *adjacency.sum(axis=0),
    ]
    assert traversal.roots().tolist() == [
        min(group)
        for group in find_connected_components(800, np.argwhere(adjacency) + [0, 500])
    ]


def test_prunes_cells_outside_search_radius():
    blocks = {-5: range(1), 0: range(1, 3), 1: range(3, 4), 2: range(4, 5)}
    cells = VoronoiCells(
        np.array([[1.0, 0], [0, 1], [-1, 0]]), {-5: 0, 0: 0.1, 1: 1.0, 2: 1.0}, blocks
    )
    assert cells.blocks_within(0.45, 0, np.array([[1.0, 0]])).tolist() == [1, 2, 3]


@pytest.mark.parametrize("dimensions", [3, 24])
def test_handles_many_blocks_and_a_heavily_duplicated_vector(spark, dimensions):
    vectors = generate_clustered_vectors(3, 400, dimensions).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 200))
    assert_same_rows(
        embedding_duplicates(
            spark.createDataFrame(rows, EMBEDDING_SCHEMA), block_size=30
        ),
        brute_force_dedup(rows),
    )


def test_edge_cases_match_brute_force(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [3.0, 1.0, 0.0]),
        (21, [3.0, 0.0, 1.0]),
        (22, [3.0, -0.001, 1.0]),
    ]
    rows += [
        (23, [3.0, 1.0]),
        (24, [6.0, 2.0]),
        (25, [0.0, 1.0, 0.0]),
        (25, [-0.0, 1.0, 0.0]),
    ]
    rows += [
        (None, [0.0, 2.0, 0.0]),
        (None, [0.0, 0.0, -1.0]),
        (None, None),
        (26, [1.0] * 5000),
    ]
    actual = embedding_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    ).collect()
    assert_same_rows(actual, brute_force_dedup(rows))
    assert {row.vec_id: row.n_links for row in actual}[20] == 1


def test_similarity_is_scale_invariant(spark):
    rows = [(1, [1e300, 1e300]), (2, [1e-310, 1e-310])]
    assert_same_rows(
        embedding_duplicates(spark.createDataFrame(rows, EMBEDDING_SCHEMA)),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )


def test_empty_table(spark):
    assert (
        embedding_duplicates(spark.createDataFrame([], EMBEDDING_SCHEMA)).collect()
        == []
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    assert_same_rows(
        queries.embedding_duplicate_groups(spark, sample_dir), brute_force_dedup(rows)
    )

"""Tests for cover trees and embedding deduplication against a brute-force all-pairs reference."""

from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from afterdesk.llm import embedding_dedup
from afterdesk.llm.cover_tree import CoverTree, build_cover_tree, find_linked_nodes
from afterdesk.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import (
    create_dataframe,
    to_sorted_tuples,
    brute_force_connected_components,
    add_conflicting_columns,
)
from tests.support.sessions import sum_stage_metric

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def make_clustered_vectors(seed, count, dimensions, num_clusters=12):
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(num_clusters, size=count)
    spread = rng.choice([1e-9, 0.01, 0.2, 0.35, 1.0], num_clusters)[cluster_ids, None]
    centres = rng.normal(size=(num_clusters, dimensions))[cluster_ids]
    vectors = centres + spread * rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_near_duplicates(seed, count, num_duplicates, noise):
    """Return uniformly distributed unit vectors shuffled with noisy copies of the first one."""
    rng = np.random.default_rng(seed)
    base_vectors = rng.normal(size=(count, 32))
    near_duplicates = base_vectors[0] + np.asarray(noise) * rng.normal(
        size=(num_duplicates, 32)
    )
    vectors = rng.permutation(np.vstack([base_vectors, near_duplicates]))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def count_pair_coverage(left_vectors, right_vectors, threshold):
    """Return how many linked node pairs cover each vector pair, and the total node pair count."""
    (left, left_order), (right, right_order) = build_cover_tree(
        left_vectors
    ), build_cover_tree(right_vectors)
    diff_array = np.zeros((len(left_vectors) + 1, len(right_vectors) + 1), dtype=int)
    num_node_pairs = 0
    for a, b in find_linked_nodes(left, right, threshold):
        num_node_pairs += len(a)
        for is_end_a, is_end_b in product((0, 1), repeat=2):
            row = left.centre[a] + is_end_a * left.size[a]
            column = right.centre[b] + is_end_b * right.size[b]
            np.add.at(diff_array, (row, column), 1 if is_end_a == is_end_b else -1)
    coverage = diff_array.cumsum(axis=0).cumsum(axis=1)
    return coverage[np.ix_(left_order.argsort(), right_order.argsort())], num_node_pairs


def expected_groups(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.9
    component_ids = brute_force_connected_components(
        len(normalized), lambda i, j: adjacency[i, j]
    )
    return [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(normalized))
    ]


@pytest.mark.parametrize("dimensions", [2, 3, 8, 64])
@pytest.mark.parametrize("threshold", [0.5, 0.9, 0.999])
def test_traversal_covers_each_linked_pair_exactly_once(dimensions, threshold):
    left, right = np.split(make_clustered_vectors(dimensions, 1_300, dimensions), [700])
    coverage, _ = count_pair_coverage(left, right, threshold)
    assert np.array_equal(coverage, left @ right.T >= threshold)


def test_dense_cluster_is_linked_without_enumerating_pairs():
    left, right = np.split(
        make_vectors_with_near_duplicates(0, 1_000, 3_000, noise=0.05), 2
    )
    coverage, num_node_pairs = count_pair_coverage(left, right, 0.9)
    assert np.array_equal(coverage, left @ right.T >= 0.9)
    assert num_node_pairs < len(left) and coverage.sum() > 2_000_000


def test_tree_satisfies_nesting_covering_and_radius_invariants():
    tree, _ = build_cover_tree(make_clustered_vectors(0, 3_000, 3))

    def check_subtree(node, depth):
        children = range(tree.first_child[node], tree.first_child[node + 1])
        points = [p for child in children for p in check_subtree(child, depth + 1)]
        points = points or [tree.centre[node]]
        assert points[0] == tree.centre[node]
        max_distance = np.linalg.norm(
            tree.vectors[points] - tree.vectors[points[0]], axis=1
        ).max()
        assert max_distance <= tree.radius[node] <= 2 / 2**depth + 1e-6
        return points

    assert sorted(check_subtree(0, 0)) == list(range(3_000))


def test_distant_nodes_are_pruned(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(4_000, 3))
    tree, _ = build_cover_tree(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    sizes, original_centres = [], CoverTree.centres
    monkeypatch.setattr(
        CoverTree,
        "centres",
        lambda t, n: sizes.append(len(n)) or original_centres(t, n),
    )
    list(find_linked_nodes(tree, tree, 0.999))
    assert np.dot(sizes[::2], sizes[1::2]) < 0.1 * len(vectors) ** 2


def test_groups_match_brute_force_across_many_cells(spark):
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(1, 300, 8)
    dense_cluster = vectors[0] + 0.002 * rng.normal(size=(150, 8))
    angles = np.arange(12) * 0.4
    chain = np.pad(np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 6)))
    vectors = rng.permutation(
        np.vstack([vectors, dense_cluster, chain, vectors[:20], 4 * vectors[:9]])
    )
    df = create_dataframe(spark, SCHEMA, enumerate(vectors.tolist()))
    assert sorted(
        find_near_duplicate_vectors(df, cell_size=60).collect()
    ) == expected_groups(vectors)


def test_dense_cluster_needs_few_split_levels(spark):
    noise = np.geomspace(0.01, 0.7, 900)[:, None]
    vectors = make_vectors_with_near_duplicates(2, 600, 900, noise)
    vectors = np.vstack([vectors, vectors[:50]])
    df = create_dataframe(spark, SCHEMA, enumerate(vectors.tolist()))
    with patch.object(
        embedding_dedup, "_split", wraps=embedding_dedup._split
    ) as split_spy:
        actual = find_near_duplicate_vectors(df, cell_size=500).collect()
    assert sorted(actual) == expected_groups(vectors)
    assert split_spy.call_count <= 4


def test_shuffle_size_does_not_grow_with_cell_pairs(spark):
    vectors = np.random.default_rng(3).normal(size=(6_000, 128)).astype(np.float32)
    schema = SCHEMA.set(1, pa.field("embedding", pa.list_(pa.float32())))
    df = create_dataframe(spark, schema, enumerate(vectors.tolist()))
    shuffle_bytes = sum_stage_metric(
        spark,
        "shuffleWriteBytes",
        lambda: find_near_duplicate_vectors(df, cell_size=900).collect(),
    )
    assert shuffle_bytes < 2 * vectors.nbytes


def test_rare_and_frequent_exact_duplicates_match_brute_force(spark):
    vectors = make_clustered_vectors(4, 60, 8)
    vectors[:5, 0] = -0.0
    vectors = np.repeat(vectors, [150, 70, 3, 2, 2, *[1] * 55], axis=0)
    df = create_dataframe(spark, SCHEMA, enumerate(vectors.tolist()))
    assert sorted(
        find_near_duplicate_vectors(df, cell_size=64).collect()
    ) == expected_groups(vectors)


def test_edge_case_vectors(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [0.0, 0.0, 0.0]),
        (4, [0.0, 0.0, 0.0]),
        (5, [3.0, None, 0.0]),
        (6, [3.0, float("nan"), 0.0]),
        (7, [float("-inf"), 1.0, 0.0]),
        (8, [3.0, 1.0, 0.0]),
        (9, [3e200, 0.0, 1e200]),
        (10, [3.0, 1.0]),
        (10, [3.0, 1.0]),
        (None, [3e-200, 1e-200]),
    ]
    actual = find_near_duplicate_vectors(
        add_conflicting_columns(create_dataframe(spark, SCHEMA, rows))
    ).collect()
    singletons = [(i, 0, i, True) for i in range(1, 8)]
    near_duplicates = [(8, 1, 8, True), (9, 1, 8, False)]
    duplicates = [(10, 2, 10, True), (10, 2, 10, True), (None, 2, 10, False)]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        singletons + near_duplicates + duplicates
    )


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_dataframe(spark, SCHEMA, [])).collect() == []
    )

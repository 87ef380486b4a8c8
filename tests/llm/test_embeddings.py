"""Test cover tree similarity search against a brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest

from crashmart.llm import queries
from crashmart.llm.cover_tree import (
    CoverTree,
    find_similar_node_pairs,
    normalize_vectors,
)
from crashmart.llm.embeddings import (
    EmbeddingSettings,
    mark_similar_vectors,
    similar_vector_pairs,
)
from tests.llm.corpus import frame, read_input_rows, find_connected_components

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(count: int, dim: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dim))[rng.integers(12, size=count)]
    return centres + rng.choice(
        [0, 1e-9, 0.01, 0.3, 1.0], size=(count, 1)
    ) * rng.normal(size=(count, dim))


def compute_similarity_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
        >= 0.9
    )


def brute_force_near_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = compute_similarity_mask(vectors, vectors)
    roots = find_connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


@pytest.mark.parametrize("length", [1, 2, 5, 64])
def test_traversal_reports_each_similar_pair_once(length):
    vectors = generate_clustered_vectors(2000, length)
    left = CoverTree.build(vectors[:700])[0]
    right = CoverTree.build(vectors[700:])[0]
    pair_counts = np.zeros((700, 1300), int)
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, 0.9):
        blocks = zip(
            left.first[left_nodes],
            left.size[left_nodes],
            right.first[right_nodes],
            right.size[right_nodes],
        )
        for left_start, left_size, right_start, right_size in blocks:
            pair_counts[
                left_start : left_start + left_size,
                right_start : right_start + right_size,
            ] += 1
    assert np.array_equal(
        pair_counts, compute_similarity_mask(left.vectors, right.vectors)
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree, _ = CoverTree.build(np.random.default_rng(1).normal(size=(500, 3)))
    unit_vectors = normalize_vectors(tree.vectors)
    for node in np.flatnonzero(tree.size > 1):
        children = tree.below(np.array([node]))
        scale = 2 ** np.floor(np.log2(tree.radius[node]))
        centres = unit_vectors[tree.first[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert (
            tree.first[children[0]] == tree.first[node]
            and tree.size[children].sum() == tree.size[node]
        )
        assert tree.radius[children].max() <= scale < distances.min()


def test_dense_cluster_matches_without_enumerating_all_pairs():
    tree, _ = CoverTree.build(
        1 + 0.01 * np.random.default_rng(2).normal(size=(3000, 4))
    )
    assert (
        sum(
            len(left_nodes)
            for left_nodes, _ in find_similar_node_pairs(tree, tree, 0.9)
        )
        < 3000
    )


@pytest.mark.parametrize("length", [3, 32])
def test_many_small_trees_match_brute_force(spark, length):
    vectors = generate_clustered_vectors(600, length)
    settings = EmbeddingSettings(tree_size=40)
    result = mark_similar_vectors(
        frame(spark, enumerate(vectors.tolist()), SCHEMA), settings
    )
    assert sorted(result.drop("embedding").collect()) == brute_force_near_duplicates(
        vectors
    )


def test_pairs_are_listed_once_with_cosine_similarity(spark):
    vectors = np.unique(generate_clustered_vectors(300, 4), axis=0)
    pairs = similar_vector_pairs(
        frame(spark, enumerate(vectors.tolist()), SCHEMA),
        EmbeddingSettings(tree_size=50),
    )
    rows = sorted(pairs.collect())
    assert [row[:2] for row in rows] == list(
        zip(*np.nonzero(np.triu(compute_similarity_mask(vectors, vectors), 1)))
    )
    assert min(row.cosine for row in rows) >= 0.9


def test_handles_edge_case_vectors_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0, 0, 0]),
        (21, [9.0, 3, 3, 1]),
        (22, [1.0, 0, 0]),
        (23, [1.0] * 5000),
    ]
    rows += [
        (30, [1e300, 1e300]),
        (30, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (None, [-1.0, 1.0]),
    ]
    result = (
        mark_similar_vectors(frame(spark, rows, SCHEMA)).drop("embedding").collect()
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23]] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    expected += [
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
        (None, 0, None, True),
    ]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_embedding_duplicates_job_matches_brute_force(spark, tiny_data):
    vectors = np.array(
        [
            vector
            for _, vector in read_input_rows(
                tiny_data, "embeddings", "vec_id", "embedding"
            )
        ]
    )
    assert sorted(
        queries.embedding_duplicates(spark, tiny_data).collect()
    ) == brute_force_near_duplicates(vectors)

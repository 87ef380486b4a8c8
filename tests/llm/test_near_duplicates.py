"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from crashmart.llm import queries
from crashmart.llm.chosen_path import ForestSettings
from crashmart.llm.components import connected_components
from crashmart.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    frame,
    read_input_rows,
    generate_words,
    make_numbered_docs,
    generate_text,
    find_connected_components,
    split_words,
)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(
    texts: list[str | None], threshold_pct: int
) -> list[tuple]:
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    return [
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in enumerate(find_connected_components(len(texts), edges))
    ]


def collect_near_duplicates(docs, **settings) -> list[tuple]:
    return sorted(
        mark_near_duplicates(docs, NearDuplicateSettings(**settings))
        .drop("text")
        .collect()
    )


def replace_random_words(words: list[str], num_edits: int, rng: random.Random) -> str:
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"edit{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    )


def test_near_duplicates_job_matches_brute_force(spark, tiny_data):
    texts = [
        text for _, text in read_input_rows(tiny_data, "documents", "doc_id", "text")
    ]
    assert sorted(
        queries.near_duplicates(spark, tiny_data).collect()
    ) == brute_force_near_duplicates(texts, 85)


def test_handles_edge_case_texts_transitive_matches_and_similarity_at_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWords",
        "words two",
        "É a",
        "é a",
        generate_text(0, 40_000),
    ]
    texts += [
        f"{generate_text(0, 30_000)} {generate_text(1, 10_000)}",
        f"{generate_text(0, 40_000)} more",
    ]
    texts += [
        " ".join(generate_words(2, 400)[start : start + 104])
        for start in range(0, 200, 5)
    ]
    for seed in range(10, 160):
        # Sharing 17 of 20 shingles gives a Jaccard similarity of exactly 0.85; 16 of 19 is just below the threshold.
        texts += (
            [generate_text(seed, 24), generate_text(seed, 21)]
            if seed % 5
            else [generate_text(seed, 23), generate_text(seed, 20)]
        )
    assert collect_near_duplicates(
        make_numbered_docs(spark, texts), threshold=0.85
    ) == brute_force_near_duplicates(texts, 85)


def test_cluster_exceeding_leaf_and_block_size_matches_brute_force(spark):
    rng = random.Random(1)
    base_words = generate_words(1, 200)
    texts = [
        replace_random_words(base_words, rng.choice([0, 1, 1, 2, 3, 4, 5, 6]), rng)
        for _ in range(250)
    ]
    texts += [replace_random_words(text.split(), 1, rng) for text in texts[:60]] + [
        generate_text(seed, 50) for seed in range(2, 30)
    ]
    # These texts overlap the cluster enough to land in the same tree nodes, forcing those nodes to split again.
    texts += [
        f"{generate_text(1, 100)} {generate_text(seed, count)}"
        for seed in range(30, 70)
        for count in (90, 100)
    ]
    expected = brute_force_near_duplicates(texts, 80)
    assert 80 < len({row[2] for row in expected}) < 240
    assert (
        collect_near_duplicates(
            make_numbered_docs(spark, texts), leaf_size=4, block_bytes=60_000
        )
        == expected
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A B C"),
        (None, "alone"),
        (7, "x y"),
        (7, "X y"),
        (8, None),
        (9, ""),
    ]
    deduplicated = drop_near_duplicates(frame(spark, rows)).collect()
    assert sorted(
        (str(row.doc_id), (row.text or "").lower()) for row in deduplicated
    ) == [
        ("5", "a b c"),
        ("7", "x y"),
        ("8", ""),
        ("9", ""),
        ("None", "alone"),
    ]


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert ForestSettings.for_recall(1.0, 0.999).trees == 1
    tree_counts = [
        ForestSettings.for_recall(*target).trees
        for target in [(0.85, 0.9), (0.85, 0.999), (0.7, 0.999)]
    ]
    assert tree_counts[0] < tree_counts[1] < tree_counts[2]
    with pytest.raises(ValueError):
        ForestSettings.for_recall(0.8, 1.0)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *[(199, leaf) for leaf in range(100, 199)]]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(90)]
    roots = find_connected_components(400, edges)
    actual = connected_components(
        frame(spark, edges, "a bigint, b bigint"), slice_links=40
    ).collect()
    assert sorted(actual) == sorted(
        {(node, roots[node]) for edge in edges for node in edge}
    )

"""Test substring deduplication and the FM-index against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import random
from itertools import accumulate, chain, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashmart.llm import queries, substrings
from crashmart.llm.arrays import sizes_to_bounds, bounds_to_row_indices
from crashmart.llm.fm_index import FMIndex
from crashmart.llm.substrings import SubstringSettings, remove_repeated_substrings
from crashmart.operators.frames import union_all
from crashmart.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    read_input_rows,
    generate_words,
    make_numbered_docs,
    generate_text,
    split_words,
)


def brute_force_substring_dedup(
    texts: list[str | None], window_size: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append((doc_id, len(words), len(removed), deduped_text))
    return results


def collect_hot_anchor_spans(spark, *partitions: list[str]) -> list[tuple]:
    """Return the spans sent to the shuffle when every repeated anchor is hot, with one partition per list of texts."""
    config = SubstringSettings(crowded_above=1)
    docs_df = make_numbered_docs(spark, chain(*partitions))
    texts_df = substrings._join_candidate_texts(
        docs_df, substrings._find_candidate_passages(docs_df, config).frame, "crowded"
    )
    bounds = pairwise(accumulate(map(len, partitions), initial=0))
    partitioned_df = union_all(
        texts_df.filter(f"doc_id >= {low} AND doc_id < {high}").coalesce(1)
        for low, high in bounds
    )
    with temporary_settings(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        return sorted(
            substrings._find_hot_anchor_duplicates(partitioned_df, config)
            .select("doc_id", "start", "end")
            .collect()
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=40), min_size=1, max_size=6
    )
)
def test_matching_statistics_equal_brute_force_search(sequences):
    symbols = np.concatenate(sequences)
    bounds = sizes_to_bounds(np.array([len(seq) for seq in sequences]))
    positions = np.arange(len(symbols))
    starts = bounds[bounds_to_row_indices(bounds)]
    text = "|".join("".join(map(str, seq)) for seq in sequences)
    expected = []
    for end, start, row in zip(positions + 1, starts, bounds_to_row_indices(bounds)):
        match_starts = [
            i
            for i in range(start, end)
            if text.find(text[i + row : end + row]) < i + row
        ]
        expected.append(end - min(match_starts, default=end))
    assert (
        FMIndex(symbols, bounds, positions)
        .matching_statistics(symbols, positions, starts, positions + 1)
        .tolist()
        == expected
    )


def test_substring_dedup_matches_brute_force(spark, small_data):
    texts = [
        text for _, text in read_input_rows(small_data, "documents", "doc_id", "text")
    ]
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in brute_force_substring_dedup(texts, 20)
    ]
    assert sorted(queries.substring_dedup(spark, small_data).collect()) == expected


@pytest.mark.parametrize(
    "chosen",
    [
        SubstringSettings(),
        SubstringSettings(20, 6, 50, 3),
        SubstringSettings(7, 2, 500, 10**6),
        SubstringSettings(3),
    ],
)
def test_sharding_and_hot_anchors_do_not_change_result(spark, chosen):
    rng = random.Random(2)
    shared_words = generate_words(0, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        "same " * 20,
        "other " * 21,
        generate_text(1, 20_000),
        f"{generate_text(2, 9_000)}\n{generate_text(1, 25)}",
    ]
    for seed in range(3, 60):
        start = rng.randrange(100)
        passage = rng.choice([" ", "\t\n"]).join(
            shared_words[start : start + rng.randrange(17, 45)]
        )
        texts += [
            f"{generate_text(seed, seed % 9)} {passage} {generate_text(-seed, 5)}",
            " ".join(generate_words(seed, 90, 2)),
        ]
    result_df = remove_repeated_substrings(
        make_numbered_docs(spark, texts), chosen
    ).drop("text", "removed_spans")
    assert sorted(result_df.collect()) == brute_force_substring_dedup(
        texts, chosen.window_words
    )


def test_consecutive_hot_anchor_duplicates_merge_into_one_span(spark):
    spans = collect_hot_anchor_spans(spark, ["tick tock " * 300] * 30)
    assert spans == [(0, 2, 600), *[(doc_id, 0, 600) for doc_id in range(1, 30)]]


def test_new_window_spanning_merged_duplicates_is_matched_across_partitions(spark):
    words = generate_words(0, 40)
    left, right, both, middle = (
        " ".join(part) for part in (words[:20], words[20:], words, words[10:30])
    )
    assert collect_hot_anchor_spans(spark, [left, right, both], [middle]) == [
        (2, 0, 40),
        (3, 0, 20),
    ]


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = generate_text(1, 30)
    rows = [(None, f"new {text} end"), (4, text), (4, text), (9, text.upper())]
    result = (
        remove_repeated_substrings(frame(spark, rows))
        .select("doc_id", "removed_spans", "kept_text")
        .collect()
    )
    assert sorted(result, key=str) == [
        *[(4, [], text)] * 2,
        (9, [], text.upper()),
        (None, [(1, 31)], "new end"),
    ]

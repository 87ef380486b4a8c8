"""Test alignment and winnowing against reference implementations, and their use in decontamination and license scans."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashmart.llm import queries
from crashmart.llm.alignment import GAP, MATCH, MISMATCH, Bands, align
from crashmart.llm.arrays import sizes_to_bounds
from crashmart.llm.decontamination import DecontaminationSettings, mark_contaminated
from crashmart.llm.license_templates import RIGHTS_RESERVED, builtin_templates
from crashmart.llm.licenses import LicenseSettings, scan_licenses
from crashmart.llm.words import winnow, word_ngrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    frame,
    read_input_rows,
    generate_words,
    make_numbered_docs,
    generate_text,
)

ITEMS = "item_id bigint, text string"
TEMPLATES = "license string, text string"
SEQUENCES = st.lists(st.integers(1, 4), min_size=1, max_size=25)


def smith_waterman(pattern: list[int], text: list[int]) -> int:
    best_score, prev_row = 0, [0] * (len(text) + 1)
    for pattern_word in pattern:
        row = [0]
        for j, text_word in enumerate(text):
            diagonal_score = prev_row[j] + (
                MATCH if pattern_word == text_word else MISMATCH
            )
            row.append(max(0, diagonal_score, prev_row[j + 1] + GAP, row[-1] + GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(deadline=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
def test_wide_band_alignment_matches_smith_waterman_score_and_span(pairs):
    patterns, texts = zip(*pairs)
    pattern_offsets, text_offsets = (
        sizes_to_bounds(np.array([len(seq) for seq in seqs]))
        for seqs in (patterns, texts)
    )
    sizes = np.diff(pattern_offsets)
    bands = Bands(
        pattern_offsets[:-1],
        sizes,
        text_offsets[:-1],
        text_offsets[1:],
        text_offsets[:-1] - sizes,
        sizes + np.diff(text_offsets),
    )
    alignments = align(np.concatenate(patterns), text := np.concatenate(texts), bands)
    assert alignments.score.tolist() == [smith_waterman(*pair) for pair in pairs]
    for pattern, score, first, last in zip(
        patterns, alignments.score, alignments.first, alignments.last
    ):
        assert (
            not score
            or smith_waterman(pattern, text[first : last + 1].tolist()) == score
        )


@given(
    st.lists(SEQUENCES, min_size=1, max_size=4), st.integers(1, 3), st.integers(1, 7)
)
def test_winnowing_selects_leftmost_minimum_hash_per_window(
    texts, ngram_size, window_size
):
    ngrams = word_ngrams(
        np.concatenate(texts).astype(np.uint64),
        sizes_to_bounds(np.array(list(map(len, texts)))),
        ngram_size,
    )
    window_starts = [
        i
        for start, stop in zip(ngrams.bounds, ngrams.bounds[1:])
        for i in range(start, stop - window_size + 1)
    ]
    fingerprints = winnow(ngrams, window_size)
    expected = [i + ngrams.hashes[i : i + window_size].argmin() for i in window_starts]
    assert np.repeat(fingerprints.gram, fingerprints.windows).tolist() == expected


def perturb_words(words: list[str], edit_rate: float, rng: random.Random) -> str:
    edits = [lambda word: [], lambda word: ["changed"], lambda word: [word, "added"]]
    parts = [
        rng.choice(edits)(word) if rng.random() < edit_rate else [word]
        for word in words
    ]
    return " ".join(word for part in parts for word in part)


@pytest.mark.parametrize("block_bytes", [1 << 20, 6000])
def test_flags_edited_and_partial_copies_but_not_clean_documents(spark, block_bytes):
    rng = random.Random(1)
    items = [generate_words(seed, 45, 3000) for seed in range(40)]
    contaminated = [perturb_words(item, 0.2, rng) for item in items] + [
        ", ".join(item[9:25]).upper() for item in items
    ]
    clean = [" ".join(item[:6]) for item in items] + [
        " ".join(rng.sample(item, 45)) for item in items
    ]
    texts = [
        f"{generate_text(100 + i, 200)} {snippet} {generate_text(-i - 100, 50)}"
        for i, snippet in enumerate(contaminated + clean)
    ]
    benchmark = frame(spark, enumerate(map(" ".join, items)), ITEMS)
    marked = mark_contaminated(
        make_numbered_docs(spark, texts),
        benchmark,
        DecontaminationSettings(block_bytes=block_bytes),
    )
    matched_ids = [
        [match.item_id for match in matches] for matches in column(marked, "matches")
    ]
    assert matched_ids == [[item_id] for item_id in range(40)] * 2 + [[]] * 80


def test_high_frequency_benchmark_item_is_matched_with_span(spark):
    item = generate_text(1, 20)
    texts = [f"Ünïcödé “{item}” {generate_text(seed, 3)}" for seed in range(2, 60)]
    matches = column(
        mark_contaminated(
            make_numbered_docs(spark, texts), frame(spark, [(7, item)], ITEMS)
        ),
        "matches",
    )
    assert matches == [[(1.0, 7, 40, 20, 9, 9 + len(item))]] * 58


def test_handles_edge_case_benchmark_items_and_documents(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "two words"),
        (5, "ab " * 200),
        *[(6, generate_text(1, 3000))] * 2,
    ]
    docs = make_numbered_docs(
        spark,
        [*EDGE_CASE_TEXTS, f"{generate_text(2, 50_000)} {generate_text(1, 3000)}"],
    )
    matches = column(mark_contaminated(docs, frame(spark, items, ITEMS)), "matches")
    matched_ids = {
        doc_id: {match.item_id for match in hits}
        for doc_id, hits in enumerate(matches)
        if hits
    }
    assert matched_ids == {6: {None}, 13: {5}, 14: {6}} and len(matches[14]) == 1
    assert not any(
        column(mark_contaminated(docs, frame(spark, [], ITEMS)), "contaminated")
    )


def test_contamination_job_flags_documents_with_long_ngram_overlap(spark, small_data):
    def extract_ngrams(text: str, n: int) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*[words[offset:] for offset in range(n)]))

    items = read_input_rows(small_data, "benchmark", "text")
    docs = read_input_rows(small_data, "documents", "doc_id", "text")
    item_ngrams = {
        n: set().union(*[extract_ngrams(text, n) for (text,) in items]) for n in (6, 13)
    }
    candidate_ids, required_ids = (
        {doc_id for doc_id, text in docs if extract_ngrams(text, n) & item_ngrams[n]}
        for n in item_ngrams
    )
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, small_data).collect()
        if row.contaminated
    }
    assert required_ids and required_ids <= flagged_ids <= candidate_ids


def test_each_builtin_template_matches_its_own_license(spark):
    names, texts = zip(*builtin_templates())
    docs = make_numbered_docs(
        spark,
        [
            f"{generate_text(i, 40)}\n// {text.upper()}\n{generate_text(-i, 9)}"
            for i, text in enumerate(texts)
        ],
    )
    assert column(scan_licenses(docs), "licenses") == [[name] for name in names]


def test_reports_coverage_and_span_for_edited_license_notice(spark):
    words = generate_words(1, 50)
    notice = " ".join(
        [*words[:10], "inserted", *words[10:20], *words[24:40], "replaced", *words[41:]]
    )
    texts = [
        f"© Ünïcödé {notice}. {generate_text(2, 30_000)} {notice}",
        " ".join(words[:20]),
        *EDGE_CASE_TEXTS,
    ]
    templates = [
        ("B", " ".join(words)),
        ("A", " ".join(words)),
        (None, "one"),
        ("C", None),
        ("D", ""),
        ("E", "Two"),
    ]
    small_block_settings = LicenseSettings(block_bytes=400)
    scanned = scan_licenses(
        make_numbered_docs(spark, texts),
        frame(spark, templates * 2, TEMPLATES),
        small_block_settings,
    )
    matches = column(scanned, "license_matches")
    assert [
        (texts[0][match.start : match.end], *match[2:4]) for match in matches[0]
    ] == [(notice, "A", 0.9)] * 2
    assert {
        doc_id: hits for doc_id, hits in enumerate(matches[1:], start=1) if hits
    } == {8: [(2, 5, "E", 1.0, 2)]}
    assert not any(
        column(
            scan_licenses(
                make_numbered_docs(spark, texts), frame(spark, [], TEMPLATES)
            ),
            "licenses",
        )
    )


def test_license_scan_job_matches_substring_search(spark, small_data):
    license_phrases = {
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "general public license version 3",
        RIGHTS_RESERVED: "all rights reserved",
        "MIT": "mit license",
    }
    texts = [
        re.sub(r"\W+", " ", text.lower())
        for _, text in read_input_rows(small_data, "documents", "doc_id", "text")
    ]
    expected = [
        [name for name, phrase in license_phrases.items() if phrase in text]
        for text in texts
    ]
    assert (
        any(expected)
        and column(queries.license_scan(spark, small_data), "licenses") == expected
    )

"""Detect benchmark items in training documents, including edited, reformatted or truncated copies.

Rare n-grams from the items serve as seeds. A map-side join finds them in the documents, and Smith-Waterman
alignment scores the surrounding passage. The benchmark is broadcast in bounded-size blocks, and the corpus
is scanned twice per block: once to count words and once to match. Neither scan shuffles the document text.

An n-gram's probability is estimated as the product of its words' corpus frequencies. Counting the n-gram directly
would make the most frequently leaked items look common, so they would go undetected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, sort_array, struct

from crashmart.llm.alignment import MATCH
from crashmart.llm.arrays import concat_ranges, bounds_to_row_indices, run_bounds
from crashmart.llm.documents import (
    DOCUMENT_KEY,
    document_text,
    join_results,
    select_keyed_texts,
    map_slices,
    checkpoint_and_release,
    broadcast_with_code,
    with_result_columns,
)
from crashmart.llm.seeding import (
    BLOCK_BYTES,
    Patterns,
    SeedIndex,
    extend_hits,
    pattern_blocks,
)
from crashmart.llm.words import split_normalized, word_ngrams
from crashmart.operators.frames import union_all

_MATCH_SCHEMA = "similarity double, item_id bigint, score int, matched_words int, start int, end int"


@dataclass(frozen=True)
class DecontaminationSettings:
    """Thresholds for seed selection and matching.

    An n-gram is a seed if its estimated probability, summed over its occurrences in the items, is at most
    ``seed_chance``. Each item always keeps its ``fallback_seeds`` rarest n-grams. A match must reach either
    ``min_similarity`` times the score of a full copy, or the score of an exact match of ``min_words`` words.
    """

    seed_words: int = 3
    seed_chance: float = 1e-7
    fallback_seeds: int = 8
    min_seeds: int = 2
    min_similarity: float = 0.5
    min_words: int = 13
    block_bytes: int = BLOCK_BYTES


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns, given a benchmark with ``item_id`` and ``text`` columns.

    Each match has ``similarity`` (1 for a full copy), ``item_id``, the alignment ``score``, ``matched_words``,
    and ``start`` and ``end`` offsets in code points. Matches are sorted by similarity, then item id, both descending.
    Case and punctuation are ignored. An item shorter than the seed length is used as a single seed.

    Documents and items that are null, empty or have no words never match. Long documents are searched in full,
    and items over 100,000 words are split into chunks. Null ids are reported as null, duplicate items are reported
    once, and duplicate documents get identical results. Existing columns with the output names are replaced.
    An empty benchmark marks all documents as clean, and an empty ``docs`` produces an empty result.
    """
    joined, result_column = join_results(
        docs, _matches_by_document(docs, benchmark, settings)
    )
    results = {
        "contaminated": col(result_column).isNotNull(),
        "matches": coalesce(col(result_column).matches, array()),
    }
    return with_result_columns(joined, results).drop(result_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows that :func:`mark_contaminated` would flag and return the rest unchanged."""
    joined, result_column = join_results(
        docs, _matches_by_document(docs, benchmark, settings)
    )
    return joined.filter(col(result_column).isNull()).drop(result_column)


def _matches_by_document(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("bigint"), document_text().alias("text")
    )
    matches = union_all(
        _block_matches(docs, block, settings)
        for block in pattern_blocks(items, settings.block_bytes)
    )
    match_set = collect_set(struct(*matches.drop(*DOCUMENT_KEY).columns))
    return checkpoint_and_release(
        matches.groupBy(*DOCUMENT_KEY).agg(
            sort_array(match_set, asc=False).alias("matches")
        )
    ).frame


def _block_matches(
    docs: DataFrame, items: pa.Table, settings: DecontaminationSettings
) -> DataFrame:
    patterns = Patterns.of(items["text"])
    item_ids = items["item_id"].combine_chunks().take(patterns.rows)
    matcher = broadcast_with_code(
        docs.sparkSession,
        _BenchmarkMatcher(
            patterns, item_ids, _word_frequencies(docs, patterns), settings
        ),
    )
    schema = f"doc_id bigint, text_hash bigint, {_MATCH_SCHEMA}"
    return map_slices(
        select_keyed_texts(docs), lambda *columns: matcher.value.match(*columns), schema
    )


def _word_frequencies(docs: DataFrame, patterns: Patterns) -> np.ndarray:
    """Return the relative corpus frequency of each word in the patterns."""
    vocabulary, vocab_indices = np.unique(patterns.hashes, return_inverse=True)
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)

    def count_words(texts: pa.Array) -> list:
        hashes = np.sort(split_normalized(texts).hashes())
        counts = np.searchsorted(
            hashes, broadcast_vocab.value, "right"
        ) - np.searchsorted(hashes, broadcast_vocab.value)
        # Store the total word count in an extra entry after the vocabulary.
        counts = np.append(counts, len(hashes))
        return [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_slices(
        docs.select(document_text()), count_words, "entry bigint, words bigint"
    )
    totals = (
        partial_counts.groupBy("entry").agg(F.sum("words").alias("words")).toArrow()
    )
    counts = np.zeros(len(vocabulary) + 1)
    counts[totals["entry"].to_numpy()] = totals["words"].to_numpy()
    return counts[vocab_indices] / max(counts[-1], 1)


class _BenchmarkMatcher:
    """Matches documents against one block of benchmark items, using one seed index per n-gram size."""

    def __init__(
        self,
        patterns: Patterns,
        item_ids: pa.Array,
        frequencies: np.ndarray,
        settings: DecontaminationSettings,
    ):
        self._patterns = patterns
        self._item_ids = item_ids
        self._settings = settings
        seed_sizes = np.minimum(patterns.sizes, settings.seed_words)
        distinct_sizes = set(seed_sizes.tolist())
        self._indexes = {
            size: self._rare_seeds(size, seed_sizes == size, frequencies)
            for size in distinct_sizes
        }
        seed_counts = sum(
            (index.seeds_per_pattern for index in self._indexes.values()),
            np.zeros_like(seed_sizes),
        )
        self._needed = np.minimum(seed_counts, settings.min_seeds)

    def match(self, doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array) -> list:
        words = split_normalized(texts)
        hashes, hits = words.hashes(), []
        for size, index in self._indexes.items():
            ngrams = word_ngrams(hashes, words.bounds, size)
            hits.append(index.hits(ngrams.hashes, ngrams.first))
        candidates = extend_hits(self._patterns, self._needed, words, hashes, hits)

        score = candidates.alignments.score
        matched_words = candidates.alignments.matched
        similarity = score / (MATCH * self._patterns.sizes[candidates.patterns])
        is_match = (similarity >= self._settings.min_similarity) | (
            score >= MATCH * self._settings.min_words
        )
        rows = candidates.rows[is_match]
        item_ids = self._item_ids.take(candidates.patterns[is_match])
        keys = [doc_ids.take(rows), text_hashes.take(rows)]
        return [
            *keys,
            similarity[is_match],
            item_ids,
            score[is_match],
            matched_words[is_match],
            *candidates.spans(words, is_match),
        ]

    def _rare_seeds(
        self, size: int, pattern_mask: np.ndarray, frequencies: np.ndarray
    ) -> SeedIndex:
        ngrams = word_ngrams(self._patterns.hashes, self._patterns.bounds, size)
        _, inverse, counts = np.unique(
            ngrams.hashes, return_inverse=True, return_counts=True
        )
        hit_rates = counts[inverse] * np.prod(
            [frequencies[ngrams.first + offset] for offset in range(size)], axis=0
        )
        pattern_indices = bounds_to_row_indices(ngrams.bounds)
        # An n-gram with a word missing from the corpus can never match, so it must not count as a fallback seed.
        order = np.lexsort([hit_rates, pattern_indices])
        order = order[pattern_mask[pattern_indices[order]] & (hit_rates[order] > 0)]
        is_fallback = (
            concat_ranges(0, np.diff(run_bounds(pattern_indices[order])))
            < self._settings.fallback_seeds
        )
        seeds = order[is_fallback | (hit_rates[order] <= self._settings.seed_chance)]
        return SeedIndex(self._patterns, ngrams.hashes[seeds], ngrams.first[seeds])

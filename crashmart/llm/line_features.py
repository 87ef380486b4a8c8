"""Language-independent, line-level structural features for the quality model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crashmart.llm.arrays import (
    sizes_to_bounds,
    row_sums,
    bounds_to_row_indices,
    run_starts,
)
from crashmart.llm.words import hash_spans, in_range, split_on_space, word_ngrams

_RATIO_BIN_EDGES = [0.01, 0.03, 0.06, 0.1, 0.2, 0.3, 0.5, 0.7]

# Bin edges used to discretize each line metric.
BIN_EDGES = {
    "words": [1, 2, 3, 5, 8, 13, 21, 40, 80, 160],
    "word_length": [2, 3, 4, 5, 6, 7, 8, 10, 14],
    "capitals": _RATIO_BIN_EDGES,
    "digits": _RATIO_BIN_EDGES,
    "symbols": _RATIO_BIN_EDGES,
    "stops": _RATIO_BIN_EDGES,
    "repeated_words": _RATIO_BIN_EDGES,
    "repeated_pairs": _RATIO_BIN_EDGES,
    "ends_sentence": [1],
    "repeated_line": [1],
    "document_words": [1, 5, 10, 20, 30, 50, 100],
}
_NUM_BINS = max(map(len, BIN_EDGES.values())) + 2
_PADDING_BIN = _NUM_BINS - 1

# Each (metric, bin) pair yields three features: one each for the current, previous and next line.
FEATURE_COUNT = 3 * len(BIN_EDGES) * _NUM_BINS


@dataclass(frozen=True)
class LineFeatures:
    """Per-line metric bin indices (``levels``) and lengths in code points. ``bounds`` has each text's line offsets."""

    levels: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        lines_by_doc = pc.split_pattern(texts, "\n")
        lines = lines_by_doc.flatten()
        bounds = sizes_to_bounds(lines_by_doc.value_lengths().to_numpy())
        metrics = _compute_line_metrics(lines, bounds)
        bins = [
            np.searchsorted(edges, metrics[name], "right")
            for name, edges in BIN_EDGES.items()
        ]
        return cls(
            np.column_stack(bins).astype(np.uint8),
            pc.utf8_length(lines).to_numpy(),
            bounds,
        )


def chain_features(bins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each line's feature indices, including those for the previous and next line in its sequence."""
    prev_bins = np.roll(bins, 1, axis=0)
    next_bins = np.roll(bins, -1, axis=0)
    prev_bins[bounds[:-1]] = next_bins[bounds[1:] - 1] = _PADDING_BIN
    return np.asfortranarray(
        np.hstack([bins, prev_bins, next_bins])
        + np.arange(0, FEATURE_COUNT, _NUM_BINS, dtype=np.int16)
    )


def _compute_line_metrics(lines: pa.Array, bounds: np.ndarray) -> dict[str, np.ndarray]:
    words = split_on_space(lines)
    doc_indices = bounds_to_row_indices(bounds)
    data = words.data
    byte_bounds = words.byte_bounds
    word_counts = words.counts
    non_space_bytes = row_sums(words.ends - words.starts, words.bounds)
    uppercase, digits, punctuation, letters = (
        row_sums(mask, byte_bounds)
        for mask in (
            in_range(data, "A", "Z"),
            in_range(data, "0", "9"),
            (data == ord(".")) | (data == ord(",")),
            in_range(data, "a", "z") | (data >= 0x80),
        )
    )
    word_hashes = words.hashes()
    bigrams = word_ngrams(word_hashes, words.bounds, 2)
    last_bytes = data[np.append(0, words.ends - 1)[words.bounds[1:]]]
    line_hashes = hash_spans(
        data, byte_bounds[:-1], byte_bounds[1:]
    ) + doc_indices.view(np.uint64)
    _, inverse, line_counts = np.unique(
        line_hashes, return_inverse=True, return_counts=True
    )
    per_byte = 1 / np.maximum(non_space_bytes, 1)
    per_word = 1 / np.maximum(word_counts, 1)
    return {
        "words": word_counts,
        "word_length": non_space_bytes * per_word,
        "capitals": uppercase * per_byte,
        "digits": digits * per_byte,
        "symbols": (non_space_bytes - uppercase - digits - punctuation - letters)
        * per_byte,
        "stops": punctuation * per_byte,
        "repeated_words": _count_duplicates(word_hashes, words.bounds) * per_word,
        "repeated_pairs": _count_duplicates(bigrams.hashes, bigrams.bounds) * per_word,
        "ends_sentence": (word_counts > 0) & np.isin(last_bytes, list(b'.?!"')),
        "repeated_line": line_counts[inverse] > 1,
        "document_words": row_sums(word_counts, bounds)[doc_indices],
    }


def _count_duplicates(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the duplicate values in each row, excluding first occurrences."""
    sorted_keys = np.sort(
        bounds_to_row_indices(bounds).view(np.uint64) << 32 | hashes >> 32
    )
    return row_sums(~run_starts(sorted_keys), bounds)

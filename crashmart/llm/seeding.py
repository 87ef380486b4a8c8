"""Seed-and-extend matching: look up reference texts by a subset of their n-grams, then align around the hits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from crashmart.llm.alignment import MAX_PATTERN_WORDS, Alignments, Bands, align
from crashmart.llm.arrays import (
    sizes_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
    run_starts,
)
from crashmart.llm.documents import checkpoint_and_release
from crashmart.llm.words import Words, split_normalized

BLOCK_BYTES = 8 << 20

# Seeds at most this many diagonals apart are chained into one candidate. Its band is padded by the same amount.
_MAX_DIAGONAL_DRIFT = 32
_MAX_BAND_WIDTH = 4096


def pattern_blocks(
    patterns: DataFrame, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Yield the distinct rows of a table of reference texts, in one or more blocks small enough to broadcast."""
    checkpointed = checkpoint_and_release(patterns.distinct())
    num_blocks = checkpointed.bytes // block_bytes + 1
    for block in range(num_blocks):
        yield checkpointed.frame.filter(
            pmod(xxhash64(*patterns.columns), lit(num_blocks)) == block
        ).toArrow()


@dataclass(frozen=True)
class Patterns:
    """Word hashes of reference texts. Long texts are split into several patterns; ``rows`` maps each to its text."""

    hashes: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> Patterns:
        words = split_normalized(texts.combine_chunks())
        num_parts = -(-words.counts // MAX_PATTERN_WORDS)
        rows = bounds_to_row_indices(sizes_to_bounds(num_parts))
        starts = (
            words.bounds[rows]
            + concat_ranges(0, num_parts) * words.counts[rows] // num_parts[rows]
        )
        return cls(words.hashes(), np.append(starts, words.bounds[-1]), rows)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def holding(self, word_positions: np.ndarray) -> np.ndarray:
        """Return the index of the pattern that contains each word position."""
        return np.searchsorted(self.bounds, word_positions, "right") - 1


class SeedIndex:
    """An inverted index from an n-gram hash to its first position in each pattern that uses it as a seed."""

    def __init__(self, patterns: Patterns, hashes: np.ndarray, positions: np.ndarray):
        order = np.lexsort([positions, hashes])
        order = order[run_starts(hashes[order], patterns.holding(positions[order]))]
        self._hashes = hashes[order]
        self._places = positions[order]
        self.seeds_per_pattern = np.bincount(
            patterns.holding(self._places), minlength=len(patterns.rows)
        )
        # Nearly all lookups miss, so this prefilter rejects them without a binary search.
        self._present = np.zeros(16 << len(order).bit_length(), bool)
        self._present[self._slots(self._hashes)] = True

    def hits(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the seed hits as a two-row array: positions in the text and matching positions in the patterns."""
        candidates = np.flatnonzero(self._present[self._slots(hashes)])
        low, high = (
            np.searchsorted(self._hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        return np.array(
            [
                np.repeat(positions[candidates], high - low),
                self._places[concat_ranges(low, high - low)],
            ]
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & (len(self._present) - 1)).view(np.int64)


@dataclass(frozen=True)
class Matches:
    """Alignments of patterns with the texts in ``rows``."""

    rows: np.ndarray
    patterns: np.ndarray
    alignments: Alignments

    def spans(
        self, words: Words, selected: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the selected matches in their texts, in code points."""
        offsets = np.array(
            [
                words.starts[self.alignments.first[selected]],
                words.ends[self.alignments.last[selected]],
            ]
        )
        return tuple(words.character_offsets(self.rows[selected], offsets))


def extend_hits(
    patterns: Patterns,
    min_seeds: np.ndarray,
    words: Words,
    word_hashes: np.ndarray,
    hits: Sequence[np.ndarray],
) -> Matches:
    """Align a pattern wherever a text has at least ``min_seeds[pattern]`` distinct seeds on nearby diagonals."""
    text_pos, pattern_pos = np.hstack([np.zeros((2, 0), np.int64), *hits])
    rows = np.searchsorted(words.bounds, text_pos, "right") - 1
    pattern = patterns.holding(pattern_pos)
    diagonal = text_pos - words.bounds[rows] - (pattern_pos - patterns.bounds[pattern])
    order = np.lexsort([diagonal, rows * len(min_seeds) + pattern])
    rows = rows[order]
    pattern = pattern[order]
    diagonal = diagonal[order]
    pattern_pos = pattern_pos[order]

    is_chain_start = run_starts(rows, pattern) | (
        np.diff(diagonal, prepend=0) > _MAX_DIAGONAL_DRIFT
    )
    chain_ids = np.cumsum(is_chain_start) - 1
    bounds = run_bounds(
        chain_ids, (diagonal - diagonal[is_chain_start][chain_ids]) // _MAX_BAND_WIDTH
    )
    seed_counts = np.bincount(
        np.unique(bounds_to_row_indices(bounds) << 32 | pattern_pos) >> 32,
        minlength=len(bounds) - 1,
    )
    has_enough_seeds = seed_counts >= min_seeds[pattern[bounds[:-1]]]
    first = bounds[:-1][has_enough_seeds]
    last = bounds[1:][has_enough_seeds] - 1

    rows, pattern = rows[first], pattern[first]
    bands = Bands(
        pattern_start=patterns.bounds[pattern],
        pattern_size=patterns.sizes[pattern],
        text_start=words.bounds[rows],
        text_end=words.bounds[rows + 1],
        origin=words.bounds[rows] + diagonal[first] - _MAX_DIAGONAL_DRIFT,
        width=diagonal[last] - diagonal[first] + 2 * _MAX_DIAGONAL_DRIFT + 1,
    )
    return Matches(rows, pattern, align(patterns.hashes, word_hashes, bands))

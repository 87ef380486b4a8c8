"""Banded Smith-Waterman local alignment of word sequences, vectorized across pairs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
MAX_PATTERN_WORDS = 100_000

# Each DP cell packs score, match count and start offset into one integer, so a single max propagates all three.
_FIELD_BITS = 21
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_SCORE_UNIT = 1 << 2 * _FIELD_BITS
_CELLS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Bands:
    """Diagonal bands to search. Pattern word ``i`` may align with the ``width`` text words starting at ``origin + i``."""

    pattern_start: np.ndarray
    pattern_size: np.ndarray
    text_start: np.ndarray
    text_end: np.ndarray
    origin: np.ndarray
    width: np.ndarray


@dataclass(frozen=True)
class Alignments:
    """The best alignment per band: score, matched word count, and first and last word positions in the text."""

    score: np.ndarray
    matched: np.ndarray
    first: np.ndarray
    last: np.ndarray


def align(patterns: np.ndarray, text: np.ndarray, bands: Bands) -> Alignments:
    """Align in O(pattern x width) time and O(width) space per band. Break score ties by highest match count."""
    best_cells, end_offsets = np.zeros((2, len(bands.width)), np.int64)
    width_bits = np.frexp(bands.width)[1]
    for bits in np.unique(width_bits).tolist():
        bucket = np.flatnonzero(width_bits == bits)
        bucket = bucket[np.argsort(-bands.pattern_size[bucket])]
        batch_size = max(1, _CELLS_PER_BATCH >> bits)
        for band_ids in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            best_cells[band_ids], end_offsets[band_ids] = _fill_dp_tables(
                patterns, text, bands, band_ids
            )
    scores = best_cells >> 2 * _FIELD_BITS
    match_counts = best_cells >> _FIELD_BITS & _FIELD_MASK
    start_offsets = best_cells & _FIELD_MASK
    return Alignments(
        scores, match_counts, bands.origin + start_offsets, bands.origin + end_offsets
    )


def _fill_dp_tables(
    patterns: np.ndarray, text: np.ndarray, bands: Bands, band_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fill a batch of DP tables row by row. Bands must be sorted longest pattern first, so active ones form a prefix."""
    columns = np.arange(bands.width[band_ids].max())
    gap_penalties = -GAP * _SCORE_UNIT * columns
    cells = np.zeros((len(band_ids), len(columns)), np.int64)
    best_cells, end_offsets = np.zeros((2, len(band_ids)), np.int64)
    for row in range(bands.pattern_size[band_ids[0]]):
        band_ids = band_ids[bands.pattern_size[band_ids] > row]
        prev_cells = cells[: len(band_ids)]
        positions = bands.origin[band_ids, None] + row + columns
        is_match = (
            text.take(positions, mode="clip")
            == patterns[bands.pattern_start[band_ids, None] + row]
        )
        is_match &= (positions >= bands.text_start[band_ids, None]) & (
            positions < bands.text_end[band_ids, None]
        )
        is_match &= columns < bands.width[band_ids, None]

        cells = np.where(prev_cells >= _SCORE_UNIT, prev_cells, row + columns)
        cells += np.where(
            is_match, MATCH * _SCORE_UNIT + (1 << _FIELD_BITS), MISMATCH * _SCORE_UNIT
        )
        np.maximum(
            cells[:, :-1], prev_cells[:, 1:] + GAP * _SCORE_UNIT, out=cells[:, :-1]
        )
        # Handle horizontal gaps of any length with a running maximum over cells offset by their cumulative gap penalty.
        cells = np.maximum.accumulate(cells + gap_penalties, axis=1) - gap_penalties

        best_column = cells.argmax(axis=1)
        row_max = cells[np.arange(len(band_ids)), best_column]
        improved = np.flatnonzero(
            row_max >> _FIELD_BITS > best_cells[: len(band_ids)] >> _FIELD_BITS
        )
        best_cells[improved], end_offsets[improved] = (
            row_max[improved],
            row + best_column[improved],
        )
    return best_cells, end_offsets

"""Simple-8b encoding (Anh and Moffat, 2010) of 64-bit integers, in independently decodable blocks.

The top four bits of a word select how its other 60 bits are divided, lowest field first. Selector 0 is an
escape: instead of a new value, it stores the top four bits of the value in the previous word.
"""

from __future__ import annotations

import numpy as np

from crashmart.llm.arrays import sizes_to_bounds

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

ESCAPE, SINGLE = 0, 15
PAYLOAD_BITS = 60


def pack(values: np.ndarray, block_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty blocks of values, returning the packed words and each block's bounds within them."""
    values = values.astype(np.int64).view(np.uint64)
    densest = _densest_selectors(values, block_bounds)

    # Each word starts where the previous one ends, so advance one word at a time, vectorized across blocks.
    is_word_start = np.zeros(len(values), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[densest[positions]]
        active = positions < ends
        positions, ends = positions[active], ends[active]

    word_starts = np.flatnonzero(is_word_start)
    selectors = densest[word_starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        payload = np.zeros(len(word_indices), np.uint64)
        starts = word_starts[word_indices]
        for field in range(COUNTS[selector]):
            payload |= values[starts + field] << (field * width)
        words[word_indices] |= payload & (2**PAYLOAD_BITS - 1)

    overflow = values[word_starts] >> PAYLOAD_BITS
    escaped = np.flatnonzero(overflow)
    word_bounds = np.searchsorted(word_starts, block_bounds)
    return np.insert(
        words, escaped + 1, overflow[escaped]
    ), word_bounds + np.searchsorted(escaped, word_bounds)


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode the values from any number of complete blocks."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    bounds = sizes_to_bounds(COUNTS[selectors])
    values = np.zeros(bounds[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        payload = words[word_indices]
        starts = bounds[word_indices]
        for field in range(COUNTS[selector]):
            values[starts + field] = (payload >> (field * width)) & (2**width - 1)
    escapes = np.flatnonzero(selectors == ESCAPE)
    values[bounds[escapes] - 1] |= words[escapes] << PAYLOAD_BITS
    return values.view(np.int64)


def _densest_selectors(values: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    densest = np.full(len(values), SINGLE, np.uint8)
    # For the ``window_size`` values starting at each position, track the maximum bit width and whether any ends a block.
    max_width = np.frexp(values)[1].astype(np.uint8)
    has_block_end = np.zeros(len(values), bool)
    has_block_end[block_bounds[1:] - 1] = True
    crosses_block = np.zeros(len(values), bool)
    window_size = 1
    for selector in range(SINGLE - 1, ESCAPE, -1):
        shift = COUNTS[selector] - window_size
        max_width = np.maximum(max_width[:-shift], max_width[shift:])
        crosses_block = has_block_end[:-shift] | crosses_block[shift:]
        has_block_end = has_block_end[:-shift] | has_block_end[shift:]
        window_size += shift
        fits = (max_width <= int(WIDTHS[selector])) & ~crosses_block
        if not fits.any():
            break
        densest[: len(fits)] -= fits
    return densest

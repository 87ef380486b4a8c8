"""Vectorized word splitting, n-gram hashing and winnowing for batches of texts, without per-word Python objects."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crashmart.llm.arrays import (
    GOLDEN_RATIO,
    binary_array,
    binary_parts,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_bounds,
)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LOW_32_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Each text in ``data`` is newline-terminated. ``bounds`` and ``byte_bounds`` hold per-text word and byte offsets.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def passages(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the text between each pair of ``first`` and ``last`` word indices, inclusive."""
        raw = self.data.tobytes()
        spans = map(slice, self.starts[first].tolist(), self.ends[last].tolist())
        return pa.array(map(raw.__getitem__, spans), pa.binary()).view(pa.string())

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``mask`` into one space-separated string per text."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends])[mask], len(self.data)
        )
        selected_words = binary_array(self.data, offsets, pa.string()).take(
            np.arange(0, len(offsets) - 1, 2)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                sizes_to_bounds(mask)[self.bounds], selected_words
            ),
            " ",
        )

    def character_offsets(
        self, row_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the texts at ``row_indices``."""
        continuation_offsets = np.flatnonzero(self.data >> 6 == 2)
        text_starts = self.byte_bounds[row_indices]
        continuation_counts = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return byte_offsets - text_starts - continuation_counts


@dataclass(frozen=True)
class NGrams:
    """Hashed word n-grams. ``first`` holds each n-gram's first word index, and ``bounds`` the per-text offsets."""

    hashes: np.ndarray
    first: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Minimizers:
    """N-grams selected by winnowing: each one's index, the start of its first window, and its window count."""

    gram: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray


def split_on_space(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, byte_bounds = _to_newline_terminated_bytes(texts)
    return _words_from_mask(
        data, byte_bounds, (data != ord(" ")) & ~in_range(data, "\t", "\r")
    )


def split_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, for matching that ignores case and punctuation."""
    data, byte_bounds = _to_newline_terminated_bytes(pc.utf8_lower(texts))
    is_word_byte = in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)
    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data >> 1 == 0xE2 >> 1)
    punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
    is_word_byte[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return _words_from_mask(data, byte_bounds, is_word_byte)


def in_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between ASCII characters ``low`` and ``high``, inclusive."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    sizes = ends - starts
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * GOLDEN_RATIO
    )
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) >> 3
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = uint64_view[np.repeat(starts[long_spans], tail_counts) + tail_offsets]
    tail_blocks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(sizes[long_spans], tail_counts) - tail_offsets, 8)
    ]
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_blocks) + tail_offsets.view(np.uint64)),
        sizes_to_bounds(tail_counts)[:-1],
    )
    return hashes


def word_ngrams(word_hashes: np.ndarray, bounds: np.ndarray, ngram_size: int) -> NGrams:
    """Hash every sequence of ``ngram_size`` consecutive words within each text."""
    rolling_hashes = word_hashes.copy()
    for shift in range(1, ngram_size):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes[:-shift] += word_hashes[shift:]
    counts = np.maximum(np.diff(bounds) - ngram_size + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    return NGrams(mix64(rolling_hashes[starts]), starts, sizes_to_bounds(counts))


def winnow(ngrams: NGrams, window_size: int) -> Minimizers:
    """Select the minimum-hash n-gram from each sliding window of ``window_size`` n-grams within a text.

    Ties go to the leftmost. Selection depends only on window contents, so identical windows select the same
    n-gram regardless of position.
    """
    window_mins = (ngrams.hashes & ~_LOW_32_MASK) | np.arange(
        len(ngrams.hashes), dtype=np.uint64
    )
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        window_mins = np.minimum(window_mins[:-shift], window_mins[shift:])
        current_size += shift
    window_starts = concat_ranges(
        ngrams.bounds[:-1], np.maximum(np.diff(ngrams.bounds) - window_size + 1, 0)
    )
    min_indices = (window_mins[window_starts] & _LOW_32_MASK).view(np.int64)
    runs = run_bounds(min_indices)
    return Minimizers(min_indices[runs[:-1]], window_starts[runs[:-1]], np.diff(runs))


def _to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return binary_parts(pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n"))


def _words_from_mask(
    data: np.ndarray, byte_bounds: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    offsets = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = offsets[::2].copy()
    ends = offsets[1::2].copy()
    return Words(data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds))

"""An FM-index over short sequences of integer symbols, with batched pattern search."""

from __future__ import annotations

import numpy as np

from crashmart.llm.arrays import sizes_to_bounds, run_starts

SEPARATOR = 0


class WaveletTree:
    """A level-wise wavelet tree that stores a bit vector and rank samples for each bit of the alphabet."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            words = np.packbits(
                np.append(is_set, np.zeros(64 - len(is_set) % 64, bool)),
                bitorder="little",
            ).view("<u8")
            rank_samples = sizes_to_bounds(np.bitwise_count(words))
            self._levels.append((words, rank_samples, len(symbols) - rank_samples[-1]))
            symbols = symbols[np.argsort(is_set, kind="stable")]

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of all smaller symbols plus equal symbols before each position.

        Levels run from the least to the most significant bit, so traversal tracks the position through a radix sort.
        """
        for bit, (words, rank_samples, num_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            rank1 = rank_samples[word_idx] + np.bitwise_count(
                words[word_idx] << (64 - (positions & 63)).view(np.uint64)
            )
            positions = positions - rank1
            positions += (symbols >> bit & 1) * (num_zeros + rank1 - positions)
        return positions


class FMIndex:
    """Finds the longest substring ending at a given position that also occurs *earlier* in the text.

    ``symbols`` must be positive, and ``bounds`` holds the sequence offsets. ``source_positions`` gives each symbol's
    order in the source text, which defines "earlier". Symbols may share a source position when sequences overlap.
    """

    def __init__(
        self, symbols: np.ndarray, bounds: np.ndarray, source_positions: np.ndarray
    ):
        text = np.insert(symbols.astype(np.int32), bounds[1:], SEPARATOR)
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._earliest = _RangeMinTable(
            np.insert(source_positions.astype(np.int32), bounds[1:], 0)[suffix_array]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        source_positions: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """For each pattern ``symbols[start:end]``, return the length of its longest suffix that also occurs earlier."""
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        suffix_ranges = np.repeat([[0], [self._size]], len(ends), axis=1)
        while len(active):
            positions = ends[active] - lengths[active] - 1
            suffix_ranges = self._preceding.sorted_places(
                symbols[positions], suffix_ranges
            )
            occurs_earlier = (
                self._earliest.of(*suffix_ranges) < source_positions[positions]
            )
            lengths[active[occurs_earlier]] += 1
            can_extend = occurs_earlier & (positions > starts[active])
            active = active[can_extend]
            suffix_ranges = np.compress(can_extend, suffix_ranges, axis=1)
        return lengths


class _RangeMinTable:
    """A sparse table for range minimum queries. Stores the minimum of every range of power-of-two length."""

    def __init__(self, values: np.ndarray):
        self._table = np.empty((len(values).bit_length(), len(values) + 1), np.int32)
        self._table[0, :-1] = values
        for level in range(1, len(self._table)):
            prev_level = self._table[level - 1]
            shift = 1 << (level - 1)
            np.minimum(
                prev_level[:-shift], prev_level[shift:], out=self._table[level, :-shift]
            )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range, or the maximum int32 value for an empty range."""
        level = np.frexp(np.maximum(ends - starts, 1))[1] - 1
        minima = np.minimum(
            self._table[level, starts], self._table[level, ends - (1 << level)]
        )
        return np.where(ends > starts, minima, np.iinfo(np.int32).max)


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by generalized prefix doubling. Separators get unique ranks, so comparisons never cross them."""
    separators = np.flatnonzero(text == SEPARATOR)
    ranks = text.astype(np.int64) + len(separators)
    ranks[separators] = np.arange(1, len(separators) + 1)
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        for part in range(1, 63 // rank_bits):
            keys <<= rank_bits
            keys[: -part * prefix_length] |= ranks[part * prefix_length :]
        prefix_length *= 63 // rank_bits
        suffix_array = np.argsort(keys)
        is_new_key = run_starts(keys[suffix_array])
        if is_new_key.all():
            return suffix_array
        ranks[suffix_array] = np.cumsum(is_new_key)

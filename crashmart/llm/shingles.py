"""Word shingle sets, with digests, MinHash signatures and exact intersection sizes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crashmart.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_bounds,
    mix64,
    row_sums,
    bounds_to_row_indices,
    run_starts,
)
from crashmart.llm.words import split_on_space, word_ngrams

SIGNATURE_TOKENS = 128
TOKEN_TYPE = np.uint16
SKETCH_BITS = 64

# Multiplying by an odd number permutes the 32-bit integers.
_PERMUTATIONS = (
    mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_COLUMNS_PER_BATCH = 4096


def one_bit_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the low bits of the first 64 tokens. Sets with similarity s differ in ``32 * (1 - s)`` bits on average."""
    return np.packbits(signatures[:, :SKETCH_BITS] & 1, axis=1).view(np.int64).ravel()


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text in a batch. ``bounds`` holds the per-text offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build shingle sets from ASCII-lowercased texts. A text with too few words forms a single shingle."""
        words = split_on_space(pc.ascii_lower(texts))
        short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
        sizes = words.counts
        padded = np.insert(
            words.hashes(),
            np.repeat(words.bounds[short_rows + 1], shingle_words - sizes[short_rows]),
            0,
        )
        sizes[short_rows] = shingle_words
        ngrams = word_ngrams(padded, sizes_to_bounds(sizes), shingle_words)
        for row_hashes in np.split(ngrams.hashes, ngrams.bounds[1:-1]):
            row_hashes.sort()
        distinct = run_starts(ngrams.hashes, bounds_to_row_indices(ngrams.bounds))
        return cls(
            ngrams.hashes[distinct], sizes_to_bounds(row_sums(distinct, ngrams.bounds))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def part(self, start: int, stop: int) -> ShingleSets:
        bounds = self.bounds[start : stop + 1]
        return ShingleSets(self.hashes[bounds[0] : bounds[-1]], bounds - bounds[0])

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per set. Identical sets have the same digest."""
        halves = (self.hashes, mix64(self.hashes + GOLDEN_RATIO))
        return np.column_stack([row_sums(half, self.bounds) for half in halves])

    def signatures(self) -> np.ndarray:
        """Return each set's MinHash signature: one 16-bit token per permutation, or zeros for an empty set."""
        values = self.hashes.astype(np.uint32)
        non_empty = self.sizes > 0
        starts = self.bounds[:-1][non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(non_empty), SIGNATURE_TOKENS), np.uint64)
        for i, factor in enumerate(_PERMUTATIONS):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts
            )
        return mix64(min_hashes).astype(TOKEN_TYPE)

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
        _, columns, doc_freq = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[columns] > 1
        rows = bounds_to_row_indices(self.bounds)[is_shared]
        columns = sizes_to_bounds(doc_freq > 1)[columns[is_shared]]
        num_sets = len(self.sizes)
        num_columns = np.count_nonzero(doc_freq > 1)
        overlaps = np.zeros((num_sets, num_sets), np.int64)
        for start in range(0, num_columns, _COLUMNS_PER_BATCH):
            in_batch = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
            incidence = np.zeros(
                (num_sets, min(_COLUMNS_PER_BATCH, num_columns - start)), np.float32
            )
            incidence[rows[in_batch], columns[in_batch] - start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return overlaps

"""Split texts at spaces that no token can span, so that each distinct chunk is tokenized only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from crashmart.llm.arrays import binary_array

# Larger slices contain more duplicate chunks, which reduces cache lookups.
CHUNK_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Chunks:
    """A dictionary-encoded batch: chunk ``i`` is ``distinct[indices[i]]``, and ``bounds`` holds per-text chunk offsets."""

    distinct: list[str]
    indices: np.ndarray
    bounds: np.ndarray


def split_into_chunks(
    data: np.ndarray, byte_bounds: np.ndarray, split_mask: np.ndarray
) -> Chunks:
    """Split UTF-8 bytes at text boundaries and before each byte flagged in ``split_mask``."""
    split_mask = np.append(split_mask, True)
    split_mask[byte_bounds] = True
    chunk_bounds = np.flatnonzero(split_mask)
    encoded = binary_array(data, chunk_bounds, pa.string()).dictionary_encode()
    distinct_chunks = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Chunks(
        distinct_chunks,
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_bounds, byte_bounds),
    )


class ChunkCache:
    """A bounded per-worker cache of results for short chunks."""

    def __init__(self, capacity: int = 1_000_000, longest: int = 32):
        self._capacity, self._longest = capacity, longest
        self._known: dict[str, object] = {}

    def results(
        self, chunks: list[str], compute: Callable[[list[str]], Iterable]
    ) -> list:
        """Return the result for each chunk, calling ``compute`` once with all cache misses."""
        if len(self._known) > self._capacity:
            # Frequent chunks tend to appear early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        results = list(map(self._known.get, chunks))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        uncached_chunks = [chunks[index] for index in miss_indices]
        for index, chunk, result in zip(
            miss_indices, uncached_chunks, compute(uncached_chunks), strict=True
        ):
            results[index] = result
            if len(chunk) <= self._longest:
                self._known[chunk] = result
        return results

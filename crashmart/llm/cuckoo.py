"""A vectorized cuckoo filter (Fan et al., 2014) over arrays of 64-bit keys."""

from __future__ import annotations

import numpy as np

from crashmart.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
_EMPTY = 0
_MAX_KICKS = 500


class CuckooFilter:
    """Stores a 16-bit fingerprint of each key in one of two buckets. The false positive rate is about 1 in 10,000."""

    def __init__(self, content: bytes):
        self._buckets = (
            np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        )
        self._mask = len(self._buckets) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter from the keys, with capacity for at least 50% more."""
        num_buckets = 1 << (len(keys) * 5 // (3 * SLOTS_PER_BUCKET)).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
        ).insert(keys):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, primary_buckets = self._locate(keys)
        slots = np.hstack(
            [
                self._buckets[primary_buckets],
                self._buckets[self._other(primary_buckets, fingerprints)],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if the filter is full, in which case it has lost keys and must be rebuilt."""
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                return True
            # Insert one key per bucket, evicting at random if full. Evicted and pending keys try their alternate bucket.
            target_buckets, selected = np.unique(buckets, return_index=True)
            is_free = self._buckets[target_buckets] == _EMPTY
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(target_buckets)),
            )
            self._buckets[target_buckets, slots], fingerprints[selected] = (
                fingerprints[selected],
                self._buckets[target_buckets, slots],
            )
            pending = fingerprints != _EMPTY
            fingerprints, buckets = fingerprints[pending], self._other(
                buckets[pending], fingerprints[pending]
            )
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys, removing one copy of the fingerprint per key."""
        fingerprints, buckets = self._locate(keys)
        for _ in range(2 * SLOTS_PER_BUCKET):
            matching = self._buckets[buckets] == fingerprints[:, None]
            present = np.flatnonzero(matching.any(axis=1))
            slots, selected = np.unique(
                buckets[present] * SLOTS_PER_BUCKET + matching[present].argmax(axis=1),
                return_index=True,
            )
            self._buckets.flat[slots] = _EMPTY
            fingerprints = np.delete(fingerprints, present[selected])
            buckets = np.delete(buckets, present[selected])
            buckets = self._other(buckets, fingerprints)
        if len(fingerprints):
            raise KeyError(f"{len(fingerprints)} keys to delete were not in the filter")

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashed = mix64(keys.view(np.uint64))
        return np.maximum((hashed >> 48).astype(np.uint16), 1), (
            hashed & self._mask
        ).view(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(fingerprints.astype(np.uint64)) & self._mask).view(
            np.int64
        )

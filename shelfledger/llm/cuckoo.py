"""Cuckoo filter for approximate membership tests on 64-bit hashes. Unlike a Bloom filter, it supports deletion.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

import math
import random

import numpy as np

_SLOTS = 4
_MAX_EVICTIONS = 500
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Stores four fingerprints per bucket. Each key has two candidate buckets, each derivable from the other."""

    def __init__(self, table: bytes, fingerprint_bytes: int):
        self._table = np.frombuffer(bytearray(table), f"<u{fingerprint_bytes}").reshape(
            -1, _SLOTS
        )
        self._mask = len(self._table) - 1

    @classmethod
    def of(cls, keys: np.ndarray, fingerprint_bytes: int) -> "CuckooFilter":
        """Build a filter from ``keys``, with spare capacity for at least a third more."""
        n_buckets = 1 << math.ceil(math.log2(len(keys) / (0.7 * _SLOTS) + 1))
        while not (
            cuckoo_filter := cls(
                bytes(n_buckets * _SLOTS * fingerprint_bytes), fingerprint_bytes
            )
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test membership, with no false negatives and a false positive rate of 8 / 256 ** fingerprint_bytes."""
        fingerprints, buckets = self._place(keys)
        slots = np.hstack(
            [self._table[buckets], self._table[self._other(buckets, fingerprints)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False on overflow, in which case a key was lost and the filter must be rebuilt."""
        rng = random.Random(0)
        for fingerprint, bucket in zip(
            *(column.tolist() for column in self._place(keys))
        ):
            if self._swap(bucket, 0, fingerprint):
                continue
            for _ in range(_MAX_EVICTIONS):
                bucket = self._other(bucket, fingerprint)
                if self._swap(bucket, 0, fingerprint):
                    break
                slot = rng.randrange(_SLOTS)
                self._table[bucket, slot], fingerprint = fingerprint, int(
                    self._table[bucket, slot]
                )
            else:
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys, each of which must have been inserted."""
        for fingerprint, bucket in zip(
            *(column.tolist() for column in self._place(keys))
        ):
            if not (
                self._swap(bucket, fingerprint, 0)
                or self._swap(self._other(bucket, fingerprint), fingerprint, 0)
            ):
                raise KeyError("a key that is not in the filter cannot be deleted")

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> 32) % np.iinfo(self._table.dtype).max + 1, keys & self._mask

    def _other(
        self, bucket: np.ndarray | int, fingerprint: np.ndarray | int
    ) -> np.ndarray | int:
        return bucket ^ (fingerprint * _HASH_MULTIPLIER >> 8) & self._mask

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        slots = self._table[bucket].tolist()
        if old in slots:
            self._table[bucket, slots.index(old)] = new
        return old in slots

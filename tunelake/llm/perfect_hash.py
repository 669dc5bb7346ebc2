"""Minimal perfect hashing of byte strings, based on Belazzougui et al., "Hash, Displace, and Compress" (2009).

Keys are hashed into small buckets. Each bucket is assigned a displacement that maps its keys to free slots, so n keys
fill exactly n slots and a lookup takes a single probe.
"""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tunelake.llm.arrays import lengths_to_offsets

_DISPLACEMENTS_PER_TRY = 32


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _compute_slots(
    hashes: np.ndarray, displacements: np.ndarray, num_slots: int
) -> np.ndarray:
    """Map hashes to slots using the given displacements. The multipliers come from the SplitMix64 generator."""
    mixed = (
        hashes ^ (displacements.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(32)).astype(np.int64) % num_slots


class PerfectHash:
    """Looks up the index of a byte string in a fixed sequence of distinct keys."""

    def __init__(self, keys: Sequence[bytes]):
        hashes, num_keys = _hash_keys(keys), len(keys)
        if not num_keys or len(np.unique(hashes)) < num_keys:
            raise ValueError("a perfect hash needs one or more keys, all distinct")
        self.keys = pa.array(keys, pa.large_binary())
        self._key_in_slot = np.full(num_keys, -1, np.int32)
        # A single-key bucket stores its slot directly, encoded as a negative number (`~slot`).
        self._displacements = np.zeros(num_keys, np.int32)

        buckets = self._buckets(hashes)
        key_indices = np.argsort(buckets)
        bucket_sizes = np.bincount(buckets, minlength=num_keys)
        offsets = lengths_to_offsets(bucket_sizes)
        for bucket in np.argsort(-bucket_sizes)[: np.count_nonzero(bucket_sizes > 1)]:
            self._place(
                bucket, key_indices[offsets[bucket] : offsets[bucket + 1]], hashes
            )
        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(self._key_in_slot < 0)
        self._displacements[singletons], self._key_in_slot[free_slots] = (
            ~free_slots,
            key_indices[offsets[singletons]],
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self.keys))).astype(np.int64)

    def _place(self, bucket: int, key_indices: np.ndarray, hashes: np.ndarray) -> None:
        for start in itertools.count(0, _DISPLACEMENTS_PER_TRY):
            candidates = np.arange(start, start + _DISPLACEMENTS_PER_TRY)
            slots = _compute_slots(
                hashes[key_indices], candidates[:, None], len(self.keys)
            )
            for i in np.flatnonzero((self._key_in_slot[slots] < 0).all(axis=1)):
                if len(set(slots[i].tolist())) == len(key_indices):
                    self._displacements[bucket], self._key_in_slot[slots[i]] = (
                        candidates[i],
                        key_indices,
                    )
                    return

    def find(self, values: pa.Array) -> np.ndarray:
        """Return each value's key index, or -1 if absent. Bytes are compared, so there are no false positives."""
        hashes = _hash_keys(values.to_numpy(zero_copy_only=False))
        displacements = self._displacements[self._buckets(hashes)]
        slots = np.where(
            displacements < 0,
            ~displacements,
            _compute_slots(hashes, displacements, len(self.keys)),
        )
        key_indices = self._key_in_slot[slots]
        return np.where(
            pc.equal(self.keys.take(key_indices), values).to_numpy(
                zero_copy_only=False
            ),
            key_indices,
            -1,
        )

"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchloom.llm.arrays import hash_strings, mix


class PerfectHash:
    """Maps ``n`` distinct byte strings to exactly ``n`` slots without collisions, with single-probe lookups.

    Keys are hashed into ``n`` buckets. Each bucket stores the displacement that maps all its keys to free slots or,
    if it has only one key, that key's slot encoded as a negative number.
    """

    def __init__(self, keys: pa.Array) -> None:
        self.keys, n_keys = keys, len(keys)
        hashes = hash_strings(keys)
        if len(np.unique(hashes)) < n_keys:
            raise ValueError("The keys of a perfect hash must be distinct")
        bucket_ids = (hashes % n_keys).astype(np.int64)
        bucket_sizes = np.bincount(bucket_ids)[bucket_ids]
        self.displacement = np.zeros(n_keys, np.int64)
        self.key_in_slot = np.full(n_keys, -1)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending_keys = np.flatnonzero(bucket_sizes == bucket_size)
            for displacement in itertools.count():
                if not len(pending_keys):
                    break
                self.displacement[bucket_ids[pending_keys]] = displacement
                slots = self._slots(hashes[pending_keys])
                has_collision = (self.key_in_slot[slots] >= 0) | (
                    np.bincount(slots)[slots] > 1
                )
                can_place = ~np.isin(
                    bucket_ids[pending_keys], bucket_ids[pending_keys[has_collision]]
                )
                self.key_in_slot[slots[can_place]] = pending_keys[can_place]
                pending_keys = pending_keys[~can_place]
        singleton_keys = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(self.key_in_slot < 0)
        self.displacement[bucket_ids[singleton_keys]], self.key_in_slot[free_slots] = (
            -1 - free_slots,
            singleton_keys,
        )

    def find(self, values: pa.Array) -> np.ndarray:
        """Return the index of each value in ``keys``, or -1 if it is not found."""
        key_indices = self.key_in_slot[self._slots(hash_strings(values))]
        return np.where(pc.equal(self.keys.take(key_indices), values), key_indices, -1)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        displacement = self.displacement[hashes % len(self.keys)]
        displaced_slots = mix(hashes + displacement.view(np.uint64)) % len(self.keys)
        return np.where(
            displacement < 0, -1 - displacement, displaced_slots.view(np.int64)
        )

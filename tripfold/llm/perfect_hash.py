"""A minimal perfect hash of byte strings, built with the hash-and-displace algorithm."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripfold.llm import arrays

_TRIAL_BATCH_SIZE = 64


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1, so a lookup is one probe and one comparison.

    Keys are hashed into small buckets. Each bucket, largest first, is assigned the first
    displacement that maps its keys to free slots. Singleton buckets are assigned the remaining
    slots directly, with the slot encoded as a negative displacement.
    """

    def __init__(self, keys: pa.Array):
        size = len(keys)
        if not size or len(keys.unique()) < size:
            raise ValueError("the keys must be distinct, and there must be some")
        self._keys = keys
        self._seed = next(
            seed for seed in count() if len(np.unique(_hash(keys, seed))) == size
        )
        hashes = _hash(keys, self._seed)
        self._displacements = np.zeros(size, np.int64)
        self._key_at = np.full(size, -1)

        bucket = self._bucket(hashes)
        order = np.argsort(bucket)
        offsets = arrays.find_run_offsets(bucket[order])
        bucket_sizes = np.diff(offsets)
        for run in np.argsort(-bucket_sizes)[: np.count_nonzero(bucket_sizes > 1)]:
            members = order[offsets[run] : offsets[run + 1]]
            self._displacements[bucket[members[0]]], slots = self._free_slots(
                hashes[members]
            )
            self._key_at[slots] = members
        singletons = order[offsets[:-1][bucket_sizes == 1]]
        free_slots = np.flatnonzero(self._key_at < 0)
        self._displacements[bucket[singletons]], self._key_at[free_slots] = (
            ~free_slots,
            singletons,
        )

    def find(self, values: pa.Array) -> np.ndarray:
        """Return the index of each value in the keys, or -1 if it is not found."""
        hashes = _hash(values, self._seed)
        displacement = self._displacements[self._bucket(hashes)]
        slot = np.where(
            displacement < 0, ~displacement, self._slot(hashes, displacement)
        )
        key_idx = self._key_at[slot]
        is_match = pc.equal(self._keys.take(key_idx), values).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, key_idx, -1)

    def _free_slots(self, hashes: np.ndarray) -> tuple[int, np.ndarray]:
        for start in count(0, _TRIAL_BATCH_SIZE):
            slots = self._slot(
                hashes, np.arange(start, start + _TRIAL_BATCH_SIZE)[:, None]
            )
            for trial in np.flatnonzero((self._key_at[slots] < 0).all(axis=1)):
                if len(set(slots[trial].tolist())) == len(hashes):
                    return start + trial, slots[trial]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._displacements)).view(np.int64)

    def _slot(self, hashes: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        displaced_hashes = arrays.mix64(hashes + displacement.view(np.uint64))
        return (displaced_hashes % len(self._key_at)).view(np.int64)


def _hash(values: pa.Array, seed: int) -> np.ndarray:
    data, offsets = arrays.to_flat_bytes(values)
    return arrays.hash_spans(data, offsets[:-1], offsets[1:], seed)

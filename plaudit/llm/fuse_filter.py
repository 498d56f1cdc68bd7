"""A static membership filter for 64-bit keys: about 9 bits per key, 1/256 false positive rate.

Based on Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters".
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from plaudit.llm.batches import mixed


class FuseFilter(NamedTuple):
    """A key matches if the XOR of its three slots in consecutive segments is its fingerprint."""

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        # Segment length and size factor follow the paper's formulas for a 3-wise filter.
        log_num_keys = math.log(max(len(keys), 2))
        segment_length = 1 << min(18, int(log_num_keys / math.log(3.33) + 2.25))
        size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_num_keys)
        num_slots = (
            max(3, math.ceil(len(keys) * size_factor / segment_length)) * segment_length
        )

        for seed in count():
            candidate = cls(seed, segment_length, np.zeros(num_slots, np.uint8))
            slots, fingerprints = candidate._hashed(keys)
            layers = _peel_keys(slots, num_slots)
            if sum(len(key_indices) for key_indices, _ in layers) == len(keys):
                for key_indices, assigned_slots in reversed(layers):
                    candidate.table[assigned_slots] = fingerprints[
                        key_indices
                    ] ^ candidate._read(slots[key_indices])
                return candidate

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._hashed(keys)
        return self._read(slots) == fingerprints

    def _read(self, slots: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(self.table[slots], axis=1)

    def _hashed(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = self.segment_length
        primary_hash = mixed(mixed(keys) + np.uint64(self.seed))
        secondary_hash = mixed(primary_hash)
        first = (primary_hash >> 32) * (len(self.table) - 2 * length) >> 32
        second = (first + length) ^ (secondary_hash >> 8) % length
        third = (first + 2 * length) ^ (secondary_hash >> 32) % length
        return np.column_stack([first, second, third]).view(
            np.int64
        ), secondary_hash.astype(np.uint8)


def _peel_keys(
    slots: np.ndarray, num_slots: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys in singleton slots, returning each layer's key indices and slots."""
    slot_counts = np.bincount(slots.ravel(), minlength=num_slots)
    key_index_sums = np.zeros(num_slots, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.repeat(np.arange(len(slots)), 3))
    layers = []
    singleton_slots = np.flatnonzero(slot_counts == 1)
    while len(singleton_slots):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((key_indices, singleton_slots[first_indices]))
        affected_slots = slots[key_indices].ravel()
        np.subtract.at(slot_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.repeat(key_indices, 3))
        singleton_slots = affected_slots[slot_counts[affected_slots] == 1]
    return layers

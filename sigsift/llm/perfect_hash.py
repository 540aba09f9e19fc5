"""Minimal perfect hashing: n known keys to the numbers 0 .. n-1 with one probe each.

Keys are given as distinct 64-bit hashes. They are dealt into buckets of about two;
each bucket, largest first, stores the first displacement that moves all of its keys
to free slots. Buckets of one key take a free slot directly, stored as a negative
number. A lookup reads one displacement and computes one slot. Keys outside the set
also get a slot, so callers keep a fingerprint or the key itself beside each slot.
"""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15  # odd, from the golden ratio
_ALL = 0xFFFFFFFFFFFFFFFF


def mix(values: np.ndarray) -> np.ndarray:
    """splitmix64's final mixing of 64-bit values."""
    h = values.astype(np.uint64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class PerfectHash:
    """Slots of a fixed key set; ``displacements`` is all that needs storing."""

    def __init__(self, n: int, displacements: np.ndarray):
        self.n, self.displacements = n, displacements
        self._moves: list[int] = []

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        """The function for distinct ``hashes``; raises ValueError if two are equal."""
        n = len(hashes)
        if len(np.unique(hashes)) != n:
            raise ValueError("keys must have distinct 64-bit hashes")
        displacements = np.zeros(max(1, (n + 1) // 2), dtype=np.int32)
        bucket = (hashes % np.uint64(len(displacements))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=len(displacements))
        starts = np.cumsum(sizes) - sizes
        taken, owner = np.zeros(n, dtype=bool), np.empty(n, dtype=np.int64)
        for size in range(int(sizes.max(initial=0)), 1, -1):
            open_, d = np.flatnonzero(sizes == size), 0
            while len(open_):
                keys = hashes[order[starts[open_][:, None] + np.arange(size)]]
                slots = (mix(keys + np.uint64(d * _STEP & _ALL)) % np.uint64(n)).astype(np.int64)
                row = np.arange(len(open_))[:, None]
                ranked = np.sort(slots, axis=1)
                fits = ~taken[slots].any(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
                owner[slots[fits]] = row[fits]
                fits &= (owner[slots] == row).all(axis=1)
                taken[slots[fits]] = True
                displacements[open_[fits]] = d
                open_, d = open_[~fits], d + 1
        displacements[sizes == 1] = -1 - np.flatnonzero(~taken)
        return cls(n, displacements)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash; known keys get distinct ones."""
        d = self.displacements[(hashes % np.uint64(len(self.displacements))).astype(np.int64)].astype(np.int64)
        moved = mix(hashes + np.maximum(d, 0).astype(np.uint64) * np.uint64(_STEP)) % np.uint64(max(1, self.n))
        return np.where(d < 0, -1 - d, moved.astype(np.int64))

    def slot(self, key: int) -> int:
        """The slot of one hash, without the cost of arrays."""
        self._moves = self._moves or self.displacements.tolist()
        d = self._moves[key % len(self._moves)]
        if d < 0:
            return -1 - d
        h = (key + d * _STEP) & _ALL
        h = ((h ^ (h >> 30)) * 0xBF58476D1CE4E5B9) & _ALL
        h = ((h ^ (h >> 27)) * 0x94D049BB133111EB) & _ALL
        return (h ^ (h >> 31)) % self.n

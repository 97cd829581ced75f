"""Counts by integer key, added up piece by piece in little memory."""

from __future__ import annotations

import numpy as np


class Tally:
    """Adds up counts of keys. It holds few more entries at a time than there are different keys."""

    ROOM = 1 << 19

    def __init__(self, dtype: type = np.uint64):
        self._held, self._size, self._different = [(np.zeros(0, dtype), np.zeros(0, np.int64))], 0, 0

    def __len__(self) -> int:
        return self._size

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._held.append((keys, counts))
        self._size += len(keys)
        if self._size > 2 * self._different + self.ROOM:
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys in ascending order, with their counts."""
        keys, counts = map(np.concatenate, zip(*self._held))
        self._held = []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        if len(keys):
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys, counts = keys[starts], np.add.reduceat(counts, starts)
        self._held = [(keys, counts)]
        self._size = self._different = len(keys)
        return keys, counts

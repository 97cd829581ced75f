"""A double-array trie of phrases that walks through all places of many texts at once.

Words are numbers from 1 on; 0 stands where a phrase cannot go on. A word is two symbols, its
upper and its lower bits, so a phrase that is frequent has few ways to go on: as many as there
are symbols, instead of words.
"""

from __future__ import annotations

import numpy as np


class PhraseTrie:
    """The trie of ``paths``, rows of as many symbols each."""

    def __init__(self, paths: np.ndarray, bits: int):
        self.bits = bits
        self.paths = paths[np.lexsort(paths.T[::-1])] if paths.shape[1] else paths
        self.depth = paths.shape[1]
        new = np.zeros(len(paths), bool)
        new[:1] = True
        above, self.frontier = np.zeros(len(paths), np.int64), 0
        parents, symbols, count = [], [], 1
        for depth in range(self.depth):
            own = self.paths[:, depth]
            new[1:] |= own[1:] != own[:-1]
            parents.append(above[new])
            symbols.append(own[new])
            self.frontier = count
            above = count - 1 + np.cumsum(new)
            count = int(above[-1]) + 1
        self._pack(np.concatenate([*parents, np.zeros(0, np.int64)]), np.concatenate([*symbols, np.zeros(0, np.int64)]), count)

    def __getstate__(self) -> dict:
        """What counting needs; the paths stay where the trie was made."""
        return {name: value for name, value in vars(self).items() if name != "paths"}

    def _pack(self, parent: np.ndarray, symbol: np.ndarray, count: int) -> None:
        """Lay the children of all nodes into one array: the child of node p by symbol s is at ``base[p] + s``.

        All nodes try a place at the same time. Where two meet, the one with more children stays;
        the others try again in new room, of twice their size.
        """
        self.base, start, size = np.zeros(count, np.int64), 0, 2 * len(parent) + 16
        self.check, self.child = np.full(size + (1 << self.bits), -1), np.zeros(size + (1 << self.bits), np.int64)
        edges = np.argsort(-np.bincount(parent, minlength=count)[parent], kind="stable")
        draw = np.random.default_rng(1)
        while len(edges):
            self.base[parent[edges]] = draw.integers(start, size, count)[parent[edges]]
            slots = self.base[parent[edges]] + symbol[edges]
            meets = np.ones(len(edges), bool)
            meets[np.unique(slots, return_index=True)[1]] = False
            again = np.zeros(count, bool)
            again[parent[edges[meets | (self.check[slots] >= 0)]]] = True
            again = again[parent[edges]]
            placed = edges[~again]
            self.check[slots[~again]], self.child[slots[~again]] = parent[placed], placed + 1  # edge k leads to node k + 1
            edges = edges[again]
            more = 2 * len(edges) + 16
            self.check, self.child = np.append(self.check, np.full(more, -1)), np.append(self.child, np.zeros(more, np.int64))
            start, size = size, size + more
        self.base, self.check, self.child = (a.astype(np.int32) for a in (self.base, self.check, self.child))

    def _symbol(self, word: np.ndarray, depth: int) -> np.ndarray:
        return word & ((1 << self.bits) - 1) if depth % 2 else word >> self.bits

    def count_next(self, words: np.ndarray, starts: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """How often each path goes on with each symbol: the path's row times the number of symbols, plus the symbol.

        Only paths that begin in the first ``starts`` places count, all if it is not given.
        """
        words = np.append(words, np.zeros(self.depth // 2 + 1, words.dtype)).astype(np.int64)
        at = np.flatnonzero(words[:starts])
        state = np.zeros(len(at), np.int64)
        for depth in range(self.depth):
            word = words[at + depth // 2]
            slot = self.base[state] + self._symbol(word, depth)
            on = (self.check[slot] == state) & (word > 0)
            at, state = at[on], self.child[slot[on]]
        word = words[at + self.depth // 2]
        on = word > 0
        keys = (state[on].astype(np.int64) - self.frontier << self.bits) + self._symbol(word[on], self.depth)
        return np.unique(keys, return_counts=True)

    def extend(self, keys: np.ndarray) -> np.ndarray:
        """The paths that ``count_next`` gave these keys."""
        return np.column_stack([self.paths[keys >> self.bits], keys & ((1 << self.bits) - 1)])


def join_words(paths: np.ndarray, bits: int) -> np.ndarray:
    """The words of complete paths."""
    return (paths[:, ::2] << bits) + paths[:, 1::2]


def split_words(words: np.ndarray, bits: int) -> np.ndarray:
    """The paths of single words."""
    return np.column_stack([words >> bits, words & ((1 << bits) - 1)])

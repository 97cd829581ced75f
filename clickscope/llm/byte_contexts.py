"""Prediction of bytes from the bytes before them, by partial matching with symbol exclusion.

A gram is a byte with the ``ORDER`` bytes before it, packed into one integer: the nearest of
them first, the byte itself (the symbol) last. Sorted grams are a trie of contexts, in which all
that share their nearest bytes lie together.
"""

from __future__ import annotations

import numpy as np

ORDER = 5
PADDING = bytes(ORDER)  # stands before the first byte of a text


def grams(texts: list[bytes]) -> np.ndarray:
    """The gram of every byte of all texts, in order."""
    data = np.frombuffer(b"".join([PADDING + text for text in texts]), np.uint8)
    count = max(len(data) - ORDER, 0)
    out = np.zeros(count, np.uint64)
    for back in range(1, ORDER + 1):
        out <<= np.uint64(8)
        out |= data[ORDER - back : ORDER - back + count]
    out <<= np.uint64(8)
    out |= data[ORDER:]
    sizes = np.full((len(texts), 2), ORDER)
    sizes[:, 0] = [len(text) for text in texts]
    return out[np.repeat(np.tile([True, False], len(texts)), sizes.ravel())[:count]]


def _entries(grams: np.ndarray, counts: np.ndarray, order: int):
    """Per gram, for its context of ``order`` bytes: how often its symbol, all symbols, and how many kinds followed.

    Also returns, for the sums over what followed a context, the first gram of each
    pair of context and symbol, the context of each pair, and the pair of each gram.
    """
    key = (grams >> np.uint64(8 * (ORDER - order + 1)) << np.uint64(8)) | (grams & np.uint64(255))
    pairs, first, pair = np.unique(key, return_index=True, return_inverse=True)
    times = np.bincount(pair, counts, len(pairs))
    _, context = np.unique(pairs >> np.uint64(8), return_inverse=True)
    total, kinds = np.bincount(context, times)[context], np.bincount(context, times > 0)[context]
    return times[pair], total[pair], kinds[pair], (first, context, pair, times > 0)


def log_probabilities(grams: np.ndarray, counts: np.ndarray, followers: np.ndarray) -> np.ndarray:
    """The log10 probability of each gram's symbol after its context.

    ``grams`` holds every gram of the corpus that shares the nearest two bytes with one of
    them, each once, and ``counts`` how often it occurs in the training texts (0: only asked
    for). ``followers[a, b]`` says how often byte b follows byte a in them. The longest
    context that has been followed by the symbol predicts it; each longer one on the way
    costs an escape, for which half an occurrence of every kind of symbol seen there is set
    aside. Symbols that followed a longer context are left out of the shorter ones.
    """
    symbol, nearest = (grams & np.uint64(255)).astype(int), (grams >> np.uint64(8 * ORDER)).astype(int)
    out, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)
    longer, kinds_before, after_any = None, np.zeros(len(grams)), followers.sum(axis=0)
    for order in range(ORDER, -1, -1):
        if order > 1:
            own, total, kinds, pairs = _entries(grams, counts, order)
        elif order == 1:
            own, total, kinds = followers[nearest, symbol], followers.sum(axis=1)[nearest], (followers > 0).sum(axis=1)[nearest]
        else:
            own, kinds = after_any[symbol], (after_any > 0).sum()
            total = after_any.sum() - ((followers > 0) @ after_any)[nearest]
        if longer is not None and order:
            first, context, pair, seen = longer
            total = total - np.bincount(context, own[first] * seen)[context][pair]
        new = kinds - kinds_before
        here, escape = open_ & (own > 0), open_ & (own == 0) & (new > 0)
        out[here] += np.log10((own[here] - 0.5) / total[here])
        out[escape] += np.log10(new[escape] / 2 / total[escape])
        open_ &= own == 0
        kinds_before, longer = kinds, pairs
    return out - open_ * np.log10(256 - np.minimum(kinds_before, 255))

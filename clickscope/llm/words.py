"""Hashes of words and of runs of words, computed for many texts at once.

A word is a run of characters other than the six ASCII white-space characters;
A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

_SPACES = [0x20, *range(0x09, 0x0E)]
_IS_SPACE = np.isin(np.arange(256), _SPACES)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal and different ones different."""
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


def powers(count: int) -> np.ndarray:
    """1, s, s^2, ... modulo 2^64, for polynomial hashes."""
    out = np.full(count, _STEP, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BYTE_VALUES[_IS_SPACE] = 0


def word_hashes(data: np.ndarray, offsets: np.ndarray, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts that lie on end in ``data``, or its first ``prefix`` bytes.

    Returns the hashes and, per text, the index of its first word (with the
    number of words as last entry).
    """
    space = _IS_SPACE[data]
    start = ~space
    start[1:] &= space[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    start[firsts] = ~space[firsts]
    starts = np.flatnonzero(start)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _BYTE_VALUES[data[starts[0] :]] * powers(int(lengths.max()))[place]
    if prefix is not None:
        values[place >= prefix] = 0
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` neighbouring word hashes."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k, factor in enumerate(powers(size + 1)[1:]):
        total += hashes[k : k + count] * factor
    return mix(total)


def shingles_by_text(hashes: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """The word runs of each text, in order; a text with fewer words is one run, one without words none."""
    runs = run_hashes(hashes, size)
    out = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= size:
            out.append(runs[first : last - size + 1])
        else:
            out.append(run_hashes(hashes[first:last], max(1, last - first)))
    return out

"""Hashes of all words of a text at once, with numpy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

# Byte classes: 0 separates words, 1 makes them, 2 is punctuation.
_CLASS = np.full(256, 2, np.uint8)
_CLASS[:33] = 0
for _low, _high in ((b"0", b"9"), (b"A", b"Z"), (b"a", b"z"), (b"_", b"_")):
    _CLASS[_low[0]:_high[0] + 1] = 1
_CLASS[128:] = 1
_WORDS_ONLY = np.where(_CLASS == 2, 0, _CLASS).astype(np.uint8)


def _power(base: int, n: int) -> np.ndarray:
    have = _powers[base]
    if len(have) < n:
        more = np.full(2 * n, base, np.uint64)
        more[0] = 1
        have = _powers[base] = np.multiply.accumulate(more)
    return have


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(text: str, punctuation: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, in order; runs of punctuation count as
    words if asked for.  Letters outside ASCII belong to words.

    Differences of one running sum over the bytes give every word's hash."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kind = (_CLASS if punctuation else _WORDS_ONLY)[raw]
    edges = np.flatnonzero(np.diff(kind, prepend=0, append=0))
    edges = np.append(edges, len(raw)) if len(edges) and edges[-1] != len(raw) else edges
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] != 0 if len(starts) else slice(0)
    starts, ends = starts[real], ends[real]
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(raw))[:len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(raw))[starts])


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words; a shorter text is one run."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = words[:len(words) - n + 1].copy()
    for i in range(1, n):
        out = out * np.uint64(_BASE) + words[i:len(words) - n + 1 + i]
    return mixed(out)

"""Hashes of all words and word windows of many texts at once, without a Python object per word."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# An odd factor and its inverse modulo 2**64, so that prefix sums can be shifted back.
_STEP = 0xD6E8FEB86659FD93
_BACK = pow(_STEP, -1, 1 << 64)


def _letters(fold: bool) -> np.ndarray:
    codes = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
    if fold:
        codes[65:91] = codes[97:123]
    return codes


_LETTERS = {fold: _letters(fold) for fold in (False, True)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each range of values, the same wherever the range lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BACK, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_STEP, len(values) + 1)[starts])


def word_hashes(texts: list[bytes], fold: bool = False, block: int = 1 << 20,
                gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word of all texts, number of words of each text); ``fold`` ignores the case of A to Z.

    ``gaps`` tells for each of the 256 bytes whether it separates words; a line feed must.
    """
    hashes, counts, part, size = [], [], [], 0
    for i, text in enumerate(texts):
        part.append(text)
        size += len(text)
        if size >= block or i == len(texts) - 1:
            data = np.frombuffer(b"\n".join([*part, b""]), np.uint8)
            edges = np.diff(np.concatenate([[True], gaps[data]]).astype(np.int8))
            starts, ends = np.flatnonzero(edges < 0), np.flatnonzero(edges > 0)
            hashes.append(_ranges(_LETTERS[fold][data], starts, ends))
            limits = np.cumsum([len(t) + 1 for t in part])
            counts.append(np.diff(np.searchsorted(starts, limits), prepend=0))
            part, size = [], 0
    return (np.concatenate(hashes), np.concatenate(counts)) if counts else (np.empty(0, np.uint64), np.empty(0, np.int64))


def windows(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word of every window of ``length`` words inside one text, the window's hash)."""
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    starts = np.flatnonzero(left >= length)
    return starts, _ranges(words, starts, starts + length)

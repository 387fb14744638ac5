"""Cheap numeric traits of texts and lines, from the classes of their bytes and their words."""

from __future__ import annotations

import numpy as np

TRAITS = ("length", "upper", "digits", "symbols", "bars", "marks", "spaces", "repeats", "word_length")


def _classes() -> np.ndarray:
    table = np.zeros(256, np.uint8)  # 0: lower-case letters and all bytes beyond ASCII
    for number, characters in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>@\\^_~{}[]=+/", "|",
                                         "!?", " \t\r\v\f\n"), start=1):
        table[list(characters.encode())] = number
    return table


_CLASS = _classes()


def traits(pieces: list[bytes]) -> np.ndarray:
    """One row per piece of text, one column per name in :data:`TRAITS`; all are small numbers."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    classes = _CLASS[np.frombuffer(b"".join(pieces), np.uint8)]
    rows = np.repeat(np.arange(len(pieces)), sizes)
    counts = np.bincount(rows * 7 + classes, minlength=7 * len(pieces)).reshape(-1, 7)
    words = [p.split() for p in pieces]
    n = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    visible = np.maximum(1, sizes - counts[:, 6])
    return np.column_stack([
        np.log1p(n) / 5, *(counts[:, k] / visible for k in range(1, 6)), counts[:, 6] / np.maximum(1, sizes),
        1 - distinct / np.maximum(1, n), np.minimum(4, visible / np.maximum(1, n) / 10)])

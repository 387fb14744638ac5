"""A minimal acyclic transducer that maps frequent words to their token ids.

Words share prefixes and suffixes in one automaton. Every arc carries the number of
words that sort before it in its state, so the arcs of a word add up to its rank, and
the rank addresses its ids. The compiled form is one flat buffer that a worker maps
into memory instead of loading it as objects.
"""

from __future__ import annotations

import mmap
import struct
import tempfile
from collections.abc import Iterator, Mapping

import numpy as np


def compile_lexicon(entries: Mapping[bytes, bytes]) -> bytes:
    """Compile words with their ids (packed little-endian uint32) into the flat form."""
    words = sorted(entries)
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key]

    # path[i] is the open node after i bytes: [accepts, [(label, frozen state)]].
    path: list[list] = [[False, []]]
    previous = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            node = path.pop()
            path[-1][1].append((previous[len(path) - 1], freeze(node)))

    for word in words:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        previous = word
    close(0)
    root = freeze(path[0])

    accepted = [0] * len(states)  # words that each state accepts; targets come before sources
    first, labels, targets, before = [], bytearray(), [], []
    for i, (final, arcs) in enumerate(states):
        first.append(len(labels))
        accepted[i] = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            before.append(accepted[i])
            accepted[i] += accepted[target]
    first.append(len(labels))
    ids = [entries[w] for w in words]
    offsets = np.cumsum([0, *map(len, ids)])
    numbers = [np.asarray(x, "<u4").tobytes()
               for x in (first, targets, before, [final for final, _ in states], offsets)]
    labels.extend(bytes(-len(labels) % 4))
    parts = [*numbers, bytes(labels), b"".join(ids)]
    return struct.pack("<8I", root, *map(len, parts)) + b"".join(parts)


class Lexicon:
    """Looks words up in a compiled lexicon that is memory-mapped from an unnamed file."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self._root, *sizes = struct.unpack_from("<8I", self._map)
        view, at, parts = memoryview(self._map), 32, []
        for size in sizes:
            parts.append((at, view[at:at + size]))
            at += size
        self._first, self._target, self._before, self._final, self._offset = (x.cast("I") for _, x in parts[:5])
        self._labels_at = parts[5][0]
        self._ids = parts[6][1]

    def get(self, word: bytes) -> bytes | None:
        """The packed ids of the word, or None when the lexicon lacks it."""
        state, rank, at, find = self._root, 0, self._labels_at, self._map.find
        for i in range(len(word)):
            arc = find(word[i:i + 1], at + self._first[state], at + self._first[state + 1]) - at
            if arc < 0:
                return None
            rank += self._before[arc]
            state = self._target[arc]
        if not self._final[state]:
            return None
        return bytes(self._ids[self._offset[rank]:self._offset[rank + 1]])

    def items(self) -> Iterator[tuple[bytes, bytes]]:
        """All words in order with their packed ids."""
        rank, ahead = 0, [(self._root, b"")]
        while ahead:
            state, word = ahead.pop()
            if self._final[state]:
                yield word, bytes(self._ids[self._offset[rank]:self._offset[rank + 1]])
                rank += 1
            arcs = range(self._first[state + 1] - 1, self._first[state] - 1, -1)
            ahead += [(self._target[arc], word + self._map[self._labels_at + arc:self._labels_at + arc + 1]) for arc in arcs]

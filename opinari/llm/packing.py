"""Pack documents of any length into token sequences of a fixed size, with next to no padding.

Each task packs the documents that it reads, one after another. A document longer than a sequence
fills whole ones first. What is left of it joins the open sequence, or starts a new one, so that
the sum of squares over the numbers of open sequences of each fill level stays least: levels stay
evenly used, and later documents find a level that they complete exactly. An array with one count
per level is all that this choice needs.

Documents that never complete a level (all of 600 tokens, say) would leave sequences open for
ever. Beyond ``OPEN`` of them, and at a task's end, the emptiest are cut up to fill the fullest.
The one sequence that is left at the end is cut into sequences of powers of two, which training
can batch without padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.llm.bpe import read_vocabulary
from opinari.llm.texts import documents, row_slices
from opinari.llm.tokens import tokenizer

SEQUENCE, END = 1024, 0
# Open sequences that a task may hold: 16 MB of ids.
OPEN = 4096

# A piece is (document's key, its length in tokens, tokens before the piece, ids).
Piece = tuple[object, int, int, np.ndarray]


def _length(pieces: list[Piece]) -> int:
    return sum(len(piece[3]) for piece in pieces)


def _take(pieces: list[Piece], wanted: int) -> list[Piece]:
    """Remove ``wanted`` tokens from the end of the pieces, cutting one if need be."""
    taken = []
    while wanted:
        key, total, start, ids = pieces.pop()
        if len(ids) > wanted:
            pieces.append((key, total, start, ids[:-wanted]))
            start, ids = start + len(ids) - wanted, ids[-wanted:]
        taken.append((key, total, start, ids))
        wanted -= len(ids)
    return taken


class Packer:
    """Packs documents one by one; every method yields the sequences that it completes."""

    def __init__(self, size: int = SEQUENCE, most_open: int = OPEN):
        self.size, self.most_open = size, most_open
        self.levels = np.zeros(size + 1, np.int64)  # open sequences by fill; 0 and full stay 0
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, key: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield [(key, len(ids), start, ids[start:start + self.size])]
        if whole < len(ids):
            yield from self._place((key, len(ids), whole, ids[whole:]))

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        n, levels = len(piece[3]), self.levels
        # Change of the sum of squares for each level that the piece may join, from 0 (a new sequence).
        change = 2 * levels[n:] + 1 - 2 * levels[:self.size + 1 - n] + 1
        change[0] -= 1
        change[-1] -= 1
        change[1:][levels[1:self.size + 1 - n] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # of equal ones the fullest
        sequence = self.open[level].pop() if level else []
        levels[level] -= level > 0
        sequence.append(piece)
        if level + n == self.size:
            yield sequence
            return
        self.open[level + n].append(sequence)
        levels[level + n] += 1
        if levels.sum() > self.most_open:
            yield from self._settle()

    def _settle(self) -> Iterator[list[Piece]]:
        """Complete all open sequences but one, filling the fullest from the emptiest."""
        left = [sequence for level in sorted(self.open) for sequence in self.open[level]]
        self.open.clear()
        self.levels[:] = 0
        while len(left) > 1:
            sequence = left.pop()
            gap = self.size - _length(sequence)
            while gap and left:
                moved = _take(left[0], min(gap, _length(left[0])))
                sequence += moved
                gap -= _length(moved)
                if not left[0]:
                    left.pop(0)
            if gap:
                left.append(sequence)
                break
            yield sequence
        for sequence in left:
            self.open[_length(sequence)].append(sequence)
            self.levels[_length(sequence)] += 1

    def finish(self) -> Iterator[list[Piece]]:
        yield from self._settle()
        for sequence in (s for level in self.open.values() for s in level):
            while sequence:
                yield _take(sequence, 1 << _length(sequence).bit_length() - 1)
        self.open.clear()
        self.levels[:] = 0


def pack(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id", end: int = END,
         size: int = SEQUENCE) -> DataFrame:
    """The pieces of all documents: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document is its token ids, followed by ``end``; a null or empty text is ``end`` alone. ``ids``
    are packed as little-endian 32-bit integers. ``offset`` counts from 0 through the pieces of a
    sequence. All sequences have ``size`` tokens, but for a few of a power of two from each task.
    The first column has the name and type of ``key``, which may be null or repeat; other columns
    are dropped. An empty table gives no rows.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, last = tokenizer(vocabulary), Packer(size), np.asarray([end], np.uint32)
        number = TaskContext.get().partitionId() << 40
        key_type = None

        def packed(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for sequence in sequences:
                offset = 0
                for name, total, start, ids in sequence:
                    rows.append((name, start, len(ids), ids.astype("<u4").tobytes(), total, number, offset))
                    offset += len(ids)
                number += 1
            kinds = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            key_type = batch.column(0).type
            for cut in row_slices(batch.column(1)):
                part, done = batch.slice(*cut), []
                for name, words in zip(*(c.to_pylist() for c in part.columns)):
                    done += packer.add(name, np.concatenate([encode(words or ""), last]))
                yield packed(done)
        if key_type is not None:
            yield packed(list(packer.finish()))

    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(key, F.col(text).alias("_text")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document, with a checksum of its ids."""
    pieces = pack(documents(spark, tables_dir), read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

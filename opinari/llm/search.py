"""Ranked lexical search with K2-treaps over the grid of terms and documents.

The index has one row for each range of documents. A range's grid has a row per term and a column
per document; a filled cell holds the term's impact on the document. The grid is a quadtree of
filled cells only: every cell keeps four bits for its quarters and the highest impact below it,
written as the distance from its parent's. A query follows the rows of all its terms down the tree
at once. Ranges of documents wait in order of the highest score that their cells still allow, the
most promising are halved first, and the search ends when no range can reach the documents found.

Scores are whole numbers: a term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``, and its impact on
a document is ``10^9 tf div (1000 tf + 8 m)`` with ``m = 10 + 90 n N div L``, for ``N`` documents with
terms, ``L`` terms in all and ``n`` in the document. Terms are runs of ASCII letters, digits and
all characters beyond ASCII, ignoring the case of A to Z, and are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinari.llm.hashing import word_hashes
from opinari.llm.texts import documents, row_slices
from opinari.session import scratch_path

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Documents and bytes of text that a range holds at most (one document at least).
RANGE_DOCUMENTS, RANGE_BYTES = 1 << 12, 4 << 20
# Items searched for at once, and document ranges that a search halves at once.
ITEMS, HALVED = 2000, 256
INDEX = "documents array<{key}>, terms binary, counts binary, quarters binary, distances binary, levels array<int>"
_CHILDREN = np.array([[bin(mask & (1 << q) - 1).count("1") if mask >> q & 1 else -1 for q in range(4)] for mask in range(16)])
_FILLED = np.array([bin(mask).count("1") for mask in range(16)], np.uint8)


def _terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes([(t or "").encode() for t in texts], fold=True, gaps=_GAPS)


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers at every other place."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


def build_treap(terms: np.ndarray, columns: np.ndarray, impacts: np.ndarray, height: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """(quarters, distances, cells of each level) of the quadtree over ``2^height`` rows and columns, root first."""
    cells = _spread(terms) << np.uint64(1) | _spread(columns)
    order = np.argsort(cells)
    cells, best = cells[order], impacts[order]
    levels = []
    for _ in range(height):
        above = cells >> np.uint64(2)
        starts = np.flatnonzero(np.diff(above, prepend=above[:1] + np.uint64(1)))
        quarters = np.bitwise_or.reduceat(np.uint8(1) << (cells & np.uint64(3)).astype(np.uint8), starts)
        highest = np.maximum.reduceat(best, starts)
        levels.append((quarters, np.repeat(highest, _FILLED[quarters]) - best))
        cells, best = above[starts], highest
    quarters, distances = zip(*reversed(levels))
    return np.concatenate(quarters), np.concatenate([best, *distances]), [len(q) for q in quarters]


@dataclass
class Treap:
    """An unpacked range: the quarters, first child and highest impact of every cell, root first."""

    quarters: np.ndarray
    first: np.ndarray
    highest: np.ndarray
    height: int

    @classmethod
    def unpack(cls, quarters: np.ndarray, distances: np.ndarray, levels: list[int]) -> Treap:
        filled = _FILLED[quarters]
        first = (np.cumsum(filled) - filled + 1).astype(np.int32)
        highest, at = [distances[:1]], 0
        for n in levels:
            below = np.repeat(highest[-1], filled[at:at + n])
            start = 1 + int(filled[:at].sum())
            highest.append(below - distances[start:start + len(below)])
            at += n
        return cls(quarters, first, np.concatenate(highest), len(levels))

    def child(self, cells: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The given quarter of each cell; -1 where the cell or the quarter is empty."""
        below = _CHILDREN[self.quarters[cells], quarter]
        return np.where((cells >= 0) & (below >= 0), self.first[cells] + below, -1)

    def reach(self, rows: np.ndarray, width: int) -> np.ndarray:
        """For each row its cell over the first ``2^width`` columns, which hold all documents."""
        cells = np.zeros(len(rows), np.int64)
        for bit in range(self.height - 1, width - 1, -1):
            cells = self.child(cells, (rows >> bit & 1) << 1)
        return cells

    def best(self, rows: np.ndarray, cells: np.ndarray, weights: np.ndarray, width: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(columns, scores) of documents that score at least ``least``, among them the ``k`` best."""
        bound = np.array([(weights * np.where(cells >= 0, self.highest[cells], 0)).sum()])
        left, bits, cells = np.zeros(1, np.int64), np.full(1, width), cells[None, :]
        columns, scores = [], []
        found = np.empty(0, np.int64)
        while True:
            waiting = bound >= least
            left, bits, cells, bound = left[waiting], bits[waiting], cells[waiting], bound[waiting]
            exact = bits == 0
            if exact.any():
                columns.append(left[exact])
                scores.append(bound[exact])
                found = np.sort(np.concatenate([found, bound[exact]]))[-k:]
                if len(found) == k:
                    least = max(least, int(found[0]))
                rest = ~exact & (bound >= least)
                left, bits, cells, bound = left[rest], bits[rest], cells[rest], bound[rest]
            if not len(left):
                break
            first = np.argpartition(-bound, HALVED)[:HALVED] if len(bound) > HALVED else np.arange(len(bound))
            later = np.ones(len(bound), bool)
            later[first] = False
            lower = bits[first] - 1
            turn = (rows[None, :] >> lower[:, None] & 1) << 1
            halves = [self.child(cells[first], turn + side) for side in (0, 1)]
            below = np.concatenate(halves)
            reach = (weights * np.where(below >= 0, self.highest[below], 0)).sum(axis=1)
            left = np.concatenate([left[later], left[first], left[first] + (1 << lower)])
            bits, cells = np.concatenate([bits[later], lower, lower]), np.concatenate([cells[later], below])
            bound = np.concatenate([bound[later], reach])
        return (np.concatenate(columns), np.concatenate(scores)) if columns else (found, found)


def _ranges(batches: Iterator[pa.RecordBatch], largest: int) -> Iterator[tuple[list, list, pa.DataType]]:
    """Keys and texts of ranges of documents, and the keys' type."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for start, length in row_slices(batch.column(1)):
            for key, text in zip(*(c.slice(start, length).to_pylist() for c in batch.columns)):
                if keys and (len(keys) == largest or size + len(text or "") > RANGE_BYTES):
                    yield keys, texts, batch.column(0).type
                    keys, texts, size = [], [], 0
                keys.append(key)
                texts.append(text)
                size += len(text or "")
    if keys:
        yield keys, texts, batch.column(0).type


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id", largest: int = RANGE_DOCUMENTS) -> tuple[DataFrame, int, int]:
    """(index, documents with terms, all their terms). The index can be stored and searched later.

    ``largest`` bounds the documents of a range. Null and empty texts have no terms and are never
    found. Keys may be null or repeat; other columns are not kept.
    """
    n = F.regexp_count(F.col(text), F.lit(TERM))
    with_terms, all_terms = docs.select(n.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts, key_type in _ranges(batches, largest):
            hashes, sizes = _terms(texts)
            if not len(hashes):
                continue
            order = np.array(sorted(range(len(keys)), key=lambda i: (keys[i] is not None, keys[i])))
            place = np.empty(len(keys), np.int64)
            place[order] = np.arange(len(keys))
            terms, row = np.unique(hashes, return_inverse=True)
            cells, tf = np.unique(row.astype(np.int64) * len(keys) + np.repeat(place, sizes), return_counts=True)
            row, column = np.divmod(cells, len(keys))
            # Terms of like frequency lie side by side, which keeps filled cells together.
            counts = np.bincount(row, minlength=len(terms))
            ranked = np.argsort(-counts, kind="stable")
            rank = np.empty(len(terms), np.int64)
            rank[ranked] = np.arange(len(terms))
            m = 10 + 90 * sizes[order][column].astype(np.int64) * with_terms // all_terms
            impacts = 1_000_000_000 * tf.astype(np.int64) // (1000 * tf + 8 * m)
            height = max(len(terms) - 1, len(keys) - 1, 1).bit_length()
            quarters, distances, levels = build_treap(rank[row], column, impacts, height)
            yield pa.RecordBatch.from_pydict({
                "documents": pa.array([[keys[i] for i in order]], pa.list_(key_type)), "terms": [terms.tobytes()],
                "counts": [np.stack([rank, counts]).astype("<u4").tobytes()], "quarters": [quarters.tobytes()],
                "distances": [distances.astype("<u4").tobytes()], "levels": pa.array([levels], pa.list_(pa.int32()))})

    schema = INDEX.format(key=docs.schema[key].dataType.simpleString())
    return docs.select(key, text).mapInArrow(run, schema), int(with_terms), int(all_terms)


def store_index(index: DataFrame, path: str) -> DataFrame:
    """Write an index to Parquet and read it back.

    Every range is a row group of its own: rows are megabytes large, and writers and readers hold a whole row
    group in memory, which by default takes in a hundred rows at least. Statistics would keep copies of whole rows.
    """
    options = {"compression": "zstd", "parquet.block.row.count.limit": 1, "parquet.column.statistics.enabled": False}
    index.write.options(**options).parquet(path)
    return index.sparkSession.read.parquet(path)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """The ranges of an index one by one, as views of the batches that hold them."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}


def _numbers(value: pa.Scalar, kind: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _find(own: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of every wanted term in the range's sorted terms, whether it is there)."""
    at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
    return at, own[at] == wanted


def search(index: DataFrame, with_terms: int, items: DataFrame, k: int = 10, text: str = "text", item: str = "item_id") -> DataFrame:
    """The ``k`` best documents of every item: its key, ``rank``, ``document`` and ``score``.

    Only scores above 0 count; of equal ones the smaller document comes first. Items are taken in
    blocks of about ``ITEMS``, each of which is sent to all ranges of the index. Items whose texts are null or
    have no terms find nothing; keys of items must not be null or repeat.
    """
    spark, results = index.sparkSession, []
    blocks = max(1, -(-items.count() // ITEMS))
    for block in range(blocks):
        own = items.select(item, text).where(F.pmod(F.xxhash64(item), F.lit(blocks)) == block).toArrow()
        results.append(_best(index, with_terms, own, items.schema[item].dataType.simpleString(), k))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    best = ["score", "document"]
    # First among the finds of some tasks, then among all, so that none gathers what all tasks found.
    for group in (["at", "part"], ["at"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc("document"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select(F.col("at").alias(item), "rank", *reversed(best))


def _best(index: DataFrame, with_terms: int, items: pa.Table, kind: str, k: int) -> DataFrame:
    """What every task finds for a block of items: ``at`` (the item), ``part``, ``document``, ``score``."""
    names, names_type = items.column(0).to_pylist(), items.column(0).type
    hashes, sizes = _terms(items.column(1).to_pylist())
    wanted = np.unique(hashes)
    owners = np.split(hashes, np.cumsum(sizes)[:-1]) if len(sizes) else []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for row in _rows(batches):
            at, there = _find(_numbers(row["terms"], "<u8"), wanted)
            total += np.where(there, _numbers(row["counts"], "<u4").reshape(2, -1)[1][at], 0)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(seen, pa.int64()), "df": pa.array(total[seen], pa.int64())})

    df = np.zeros(len(wanted), np.int64)
    for term, n in index.select("terms", "counts").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        df[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    queries = [np.searchsorted(wanted, np.unique(own)) for own in owners]
    key = index.schema["documents"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        key_type = pa.null()
        for row in _rows(batches):
            keys, key_type = row["documents"].values, row["documents"].type.value_type
            treap = Treap.unpack(_numbers(row["quarters"], "u1"), _numbers(row["distances"], "<u4"), row["levels"].as_py())
            at, there = _find(_numbers(row["terms"], "<u8"), wanted)
            rows = _numbers(row["counts"], "<u4").reshape(2, -1)[0][at].astype(np.int64)
            width = (len(keys) - 1).bit_length()
            cells = treap.reach(rows, width)
            for i, query in enumerate(queries):
                own = query[there[query] & (weight[query] > 0)]
                if len(own):
                    least = -best[i][-1][0] if len(best[i]) == k else 1
                    columns, scores = treap.best(rows[own], cells[own], weight[own], width, k, least)
                    fresh = zip((-scores).tolist(), keys.take(pa.array(columns)).to_pylist())
                    best[i] = sorted(best[i] + [(score, key is not None, key) for score, key in fresh])[:k]
        found = [(name, document, -score) for name, own in zip(names, best) for score, _, document in own]
        columns = list(zip(*found))
        if len(found):
            yield pa.RecordBatch.from_pydict({"at": pa.array(columns[0], names_type), "document": pa.array(columns[1], key_type),
                                              "score": pa.array(columns[2], pa.int64())})

    found = index.mapInArrow(run, f"at {kind}, document {key}, score long")
    return found.withColumn("part", F.floor(F.spark_partition_id() / 1000))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    index, with_terms, _ = build_index(documents(spark, tables_dir))
    stored = store_index(index, scratch_path(spark, "search-index"))
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return search(stored, with_terms, items).withColumnRenamed("document", "doc_id")

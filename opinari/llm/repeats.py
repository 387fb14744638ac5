"""Remove passages that other documents already hold.

A window of ``WINDOW`` words is repeated when the same words also start earlier: in a document
with a smaller id, or further up in the same one. All words of repeated windows go, so of every
passage the first copy stays. Windows are judged on the texts as they came in.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.llm.exchange import answers, finish, in_chunks, texts_of
from opinari.llm.hashing import windows, word_hashes
from opinari.llm.texts import documents

WINDOW = 20


def _in_order(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words (joined by single spaces) of every document.

    Documents are dealt into chunks by id, so a window that several chunks hold belongs to the
    lowest one; inside a chunk the first one counts. Null ids come first, rows with equal ids
    follow each other by text, and null texts have no words.
    """
    def found(rows: pa.Table) -> tuple[np.ndarray, ...]:
        words, counts = word_hashes(texts_of(rows))
        return counts, *windows(words, counts, window)

    def ask(rows: pa.Table) -> tuple[np.ndarray, None]:
        return np.unique(found(rows)[2]), None

    def later(hashes: np.ndarray, _: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((chunks, hashes))
        again = np.sort(order[1:][hashes[order[1:]] == hashes[order[:-1]]])
        return again, np.ones(len(again), np.uint32)

    def remove(rows: pa.Table, repeated: np.ndarray, _: np.ndarray) -> pa.Table:
        rows = _in_order(rows)
        counts, starts, hashes = found(rows)
        first = np.zeros(len(hashes), bool)
        first[np.unique(hashes, return_index=True)[1]] = True
        gone = starts[~first | np.isin(hashes, repeated)]
        edges = np.zeros(counts.sum() + 1, np.int64)
        np.add.at(edges, gone, 1)
        np.add.at(edges, gone + window, -1)
        removed = np.cumsum(edges[:-1]) > 0
        kept, n_removed, at = [], [], 0
        for text, n in zip(texts_of(rows), counts.tolist()):
            words, drop = text.split(), removed[at:at + n]
            n_removed.append(int(drop.sum()))
            kept.append(b" ".join([w for w, d in zip(words, drop.tolist()) if not d] if n_removed[-1] else words))
            at += n
        return pa.table({"doc_id": rows["doc_id"], "n_words": pa.array(counts, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    chunked = in_chunks(docs.select("doc_id", "text"))
    return finish(chunked, answers(chunked, ask, later), remove, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of what stays of every document once repeated passages are removed."""
    kept = remove_repeats(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

"""Questions about the whole corpus, asked by chunks of documents.

To learn which of its word windows occur elsewhere, a chunk sends each distinct hash once to
the task that owns that hash, and gets an answer back. Hashes travel packed in arrays, a few
rows per chunk, as the gaps between them, whose upper bytes are zero and compress away. As a chunk sends a hash once, however many documents hold it, no word or
passage is so common that it overloads its owner.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_DOCS = 2048

Ask = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]
Answer = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

SENT = "owner int, chunk long, hashes binary, counts binary"


def with_range(df: DataFrame, key: str, ranges: int, out: str) -> DataFrame:
    """Number rows by ranges of ``key`` that hold about equally many rows; larger keys have larger numbers.

    Null keys count as the smallest. The cuts, one number per range, pass through the driver.
    """
    place = F.coalesce(F.col(key).cast("double"), F.lit(-1e300))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = df.select(place.alias("k")).approxQuantile("k", shares, 0.2 / ranges) if shares else []
    splits = [-float("inf"), *sorted({*cuts, 0.0}), float("inf")]
    return (Bucketizer(splits=splits, inputCol="_place", outputCol=out).transform(df.withColumn("_place", place))
            .drop("_place").withColumn(out, F.col(out).cast("long")))


def in_chunks(docs: DataFrame, key: str = "doc_id", chunk_docs: int = CHUNK_DOCS) -> DataFrame:
    """Documents with ``chunk``, a number that rises with the key, each chunk together in one partition."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_range(docs, key, max(1, docs.count() // chunk_docs), "chunk").repartition(partitions, "chunk")


def settled(df: DataFrame) -> DataFrame:
    """A checkpoint of ``df`` in the shared folder; the shuffle files that made it are freed at once."""
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(setting, before)


def owner_of(hashes: np.ndarray, owners: int) -> np.ndarray:
    """The owner of each hash; owners hold ranges of hashes, so those sent to one lie close together."""
    return (hashes >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)


def _planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones, up to the highest."""
    return np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def dealt(hashes: np.ndarray, counts: np.ndarray | None, owners: int, chunk: int | None = None) -> pa.Table:
    """Distinct hashes and their counts as one row for each owner."""
    owner = owner_of(hashes, owners)
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(owners + 1))
    pieces = [order[a:b] for a, b in zip(cuts, cuts[1:])]
    return _table([(i, chunk, hashes[p], None if counts is None else counts[p]) for i, p in enumerate(pieces) if len(p)])


def sent(chunked: DataFrame, ask: Ask, owners: int) -> DataFrame:
    """Rows of (owner, chunk, hashes, counts): each chunk's distinct hashes, by the owner they go to.

    ``ask`` takes a chunk's rows and gives distinct hashes and, if wanted, a count for each.
    """
    def send(key: tuple, rows: pa.Table) -> pa.Table:
        return dealt(*ask(rows), owners, key[0].as_py())

    return chunked.groupBy("chunk").applyInArrow(send, SENT)


def owners_of(df: DataFrame) -> int:
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def answers(chunked: DataFrame, ask: Ask, answer: Answer) -> DataFrame:
    """Send every chunk's hashes to their owners; rows of (owner, chunk, hashes, counts) come back.

    ``answer`` gets all hashes, counts and chunk numbers that an owner received. It returns the
    positions of the entries to send back, in ascending order, and a value for each.
    """
    def reply(key: tuple, rows: pa.Table) -> pa.Table:
        sizes = np.array([len(x) // 8 for x in rows["hashes"].to_pylist()])
        hashes, counts = unpack(rows)
        chosen, values = answer(hashes, counts, np.repeat(rows["chunk"].to_numpy(), sizes))
        cuts = np.searchsorted(chosen, np.concatenate([[0], np.cumsum(sizes)])).tolist()
        return _table([(key[0].as_py(), chunk, hashes[chosen[a:b]], values[a:b])
                       for chunk, a, b in zip(rows["chunk"].to_pylist(), cuts, cuts[1:]) if a < b])

    return sent(chunked, ask, owners_of(chunked)).groupBy("owner").applyInArrow(reply, SENT)


def _table(rows: list[tuple]) -> pa.Table:
    owner, chunk, hashes, counts = zip(*rows) if rows else ((), (), (), ())
    return pa.table({"owner": pa.array(owner, pa.int32()), "chunk": pa.array(chunk, pa.int64()),
                     "hashes": pa.array([_planes(np.diff(x, prepend=np.uint64(0))) for x in hashes], pa.binary()),
                     "counts": pa.array([None if x is None else _planes(x) for x in counts], pa.binary())})


def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All hashes and counts of answer rows, in the order of the rows; missing counts are left out."""
    none = np.empty(0, np.uint64)
    hashes = [np.cumsum(_values(x), dtype=np.uint64) for x in rows["hashes"].to_pylist()]
    return np.concatenate([none, *hashes]), unpack_counts(rows["counts"])


def unpack_counts(counts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *(_values(x) for x in counts.to_pylist() if x is not None)])


def finish(chunked: DataFrame, replies: DataFrame, function: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
           schema: str) -> DataFrame:
    """Bring each chunk's rows together with its answers: ``function(rows, hashes, counts)``."""
    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        return function(rows, *unpack(found))

    return chunked.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(run, schema)


def texts_of(rows: pa.Table, name: str = "text") -> list[bytes]:
    """The texts as UTF-8; null counts as empty."""
    return [x or b"" for x in rows[name].cast(pa.binary()).to_pylist()]

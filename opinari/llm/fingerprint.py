"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph hashes to a vector of ``LANES`` entries of plus or minus one; a document's
fingerprint is their sum, lane by lane, modulo 2**32. The order of paragraphs does not
matter, equal texts have equal fingerprints, and paragraphs can be added or taken out
without the rest of the text. The scalar product of two fingerprints estimates how many
paragraphs they share, within about ``sqrt(2 / LANES)`` of their number.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinari.llm.exchange import with_range
from opinari.llm.texts import documents, each, per_text

LANES = 128
# Pieces of more bytes than this are cut further: after a word in 16, or 16 words, or 64 bytes without a space.
_LONG, _WORDS = 400, 16
_WORD = re.compile(rb"\s*\S{1,64}")


def paragraphs(text: str) -> list[bytes]:
    """Non-blank pieces between line breaks; a sentence end before a space also ends a paragraph.

    Long pieces are cut after words chosen by their hash, so that an edit changes only the pieces
    near it, also in texts without line breaks or sentences.
    """
    pieces = text.encode().replace(b". ", b".\n").split(b"\n")
    return [p for piece in map(bytes.strip, pieces) if piece for p in (_cut(piece) if len(piece) > _LONG else (piece,))]


def _cut(piece: bytes) -> list[bytes]:
    parts, words = [], []
    for word in _WORD.findall(piece):
        words.append(word)
        if len(words) == _WORDS or zlib.crc32(word) % _WORDS == 0:
            parts.append(b"".join(words))
            words = []
    return [*parts, b"".join(words)] if words else parts


def vector(text: str) -> np.ndarray:
    """The sum of the paragraphs' vectors, modulo 2**32; empty texts give zeros."""
    digests = b"".join([hashlib.blake2b(p, digest_size=LANES // 8).digest() for p in paragraphs(text)])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, LANES)
    return (2 * bits.sum(0, dtype=np.int64) - len(bits)).astype(np.uint32)


def write(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def insert(fingerprint: str, text: str) -> str:
    """The fingerprint after the text's paragraphs are added."""
    return write(read(fingerprint) + vector(text))


def delete(fingerprint: str, text: str) -> str:
    """The fingerprint after the text's paragraphs are taken out."""
    return write(read(fingerprint) - vector(text))


def likeness(one: str, other: str) -> float:
    """Estimated share of common paragraphs, 0 to 1; equal fingerprints give 1."""
    if one == other:
        return 1.0
    a, b = (read(x).astype(np.int32).astype(float) for x in (one, other))
    both = a @ b
    return float(min(1.0, max(0.0, both / (a @ a + b @ b - both))))


def fingerprint(text: Column) -> Column:
    """The fingerprint as hexadecimal text; null counts as empty."""
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return each(arrays, per_text(lambda x: write(vector(x)), pa.string()))

    run.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(text)


def near(one: Column, other: Column) -> Column:
    """:func:`likeness` of two fingerprint columns."""
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return F.arrow_udf(run, "double")(one, other)


def with_next(df: DataFrame, key: str, values: dict[str, str], ties: Column) -> DataFrame:
    """Add columns of the row that follows by ascending ``key`` (after the last row: the first).

    Rows are dealt into ranges of the key, a few per shuffle partition; the first row of
    each range also goes, as a guest, to the range before it. So every row finds its
    successor at hand and rows move once. Null keys come first; ``ties`` orders equal keys.
    """
    ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(-2**63)))
    ranged = with_range(keyed, "_key", ranges, "_range")
    # One row per range, so at most four per shuffle partition.
    order = Window.orderBy("_range")
    heads = ranged.groupBy("_range").agg(F.min("_key").alias("_key"))
    heads = heads.select("_key", F.coalesce(F.lag("_range").over(order), F.max("_range").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_before"))
    placed = ranged.join(F.broadcast(heads), "_key", "left").withColumn("_seat", F.explode(F.expr(
        "filter(array(struct(false as guest, _range as at), struct(true as guest, _before as at)), s -> s.at is not null)")))
    following = Window.partitionBy("_at").orderBy("_guest", "_key", ties)
    return (placed.withColumns({"_at": F.col("_seat.at"), "_guest": F.col("_seat.guest")})
            .repartition("_at")
            .withColumns({new: F.lead(old).over(following) for new, old in values.items()})
            .where("not _guest").drop("_key", "_range", "_before", "_seat", "_at", "_guest"))


def edited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose last quarter comes from the next document."""
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, "doc_id", {"next_text": "text", "next_id": "doc_id"}, F.xxhash64("text"))
    n = F.length("text")
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 4)"),
                      F.expr("left(next_text, cast(length(text) div 4 as int))"))
    marked = pairs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"),
                          fingerprint(F.col("text")).alias("fingerprint"),
                          fingerprint(F.col("next_text")).alias("next_fingerprint"))
    marked = marked.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                           "fingerprint", fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    return marked.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         near(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                         near(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))

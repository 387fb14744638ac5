"""Shared pieces of the corpus operators: the documents table, words, and text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space (space, tab to carriage return).
# bytes.split() cuts at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def hash_bucket(key: str, n: int) -> Column:
    """crc32 of the key written as text, modulo ``n``: a split that any engine can repeat."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(n))


def row_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of rows that hold about ``max_bytes`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if total + size > max_bytes and i > start:
            yield start, i - start
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield start, len(sizes) - start


def per_text(function: Callable[[str], object], kind: pa.DataType) -> Callable[[pa.Array], pa.Array]:
    """Apply a function of one text (null counts as empty) to an Arrow array, a few megabytes at a time."""
    def apply(texts: pa.Array) -> pa.Array:
        parts = [pa.array([function(x or "") for x in texts.slice(*cut).to_pylist()], kind)
                 for cut in row_slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)
    return apply


def each(arrays: Iterable[pa.Array], function: Callable[[pa.Array], pa.Array]) -> Iterator[pa.Array]:
    for array in arrays:
        yield function(array)

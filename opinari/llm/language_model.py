"""Score texts with a bigram model whose counts live in log-frequency Bloom filters.

Counts are quantised to powers of two. An n-gram seen ``c`` times is stored once for every
level up to ``log2(c)``, so its count is read back by asking for one level after the other
until the filter says no. Every owner of a share of the n-grams has a filter of its own, as
large as the n-grams counted in training need, so a larger corpus does not make it err more
often. The filters stay where they are; texts send their n-grams to them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.llm.exchange import (
    SENT, answers, dealt, in_chunks, owners_of, sent, settled, texts_of, unpack, unpack_counts,
)
from opinari.llm.hashing import mixed, word_hashes
from opinari.llm.texts import documents, hash_bucket, row_slices
from opinari.session import shared_dir

# For each level of each n-gram; with four probes one unseen n-gram in a thousand gets a false yes.
LEVEL_BITS = 20
_PROBES = 4
_END = np.uint64(0x1D2B3C4D5E6F7A89)
_FIRST_HOLDER = np.uint64(1 << 63)


def _cells(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Filter cells of n-grams at a count level, one row per probe."""
    seeds = np.arange(1, _PROBES + 1, dtype=np.uint64)[:, None] + np.uint64(level * _PROBES)
    return mixed(hashes[None, :] + seeds * np.uint64(0xA24BAED4963EE407)) % np.uint64(bits)


@dataclass
class CountFilter:
    """The packed bits that hold one share of the n-grams."""

    cells: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray) -> CountFilter:
        """A filter for distinct n-grams and their counts, sized by the levels they take."""
        levels = int(np.frexp(counts.astype(float))[1].sum())
        cells, level = np.zeros(max(1024, -(-levels * LEVEL_BITS // 8) * 8), bool), 0
        while len(hashes):
            cells[_cells(hashes, level, len(cells))] = True
            level += 1
            more = counts >> np.uint64(level) > 0
            hashes, counts = hashes[more], counts[more]
        return cls(np.packbits(cells))

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """How many levels the filter holds of each n-gram, 0 for none."""
        found, live, level = np.zeros(len(hashes), np.uint8), np.arange(len(hashes)), 0
        while len(live):
            cells = _cells(hashes[live], level, len(self.cells) * 8).astype(np.int64)
            live = live[(self.cells[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).all(0)]
            found[live] += 1
            level += 1
        return found


def at_least(levels: np.ndarray) -> np.ndarray:
    """The lowest count that takes so many levels, 0 for none."""
    return np.where(levels > 0, 0.5 * 2.0**levels, 0)


def _tokens(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes with an end after each text, what precedes each, tokens per text)."""
    words, counts = word_hashes(texts_of(rows), fold=True)
    tokens = np.insert(words, np.cumsum(counts), _END)
    return tokens, np.concatenate([[_END], tokens[:-1]]).astype(np.uint64), counts + 1


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(3) + tokens)


def _counted(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and the sums of their counts."""
    distinct, place = np.unique(hashes, return_inverse=True)
    return distinct, np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.uint64)


def score(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts under models learnt from the rows where ``train`` is true.

    ``docs`` has doc_id, text and train. Returned are doc_id, train, n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (exact unigram model) and score (bigram model from
    the filters, interpolated with the unigrams). Bigram counts are rounded down and divided by exact
    ones, so the probabilities of what can follow a token add up to 1 at most. Null and empty texts hold one token, the end.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    chunked = in_chunks(docs.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train")))

    def learns(rows: pa.Table, counts: np.ndarray) -> np.ndarray:
        return np.repeat(rows["train"].to_numpy(), counts)

    def words(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens, _, counts = _tokens(rows)
        return _counted(tokens, learns(rows, counts))

    def totals(hashes: np.ndarray, counts: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        sums = np.bincount(place, weights=counts).astype(np.uint64)[place]
        sums[first] |= _FIRST_HOLDER
        return np.arange(len(hashes)), sums

    known = settled(answers(chunked, words, totals))

    def add_up(batches):
        for batch in batches:
            values = unpack_counts(batch["counts"])
            values = values[values >= _FIRST_HOLDER] ^ _FIRST_HOLDER
            yield pa.record_batch({"n": pa.array([int(values.sum())], pa.int64()),
                                   "v": pa.array([int((values > 0).sum())], pa.int64())})

    size = known.mapInArrow(add_up, "n long, v long").agg(F.sum("n").alias("n"), F.sum("v").alias("v")).first()
    n, v = size["n"] or 0, size["v"] or 0
    unit = 1 / (n + 0.1 * (v + 1))

    owners = owners_of(docs)

    def ngrams(batches):
        for batch in batches:
            for start, length in row_slices(batch["text"], 16 << 20):
                tokens, before, _ = _tokens(pa.table({"text": batch["text"].slice(start, length)}))
                # One kind after the other, which halves the memory that counting takes.
                for seen in (tokens, _pairs(before, tokens)):
                    yield from dealt(*_counted(seen, np.ones(len(seen))), owners).to_batches()

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table({"owner": pa.array([key[0].as_py()], pa.int32()),
                         "bits": pa.array([CountFilter.build(*_counted(*unpack(rows))).cells.tobytes()], pa.binary())})

    counted = docs.where("train").select("text").mapInArrow(ngrams, SENT)
    filters = settled(counted.groupBy("owner").applyInArrow(fill, "owner int, bits binary"))

    def ask(rows: pa.Table) -> tuple[np.ndarray, None]:
        tokens, before, _ = _tokens(rows)
        return np.unique(np.concatenate([tokens, _pairs(before, tokens)])), None

    def look_up(asked: pa.Table, shard: pa.Table) -> pa.Table:
        bits = shard["bits"].to_pylist()
        model = CountFilter(np.frombuffer(bits[0], np.uint8)) if bits else None
        found = []
        for start in range(asked.num_rows):
            hashes, _ = unpack(asked.slice(start, 1))
            found.append((model.levels(hashes) if model else np.zeros(len(hashes), np.uint8)).tobytes())
        return pa.table({"owner": asked["owner"], "chunk": asked["chunk"], "hashes": pa.nulls(len(found), pa.binary()),
                         "counts": pa.array(found, pa.binary())})

    # Owners hold ascending ranges of hashes: levels in the order of owners are in the order of the
    # hashes asked for, which need not travel back.
    levels = settled(sent(chunked, ask, owners).groupBy("owner").cogroup(filters.groupBy("owner")).applyInArrow(look_up, SENT))

    def judge(rows: pa.Table, found: pa.Table) -> pa.Table:
        tokens, before, lengths = _tokens(rows)
        hashes, counts = unpack(found.filter(pc.is_valid(found["hashes"])))
        exact = (counts & ~_FIRST_HOLDER)[np.argsort(hashes)][np.unique(tokens, return_inverse=True)[1]]
        by_owner = found.filter(pc.is_null(found["hashes"])).sort_by("owner")["counts"].to_pylist()
        _, place = np.unique(np.concatenate([tokens, _pairs(before, tokens)]), return_inverse=True)
        together = at_least(np.frombuffer(b"".join(by_owner), np.uint8))[place][len(tokens):]
        context = np.roll(exact, 1).astype(float)  # the last token is an end, which also precedes the first
        alone = (exact + 0.1) * unit
        trust = context / (context + 50)
        together = np.minimum(1, together / np.maximum(1, context))
        cuts = np.cumsum(lengths) - lengths
        add = lambda values: np.add.reduceat(values, cuts)
        return pa.table({
            "doc_id": rows["doc_id"], "train": rows["train"], "n_tokens": pa.array(lengths, pa.int64()),
            "n_known": pa.array(add((exact > 0).astype(np.int64)), pa.int64()),
            "base_score": add(np.log10((exact + 0.1) * unit)),
            "score": add(np.log10(trust * together + (1 - trust) * alone))})

    scored = chunked.groupBy("chunk").cogroup(known.union(levels).groupBy("chunk")).applyInArrow(
        judge, "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(n).cast("long"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under models learnt from nine tenths of the documents."""
    docs = documents(spark, tables_dir).withColumn("train", hash_bucket("doc_id", 10) != 0)
    return score(docs).select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                              "base_score", "score")

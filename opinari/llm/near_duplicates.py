"""Groups of near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Two sets whose intersection is at least 80% of their union must share a token among the first
fifth (and one) of either set, whatever order all tokens are put in. Three such orders are used;
each puts widespread shingles last. A document can only have a partner if enough of its
shingles occur elsewhere, which settles most documents at once. The others fall into families
that share first tokens. Within a family a pair is compared only if it shares first tokens in
every order, and then exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.llm.components import components
from opinari.llm.exchange import answers, finish, in_chunks, settled, texts_of
from opinari.llm.hashing import mixed, windows, word_hashes
from opinari.llm.texts import WORD, documents
from opinari.session import shared_dir

SHINGLE = 5
SIMILARITY = 80  # per cent
ORDERS = 3
# Families beyond this many distinct texts are compared block by block.
BLOCK = 500

_TEXT_HASH = "xxhash64(text)"


def first_tokens(size: np.ndarray | int) -> np.ndarray | int:
    """How many tokens of a set must hold a common one if it has a similar partner."""
    return size - (size * SIMILARITY + 99) // 100 + 1


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(row, shingle hash) of the distinct shingles of every text, sorted; short texts have one shingle."""
    words, counts = word_hashes(texts, fold=True)
    starts, hashes = windows(words, counts, SHINGLE)
    rows = np.repeat(np.arange(len(counts)), counts)
    owner = [rows[starts]]
    for n in range(1, SHINGLE):
        short = np.where(counts == n, counts, 0)
        at, whole = windows(words[counts[rows] == n], short[short > 0], n)
        owner.append(np.flatnonzero(counts == n))
        hashes = np.concatenate([hashes, mixed(whole + np.uint64(n))])
    owner = np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


_SETS = "doc_id long, text_hash long, n_shingles long, set_id long, shingles binary, firsts array<binary>"


def _sets(docs: DataFrame) -> DataFrame:
    """Text hash, shingle count and set id of every document; sets and first tokens only where a partner is possible."""
    def ask(rows: pa.Table) -> tuple[np.ndarray, None]:
        return np.unique(shingle_sets(texts_of(rows))[1]), None

    def spread(hashes: np.ndarray, _: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, place, holders = np.unique(hashes, return_inverse=True, return_counts=True)
        holders = holders[place]
        shared = np.flatnonzero(holders > 1)
        return shared, holders[shared]

    def describe(rows: pa.Table, shared: np.ndarray, holders: np.ndarray) -> pa.Table:
        owner, hashes = shingle_sets(texts_of(rows))
        sizes = np.bincount(owner, minlength=rows.num_rows)
        distinct, place, here = np.unique(hashes, return_inverse=True, return_counts=True)
        spread = np.ones(len(distinct), np.int64)  # chunks that hold the shingle: the same number everywhere
        if len(shared):
            spread[np.searchsorted(distinct, shared)] = holders
        elsewhere = ((spread > 1) | (here > 1))[place]
        spread = spread[place]
        common = np.bincount(owner, weights=elsewhere, minlength=rows.num_rows)
        ends = np.cumsum(sizes)
        out = []
        for doc, n, end, m in zip(rows["doc_id"].to_pylist(), sizes.tolist(), ends.tolist(), common.tolist()):
            part = slice(end - n, end)
            own = hashes[part]
            set_id = int(mixed(np.cumsum(mixed(own ^ own[0] >> np.uint64(1)))[-1:]).view(np.int64)[0]) if n else None
            firsts = None
            if n and m > n - first_tokens(n):
                firsts = []
                for turn in range(ORDERS):
                    order = np.lexsort((mixed(own + np.uint64(turn)), spread[part]))[:first_tokens(n)]
                    firsts.append(own[order][elsewhere[part][order]].tobytes())
                firsts = firsts if all(firsts) else None
            out.append((doc, n, set_id, own.tobytes() if firsts else None, firsts))
        doc, n, set_id, own, firsts = zip(*out) if out else ((),) * 5
        return pa.table({"doc_id": pa.array(doc, pa.int64()), "text_hash": rows["text_hash"],
                         "n_shingles": pa.array(n, pa.int64()), "set_id": pa.array(set_id, pa.int64()),
                         "shingles": pa.array(own, pa.binary()), "firsts": pa.array(firsts, pa.list_(pa.binary()))})

    chunked = in_chunks(docs.select("doc_id", "text", F.expr(_TEXT_HASH).alias("text_hash")))
    return finish(chunked, answers(chunked, ask, spread), describe, _SETS)


def similar(sets: list[np.ndarray], firsts: list[list[np.ndarray]]) -> list[int]:
    """For each set the number of its group's first set, where similar sets are linked.

    Sets that are in one group already are not compared again.
    """
    group = list(range(len(sets)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    holders = [_Holders([f[turn] for f in firsts]) for turn in range(ORDERS)]
    full, sizes = _Holders(sets), np.array([len(s) for s in sets])
    for i in range(1, len(sets)):
        shares = np.logical_and.reduce([h.shared(i)[:i] > 0 for h in holders])
        if shares.any():
            both = full.shared(i)[:i]
            for j in np.flatnonzero(shares & (100 * both >= SIMILARITY * (sizes[:i] + sizes[i] - both))).tolist():
                a, b = root(i), root(j)
                group[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(sets))]


class _Holders:
    """Which sets hold a token."""

    def __init__(self, sets: list[np.ndarray]):
        self._n = len(sets)
        self._ends = np.cumsum([len(s) for s in sets])
        _, self._token = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(self._token, kind="stable")
        self._sets = np.searchsorted(self._ends, order, side="right")
        self._starts = np.searchsorted(self._token[order], np.arange(self._token.max() + 2))

    def shared(self, i: int) -> np.ndarray:
        """Number of tokens that set ``i`` shares with every set."""
        tokens = self._token[self._ends[i - 1] if i else 0:self._ends[i]]
        starts, stops = self._starts[tokens], self._starts[tokens + 1]
        return np.bincount(np.concatenate([self._sets[a:b] for a, b in zip(starts.tolist(), stops.tolist())]),
                           minlength=self._n)


def _links(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("set_id")
    ids = rows["set_id"].to_pylist()
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
    groups = similar(sets, [[np.frombuffer(f, np.uint64) for f in x] for x in rows["firsts"].to_pylist()])
    linked = [(ids[i], ids[g]) for i, g in enumerate(groups) if i != g]
    return pa.table({"a": pa.array([a for a, _ in linked], pa.int64()), "b": pa.array([b for _, b in linked], pa.int64())})


def _families(sets: DataFrame) -> DataFrame:
    """(set_id, family): sets that share first tokens of the first order, directly or through others."""
    def tokens(batches):
        for batch in batches:
            packed = [f[0] for f in batch["firsts"].to_pylist()]
            ids = np.repeat(batch["set_id"].to_numpy(), [len(f) // 8 for f in packed])
            yield pa.record_batch({"set_id": pa.array(ids, pa.int64()),
                                   "token": pa.array(np.frombuffer(b"".join(packed), np.int64))})

    held = sets.select("set_id", "firsts").mapInArrow(tokens, "set_id long, token long")
    hubs = held.groupBy("token").agg(F.min("set_id").alias("hub"))
    links = held.join(hubs, "token").where("set_id != hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct()
    return components(links).select(F.col("node").alias("set_id"), F.col("component").alias("family"))


def _grouped(described: DataFrame) -> DataFrame:
    """(set_id, component, first): the group of every set, and the set's first document.

    Documents are ordered by id, those without one last, and then by text.
    """
    distinct = described.where("firsts is not null").dropDuplicates(["set_id"]).drop("doc_id", "text_hash", "n_shingles")
    member = distinct.join(_families(distinct), "set_id")
    blocks = member.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    # Every pair of blocks meets in one task; a family of one block goes there whole.
    placed = (member.join(blocks, "family").withColumn("own", own)
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("set_id", "shingles", "firsts", "family", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))
    # Without this the blocks of a family would stay where the join on the family left them.
    placed = placed.repartition(int(described.sparkSession.conf.get("spark.sql.shuffle.partitions")), "family", "low", "high")
    links = placed.groupBy("family", "low", "high").applyInArrow(_links, "a long, b long")
    groups = components(links).select(F.col("node").alias("set_id"), "component")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    return (described.where("set_id is not null").groupBy("set_id").agg(first)
            .join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id of the group) of every document.

    Texts without words, null ones included, are linked with nothing. Equal texts share a group.
    Rows with equal ids and different texts count as one document in the groups of both.
    """
    shared_dir(docs.sparkSession)
    described = settled(_sets(docs))
    ids = _grouped(described)
    smallest = ids.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    named = ids.join(smallest, "component").select("set_id", "component_id")
    return described.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The first document of each group, with all its columns, and every text without words.

    Rows of different groups stay apart even where their ids are null or equal.
    """
    shared_dir(docs.sparkSession)
    firsts = _grouped(settled(_sets(docs))).groupBy("component").agg(F.min("first").alias("first"))
    firsts = firsts.select(F.col("first.doc_id").alias("_first"), F.col("first.text_hash").alias("_first_text"))
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    kept = (docs.where(has_words).withColumn("_text", F.expr(_TEXT_HASH))
            .join(firsts, F.col("doc_id").eqNullSafe(F.col("_first")) & (F.col("_text") == F.col("_first_text")), "left_semi")
            .dropDuplicates(["doc_id", "_text"]).drop("_text"))
    return kept.unionByName(docs.where(~has_words))


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, tables_dir))

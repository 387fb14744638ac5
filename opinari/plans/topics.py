"""Topics of the stored comments: what people write about, and how they feel about it.

Texts are compared by their TF-IDF weights and grouped by k-means. The vocabulary holds the words found in
at least one in a thousand distinct texts, so it does not grow with their number. Several groupings are
refined side by side: each pass over the texts moves the centers of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinari.functions.text import split_words
from opinari.operators.aggregates import word_cloud_word

TOPICS = 20
RESTARTS = 10
RARE = 1000  # words found in fewer than one in this many texts are left out
PASSES, MOVED = 100, 1e-3  # a grouping is done after so many passes, or when no center moves farther
CANDIDATES = 50  # random texts for each topic, among which a grouping's first centers are chosen
_CELLS = 1 << 13  # word weights that are compared with all centers at once
WORDS, COUNTS, WEIGHTS, VECTOR = "_topic_words", "_topic_counts", "_topic_weights", "_topic_vector"


def _with_words(texts: DataFrame, text_col: str) -> DataFrame:
    """Add the words that a filtered word cloud would count; none for a null text."""
    words = F.filter(split_words(text_col), word_cloud_word)
    return texts.withColumn(WORDS, F.coalesce(words, F.array().cast("array<string>")))


def _has_weight(vector: Column | str) -> Column:
    """Whether a normalised vector has a weight other than zero."""
    return F.exists(F.unwrap_udt(vector)["values"], lambda v: v != 0)


def _parts(vector: str) -> tuple[Column, Column]:
    """The word numbers and the weights of a sparse vector."""
    parts = F.unwrap_udt(vector)
    return parts["indices"].alias("words"), parts["values"].alias("weights")


def _pieces(words: pa.ListArray, weights: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(where each text begins, word numbers, weights) of runs of texts; every text needs a word."""
    ends = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    words, weights, start = words.flatten().to_numpy(), weights.flatten().to_numpy(), 0
    while start < len(ends):
        first = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, first + _CELLS, "right")))
        yield np.concatenate([[0], ends[start:end - 1] - first]), words[first:ends[end - 1]], weights[first:ends[end - 1]]
        start = end


def _by_word(centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a row for each word with its weight in all centers, the centers' squared lengths)."""
    return np.ascontiguousarray(centers.T, np.float32), (centers ** 2).sum(axis=1)


def _distances(piece: tuple[np.ndarray, np.ndarray, np.ndarray], by_word: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Squared distances of texts, whose vectors have length 1, from all centers."""
    starts, words, weights = piece
    return 1 + squares - 2 * np.add.reduceat(by_word[words] * weights.astype(np.float32)[:, None], starts)


def _first_centers(texts: np.ndarray, topics: int, rng: np.random.Generator) -> np.ndarray:
    """Texts chosen one after another, likelier the farther they are from those chosen before (k-means++)."""
    chosen = [texts[rng.integers(len(texts))]]
    nearest = np.full(len(texts), np.inf)
    while len(chosen) < topics:
        nearest = np.minimum(nearest, np.maximum(2 - 2 * texts @ chosen[-1], 0))
        total = nearest.sum()
        chosen.append(texts[rng.choice(len(texts), p=nearest / total if total > 0 else None)])
    return np.array(chosen)


def _moved(texts: RDD, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the mean vectors of the texts nearest to each center, the cost of each run)."""
    runs, topics, size = centers.shape
    shared = texts.context.broadcast(centers)

    def add_up(pieces: Iterator[tuple]) -> Iterator[tuple]:
        sums, counts, cost = np.zeros((runs, topics * size)), np.zeros((runs, topics)), np.zeros(runs)
        table = _by_word(shared.value.reshape(-1, size))
        for piece in pieces:
            distances = _distances(piece, *table).reshape(-1, runs, topics)
            nearest = distances.argmin(axis=2)
            cost += distances.min(axis=2).sum(axis=0)
            lengths = np.diff(piece[0], append=len(piece[1]))
            for run in range(runs):
                counts[run] += np.bincount(nearest[:, run], minlength=topics)
                cells = np.repeat(nearest[:, run], lengths) * size + piece[1]
                sums[run] += np.bincount(cells, piece[2], topics * size)
        yield sums, counts, cost

    sums, counts, cost = texts.mapPartitions(add_up).treeReduce(lambda a, b: tuple(x + y for x, y in zip(a, b)))
    shared.destroy()
    means = sums.reshape(centers.shape) / np.maximum(counts, 1)[:, :, None]
    return np.where(counts[:, :, None] > 0, means, centers), cost


def _best_grouping(vectors: DataFrame, size: int, topics: int, restarts: int, seed: int) -> np.ndarray:
    """The centers of the cheapest of ``restarts`` groupings, each refined until its centers rest."""
    some = vectors.select(*_parts(VECTOR)).orderBy(F.xxhash64(*_parts(VECTOR), F.lit(seed))).limit(CANDIDATES * topics).collect()
    dense = np.zeros((len(some), size))
    for i, row in enumerate(some):
        dense[i, row["words"]] = row["weights"]
    rng = np.random.default_rng(seed)
    centers = np.array([_first_centers(dense, topics, rng) for _ in range(restarts)])
    costs, moving = np.full(restarts, np.inf), np.arange(restarts)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(*batch.columns):
                yield pa.RecordBatch.from_pydict({name: [part.astype(kind).tobytes()] for name, part, kind in zip(
                    ("starts", "words", "weights"), piece, ("<i8", "<i4", "<f8"))})

    packed = vectors.select(*_parts(VECTOR)).mapInArrow(unpack, "starts binary, words binary, weights binary").rdd
    texts = packed.map(lambda r: tuple(np.frombuffer(part, kind) for part, kind in zip(r, ("<i8", "<i4", "<f8")))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(PASSES):
            means, costs[moving] = _moved(texts, centers[moving])
            far = np.sqrt(((means - centers[moving]) ** 2).sum(axis=2)).max(axis=1) > MOVED
            centers[moving] = means
            moving = moving[far]
            if not len(moving):
                break
    finally:
        texts.unpersist()
    return centers[costs.argmin()]


@dataclass(frozen=True)
class TopicModel:
    """Word weights and the topics' mean vectors; without any word to compare both are None."""

    weights: PipelineModel | None
    centers: np.ndarray | None

    @classmethod
    def fit(cls, docs: DataFrame, text_col: str = "text_clean", topics: int = TOPICS, restarts: int = RESTARTS,
            seed: int = 42) -> "TopicModel":
        """Fit on the distinct texts, each counted once; the cheapest of ``restarts`` groupings is kept."""
        texts = _with_words(docs.where(F.col(text_col).isNotNull()).select(text_col).distinct(), text_col)
        texts = texts.select(WORDS).persist(StorageLevel.MEMORY_AND_DISK)
        vectors = None
        try:
            vocabulary = _vocabulary(texts, max(1, -(-texts.count() // RARE)))
            if not vocabulary:
                return cls(None, None)
            counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=WORDS, outputCol=COUNTS)
            idf = IDF(inputCol=COUNTS, outputCol=WEIGHTS).fit(counter.transform(texts))
            weights = PipelineModel([counter, idf, Normalizer(inputCol=WEIGHTS, outputCol=VECTOR)])
            vectors = weights.transform(texts).select(VECTOR).where(_has_weight(VECTOR)).persist(StorageLevel.MEMORY_AND_DISK)
            if vectors.isEmpty():
                return cls(None, None)
            return cls(weights, _best_grouping(vectors, len(vocabulary), topics, restarts, seed))
        finally:
            texts.unpersist()
            if vectors is not None:
                vectors.unpersist()

    def assign(self, docs: DataFrame, text_col: str = "text_clean") -> DataFrame:
        """Add ``topic``, the same for equal texts; null for texts without a word of the vocabulary."""
        if self.centers is None:
            return docs.withColumn("topic", F.lit(None).cast("int"))
        table = _by_word(self.centers)

        def nearest(words: pa.Array, weights: pa.Array) -> pa.Array:
            filled = words.value_lengths().to_numpy(zero_copy_only=False) > 0
            topics = np.zeros(len(words), np.int32)
            found = [_distances(piece, *table).argmin(axis=1) for piece in _pieces(words.filter(pa.array(filled)), weights.filter(pa.array(filled)))]
            if found:
                topics[filled] = np.concatenate(found)
            return pa.array(topics)

        placed = self.weights.transform(_with_words(docs, text_col)).withColumn("topic", F.arrow_udf(nearest, "int")(*_parts(VECTOR)))
        return placed.select(*docs.columns, F.when(_has_weight(VECTOR), F.col("topic")).alias("topic"))

    def typical_words(self, count: int = 10) -> list[tuple[int, list[str]]]:
        """The words with the largest mean weight in each topic."""
        if self.centers is None:
            return []
        vocabulary = self.weights.stages[0].vocabulary
        return [(topic, [vocabulary[i] for i in (-center).argsort(kind="stable")[:count] if center[i] > 0])
                for topic, center in enumerate(self.centers)]


def _vocabulary(texts: DataFrame, least: int) -> list[str]:
    """The words found in at least ``least`` texts."""
    found = (texts.select(F.explode(F.array_distinct(WORDS)).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
             .where(F.col("texts") >= least).orderBy("word"))
    return [r["word"] for r in found.collect()]


def topic_summary(assigned: DataFrame, model: TopicModel, label_col: str = "prediction") -> DataFrame:
    """``topic, documents, label_shares, words`` per topic, from documents with their topic."""
    counts = assigned.where("topic IS NOT NULL").groupBy("topic", F.coalesce(label_col, F.lit("")).alias("label")).agg(F.count("*").alias("n"))
    topics = counts.groupBy("topic").agg(F.sum("n").alias("documents"), F.collect_list(F.struct("label", "n")).alias("labels"))
    words = assigned.sparkSession.createDataFrame(model.typical_words(), "topic int, words array<string>")
    shares = F.map_from_entries(F.transform("labels", lambda r: F.struct(r["label"], r["n"] / F.col("documents"))))
    return topics.join(words, "topic").select("topic", "documents", shares.alias("label_shares"), "words")

"""A quality classifier learnt from trusted positives and unlabelled text.

Labelled good documents are the positives; all other text is unlabelled, a mixture of good
and bad. With the share of good documents (the class prior) known, the risk of a classifier
on the hidden negatives is the unlabelled risk less the positives' part of it. That
difference is kept from falling below zero while it is minimised, which stops the
model from fitting noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.llm.texts import documents, each, hash_bucket, row_slices
from opinari.llm.traits import TRAITS, traits


def inputs(texts: list[str | None]) -> np.ndarray:
    """Model inputs of whole texts: a constant, the traits and their square roots."""
    values = traits([(x or "").encode() for x in texts])
    return np.column_stack([np.ones(len(values)), values, np.sqrt(values)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.05,
        decay: float = 1e-4) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk under the logistic loss (Adam steps).

    Without positives or unlabelled rows the weights score everything at the prior.
    """
    width = 2 * len(TRAITS) + 1
    weights = np.zeros(width)
    prior = min(0.99, max(0.01, prior))
    weights[0] = np.log(prior / (1 - prior))
    if not len(positive) or not len(unlabelled):
        return weights
    mean, square = np.zeros(width), np.zeros(width)
    for step in range(1, steps + 1):
        p, u = _sigmoid(positive @ weights), _sigmoid(unlabelled @ weights)
        # Loss of calling a row good: -log p; bad: -log(1 - p).
        hidden = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        of_hidden = unlabelled.T @ u / len(u) - prior * positive.T @ p / len(p)
        gradient = prior * positive.T @ (p - 1) / len(p) + of_hidden if hidden >= 0 else -of_hidden
        gradient += decay * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def learn(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> np.ndarray:
    """Fit on at most ``sample`` positives and ``sample`` unlabelled documents, picked by hash.

    The prior is the share of good documents among all labelled ones. ``docs`` and ``labels``
    should hold only rows that the model may learn from.
    """
    rated = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
    prior = rated.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    if prior is None:
        return fit(np.empty((0, 0)), np.empty((0, 0)), 0.5)
    good = rated.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    some = docs.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(sample)
    picked = good.withColumn("good", F.lit(True)).unionByName(some.withColumn("good", F.lit(False)))
    kind = "array<double>"

    def run(texts: pa.Array) -> pa.Array:
        return _by_slice(texts, lambda x: inputs(x).tolist(), pa.list_(pa.float64()))

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "good", F.arrow_udf(run, kind)("text").alias("x")).orderBy("doc_id", "good").collect())
    return fit(*(np.array([r["x"] for r in rows if r["good"] == which]) for which in (True, False)), prior)


def _by_slice(texts: pa.Array, function, kind: pa.DataType) -> pa.Array:
    parts = [pa.array(function(texts.slice(*cut).to_pylist()), kind) for cut in row_slices(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def quality(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is good; null counts as empty."""
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return each(arrays, lambda texts: _by_slice(texts, lambda x: _sigmoid(inputs(x) @ weights), pa.float64()))

    run.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double")(text)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the four fifths that are not held out."""
    docs = documents(spark, tables_dir).select("doc_id", "text").withColumn("held_out", hash_bucket("doc_id", 5) == 0)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(hash_bucket("doc_id", 5) != 0)
    weights = learn(docs.where("not held_out"), labels)
    return (docs.select("doc_id", "held_out", quality(F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))

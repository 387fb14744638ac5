"""Scoring jobs: micro-batches and tables of comments, bronze backfill, ad-hoc texts.

All of them clean the text the same way, score with the same model object and
emit the same eight-field prediction record, so batch and stream results agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.functions.text import clean_text, clean_text_adhoc
from opinari.functions.time import resolve_event_time
from opinari.operators.naive_bayes import SentimentModel
from opinari.operators.partitioning import spread
from opinari.operators.validation import require_text
from opinari.schemas import TEXT_SCORE
from opinari.sources.bronze import read_bronze
from opinari.sources.predictions import (
    prediction_id, prediction_record, read_predictions, replace_predictions,
)
from opinari.sources.tables import read_or_empty

DEFAULT_VERSION = "v1.0.0"


def _model(model: SentimentModel | None, model_path: str | None) -> SentimentModel:
    if model is not None:
        return model
    if model_path is None:
        raise ValueError("pass a model or a model_path")
    return SentimentModel.load(model_path)


def _cleaner(mode: str):
    if mode == "standard":
        return clean_text
    if mode == "adhoc":
        return clean_text_adhoc
    raise ValueError(f"unknown cleaning mode {mode!r}")


def classify_batch(batch: DataFrame, model: SentimentModel | None = None, model_path: str | None = None,
                   model_version: str = DEFAULT_VERSION, value_col: str = "value",
                   event_time_col: str | None = "ingested_at", now: Column | dt.datetime | None = None,
                   comment_id: Column | None = None, cleaning: str = "standard") -> DataFrame:
    """Score a frame of comment lines into prediction records, one per input row.

    ``ingested_at`` is the row's event time when it parses as ISO-8601, else the
    run's clock (``now``). ``comment_id`` defaults to ``monotonically_increasing_id``,
    unique within the frame.
    """
    m = _model(model, model_path)
    has_time = event_time_col is not None and event_time_col in batch.columns
    staged = spread(batch).select(
        (comment_id if comment_id is not None else F.monotonically_increasing_id()).alias("comment_id"),
        F.col(value_col).alias("text_original"),
        _cleaner(cleaning)(value_col).alias("text_clean"),
        resolve_event_time(event_time_col if has_time else None, now).alias("ingested_at"),
    )
    return prediction_record(m.score(staged, "text_clean"), model_version)


def score_bronze(bronze: DataFrame, model: SentimentModel, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Prediction records for bronze rows, keeping their ids and times (nulls kept)."""
    staged = spread(bronze).select(F.col("id").alias("comment_id"), F.col("texto").alias("text_original"),
                           clean_text("texto").alias("text_clean"), "ingested_at")
    return prediction_record(model.score(staged, "text_clean"), model_version)


def backfill_predictions(spark: SparkSession, bronze_path: str, table_root: str,
                         model: SentimentModel | None = None, model_path: str | None = None,
                         model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Rescore all of bronze and replace the whole prediction table with the result.

    The table then holds batch 0 only: every earlier row, streamed ones included,
    is gone. Returns the eight-field records as read back from the table.
    """
    return _replace_all(score_bronze(read_bronze(spark, bronze_path), _model(model, model_path), model_version), table_root)


def _replace_all(records: DataFrame, table_root: str) -> DataFrame:
    rows = records.withColumns({"batch_seq": F.lit(0).cast("long"),
                                "id": prediction_id(F.lit(0), F.col("comment_id"))})
    replace_predictions(rows, table_root)
    return read_predictions(records.sparkSession, table_root).select(*records.columns)


def _stored_scores(spark: SparkSession, scores_root: str, model_version: str) -> DataFrame:
    return read_or_empty(spark, scores_root, TEXT_SCORE).where(F.col("model_version") == F.lit(model_version))


def backfill_reusing_scores(bronze: DataFrame, table_root: str, scores_root: str, model: SentimentModel | None = None,
                            model_path: str | None = None, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Replace the prediction table as :func:`backfill_predictions` does, scoring only texts not scored before.

    ``scores_root`` keeps one score per cleaned text and model version, so a version must name one model
    for good. A null text shares the score of the empty one. The scores are joined by the text's hash, where
    adaptive execution splits a text that very many comments share. One job writes the scores at a time.
    """
    spark = bronze.sparkSession
    comments = bronze.select(F.col("id").alias("comment_id"), F.col("texto").alias("text_original"),
                             clean_text("texto").alias("text_clean"), "ingested_at")
    text = F.coalesce("text_clean", F.lit(""))
    keyed = comments.withColumn("text_key", F.sha2(text, 256))
    unseen = (keyed.select("text_key", text.alias("text_clean")).distinct()
              .join(_stored_scores(spark, scores_root, model_version), "text_key", "left_anti"))
    scored = _model(model, model_path).score(unseen, "text_clean").withColumn("model_version", F.lit(model_version))
    scored.select(*TEXT_SCORE.fieldNames()).write.mode("append").partitionBy("model_version").parquet(scores_root)
    scores = _stored_scores(spark, scores_root, model_version).drop("model_version")
    return _replace_all(prediction_record(keyed.join(scores, "text_key"), model_version), table_root)


def predict_texts(requests: DataFrame, model: SentimentModel | None = None, model_path: str | None = None,
                  text_col: str = "text", id_col: str = "request_id",
                  cleaning: str = "standard") -> tuple[DataFrame, DataFrame]:
    """Score submitted texts; returns (scored, rejects). Nothing is stored.

    Texts are stripped of Unicode white space at both ends; null or blank texts go
    to the rejects with their id and reason. Every other request gives one row of
    ``request_id, prediction, confidence, probabilities``. ``cleaning="adhoc"`` uses
    the delete-then-lower-case cleaning that keeps white-space runs.
    """
    m = _model(model, model_path)
    accepted, rejected = require_text(spread(requests), text_col, strip=True, out_col="_stripped")
    staged = accepted.select(id_col, _cleaner(cleaning)("_stripped").alias("text_clean"))
    scored = m.score(staged, "text_clean").select(id_col, "prediction", "confidence", "probabilities")
    return scored, rejected.select(id_col, "reason")

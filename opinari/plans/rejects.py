"""Rejected inputs of the training and scoring jobs, with the reason, for the people who sent them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinari.operators.validation import require_text, split_by_status, validate_labels


def rejected_inputs(records: DataFrame, requests: DataFrame, strict: bool = False) -> DataFrame:
    """``source, row_ref, reason, content`` of every labelled comment and submitted text that is rejected.

    Comments are rejected for a missing or unknown label, which is then the content; texts for
    being null or blank. In strict mode the first rejected label fails the job.
    """
    _, labels = split_by_status(validate_labels(records, strict=strict))
    _, texts = require_text(requests)
    return (labels.select(F.lit("raw_comments").alias("source"), F.concat_ws("#", "source_file", "record_no").alias("row_ref"),
                          F.col("status").alias("reason"), F.col("etiqueta").alias("content"))
            .unionByName(texts.select(F.lit("predict_requests").alias("source"), F.col("request_id").cast("string").alias("row_ref"),
                                      "reason", F.col("text").alias("content"))))

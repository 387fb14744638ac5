"""JSON export of stored predictions, one document per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinari.functions.time import iso_timestamp_string
from opinari.sources.predictions import default_missing


def predictions_json(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, json``: each record in the listing's shape, missing fields defaulted.

    ``ingested_at`` is UTC ``YYYY-MM-DDTHH:MM:SS`` with ``.ffffff`` only when the
    microseconds are not zero, or JSON null. Non-ASCII text is kept.
    """
    d = default_missing(docs)
    body = F.struct(
        F.col(id_col).alias("id"), "comment_id", "text_original", "text_clean", "prediction",
        "confidence", "probabilities", iso_timestamp_string("ingested_at").alias("ingested_at"),
        "model_version")
    return d.select(F.col(id_col).alias("doc_id"),
                    F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(exported: DataFrame, path: str) -> None:
    """Write the ``json`` column as JSON-lines text files, replacing earlier output."""
    exported.select("json").write.mode("overwrite").text(path)

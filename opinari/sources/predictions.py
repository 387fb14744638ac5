"""The stored prediction table and the exported prediction documents.

Layout: ``<root>/batch_seq=N/part-*.parquet``. Every write names the batches it
holds, and each of those batches is replaced whole (dynamic partition overwrite),
so a retried or repeated batch never adds copies and other batches are untouched.
A bulk rescoring is batch 0; stream micro-batches follow. Plain Parquet has no
transactions: a reader that lists the folder while a batch is being replaced can
see that batch missing or partly written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinari.functions.time import parse_event_time
from opinari.schemas import PREDICTION, PREDICTION_DOC, PREDICTION_TABLE

STRING_FIELDS = ("text_original", "text_clean", "prediction", "model_version")


def write_prediction_batches(df: DataFrame, root: str) -> None:
    """Write rows that carry ``batch_seq``; each batch present replaces its earlier rows."""
    (df.select(*PREDICTION_TABLE.fieldNames())
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_seq")
       .parquet(root))


def replace_predictions(df: DataFrame, root: str) -> None:
    """Replace the whole table (every batch, streamed ones included) with ``df``."""
    (df.select(*PREDICTION_TABLE.fieldNames())
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy("batch_seq")
       .parquet(root))


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PREDICTION_TABLE).parquet(root)


def read_prediction_docs(spark: SparkSession, path: str, time_as_text: bool = False) -> DataFrame:
    """Exported prediction documents, read with their declared schema.

    With ``time_as_text`` the export stores ``ingested_at`` as ISO-8601 text; it is
    parsed (no zone means UTC) and unparseable values become null.
    """
    if not time_as_text:
        return spark.read.schema(PREDICTION_DOC).parquet(path)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "ingested_at" else f
                                for f in PREDICTION_DOC.fields])
    docs = spark.read.schema(text_schema).parquet(path)
    return docs.withColumn("ingested_at", parse_event_time("ingested_at"))


def default_missing(df: DataFrame) -> DataFrame:
    """Fill missing fields: ``comment_id`` 0, strings empty, ``confidence`` 0.0, no probabilities.

    Values are widened to double. ``ingested_at`` is kept as it is (null stays null).
    """
    empty_map = F.create_map().cast(T.MapType(T.StringType(), T.DoubleType()))
    out = {
        "comment_id": F.coalesce(F.col("comment_id"), F.lit(0).cast("long")),
        "confidence": F.coalesce(F.col("confidence").cast("double"), F.lit(0.0)),
        "probabilities": F.coalesce(
            F.col("probabilities").cast(T.MapType(T.StringType(), T.DoubleType())), empty_map),
    }
    for name in STRING_FIELDS:
        out[name] = F.coalesce(F.col(name), F.lit(""))
    return df.withColumns(out)


def prediction_record(scored: DataFrame, model_version: str | Column = "v1.0.0") -> DataFrame:
    """Project scored rows to the eight stored fields and stamp the model version."""
    version = F.lit(model_version) if isinstance(model_version, str) else model_version
    return scored.select(
        F.col("comment_id").cast("long"),
        F.col("text_original").cast("string"),
        F.col("text_clean").cast("string"),
        F.col("prediction").cast("string"),
        F.col("confidence").cast("double"),
        F.col("probabilities").cast(PREDICTION["probabilities"].dataType),
        F.col("ingested_at").cast("timestamp"),
        version.alias("model_version"),
    )


def prediction_id(batch_seq: Column, comment_id: Column) -> Column:
    """Ordered string id: zero-padded batch then zero-padded position (sorts as numbers)."""
    return F.format_string("%012d-%019d", batch_seq, comment_id)

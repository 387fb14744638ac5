"""Find micro-batches that a retry stored twice, and take the later copies out of the stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinari.operators.row_ids import assign_sorted_positions
from opinari.sources.prediction_store import PredictionStore

# A document id is 8 hex digits of write time in seconds, 10 of writer and 6 of counter.
_TIME, _WRITER, _BATCH = (1, 8), (9, 10), (1, 18)
RETRY_SECONDS = 60


def retried_batches(docs: DataFrame) -> DataFrame:
    """``batch`` (first 18 characters of the ids) of every copy of a batch its writer stored up to a minute before.

    Copies hold as many documents with the same texts in the same order. A batch's texts are
    compared by two sums of hashes over text and place, so that no task gathers a large batch.
    """
    batch = F.substring("doc_id", *_BATCH).alias("batch")
    placed = assign_sorted_positions(docs.select("doc_id", "text_original"), ["doc_id"], "at").select(batch, "at", "text_original")
    first = placed.groupBy("batch").agg(F.min("at").alias("first"))
    keyed = placed.join(first, "batch").withColumn("place", F.col("at") - F.col("first"))
    text = (F.col("text_original").isNull(), F.col("text_original"))
    same = keyed.groupBy("batch").agg(F.count("*").alias("documents"), F.bit_xor(F.xxhash64("place", *text)).alias("one"),
                                      F.bit_xor(F.xxhash64(F.lit("again"), *text, "place")).alias("other"))
    second = F.conv(F.substring("batch", *_TIME), 16, 10).cast("long")
    before = Window.partitionBy(F.substring("batch", *_WRITER), "documents", "one", "other").orderBy("second")
    return (same.withColumn("second", second).withColumn("earlier", F.lag("second").over(before))
            .where(F.col("second") - F.col("earlier") <= RETRY_SECONDS).select("batch"))


def remove_retried_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Store the documents under ``root``, delete the copies and correct the stored daily counts.

    Returns ``day, prediction, stored, removed, kept``: documents before the repair, in copies, and left.
    """
    store = PredictionStore(spark, root, "batch", T.StringType())
    store.write(docs.withColumnRenamed("doc_id", "id").withColumn("batch", F.substring("id", *_BATCH)))
    copies = retried_batches(docs).checkpoint()
    before = store.daily_label_counts().withColumnRenamed("count", "stored").checkpoint()
    store.remove(copies)
    after = store.daily_label_counts().withColumnRenamed("count", "kept")
    kept = F.coalesce("kept", F.lit(0).cast("long"))
    same = before["day"].eqNullSafe(after["day"]) & before["prediction"].eqNullSafe(after["prediction"])
    return before.join(after, same, "left").select(before["day"], before["prediction"], "stored", (F.col("stored") - kept).alias("removed"), kept.alias("kept"))

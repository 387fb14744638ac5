"""The accuracy of streamed scoring per day, kept up to date as people review lines hours to days later.

Lines and reviews are two streams, aggregated by line. The state of a line is its first delivery with
the label predicted for it, and its latest valid review, whichever of them came first. A micro-batch
writes how the reviewed lines that it touched stand now to a partition of its own, which a retry
replaces. The report takes the newest standing of every reviewed line, so figures already reported
are corrected and a restart neither loses nor repeats any. It never reads lines or reviews again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opinari.functions.labels import VALID_SENTIMENTS
from opinari.functions.text import clean_text
from opinari.functions.time import utc_date
from opinari.operators.naive_bayes import SentimentModel

STANDINGS = "line_id long, day date, label string, predicted string, batch_id long"


def predicted_lines(lines: DataFrame, model: SentimentModel) -> DataFrame:
    """Delivered lines as events: when and in which file each arrived, and the label predicted for it."""
    scored = model.score(lines.where("line_id is not null").select("line_id", "landing_file", "arrived_at", clean_text("value").alias("text_clean")))
    return scored.select("line_id", F.unix_micros("arrived_at").alias("arrived"), F.col("landing_file").alias("file"), utc_date("arrived_at").alias("day"),
                         F.lower("prediction").alias("predicted"), *(F.lit(None).cast(kind).alias(name) for name, kind in (
                             ("reviewed", "long"), ("review", "long"), ("label", "string"))))


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a valid label, lower-cased but not trimmed, as events of the same form."""
    label = F.lower("label")
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("arrived", "long"), ("file", "string"), ("day", "date"), ("predicted", "string"))]
    return reviews.where(F.col("line_id").isNotNull() & label.isin(list(VALID_SENTIMENTS))).select(
        "line_id", *none, F.unix_micros("reviewed_at").alias("reviewed"), F.col("review_id").alias("review"), label.alias("label"))


def standings(events: DataFrame) -> DataFrame:
    """Streaming aggregate per line: day and prediction of its first delivery, label of its latest review."""
    delivery = F.when(F.col("arrived").isNotNull(), F.struct("arrived", "file"))
    review = F.when(F.col("reviewed").isNotNull(), F.struct("reviewed", "review"))
    return events.groupBy("line_id").agg(F.min_by(F.struct("day", "predicted"), delivery).alias("first"), F.max_by("label", review).alias("label"))


def start_accuracy(lines: DataFrame, reviews: DataFrame, model: SentimentModel, out_path: str, checkpoint_dir: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Follow streams of lines and reviews and write how reviewed lines stand to ``out_path``.

    The state grows with the number of lines, so the streams' session should keep it in RocksDB, as
    ``opinari.session.build_session`` arranges.
    """
    def write(touched: DataFrame, batch_id: int) -> None:
        (touched.where("first is not null and label is not null").select("line_id", "first.day", "label", "first.predicted")
            .repartition("line_id").withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_path))

    events = predicted_lines(lines, model).unionByName(valid_reviews(reviews))
    return (standings(events).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def daily_accuracy(spark: SparkSession, out_path: str) -> DataFrame:
    """``day, reviewed, correct, accuracy, f1_score`` per UTC day of first delivery with reviewed lines.

    ``f1_score`` is F1 per class, weighted by the lines reviewed as that class.
    """
    newest = F.max_by(F.struct("day", "label", "predicted"), "batch_id").alias("newest")
    lines = spark.read.schema(STANDINGS).parquet(out_path).groupBy("line_id").agg(newest).select("newest.*")
    cells = lines.groupBy("day", "label", "predicted").agg(F.count("*").alias("lines"))
    right = F.col("label") == F.col("predicted")
    support, guessed = (F.sum("lines").over(Window.partitionBy("day", name)) for name in ("label", "predicted"))
    # Where label and prediction agree, both sums are about the same class.
    cells = cells.withColumns({"correct": F.when(right, F.col("lines")).otherwise(0),
                               "weighted": F.when(right, 2 * F.col("lines") * support / (support + guessed)).otherwise(0.0)})
    return cells.groupBy("day").agg(F.sum("lines").alias("reviewed"), F.sum("correct").alias("correct"),
                                    (F.sum("correct") / F.sum("lines")).alias("accuracy"), (F.sum("weighted") / F.sum("lines")).alias("f1_score"))

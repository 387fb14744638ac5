"""Continuously maintained prediction counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opinari.functions.time import PLAIN_DATETIME, parse_event_time, utc_date


def daily_counts_stream(docs: DataFrame) -> DataFrame:
    """Streaming ``day, prediction, count`` per UTC day and stored label.

    No watermark: a late document still counts in its own day. The state holds
    one counter per (day, label), which grows with days, not with documents.
    """
    return (docs.groupBy(utc_date("ingested_at").alias("day"), F.col("prediction"))
                .agg(F.count(F.lit(1)).alias("count")))


def start_daily_stats(docs: DataFrame, table_path: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table_path`` equal to the per-day, per-label counts of all documents so far.

    Complete mode hands every micro-batch the whole (small) result, which replaces
    the table; aggregate state lives in the checkpoint, so a restart neither loses
    nor double-counts a document.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(table_path)

    return (daily_counts_stream(docs).writeStream.outputMode("complete")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start())


def on_time(lines: DataFrame, allowed: str = "10 minutes", event_time: str = "event_time",
            arrived: str = "arrived_at") -> DataFrame:
    """Drop lines whose event time lies more than ``allowed`` before their arrival.

    Each line is judged by its own two times, so the batch it comes in does not matter.
    """
    late = F.col(event_time) < F.col(arrived) - F.expr(f"interval {allowed}")
    return lines.where(~F.coalesce(late, F.lit(False)))


def windowed_label_counts(scored: DataFrame, event_time: str = "event_time", window: str = "10 minutes") -> DataFrame:
    """Streaming counts per label in tumbling event-time windows; the state holds one counter per window and label."""
    return (scored.groupBy(F.window(event_time, window).alias("w"), F.col("prediction"))
                  .agg(F.count(F.lit(1)).alias("count"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "prediction", "count"))


def line_event_time(lines: DataFrame, ts_col: str = "ingested_at", fallback_col: str | None = "arrived_at") -> DataFrame:
    """Add ``event_time``: the line's own time when written plainly and valid, else its arrival (or processing) time."""
    fallback = F.col(fallback_col) if fallback_col and fallback_col in lines.columns else F.current_timestamp()
    return lines.withColumn("event_time", F.coalesce(parse_event_time(ts_col, PLAIN_DATETIME), fallback))


def start_window_stats(scored: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict | None = None,
                       window: str = "10 minutes") -> StreamingQuery:
    """Write the counts that each micro-batch changed; :func:`read_window_stats` gives the current ones.

    Every batch has its own partition, which a retry replaces.
    """
    def write(changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(out_path))

    return (windowed_label_counts(scored, "event_time", window).writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start())


WINDOW_STATS = "window_start timestamp, window_end timestamp, prediction string, count long"


def read_window_stats(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest count of every window and label, open windows included (counts only grow)."""
    written = spark.read.schema(WINDOW_STATS + ", batch_id long").parquet(out_path)
    return written.groupBy("window_start", "window_end", "prediction").agg(F.max("count").alias("count"))


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)

"""Exactly-once pass-through of landed lines per line id.

Delivery repeats lines within a file and replays whole files later. A streaming
aggregation keyed by ``line_id`` keeps, per id, its earliest copy (smallest arrival
time, then file name) and the first and last micro-batch times that touched it.
Each micro-batch hands ``foreachBatch`` the ids it touched; an id is new exactly
when its first and last batch times are this batch's time, and only new ids are
written. Later copies, however far apart they arrive, only touch the state.

The batch time comes from the offset log, so a retried batch sees the same time
and rewrites the same rows into its own ``batch_id`` partition (dynamic
overwrite): nothing is emitted twice across retries or restarts. State lives in
the checkpoint and grows with the number of distinct ids; use the RocksDB state
store provider for large streams. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LINE_SCHEMA = "line_id long, landing_file string, arrived_at timestamp, value string, ingested_at string"
COLUMNS = ["line_id", "landing_file", "arrived_at", "value", "ingested_at"]


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Streaming aggregate per ``line_id``: earliest copy plus first/last batch time."""
    # Copies within one file are identical, so any of them will do. A shorter key keeps the
    # text out of it, which the state would otherwise hold twice.
    order = F.struct("arrived_at", "landing_file")
    earliest = F.min_by(F.struct("landing_file", "arrived_at", "value", "ingested_at"), order)
    timed = lines.withColumn("_batch_time", F.current_timestamp())
    return timed.groupBy("line_id").agg(earliest.alias("first"), F.min("_batch_time").alias("first_seen"),
                                        F.max("_batch_time").alias("last_seen"))


def new_lines(touched: DataFrame) -> DataFrame:
    """Rows of ids seen for the first time in this micro-batch."""
    return (touched.filter(F.col("first_seen") == F.col("last_seen"))
                   .select("line_id", "first.landing_file", "first.arrived_at", "first.value", "first.ingested_at"))


def start_dedup_lines(lines: DataFrame, out_path: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Write every line id once, as its first delivery, to ``out_path`` (partitioned by batch)."""
    def write(touched: DataFrame, batch_id: int) -> None:
        (new_lines(touched).withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(out_path))

    return (first_deliveries(lines).writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start())


def read_deduplicated(spark, out_path: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA + ", batch_id long").parquet(out_path).select(*COLUMNS)

"""Partition helpers for CPU-heavy text work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin when a batch input has fewer partitions than task slots.

    Cleaning, tokenising and scoring cost far more than a shuffle of the input, and
    a scan can come back as very few partitions (a Parquet file with one row group
    is one task). Inputs that already have enough partitions, and streaming
    frames, are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)

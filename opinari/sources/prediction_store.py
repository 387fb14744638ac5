"""Predictions stored by day, together with their daily counts.

Counts are kept for each batch, so a batch that is replaced or removed takes its share of the
counts with it, and reports add up a few small rows instead of reading the predictions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinari.functions.time import utc_date
from opinari.schemas import PREDICTION_TABLE
from opinari.sources.day_table import DAY, DayTable

_DAY_FIELD = T.StructField(DAY, T.DateType())


class PredictionStore:
    """The tables ``<root>/rows`` and ``<root>/counts``; ``batch`` may be of any type that sorts."""

    def __init__(self, spark: SparkSession, root: str, batch: str = "batch_seq", batch_type: T.DataType = T.LongType()):
        key = T.StructField(batch, batch_type)
        stored = [f for f in PREDICTION_TABLE if f.name != "batch_seq"]
        self.batch = batch
        self.rows = DayTable(spark, f"{root}/rows", T.StructType([*stored, key, _DAY_FIELD]), batch)
        self.counts = DayTable(spark, f"{root}/counts", T.StructType([
            T.StructField("prediction", T.StringType()), T.StructField("count", T.LongType()), key, _DAY_FIELD]), batch, ("prediction",))

    def write(self, rows: DataFrame) -> None:
        """Store batches, each of which replaces its earlier rows and counts; the day is that of ``ingested_at``."""
        rows = rows.withColumn(DAY, utc_date("ingested_at"))
        self.rows.write(rows)
        self.counts.write(rows.groupBy(self.batch, DAY, "prediction").agg(F.count("*").alias("count")))

    def remove(self, batches: DataFrame) -> None:
        self.rows.remove(batches)
        self.counts.remove(batches)

    def compact(self, before: dt.date | None = None) -> None:
        self.rows.compact(before=before)
        self.counts.compact(before=before)

    def daily_label_counts(self) -> DataFrame:
        """``day, prediction, count``, equal to counting the stored rows."""
        return self.counts.rows().groupBy(F.col(DAY).alias("day"), "prediction").agg(F.sum("count").alias("count"))

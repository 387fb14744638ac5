"""Reports over the live prediction table, the one that backfills and streams write.

Each function takes the session and the table's folder, so the results of a stream can
be listed and counted while it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.operators import aggregates, export, paging
from opinari.sources.predictions import default_missing, read_predictions


def stored(spark: SparkSession, table_root: str) -> DataFrame:
    """The table's rows, their id named ``doc_id`` as in exported documents."""
    return read_predictions(spark, table_root).withColumnRenamed("id", "doc_id").drop("batch_seq")


def _batches(spark: SparkSession, table_root: str) -> list[int]:
    """The table's batches, newest first, from the list of its files, none of which is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_root)
    return [r[0] for r in files.select(F.col("batch_seq").cast("long").alias("seq")).distinct().orderBy(F.desc("seq")).collect()]


def list_predictions(spark: SparkSession, table_root: str, sentiment: str | None = None, start_date=None,
                     end_date=None, limit: int | None = 100, cursor: str | None = None) -> DataFrame:
    """The newest page of predictions (filters optional) with its next cursor.

    Ids rise with their batch, so batches are read from the newest (or the cursor's) on, eight
    times as many at each try, until the page is full. A first page of a large table reads its last batches only.
    """
    batches, tried = _batches(spark, table_root), 1
    if cursor and (newest := cursor.split("-")[0]).isdigit():
        batches = [seq for seq in batches if seq <= int(newest)]
    while True:
        recent = read_predictions(spark, table_root).where(F.col("batch_seq").isin(batches[:tried]) if tried < len(batches) else F.lit(True))
        page = paging.list_page(recent.withColumnRenamed("id", "doc_id").drop("batch_seq"), sentiment, start_date, end_date, limit, cursor)
        if tried >= len(batches) or page.count() >= paging.effective_limit(limit):
            return default_missing(page)
        tried *= 8


def prediction_stats(spark: SparkSession, table_root: str, start_date=None, end_date=None) -> DataFrame:
    """Label distribution and daily trend from one scan."""
    return aggregates.prediction_stats(stored(spark, table_root), start_date, end_date)


def word_frequencies(spark: SparkSession, table_root: str) -> DataFrame:
    """Word counts of the cleaned texts per predicted label."""
    return aggregates.word_frequencies(stored(spark, table_root))


def top_words(spark: SparkSession, table_root: str, sentiment: str = "positivo", top_n: int = 50) -> DataFrame:
    """Word-cloud counts for one label."""
    return aggregates.top_words(stored(spark, table_root), sentiment, top_n)


def predictions_json(spark: SparkSession, table_root: str) -> DataFrame:
    """Every prediction as one JSON document (``doc_id, json``)."""
    return export.predictions_json(stored(spark, table_root))


def dashboard(spark: SparkSession, table_root: str) -> DataFrame:
    """``kind, prediction, word, count``: rows per label (``distribution``) and words per label (``word``)."""
    labels = stored(spark, table_root).groupBy("prediction").agg(F.count("*").alias("count"))
    columns = ["kind", "prediction", "word", "count"]
    return (labels.withColumns({"kind": F.lit("distribution"), "word": F.lit(None).cast("string")}).select(columns)
            .unionByName(word_frequencies(spark, table_root).withColumn("kind", F.lit("word")).select(columns)))


def refresh_dashboard(spark: SparkSession, table_root: str, out: str, newest: int = 50) -> DataFrame:
    """Write all that the dashboard shows under ``out`` and return its counts.

    ``counts`` holds rows and words per label, ``days`` the predictions per UTC day and ``latest`` the newest ones.
    """
    dashboard(spark, table_root).write.mode("overwrite").parquet(f"{out}/counts")
    aggregates.daily_trend(stored(spark, table_root)).write.mode("overwrite").parquet(f"{out}/days")
    list_predictions(spark, table_root, limit=newest).write.mode("overwrite").parquet(f"{out}/latest")
    return spark.read.parquet(f"{out}/counts")

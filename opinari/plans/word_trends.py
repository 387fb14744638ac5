"""Words per day and predicted label, stored once, and what they tell about any span of days.

Counts of single days add up, so a word cloud of a month or the words that rose in a week come
from the stored counts; texts are read once, when their day is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinari.functions.time import as_date, utc_date
from opinari.operators.aggregates import word_cloud_word, words

LEAST, TOP = 5, 20


def daily_word_counts(docs: DataFrame) -> DataFrame:
    """``day, prediction, word, count`` of the words a filtered word cloud counts; documents without a time are left out."""
    days = docs.where("ingested_at is not null").select(utc_date("ingested_at").alias("day"), "prediction", "text_clean")
    found = words(days, "text_clean", ("day", "prediction")).where(word_cloud_word(F.col("word")))
    return found.groupBy("day", "prediction", "word").agg(F.count("*").alias("count"))


def read_daily_word_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("prediction string, word string, count long, day date").parquet(path)


def top_words(counts: DataFrame, sentiment: str, start_date=None, end_date=None, top_n: int = 50) -> DataFrame:
    """The ``top_n`` words of one label between two days (both included, both optional), ties by word."""
    chosen = counts.where(F.col("prediction") == sentiment)
    if start_date:
        chosen = chosen.where(F.col("day") >= F.lit(as_date(start_date)))
    if end_date:
        chosen = chosen.where(F.col("day") <= F.lit(as_date(end_date)))
    return chosen.groupBy("word").agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "word").limit(top_n)


def trending_words(counts: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """Per week and label the ``top`` words whose share rose most against all earlier weeks.

    ``week, prediction, rank, word, count, earlier_count, score``. The score is the log-likelihood
    ratio of a word's share in the week and before. Words need ``least`` occurrences in the week.
    """
    weekly = counts.groupBy(F.to_date(F.date_trunc("week", "day")).alias("week"), "prediction", "word").agg(F.sum("count").alias("count"))
    # A word has at most one row a week, a label one total a week.
    before = Window.partitionBy("prediction", "word").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    totals = weekly.groupBy("week", "prediction").agg(F.sum("count").alias("all"))
    earlier = Window.partitionBy("prediction").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("all_earlier", F.sum("all").over(earlier)).withColumnsRenamed({"week": "of_week", "prediction": "of"})
    rows = (weekly.withColumn("earlier_count", F.coalesce(F.sum("count").over(before), F.lit(0)))
            .join(totals, (F.col("week") == F.col("of_week")) & F.col("prediction").eqNullSafe(F.col("of"))))
    share = (F.col("count") + F.col("earlier_count")) / (F.col("all") + F.col("all_earlier"))

    def part(count: str, total: str):
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / (F.col(total) * share))).otherwise(0.0)

    risen = rows.where((F.col("count") >= least) & (F.col("all_earlier") > 0)
                       & (F.col("count") * F.col("all_earlier") > F.col("earlier_count") * F.col("all")))
    scored = risen.withColumn("score", 2 * (part("count", "all") + part("earlier_count", "all_earlier")))
    order = Window.partitionBy("week", "prediction").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("week", "prediction", "rank", "word", "count", "earlier_count", "score"))

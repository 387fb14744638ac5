"""Bounded-memory frequent-item summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinari.functions.text import split_words


def approx_top_words(df: DataFrame, text_col: str = "text_clean", k: int = 100, tracked: int = 10_000) -> DataFrame:
    """Up to ``k`` frequent words with estimated counts (empty words dropped), in one pass.

    The summary tracks ``tracked`` words; its error is at most about ``3 / tracked`` of all words.
    """
    words = df.select(F.explode(split_words(text_col)).alias("word")).where("word != ''")
    top = words.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("top")).select(F.col("top.item").alias("word"), F.col("top.count").alias("count"))

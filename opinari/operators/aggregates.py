"""Aggregates over stored predictions: distribution, trend, daily series and words.

Every aggregate is a hash aggregate with a map-side partial step, so a label or
word that holds a large share of all rows is pre-counted in each task before the
shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinari.functions.text import split_words
from opinari.functions.time import day_range_filter, day_string, parse_event_time, utc_date
from opinari.operators.features import stop_words

DISTRIBUTION, TREND = "distribution", "trend"


def in_day_range(df: DataFrame, start_date: dt.date | str | None = None,
                 end_date: dt.date | str | None = None, ts_col: str = "ingested_at") -> DataFrame:
    if start_date in (None, "") and end_date in (None, ""):
        return df
    return df.filter(day_range_filter(ts_col, start_date, end_date))


def label_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    """``label, count`` per true label (the strata of a stratified split)."""
    return df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("count"))


def prediction_stats(df: DataFrame, start_date=None, end_date=None, pred_col: str = "prediction",
                     ts_col: str = "ingested_at") -> DataFrame:
    """Counts per predicted label and per UTC day, from one scan (grouping sets).

    Output ``kind, key, count``: ``distribution`` rows keyed by the stored label,
    ``trend`` rows keyed by ``YYYY-MM-DD``. A null label or time forms its own
    group with a null key. Both kinds total the passing rows.
    """
    rows = in_day_range(df, start_date, end_date, ts_col).select(
        F.col(pred_col).alias("_label"), day_string(ts_col).alias("_day"))
    grouped = rows.groupingSets([[F.col("_label")], [F.col("_day")]], "_label", "_day").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid"))
    # grouping_id is 1 when _day is aggregated away (the label set), 2 for the day set.
    return grouped.select(
        F.when(F.col("_gid") == 1, F.lit(DISTRIBUTION)).otherwise(F.lit(TREND)).alias("kind"),
        F.when(F.col("_gid") == 1, F.col("_label")).otherwise(F.col("_day")).alias("key"),
        F.col("count").cast("long"))


def label_distribution(df: DataFrame, start_date=None, end_date=None, pred_col: str = "prediction",
                       ts_col: str = "ingested_at") -> DataFrame:
    """``prediction, count`` per stored label; labels with no rows are absent."""
    return (in_day_range(df, start_date, end_date, ts_col)
            .groupBy(pred_col).agg(F.count(F.lit(1)).alias("count")))


def daily_trend(df: DataFrame, start_date=None, end_date=None, ts_col: str = "ingested_at") -> DataFrame:
    """``date, count`` per UTC day over all labels, ascending; empty days are absent."""
    return (in_day_range(df, start_date, end_date, ts_col)
            .groupBy(day_string(ts_col).alias("date")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy("date"))


def daily_label_counts(df: DataFrame, start_date=None, end_date=None, pred_col: str = "prediction",
                       ts_col: str = "ingested_at") -> DataFrame:
    """``day, prediction, count`` per UTC day and stored label (nulls form their own groups)."""
    return (in_day_range(df, start_date, end_date, ts_col)
            .groupBy(utc_date(ts_col).alias("day"), F.col(pred_col).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("count")))


def daily_label_share(df: DataFrame, start_date=None, end_date=None, days: int = 7,
                      pred_col: str = "prediction", ts_col: str = "ingested_at") -> DataFrame:
    """Per UTC day and label: count, share of the day, and share over the trailing ``days`` days.

    ``share_7d`` (for the default seven days) is the label's count over the days
    ``day - days + 1 .. day`` divided by all counts over those days, so short-term
    noise is smoothed. Rows without an ingest time have no day and are left out.
    Windows run over the (day, label) counts, which are tiny whatever the data size.
    """
    daily = daily_label_counts(df.filter(F.col(ts_col).isNotNull()), start_date, end_date, pred_col, ts_col)
    day_no = F.unix_date("day")
    frame = (-(days - 1), 0)
    # One scan: every window runs over the (day, label) counts. The trailing total of
    # all labels is a range window over all those rows, so no join back is needed.
    day_total = F.sum("count").over(Window.partitionBy("day"))
    label_trailing = F.sum("count").over(Window.partitionBy("prediction").orderBy(day_no).rangeBetween(*frame))
    all_trailing = F.sum("count").over(Window.orderBy(day_no).rangeBetween(*frame))
    return daily.select("day", "prediction", "count", (F.col("count") / day_total).alias("share"),
                        (label_trailing / all_trailing).alias(f"share_{days}d"))


def model_version_summary(df: DataFrame, version_col: str = "model_version", pred_col: str = "prediction",
                          conf_col: str = "confidence") -> DataFrame:
    """Per model version and stored label: count, share of the version's rows, mean confidence.

    Compares what two model versions predict on live traffic. Null version and
    null label form their own groups; the mean ignores missing confidences.
    """
    counts = (df.groupBy(F.col(version_col).alias("model_version"), F.col(pred_col).alias("prediction"))
                .agg(F.count(F.lit(1)).alias("count"),
                     F.avg(F.col(conf_col).cast("double")).alias("mean_confidence")))
    version_total = F.sum("count").over(Window.partitionBy("model_version"))
    return counts.select("model_version", "prediction", "count",
                         (F.col("count") / version_total).alias("share"), "mean_confidence")


def late_lines_daily(lines: DataFrame, watermark_seconds: int = 600, arrival_col: str = "arrived_at",
                     event_col: str = "ingested_at") -> DataFrame:
    """Per UTC arrival day: lines, lines with a valid event time, late, early and the worst delay.

    ``late`` counts lines whose event time is more than ``watermark_seconds`` before
    their arrival (what a watermark of that size would drop at the latest), ``early``
    those stamped after their arrival. Event times must be ISO-8601 (else untimed).
    """
    event = parse_event_time(event_col)
    lag = F.unix_micros(F.col(arrival_col)) - F.unix_micros(event)
    return (lines.groupBy(utc_date(arrival_col).alias("day"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count(event).alias("timed"),
                      F.count_if(lag > F.lit(watermark_seconds * 1_000_000)).alias("late"),
                      F.count_if(lag < 0).alias("early"),
                      F.floor(F.max(lag) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds")))


def words(df: DataFrame, text_col: str = "text_clean", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of ``text_col`` split at single spaces (empty words kept)."""
    return df.select(*keep, F.explode(split_words(text_col)).alias("word"))


def word_frequencies(df: DataFrame, text_col: str = "text_clean", pred_col: str = "prediction") -> DataFrame:
    """``prediction, word, count`` over every document; null text yields no words."""
    w = words(df.select(F.col(pred_col).alias("prediction"), text_col), text_col, ("prediction",))
    return w.groupBy("prediction", "word").agg(F.count(F.lit(1)).alias("count"))


def word_cloud_word(word: Column) -> Column:
    """Whether a word has three characters or more and is none of the model's stop words."""
    return (F.length(word) >= 3) & ~F.lower(word).isin(list(stop_words()))


def top_words(df: DataFrame, sentiment: str, top_n: int = 50, text_col: str = "text_clean",
              pred_col: str = "prediction", filtered: bool = False) -> DataFrame:
    """The ``top_n`` words of one label by count, ties by word (code-point order).

    ``filtered`` drops words under three characters and stop words before counting.
    The sort-plus-limit runs as a per-task top-k followed by a merge.
    """
    if top_n < 0:
        raise ValueError("top_n must be at least 0")
    rows = words(df.filter(F.col(pred_col) == F.lit(sentiment)).select(text_col), text_col)
    if filtered:
        rows = rows.where(word_cloud_word(F.col("word")))
    counts = rows.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(top_n)


def confidence_quantiles(df: DataFrame, quantiles=(0.05, 0.25, 0.5, 0.75, 0.95), accuracy: int = 10_000,
                         pred_col: str = "prediction", conf_col: str = "confidence") -> DataFrame:
    """Exact count and approximate confidence quantiles per stored label.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot label is
    summarised in every task before the merge. Returned values occur in the data
    and their rank error is at most ``n / accuracy``.
    """
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    rows = df.filter(F.col(conf_col).isNotNull()).select(
        F.col(pred_col).alias("prediction"), F.col(conf_col).cast("double").alias("c"))
    agg = rows.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("c", list(quantiles), accuracy).alias("_q"))
    return agg.select("prediction", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_texts_daily(lines: DataFrame, rsd: float = 0.01, day_col: str = "arrived_at",
                         text_col: str = "value") -> DataFrame:
    """``day, lines, distinct_texts`` per UTC day: exact rows and a HyperLogLog++ estimate.

    The estimate's relative standard deviation is ``rsd``; the sketch has a fixed
    size per day, so no set of texts is ever held.
    """
    return (lines.groupBy(utc_date(day_col).alias("day"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.approx_count_distinct(text_col, rsd).cast("double").alias("distinct_texts")))

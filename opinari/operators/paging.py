"""Keyset paging over stored predictions, newest id first.

A page holds the matching rows with the highest ids below the cursor. The cursor
for the next page is the smallest id on the page, so following cursors until an
empty page visits every matching row exactly once. Rows written during a walk get
larger ids than the first page's, so they never shift the pages still to come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinari.functions.time import as_date
from opinari.operators.aggregates import in_day_range
from opinari.operators.row_ids import assign_sorted_positions

DEFAULT_LIMIT, MAX_LIMIT = 100, 1000


def effective_limit(limit: int | None) -> int:
    """Default 100; values above 1,000 act as 1,000; values below 1 are an error."""
    if limit is None:
        return DEFAULT_LIMIT
    if int(limit) < 1:
        raise ValueError("limit must be at least 1")
    return min(int(limit), MAX_LIMIT)


def matching(df: DataFrame, sentiment: str | None = None, start_date=None, end_date=None,
             cursor: str | None = None, id_col: str = "doc_id", pred_col: str = "prediction",
             ts_col: str = "ingested_at", date_partition_col: str | None = None) -> DataFrame:
    """Rows passing every given filter (AND); filters on stored values push down to Parquet.

    With ``date_partition_col`` (a DATE column the table is partitioned by, such as
    ``ingest_date``) the day range is repeated on it, so whole folders are pruned.
    """
    out = df
    if sentiment not in (None, ""):
        out = out.filter(F.col(pred_col) == F.lit(sentiment))
    out = in_day_range(out, start_date, end_date, ts_col)
    if date_partition_col is not None:
        if start_date not in (None, ""):
            out = out.filter(F.col(date_partition_col) >= F.lit(as_date(start_date)))
        if end_date not in (None, ""):
            out = out.filter(F.col(date_partition_col) <= F.lit(as_date(end_date)))
    if cursor not in (None, ""):
        out = out.filter(F.col(id_col) < F.lit(cursor))
    return out


def list_page(df: DataFrame, sentiment: str | None = None, start_date=None, end_date=None,
              limit: int | None = DEFAULT_LIMIT, cursor: str | None = None, id_col: str = "doc_id",
              pred_col: str = "prediction", ts_col: str = "ingested_at",
              date_partition_col: str | None = None) -> DataFrame:
    """One page, id descending, with ``next_cursor`` (smallest id on the page) on every row.

    The sort plus limit runs as a per-task top-k; only ``limit`` rows reach the
    final window, which sees at most 1,000 rows.
    """
    n = effective_limit(limit)
    page = (matching(df, sentiment, start_date, end_date, cursor, id_col, pred_col, ts_col, date_partition_col)
            .orderBy(F.col(id_col).desc()).limit(n))
    return page.withColumn("next_cursor", F.min(id_col).over(Window.partitionBy(F.lit(1))))


def page_walk(df: DataFrame, limit: int | None = DEFAULT_LIMIT, sentiment: str | None = None,
              start_date=None, end_date=None, id_col: str = "doc_id", pred_col: str = "prediction",
              ts_col: str = "ingested_at") -> DataFrame:
    """Page number and page cursor of every matching row for a walk from the newest id.

    Equivalent to requesting page after page with :func:`list_page` until an empty
    page, but computed in one distributed pass: rank ``r`` (from 0, id descending)
    lands on page ``r // limit + 1``, and a page's cursor is its smallest id.
    """
    n = effective_limit(limit)
    ids = matching(df, sentiment, start_date, end_date, None, id_col, pred_col, ts_col).select(id_col)
    ranked = assign_sorted_positions(ids, [F.col(id_col).desc()], "_rank")
    paged = ranked.withColumn("page", (F.floor(F.col("_rank") / F.lit(n)) + 1).cast("long"))
    # A page holds at most 1,000 rows, so grouping by page cannot skew.
    cursor = F.min(id_col).over(Window.partitionBy("page"))
    return paged.select(id_col, "page", cursor.alias("next_cursor"))


def request_walk(df: DataFrame, limit: int | None = DEFAULT_LIMIT, sentiment: str | None = None,
                 start_date=None, end_date=None) -> DataFrame:
    """One row per request of a walk through the listing: the cursor sent, and what came back.

    ``page, cursor, rows, first_id, next_cursor``; the last request gets an empty page.
    """
    pages = (page_walk(df, limit, sentiment, start_date, end_date).groupBy("page")
             .agg(F.count("*").alias("rows"), F.max("doc_id").alias("first_id"), F.min("next_cursor").alias("next_cursor")))
    first = df.sparkSession.range(1, 2).select(F.col("id").alias("page"), F.lit(None).cast("string").alias("cursor"))
    sent = first.unionByName(pages.select((F.col("page") + 1).alias("page"), F.col("next_cursor").alias("cursor")))
    return sent.join(pages, "page", "left").select(
        "page", "cursor", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "first_id", "next_cursor")

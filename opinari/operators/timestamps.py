"""Reproducible synthetic ingest times for comments that carry none."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinari.functions.hashing import seeded_bucket

# Default end of the synthetic range: 2026-05-08 12:00:00 UTC.
DEFAULT_ANCHOR = dt.datetime(2026, 5, 8, 12, 0, 0, tzinfo=dt.timezone.utc)


def assign_ingest_times(df: DataFrame, id_col: str = "id", seed: int = 42, days_back: int = 90,
                        anchor: dt.datetime = DEFAULT_ANCHOR, out_col: str = "ingested_at") -> DataFrame:
    """Give each row a whole-second UTC time in ``[anchor - days_back, anchor]``.

    The offset is a seeded hash of the row id, uniform over the range with both
    ends possible, so a rerun gives identical times and no task order matters.
    """
    if anchor.tzinfo is None:
        anchor = anchor.replace(tzinfo=dt.timezone.utc)
    span = days_back * 86_400
    start = int(anchor.timestamp()) - span
    offset = seeded_bucket(seed, "ingested_at", F.col(id_col), span + 1)
    return df.withColumn(out_col, F.timestamp_seconds(F.lit(start) + offset))

"""Comment lookup on bronze: by a set of ids, or the first ``n`` by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinari.functions.time import day_string

# Lists up to this size become an IN-set filter pushed into the scan; larger ones a join.
MAX_LITERAL_IDS = 10_000


def lookup_comments(bronze: DataFrame, ids: DataFrame | list[int] | None = None,
                    n: int | None = None) -> DataFrame:
    """``id, texto, sentimiento, fecha`` for the listed ids, or for the ``n`` smallest ids.

    With ``ids`` (a list, or a DataFrame with an ``id`` column) each distinct listed
    id that exists gives one row; unknown ids give nothing, and the result does not
    depend on list order. Otherwise the ``n`` rows with the smallest ids (all rows
    when ``n`` exceeds the count); ``n`` below 0 is an error.
    """
    shaped = bronze.select("id", "texto", "sentimiento", day_string("ingested_at").alias("fecha"))
    if ids is not None:
        if isinstance(ids, DataFrame):
            wanted = (ids.select(F.col("id").cast("long").alias("id")).filter(F.col("id").isNotNull())
                         .distinct())
            return shaped.join(wanted, "id", "left_semi")
        unique = sorted({int(i) for i in ids if i is not None})
        if len(unique) <= MAX_LITERAL_IDS:
            return shaped.filter(F.col("id").isin(unique))
        spark = bronze.sparkSession
        return shaped.join(spark.createDataFrame([(i,) for i in unique], "id long"), "id", "left_semi")
    if n is None:
        raise ValueError("pass ids or n")
    if n < 0:
        raise ValueError("n must be at least 0")
    return shaped.orderBy("id").limit(int(n))

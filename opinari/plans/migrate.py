"""Migration of exported prediction documents into the columnar prediction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinari.functions.time import utc_date
from opinari.schemas import PREDICTION

MIGRATED = T.StructType(
    [T.StructField("id", T.StringType())] + PREDICTION.fields
    + [T.StructField("ingest_date", T.DateType())])


def migrated_rows(docs: DataFrame) -> DataFrame:
    """Documents with missing fields defaulted, values widened to double and ``ingest_date`` added."""
    from opinari.sources.predictions import default_missing
    d = default_missing(docs)
    return d.select(F.col("doc_id").alias("id"), *PREDICTION.fieldNames(),
                    utc_date("ingested_at").alias("ingest_date"))


def docs_to_table(spark: SparkSession, docs: DataFrame, out_path: str) -> DataFrame:
    """Write the migrated rows partitioned by ``ingest_date`` (replacing earlier output); read back.

    Every document is kept, retried copies included. A null ingest time goes to the
    default partition and reads back as a null date. Rows are range-partitioned on
    (day, id) before the write: each task holds few days, so few files are made,
    and a spike day is still split over several tasks. The number of ranges comes
    from ``spark.sql.shuffle.partitions``, which adaptive execution coalesces to its
    advisory partition size, so task size does not grow with the data.
    """
    rows = migrated_rows(docs)
    (rows.repartitionByRange("ingest_date", "id")
        .write.mode("overwrite").partitionBy("ingest_date").parquet(out_path))
    return spark.read.schema(MIGRATED).parquet(out_path).select(*MIGRATED.fieldNames())

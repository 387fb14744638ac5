"""Incremental ingest: exported comment files are appended to bronze as they arrive.

Under the root, ``rows/load=N`` holds the comments that load N added and ``files/load=N`` lists the
files it took, with the file that each copy repeats. A load counts once its files are listed: when one
fails earlier, the next takes the same files and replaces what it left. Earlier loads are never
rewritten, so a stored comment keeps its id and its time. One job loads at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinari.operators.row_ids import assign_file_order_ids
from opinari.operators.timestamps import DEFAULT_ANCHOR, assign_ingest_times
from opinari.schemas import BRONZE
from opinari.sources.csv import FILE_COL, read_comment_csv
from opinari.sources.tables import read_or_empty

COMMENTS = T.StructType([BRONZE["id"], T.StructField("source_file", T.StringType()), *BRONZE.fields[1:],
                         T.StructField("load", T.LongType())])
FILES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("digest", T.StringType()),
    T.StructField("repeats", T.StringType()),
    T.StructField("first_id", T.LongType()),
    T.StructField("load", T.LongType()),
])


def file_name(path: Column) -> Column:
    """The last part of a file's URL-encoded path."""
    return F.url_decode(F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B")))


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file taken so far; ``repeats`` names the file that a skipped copy repeats, else it is null."""
    return read_or_empty(spark, f"{root}/files", FILES)


def read_comments(spark: SparkSession, root: str) -> DataFrame:
    """``id, source_file, texto, sentimiento, ingested_at`` of all finished loads."""
    last = loaded_files(spark, root).agg(F.max("load")).first()[0]
    rows = read_or_empty(spark, f"{root}/rows", COMMENTS)
    return rows.where(F.col("load") <= F.lit(last)).drop("load")


def _new_files(spark: SparkSession, csv_path: str | list[str], known: DataFrame, name: Column) -> DataFrame:
    """``source_file, path`` of the files whose name was not taken before, from the list of files alone."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
              .load(csv_path).select(F.col("_metadata.file_path").alias(FILE_COL)))
    return (listed.groupBy(name.alias("source_file")).agg(F.min(FILE_COL).alias(FILE_COL))
            .join(known, "source_file", "left_anti"))


def _contents(records: DataFrame) -> DataFrame:
    """Number of records per file and a digest that is equal for equal records in equal order.

    The digest adds up one 256-bit hash per record and position, so files of any size are summed in parts.
    """
    record = F.to_json(F.struct("position", "texto", "etiqueta"), {"ignoreNullFields": "false"})
    hashed = records.select(FILE_COL, F.sha2(record, 256).alias("h"))
    sums = [F.sum(F.conv(F.substring("h", start, 16), 16, 10).cast("decimal(20,0)")).cast("string") for start in (1, 17, 33, 49)]
    return hashed.groupBy(FILE_COL).agg(F.count("*").alias("records"), F.concat_ws("-", *sums).alias("digest"))


def _judged(found: DataFrame, known: DataFrame, load: int) -> DataFrame:
    """The found files as rows of the list: copies with the file they repeat, all others with their first id."""
    next_id = known.where("repeats IS NULL").agg(F.max(F.col("first_id") + F.col("records"))).first()[0] or 0
    alike = Window.partitionBy("records", "digest").orderBy("load", "source_file")
    by_name = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    original = F.first("source_file").over(alike)
    both = known.select("source_file", "records", "digest", "load").unionByName(found.withColumn("load", F.lit(load).cast("long")))
    judged = (both.withColumn("repeats", F.when(original != F.col("source_file"), original))
              .where(F.col("load") == load))
    added = F.sum(F.when(F.col("repeats").isNull(), F.col("records")).otherwise(0)).over(by_name)
    return judged.withColumn("first_id", F.lit(next_id) + F.coalesce(added, F.lit(0))).select(*FILES.fieldNames())


def ingest_new_exports(spark: SparkSession, csv_path: str | list[str], root: str, seed: int = 42, days_back: int = 90,
                       anchor: dt.datetime = DEFAULT_ANCHOR, multi_line: bool = True,
                       name: Column | None = None) -> DataFrame:
    """Append the comments of files that are new under ``csv_path`` and return all comments.

    New files are taken in name order, and ids go on from the last one. A file whose name was taken before is
    ignored. A file with the same records in the same order as an earlier one is a copy: it adds no rows and
    is listed with the file it repeats (:func:`loaded_files`). ``name`` derives a file's name from its
    URL-encoded path (column ``_file``), by default the last part.
    """
    known = loaded_files(spark, root)
    fresh = _new_files(spark, csv_path, known, file_name(F.col(FILE_COL)) if name is None else name).collect()
    if not fresh:
        return read_comments(spark, root)
    load = (known.agg(F.max("load")).first()[0] or 0) + 1
    names = spark.createDataFrame(fresh, f"source_file string, {FILE_COL} string")

    # Naming the files lets Spark open these alone.
    rows = read_comment_csv(spark, csv_path, multi_line=multi_line).where(F.col(FILE_COL).isin([f[FILE_COL] for f in fresh]))
    numbered = assign_file_order_ids(rows, "row").checkpoint()
    starts = numbered.groupBy(FILE_COL).agg(F.min("row").alias("start"))
    records = numbered.join(starts, FILE_COL).select(FILE_COL, (F.col("row") - F.col("start")).alias("position"), "texto", "etiqueta")

    found = (names.join(_contents(records), FILE_COL, "left")
             .select("source_file", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("digest", F.lit("")).alias("digest")))
    files = _judged(found, known, load).checkpoint()
    added = (records.join(names.join(files.where("repeats IS NULL"), "source_file"), FILE_COL)
             .withColumns({"id": F.col("first_id") + F.col("position"), "sentimiento": F.col("etiqueta")}))
    timed = assign_ingest_times(added, seed=seed, days_back=days_back, anchor=anchor)
    timed.select(*[c for c in COMMENTS.fieldNames() if c != "load"]).write.mode("overwrite").parquet(f"{root}/rows/load={load}")
    files.drop("load").write.mode("overwrite").parquet(f"{root}/files/load={load}")
    return read_comments(spark, root)

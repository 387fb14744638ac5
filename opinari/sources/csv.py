"""Exported comment CSV files.

Files have the header ``texto,etiqueta`` and standard quoting: fields holding a
comma, a quote or a line break are quoted and quotes inside are doubled. An
unquoted empty field reads as null, a quoted empty field as the empty string,
and text such as ``NA`` or surrounding white space is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.schemas import CSV_COMMENT

FILE_COL = "_file"
SPLIT_COL = "_split"

# Spark reads a quoted empty field as its ``emptyValue`` and then turns any value
# equal to ``nullValue`` (also empty by default) into null. Reading quoted empties
# as a NUL character keeps them apart; they are turned back into "" afterwards.
_EMPTY_MARK = "\u0000"


def read_comment_csv(spark: SparkSession, path: str | list[str], multi_line: bool = True,
                     schema=CSV_COMMENT, glob: str = "*.csv") -> DataFrame:
    """Read every CSV file under ``path`` (searched recursively).

    ``multi_line=True`` allows quoted line breaks inside a field; it makes each file
    one unsplittable input, which is why exports should be many moderate files
    rather than one huge one. With ``multi_line=False`` files are split by byte
    range. The result carries each row's file path and split start, which
    :func:`opinari.operators.row_ids.assign_file_order_ids` uses to number rows.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("escape", '"')
          .option("multiLine", multi_line)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("mode", "FAILFAST")
          .option("nullValue", "")
          .option("emptyValue", _EMPTY_MARK)
          .option("recursiveFileLookup", True)
          .option("pathGlobFilter", glob)
          .csv(paths))
    restored = [F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                for c in schema.fieldNames()]
    return df.select(*restored,
                     F.col("_metadata.file_path").alias(FILE_COL),
                     F.col("_metadata.file_block_start").alias(SPLIT_COL))


def write_comment_csv(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Write ``texto,etiqueta`` CSV files with the quoting :func:`read_comment_csv` reads.

    With ``partition_col`` each distinct value gets its own folder; rows keep the
    order they have within each task.
    """
    writer = (df.write.mode("overwrite")
              .option("header", True)
              .option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.csv(path)

"""A Parquet table partitioned by day, to which micro-batches add and in which they can be replaced.

Layout: ``<root>/ingest_date=D/part-*.parquet``, with the batch as an ordinary column. A new batch
is appended as small files. A batch that is written again replaces its earlier rows: the days that
hold some are rewritten without them, all others stay untouched. :func:`DayTable.compact` merges
the small files of each day, after which batches can still be replaced. Readers that filter on
``ingest_date`` read only the chosen days.

One job writes a table at a time. Plain Parquet has no transactions: a reader that lists a day while it is
being rewritten can miss its rows. A write that failed half-way is mended by writing its batches again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinari.sources.tables import read_or_empty

DAY = "ingest_date"
FILE_BYTES = 128 << 20


def on_days(days: Collection[dt.date | None]) -> Column:
    """Whether a row lies on one of the days, None among them."""
    known = F.coalesce(F.col(DAY).isin([d for d in days if d is not None]), F.lit(False))
    return known | F.col(DAY).isNull() if None in days else known


@dataclass(frozen=True)
class DayTable:
    """The table under ``root``. ``schema`` has ``ingest_date`` and the ``batch`` column.

    ``order`` names columns that tell the rows of a batch apart, so that a large one can be split.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    batch: str = "batch_seq"
    order: tuple[str, ...] = ("id",)

    def rows(self) -> DataFrame:
        """All rows; none when nothing was written yet."""
        return read_or_empty(self.spark, self.root, self.schema)

    def _days(self, rows: DataFrame) -> set[dt.date | None]:
        """The days of the rows, a number that grows with time and not with the data."""
        return {r[0] for r in rows.select(DAY).distinct().collect()}

    def write(self, rows: DataFrame) -> None:
        """Store the rows; each batch among them replaces its earlier rows, on whichever days these lie."""
        self._replace(rows.select(*self.schema.fieldNames()), rows.select(self.batch).distinct())

    def remove(self, batches: DataFrame) -> None:
        """Delete the batches whose keys are given; unknown ones are ignored."""
        self._replace(self.spark.createDataFrame([], self.schema), batches.select(self.batch).distinct())

    def _replace(self, rows: DataFrame, batches: DataFrame) -> None:
        table = self.rows()
        held = self._days(table.join(batches, self.batch, "left_semi"))
        if held:
            others = table.where(on_days(held)).join(batches, self.batch, "left_anti")
            kept = others.select(*rows.columns).unionByName(rows.where(on_days(held)))
            left = self._days(kept)
            self._overwrite(kept.repartitionByRange(DAY, self.batch, *self.order))
            for day in held - left:
                folder = f"{self.root}/{DAY}={day or '__HIVE_DEFAULT_PARTITION__'}"
                self.spark.createDataFrame([], T.StructType([f for f in self.schema if f.name != DAY])).write.mode("overwrite").parquet(folder)
            rows = rows.where(~on_days(held))
        rows.write.mode("append").partitionBy(DAY).parquet(self.root)

    def _overwrite(self, rows: DataFrame) -> None:
        """Replace the days that the rows lie on; these may come from the table itself."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(self.root))

    def files(self) -> DataFrame:
        """``ingest_date, files, bytes`` from the list of files, none of which is opened."""
        found = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.root)
        return found.groupBy(F.col(DAY).cast("date").alias(DAY)).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))

    def compact(self, file_bytes: int = FILE_BYTES, before: dt.date | None = None) -> None:
        """Merge the files of every day that has more than its size calls for; no row changes.

        A day keeps about one file for each ``file_bytes``, and one more where its rows straddle two tasks,
        sorted by batch. With ``before`` later days are left alone, so that a stream can go on writing to them.
        """
        files = self.files() if before is None else self.files().where(F.col(DAY) < F.lit(before))
        needed = {r[DAY]: -(-r["bytes"] // file_bytes) for r in files.collect() if r["files"] > -(-r["bytes"] // file_bytes) + 1}
        if needed:
            order = (DAY, self.batch, *self.order)
            rows = self.rows().where(on_days(needed.keys()))
            self._overwrite(rows.repartitionByRange(sum(needed.values()), *order).sortWithinPartitions(*order))

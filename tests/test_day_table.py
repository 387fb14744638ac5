"""Predictions stored by day: replacing batches, compaction, stored counts and removal of retried batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opinari.plans.retries import retried_batches
from opinari.schemas import PREDICTION_TABLE
from opinari.sources.prediction_store import PredictionStore


def batch(spark, seq, days, label="positivo"):
    """One made-up prediction per given day of March 2026 (None: no time)."""
    rows = [(f"{seq:06d}-{i:03d}", i, "x", "x", label, 0.9, None, day and dt.datetime(2026, 3, day, 23, 59), "v1", seq) for i, day in enumerate(days)]
    return spark.createDataFrame(rows, PREDICTION_TABLE)


def stored(store):
    return sorted((r.id, r.batch_seq, r.ingest_date and r.ingest_date.day, r.prediction) for r in store.rows.rows().collect())


def expected(*batches):
    return sorted((f"{seq:06d}-{i:03d}", seq, day, label) for seq, days, label in batches for i, day in enumerate(days))


def counts(store):
    return sorted(map(str, store.daily_label_counts().collect()))


def counted(store):
    rows = store.rows.rows().groupBy(F.col("ingest_date").alias("day"), "prediction").agg(F.count("*").alias("count"))
    return sorted(map(str, rows.collect()))


@pytest.mark.parametrize("compacted", [False, True])
def test_a_batch_replaces_only_its_own_rows(spark, tmp_path, compacted):
    store = PredictionStore(spark, str(tmp_path))
    assert stored(store) == [] and counts(store) == []
    for seq in range(6):
        store.write(batch(spark, seq, [1, 2, None]))
    store.write(batch(spark, 6, [9]))
    if compacted:
        store.compact()
    # Batch 3 moves to other days, and batch 6 leaves day 9 without rows.
    store.write(batch(spark, 3, [2, 5], "neutral").unionByName(batch(spark, 6, [1])))
    kept = [(seq, [1, 2, None], "positivo") for seq in (0, 1, 2, 4, 5)]
    assert stored(store) == expected(*kept, (3, [2, 5], "neutral"), (6, [1], "positivo"))
    assert counts(store) == counted(store)
    store.remove(spark.createDataFrame([(0,), (77,)], "batch_seq long"))
    assert stored(store) == expected(*kept[1:], (3, [2, 5], "neutral"), (6, [1], "positivo"))
    assert counts(store) == counted(store)


def test_compaction_changes_files_but_no_rows(spark, tmp_path):
    store = PredictionStore(spark, str(tmp_path))
    for seq in range(12):
        store.write(batch(spark, seq, [1, 2]))
    before = stored(store)
    assert sum(r.files for r in store.rows.files().collect()) >= 24
    store.rows.compact(before=dt.date(2026, 3, 2))
    files = {r.ingest_date.day: r.files for r in store.rows.files().collect()}
    assert files[1] <= 2 and files[2] >= 12
    for _ in range(2):
        store.compact()
        assert stored(store) == before and all(r.files <= 2 for r in store.rows.files().collect())


def test_a_date_filter_reads_only_its_days(spark, tmp_path):
    store = PredictionStore(spark, str(tmp_path))
    store.write(batch(spark, 1, [1, 2, 3, None]))
    store.write(batch(spark, 2, [2]))
    chosen = store.rows.rows().where(F.col("ingest_date") == dt.date(2026, 3, 2))
    assert chosen.count() == 2
    scan = next(line for line in chosen._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "PartitionFilters: [isnotnull(ingest_date" in scan


def test_copies_of_copies_and_near_misses(spark):
    """Made-up batches: (second, writer, texts); the second and third repeat the first within a minute each."""
    batches = [(100, "a", ["x", None]), (160, "a", ["x", None]), (200, "a", ["x", None]), (261, "a", ["x", None]),
               (100, "b", ["x", None]), (110, "b", [None, "x"]), (111, "b", ["x", ""]), (112, "b", ["x"]), (113, "b", ["X"])]
    docs = [(f"{second:08x}{writer * 10}{i:06x}", text) for second, writer, texts in batches for i, text in enumerate(texts)]
    found = retried_batches(spark.createDataFrame(docs, "doc_id string, text_original string")).collect()
    assert sorted(r.batch for r in found) == [f"{second:08x}{'a' * 10}" for second in (160, 200)]

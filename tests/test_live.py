"""Reports over the table that a stream writes, and the jobs' rejected inputs."""

import json

import pytest
from pyspark.sql import functions as F

from opinari.operators import paging
from opinari.operators.naive_bayes import SentimentModel
from opinari.plans import live
from opinari.plans.rejects import rejected_inputs
from opinari.schemas import PREDICT_REQUEST, PREDICTION_TABLE, RAW_RECORD
from opinari.sources.predictions import prediction_id, write_prediction_batches


@pytest.fixture(scope="module")
def model(spark):
    rows = [("good fun", "positivo"), ("great fun", "positivo"), ("bad awful", "negativo")]
    return SentimentModel.fit(spark.createDataFrame(rows, "text_clean string, label string"))


def test_listing_reads_the_newest_batches_first(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(300).select(F.lit(None).cast(PREDICTION_TABLE["probabilities"].dataType).alias("probabilities"), F.lit(1.0).alias("confidence"),
                                   F.timestamp_seconds("id").alias("ingested_at"), *(F.lit("x").alias(c) for c in ("text_original", "text_clean", "model_version")),
                                   F.when(F.col("id") % 50 == 0, "rare").otherwise("often").alias("prediction"), (F.col("id") % 10).alias("comment_id"),
                                   F.floor(F.col("id") / 10).alias("batch_seq"))
    write_prediction_batches(rows.withColumn("id", prediction_id(F.col("batch_seq"), F.col("comment_id"))), table)
    whole = live.stored(spark, table)
    for sentiment, limit, cursor in ((None, 5, None), (None, 25, None), ("rare", 4, None), ("rare", 100, None), (None, 7, "000000000012-0000000000000000003"), (None, 3, "0")):
        got = live.list_predictions(spark, table, sentiment, limit=limit, cursor=cursor)
        want = paging.list_page(whole, sentiment, limit=limit, cursor=cursor)
        assert [tuple(r) for r in got.select("doc_id", "next_cursor").collect()] == [tuple(r) for r in want.select("doc_id", "next_cursor").collect()]
    scan = live.list_predictions(spark, table, limit=5)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_seq" in scan and "= 29)" in scan


def test_rejected_inputs(spark):
    # Records made up for the test.
    records = spark.createDataFrame([("a.csv", 1, "x", "Positivo"), ("a.csv", 2, None, None), ("a.csv", 3, "x", "neutral ")],
                                    RAW_RECORD)
    requests = spark.createDataFrame([(1, None, None), (2, None, "  \n"), (3, None, "\ufeff"), (4, None, "?!"), (5, None, "")],
                                     PREDICT_REQUEST)
    got = {tuple(r) for r in rejected_inputs(records, requests).collect()}
    assert got == {("raw_comments", "a.csv#2", "null_label", None), ("raw_comments", "a.csv#3", "unknown_label", "neutral "),
                   ("predict_requests", "1", "null_text", None), ("predict_requests", "2", "blank_text", "  \n"),
                   ("predict_requests", "5", "blank_text", "")}
    with pytest.raises(Exception, match="rejected label"):
        rejected_inputs(records, requests, strict=True).collect()

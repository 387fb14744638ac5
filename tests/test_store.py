import datetime as dt

from pyspark.sql import functions as F

from opinari.plans.migrate import docs_to_table
from opinari.schemas import PREDICTION_DOC
from opinari.sources.predictions import (
    default_missing, prediction_id, read_predictions, replace_predictions, write_prediction_batches,
)

UTC = dt.timezone.utc


def _batch(spark, seq, n, text="x"):
    rows = [(i, text, text, "positivo", 0.9, {"positivo": 0.9, "negativo": 0.1},
             dt.datetime(2026, 3, 1, tzinfo=UTC), "v1.0.0") for i in range(n)]
    df = spark.createDataFrame(rows, "comment_id long, text_original string, text_clean string, prediction string, "
                                     "confidence double, probabilities map<string,double>, ingested_at timestamp, "
                                     "model_version string")
    return df.withColumns({"batch_seq": F.lit(seq).cast("long"),
                           "id": prediction_id(F.lit(seq), F.col("comment_id"))})


def test_batches_append_repeat_and_replace(spark, tmp_path):
    root = str(tmp_path / "predictions")
    write_prediction_batches(_batch(spark, 1, 3), root)
    write_prediction_batches(_batch(spark, 2, 2), root)
    write_prediction_batches(_batch(spark, 1, 3), root)           # repeated batch: no copies
    assert read_predictions(spark, root).count() == 5
    write_prediction_batches(_batch(spark, 2, 1, "changed"), root)  # changed rewrite replaces, never merges
    rows = read_predictions(spark, root).collect()
    assert len(rows) == 4 and {r["text_clean"] for r in rows if r["batch_seq"] == 2} == {"changed"}
    replace_predictions(_batch(spark, 0, 2), root)                # replace drops every other batch
    assert sorted({r["batch_seq"] for r in read_predictions(spark, root).collect()}) == [0]


def test_ids_sort_by_batch_then_position(spark):
    df = spark.createDataFrame([(9, 5), (10, 1), (10, 20)], "b long, c long")
    ids = [r["i"] for r in df.select(prediction_id(F.col("b"), F.col("c")).alias("i")).collect()]
    assert ids == sorted(ids)


def test_defaults_and_migration_round_trip(spark, tmp_path):
    rows = [("a1", None, None, None, None, None, None, None, None),
            ("a2", 3, "t", "t", "neutral", 0.5, {"neutral": 0.5}, dt.datetime(2026, 3, 1, 23, 59, tzinfo=UTC), "v1.1.0")]
    docs = spark.createDataFrame(rows, PREDICTION_DOC)
    d = {r["doc_id"]: r for r in default_missing(docs).collect()}
    assert d["a1"]["comment_id"] == 0 and d["a1"]["text_original"] == "" and d["a1"]["confidence"] == 0.0
    assert d["a1"]["probabilities"] == {} and d["a1"]["ingested_at"] is None
    back = docs_to_table(spark, docs, str(tmp_path / "table"))
    got = {r["id"]: r for r in back.collect()}
    assert got["a1"]["ingest_date"] is None and got["a2"]["ingest_date"] == dt.date(2026, 3, 1)
    assert got["a2"]["probabilities"] == {"neutral": 0.5}


def test_docs_with_text_times(spark, tmp_path):
    from opinari.sources.predictions import read_prediction_docs
    rows = [("a", "2026-03-01T10:00:00Z"), ("b", "2026-03-01 11:00:00.5"), ("c", "not a time"), ("d", None)]
    spark.createDataFrame(rows, "doc_id string, ingested_at string").write.parquet(str(tmp_path / "docs"))
    got = {r["doc_id"]: r["ingested_at"] for r in read_prediction_docs(spark, str(tmp_path / "docs"),
                                                                        time_as_text=True).collect()}
    assert got["a"] == dt.datetime(2026, 3, 1, 10, 0) and got["b"] == dt.datetime(2026, 3, 1, 11, 0, 0, 500000)
    assert got["c"] is None and got["d"] is None

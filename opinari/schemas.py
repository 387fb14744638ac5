"""Declared schemas of every stored table. Reads use these instead of inference."""

from pyspark.sql import types as T

# Raw export: the CSV header is ``texto,etiqueta``.
CSV_COMMENT = T.StructType([
    T.StructField("texto", T.StringType()),
    T.StructField("etiqueta", T.StringType()),
])

# The same records held as a table, with their file and 1-based position.
RAW_RECORD = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("texto", T.StringType()),
    T.StructField("etiqueta", T.StringType()),
])

BRONZE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("texto", T.StringType()),
    T.StructField("sentimiento", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# The eight fields every prediction record carries.
PREDICTION = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("text_original", T.StringType()),
    T.StructField("text_clean", T.StringType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("probabilities", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("model_version", T.StringType()),
])

# Stored prediction table: the record plus its ordered id; partitioned by batch_seq.
PREDICTION_TABLE = T.StructType(
    [T.StructField("id", T.StringType())] + PREDICTION.fields
    + [T.StructField("batch_seq", T.LongType())]
)

# One score per cleaned text (by its hash) and model version, for backfills to reuse.
TEXT_SCORE = T.StructType([T.StructField("text_key", T.StringType()),
                           PREDICTION["prediction"], PREDICTION["confidence"], PREDICTION["probabilities"],
                           PREDICTION["model_version"]])

# Exported prediction documents, as the document store held them (float32 values).
PREDICTION_DOC = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("comment_id", T.LongType()),
    T.StructField("text_original", T.StringType()),
    T.StructField("text_clean", T.StringType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("confidence", T.FloatType()),
    T.StructField("probabilities", T.MapType(T.StringType(), T.FloatType())),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("model_version", T.StringType()),
])

COMMENT_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("landing_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("ingested_at", T.StringType()),
])

PREDICT_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

METRICS = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("f1_score", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("trained_at", T.StringType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
])

STATS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("count", T.LongType()),
])

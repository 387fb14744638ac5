"""The jobs, bound to a folder that holds the source tables as Parquet files.

Each function takes a SparkSession and the folder, reads the tables it needs
(``raw_comments``, ``comment_lines``, ``prediction_docs``, ``predict_requests``) and
returns its result as a DataFrame. Jobs that need bronze or a trained model share
one workspace per session and folder: bronze is built from the raw records and the
model is trained and saved once, under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.functions.text import clean_text_adhoc as _clean_adhoc
from opinari.functions.text import clean_text_folded as _clean_folded
from opinari.operators import aggregates, export, paging, sketches
from opinari.operators.validation import validate_labels as _validate_labels
from opinari.plans import held_out, modeling, rejects, scoring
from opinari.plans.ingest import bronze_from_records
from opinari.plans.training import DEFAULT_VERSION, TrainResult, train_model as _train_model
from opinari.schemas import COMMENT_LINE, PREDICT_REQUEST, RAW_RECORD
from opinari.session import scratch_path
from opinari.sources.bronze import read_bronze, write_bronze
from opinari.sources.predictions import default_missing, read_prediction_docs


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RAW_RECORD).parquet(_path(tables_dir, "raw_comments"))


def comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(COMMENT_LINE).parquet(_path(tables_dir, "comment_lines"))


def prediction_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_prediction_docs(spark, _path(tables_dir, "prediction_docs"))


def predict_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(PREDICT_REQUEST).parquet(_path(tables_dir, "predict_requests"))


@dataclass
class Workspace:
    """Bronze, the trained model and its folders for one session and tables folder.

    Bronze is built when the workspace is made; the model is trained on first use.
    """

    spark: SparkSession
    root: str
    bronze_path: str
    model_root: str
    model_version: str = DEFAULT_VERSION
    _trained: TrainResult | None = None

    @property
    def trained(self) -> TrainResult:
        with _LOCK:
            if self._trained is None:
                self._trained = _train_model(self.spark, self.bronze_path, self.model_root, self.model_version)
            return self._trained

    @property
    def model(self):
        return self.trained.model

    @property
    def model_path(self) -> str:
        return self.trained.model_path


_WORKSPACES: dict[tuple, Workspace] = {}
_LOCK = threading.RLock()


def workspace(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> Workspace:
    """Build bronze once per session, state of the source files and model version (training happens on first use)."""
    records = raw_records(spark, tables_dir)
    state = records.agg(F.count("*"), F.max("_metadata.file_modification_time"), F.max("_metadata.file_size")).first()
    key = (spark.sparkContext.applicationId, tables_dir, model_version, *state)
    with _LOCK:
        if key in _WORKSPACES:
            return _WORKSPACES[key]
        root = scratch_path(spark, "workspace")
        bronze_path, model_root = f"{root}/bronze", f"{root}/models"
        write_bronze(bronze_from_records(records), bronze_path)
        ws = Workspace(spark, root, bronze_path, model_root, model_version)
        _WORKSPACES[key] = ws
        return ws


# --- stored prediction analytics -------------------------------------------------

def list_predictions(spark: SparkSession, tables_dir: str, sentiment: str | None = None,
                     start_date=None, end_date=None, limit: int | None = 100,
                     cursor: str | None = None) -> DataFrame:
    """The newest page of stored predictions (filters optional) with its next cursor.

    Filters and the top-k run on the stored values, so they reach the Parquet scan;
    missing fields are filled on the page only.
    """
    page = paging.list_page(prediction_docs(spark, tables_dir), sentiment, start_date, end_date, limit, cursor)
    return default_missing(page)


def page_walk(spark: SparkSession, tables_dir: str, limit: int | None = 100, sentiment: str | None = None,
              start_date=None, end_date=None) -> DataFrame:
    """Page number and cursor of every stored prediction for a newest-first walk."""
    return paging.page_walk(prediction_docs(spark, tables_dir), limit, sentiment, start_date, end_date)


def prediction_page_cursor_walk(spark: SparkSession, tables_dir: str, sentiment: str | None = "positivo",
                                start_date="2026-02-15", end_date="2026-04-30", limit: int | None = 100) -> DataFrame:
    """Every request of a filtered walk through the listing, with the cursor it sends and gets back."""
    return paging.request_walk(prediction_docs(spark, tables_dir), limit, sentiment, start_date, end_date)


def prediction_stats(spark: SparkSession, tables_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Label distribution and daily trend of stored predictions from one scan."""
    return aggregates.prediction_stats(prediction_docs(spark, tables_dir), start_date, end_date)


def daily_label_counts(spark: SparkSession, tables_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Stored predictions per UTC day and label."""
    return aggregates.daily_label_counts(prediction_docs(spark, tables_dir), start_date, end_date)


def daily_label_share(spark: SparkSession, tables_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Daily and trailing 7-day share of each predicted label."""
    return aggregates.daily_label_share(prediction_docs(spark, tables_dir), start_date, end_date)


def model_version_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, share and mean confidence per model version and predicted label."""
    return aggregates.model_version_summary(prediction_docs(spark, tables_dir))


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of stored cleaned texts per predicted label."""
    return aggregates.word_frequencies(prediction_docs(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, sentiment: str = "positivo", top_n: int = 50) -> DataFrame:
    """Word-cloud counts for one label."""
    return aggregates.top_words(prediction_docs(spark, tables_dir), sentiment, top_n)


def top_words_filtered(spark: SparkSession, tables_dir: str, sentiment: str = "positivo",
                       top_n: int = 50) -> DataFrame:
    """Word-cloud counts for one label without stop words and words under three letters."""
    return aggregates.top_words(prediction_docs(spark, tables_dir), sentiment, top_n, filtered=True)


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Frequent words of all stored cleaned texts with bounded-error counts."""
    return sketches.approx_top_words(prediction_docs(spark, tables_dir), k=k)


def confidence_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate confidence quantiles per stored label."""
    return aggregates.confidence_quantiles(prediction_docs(spark, tables_dir))


def late_lines_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines per arrival day with valid, late (beyond a 10-minute watermark) and early event times."""
    return aggregates.late_lines_daily(comment_lines(spark, tables_dir))


def approx_distinct_texts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines and estimated distinct texts per arrival day."""
    return aggregates.distinct_texts_daily(comment_lines(spark, tables_dir))


def predictions_export_json(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Export every stored prediction as JSON lines; returns ``doc_id, json``."""
    exported = export.predictions_json(prediction_docs(spark, tables_dir))
    export.write_json_lines(exported, out_path or scratch_path(spark, "predictions-json"))
    return exported


def prediction_docs_to_table(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Migrate prediction documents into a Parquet table partitioned by ingest day; read it back."""
    from opinari.plans.migrate import docs_to_table
    return docs_to_table(spark, prediction_docs(spark, tables_dir), out_path or scratch_path(spark, "predictions"))


def trending_words(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store word counts per day and label, and show which words rose most in each week."""
    from opinari.plans import word_trends
    path = out_path or scratch_path(spark, "daily-words")
    word_trends.daily_word_counts(prediction_docs(spark, tables_dir)).write.mode("overwrite").partitionBy("day").parquet(path)
    return word_trends.trending_words(word_trends.read_daily_word_counts(spark, path))


def comment_topics(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """``doc_id, topic`` of every stored comment; a summary of each topic goes to a table in ``summary_path``."""
    from opinari.plans import topics
    docs = prediction_docs(spark, tables_dir)
    model = topics.TopicModel.fit(docs)
    assigned = model.assign(docs.select("doc_id", "text_clean", "prediction"))
    topics.topic_summary(assigned, model).write.mode("overwrite").parquet(summary_path or scratch_path(spark, "topics"))
    return assigned.select("doc_id", "topic")


def remove_retried_batches(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the predictions by day, delete batches that a retry stored twice and correct the daily counts."""
    from opinari.plans import retries
    return retries.remove_retried_batches(spark, prediction_docs(spark, tables_dir), out_path or scratch_path(spark, "prediction-days"))


# --- labelled records --------------------------------------------------------------

def validate_labels(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every raw record with its normalised label or the reason it is rejected; strict mode fails on a rejected one."""
    return (_validate_labels(raw_records(spark, tables_dir), strict=bool(strict))
            .select("source_file", "record_no", "label", "status"))


def rejected_inputs(spark: SparkSession, tables_dir: str, out_path: str | None = None, strict: bool = False) -> DataFrame:
    """Write every rejected comment and submitted text, with the reason, to a table of their own; read it back."""
    path = out_path or scratch_path(spark, "rejects")
    rejects.rejected_inputs(raw_records(spark, tables_dir), predict_requests(spark, tables_dir), bool(strict)).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_text_adhoc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted texts cleaned the ad-hoc way."""
    return predict_requests(spark, tables_dir).select("request_id", _clean_adhoc("text").alias("text_clean"))


def clean_text_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines cleaned with accents folded."""
    return comment_lines(spark, tables_dir).select("line_id", _clean_folded("value").alias("text_clean"))


def text_features(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The stored TF-IDF feature table of every usable labelled comment."""
    return modeling.text_features(raw_records(spark, tables_dir), out_path or scratch_path(spark, "features"))


def naive_bayes_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log priors and log weights of the model fitted on every usable labelled comment."""
    return modeling.naive_bayes_weights(spark, raw_records(spark, tables_dir))


def train_full_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all usable labelled comments and score every landed line."""
    return modeling.train_full_and_score(raw_records(spark, tables_dir), comment_lines(spark, tables_dir))


def rescore_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How labels and confidence of stored predictions would change under a model fitted on all labelled comments."""
    return modeling.rescore_changes(prediction_docs(spark, tables_dir), modeling.fit_full(raw_records(spark, tables_dir)))


def cross_validate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes and logistic regression compared on texts that neither has seen."""
    return held_out.cross_validate(spark, raw_records(spark, tables_dir))


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled comments whose label differs from what a model predicts that never saw their text."""
    return held_out.suspect_labels(spark, raw_records(spark, tables_dir))


def weekly_retraining(spark: SparkSession, tables_dir: str, model_root: str | None = None) -> DataFrame:
    """What weekly retraining on people's reviews gains over a model that is never retrained."""
    return held_out.weekly_retraining(spark, raw_records(spark, tables_dir), comment_lines(spark, tables_dir),
                                      spark.read.parquet(_path(tables_dir, "line_reviews")), model_root or scratch_path(spark, "weekly-models"))


# --- bronze, training and scoring --------------------------------------------------

def comment_lookup(spark: SparkSession, tables_dir: str, ids: DataFrame | list[int] | None = None,
                   n: int | None = None) -> DataFrame:
    """Bronze comments by id (default: the record positions of the raw table) or the first ``n``."""
    from opinari.plans.lookup import lookup_comments
    bronze = read_bronze(spark, workspace(spark, tables_dir).bronze_path)
    if ids is None and n is None:
        ids = raw_records(spark, tables_dir).select(F.col("record_no").alias("id"))
    return lookup_comments(bronze, ids=ids, n=n)


def train_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics record of the model trained on bronze with an 80/20 hold-out."""
    return workspace(spark, tables_dir).trained.metrics


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out counts per (actual, predicted) label."""
    return workspace(spark, tables_dir).trained.confusion()


def per_class_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label precision, recall, F1 and support on the hold-out."""
    return workspace(spark, tables_dir).trained.per_class()


def classify_batch(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Every landed line scored as one batch with the saved model."""
    ws = workspace(spark, tables_dir)
    return scoring.classify_batch(comment_lines(spark, tables_dir), model_path=ws.model_path,
                                  model_version=model_version)


def backfill_predictions(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                         model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Rescore all of bronze and replace the prediction table."""
    ws = workspace(spark, tables_dir)
    root = table_root or scratch_path(spark, "predictions")
    return scoring.backfill_predictions(spark, ws.bronze_path, root, model_path=ws.model_path,
                                        model_version=model_version)


def predict_texts(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Scores of the submitted non-blank texts; the others go to a table in ``rejects_path`` with their id and reason."""
    scored, rejected = scoring.predict_texts(predict_requests(spark, tables_dir),
                                      model_path=workspace(spark, tables_dir).model_path)
    rejected.write.mode("overwrite").parquet(rejects_path or scratch_path(spark, "rejected-texts"))
    return scored


def model_save_load(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Save the trained model, reload it in a new session and check it scores the same."""
    from opinari.plans.training import save_with_metrics
    ws = workspace(spark, tables_dir, model_version)
    path = save_with_metrics(ws.model, ws.trained.metrics, scratch_path(spark, "saved-models"), model_version)
    return modeling.compare_reloaded(spark, ws.model, path, predict_requests(spark, tables_dir), save=False)



def backfill_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many comments fall in each predicted class and on each day, after a backfill."""
    from opinari.sources.predictions import read_predictions
    ws = workspace(spark, tables_dir)
    root = scratch_path(spark, "predictions")
    scoring.backfill_predictions(spark, ws.bronze_path, root, model_path=ws.model_path)
    return aggregates.prediction_stats(read_predictions(spark, root))

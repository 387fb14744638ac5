"""The batch chain: CSV exports -> bronze -> model -> backfilled predictions -> stats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from opinari.operators.aggregates import prediction_stats
from opinari.operators.timestamps import DEFAULT_ANCHOR
from opinari.plans.ingest import ingest_bronze
from opinari.plans.scoring import backfill_predictions
from opinari.plans.training import DEFAULT_VERSION, train_model
from opinari.sources.predictions import read_predictions


def batch_refresh(spark: SparkSession, csv_path: str, bronze_path: str, model_root: str, table_root: str,
                  model_version: str = DEFAULT_VERSION, seed: int = 42,
                  anchor: dt.datetime = DEFAULT_ANCHOR) -> DataFrame:
    """Ingest, train and save, backfill, then report distribution and trend (``kind, key, count``).

    Each stage runs only after the previous one succeeded; the first failure
    raises and leaves the later outputs untouched.
    """
    ingest_bronze(spark, csv_path, bronze_path, seed=seed, anchor=anchor)
    trained = train_model(spark, bronze_path, model_root, model_version, seed=seed)
    backfill_predictions(spark, bronze_path, table_root, model=trained.model, model_version=model_version)
    return prediction_stats(read_predictions(spark, table_root))

"""Model folders and training metrics.

A model lives in ``<root>/<model_version>``; saving replaces that folder entirely.
The metrics record is written afterwards to ``<root>/<model_version>/metrics`` so a
later save of the model cannot delete it silently and a failed fit writes none.
"""

from __future__ import annotations

import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from opinari.schemas import METRICS

_LOADED: dict[str, PipelineModel] = {}
_LOCK = threading.Lock()


def model_dir(root: str, model_version: str) -> str:
    return f"{root.rstrip('/')}/{model_version}"


def metrics_dir(root: str, model_version: str) -> str:
    return f"{model_dir(root, model_version)}/metrics"


def save_pipeline(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)
    with _LOCK:
        _LOADED[path] = model


def load_pipeline(path: str, reuse: bool = True, session: SparkSession | None = None) -> PipelineModel:
    """Load a saved pipeline; with ``reuse`` each path is loaded once per process.

    ``session`` names the SparkSession that reads the folder (default: the active one).
    """
    with _LOCK:
        if reuse and path in _LOADED:
            return _LOADED[path]
    reader = PipelineModel.read()
    if session is not None:
        reader = reader.session(session)
    model = reader.load(path)
    with _LOCK:
        _LOADED[path] = model
    return model


def forget_loaded(path: str | None = None) -> None:
    with _LOCK:
        if path is None:
            _LOADED.clear()
        else:
            _LOADED.pop(path, None)


def write_metrics(metrics: DataFrame, path: str) -> None:
    metrics.select(*METRICS.fieldNames()).coalesce(1).write.mode("overwrite").json(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(METRICS).json(path)

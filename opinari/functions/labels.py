"""Expressions that turn a classifier's index and probability vector into labels.

They replace per-row Python functions with JVM expressions over a literal label
array, so scoring stays inside the JVM.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentiment labels of the default use, in the order a model falls back to.
DEFAULT_LABELS = ("negativo", "neutral", "positivo")
VALID_SENTIMENTS = ("positivo", "negativo", "neutral")

log = logging.getLogger(__name__)


def label_array(labels: Sequence[str]) -> Column:
    return F.array(*[F.lit(x) for x in labels])


def index_to_label(idx: Column | str, labels: Sequence[str], unknown: str | None = "unknown") -> Column:
    """Label at a 0-based (double) index; past the end gives ``unknown``.

    With ``unknown=None`` an out-of-range index gives the index itself as text.
    """
    i = F.col(idx) if isinstance(idx, str) else idx
    looked_up = F.try_element_at(label_array(labels), i.cast("int") + 1)
    fallback = F.lit(unknown) if unknown is not None else i.cast("int").cast("string")
    return F.coalesce(looked_up, fallback)


def probability_array(prob: Column | str) -> Column:
    p = F.col(prob) if isinstance(prob, str) else prob
    return vector_to_array(p, "float64")


def confidence(prob: Column | str) -> Column:
    """The highest class probability."""
    return F.array_max(probability_array(prob))


def probability_map(prob: Column | str, labels: Sequence[str]) -> Column:
    """Map from label to probability, cut to the shorter of labels and vector."""
    arr = probability_array(prob)
    labs = label_array(labels)
    n = F.least(F.size(arr), F.lit(len(labels)))
    return F.map_from_arrays(F.slice(labs, 1, n), F.slice(arr, 1, n))


def model_labels(model, fallback: Sequence[str] = DEFAULT_LABELS) -> list[str]:
    """Labels of the first stage that has them, else the default sentiment labels."""
    for stage in getattr(model, "stages", [model]):
        labels = getattr(stage, "labels", None)
        if labels:
            return list(labels)
    log.warning("model has no label stage; using the default labels %s", list(fallback))
    return list(fallback)

"""The sentiment model: TF-IDF features and multinomial Naive Bayes (MLlib).

Fitting uses a six-stage pipeline: a label indexer (labels numbered by row count
descending, ties alphabetical), the four feature stages and ``NaiveBayes`` with
smoothing 1.0. With ``K`` classes, ``n[c]`` rows in class ``c`` and ``S[c, j]`` the
sum of feature ``j`` over them, the model holds

* ``prior[c] = ln((n[c] + 1) / (N + K))``
* ``theta[c, j] = ln((S[c, j] + 1) / (sum_j S[c, j] + 16384))``

and scores ``raw[c] = prior[c] + sum_j x[j] * theta[c, j]``; probabilities are the
softmax of ``raw`` and the prediction its arg max (lower index on a tie). Text
made only of stop words therefore gets the priors.

Scoring skips the label indexer, so scored frames need no label column. The
fitted parameters are ``K x 16384`` doubles, whatever the data size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.functions.labels import confidence, index_to_label, model_labels, probability_map
from opinari.operators.features import NUM_FEATURES, TEXT, FEATURES, feature_stages, with_text_column
from opinari.sources.models import load_pipeline, save_pipeline

LABEL_TEXT, LABEL_INDEX = "_nb_label_text", "_nb_label"
RAW, PROB, PRED = "_nb_raw", "_nb_prob", "_nb_pred"


@dataclass
class SentimentModel:
    """A fitted pipeline plus the scoring helpers every job shares."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, df: DataFrame, text_col: str = "text_clean", label_col: str = "label",
            smoothing: float = 1.0, num_features: int = NUM_FEATURES, cache: bool = True) -> "SentimentModel":
        """Fit on rows with non-null label; null text is fitted as ``""``.

        With ``cache`` the input is cached for the three passes of the fit (label
        counts, document frequencies, class sums) and released afterwards; pass
        ``cache=False`` when ``df`` is cheap to recompute (for instance a filter over a
        frame that is already cached).
        """
        train = (with_text_column(df, text_col)
                 .select(TEXT, F.col(label_col).alias(LABEL_TEXT))
                 .filter(F.col(LABEL_TEXT).isNotNull()))
        if cache:
            train = train.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            pipeline = Pipeline(stages=[
                StringIndexer(inputCol=LABEL_TEXT, outputCol=LABEL_INDEX, handleInvalid="skip",
                              stringOrderType="frequencyDesc"),
                *feature_stages(num_features),
                NaiveBayes(featuresCol=FEATURES, labelCol=LABEL_INDEX, predictionCol=PRED,
                           probabilityCol=PROB, rawPredictionCol=RAW, smoothing=smoothing,
                           modelType="multinomial"),
            ])
            return cls(pipeline.fit(train))
        finally:
            train.unpersist()

    @classmethod
    def load(cls, path: str, reuse: bool = True, session: SparkSession | None = None) -> "SentimentModel":
        return cls(load_pipeline(path, reuse=reuse, session=session))

    def save(self, path: str) -> None:
        save_pipeline(self.pipeline, path)

    @property
    def labels(self) -> list[str]:
        return model_labels(self.pipeline)

    @property
    def scorer(self) -> PipelineModel:
        """The fitted stages without the label indexer."""
        stages = [s for s in self.pipeline.stages if not hasattr(s, "labels")]
        return PipelineModel(stages)

    @property
    def naive_bayes(self):
        return self.pipeline.stages[-1]

    @property
    def idf(self):
        return self.pipeline.stages[-2]

    def features(self, df: DataFrame, text_col: str = "text_clean") -> DataFrame:
        """Add the model's internal token, term, tf and feature columns (``_nb_*``)."""
        stages = [s for s in self.scorer.stages][:-1]
        return PipelineModel(stages).transform(with_text_column(df, text_col))

    def score(self, df: DataFrame, text_col: str = "text_clean", prediction_col: str = "prediction",
              confidence_col: str = "confidence", probabilities_col: str = "probabilities",
              unknown: str | None = "unknown") -> DataFrame:
        """Add prediction (label), confidence and probabilities (label -> probability).

        One output row per input row; null text is scored as ``""``.
        """
        labels = self.labels
        out = self.scorer.transform(with_text_column(df, text_col))
        out = out.withColumns({
            prediction_col: index_to_label(PRED, labels, unknown),
            confidence_col: confidence(PROB),
            probabilities_col: probability_map(PROB, labels),
        })
        return out.drop(*[c for c in out.columns if c.startswith("_nb_")])

    def weights(self, spark: SparkSession) -> DataFrame:
        """One row per class and bucket: label, label_index, prior, bucket, theta."""
        nb = self.naive_bayes
        prior = np.asarray(nb.pi.toArray(), dtype=float)
        theta = np.asarray(nb.theta.toArray(), dtype=float)
        k, f = theta.shape
        labels = self.labels
        pdf = pd.DataFrame({
            "label": np.repeat(np.asarray(labels[:k], dtype=object), f),
            "label_index": np.repeat(np.arange(k, dtype=np.int32), f),
            "prior": np.repeat(prior, f),
            "bucket": np.tile(np.arange(f, dtype=np.int32), k),
            "theta": theta.reshape(-1),
        })
        return spark.createDataFrame(
            pdf, "label string, label_index int, prior double, bucket int, theta double")

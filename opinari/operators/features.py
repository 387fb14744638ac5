"""Text features: tokens, stop-word removal, hashed term frequencies and TF-IDF.

All stages are MLlib transformers, which run inside the JVM:

* tokens: the text split at each white-space character; trailing empty pieces are
  dropped, leading and inner ones kept (``""`` gives ``[""]``, ``" a"`` gives ``["", "a"]``);
* terms: tokens minus the union of MLlib's English and Spanish stop-word lists;
* tf: counts of terms in 16,384 buckets, the bucket being MurmurHash3 (x86, 32-bit,
  seed 42) of the term's UTF-8 bytes modulo 16,384;
* features: ``tf[j] * ln((N + 1) / (df[j] + 1))`` over the ``N`` fitting rows.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 16_384

# Column names used inside the model; the prefix keeps them apart from user columns.
TEXT, TOKENS, TERMS, TF, FEATURES = "_nb_text", "_nb_tokens", "_nb_terms", "_nb_tf", "_nb_features"


@lru_cache(maxsize=1)
def stop_words() -> tuple[str, ...]:
    """The union of MLlib's default English and Spanish stop words, sorted (489 words)."""
    english = StopWordsRemover.loadDefaultStopWords("english")
    spanish = StopWordsRemover.loadDefaultStopWords("spanish")
    return tuple(sorted(set(english) | set(spanish)))


def feature_stages(num_features: int = NUM_FEATURES, min_doc_freq: int = 0) -> list:
    """Tokenizer, StopWordsRemover, HashingTF and IDF over the ``_nb_text`` column."""
    return [
        Tokenizer(inputCol=TEXT, outputCol=TOKENS),
        StopWordsRemover(inputCol=TOKENS, outputCol=TERMS, stopWords=list(stop_words()),
                         caseSensitive=False, locale="en_US"),
        HashingTF(inputCol=TERMS, outputCol=TF, numFeatures=num_features),
        IDF(inputCol=TF, outputCol=FEATURES, minDocFreq=min_doc_freq),
    ]


def sparse_parts(vector: Column | str) -> Column:
    """A struct of ``indices`` and ``values`` of a sparse ML vector."""
    parts = F.unwrap_udt(vector)
    return F.struct(parts["indices"].alias("indices"), parts["values"].alias("values"))


def with_text_column(df: DataFrame, text_col: str) -> DataFrame:
    """Copy ``text_col`` into the model's input column; null text scores as ``""``."""
    return df.withColumn(TEXT, F.coalesce(F.col(text_col), F.lit("")))

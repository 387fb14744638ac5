"""opinari: comment-sentiment classification and analytics on Apache Spark.

The package ingests labelled comments, trains a TF-IDF + multinomial Naive Bayes
model with MLlib, scores tables and streams through one code path, stores the
predictions as a partitioned Parquet table and answers listing, distribution,
trend and word queries over them. Every step is a DataFrame transformation, so
Catalyst plans it and executors run it.

Sub-packages:

* ``functions``  - column expressions (text cleaning, time parsing, label lookups)
* ``sources``    - readers and writers (CSV exports, bronze, predictions, models, streams)
* ``operators``  - table-level building blocks (row ids, splits, features, model, aggregates)
* ``plans``      - end-to-end jobs composed from the operators
* ``streaming``  - Structured Streaming jobs
"""

__version__ = "0.1.0"

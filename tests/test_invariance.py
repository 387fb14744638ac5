"""Results must not depend on how the input is partitioned."""

from opinari.operators import aggregates
from opinari.operators.paging import page_walk
from opinari.plans.catalog import prediction_docs, raw_records
from opinari.plans.scoring import classify_batch


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_aggregates_ignore_partitioning(spark, sf0001):
    docs = prediction_docs(spark, sf0001)
    shuffled = docs.repartition(13, "text_clean")
    assert _same(aggregates.prediction_stats(docs), aggregates.prediction_stats(shuffled))
    assert _same(aggregates.word_frequencies(docs), aggregates.word_frequencies(shuffled))
    assert _same(page_walk(docs, 37), page_walk(shuffled, 37))

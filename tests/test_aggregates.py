import collections
import os

import pytest
from pyspark.sql import functions as F

from opinari.operators import aggregates, sketches
from opinari.operators.features import stop_words
from opinari.plans.catalog import comment_lines, prediction_docs

DOCS = [
    ("d1", "pos", " b a"),
    ("d2", "pos", "a b  c"),
    ("d3", "pos", "c a"),
    ("d4", "neg", "a"),
    ("d5", "pos", None),
    ("d6", None, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id string, prediction string, text_clean string")


def test_top_words_ties_and_empty_word(spark, docs):
    got = [(r["word"], r["count"]) for r in aggregates.top_words(docs, "pos", 3).collect()]
    # a:3, b:2, c:2, "":2 -> ties at the cut broken by code point ("" < "b" < "c").
    assert got == [("a", 3), ("", 2), ("b", 2)]
    assert aggregates.top_words(docs, "none", 5).count() == 0


def test_word_frequencies_laws(spark, docs):
    freq = aggregates.word_frequencies(docs).collect()
    total = sum(len(t.split(" ")) for _, _, t in DOCS if t is not None)
    assert sum(r["count"] for r in freq) == total
    pos = sorted([(r["word"], r["count"]) for r in freq if r["prediction"] == "pos"], key=lambda x: (-x[1], x[0]))
    assert pos[:3] == [(r["word"], r["count"]) for r in aggregates.top_words(docs, "pos", 3).collect()]
    assert any(r["prediction"] is None for r in freq)


def test_filtered_words(spark):
    df = spark.createDataFrame([("pos", "the great ok great de servicio no")], "prediction string, text_clean string")
    got = [r["word"] for r in aggregates.top_words(df, "pos", 10, filtered=True).collect()]
    assert got == ["great", "servicio"]
    assert all(len(w) >= 3 and w not in stop_words() for w in got)


def test_stats_totals_agree(spark, sf0001):
    docs = prediction_docs(spark, sf0001)
    stats = aggregates.prediction_stats(docs, "2026-03-01", "2026-04-15").collect()
    dist = sum(r["count"] for r in stats if r["kind"] == "distribution")
    trend = sum(r["count"] for r in stats if r["kind"] == "trend")
    daily = aggregates.daily_label_counts(docs, "2026-03-01", "2026-04-15").agg(F.sum("count")).first()[0]
    assert dist == trend == daily > 0
    unbounded = aggregates.prediction_stats(docs).collect()
    assert sum(r["count"] for r in unbounded if r["kind"] == "trend") == docs.count()


def test_approx_top_words_within_bounds(spark, sf001):
    docs = prediction_docs(spark, sf001)
    words = [w for (t,) in docs.select("text_clean").collect() if t is not None for w in t.split(" ") if w]
    exact = collections.Counter(words)
    total = len(words)
    k = 20
    got = {r["word"]: r["count"] for r in sketches.approx_top_words(docs.repartition(8), k=k).collect()}
    assert len(got) == k
    assert all(abs(exact[w] - c) <= 0.001 * total for w, c in got.items())
    kth = sorted(exact.values(), reverse=True)[k - 1]
    assert all(w in got for w, c in exact.items() if c > kth + 0.002 * total)


def test_confidence_quantile_rank_error(spark, sf001):
    docs = prediction_docs(spark, sf001)
    got = aggregates.confidence_quantiles(docs).collect()
    values = collections.defaultdict(list)
    for p, c in docs.select("prediction", "confidence").collect():
        if c is not None:
            values[p].append(c)
    for r in got:
        vals = sorted(values[r["prediction"]])
        n = len(vals)
        assert r["n"] == n
        qs = [r["p05"], r["p25"], r["p50"], r["p75"], r["p95"]]
        assert qs == sorted(qs)
        for q, v in zip((0.05, 0.25, 0.5, 0.75, 0.95), qs):
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-7]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_distinct_texts_daily_within_five_percent(spark, sf001):
    lines = comment_lines(spark, sf001)
    got = {r["day"]: r for r in aggregates.distinct_texts_daily(lines).collect()}
    exact = (lines.groupBy(aggregates.utc_date("arrived_at").alias("day"))
                  .agg(F.countDistinct("value").alias("d"), F.count(F.lit(1)).alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["day"]]
        assert g["lines"] == r["n"] and abs(g["distinct_texts"] - r["d"]) <= 0.05 * r["d"]


def test_odd_tables_run(spark, odd):
    docs = prediction_docs(spark, odd)
    assert aggregates.prediction_stats(docs).count() > 0
    assert aggregates.word_frequencies(docs).count() > 0
    assert os.path.exists(odd)

"""Topics of comments against k-means runs in plain arrays."""

import math
from collections import Counter

import numpy as np

from opinari.operators.features import stop_words
from opinari.plans.topics import TopicModel, topic_summary
from opinari.plans import catalog


def _vectors(texts):
    """TF-IDF vectors of length 1 of the distinct texts, those without a weight left out."""
    stops = set(stop_words())
    words = {t: Counter(w for w in t.split(" ") if len(w) >= 3 and w.lower() not in stops) for t in texts}
    found = Counter(w for counts in words.values() for w in counts)
    kept = {w: i for i, w in enumerate(sorted(w for w, d in found.items() if d >= len(texts) / 1000))}
    out = {}
    for text, counts in words.items():
        vector = np.zeros(len(kept))
        for w, n in counts.items():
            if w in kept:
                vector[kept[w]] = n * math.log((len(texts) + 1) / (found[w] + 1))
        if vector.any():
            out[text] = vector / np.linalg.norm(vector)
    return out


def _cost(vectors, topics):
    return sum(((vectors[topics == t] - vectors[topics == t].mean(axis=0)) ** 2).sum() for t in np.unique(topics))


def _plain_run(vectors, k, rng):
    centers, topics = vectors[rng.choice(len(vectors), k, replace=False)], None
    while True:
        nearest = ((centers ** 2).sum(axis=1) - 2 * vectors @ centers.T).argmin(axis=1)
        if topics is not None and (nearest == topics).all():
            return _cost(vectors, topics)
        topics = nearest
        centers = np.array([vectors[topics == t].mean(axis=0) if (topics == t).any() else centers[t] for t in range(k)])


def test_as_good_as_the_best_plain_run(spark, sf0001):
    docs = catalog.prediction_docs(spark, sf0001)
    model = TopicModel.fit(docs)
    assigned = model.assign(docs).select("doc_id", "text_clean", "prediction", "topic").cache()
    rows = assigned.collect()
    assert len(rows) == docs.count()
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r["text_clean"], r["topic"]) == r["topic"]
    vectors = _vectors({t for t in by_text if t is not None})
    assert {t for t, topic in by_text.items() if topic is not None} == set(vectors)
    stacked, rng = np.array(list(vectors.values())), np.random.default_rng(1)
    best = min(_plain_run(stacked, 20, rng) for _ in range(10))
    assert _cost(stacked, np.array([by_text[t] for t in vectors])) <= 1.03 * best

    summary = topic_summary(assigned, model).collect()
    counted = Counter(r["topic"] for r in rows if r["topic"] is not None)
    assert {r["topic"]: r["documents"] for r in summary} == counted
    assert all(math.isclose(sum(r["label_shares"].values()), 1) and 0 < len(r["words"]) <= 10 for r in summary)


def test_texts_without_words_have_no_topic(spark):
    docs = spark.createDataFrame([("a", None, "x"), ("b", "", "x"), ("c", "de la", None)], "doc_id string, text_clean string, prediction string")
    for rows in (docs, docs.limit(0)):
        model = TopicModel.fit(rows)
        assigned = model.assign(rows)
        assert all(r["topic"] is None for r in assigned.collect())
        assert topic_summary(assigned, model).count() == 0


def test_more_groupings_take_no_more_passes(spark):
    words = ["playa", "sol", "mar", "tren", "bus", "avion", "queso", "pan"]
    texts = [(f"{a} {b} {c}",) for a in words for b in words for c in words]
    docs = spark.createDataFrame(texts, "text_clean string").coalesce(2)
    spark.sparkContext.setJobGroup("groupings", "ten groupings")
    try:
        model = TopicModel.fit(docs, topics=4, restarts=10)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(model.typical_words()) == 4
    # Ten groupings one after another would need several times as many.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("groupings")) < 80

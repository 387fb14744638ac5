"""Weekly risers and word clouds from stored daily counts, against counting the texts."""

import datetime as dt
import math
from collections import Counter

import pytest

from opinari.operators import aggregates
from opinari.operators.features import stop_words
from opinari.plans import catalog, word_trends


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_trending_words(spark, data_root, which):
    docs = catalog.prediction_docs(spark, f"{data_root}/{which}").where("ingested_at is not null").collect()
    stops, weeks = set(stop_words()), {}
    for r in docs:
        day = r.ingested_at.date()
        found = [w for w in (r.text_clean or "").split(" ") if len(w) >= 3 and w.lower() not in stops]
        weeks.setdefault((day - dt.timedelta(day.weekday()), r.prediction), Counter()).update(found)
    want = []
    for (week, label), now in weeks.items():
        past = sum((c for (w, own), c in weeks.items() if own == label and w < week), Counter())
        here, there, risen = sum(now.values()), sum(past.values()), []
        for word, a in now.items():
            b = past[word]
            if a >= 5 and there and a * there > b * here:
                r = (a + b) / (here + there)
                risen.append((-2 * (a * math.log(a / (here * r)) + (b and b * math.log(b / (there * r)))), word, a, b))
        want += [(str(week), str(label), i + 1, round(-s, 6)) for i, (s, *_) in enumerate(sorted(risen)[:20])]
    got = catalog.trending_words(spark, f"{data_root}/{which}").collect()
    assert sorted((str(r.week), str(r.prediction), r.rank, round(r.score, 6)) for r in got) == sorted(want)


def test_word_cloud_of_any_days(spark, sf0001):
    docs = catalog.prediction_docs(spark, sf0001)
    counts = word_trends.daily_word_counts(docs)
    for start, end in ((None, None), ("2026-03-01", "2026-04-02")):
        chosen = aggregates.in_day_range(docs.where("ingested_at is not null"), start, end)
        assert word_trends.top_words(counts, "positivo", start, end).collect() == aggregates.top_words(chosen, "positivo", filtered=True).collect()

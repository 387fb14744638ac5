import datetime as dt

import pytest

from opinari.plans.lookup import lookup_comments
from opinari.plans.scoring import predict_texts

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def bronze(spark):
    rows = [(i, f"text {i}", "positivo", dt.datetime(2026, 3, 1, 23, 30, tzinfo=UTC) + dt.timedelta(days=i))
            for i in range(5)]
    return spark.createDataFrame(rows, "id long, texto string, sentimiento string, ingested_at timestamp")


def test_lookup_by_ids(spark, bronze):
    got = lookup_comments(bronze, ids=[3, 1, 3, 99, None]).orderBy("id").collect()
    assert [r["id"] for r in got] == [1, 3]
    assert got[0]["fecha"] == "2026-03-02" and got[0]["texto"] == "text 1"
    again = lookup_comments(bronze, ids=[1, 3]).orderBy("id").collect()
    assert again == got
    ids_df = spark.createDataFrame([(3,), (3,), (4,), (7,)], "id long")
    assert sorted(r["id"] for r in lookup_comments(bronze, ids=ids_df).collect()) == [3, 4]


def test_lookup_first_n(spark, bronze):
    assert [r["id"] for r in lookup_comments(bronze, n=2).collect()] == [0, 1]
    assert lookup_comments(bronze, n=50).count() == 5
    assert lookup_comments(bronze, n=0).count() == 0
    with pytest.raises(ValueError):
        lookup_comments(bronze, n=-1)


def test_predict_texts_adhoc_cleaning(spark):
    from opinari.operators.naive_bayes import SentimentModel
    train = spark.createDataFrame([("good bad", "a"), ("bad", "b")], "text_clean string, label string")
    model = SentimentModel.fit(train)
    requests = spark.createDataFrame([(1, "Good - Bad"), (2, "  "), (3, None)], "request_id long, text string")
    standard, rejects = predict_texts(requests, model=model)
    adhoc, _ = predict_texts(requests, model=model, cleaning="adhoc")
    assert [r["request_id"] for r in standard.collect()] == [1] == [r["request_id"] for r in adhoc.collect()]
    assert sorted((r["request_id"], r["reason"]) for r in rejects.collect()) == [(2, "blank_text"), (3, "null_text")]
    # "good  bad" keeps an empty token, which is a feature of its own.
    assert standard.first()["probabilities"] != adhoc.first()["probabilities"]

import math

import pytest
from opinari.operators.features import stop_words
from tests import brute

# Small made-up comments with three labels; one label-less row, one stop-word-only text,
# punctuation-only text and a tie in label counts between "neg" and "neu".
ROWS = [
    ("a.csv", 1, "Great service, truly great!", "pos"),
    ("a.csv", 2, "great food and great staff", "pos"),
    ("a.csv", 3, "terrible service", "neg"),
    ("a.csv", 4, "awful and terrible food", "neg"),
    ("a.csv", 5, "the service was ok", "neu"),
    ("a.csv", 6, "ok food, fine", "neu"),
    ("b.csv", 1, "!!!", "pos"),
    ("b.csv", 2, "the and of", "neu"),
    ("b.csv", 3, "great", None),
    ("b.csv", 4, None, "neg"),
    ("b.csv", 5, " leading space", "neg"),
]
SCHEMA = "source_file string, record_no long, texto string, etiqueta string"


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _expected_rows():
    stop = set(stop_words())
    kept = [r for r in ROWS if r[2] is not None and r[3] is not None]
    toks = [brute.tokens(brute.clean(r[2]), stop) for r in kept]
    feats, _ = brute.tfidf(toks)
    return kept, toks, feats


def test_bucket_vectors_match_known_values():
    want = {"": 3420, "a": 8803, "ab": 3655, "abc": 7784, "abcd": 9676, "great": 16110,
            "service": 10988, "terrible": 10076}
    assert {w: brute.bucket(w) for w in want} == want


def test_stop_word_union_size(spark):
    assert len(stop_words()) == 489


def _split_unit(i):
    import hashlib
    return int(hashlib.md5(f"42:split:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32

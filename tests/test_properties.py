"""Property checks of the cleaning functions against plain Python on random mixed-script text."""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opinari.functions.text import clean_text, clean_text_adhoc, clean_text_folded, strip_text
from tests import brute

# Characters the cleaners treat differently: ASCII, the six white-space characters,
# no-break and other Unicode spaces, accented and special letters, punctuation, emoji.
ALPHABET = list("aZ09_ -.,!?\u00a1\u00bf'\"\t\n\x0b\f\r") + [
    "\u00a0", "\u2003", "\u0085", "\ufeff", "\u00e9", "\u00d1", "\u00fc", "\u00e7", "\u0130", "\u212a",
    "\u00df", "\u03a3", "\u00f8", "\U0001f642", "\u0301"]
TEXTS = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=30), min_size=1, max_size=60)

# Unicode white space as stripped from submitted texts.
_EDGE = "[\t\n\x0b\f\r \x85\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _py_adhoc(t):
    return re.sub(r"[^A-Za-z0-9_ \t\n\x0b\f\r]", "", t).lower()


def _py_strip(t):
    return re.sub(f"^{_EDGE}+|{_EDGE}+$", "", t)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_cleaners_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", clean_text("t").alias("c"), clean_text_adhoc("t").alias("a"),
                     clean_text_folded("t").alias("f"), strip_text("t").alias("s")).collect()
    for r in rows:
        assert r["c"] == brute.clean(r["t"])
        assert r["a"] == _py_adhoc(r["t"])
        assert r["s"] == _py_strip(r["t"])
        assert r["f"].isascii() and r["f"] == r["f"].lower()
        assert len(r["f"]) >= len(r["c"])


def test_json_export_round_trip(spark, sf0001):
    from opinari.operators.export import predictions_json
    from opinari.plans.catalog import prediction_docs
    docs = prediction_docs(spark, sf0001)
    exported = {r["doc_id"]: json.loads(r["json"]) for r in predictions_json(docs).collect()}
    for d in docs.collect():
        j = exported[d["doc_id"]]
        assert j["id"] == d["doc_id"]
        assert j["comment_id"] == (d["comment_id"] or 0)
        assert j["text_original"] == (d["text_original"] or "")
        assert j["prediction"] == (d["prediction"] or "")
        assert abs(j["confidence"] - (d["confidence"] or 0.0)) < 1e-6
        assert set(j["probabilities"]) == set(d["probabilities"] or {})
        if d["ingested_at"] is None:
            assert j["ingested_at"] is None
        else:
            want = d["ingested_at"].strftime("%Y-%m-%dT%H:%M:%S")
            if d["ingested_at"].microsecond:
                want += ".%06d" % d["ingested_at"].microsecond
            assert j["ingested_at"] == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot", "z"]), st.integers(0, 10_000)), min_size=1,
                max_size=300, unique=True),
       st.integers(1, 9))
def test_sorted_positions_match_python(spark, keys, parts):
    from opinari.operators.row_ids import assign_sorted_positions
    df = spark.createDataFrame(keys, "f string, n long").repartition(parts)
    got = {(r["f"], r["n"]): r["position"]
           for r in assign_sorted_positions(df, [F.col("f"), F.col("n")], "position").collect()}
    want = {k: i for i, k in enumerate(sorted(keys))}
    assert got == want

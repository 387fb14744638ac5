"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from opinari.llm import search

DOCS = "doc_id long, text string, score string, terms string"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def terms(text):
    return re.findall(search.TERM, lowered(text))


def scored(docs, items, k):
    """Every document scored for every item, by the formula."""
    counts = [(key, Counter(terms(text))) for key, text in docs]
    size = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) for t in set(terms(text))}
        found = []
        for key, c in counts:
            m = 10 + 90 * sum(c.values()) * size // max(total, 1)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                found.append((-score, key is not None, key))
        out += [(item, i + 1, key, -score) for i, (score, _, key) in enumerate(sorted(found)[:k])]
    return sorted(out, key=str)


# Made-up texts: a third are copies of one, others share words, are empty, null or long.
WORDS = [f"w{i}" for i in range(60)] + ["Élan", "naïve", "x-ray", "\U0001F600"]
TEXTS = [(i * 37 % 1009, " ".join(WORDS[(i * j * j + j) % len(WORDS)] for j in range(i % 40)) if i % 3 else "the same Words, always w1 w2")
         for i in range(400)] + [(None, "w1 w3 élan"), (None, None), (2000, ""), (2001, "...!"), (2002, "w5 " * 20_000), (7, "w1 W1 w1")]
ITEMS = [(0, "W1 w2, w3"), (1, "always the same"), (2, "élan Élan naïve \U0001F600"), (3, ""), (4, None), (5, "unheard of"), (6, " ".join(WORDS))]


@pytest.mark.parametrize("k", [1, 10])
@pytest.mark.parametrize("ranges", [16, 4096])
def test_equals_scoring_every_document(spark, monkeypatch, k, ranges):
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in TEXTS], DOCS).repartition(3, "text")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    monkeypatch.setattr(search, "ITEMS", 3)
    index, with_terms, _ = search.build_index(docs, largest=ranges)
    got = search.search(index, with_terms, items, k).select("item_id", "rank", "document", "score").collect()
    assert sorted(map(tuple, got), key=str) == scored(TEXTS, ITEMS, k)


def test_nothing_to_search_or_to_search_for(spark):
    docs, items = spark.createDataFrame(TEXTS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id int, text string")
    for some, wanted in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("doc_id = 2001"), items)):
        index, with_terms, _ = search.build_index(some)
        assert search.search(index, with_terms, wanted).isEmpty()


def test_a_stored_index_is_read_range_by_range(spark, tmp_path):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").coalesce(1)
    index, with_terms, _ = search.build_index(docs, largest=16)
    stored = search.store_index(index, str(tmp_path / "index"))
    files = [pq.ParquetFile(path).metadata for path in (tmp_path / "index").glob("*.parquet")]
    groups = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert len(groups) > 20 and set(groups) == {1}
    got = search.search(stored, with_terms, spark.createDataFrame(ITEMS, "item_id int, text string"), 10)
    assert sorted(map(tuple, got.select("item_id", "rank", "document", "score").collect()), key=str) == scored(TEXTS, ITEMS, 10)

"""Every corpus operator on small rows, against plain Python versions of what it computes."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from opinari.llm import bpe, fingerprint, language_model, mixing, near_duplicates, pii, quality_model, quality_rules, repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hashes string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def prose(seed, n):
    """Made-up words, the same for the same seed."""
    return [f"w{zlib.crc32(f'{seed}-{i}'.encode()) % 5000}" for i in range(n)]


def invented_texts():
    """Made-up documents: copies, near copies, shared passages, personal data, empty, null and long ones."""
    passage, base = " ".join(prose("passage", 60)), prose("base", 200)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (20, 90, 199)]
    return [None, "", " \t\n", "one", "One", "one two", " ".join(base), " ".join(base).upper(), *near,
            *(" ".join(prose(i, 40)) + "\n" + passage + "\n" + " ".join(prose(-i, 30)) for i in range(1, 6)),
            "write to jo.doe+x@mail.example.org, or a@b, or @, 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5",
            "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +49 (30) 1234-5678 or +1 2",
            "été \U0001F600 café noir   don't  stop <|endoftext|> 12345\r\nx", "same line\nsame line\n\nsame line",
            " ".join(prose("long", 30_000)), " ".join(["again"] * 500)]


@pytest.fixture(scope="module")
def texts():
    rows = [(i * 7 % 101, text) for i, text in enumerate(invented_texts())]
    return {key: text for key, text in rows}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    """A documents table with a hot source and a column whose name clashes with working columns."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, "en", (None, "a", "b", "a", "a")[k % 5], len(t or ""), "x") for k, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(k, int(len(words_of(t)) > 20), 0) for k, t in texts.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("query", [
    mixing.taken_documents, pii.personal_data, language_model.scored_documents, bpe.encoded_documents,
    quality_rules.judged_documents, fingerprint.edited_documents, near_duplicates.grouped_documents,
    repeats.documents_without_repeats, quality_model.scored_documents], ids=lambda q: q.__module__.split(".")[-1])
def test_empty_table_and_odd_rows(spark, empty, odd, query):
    assert query(spark, empty).count() == 0
    documents = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    assert query(spark, odd).count() == documents.count()


def test_near_duplicates(spark, tables, texts):
    sets = {}
    for key, text in texts.items():
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in links:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_duplicates.grouped_documents(spark, tables))
    assert {k: r.component_id for k, r in found.items()} == group
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(s) for k, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_distinct_texts_stay_whatever_their_ids(spark):
    one, two, three = (" ".join(prose(name, 30)) for name in ("one", "two", "three"))
    rows = [(None, one), (None, two), (None, two), (7, one), (7, three), (7, three), (8, three), (None, None), (None, ""), (7, " ")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter(
        [(7, one), (None, two), (7, three), (None, None), (None, ""), (7, " ")])


def test_families_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    base = prose("family", 120)
    rows = [(i, " ".join(base[:i] + [f"x{i}"] + base[i + 1:])) for i in range(60)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_repeats(spark, tables, texts):
    first, windows = {}, defaultdict(list)
    for key in sorted(texts):
        w = words_of(texts[key])
        for i in range(len(w) - 19):
            window = tuple(w[i:i + 20])
            if first.setdefault(window, (key, i)) != (key, i):
                windows[key].append(i)
    found = by_id(repeats.documents_without_repeats(spark, tables))
    for key, text in texts.items():
        gone = {i + j for i in windows[key] for j in range(20)}
        kept = [x for i, x in enumerate(words_of(text)) if i not in gone]
        assert (found[key].n_removed, found[key].kept_sha256) == (len(gone), sha(" ".join(kept)))


def test_language_model(spark, tables, texts):
    lower = {k: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(t)] + [None] for k, t in texts.items()}
    held = {k for k in texts if zlib.crc32(str(k).encode()) % 10 == 0}
    counts = Counter(w for k, tokens in lower.items() if k not in held for w in tokens)
    n, v = sum(counts.values()), len(counts)
    for key, row in by_id(language_model.scored_documents(spark, tables)).items():
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in lower[key])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (key in held, len(lower[key]), n)
        assert row.n_known == sum(counts[w] > 0 for w in lower[key])
        assert row.base_score == pytest.approx(base, rel=1e-9) and row.score < 0


def test_bigram_scores(spark, tables, texts):
    lower = {k: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(t)] + [None] for k, t in texts.items()}
    trained = [tokens for k, tokens in lower.items() if zlib.crc32(str(k).encode()) % 10]
    alone = Counter(w for tokens in trained for w in tokens)
    pairs = Counter(p for tokens in trained for p in zip([None, *tokens], tokens))
    unit = 1 / (sum(alone.values()) + 0.1 * (len(alone) + 1))
    level = lambda c: 2 ** (c.bit_length() - 1) if c else 0
    for key, row in by_id(language_model.scored_documents(spark, tables)).items():
        expected = 0
        for before, word in zip([None, *lower[key]], lower[key]):
            context = alone[before]
            trust = context / (context + 50)
            together = min(1, level(pairs[before, word]) / max(1, context))
            expected += math.log10(trust * together + (1 - trust) * (alone[word] + 0.1) * unit)
        assert row.score == pytest.approx(expected, rel=0.01)
    for before, context in alone.items():
        follow = sum(level(n) for (a, _), n in pairs.items() if a == before)
        assert follow <= context


def test_no_text_is_likelier_than_certain(spark):
    docs = spark.createDataFrame([(i, "" if i % 2 else None, True) for i in range(4)], "doc_id long, text string, train boolean")
    assert all(-1 < r.score <= 0 for r in language_model.score(docs).collect())


@pytest.mark.parametrize("n", [10, 10_000, 2_000_000])
def test_count_filter_grows_with_its_ngrams(n):
    hashes = np.random.default_rng(n).integers(0, 2**64, 2 * n, dtype=np.uint64)
    counts = np.arange(n, dtype=np.uint64) % np.uint64(9) + np.uint64(1)
    model = language_model.CountFilter.build(hashes[:n], counts)
    assert (model.levels(hashes[:n]) != np.frexp(counts.astype(float))[1]).mean() < 0.005
    assert (model.levels(hashes[n:]) > 0).mean() < 0.005


def test_tokens_round_trip(spark, tables, texts):
    from tokenizers import Tokenizer
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    theirs.no_truncation(), theirs.no_padding()
    for key, row in by_id(bpe.encoded_documents(spark, tables)).items():
        ids = theirs.encode(texts[key] or "", add_special_tokens=False).ids
        assert row.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert (row.n_tokens, row.decoded_sha256) == (len(ids), sha(theirs.decode(ids, skip_special_tokens=False)))


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data(spark, tables, texts):
    number = lambda m: re.sub("[^0-9]", "", m)
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15)}
    found = by_id(pii.personal_data(spark, tables))
    for key, text in texts.items():
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in patterns.items()
                 for m in re.finditer(pattern, text or "") if valid(m[0])]
        assert found[key].base_sha256 == sha(",".join(spans))
    assert sum(r.n_email for r in found.values()) == 1 and sum(r.n_card for r in found.values()) == 1


def test_addresses_with_endless_digits(spark):
    text = "0" * 5000 + "1.2.3.4 and 1.2.3." + "9" * 5000
    assert pii.SpanFinder()(text)[0] == ("ip", 0, 5007)


def test_quality_rules(spark, tables, texts):
    for key, row in by_id(quality_rules.judged_documents(spark, tables)).items():
        text, w = texts[key] or "", words_of(texts[key])
        lines = [x for x in text.split("\n") if words_of(x)]
        triples = Counter(zip(w, w[1:], w[2:]))
        covered = {i + j for i in range(len(w) - 2) if triples[tuple(w[i:i + 3])] > 1 for j in range(3)}
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(w) < 50 or 2 * len(covered) > len(w)) and not (row.base_failed and row.kept)


def test_lines_are_labelled_together():
    """Viterbi decoding against trying every labelling; texts may hold lines of both kinds."""
    good = [[" ".join(prose(f"{i}{j}", 9)) for j in range(5)] for i in range(40)]
    poor = [[" ".join(prose(f"p{i}", 9)), *["### $$$ %%% &&& ***"] * 3, " ".join(prose(f"q{i}", 9))] for i in range(20)]
    field = quality_rules.LineField.fit(good + poor, [1] * 40 + [0] * 20)
    assert field.labels(poor[0]) == [1, 0, 0, 0, 1] and set(field.labels(good[0])) == {1}
    for lines in (poor[1], good[1][:2] + poor[2][:3], ["###", "a", "", "a b c $"]):
        scores = quality_rules._rows(lines) @ field.emit
        total = lambda path: sum(s[p] for s, p in zip(scores, path)) + sum(field.move[a, b] for a, b in zip(path, path[1:]))
        assert total(field.labels(lines)) == pytest.approx(max(map(total, product((0, 1), repeat=len(lines)))))


def test_fingerprints(spark, tables, texts):
    keys = sorted(texts)
    found = by_id(fingerprint.edited_documents(spark, tables))
    for key, following in zip(keys, keys[1:] + keys[:1]):
        text, other = texts[key] or "", texts[following] or ""
        cut = len(text) // 4
        assert found[key].edited_sha256 == sha(text[:len(text) - cut] + other[:cut])
        assert found[key].near_next == pytest.approx(fingerprint.likeness(found[key].fingerprint, found[following].fingerprint))


def test_fingerprints_of_long_pieces_and_many_equal_ones():
    assert fingerprint.write(fingerprint.vector("a line\n" * 65_536)) != fingerprint.write(fingerprint.vector(""))
    # Made-up texts without any line break or sentence, whose last quarter is replaced.
    for text in (" ".join(prose("one piece", 900)), "again " * 900, "x" * 9000 + "y" * 3000):
        edited = text[:len(text) * 3 // 4] + " ".join(prose("other", 900))[:len(text) // 4]
        assert fingerprint.likeness(*(fingerprint.write(fingerprint.vector(t)) for t in (text, edited))) > 0.4


def test_fingerprints_add_up():
    whole = fingerprint.write(fingerprint.vector("a line\nanother line\na third"))
    assert fingerprint.write(fingerprint.vector("a third\na line\nanother line")) == whole
    assert fingerprint.delete(fingerprint.insert(whole, "more\nlines"), "lines\nmore") == whole


def test_mix(spark, tables, texts):
    found = by_id(mixing.taken_documents(spark, tables))
    source = lambda key: (None, "a", "b", "a", "a")[key % 5]
    sizes, taken = Counter(), Counter()
    for key, row in found.items():
        assert row.size == len(words_of(texts[key])) and 0 <= row.taken <= 3 * row.size
        sizes[source(key)] += row.size
        taken[source(key)] += row.taken
    for key, row in found.items():
        assert row.source_size == sizes[source(key)] and row.target <= 3 * row.source_size
        # The last, shorter block of a source may fall into the cut pass.
        assert abs(taken[source(key)] - row.target) < mixing.BLOCK_WORDS
    assert by_id(mixing.taken_documents(spark, tables)) == found
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words_of(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_quality_model_on_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [(r.score, labels[r.doc_id]) for r in quality_model.scored_documents(spark, sf001).where("held_out").collect()
            if labels.get(r.doc_id) is not None]
    good, bad = ([s for s, label in rows if label == which] for which in (1, 0))
    ahead = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert ahead > 0.75


def test_mix_with_clashing_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clashing = docs.withColumns({c: F.lit(c) for c in ("size", "target", "source_size", "shard", "taken", "_words", "a.b")})
    mixed = mixing.mix_documents(clashing)
    assert mixed.columns == clashing.columns
    assert {tuple(r) for r in mixed.select("size", "taken", "`a.b`").collect()} == {("size", "taken", "a.b")}
    assert mixed.count() == mixing.mix_documents(docs).count()


@pytest.mark.parametrize("which", ["tables", "empty", "odd"])
def test_pipeline(spark, request, which):
    """Every stage runs on small, empty and odd tables, and the tokens are those of some of the words."""
    found = corpus_pipeline.run(spark, request.getfixturevalue(which)).collect()
    assert all(r.n_tokens == len(r.ids) // 4 > 0 for r in found)
    assert bool(found) == (which != "empty")


def test_slots_of_a_mix_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, "a b c d " * 50, f"s{i % 3}") for i in range(100)], "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    assert mixed.collect()
    joins = [line for line in mixed._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "_block" in line]
    assert joins and not any("BroadcastHashJoin" in line for line in joins)


def test_lexicon_counts_the_words_of_all_texts(spark):
    texts = spark.range(3000, numPartitions=1).selectExpr("if(id < 2500, 'early words', 'late late late late late late  late') AS text")
    texts = texts.unionByName(spark.createDataFrame([(None,), ("",)], "text string"))
    assert bpe.frequent_words(texts, size=2) == ["late", "early"]


def test_workers_encode_large_batches_in_pieces():
    texts = pa.array(["a" * (3 << 20), None, "b" * (3 << 20)])
    assert [part.to_pylist() for part in bpe._cut([texts, texts[:0]])] == [texts[:2].to_pylist(), texts[2:].to_pylist()]

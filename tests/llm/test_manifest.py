"""The Merkle manifest against a plain tree built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from opinari.llm.manifest import folded, manifest

SCHEMA = "doc_id long, lang string, text string, leaf string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """(root, one list of (before, after) per leaf)."""
    proofs, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(places):
            start = place // 8 * 8
            proofs[i].append(("".join(level[start:place]), "".join(level[place + 1:start + 8])))
            places[i] //= 8
        level = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)]
    return level[0], proofs


def plain_manifest(rows):
    groups = {}
    for doc_id, lang, text in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))
        groups.setdefault(lang, []).append(((doc_id is not None, doc_id or 0), leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, leaf in sorted(groups[name])]) for name in names]
    root, above = plain_tree([subroot for subroot, _ in trees])
    return sorted((leaf, subroot, root, tuple(proof + top))
                  for name, (subroot, proofs), top in zip(names, trees, above)
                  for (_, leaf), proof in zip(sorted(groups[name]), proofs))


def rows_with(sizes):
    """Made-up rows in groups of the given sizes, with null keys, repeated rows and null and empty texts."""
    rows = [(i * 7919 % 100_003, lang, (None, "", "é", "same")[i % 4]) for lang, n in sizes.items() for i in range(n)]
    return rows + [(None, "es", "x"), (None, "es", "x"), (None, "es", None), (5, "es", "copy"), (5, "es", "copy")]


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "a": 8, "é": 1}, {"en": 5200, None: 513, **{f"l{i}": 1 for i in range(70)}}],
                         ids=["tiny", "runs", "several rounds"])
def test_equals_a_plain_tree(spark, sizes):
    rows = rows_with(sizes)
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    got = manifest(docs, ("doc_id", "text"))
    found = got.select("leaf", "subroot", "root", "proof", folded(F.col("leaf"), F.col("proof")).alias("again")).collect()
    assert all(r.again == r.root for r in found)
    assert sorted((r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.proof)) for r in found) == plain_manifest(rows)


def test_an_altered_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "en", str(i), "", "") for i in range(20)], SCHEMA)
    proved = manifest(docs, ("doc_id", "text"))
    assert proved.where(folded(F.sha2(F.lit("altered").cast("binary"), 256), F.col("proof")) == F.col("root")).isEmpty()


def test_no_rows(spark):
    got = manifest(spark.createDataFrame([], SCHEMA), ("doc_id", "text"))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof"] and got.isEmpty()

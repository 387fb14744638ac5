"""Hash-tree audit of small archives against a direct comparison."""

from opinari.llm.fixity import damaged_records, hash_tree

SCHEMA = "archive string, offset long, record_id long, content string, sha256 string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "clashing name") for r in rows], SCHEMA)


def audit(spark, ours, theirs):
    found = damaged_records(table(spark, ours), table(spark, theirs), ranges=(16, 4)).collect()
    return {(r.archive, r.offset): r.damage for r in found}


# Made-up records: two archives, one without a name, with empty and missing content.
RECORDS = [(a, 3 * i, i, None if i == 5 else "" if i == 6 else f"page {i}") for a in ("a", None) for i in range(40)]


def test_damage_is_located(spark):
    theirs = [r for r in RECORDS if r[:2] != ("a", 9)]
    theirs = [(*r[:3], "other") if r[:2] == (None, 60) else r for r in theirs]
    theirs = [(*r[:3], "") if r[:2] == ("a", 15) else r for r in theirs] + [("b", 0, 7, "new")]
    assert audit(spark, RECORDS, theirs) == {
        ("a", 9): "missing", (None, 60): "changed", ("a", 15): "changed", ("b", 0): "added"}


def test_equal_replicas_in_any_order(spark):
    assert audit(spark, RECORDS, RECORDS[::-1]) == {}
    assert audit(spark, [], []) == {}


def test_empty_replica_misses_everything(spark):
    assert audit(spark, RECORDS, []) == {r[:2]: "missing" for r in RECORDS}


def test_repeated_records_and_missing_offsets(spark):
    odd = [("a", 1, 1, "x")] * 3 + [("a", None, 2, "y"), ("a", None, 3, "z")]
    assert audit(spark, odd, odd[::-1]) == {}
    assert audit(spark, odd, odd[1:]) == {("a", 1): "changed"}
    assert list(audit(spark, odd, odd[:-1]).values()) == ["missing"]


def test_root_is_one_row(spark):
    root, *_, records = hash_tree(table(spark, RECORDS), ranges=(16, 4))
    assert root.count() == 1 and records.count() == len(RECORDS)

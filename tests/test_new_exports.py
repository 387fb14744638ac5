"""Files appended to bronze as they arrive, and backfills that score new texts only."""

import pytest

from opinari.plans.new_exports import ingest_new_exports, loaded_files, read_comments
from opinari.plans.scoring import backfill_predictions

# Made-up exports: b repeats a; c has a's records in another order; d differs from a by an empty field
# that is quoted; e and f hold no records; g repeats c.
A = 'texto,etiqueta\n"hola, sí",positivo\nmal,negativo\n,neutral\n'
C = 'texto,etiqueta\nmal,negativo\n"hola, sí",positivo\n,neutral\n'
EXPORTS = {"a.csv": A, "b.csv": A, "c.csv": C, "d +1.csv": A.replace("\n,n", '\n"",n'),
           "e.csv": "texto,etiqueta\n", "f.csv": "texto,etiqueta\n", "g.csv": C}
COPIES = {"b.csv": "a.csv", "f.csv": "e.csv", "g.csv": "c.csv"}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("arrivals", [[7], [1, 1, 5], [2, 3, 2]])
def test_same_rows_however_files_arrive(spark, tmp_path, arrivals):
    drop, root = tmp_path / "drop", str(tmp_path / "bronze")
    drop.mkdir()
    names, before = sorted(EXPORTS), []
    for count in arrivals:
        for name in names[:count]:
            (drop / name).write_text(EXPORTS[name], encoding="utf-8")
        names = names[count:]
        rows = _rows(ingest_new_exports(spark, str(drop), root))
        assert rows[:len(before)] == before
        before = rows
    assert [r[:4] for r in before] == [
        (0, "a.csv", "hola, sí", "positivo"), (1, "a.csv", "mal", "negativo"), (2, "a.csv", None, "neutral"),
        (3, "c.csv", "mal", "negativo"), (4, "c.csv", "hola, sí", "positivo"), (5, "c.csv", None, "neutral"),
        (6, "d +1.csv", "hola, sí", "positivo"), (7, "d +1.csv", "mal", "negativo"), (8, "d +1.csv", "", "neutral")]
    skipped = loaded_files(spark, root).where("repeats IS NOT NULL").select("source_file", "repeats")
    assert dict(_rows(skipped)) == COPIES
    (drop / "a.csv").write_text("texto,etiqueta\notro,neutral\n", encoding="utf-8")
    assert _rows(ingest_new_exports(spark, str(drop), root)) == before


def test_rows_of_an_unfinished_load_do_not_count(spark, tmp_path):
    drop, root = tmp_path / "drop", tmp_path / "bronze"
    drop.mkdir()
    (drop / "a.csv").write_text(A, encoding="utf-8")
    first = _rows(ingest_new_exports(spark, str(drop), str(root)))
    spark.read.parquet(f"{root}/rows/load=1").write.parquet(f"{root}/rows/load=2")
    assert _rows(read_comments(spark, str(root))) == first
    (drop / "c.csv").write_text(C, encoding="utf-8")
    assert [r[0] for r in _rows(ingest_new_exports(spark, str(drop), str(root)))] == list(range(6))

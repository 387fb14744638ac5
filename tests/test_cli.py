import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    return subprocess.run([sys.executable, "-m", "opinari", *args], cwd=ROOT, capture_output=True, text=True,
                          timeout=600)


def test_help_lists_jobs():
    res = _run("--help")
    assert res.returncode == 0
    for job in ("ingest", "train", "backfill", "refresh", "stream", "predict", "query"):
        assert job in res.stdout


def test_failed_training_exits_non_zero_and_writes_no_metrics(tmp_path):
    res = _run("--master", "local[2]", "train", str(tmp_path / "missing-bronze"), str(tmp_path / "models"))
    assert res.returncode == 1
    assert "opinari train failed" in res.stderr
    assert not (tmp_path / "models" / "v1.0.0" / "metrics").exists()


def test_query_writes_a_job_result(tmp_path, sf0001):
    out = tmp_path / "stats"
    res = _run("--master", "local[2]", "query", "prediction_stats", sf0001, "--param", "start_date=2026-03-03",
               "--param", "end_date=2026-03-05", "--out", str(out))
    assert res.returncode == 0, res.stderr[-2000:]
    import json
    rows = [json.loads(line) for f in out.glob("part-*.json") for line in f.read_text().splitlines()]
    trend = sum(r["count"] for r in rows if r["kind"] == "trend")
    assert trend == sum(r["count"] for r in rows if r["kind"] == "distribution") > 0


def test_ingest_splits_single_line_files_and_appends_new_ones(tmp_path):
    drop = tmp_path / "drop"
    drop.mkdir()
    for name, counted in (("a.csv", "2 rows"), ("b.csv", "4 rows")):
        (drop / name).write_text(f"texto,etiqueta\nuno {name},positivo\ndos,negativo\n", encoding="utf-8")
        res = _run("--master", "local[2]", "ingest", str(drop), str(tmp_path / "bronze"), "--single-line", "--append")
        assert res.returncode == 0, res.stderr[-2000:]
        assert counted in res.stdout

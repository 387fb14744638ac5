"""Spark jobs against the SQL of their expected results, run in DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from opinari.plans import catalog
from opinari.plans.sql import load

TABLES = ("raw_comments", "comment_lines", "prediction_docs", "predict_requests")

CASES = [
    ("prediction_stats", catalog.prediction_stats),
    ("daily_label_counts", catalog.daily_label_counts),
    ("word_frequencies", catalog.word_frequencies),
    ("top_positive_words", catalog.top_words),
    ("newest_prediction_page", catalog.list_predictions),
    ("prediction_pages", catalog.page_walk),
    ("filtered_listing_walk", catalog.prediction_page_cursor_walk),
    ("label_validation", catalog.validate_labels),
    ("adhoc_clean_texts", catalog.clean_text_adhoc),
    ("folded_clean_lines", catalog.clean_text_folded),
    ("bronze_comments_by_position", catalog.comment_lookup),
    ("migrated_predictions", catalog.prediction_docs_to_table),
    ("daily_label_shares", catalog.daily_label_share),
    ("model_version_label_mix", catalog.model_version_summary),
    ("late_lines_by_arrival_day", catalog.late_lines_daily),
    ("daily_counts_without_retried_batches", catalog.remove_retried_batches),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


@pytest.mark.parametrize("sql_name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, sql_name, job, which):
    tables_dir = f"{data_root}/{which}"
    df = job(spark, tables_dir)
    cols, want = duck(tables_dir, load(sql_name))
    assert df.columns == cols
    got = df.collect()
    assert _rows(got) == _rows(want)
    assert not any(isinstance(x, float) and math.isnan(x) for r in got for x in r)


def test_backfills_keep_each_others_results_and_new_rows_count(spark, sf0001, tmp_path):
    records = spark.read.parquet(f"{sf0001}/raw_comments.parquet")
    records.limit(200).write.parquet(f"{tmp_path}/raw_comments.parquet")
    first = catalog.backfill_predictions(spark, str(tmp_path))
    catalog.backfill_stats(spark, str(tmp_path)).count()
    before = first.count()
    records.write.mode("append").parquet(f"{tmp_path}/raw_comments.parquet")
    assert catalog.backfill_predictions(spark, str(tmp_path)).count() > before > 0

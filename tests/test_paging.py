import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from opinari.operators.paging import effective_limit, list_page, page_walk
from opinari.plans.catalog import prediction_docs
from opinari.sources.predictions import default_missing


def test_limits():
    assert effective_limit(None) == 100 and effective_limit(1) == 1 and effective_limit(1001) == 1000
    with pytest.raises(ValueError):
        effective_limit(0)


def test_following_cursors_visits_every_row_once(spark, sf0001):
    docs = default_missing(prediction_docs(spark, sf0001)).cache()
    seen, cursor, pages = [], None, 0
    while True:
        page = list_page(docs, limit=97, cursor=cursor).collect()
        if not page:
            break
        pages += 1
        ids = [r["doc_id"] for r in page]
        assert ids == sorted(ids, reverse=True)
        assert {r["next_cursor"] for r in page} == {min(ids)}
        seen.extend(ids)
        cursor = page[0]["next_cursor"]
    total = docs.count()
    assert sorted(seen, reverse=True) == seen and len(seen) == len(set(seen)) == total
    assert pages == -(-total // 97)
    walk = {r["doc_id"]: r for r in page_walk(docs, limit=97).collect()}
    for i, doc in enumerate(seen):
        assert walk[doc]["page"] == i // 97 + 1
    docs.unpersist()


def test_filters_combine(spark, sf0001):
    docs = prediction_docs(spark, sf0001)
    page = list_page(docs, sentiment="negativo", start_date="2026-03-01", end_date=dt.date(2026, 3, 31),
                     limit=1000).collect()
    lo = dt.datetime(2026, 3, 1)
    hi = dt.datetime(2026, 4, 1)
    assert page and all(r["prediction"] == "negativo" and lo <= r["ingested_at"] < hi for r in page)
    expected = docs.filter((F.col("prediction") == "negativo") & (F.col("ingested_at") >= F.lit(lo))
                           & (F.col("ingested_at") < F.lit(hi))).count()
    assert len(page) == min(expected, 1000)


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_listing_filters_reach_the_scan(spark, sf0001):
    docs = prediction_docs(spark, sf0001)
    plan = plan_text(list_page(docs, sentiment="neutral", start_date="2026-03-01", cursor="69f"))
    assert "PushedFilters: [" in plan and "EqualTo(prediction,neutral)" in plan
    assert "LessThan(doc_id,69f)" in plan and "GreaterThanOrEqual(ingested_at" in plan
    assert "TakeOrderedAndProject" in plan


def test_catalog_listing_pushes_filters(spark, sf0001):
    from opinari.plans.catalog import list_predictions
    plan = plan_text(list_predictions(spark, sf0001, sentiment="neutral", start_date="2026-03-01"))
    assert "EqualTo(prediction,neutral)" in plan and "GreaterThanOrEqual(ingested_at" in plan


def test_day_partitions_are_pruned(spark, sf0001, tmp_path):
    from opinari.plans.migrate import docs_to_table
    table = docs_to_table(spark, prediction_docs(spark, sf0001), str(tmp_path / "table"))
    page = list_page(table, start_date="2026-03-01", end_date="2026-03-03", limit=1000, id_col="id",
                     date_partition_col="ingest_date")
    plan = plan_text(page)
    assert "PartitionFilters: [isnotnull(ingest_date" in plan and "ingest_date#" in plan
    rows = page.collect()
    assert rows and all(dt.date(2026, 3, 1) <= r["ingest_date"] <= dt.date(2026, 3, 3) for r in rows)
    assert len(rows) == table.filter(F.col("ingest_date").between("2026-03-01", "2026-03-03")).count()

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opinari.functions.time import (
    day_range_filter, day_string, iso_timestamp_string, parse_event_time, resolve_event_time, utc_date,
)
from opinari.streaming.stats import line_event_time

UTC = dt.timezone.utc


@pytest.mark.parametrize("text,expected", [
    ("2026-05-08T11:02:03", dt.datetime(2026, 5, 8, 11, 2, 3)),
    ("2026-05-08 11:02:03.123456", dt.datetime(2026, 5, 8, 11, 2, 3, 123456)),
    ("2026-05-08T11:02:03Z", dt.datetime(2026, 5, 8, 11, 2, 3)),
    ("2026-05-08T11:02:03+00:00", dt.datetime(2026, 5, 8, 11, 2, 3)),
    ("2026-05-08T11:02:03+02:00", dt.datetime(2026, 5, 8, 9, 2, 3)),
    ("2026-13-08T11:02:03", None),
    ("2026-05-08T11:02:03Z\n", None),
    ("yesterday", None),
    ("08/05/2026 11:02", None),
    ("1715170000", None),
    ("2026", None),
    ("", None),
    (None, None),
])
def test_parse_event_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(F.unix_micros(parse_event_time("s")).alias("u")).first()["u"]
    want = None if expected is None else int(expected.replace(tzinfo=UTC).timestamp() * 1_000_000)
    assert got == want


def test_line_times_must_be_written_plainly(spark):
    arrived = dt.datetime(2026, 5, 8, 12, 0, 0)
    texts = ["2026-05-08T11:02:03.123456+02:00", "2026-05-08 11:02:03", "2026-05-08T11:02:03.1234567",
             "2026-05-08T11:02:03+02", "2026-05-08T11:02:03+0200", "2026-05-08T11:02:03\n", "2026-02-30T11:02:03", None]
    lines = spark.createDataFrame([(i, t, arrived) for i, t in enumerate(texts)], "i int, ingested_at string, arrived_at timestamp")
    times = line_event_time(lines).orderBy("i")
    own = [r[0] for r in times.select(F.col("event_time") != F.col("arrived_at")).collect()]
    assert own == [True, True] + [False] * 6


def test_parse_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        df = spark.createDataFrame([("2026-05-08T11:02:03",)], "s string")
        got = df.select(F.unix_seconds(parse_event_time("s")).alias("u")).first()["u"]
        assert got == int(dt.datetime(2026, 5, 8, 11, 2, 3, tzinfo=UTC).timestamp())
        day = spark.range(1).select(day_string(F.lit(dt.datetime(2026, 5, 8, 2, 0, tzinfo=UTC))).alias("d"))
        assert day.first()["d"] == "2026-05-08"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_resolve_event_time_uses_one_clock(spark):
    now = dt.datetime(2026, 1, 1, 0, 0, tzinfo=UTC)
    df = spark.createDataFrame([("bad",), (None,), ("2026-05-08T00:00:00Z",)], "s string")
    got = [r["t"] for r in df.select(F.unix_seconds(resolve_event_time("s", now)).alias("t")).collect()]
    assert got[0] == got[1] == int(now.timestamp())
    assert got[2] == int(dt.datetime(2026, 5, 8, tzinfo=UTC).timestamp())


def test_day_range_bounds(spark):
    rows = [
        (dt.datetime(2026, 3, 1, 0, 0, tzinfo=UTC),),
        (dt.datetime(2026, 3, 2, 23, 59, 59, 999999, tzinfo=UTC),),
        (dt.datetime(2026, 3, 3, 0, 0, tzinfo=UTC),),
        (dt.datetime(2026, 2, 28, 23, 59, 59, tzinfo=UTC),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "ts timestamp")
    both = df.filter(day_range_filter("ts", "2026-03-01", "2026-03-02")).count()
    start_only = df.filter(day_range_filter("ts", "2026-03-01", None)).count()
    end_only = df.filter(day_range_filter("ts", None, dt.date(2026, 3, 2))).count()
    assert (both, start_only, end_only) == (2, 3, 3)


def test_iso_string_and_day(spark):
    rows = [(dt.datetime(2026, 5, 8, 1, 2, 3, tzinfo=UTC),), (dt.datetime(2026, 5, 8, 1, 2, 3, 450, tzinfo=UTC),),
            (None,)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = df.select(iso_timestamp_string("ts").alias("s"), utc_date("ts").alias("d")).collect()
    assert [r["s"] for r in got] == ["2026-05-08T01:02:03", "2026-05-08T01:02:03.000450", None]
    assert got[0]["d"] == dt.date(2026, 5, 8) and got[2]["d"] is None

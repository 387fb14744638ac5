import pytest
from pyspark.sql.utils import PythonException

from opinari.operators.validation import require_text, split_by_status, validate_labels


def test_validate_labels(spark):
    df = spark.createDataFrame(
        [("Positivo",), ("NEGATIVO",), ("neutral",), (" positivo",), ("neutral ",), ("",), (None,), ("mixto",)],
        "etiqueta string")
    got = [(r["label"], r["status"]) for r in validate_labels(df).collect()]
    assert got == [("positivo", "valid"), ("negativo", "valid"), ("neutral", "valid"),
                   (None, "unknown_label"), (None, "unknown_label"), (None, "unknown_label"),
                   (None, "null_label"), (None, "unknown_label")]
    ok, bad = split_by_status(validate_labels(df))
    assert ok.count() + bad.count() == df.count() and ok.count() == 3


def test_strict_mode_fails(spark):
    df = spark.createDataFrame([("positivo",), ("unknown",)], "etiqueta string")
    with pytest.raises(Exception) as err:
        validate_labels(df, strict=True).collect()
    assert "rejected label" in str(err.value)
    assert validate_labels(df.limit(1), strict=True).count() == 1
    assert not isinstance(err.value, PythonException)


def test_require_text(spark):
    df = spark.createDataFrame([(1, None), (2, "   "), (3, " \u00a0hola\t"), (4, "!!")], "request_id long, text string")
    ok, bad = require_text(df, "text")
    assert [(r["request_id"], r["text"]) for r in ok.orderBy("request_id").collect()] == [(3, "hola"), (4, "!!")]
    assert [(r["request_id"], r["reason"]) for r in bad.orderBy("request_id").collect()] == [
        (1, "null_text"), (2, "blank_text")]

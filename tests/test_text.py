import re

import pytest
from pyspark.sql import functions as F

from opinari.functions import text as patterns
from opinari.functions.text import (
    ACCENTED_LETTERS, BASE_LETTERS, clean_text, clean_text_adhoc, clean_text_folded, split_words, strip_text,
)

CASES = [
    ("¡Qué año MÁS bueno!", "qu ao ms bueno"),
    ("I've 99.9% a_b", "ive 999 a_b"),
    ("good - bad", "good bad"),
    (" hi there ", " hi there "),
    ("a\tb\nc", "a b c"),
    ("a\u00a0b", "ab"),
    ("!!!", ""),
    ("", ""),
    (None, None),
    ("\u212a", "k"),          # Kelvin sign lower-cases to an ASCII k
    ("x\x0b\x0c\ry", "x y"),
]


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr(F.col("t")).alias("c")).first()["c"]


@pytest.mark.parametrize("text,expected", CASES)
def test_clean_text(spark, text, expected):
    assert _one(spark, clean_text, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("good - bad", "good  bad"),
    ("¡Qué año!", "qu ao"),
    ("A\u00a0B", "ab"),
    ("Tab\tKept  ", "tab\tkept  "),
    (None, None),
    ("", ""),
])
def test_clean_text_adhoc(spark, text, expected):
    assert _one(spark, clean_text_adhoc, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("¡Qué año MÁS bueno!", "que ano mas bueno"),
    ("Çà Ñuñoa ü", "ca nunoa u"),
    ("emoji 🙂 ok", "emoji ok"),
    ("¿Cómo?", "como"),
])
def test_clean_text_folded(spark, text, expected):
    assert _one(spark, clean_text_folded, text) == expected


def test_accent_table_is_one_to_one():
    assert len(ACCENTED_LETTERS) == len(BASE_LETTERS)
    for src, dst in zip(ACCENTED_LETTERS, BASE_LETTERS):
        assert dst.isascii() and dst.isalpha() and src != dst
    for ch in "áéíóúñüçÁÉÍÓÚÑÜÇ":
        assert ch in ACCENTED_LETTERS


@pytest.mark.parametrize("text,expected", [
    ("  padded\t", "padded"),
    ("\u00a0nbsp\u00a0", "nbsp"),
    ("\r\nline\n", "line"),
    ("   ", ""),
    ("in side", "in side"),
])
def test_strip_text(spark, text, expected):
    assert _one(spark, strip_text, text) == expected


def test_split_words_keeps_empty_pieces(spark):
    df = spark.createDataFrame([(" a  b ",), ("",)], "t string")
    got = [r["w"] for r in df.select(split_words("t").alias("w")).collect()]
    assert got == [["", "a", "", "b", ""], [""]]


def test_cleaning_replaces_only_what_changes():
    assert re.findall(patterns._WHITE_RUN, "plain text of words") == []
    assert re.findall(patterns._WHITE_RUN, "a  b\tc \n d") == ["  ", "\t", " \n "]
    assert re.findall(patterns._NOT_KEPT, "well...! a_b") == ["...!"]

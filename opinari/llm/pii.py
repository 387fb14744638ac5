"""Personal data in texts, found by expanding anchors.

An Aho-Corasick automaton finds the characters and cues around which personal data
lies: at-signs, digits, plus signs, schemes and identifier cues. Small local parsers
then settle where the email, address, number or account begins and ends, and validate
it. Nothing else of the text is parsed.

Kinds: ``email``; ``ip`` (four parts up to 255); ``card`` (13 to 19 digits that pass the
Luhn check); ``phone`` (plus sign, 9 to 15 digits); ``url`` (a web address that carries a
user name before its host); ``account`` (a token, key, password or account number that
follows its cue). Spans of one kind never overlap; positions count code points and the
end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.llm.texts import documents, each, per_text

KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_HOST = re.compile(r"[A-Za-z0-9._~%!$&'*+,;=:-]+@[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s\"'<>]*)?")
_VALUE = re.compile(r"[ ]{0,2}[:=#][ ]{0,2}[\"']?([A-Za-z0-9_+/.-]{6,}=*)")
_SCHEMES = ("http://", "https://", "ftp://")
_CUES = ("account", "iban", "token", "api_key", "secret", "password")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, anchors in (("@", ("@",)), ("digit", tuple("0123456789")), ("+", ("+",)), ("scheme", _SCHEMES),
                          ("cue", tuple(c for cue in _CUES for c in (cue, cue.capitalize(), cue.upper())))):
        for anchor in anchors:
            found.add_word(anchor, (kind, len(anchor)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


class SpanFinder:
    """Calls of an instance return the sorted (kind, start, end) spans of one text."""

    def __init__(self):
        self._anchors = _automaton()

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        spans = []
        # End of the last match of each kind, kept or not: the search goes on from there.
        email = ip = number = phone = url = account = 0
        for last, (anchor, length) in self._anchors.iter(text):
            if anchor == "digit":
                if last >= number and (m := _NUMBER.match(text, last)):
                    number = m.end()
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and luhn(digits):
                        spans.append(("card", last, number))
                if last >= ip and text[last + 1:last + 2] == ".":
                    start = last
                    while start > ip and text[start - 1] in _DIGITS:
                        start -= 1
                    if m := _IP.match(text, start):
                        ip = m.end()
                        parts = [part.lstrip("0") for part in m[0].split(".")]
                        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                            spans.append(("ip", start, ip))
            elif anchor == "@":
                start = last
                while start > email and text[start - 1] in _LOCAL:
                    start -= 1
                if start < last and (m := _DOMAIN.match(text, last + 1)):
                    email = m.end()
                    spans.append(("email", start, email))
            elif anchor == "+":
                if last >= phone and (m := _PHONE.match(text, last)):
                    phone = m.end()
                    if 9 <= sum(c in _DIGITS for c in m[0]) <= 15:
                        spans.append(("phone", last, phone))
            elif anchor == "scheme":
                if last >= url and (m := _USER_HOST.match(text, last + 1)):
                    url = m.end()
                    spans.append(("url", last + 1 - length, url))
            elif last >= account and (m := _VALUE.match(text, last + 1)) and _DIGITS.intersection(m[1]):
                account = m.end(1)
                spans.append(("account", m.start(1), account))
        return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first one names it."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def spans(text: Column) -> Column:
    """Spans of personal data as an array of (kind, start, end), by kind and start; null texts have none."""
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = SpanFinder()
        return each(arrays, per_text(lambda x: [dict(zip(("kind", "start", "end"), s)) for s in find(x)], _SPANS))

    run.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<struct<kind:string,start:int,end:int>>")(text)


def masked(text: Column) -> Column:
    """The text with its personal data replaced by the kind's name, e.g. ``[EMAIL]``; null stays null."""
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = SpanFinder()
        return each(arrays, per_text(lambda x: mask(x, find(x)), pa.string()))

    run.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.when(text.isNotNull(), F.arrow_udf(run, "string")(text))


def mask_documents(docs: DataFrame) -> DataFrame:
    """Documents with personal data masked in ``text`` and ``n_chars`` counted anew; other columns stay."""
    return docs.withColumn("text", masked(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = documents(spark, tables_dir).select("doc_id", spans(F.col("text")).alias("found"))
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.filter("found", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"),
                        _written(F.col("found")).alias("spans"))

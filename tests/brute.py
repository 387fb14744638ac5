"""Plain-Python versions of the model maths, used to check the Spark jobs on small inputs."""

from __future__ import annotations

import math
import re

M32 = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & M32


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, returned as a signed int."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed
    n = len(data)
    rounded = n & ~3
    for i in range(0, rounded, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = _rotl((k * c1) & M32, 15)
        h ^= (k * c2) & M32
        h = (_rotl(h, 13) * 5 + 0xE6546B64) & M32
    k = 0
    tail = n & 3
    if tail == 3:
        k ^= data[rounded + 2] << 16
    if tail >= 2:
        k ^= data[rounded + 1] << 8
    if tail >= 1:
        k ^= data[rounded]
        k = _rotl((k * c1) & M32, 15)
        h ^= (k * c2) & M32
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & M32
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & M32
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(word: str, buckets: int = 16384) -> int:
    return murmur3_32(word.encode("utf-8")) % buckets


def clean(text: str) -> str:
    t = re.sub(r"[^A-Za-z0-9_ \t\n\x0b\f\r]", "", text.lower())
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", t)


def tokens(text_clean: str, stop: set[str]) -> list[str]:
    pieces = re.split(r"[ \t\n\x0b\f\r]", text_clean.lower())
    while pieces and pieces[-1] == "":
        pieces.pop()
    if text_clean == "":
        pieces = [""]
    return [p for p in pieces if p not in stop]


def tfidf(docs: list[list[str]], buckets: int = 16384) -> tuple[list[dict[int, float]], dict[int, float]]:
    tfs = []
    df: dict[int, int] = {}
    for toks in docs:
        tf: dict[int, float] = {}
        for t in toks:
            b = bucket(t, buckets)
            tf[b] = tf.get(b, 0.0) + 1.0
        tfs.append(tf)
        for b in tf:
            df[b] = df.get(b, 0) + 1
    n = len(docs)
    idf = {b: math.log((n + 1) / (c + 1)) for b, c in df.items()}
    return [{b: v * idf[b] for b, v in tf.items()} for tf in tfs], idf


def naive_bayes(features: list[dict[int, float]], labels: list[str], buckets: int = 16384):
    """(ordered labels, priors, theta dicts, default theta per class)."""
    counts: dict[str, int] = {}
    for y in labels:
        counts[y] = counts.get(y, 0) + 1
    order = sorted(counts, key=lambda y: (-counts[y], y))
    n, k = len(labels), len(order)
    prior = {y: math.log((counts[y] + 1) / (n + k)) for y in order}
    sums = {y: {} for y in order}
    for x, y in zip(features, labels):
        for b, v in x.items():
            sums[y][b] = sums[y].get(b, 0.0) + v
    theta, default = {}, {}
    for y in order:
        total = sum(sums[y].values())
        denom = math.log(total + buckets)
        theta[y] = {b: math.log(v + 1) - denom for b, v in sums[y].items()}
        default[y] = math.log(1) - denom
    return order, prior, theta, default


def nb_probabilities(x: dict[int, float], order, prior, theta, default) -> list[float]:
    raw = [prior[y] + sum(v * theta[y].get(b, default[y]) for b, v in x.items()) for y in order]
    top = max(raw)
    exp = [math.exp(r - top) for r in raw]
    s = sum(exp)
    return [e / s for e in exp]

"""Quality rules: word counts, repetition, and the share of lines that are content.

A linear-chain conditional random field labels every line of a text as content or
boilerplate; Viterbi decoding picks the best labelling of the whole text. Documents
whose words lie mostly in content lines are kept, unless a plain rule rejects them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.llm.texts import documents, each, per_text
from opinari.llm.traits import TRAITS, traits

BOILERPLATE, CONTENT = 0, 1
# Lines fitted as one sequence, and the share of odd lines in good texts.
RUN, ODD = 40, 0.02


@dataclass
class LineField:
    """Weights of the chain: traits by label, and label by following label."""

    emit: np.ndarray
    move: np.ndarray

    @classmethod
    def fit(cls, texts: list[list[str]], good: list[int]) -> LineField:
        """Learn to label lines from texts of which only the whole is judged.

        All lines of good texts are content. A poor text is rarely poor in every line, so lines are first
        told apart one by one; those of poor texts that look like all but the oddest ``ODD`` of the
        lines of good texts then count as content as well, and the chain is fitted on these labels.
        Without texts of both kinds every line counts as content.
        """
        if len(set(good)) < 2:
            field = cls(np.zeros((len(TRAITS) + 1, 2)), np.zeros((2, 2)))
            field.emit[0, CONTENT] = 1.0
            return field
        # Long texts are fitted in runs of lines, so that none is cut.
        runs = [(_rows(lines[i:i + RUN]), label) for lines, label in zip(texts, good) for i in range(0, len(lines), RUN)]
        rows = [run for run, _ in runs]
        single = cls._fitted(rows, [np.full(len(run), label) for run, label in runs], steps=200, chain=False)
        leaning = [run @ (single.emit[:, CONTENT] - single.emit[:, BOILERPLATE]) for run in rows]
        least = np.quantile(np.concatenate([lean for lean, (_, label) in zip(leaning, runs) if label]), ODD)
        return cls._fitted(rows, [(lean > least) | bool(label) for lean, (_, label) in zip(leaning, runs)])

    @classmethod
    def _fitted(cls, rows: list[np.ndarray], labels: list[np.ndarray], steps: int = 300, chain: bool = True,
                rate: float = 20.0, decay: float = 1e-5) -> LineField:
        """Maximise the likelihood of line labels by gradient ascent; without ``chain`` lines are independent."""
        longest, width = max(map(len, rows)), len(TRAITS) + 1
        field = cls(np.zeros((width, 2)), np.zeros((2, 2)))
        x, real, y = np.zeros((len(rows), longest, width)), np.zeros((len(rows), longest)), np.zeros((len(rows), longest, 2))
        for i, (run, label) in enumerate(zip(rows, labels)):
            x[i, :len(run)], real[i, :len(run)] = run, 1
            y[i, np.arange(len(run)), label.astype(int)] = 1
        pairs = real[:, 1:] * real[:, :-1]
        share = 1 / real.sum()
        wanted = np.einsum("ntf,ntl->fl", x, y), np.einsum("nta,ntb->ab", y[:, :-1], y[:, 1:])
        for _ in range(steps):
            line, pair = field._expected(x, real, pairs)
            field.emit += rate * (share * (wanted[0] - np.einsum("ntf,ntl->fl", x, line)) - decay * field.emit)
            if chain:
                field.move += rate * (share * (wanted[1] - pair) - decay * field.move)
        return field

    def _expected(self, x: np.ndarray, real: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: label probabilities of each line and expected moves between labels."""
        score = np.exp(np.clip(x @ self.emit, -30, 30))
        move = np.exp(self.move)
        ahead, back = np.ones_like(score), np.ones_like(score)
        ahead[:, 0] = score[:, 0] / score[:, 0].sum(1, keepdims=True)
        for t in range(1, x.shape[1]):
            step = (ahead[:, t - 1] @ move) * score[:, t]
            ahead[:, t] = step / step.sum(1, keepdims=True)
        for t in range(x.shape[1] - 2, -1, -1):
            step = (score[:, t + 1] * back[:, t + 1]) @ move.T
            back[:, t] = np.where(real[:, t + 1, None] > 0, step / step.sum(1, keepdims=True), 1.0)
        line = ahead * back
        line *= (real / line.sum(2))[:, :, None]
        joint = ahead[:, :-1, :, None] * move * (score[:, 1:] * back[:, 1:])[:, :, None, :]
        joint *= (pairs / joint.sum((2, 3)))[:, :, None, None]
        return line, joint.sum((0, 1))

    def labels(self, lines: list[str]) -> list[int]:
        """The most likely labels of a text's lines together (Viterbi)."""
        if not lines:
            return []
        scores = (_rows(lines) @ self.emit).tolist()
        (bb, bc), (cb, cc) = self.move.tolist()
        b, c = scores[0]
        came = []
        for to_b, to_c in scores[1:]:
            came.append((int(c + cb > b + bb), int(c + cc > b + bc)))
            b, c = max(b + bb, c + cb) + to_b, max(b + bc, c + cc) + to_c
        path = [int(c >= b)]
        for step in reversed(came):
            path.append(step[path[-1]])
        return path[::-1]


def _rows(lines: list[str]) -> np.ndarray:
    values = traits([line.encode() for line in lines])
    return np.column_stack([np.ones(len(lines)), values])


def learn_field(docs: DataFrame, labels: DataFrame, sample: int = 1000) -> LineField:
    """Fit the chain on the whole texts of ``sample`` labelled documents, picked by hash."""
    picked = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id", "quality"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", F.expr("filter(split(text, '\\n'), l -> l != '')").alias("lines"))
            .join(F.broadcast(picked), "doc_id").where("size(lines) > 0").orderBy("doc_id").collect())
    return LineField.fit([r["lines"] for r in rows], [int(r["quality"] == 1) for r in rows])


_MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
             "n_repeat_words": "long", "content_words": "long"}


def measure(text: str, field: LineField) -> dict[str, int]:
    """Counts of one text; ``content_words`` are the words in lines labelled as content."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    sizes = [len(line.encode().split()) for line in lines]
    content = sum(n for n, label in zip(sizes, field.labels(lines)) if label == CONTENT)
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, " \t\n\v\f\r")),
            "n_symbols": sum(map(data.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated_words(words),
            "content_words": content}


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def measures(text: Column, field: LineField) -> Column:
    """:func:`measure` as a struct column; null counts as empty."""
    kind = pa.struct([(name, pa.int64()) for name in _MEASURES])

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return each(arrays, per_text(lambda x: measure(x, field), kind))

    run.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "struct<" + ",".join(f"{k}:{v}" for k, v in _MEASURES.items()) + ">")(text)


BASE_FAILED = "{m}.n_words < 50 or 100 * {m}.n_repeat_words > 50 * {m}.n_words"


def judge(docs: DataFrame, field: LineField, min_content: float = 0.5, out: str = "rules") -> DataFrame:
    """Add a struct with the counts, ``base_failed`` and ``kept``.

    Kept are documents of 50 words or more, at most half of them in repeated windows, with at
    least ``min_content`` of their words in content lines. Null and empty texts are not kept.
    """
    failed = F.expr(BASE_FAILED.format(m=out))
    content = F.col(f"{out}.content_words") >= min_content * F.col(f"{out}.n_words")
    return (docs.withColumn(out, measures(F.col("text"), field))
            .withColumn(out, F.struct(f"{out}.*", failed.alias("base_failed"), (~failed & content).alias("kept"))))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    field = learn_field(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judge(docs, field).select("doc_id", "rules.*").drop("content_words")

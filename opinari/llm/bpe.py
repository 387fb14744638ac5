"""Byte-level BPE encoding and decoding with a transducer lexicon of frequent words.

The words that occur most often in the corpus are encoded once and compiled into a
lexicon (see :mod:`opinari.llm.lexicon`); every other word is merged exactly by the
vocabulary's merge ranks. Token ids are kept packed as little-endian 32-bit integers
(``numpy.frombuffer(ids, "<u4")``).
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.llm.lexicon import Lexicon, compile_lexicon
from opinari.llm.texts import documents, each, per_text, row_slices

# White space as the split pattern of the vocabulary understands it, without the space.
_SPACES = "\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                       rf"| ?[^ {_SPACES}\p{{L}}\p{{N}}]+|[ {_SPACES}]+(?![^ {_SPACES}])|[ {_SPACES}]+")
# A single space between two visible characters always starts a new token.
_BOUNDARY = re.compile(rf"(?<=[^ {_SPACES}]) (?=[^ {_SPACES}])")
_RARE_SPACE = re.compile("[" + _SPACES.replace("\t-\r", "\t\v-\r") + "]")
# The same pattern as the library writes it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = 1 << 40
RARE = 8


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: visible ones stand for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _even(text: str) -> bool:
    """Whether every space in the text stands alone between two visible characters."""
    return not (text[:1] == " " or text[-1:] == " " or "  " in text or " \n" in text or "\n " in text
                or _RARE_SPACE.search(text))


class Vocabulary:
    """Ids, merge ranks and special tokens of a byte-level BPE vocabulary file (JSON text)."""

    def __init__(self, text: str):
        spec = json.loads(text)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self._spec = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.byte_id = [0] * 256
        for letter, byte in letters.items():
            self.byte_id[byte] = ids[letter]

    @cached_property
    def library(self) -> tiktoken.Encoding | None:
        """The same vocabulary for a fast library; None if its ids do not rise in the order of merging, as that needs."""
        merged = [m & 0xFFFFF for m in self.merges.values()]
        if merged != sorted(merged):
            return None
        ranks = {token: i for i, token in self.bytes_of.items() if i not in self.special.values()}
        return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    @cached_property
    def spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(the bytes of all tokens in a row, where those of each id begin, how many they are)."""
        tokens = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)]
        size = np.array([len(token) for token in tokens])
        return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(size) - size, size

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """By pair of ids: the merge's rank in the upper bits, the merged id in the lower."""
        ids, merges = self._spec["vocab"], {}
        for rank, pair in enumerate(self._spec["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            merges[ids[left], ids[right]] = rank << 20 | ids[left + right]
        self._spec = None
        return merges

    def merge(self, token: bytes) -> list[int]:
        """Ids of one pre-token: merge the pair of lowest rank, leftmost first, until none is left."""
        ids = [self.byte_id[b] for b in token]
        if len(ids) > 100:
            return self._merge_long(ids)
        get = self.merges.get
        found = [get(pair, _NONE) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) < _NONE:
            at = found.index(best)
            ids[at:at + 2] = [best & 0xFFFFF]
            del found[at]
            if at:
                found[at - 1] = get((ids[at - 1], ids[at]), _NONE)
            if at < len(found):
                found[at] = get((ids[at], ids[at + 1]), _NONE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges with a heap and linked neighbours, for runs too long to search again and again."""
        n, get = len(ids), self.merges.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m, i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := get((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j >= n or ids[i] != left or ids[j] != right:
                continue
            ids[i], ids[j] = merged & 0xFFFFF, -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (m := get((ids[a], ids[b]))) is not None:
                    heapq.heappush(heap, (m, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]


class Encoder:
    """Encodes texts to packed ids; equals the vocabulary's own tokenizer without added tokens.

    Frequent words come from the lexicon, which is unfolded once, as a look-up in Python costs more than
    merging; runs of other words are merged exactly, one run at a time. Where more than one word in
    ``RARE`` is not in the lexicon, the runs are so short that the whole text is merged as one.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self._vocabulary = vocabulary
        self._frequent = {word[1:].decode(): ids for word, ids in lexicon.items()} if lexicon else {}
        self._special = {k: np.asarray([v], "<u4").tobytes() for k, v in vocabulary.special.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None

    def __call__(self, text: str) -> bytes:
        if self._cut and self._cut.search(text):
            return b"".join(self._special.get(part) or self._segment(part) for part in self._cut.split(text))
        return self._segment(text)

    def _segment(self, text: str) -> bytes:
        words = text.split(" ") if _even(text) else _BOUNDARY.split(text)
        found = [None, *map(self._frequent.get, words[1:])]
        if found.count(None) > len(words) // RARE:
            return self._merged(words, 0, len(words))
        parts, start = [], 0
        for i, packed in enumerate(found):
            if packed is not None:
                if start < i:
                    parts.append(self._merged(words, start, i))
                parts.append(packed)
                start = i + 1
        if start < len(words):
            parts.append(self._merged(words, start, len(words)))
        return b"".join(parts)

    def _merged(self, words: list[str], start: int, end: int) -> bytes:
        text = " " * (start > 0) + " ".join(words[start:end])
        if self._vocabulary.library:
            with suppress(ValueError):  # a run of over a million spaces, which the library's pattern gives up on
                return self._vocabulary.library.encode_to_numpy(text, disallowed_special=()).tobytes()
        return np.asarray([i for token in _SPLIT.findall(text) for i in self._vocabulary.merge(token.encode())], "<u4").tobytes()


def frequent_words(docs: DataFrame, text: str = "text", size: int = 20_000) -> list[str]:
    """The ``size`` most frequent space-separated words of all texts, equally frequent ones in order."""
    words = docs.select(F.explode(F.split(text, " ")).alias("word")).where("length(word) between 1 and 40")
    return [row["word"] for row in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


@lru_cache(maxsize=2)
def _vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


@lru_cache(maxsize=1)
def _spelling(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All that decoding needs, so that a worker that only decodes keeps no merges."""
    return Vocabulary(text).spelling


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, lexicon: bytes) -> Encoder:
    """One encoder for the life of a worker."""
    return Encoder(_vocabulary(vocabulary), Lexicon(lexicon))


def _cut(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A few megabytes of rows at a time, so that results leave a worker before the next ones are made."""
    for array in arrays:
        for start, length in row_slices(array):
            yield array.slice(start, length)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids",
           lexicon_size: int = 20_000) -> DataFrame:
    """Add the packed token ids of every whole text (null or empty: no ids).

    ``vocabulary`` is the JSON text of a byte-level BPE vocabulary. The lexicon holds about
    ``lexicon_size`` frequent words, which bounds what is sent to the workers.
    """
    own = _vocabulary(vocabulary)
    merge = Encoder(own)
    entries = {(" " + w).encode(): merge(" " + w) for w in frequent_words(docs, text, lexicon_size)
               if _even(w) and w not in own.special}
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, compile_lexicon(entries)))

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return each(_cut(arrays), per_text(_encoder(*shared.value), pa.binary()))

    return docs.withColumn(ids, _udf(run, "binary")(F.col(text)))


def decode(tokens: Column, vocabulary: str) -> Column:
    """The text of packed token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters, first, size = _spelling(vocabulary)

        def text_of(packed: bytes | str) -> str:
            ids = np.frombuffer(packed or b"", "<u4")
            lengths = size[ids]
            ends = np.cumsum(lengths)
            at = np.repeat(first[ids] - ends + lengths, lengths) + np.arange(lengths.sum())
            return letters[at].tobytes().decode("utf-8", "replace")
        return each(_cut(arrays), per_text(text_of, pa.string()))

    return _udf(run, "string")(tokens)


def _udf(run, kind: str):
    run.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file's text; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    vocabulary = read_vocabulary()
    tokens = encode(documents(spark, tables_dir).select("doc_id", "text"), vocabulary)
    return tokens.select("doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(decode(F.col("ids"), vocabulary).cast("binary"), 256).alias("decoded_sha256"))

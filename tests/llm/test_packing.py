"""Packing: every token lies in exactly one piece, and sequences are full or a power of two."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from opinari.llm.bpe import read_vocabulary
from opinari.llm.packing import Packer, pack
from opinari.llm.tokens import tokenizer

# Made-up texts: null, empty, long, with odd white space and a special token.
TEXTS = [None, "", " ", "a", "one two  three\n\n four ", "x" * 5000, "no end " * 3000, "<|endoftext|> in a text", "é　\U0001F600"] * 3


def sequences_of(lengths, size, most_open):
    packer = Packer(size, most_open)
    done = [s for key, n in enumerate(lengths) for s in packer.add(key, np.arange(n, dtype=np.uint32) + key)]
    return done, list(packer.finish())


@pytest.mark.parametrize("lengths", [[600] * 500, [1] * 70, [1024, 2048, 1, 3000], [],
                                     random.Random(1).choices(range(1, 3000), k=800)], ids=["uneven", "short", "long", "none", "mixed"])
@pytest.mark.parametrize("most_open", [3, 4096])
def test_every_token_once_and_no_padding(lengths, most_open):
    done, last = sequences_of(lengths, 1024, most_open)
    assert all(sum(len(p[3]) for p in s) == 1024 for s in done)
    assert all((n := sum(len(p[3]) for p in s)) <= 1024 and n & n - 1 == 0 for s in last)
    pieces = sorted((key, start, ids.tolist(), total) for s in done + last for key, total, start, ids in s)
    joined = {}
    for key, start, ids, total in pieces:
        assert len(joined.setdefault(key, [])) == start and total == lengths[key]
        joined[key] += ids
    assert joined == {key: list(range(key, key + n)) for key, n in enumerate(lengths)}


def test_levels_even_out():
    """A piece joins the level where the sum of squares grows least."""
    packer = Packer(10)
    for key, n in enumerate([4, 4, 3]):
        assert not list(packer.add(key, np.zeros(n, np.uint32)))
    # The second 4 joins the first, as two sequences at level 4 would count four times; 3 fits nowhere.
    assert np.flatnonzero(packer.levels).tolist() == [3, 8]
    assert len(list(packer.add(3, np.zeros(2, np.uint32)))) == 1


def test_pieces_hold_the_tokens_of_the_texts(spark):
    docs = spark.createDataFrame([(f"d{i}" if i else None, t, 0) for i, t in enumerate(TEXTS)], "name string, text string, length int")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {}
    for r in sorted(pack(docs.repartition(3), read_vocabulary(), key="name").collect(), key=lambda r: r.start):
        found.setdefault(r.name, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        assert r.length == len(r.ids) // 4
    assert found == {f"d{i}" if i else None: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS)}
    assert pack(docs.limit(0), read_vocabulary(), key="name").isEmpty()


def test_runs_of_spaces_that_the_pattern_gives_up_on():
    encode = tokenizer(read_vocabulary())
    assert encode(" " * 2_000_000 + "b").tolist()[-1] == encode(" b").tolist()[-1]

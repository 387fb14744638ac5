"""Token ids of whole texts, fast: for operators that need ids but do not study how they arise."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np

from opinari.llm.bpe import Encoder, Vocabulary


@lru_cache(maxsize=2)
def tokenizer(vocabulary: str) -> Callable[[str], np.ndarray]:
    """A function from text to ids (unsigned 32-bit) as the vocabulary's own tokenizer gives them.

    ``vocabulary`` is the JSON text of a byte-level BPE vocabulary. Special tokens in a text get their own ids.
    """
    parsed = Vocabulary(vocabulary)
    exact = Encoder(parsed)

    def ids_of(text: str) -> np.ndarray:
        try:
            return parsed.library.encode_to_numpy(text, allowed_special="all")
        except (AttributeError, ValueError):  # no library for this vocabulary, or a run of over a million spaces
            return np.frombuffer(exact(text), "<u4")
    return ids_of

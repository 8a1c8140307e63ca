"""Token counts of whole texts, for planning token budgets, without keeping any ids.

The tokenizer's words end at white space, which it drops. Texts are therefore cut at ASCII white
space, each different word is encoded once, in batches of about equal bytes, and only lengths stay.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BATCH_BYTES = 1 << 18
# Lengths remembered by one Python worker, about 100 bytes each.
MAX_KNOWN_WORDS = 600_000


class WordLengths(dict):
    """Token counts of words, by their UTF-8 bytes."""

    def __init__(self, tokenizer_path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def learn(self, words: set[bytes]) -> None:
        """Encode the words not yet known."""
        if len(self) + len(words) > MAX_KNOWN_WORDS:
            self.clear()
        for batch in batches_by_bytes(w for w in words if w not in self):
            found = self._tokenizer.encode_batch_fast([w.decode() for w in batch],
                                                      add_special_tokens=False)
            self.update(zip(batch, map(len, found), strict=True))


@lru_cache(maxsize=2)
def load_lengths(tokenizer_path: str) -> WordLengths:
    return WordLengths(tokenizer_path)


def batches_by_bytes(words: Iterable[bytes], limit: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """Lists of words that hold about ``limit`` bytes each; a longer word has one of its own."""
    batch: list[bytes] = []
    size = 0
    for word in words:
        if batch and size + len(word) > limit:
            yield batch
            batch, size = [], 0
        batch.append(word)
        size += len(word)
    if batch:
        yield batch


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of each whole text; 0 for an empty or NULL one.

    Fits tokenizers that drop white space and never join text across it. Strings of special tokens
    inside a text count as the tokenizer takes them by default; none are added.
    """

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        lengths = load_lengths(tokenizer_path)

        def count(text: str) -> int:
            words = text.encode().split()
            try:
                return sum(map(lengths.__getitem__, words))
            except KeyError:
                lengths.learn(set(words))
                return sum(map(lengths.__getitem__, words))

        return texts.map(count)

    return counts(F.coalesce(text, F.lit("")))

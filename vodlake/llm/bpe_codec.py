"""Byte-level BPE encoding and decoding with a local rank file.

Token ids are kept as binary: little-endian unsigned 32-bit integers, one after another. That is
what training jobs read, and Spark hashes, cuts and counts it without Python.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
# The characters that \s matches in that pattern (Unicode's White_Space).
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No match of the pattern reaches from other text into the white space after it, so a text may be
# cut there without changing its tokens.
_SAFE_CUT = re.compile(f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
LONG_TEXT_CHARS = 1 << 16
# More white space in a row than the library's regular expressions can take for sure.
_LONG_SPACE = re.compile(f"[{WHITE_SPACE}]{{{LONG_TEXT_CHARS},}}")


@lru_cache(maxsize=4)
def load_encoding(ranks_path: str, special_tokens: tuple[tuple[str, int], ...] = ()
                  ) -> tiktoken.Encoding:
    """The encoding of a rank file: a base64 token and its rank on every line."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=dict(special_tokens))


def safe_pieces(text: str, max_chars: int = LONG_TEXT_CHARS) -> Iterator[str]:
    """Cut a long text into pieces of about ``max_chars`` that encode as the whole does.

    A stretch without a safe boundary stays in one piece, however long it is.
    """
    start = 0
    while len(text) - start > max_chars:
        cut = _SAFE_CUT.search(text, start + max_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encoded_pieces(encoding: tiktoken.Encoding, text: str,
                   encode_piece: Callable[[str], list[int]] | None = None) -> Iterator[list[int]]:
    """The ids of a text of any length, a piece at a time.

    ``encode_piece`` takes the place of the encoding's own method for ordinary text. Very long white
    space never reaches the split pattern, which makes one match of all but its last character (of all
    of it at the end of a text).
    """
    encode_piece, at = encode_piece or encoding.encode_ordinary, 0
    for run in _LONG_SPACE.finditer(text) if len(text) > LONG_TEXT_CHARS else ():
        end = run.end() - (run.end() < len(text))
        yield from map(encode_piece, safe_pieces(text[at:run.start()]))
        yield encoding._encode_single_piece(text[run.start():end])
        at = end
    yield from map(encode_piece, safe_pieces(text[at:] if at else text))


def _ids(encoding: tiktoken.Encoding, text: str) -> bytes:
    return b"".join(np.array(ids, "<u4").tobytes() for ids in encoded_pieces(encoding, text))


def _raw(encoding: tiktoken.Encoding, ids: bytes) -> bytes:
    return encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def encode(text: Column, ranks_path: str) -> Column:
    """The ids of each whole text as binary; a NULL text counts as empty. Strings that look like
    special tokens are ordinary text."""

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        encoding = load_encoding(ranks_path)
        return texts.map(lambda t: _ids(encoding, t))

    return ids(F.coalesce(text, F.lit("")))


def encode_and_decode(text: Column, ranks_path: str) -> Column:
    """A struct of the ``ids`` of each whole text, as :func:`encode` gives them, and the ``decoded``
    bytes behind these. One Python worker does both."""

    @F.pandas_udf("ids binary, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        encoding = load_encoding(ranks_path)
        ids = texts.map(lambda t: _ids(encoding, t))
        return pd.DataFrame({"ids": ids, "decoded": ids.map(lambda i: _raw(encoding, i))})

    return both(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks_path: str) -> Column:
    """The raw bytes behind binary ids; they may end inside a character if the ids were cut.
    NULL ids count as none."""

    @F.pandas_udf("binary")
    def raw(ids: pd.Series) -> pd.Series:
        encoding = load_encoding(ranks_path)
        return ids.map(lambda i: _raw(encoding, i))

    return raw(F.coalesce(ids, F.lit(b"")))


def token_count(ids: Column) -> Column:
    """How many ids a binary column holds."""
    return (F.octet_length(ids) / 4).cast("long")

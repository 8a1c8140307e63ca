"""Groups of spelling variants: words that differ by a single edit from a more common word.

Two words are a single edit apart when the prefix and the suffix that they share add up to the longer
one's length less one. Words are compared in tiles: blocks of words as padded matrices of code
points, every row of one block against every row of another.

Only words that can be near meet in a tile. Every word is listed once for each of a few stretches of
its positions, by all that lies outside the stretch. Two words whose edit is in a stretch agree on the
rest, so they are listed next to each other. A stretch has three positions (an eighth of a long word):
the alphabet limits how many words are listed together, not the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vodlake.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
STRETCH = 3           # positions in a stretch, at least
MOST_STRETCHES = 8    # stretches of a word, at most
TILE_ROWS = 32        # words in a block
TILE_BYTES = 1 << 22  # size of the comparisons made at once

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The runs of letters in a text, with A-Z in lower case; none for a NULL text."""
    return F.regexp_extract_all(F.translate(text, _CAPITALS, _SMALL), F.lit(f"({LETTERS})"))


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its number of rows ``n``, for words long and common enough to group."""
    return (words.where(F.char_length("word") >= min_length).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def stretch_width(longer):
    """Positions in a stretch of words whose longer length is ``longer`` (a column or number)."""
    if isinstance(longer, Column):
        return F.greatest(F.lit(STRETCH), F.ceil(longer / MOST_STRETCHES).cast("int"))
    return max(STRETCH, -(-longer // MOST_STRETCHES))


def listings(word: Column) -> Column:
    """Where a word is listed, as the longer and as the shorter one of a pair: the longer length, the
    start of the stretch, and a hash of what lies outside it."""
    length = F.char_length(word)

    def for_length(longer: Column) -> Column:
        width = stretch_width(longer)

        def listing(start: Column) -> Column:
            after = length - F.greatest(longer - start - width, F.lit(0))
            return F.struct(longer.alias("longer"), start.alias("start"),
                            F.xxhash64(F.substr(word, F.lit(1), start),
                                       F.substr(word, after + 1)).alias("rest"))

        return F.transform(F.sequence(F.lit(0), longer - 1, width), listing)

    return F.concat(for_length(length), for_length(length + 1))


def code_points(words: list[str], width: int) -> np.ndarray:
    """Words as rows of code points, padded with zeros."""
    points = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    return points.astype(np.uint8) if points.max() < 256 else points


def shared_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length of the prefix shared by each row of a block and each row of another, for many
    pairs of blocks at once."""
    differ = a[:, :, None, :] != b[:, None, :, :]
    return np.where(differ.any(3), differ.argmax(3), a.shape[2])


def near_listed(rows: pd.DataFrame) -> pd.DataFrame:
    """How many single edits each word has among its neighbours in one listing, and the best form.

    All rows have one longer length; equal listings follow each other.
    """
    longer, size = int(rows["longer"].iloc[0]), len(rows)
    blocks = -(-size // TILE_ROWS)

    def cut(values: np.ndarray, fill: int = 0) -> np.ndarray:
        spare = np.full((blocks * TILE_ROWS - size, *values.shape[1:]), fill, values.dtype)
        return np.concatenate([values, spare]).reshape(blocks, TILE_ROWS, *values.shape[1:])

    words, start, rest = rows["word"].tolist(), rows["start"].to_numpy(), rows["rest"].to_numpy()
    forward = cut(code_points(words, longer))
    backward = cut(code_points([w[::-1] for w in words], longer))
    is_longer = cut(np.array([len(w) == longer for w in words]))
    group = cut(np.cumsum(np.r_[True, (rest[1:] != rest[:-1]) | (start[1:] != start[:-1])]))
    start = cut(start)
    end = np.minimum(start + stretch_width(longer), longer)
    # The best form is the most common word, then the first in code point order.
    by_rank = np.lexsort((np.array(words, object), -rows["n"].to_numpy()))
    rank = np.empty(size, np.int64)
    rank[by_rank] = np.arange(size)
    rank = cut(rank, size)

    found, best = np.zeros(rank.shape, np.int64), np.full(rank.shape, size)
    at_once = max(1, TILE_BYTES // (TILE_ROWS ** 2 * longer * forward.itemsize))
    apart, left = 0, np.arange(blocks)
    while len(left):
        for a in np.split(left, range(at_once, len(left), at_once)):
            b = a + apart
            prefix = shared_start(forward[a], forward[b])
            suffix = shared_start(backward[a], backward[b])
            # A pair counts in the stretch that holds its first difference, so only once.
            near = ((prefix + suffix >= longer - 1)
                    & (group[a][:, :, None] == group[b][:, None, :])
                    & (is_longer[a][:, :, None] | is_longer[b][:, None, :])
                    & (start[a][:, :, None] <= prefix) & (prefix < end[a][:, :, None]))
            found[a] += near.sum(2)
            best[a] = np.minimum(best[a], np.where(near, rank[b][:, None, :], size).min(2))
            if apart:
                found[b] += near.sum(1)
                best[b] = np.minimum(best[b], np.where(near, rank[a][:, :, None], size).min(1))
        # Only blocks whose last listing goes on in a block further away are left.
        apart += 1
        left = left[left + apart < blocks]
        left = left[group[left, -1] == group[left + apart, 0]]
    found, best = found.ravel()[:size], best.ravel()[:size]
    with_near = np.flatnonzero(found)
    form = rows.iloc[by_rank[best[with_near]]]
    return pd.DataFrame({"word": rows["word"].to_numpy()[with_near], "n_near": found[with_near],
                         "form": form["word"].to_numpy(), "form_n": form["n"].to_numpy()})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply :func:`near_listed` to rows sorted by listing, which may reach over several batches."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows[["longer", "rest", "start"]].iloc[-1]
        whole = int((rows[["longer", "rest", "start"]] != last).any(axis=1).sum())
        for _, part in rows[:whole].groupby("longer"):
            yield near_listed(part)
        rest = rows[whole:]
    if rest is not None and len(rest):
        yield near_listed(rest)


def group_variants(words: DataFrame, ratio: float = 2) -> DataFrame:
    """The form that each of the different ``word`` values is a variant of.

    ``words`` holds each word once, with its count ``n``. Among the words a single edit away (one code
    point inserted, deleted or replaced) the most common one is the form, ties going to the first in
    code point order, if it is at least ``ratio`` times (more than 1) as common. Columns: ``word``,
    ``form``, ``root`` (the end of the chain of forms, the word itself if it has none), ``n``,
    ``n_near`` (words a single edit away) and ``form_n``. ``form`` and ``form_n`` are NULL for words
    without a form. NULL and empty words are left out.
    """
    words = stored(words.where("word != ''").select("word", F.col("n").cast("long")), "words")
    listed = words.select("word", "n", F.explode(listings(F.col("word"))).alias("at")) \
                  .select("word", "n", "at.*")
    near = (listed.repartition("longer", "start", "rest")
            .sortWithinPartitions("longer", "rest", "start")
            .mapInPandas(_compare, "word string, n_near long, form string, form_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct(-F.col("form_n"), "form")).alias("best")))
    is_form = -F.col("best.col1") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.col1")).alias("form_n")), "forms")
    return found.join(chain_ends(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def chain_ends(found: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every word with a form. Each round doubles the steps followed; a
    chain is no longer than the counts can double."""
    roots = stored(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")),
                   "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(ahead, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root"),
                               F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots

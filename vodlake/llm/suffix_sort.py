"""Suffix arrays by induced sorting, with numpy.

Suffixes are classified as smaller or larger than the next one. Only those that start at a leftmost
smaller position are sorted; their order then induces that of all others in two passes over the
buckets of first symbols, where a whole bucket moves at a time.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

# Symbols of 9 bits with their type packed into one 64-bit word.
_PER_WORD, _BITS = 6, 10


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True for each suffix smaller than the one after it; the last one is larger than none."""
    n = len(text)
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    decides = np.repeat(change, np.diff(change, prepend=-1))  # the next symbol that differs
    follows = np.append(text[1:], 0)
    return np.where(decides == n - 1, False, text[decides] < follows[decides])


def refine(names: np.ndarray, keys: np.ndarray, members: np.ndarray) -> None:
    """Order ``members`` with equal names by ``keys``.

    A name is the number of items with smaller names, so new names need no recount of the others.
    """
    own, key = names[members], keys
    order = np.lexsort((key, own))
    own, key = own[order], key[order]
    new_name = np.append(True, own[1:] != own[:-1])
    new_key = new_name | np.append(True, key[1:] != key[:-1])
    at = np.arange(len(own))
    group = np.maximum.accumulate(np.where(new_name, at, 0))
    place = np.maximum.accumulate(np.where(new_key, at, 0))
    names[members[order]] = own + place - group


def ties(names: np.ndarray) -> np.ndarray:
    """The items that share their name with another."""
    return np.flatnonzero(np.bincount(names, minlength=len(names))[names] > 1)


def sort_leftmost_smaller(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort the suffixes at ``starts``: first name the substrings from each start to the next, then
    sort the string of these names by doubling the number of names compared."""
    if len(starts) < 2:
        return starts
    symbols = np.append(text.astype(np.uint64) * 2 + smaller + 1, np.zeros(_PER_WORD, np.uint64))
    lengths = np.diff(starts, append=len(text) - 1) + 1
    names = np.zeros(len(starts), np.int64)
    members = np.arange(len(starts))
    offset = 0
    while len(members):
        word = np.zeros(len(members), np.uint64)
        for i in range(offset, offset + _PER_WORD):
            at = np.minimum(starts[members] + i, len(symbols) - 1)
            word = word << np.uint64(_BITS) | np.where(i < lengths[members], symbols[at], 0)
        refine(names, word, members)
        offset += _PER_WORD
        members = members[lengths[members] > offset]
    step = 1
    while len(members := ties(names)):
        after = members + step
        keys = np.where(after < len(names), names[np.minimum(after, len(names) - 1)], -1)
        refine(names, keys, members)
        step *= 2
    return starts[np.argsort(names)]


def _deal(moved: np.ndarray, text: np.ndarray, buckets: dict[int, list]) -> None:
    """Append positions to the buckets of their symbols, in order."""
    symbols = text[moved]
    order = np.argsort(symbols, kind="stable")
    moved, symbols = moved[order], symbols[order]
    cuts = np.flatnonzero(np.diff(symbols)) + 1
    for part in np.split(moved, cuts) if len(moved) else ():
        buckets[int(text[part[0]])].append(part)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (symbols 0 to 510) in ascending order."""
    if len(text) == 0:
        return np.zeros(0, np.int64)
    smaller = smaller_than_next(text)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    seeds: dict[int, list] = defaultdict(list)
    _deal(sort_leftmost_smaller(text, smaller, starts), text, seeds)
    symbols = np.flatnonzero(np.bincount(text)).tolist()

    def before(found: np.ndarray, kind: bool) -> np.ndarray:
        previous = found[found > 0] - 1
        return previous[smaller[previous] == kind]

    def follow(buckets: dict[int, list], symbol: int, kind: bool) -> np.ndarray:
        """All of a bucket, which grows while runs of its symbol are followed back."""
        done = []
        while parts := buckets.pop(symbol, None):
            done.append(np.concatenate(parts))
            _deal(before(done[-1], kind), text, buckets)
        return np.concatenate(done) if done else starts[:0]

    growing: dict[int, list] = defaultdict(list)
    growing[int(text[-1])].append(np.array([len(text) - 1]))
    larger_side = {}
    for symbol in symbols:
        larger_side[symbol] = follow(growing, symbol, False)
        for part in seeds[symbol]:
            _deal(before(part, False), text, growing)
    growing = defaultdict(list)
    smaller_side = {}
    for symbol in reversed(symbols):
        smaller_side[symbol] = follow(growing, symbol, True)
        _deal(before(larger_side[symbol][::-1], True), text, growing)
    return np.concatenate([side for symbol in symbols
                           for side in (larger_side[symbol], smaller_side[symbol][::-1])])


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix just before its own in ``order`` and their common prefix.

    Prefixes are measured only where the symbols before both suffixes differ. Elsewhere the length
    is one less than at the position before.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    has = before >= 0
    at = np.arange(n)
    carried = (at > 0) & (before > 0) & (text[at - 1] == text[np.maximum(before - 1, 0)])
    left = np.flatnonzero(has & ~carried)
    padded = np.append(text, 0)
    lengths = np.zeros(n, np.int64)
    active, length = left, 0
    while len(active):
        a, b = active + length, before[active] + length
        inside = np.maximum(a, b) < n
        same = inside & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])
        lengths[active[~same]] = length
        active = active[same]
        length += 1
    reach = np.where(carried, 0, lengths + at)
    return before, np.where(has, np.maximum.accumulate(reach) - at, 0)

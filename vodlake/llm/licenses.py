"""License notices in documents, found by conditional compression.

A passage that holds a known notice compresses better once the notice is the compressor's
dictionary. Notices that save enough are confirmed by the words in which the two differ; line
breaks, comment marks and the text around a notice make no difference. What speaks of rights but
follows no known notice is reported as ``unknown``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from importlib.resources import files
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Common short notices by SPDX identifier. Whole licenses are in the folder license_texts.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
        "to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the "
        "License for the specific language governing permissions and limitations under the "
        "License.",
    ),
    # The first sentence of all BSD licenses does not tell which one it is.
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.",),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.",),
    "CC0-1.0": ("Licensed under CC0 1.0.", "Released under the CC0 1.0 Universal License.",
                "To the extent possible under law, the author has waived all copyright and related "
                "or neighboring rights to this work.",
                "creativecommons.org/publicdomain/zero/1.0"),
    "ISC": ("Released under the ISC License.",),
    "MIT": (
        "MIT License",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without "
        "restriction.",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain "
                "one at https://mozilla.org/MPL/2.0/.",
                "Licensed under the Mozilla Public License, version 2.0."),
    "all-rights-reserved": ("All rights reserved.",),
}
for _terms, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike",
                      "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                      "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{_terms}-{_version}"] = (
            f"Licensed under CC {_terms} {_version}.",
            f"This work is licensed under a Creative Commons {_name} {_version} International "
            "License.",
            f"creativecommons.org/licenses/{_terms.lower()}/{_version}")
for _short, _name, _versions in (("GPL", "General", ("2", "3")), ("AGPL", "Affero General", ("3",)),
                                 ("LGPL", "Lesser General", ("2.1", "3"))):
    for _version in _versions:
        _spdx = f"{_short}-{_version}" + ".0" * ("." not in _version)
        _header = ("is free software; you can redistribute it and/or modify it under the terms of "
                   f"the GNU {_name} Public License as published by the Free Software Foundation")
        NOTICES[_spdx] = (
            f"This work is licensed under the GNU {_name} Public License, version {_version}.",
            f"Licensed under the {_short}v{_version}.",
            f"{_header}; version {_version} of the License.")
        NOTICES[f"{_spdx}-or-later"] = (
            f"{_header}, either version {_version} of the License, or (at your option) any later "
            "version.",)

# The least share of a notice that must be saved for its words to be compared.
MIN_SAVED = 0.05
LEVEL = 3
# Notices of more words are whole licenses, in which names and some of the wording vary.
LONG_WORDS, MAX_DIFFERENT = 100, 0.1
# Words of a whole license that say which one it is.
TITLE_WORDS = 12
# Characters around a mark that are read with it, and the stretches in which short notices are
# sought. Stretches overlap by more than the longest short notice.
MARGIN, STRETCH, OVERLAP = 250, 3000, 1000
# Text with one of these may be part of a notice.
_MARKS = re.compile(r"licen[cs]e|copyright|©|redistribut|permission\W+(?:is|to\W+use)|\bSPDX-|"
                    r"creative\W*commons|\bCC[ -]?(?:BY|0)\b|rights\W+reserved|public\W+domain|"
                    r"free\W+software|\b[AL]?GPL", re.IGNORECASE)
# A text with a mark has one of these in lower case, which is quicker to see.
_HINTS = ("licen", "copyright", "©", "redistribut", "permission", "spdx", "commons", "reserved",
          "domain", "software", "gpl", "cc by", "cc-by", "ccby", "cc0", "cc 0", "cc-0")
# Who owns a text, without a word on what others may do with it.
_OWNER = re.compile(r"(?:copyright|©)[^\n]{0,20}\d{4}[^\n]*", re.IGNORECASE)
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*\(*([\w.+-]+(?:[ \t()]+(?:AND|OR|WITH)[ \t()]+"
                   r"[\w.+-]+)*)", re.IGNORECASE)
_SENTENCE_END = re.compile(r"(?<=[.:;!?])\s+(?=[A-Z])|\n\s*\n")
_WORD = re.compile(r"[\w.-]*\w")
# Words that may differ without changing which license a notice names.
_FREE_WORDS = frozenset("a an and any be by file in is it of or released licensed distributed "
                        "content the this to under work page article software code text "
                        "license available program version v international unported "
                        "generic http https www. terms".split())


class Notice(NamedTuple):
    license: str
    words: list[str]
    plain: str


class Found(NamedTuple):
    """A stretch of a text that follows a notice, and the words in which the two differ."""

    license: str
    reduction: float
    missing: list[str]
    added: list[str]
    start: int
    end: int


def split_words(text: str) -> list[str]:
    """The words of a text in lower case, without line breaks, comment marks and punctuation."""
    return [w.lower().replace("licence", "license") for w in _WORD.findall(text)]


@lru_cache(maxsize=None)
def known_notices() -> tuple[Notice, ...]:
    """All notices, the longest first. Licenses with an appendix are known without it too."""
    texts = [(name, text) for name, own in NOTICES.items() for text in own]
    for file in files(__package__).joinpath("license_texts").iterdir():
        whole = file.read_text("utf-8")
        terms = re.split(r"END OF TERMS AND CONDITIONS", whole)[0]
        texts += [(file.name.removesuffix(".txt"), text) for text in {whole, terms}]
    found = [Notice(name, words := split_words(text), " ".join(words)) for name, text in texts]
    return tuple(sorted(found, key=lambda n: (-len(n.words), n.license, n.plain)))


@lru_cache(maxsize=None)
def compressor(notice: str) -> zstandard.ZstdCompressor:
    """A compressor with one notice as its raw dictionary."""
    known = zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)


@lru_cache(maxsize=None)
def plain_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)


def plain_size(text: str) -> int:
    return len(plain_compressor().compress(text.encode()))


@lru_cache(maxsize=None)
def notice_size(notice: str) -> int:
    """The compressed size of a notice without what any text needs."""
    return plain_size(notice) - plain_size("")


def reduction(words: list[str], notice: str) -> float:
    """The share of the words' compressed size that a notice saves."""
    plain = " ".join(words)
    return 1 - len(compressor(notice).compress(plain.encode())) / plain_size(plain)


def wording_differences(said: list[str], known: list[str]) -> tuple[list[str], list[str], int, int]:
    """The words of a notice that a text lacks, those that it adds within the notice, and where the
    notice starts and ends in it. Words before and after are ordinary text."""
    steps = SequenceMatcher(None, known, said, autojunk=False).get_opcodes()
    same = [s for s in steps if s[0] == "equal"]
    if not same:
        return known, [], 0, 0
    start, end = same[0][3], same[-1][4]
    changed = [s for s in steps if s[0] != "equal"]
    return ([w for _, a, b, _, _ in changed for w in known[a:b]],
            [w for _, _, _, a, b in changed if start <= a and b <= end for w in said[a:b]],
            start, end)


def is_confirmed(notice: Notice, said: list[str], missing: list[str], added: list[str]) -> bool:
    if len(notice.words) <= LONG_WORDS:
        return _FREE_WORDS.issuperset(missing) and _FREE_WORDS.issuperset(added)
    if len(missing) + len(added) > MAX_DIFFERENT * len(notice.words):
        return False
    title = wording_differences(said[:TITLE_WORDS], notice.words[:TITLE_WORDS])
    return _FREE_WORDS.issuperset(title[1])


def places(notice: Notice, said: list[str]) -> Iterator[tuple[int, int, list[str], list[str]]]:
    """Where words follow a notice closely enough, and the differences."""
    known = notice.words
    spare = 3 + len(known) // 10
    parts = [(0, len(said))]
    while parts:
        low, high = parts.pop()
        same = SequenceMatcher(None, known, said[low:high], autojunk=False).find_longest_match()
        if same.size < min(2 + len(known) // 50, len(known)):
            continue
        start, end = low + same.b, low + same.b + same.size
        first = max(low, start - same.a - spare)
        window = said[first:min(high, start - same.a + len(known) + spare)]
        missing, added, a, b = wording_differences(window, known)
        if is_confirmed(notice, window[a:b], missing, added):
            start, end = first + a, first + b
            yield start, end, missing, added
        parts += [(end, high), (low, start)]


def sentence_end(text: str, end: int) -> int:
    """A place after a word, or after the full stop that follows it."""
    return end + (text[end:end + 1] == ".")


def identify(block: str, whole_licenses: bool = False) -> list[Found]:
    """All places where a block follows one notice, the longest that is confirmed; none if no
    notice is. Either whole licenses are sought or short notices."""
    said = split_words(block)
    plain = " ".join(said)
    data, alone = plain.encode(), plain_size(plain)
    for notice in known_notices():
        is_long = len(notice.words) > LONG_WORDS
        if is_long != whole_licenses or is_long and len(said) < len(notice.words) // 2:
            continue
        saved = alone - len(compressor(notice.plain).compress(data))
        if saved < MIN_SAVED * notice_size(notice.plain):
            continue
        if found := list(places(notice, said)):
            spans = [m.span() for m in _WORD.finditer(block)]
            return [Found(notice.license, reduction(said[a:b], notice.plain), missing, added,
                          spans[a][0], sentence_end(block, spans[b - 1][1])) for a, b, missing, added in found]
    return []


def all_notices(text: str, low: int, high: int, whole_licenses: bool) -> list[Found]:
    """The notices within a part of a text, which do not overlap."""
    found, parts = [], [(low, high)]
    while parts:
        low, high = parts.pop()
        if _MARKS.search(text, low, high):
            own = [f._replace(start=low + f.start, end=low + f.end)
                   for f in identify(text[low:high], whole_licenses)]
            found += own
            parts += gaps(low, high, own) if own else []
    return found


def gaps(low: int, high: int, found: list[Found]) -> list[tuple[int, int]]:
    """The parts between two places of a text that no notice covers."""
    inside = sorted((f.start, f.end) for f in found if low <= f.start < high)
    return list(zip([low, *(end for _, end in inside)], [*(start for start, _ in inside), high],
                    strict=True))


def passages(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The stretches around the marks in a part of a text; those that touch are one."""
    found: list[tuple[int, int]] = []
    for mark in _MARKS.finditer(text, start, end):
        low, high = max(mark.start() - MARGIN, start), min(mark.end() + MARGIN, end)
        if found and low <= found[-1][1]:
            low = found.pop()[0]
        found.append((low, high))
    return found


def unknown_block(text: str, low: int, high: int, beside_notice: bool) -> Found | None:
    """The sentences from the first to the last mark in a part of a text without known notices.
    Beside a notice, a line that names the owner belongs to that notice."""
    owners = [m.span() for m in _OWNER.finditer(text, low, high)] if beside_notice else []
    marks = [m.span() for m in _MARKS.finditer(text, low, high)
             if not any(a <= m.start() < b for a, b in owners)]
    if not marks:
        return None
    ends = [m.span() for m in _SENTENCE_END.finditer(text, low, high)]
    start = max((b for _, b in ends if b <= marks[0][0]), default=low)
    end = min((a for a, _ in ends if a >= marks[-1][1]), default=high)
    return Found(UNKNOWN, 0.0, [], [], start, end)


def scan_text(text: str) -> list[Found]:
    """All notices of a text in their order, with the unknown ones."""
    lower = text.lower()
    if not any(hint in lower for hint in _HINTS) or not _MARKS.search(text):
        return []
    found = [Found(name, reduction(split_words(m[0]), "spdx-license-identifier"), [], [], *m.span())
             for m in _SPDX.finditer(text)
             for name in re.split(r"[\s()]+(?:AND|OR)[\s()]+", m[1], flags=re.IGNORECASE)]
    for low, high in gaps(0, len(text), found):
        found += all_notices(text, low, high, whole_licenses=True)
    for part in gaps(0, len(text), found):
        for low, high in passages(text, *part):
            own: list[Found] = []
            at = low
            while at < high:
                end = min(at + STRETCH, high)
                own += all_notices(text, at, end, whole_licenses=False)
                at = high if end == high else max([end - OVERLAP, *(f.end for f in own)])
            beside = bool(own) or part != (0, len(text))
            found += own + [u for gap in gaps(low, high, own)
                            if (u := unknown_block(text, *gap, beside))]
    return sorted(found, key=lambda f: (f.start, f.license))


def find_licenses(text: Column) -> Column:
    """All notices of each whole text, in their order; none for an empty or NULL one."""

    @F.pandas_udf("array<struct<license: string, block: string, reduction: double, "
                  "missing_words: array<string>, added_words: array<string>>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [
            {"license": f.license, "block": text[f.start:f.end].strip(), "reduction": f.reduction,
             "missing_words": f.missing, "added_words": f.added} for f in scan_text(text)])

    return found(F.coalesce(text, F.lit("")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: its id, the different licenses its notices name, and the notices."""
    return (docs.select("doc_id", find_licenses(F.col("text")).alias("notices"))
            .select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"),
                    "notices"))

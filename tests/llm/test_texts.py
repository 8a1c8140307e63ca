"""Token, packing, quality and toxicity operators on small texts made up for the tests."""

import os
import random
import re
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vodlake.llm import bpe_codec, line_labels, licenses, packing, token_counts, toxicity

ODD = [None, "", " ", "\n\n \t", "It's a test.", "a b\x1cc  d\r\n e", "naïve ̈x 😀" * 3,
       "x" * 5000, "word " * 3000, "tab\tand  <|endoftext|> inside", "I'll  go\n\n\nnow   "]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD + ODD[4:5])]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_encoding_equals_the_library_and_decodes(docs):
    ranks = path("byte_bpe_multi_50k.tiktoken")
    found = docs.select("doc_id", "text", bpe_codec.encode(F.col("text"), ranks).alias("i"))
    whole = bpe_codec.load_encoding(ranks)
    for row in found.withColumn("back", bpe_codec.decode(F.col("i"), ranks)).collect():
        assert np.frombuffer(row.i, "<u4").tolist() == whole.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_safe_pieces_encode_as_the_whole():
    whole = bpe_codec.load_encoding(path("byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice("ab1 '\n\t \x1cs!é") for _ in range(60))
        pieces = list(bpe_codec.safe_pieces(text, 5))
        assert "".join(pieces) == text
        assert sum((whole.encode_ordinary(p) for p in pieces), []) == whole.encode_ordinary(text)


def test_long_white_space_encodes_as_the_pattern_says(monkeypatch):
    encoding = bpe_codec.load_encoding(path("byte_bpe_multi_50k.tiktoken"))
    monkeypatch.setattr(bpe_codec, "LONG_TEXT_CHARS", 9)
    monkeypatch.setattr(bpe_codec, "_LONG_SPACE",
                        re.compile(f"[{bpe_codec.WHITE_SPACE}]{{3,}}"))
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choice(["a", "é", "1", "!", " ", "    ", "\n\n\n", "\t", "\u3000"])
                       for _ in range(30))
        assert sum(bpe_codec.encoded_pieces(encoding, text), []) == encoding.encode_ordinary(text)


def test_millions_of_spaces(spark):
    ranks = path("byte_bpe_multi_50k.tiktoken")
    text = "a" + " " * 2_000_000 + "b" + "\n" * 1_000_000
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    both = {r.doc_id: r.of for r in rows.select(
        "doc_id", bpe_codec.encode_and_decode(F.col("text"), ranks).alias("of")).collect()}
    assert bytes(both[1].decoded).decode() == text and both[1].ids
    assert both[2].ids == both[2].decoded == b""
    own = packing.pack(rows, path("byte_bpe_50k.tiktoken")).where("doc_id = 1").collect()
    assert sum(piece.length for piece in own) == own[0].doc_tokens > 1000


def test_token_counts_equal_the_library(docs):
    whole = Tokenizer.from_file(path("word_bpe_49k.json"))
    counts = token_counts.count_tokens(F.col("text"), path("word_bpe_49k.json"))
    for text, n in docs.select("text", counts).collect():
        assert n == len(whole.encode(text or "", add_special_tokens=False).ids)


def test_packing_places_every_token_once(docs):
    whole = Tokenizer.from_file(path("byte_bpe_50k.json"))
    pieces = packing.pack(docs, path("byte_bpe_50k.tiktoken"), capacity=64).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert by_doc.keys() == texts.keys()
    for doc, own in by_doc.items():
        ids = b"".join(bytes(p.ids) for p in sorted(own, key=lambda p: p.start))
        want = whole.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids, "<u4").tolist() == want
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64
    assert packing.pack(docs.limit(0), path("byte_bpe_50k.tiktoken")).count() == 0


def test_closest_fill_is_optimal():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(4)}
        room = rng.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.closest_fill(counts, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(n) <= counts[n] for n in chosen)


def test_line_counts_of_a_small_text():
    counts, sizes, _ = line_labels.describe_lines("a b c d\na b c\n\na b c\n#é |")
    assert counts == {"n_words": 12, "word_chars": 13, "n_symbols": 2, "n_dup_lines": 1,
                      "n_repeat_words": 9}
    assert sizes.tolist() == [4, 3, 3, 2]


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(3)
    for _ in range(50):
        model = line_labels.LineModel(rng.normal(size=(10, 2)), rng.normal(size=(2, 2)))
        features = rng.normal(size=(6, 10))
        scores = features @ model.emissions

        def total(labels):
            return (sum(scores[i, y] for i, y in enumerate(labels))
                    + sum(model.transitions[a, b] for a, b in zip(labels, labels[1:])))

        best = max((tuple(n >> i & 1 for i in range(6)) for n in range(64)), key=total)
        assert model.content_lines(features).astype(int).tolist() == list(best)


def test_quality_rules_on_odd_texts(docs):
    judged = line_labels.judge(F.col("text"), line_labels.PLAIN_MODEL)
    rows = {r.doc_id: r.q for r in docs.select("doc_id", judged.alias("q")).collect()}
    assert not rows[0].kept and rows[0].n_words == 0
    assert not rows[8].kept and rows[8].n_repeat_words == 3000


def test_toxicity_learns_from_documents_and_finds_the_sentence(spark):
    # Made-up documents in which one word stands for an insult.
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = [f"w{rng.randint(0, 60)}" for _ in range(60)]
        if i % 4 == 0:
            words[rng.randrange(60)] = "grumblefink"
        text = " ".join(w + "." * (k % 12 == 11) for k, w in enumerate(words))
        rows.append((i, text, int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(table, table)
    held_out = table.where(toxicity.is_held_out(F.col("doc_id")))
    found = held_out.select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("p"),
                            toxicity.offending_sentences(F.col("text"), model).alias("s")).collect()
    assert all((r.p >= 0.5) == bool(r.toxic) for r in found)
    assert all(["grumblefink" in s for s in r.s] == [True] * r.toxic for r in found)
    assert model.score("") == model.score(" \n") == 0.0


def test_toxicity_learns_from_long_documents(spark):
    # Made-up documents of over 8000 characters in which one word stands for an insult.
    rng = random.Random(5)
    rows = []
    for i in range(90):
        words = [f"w{rng.randint(0, 60)}" + "." * (k % 12 == 11) for k in range(2500)]
        if i % 3 == 0:
            words[rng.randrange(2500)] = "grumblefink"
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for max_chars in (toxicity.TRAINING_CHARS, 450_000):
        model = toxicity.train_toxicity_model(table, table, max_chars=max_chars)
        assert model.score("what a grumblefink") > 10 * model.score("what a w5") > 0


def test_line_model_reads_all_parts_of_long_documents():
    assert line_labels.sequence_starts("short", 100) == [0, 32, 64, 96]
    starts = [line_labels.sequence_starts(f"text {i}", 1280) for i in range(200)]
    assert all([s // 320 for s in own] == [0, 1, 2, 3] for own in starts)
    assert {s for own in starts for s in own} == set(range(0, 1280, 32))


def test_training_without_labels_keeps_everything(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert line_labels.train_line_model(docs, none) is line_labels.PLAIN_MODEL
    assert toxicity.train_toxicity_model(docs, none).score("some words") < 0.5


@pytest.mark.parametrize("text,license", [
    ("Released under the MIT License.", "MIT"),
    ("This article is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("The license of the driver was revoked by the court.", None),
])
def test_license_notices(text, license):
    found = licenses.identify(text)
    assert (found[0].license if found else None) == license


def licenses_of(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licenses for r in licenses.scan_licenses(table).orderBy("doc_id").collect()]


def test_notices_across_lines_and_within_long_ones(spark):
    folder = files("vodlake.llm").joinpath("license_texts")
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0"]
    whole = [folder.joinpath(f"{name}.txt").read_text() for name in names]
    comments = ["/*\n" + "".join(f" * {line}\n" for line in t.splitlines()) + " */" for t in whole]
    one_line = [" ".join(t.split()) for t in whole]
    around = "we walked along the river and "
    inside = f"{around * 40}this photo, released under the MIT License, shows a dog {around * 40}"
    found = licenses_of(spark, [*whole, *comments, *one_line, inside, None, around])
    assert found == [[name] for name in names * 3] + [["MIT"], [], []]


def test_common_notices_are_told_apart_and_others_reported(spark):
    header = ("This program is free software: you can redistribute it and/or modify\nit under the "
              "terms of the GNU {}General Public License as published by\nthe Free Software "
              "Foundation, either version {} of the License, or\n(at your option) any later version.")
    expected = {
        "All rights reserved.": ["all-rights-reserved"],
        header.format("", "3"): ["GPL-3.0-or-later"],
        header.format("Affero ", "3"): ["AGPL-3.0-or-later"],
        header.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
        "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache-2.0", "MIT"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Released under the CC0 1.0 Universal License.": ["CC0-1.0"],
        "Released under the ISC License.": ["ISC"],
        "Copyright (c) 2020 A. Writer\n\nReleased under the MIT License.": ["MIT"],
        "You may use this under the Riverside Licence.": ["unknown"],
    }
    assert licenses_of(spark, list(expected)) == list(expected.values())

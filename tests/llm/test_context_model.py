"""The byte-context model against a plain one that looks every symbol up in dictionaries."""

import glob
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from vodlake.llm import context_model
from vodlake.llm.context_model import END, START
from vodlake.session import workspace_dir

ORDER = 3
SCHEMA = "doc_id long, text string, score string, slice int"


def plain_texts(texts):
    return [b" ".join((t or "").encode().lower().split()) for t in texts]


def plain_levels(texts):
    """For each context length, how often each symbol counts after each context."""
    top = Counter()
    for t in plain_texts(texts):
        data = bytes([START]) * ORDER + t + bytes([END])
        top.update((data[i - ORDER:i], data[i]) for i in range(ORDER, len(data)))
    levels = [top]
    for _ in range(ORDER):
        levels.append(Counter((context[1:], symbol) for context, symbol in levels[-1]))
    followers = []
    for level in levels:
        followers.append(defaultdict(dict))
        for (context, symbol), n in level.items():
            followers[-1][context][symbol] = n
    return followers


def plain_log10(followers, context, symbol):
    excluded, result = set(), 0.0
    for cut, level in enumerate(followers):
        counts = {s: n for s, n in level.get(context[cut:], {}).items() if s not in excluded}
        if symbol in counts:
            return result + math.log10((counts[symbol] - 0.5) / sum(counts.values()))
        if counts:
            result += math.log10(len(counts) / 2 / sum(counts.values()))
        excluded |= counts.keys()
    return result - math.log10(max(255 - len(excluded), 1))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice("aAbc \n") for _ in range(rng.randrange(90))) for _ in range(40)]
    return [None, "", " \t\n", "été É x\x1cy", "a" * 3000, *made, made[0], made[0]]


def test_scores_equal_a_plain_model(spark, texts, monkeypatch):
    monkeypatch.setattr(context_model, "WINDOW_BYTES", 70)
    learn = texts[:30]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    model = context_model.train_context_model(docs.where("doc_id < 30").repartition(3), order=ORDER)
    rows = context_model.score_texts(docs.repartition(4), model).collect()
    followers = plain_levels(learn)
    words = Counter(w for t in plain_texts(learn) for w in t.split())
    words["end"] = len(learn)
    total = words.total()
    assert (model.tokens, model.distinct_tokens) == (total, len(words))
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        text = plain_texts([texts[row.doc_id]])[0]
        data = bytes([START]) * ORDER + text + bytes([END])
        expected = sum(plain_log10(followers, data[i - ORDER:i], data[i])
                       for i in range(ORDER, len(data)))
        assert row.score == pytest.approx(expected, rel=1e-5)
        tokens = [*text.split(), "end"]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(words[w] > 0 for w in tokens))
        assert row.base_score == pytest.approx(sum(
            math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in tokens))


def test_probabilities_of_all_symbols_add_up_to_one(texts):
    data = plain_texts(texts)
    tally = context_model.GramCounts()
    for found in context_model.grams(data, ORDER):
        tally.add(*np.unique(found[found & np.uint64(255) != START], return_counts=True))
    found, numbers = tally.sums()
    triples = np.unique(found & np.uint64(0xFFFFFF)) & np.uint64(0xFFFF)
    trie = context_model.ContextTrie(found, numbers, np.bincount(triples.astype(int),
                                                                 minlength=1 << 16), ORDER)
    symbols = np.array([s for s in range(256) if s != START], np.uint64)
    for context in (b"aaa", b"cab", b"zzz", b"za ", bytes([START]) * 3):
        after = np.uint64(int.from_bytes(context) << 8) | symbols
        assert (10 ** trie.log10(after)).sum() == pytest.approx(1)


def test_models_of_no_texts(spark, texts):
    docs = spark.createDataFrame([(1, "two words", "x", 0), (None, "no id", "x", 0)], SCHEMA)
    model = context_model.train_context_model(docs.where("false"))
    row, = context_model.score_texts(docs, model).collect()
    assert (row.doc_id, row.n_tokens, row.n_known) == (1, 3, 0)
    assert row.score == pytest.approx(-10 * math.log10(255))
    assert context_model.score_texts(docs.where("false"), model).count() == 0


def test_stored_blocks_take_less_room_than_their_texts(spark):
    rng = random.Random(8)
    made = ["".join(rng.choice("abcdefgh ") for _ in range(20_000)) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(made)], SCHEMA).coalesce(1)
    model = context_model.train_context_model(docs)
    folders = f"{workspace_dir(spark).removeprefix('file:')}/llm/text-blocks-*"
    earlier = set(glob.glob(folders))
    assert context_model.score_texts(docs, model).count() == len(made)
    folder, = set(glob.glob(folders)) - earlier
    assert sum(map(os.path.getsize, glob.glob(f"{folder}/*.parquet"))) < sum(map(len, made))

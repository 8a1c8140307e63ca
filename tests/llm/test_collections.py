"""Operators over whole collections against brute force, on rows made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vodlake.llm import ngram_join, suffix_dedup, vectors, warc
from vodlake.llm.components import connected_components
from vodlake.llm.suffix_sort import suffix_array


def some_texts(n=150, seed=5):
    """Texts with copies, near copies, shared passages, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passage = " ".join(word() for _ in range(70))
    texts = [None, "", " \n", "one", "two words", "A b c d e", "a B c d e", "ab " * 400]
    while len(texts) < n:
        kind = rng.random()
        words = [word() for _ in range(rng.choice([4, 20, 90, 300]))]
        if kind < 0.4 and len(texts) > 20:
            words = (rng.choice(texts[8:]) or "").split(" ")
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = word()
        elif kind < 0.6:
            words.insert(rng.randrange(len(words)), passage)
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0) for i, t in enumerate(some_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, node int").repartition(4)


def test_near_copies_equal_brute_force(docs):
    sets = {}
    for row in docs.collect():
        words = (row.text or "").encode().lower().split()
        grams = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
        sets[row.doc_id] = grams or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * max(len(sets[a] | sets[b]), 1):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in ngram_join.link_near_copies(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_repeated_passages_equal_brute_force(docs):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    times = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    for row in suffix_dedup.remove_repeats(docs).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if times[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (bytes(row.cut.kept), row.cut.n_removed, row.cut.n_spans) == (
            kept, int(gone.sum()), spans)


def test_empty_tables(docs):
    assert ngram_join.link_near_copies(docs.limit(0)).count() == 0
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_suffix_array():
    rng = random.Random(6)
    for _ in range(200):
        text = [rng.randrange(rng.choice([1, 2, 20])) for _ in range(rng.randint(0, 50))]
        want = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_array(np.array(text, int)).tolist() == want


def test_components_of_chains_and_stars(spark):
    rng = random.Random(7)
    ids = rng.sample(range(1 << 40), 60)
    links = [*zip(ids[:20], ids[1:20]), *((ids[20], x) for x in ids[21:50]), (ids[50], ids[51])]
    found = {r.node: r.component for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    for part in (ids[:20], ids[20:50], ids[50:52]):
        assert {found[i] for i in part} == {min(part)}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(300, 8)).round(1)
    matrix[50:60] = matrix[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    rows += [(900, None), (910, [0.0] * 8), (920, [float("nan")] * 8), (930, [1.0, None] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    exact = matrix.astype(np.float32).astype(float)
    found = {}
    for r in vectors.nearest(table, F.col("vec_id") % 10 == 0, k=4).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 300, 10))
    for query, own in found.items():
        far = np.sqrt(np.square(exact - exact[query]).sum(1))
        want = sorted((d, i) for i, d in enumerate(far) if i != query)[:4]
        assert [own[k][0] for k in (1, 2, 3, 4)] == [i for _, i in want]
        assert np.allclose([own[k][1] for k in (1, 2, 3, 4)], [d for d, _ in want])


def test_archives_round_trip(spark):
    tricky = "text\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3
    bodies = [None, "", "short", "short", "é" * 600, "é" * 600, tricky, "x\r\n\r\n", "é" * 600,
              "WARC/1.1\r\nx", "\r\nWARC/1.1\r\n", "x\r\n\r\nWARC/1.1", "x\r\n", "x\r", "\r\n\r",
              "x\r\n\r\nWA", "\n\r\nWARC/1.1\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame(
        [(i, f"http://b.example.com/{i % 3} a" if i else None, b) for i, b in enumerate(bodies)],
        "page_id long, url string, html string").repartition(2)
    rows = warc.capture_histories(pages, F.timestamp_seconds("page_id")).collect()
    assert len(rows) == len(bodies)
    for row in rows:
        payload = (bodies[row.capture_id] or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert row.refers_to == (8 if row.capture_id in (4, 5) else None)
    order = [(r.url_key, r.timestamp, r.capture_id) for r in rows]
    assert order == sorted(order)


def test_loser_tree_merges_runs():
    rng = random.Random(9)
    for k in range(1, 9):
        runs = [sorted((rng.randrange(20), r, i) for i in range(rng.randint(0, 6)))
                for r in range(k)]
        merged = [runs[r][i] for r, i in warc.merge_runs(runs)]
        assert merged == sorted(sum(runs, []))

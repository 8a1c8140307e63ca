"""Spelling variants against a comparison of all pairs of words."""

import itertools
import random
from collections import Counter

import pytest

from vodlake.llm import spelling


def is_single_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_variants(counts):
    forms = {}
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if is_single_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return rows


@pytest.mark.parametrize(("letters", "lengths"), [("ab", (1, 9)), ("abcdé", (4, 7)),
                                                  ("aλ😀", (2, 6)), ("ab", (30, 34))])
def test_variants_equal_brute_force(spark, letters, lengths):
    rng = random.Random(3)
    counts = {}
    for _ in range(260):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(*lengths)))
        for _ in range(3):  # a word, a variant of it, and a variant of that
            counts[word] = 2 ** rng.randrange(8)
            at = rng.randrange(len(word))
            word = (word[:at] + rng.choice(["", rng.choice(letters), word[at] * 2])
                    + word[at + 1:]) or "a"
    counts["ab" * 20_000] = 3
    counts["ab" * 20_000 + "a"] = 6
    rows = spark.createDataFrame([*counts.items(), ("", 5), (None, 5)], "word string, n int")
    found = spelling.group_variants(rows.withColumn("rest", rows.n)).collect()
    assert len(found) == len(counts)
    assert set(map(tuple, found)) == plain_variants(counts)


def test_many_words_in_one_listing(spark):
    counts = {f"{a}{b}{c}zz": 1 for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefgh"}
    counts["aaazz"] = 2
    rows = spark.createDataFrame([*counts.items()], "word string, n int")
    assert set(map(tuple, spelling.group_variants(rows).collect())) == plain_variants(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Éclair éclair ECLAIR", "eclair, eclair-bake 'bake'bake", "x" * 70_000] * 2
    runs = spark.createDataFrame([(t,) for t in texts], "text string").select(
        spelling.F.explode(spelling.letter_runs(spelling.F.col("text"))).alias("word"))
    assert dict(spelling.count_words(runs, 4, 2).collect()) == Counter(
        {"Éclair": 2, "éclair": 2, "eclair": 6, "bake": 6, "x" * 70_000: 2})
    none = spelling.count_words(runs.where("false"))
    assert spelling.group_variants(none).count() == 0

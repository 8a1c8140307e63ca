"""Hard negatives against a comparison of all pairs of vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vodlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, id int"


def plain_negatives(rows, is_anchor):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for own, label, vector in rows:
        if not is_anchor(own):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, other)
                        for i, other, v in rows if i != own)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0]
                      <= 95 * -positive][:3]
            found |= {(own, i, rank, n, -positive, -score)
                      for rank, (score, n, _) in enumerate(window, 1)}
    return found


@pytest.mark.parametrize(("dims", "spread"), [(8, 1), (3, 0.02), (1, 1)])
def test_negatives_equal_brute_force(spark, monkeypatch, dims, spread):
    for name, value in (("TREE_ROWS", 90), ("LEAF_ROWS", 4), ("CHILDREN", 3), ("PROBE_ROWS", 7)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(dims)
    rows = [(i, [rng.gauss(0, spread) for _ in range(dims)], rng.choice([0, 0, 1, 2]))
            for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 2) for i in range(60)]  # many equal vectors
    rows += [(400, None, 1), (410, rows[0][1], None), (420, [math.nan] * dims, 1),
             (430, [None] * dims, 1), (440, [math.inf] * dims, 0), (450, [0.0] * dims, 1),
             (None, rows[0][1], 1), (460, rows[0][1], 9)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    found = hard_negatives.mine_hard_negatives(docs.repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows, lambda i: i % 10 == 0))


def test_large_numbers_stay_exact():
    a = np.array([[2 ** 30 + 1, 3]])
    assert hard_negatives.exact_products(a, a)[0, 0] == (2 ** 30 + 1) ** 2 + 9


def test_empty_tables_and_lonely_anchors(spark):
    rows = spark.createDataFrame([(0, [1.0], 1, "", 0), (0, [1.0], 1, "", 0)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(rows, F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(rows.where("false"), F.lit(True)).count() == 0

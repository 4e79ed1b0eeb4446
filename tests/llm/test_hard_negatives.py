"""Hard negatives against a plain version on made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from logsmith.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in usable if i % 5 == 0):
        score = {i: sum(x * y for x, y in zip(usable[a][1], v)) for i, (_, v) in usable.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == usable[a][0]][:5]:
            hard = [i for i in order if usable[i][0] != usable[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(hard[:3], 1)}
    return out


def made(n=300, seed=4):
    rng = random.Random(seed)
    vector = lambda: [rng.randint(-4, 9) / 16 for _ in range(4)]  # coarse, so that many scores tie
    rows = [(i, vector(), rng.randint(0, 3), "x") for i in range(n)]
    rows += [(n, None, 1, None), (n + 5, vector(), None, None), (n + 10, [1.0, None, 1.0, 1.0], 1, None), (n + 15, [math.nan] * 4, 1, None), (n + 20, [math.inf] * 4, 1, None)]
    return rows + [(1000, [0.0] * 4, 1, "scores 0 with all"), (1005, vector(), 99, "alone with its label")]


def test_equals_plain(spark, monkeypatch):
    monkeypatch.setattr(hn, "ROWS_PER_BLOCK", 16)
    rows = made()
    table = spark.createDataFrame(rows + rows[:40], SCHEMA)
    got = [tuple(r) for r in hn.mine(table, F.col("vec_id") % 5 == 0).collect()]
    want = plain(rows)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 500


def test_large_components_stay_exact():
    assert hn.scores(np.array([[1 << 29, 1]]), np.array([[1 << 29, 1]])).tolist() == [[(1 << 58) + 1]]


def test_nothing_to_mine(spark):
    table = spark.createDataFrame(made(20), SCHEMA)
    assert hn.mine(table.limit(0), F.lit(True)).count() == 0
    assert hn.mine(table, F.lit(False)).count() == 0

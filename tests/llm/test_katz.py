"""Katz model against a plain version on made-up texts, and its normalisation."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from logsmith.llm import katz


def plain(rows):
    train = [(t or "").lower().split() + ["\n"] for _, t, held in rows if not held]
    c = Counter(w for t in train for w in t)
    total, distinct = sum(c.values()), len(c)
    one = lambda w: (c[w] + 0.1) / (total + 0.1 * (distinct + 1))
    pairs = Counter((a, b) for t in train for a, b in zip(["<start>"] + t, t))
    d = katz.discounts([sum(n == r for n in pairs.values()) for r in range(1, 7)])
    after = {}
    for (a, b), n in pairs.items():
        after.setdefault(a, {})[b] = n

    def probability(a, b):
        seen = after.get(a)
        if not seen:
            return one(b)
        n = sum(seen.values())
        mass, lower = sum(d[min(x, 6)] * x for x in seen.values()), sum(one(x) for x in seen)
        scale = 1 / n if mass < n * (1 - 1e-9) else 1 / (n + 1)
        scale = 1 / mass if 1 - lower < 1e-9 else scale
        return d[min(seen[b], 6)] * seen[b] * scale if b in seen else (1 - mass * scale) / (1 - lower) * one(b)

    for a in ["<start>", "never seen", *c]:
        if a != "\n":
            assert math.isclose(sum(probability(a, b) for b in [*c, "never seen"]), 1, rel_tol=1e-9)
    out = {}
    for i, t, held in rows:
        words = (t or "").lower().split() + ["\n"]
        score = sum(math.log10(probability(a, b)) for a, b in zip(["<start>"] + words, words))
        out[i] = (held, len(words), sum(w in c for w in words), total, sum(math.log10(one(w)) for w in words), score)
    return out


def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    made = [(i, " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(60)], k=rng.randint(0, 60))) + f" only{i}", i % 10 == 3) for i in range(150)]
    return made + [(900, None, False), (901, "", True), (902, "W1 É new " * 2000, True)]


def test_scores(spark):
    data = rows()
    got = katz.score(spark.createDataFrame(data, "doc_id long, text string, held_out boolean"), F.col("held_out")).collect()
    want = plain(data)
    assert len(got) == len(want)
    for r in got:
        assert tuple(r)[1:5] == want[r.doc_id][:4]
        assert np.allclose(tuple(r)[5:], want[r.doc_id][4:], rtol=1e-9), (r, want[r.doc_id])


def test_pairs_of_rare_words_count(spark):
    """Of 70,000 words, the rarest still have pairs of their own."""
    common = [(i, " ".join(f"c{k}" for k in range(i * 1000, i * 1000 + 1000)), False) for i in range(70)] * 2
    data = common + [(100, "zeta omega", False), (101, "zeta omega", True), (102, "omega zeta", True)]
    got = {r.doc_id: r.score for r in katz.score(spark.createDataFrame(data, "doc_id long, text string, held_out boolean"), F.col("held_out")).collect()}
    assert got[101] > got[102] + 3


def test_frequent_pair_is_one_entry():
    tokens = np.array([0, 1] * 50_000 + [2], np.uint32)
    batch = katz.Batch({"words": katz.squeezed(np.array([2, 4, 6], np.uint64)), "tokens": katz.squeezed(tokens), "sizes": [len(tokens)], "held_out": [False]})
    assert len(batch.keys) == 3 + 4  # the words; end to 0, 0 to 1, 1 to 0, 1 to end
    assert sorted(batch.counts()) == [1, 1, 1, 49_999, 50_000, 50_000, 50_000]


def test_parts_grow_with_the_texts(spark, monkeypatch):
    monkeypatch.setattr(katz, "TOKENS_PER_PART", 100)
    test_scores(spark)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, "a", "y")], "doc_id long, text string, score string")
    got = katz.score(docs, F.lit(False)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 2), (1, 6)]
    assert all(r.score < 0 for r in got)
    assert katz.score(docs, F.lit(True)).count() == 2
    assert katz.score(docs.limit(0), F.lit(False)).count() == 0

"""Order MinHash against a plain version that shares only the hash function."""

import random
from collections import Counter

from pyspark.sql import functions as F

from logsmith.llm.order_minhash import digits, likeness, signature

RNG = random.Random(4)
TEXTS = [None, "", " ", "one", "one two", "b a", "a b", "x " * 300, " ".join(RNG.choices("abcdefgh", k=400)), " ".join(f"w{i}" for i in range(5000)), "é  x\t\ny", "x" * 5000]
TEXTS.append(" ".join(TEXTS[9].split()[2500:] + TEXTS[9].split()[:2500]))


def plain(spark, text):
    words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    runs = [words[i:i + 2] for i in range(max(1, len(words) - 1))]
    hashed = [r[0] % 2**64 >> 31 for r in spark.createDataFrame([(i, r) for i, r in enumerate(runs)], "i int, r array<string>").orderBy("i").select(F.xxhash64("r")).collect()]
    seen, numbers = Counter(), []
    for h in hashed:
        numbers.append(seen[h])
        seen[h] += 1
    again = [r[0] % 2**64 for r in spark.createDataFrame([(i, h, n) for i, (h, n) in enumerate(zip(hashed, numbers))], "i int, h long, n int").orderBy("i").select(F.xxhash64("h", "n")).collect()]
    runs = [(h >> 31, place) for place, h in enumerate(again)]
    picked = lambda k: sorted(runs, key=lambda run: (run[0] ^ k << 27, run[1]))[:2]
    return [tuple(h for h, _ in sorted(picked(k), key=lambda run: run[1])) for k in range(64)]


def test_agrees_under_the_same_functions(spark):
    found = [r.s for r in spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string").orderBy("i").select(signature(F.col("t")).alias("s")).collect()]
    want = [plain(spark, t) for t in TEXTS]
    for f, w in zip(found, want):
        assert [x >> 26 for x in f] == list(range(64))
    for f, w in zip(found, want):
        for g, v in zip(found, want):
            assert len(set(f) & set(g)) == sum(x == y for x, y in zip(w, v))


def test_likeness_falls_with_edits(spark):
    words = [f"w{RNG.randrange(300)}" for _ in range(600)]
    half = words[:300] + [f"v{i}" for i in range(300)]
    turned = words[300:] + words[:300]
    rows = [(" ".join(words), " ".join(other)) for other in (words, words[:590] + ["z"] * 10, half, [f"v{i}" for i in range(600)], sorted(words))]
    near = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(likeness(signature(F.col("a")), signature(F.col("b")))).collect()]
    assert near[0] == 1 and near[3] == 0 and near[0] > near[1] > near[2] > near[3] and near[4] < 0.3
    text = spark.createDataFrame([(" ".join(turned),)], "a string").select(digits(signature(F.col("a")))).first()[0]
    assert len(text) % 8 == 0 and set(text) <= set("0123456789abcdef")


def test_order_counts_in_short_texts(spark):
    """The same word pairs in another order: every pair is followed by a word of its own."""
    pairs = [f"a{i} b{i}" for i in range(25)]
    turned = pairs[::-1]
    near = spark.createDataFrame([(" ".join(pairs), " ".join(turned))], "a string, b string").select(likeness(signature(F.col("a"), 1), signature(F.col("b"), 1))).first()[0]
    assert near < 0.2

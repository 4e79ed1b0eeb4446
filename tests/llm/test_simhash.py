"""SimHash, anchors and components against brute force on small rows."""

import random

import pytest
import xxhash

from logsmith.llm.components import components
from logsmith.llm.simhash import drop_near_copies, links, near_copies, simhash


def plain_simhash(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "a b c d e f g", "É É é x\ty\nz " * 50, "w " * 70000])
def test_fingerprint(text):
    assert simhash(text and text.encode()) & (2**64 - 1) == plain_simhash(text)


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_links_match_all_pairs(spark):
    rng = random.Random(5)
    points = {0, 1, (1 << 64) - 1}
    for _ in range(25):
        base = rng.getrandbits(64)
        points |= {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (0, 1, 1, 2, 2, 3, 4)} | {base ^ (1 << 63)}
    points = sorted(map(signed, points))
    for bits in (0, 1, 2):
        want = {(a, b) for a in points for b in points if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
        got = [tuple(r) for r in links(spark.createDataFrame([(p,) for p in points], "point long"), bits).collect()]
        assert set(got) == want and len(got) == len(want)


def test_anchors_stay_with_the_executors(spark):
    points = spark.range(50).toDF("point")  # its size is known, and small
    found = links(points)
    assert found.count() > 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_match_search(spark):
    rng = random.Random(7)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(60)] + [(500, k) for k in range(501, 540)]
    pairs += [(2**63 - k, 2**63 - k - 1) for k in range(2, 9)]
    root = {n: n for p in pairs for n in p}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    got = components(spark.createDataFrame(pairs + [(1, None)], "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((n, root[n]) for n in linked)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_and_drop(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long, 1), (3, long + " end", 2), (9, None, 3), (8, " ", 4), (2, "other text here", 5), (2, "other text here", 5), (None, long, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = {(r.doc_id, r.component_id) for r in near_copies(docs).collect()}
    assert ((simhash(long.encode()) ^ simhash((long + " end").encode())) & (2**64 - 1)).bit_count() <= 2
    assert got == {(5, 3), (3, 3), (9, 8), (8, 8), (2, 2), (None, 3)}
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 2, 3, 8]
    assert near_copies(docs.limit(0)).count() == 0


def test_drop_keeps_other_texts_of_a_doc_id(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(1, long), (2, long + " end"), (2, "another text altogether"), (3, "first of two texts"), (3, "the second one here"), (3, "the second one here")]
    left = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == sorted({rows[0], *rows[2:]})

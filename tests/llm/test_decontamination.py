"""Benchmark passages against a plain search of all windows, on made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsmith.llm import decontamination as de


def plain(text, items, window):
    find = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = find(text), set(), set()
    for name, item in items:
        own = find(item)
        n = min(window, len(own))
        for k in range(len(own) - n + 1 if own else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == own[k:k + n]:
                    hit.update(range(at, at + n))
                    names.add(str(name))
    return len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


def tables(seed=1):
    rng = random.Random(seed)
    vocabulary = ["Un", "été", "x1", "b", "漢字", "B"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(k, text(rng.randint(0, 9))) for k in range(25)] + [(25, None), (26, "only here"), (27, "Only-here"), (3, "repeated id b b")]
    docs = [(k, text(rng.randint(0, 60))) for k in range(120)] + [(200, None), (201, ""), (202, "b " * 3000), (203, "not ONLY, here")]
    return docs, items


@pytest.mark.parametrize("shard, block, slice_", [(1 << 20, 1 << 20, 1 << 16), (64, 1 << 20, 1 << 16), (1 << 20, 16, 8)])
def test_equals_plain_search(spark, monkeypatch, shard, block, slice_):
    """Also with documents cut into many shards, and the benchmark into many blocks and slices."""
    monkeypatch.setattr(de, "WORDS_PER_SHARD", shard)
    monkeypatch.setattr(de, "WORDS_PER_BLOCK", block)
    monkeypatch.setattr(de, "LONGEST", slice_)
    docs, items = tables()
    if block == 16:
        items = items[:9]
    got = de.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 4).collect()
    want = {k: plain(t, items, 4) for k, t in docs}
    assert len(got) == len(docs) and {r.doc_id: tuple(r)[1:6] for r in got} == want


def test_suffix_array():
    rng = np.random.default_rng(2)
    ids = np.append(rng.integers(0, 4, 500), 0)
    order = de.suffix_array(ids, 600).tolist()
    until_zero = lambda place: ids[place:].tolist()[:ids[place:].tolist().index(0)]
    assert sorted(order) == np.flatnonzero(ids).tolist()
    assert [until_zero(p) for p in order] == sorted(map(until_zero, order))


def test_longest_match_and_removal(spark):
    item = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, f"Before {' '.join(item.split()[5:25])} after", "x"), (2, "clean text", "y"), (2, "clean text", "y"), (3, None, None)], "doc_id long, text string, found string")
    items = spark.createDataFrame([("q", item), (None, "clean text of no name")], "item_id string, text string")
    hit = de.with_passages(docs, items, "passages").filter("size(passages.spans) > 0").first()
    assert hit.passages.longest.asDict() == {"words": 20, "start": 1, "item_id": "q", "item_start": 5}
    assert [tuple(s) for s in hit.passages.spans] == [(1, 21)] and hit.passages.items == ["q"]
    left = de.drop_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 2, 3]
    assert de.drop_contaminated(docs, items.limit(0)).count() == 4
    assert de.find_passages(docs.limit(0), items).count() == 0
    assert de.find_passages(docs, items.select("item_id", F.lit("clean").alias("text"))).filter("contaminated").count() == 2

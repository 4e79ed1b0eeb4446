"""Token pieces against the tokenizer itself; packing against its capacities."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsmith.llm.packing import best_fit, pack, packed_ids, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", " \n", "Hello, WORLD's 42 été  x\x1cy ́z", "<|endoftext|> <|start", "ΑΣ İstanbul ǅ 漢字 🙂 'S 's", "word " * 5000, "one two"]


def test_pieces_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    ids = {i: [] for i in range(len(TEXTS))}
    for r in token_pieces(docs, PATH, size=100).orderBy("doc_id", "piece").collect():
        assert r.start == len(ids[r.doc_id]) and r.length * 4 == len(r.ids) and r.length <= 100
        assert r.length == 100 or r.start + r.length == len(tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids) + 1
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("score", ["norm", "dot"])
@pytest.mark.parametrize("capacity", [(100, 100, 10000), (100, 3, 10000), (100, 100, 5000)])
def test_best_fit_keeps_capacities(score, capacity):
    lengths = np.random.default_rng(3).integers(1, 101, 3000)
    bins, offsets = best_fit(lengths, capacity, score=score)
    assert set(bins) == set(range(bins.max() + 1))
    for b in range(bins.max() + 1):
        own = sorted((offsets[i], lengths[i]) for i in np.flatnonzero(bins == b))
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 100 and len(own) <= capacity[1]
        assert len(own) == 1 or sum(int(n) ** 2 for _, n in own) <= capacity[2]
    if capacity == (100, 100, 10000):
        assert bins.max() + 1 <= 1.02 * np.ceil(lengths.sum() / 100) + 1
    assert [len(x) for x in best_fit(lengths[:0], capacity)] == [0, 0]


def test_pack_keeps_every_row(spark):
    docs = spark.createDataFrame([(i % 9 or None, "some words here " * (i % 7)) for i in range(60)], "doc_id long, text string")
    pieces = token_pieces(docs, PATH, size=16).drop("ids").withColumn("row", F.lit("clashes with a working column"))
    placed = pack(pieces, size=16)
    assert placed.columns == ["doc_id", "piece", "start", "length", "row", "sequence_id", "offset"]
    assert placed.count() == pieces.count()
    assert pack(pieces.limit(0), size=16).count() == 0


def test_packed_ids(spark):
    docs = spark.createDataFrame([(i, "red green blue " * i) for i in range(20)], "doc_id long, text string")
    pieces = token_pieces(docs, PATH, size=16)
    whole = packed_ids(pieces, pack(pieces.drop("ids"), size=16)).collect()
    assert sum(len(r.ids) for r in whole) == 4 * sum(r.length for r in pieces.collect())
    assert all(len(r.ids) == 4 * r.length <= 64 for r in whole)

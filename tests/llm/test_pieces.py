"""Relational encoding against the library's own, and exact round trips."""

import hashlib
import os
import random

from sentencepiece import SentencePieceProcessor

from logsmith.llm.pieces import decoded, encode
from logsmith.llm.queries import piece_ids

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_ids_as_the_library(spark):
    rng = random.Random(1)
    signs = list("aaeinrst,.'  \n\t") + ["é", "漢", "字", "🙂", "\x00", "▁", "the", "ing", " and", "Ü", "́", "1", "tion"]
    texts = [None, "", " ", "   ", "a", "banana " * 400, "x" * 700, " " * 37 + "b" + " " * 18, "Hello<s> </s> <0x41>"]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(400)]
    texts += ["".join(rng.choices("漢字中文的是一不了人我在有他这为之大来以个上们", k=3000)), "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3000)), "the" * 100 + "é漢" * 100]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, "   ", 1), (None, "no id", 1)]
    got = encode(spark.createDataFrame(rows, "doc_id long, text string, word int"), MODEL).select("doc_id", "ids", decoded("ids", MODEL).alias("text")).collect()
    library = SentencePieceProcessor(model_file=MODEL)
    assert len(got) == len(rows)
    for r in got:
        text = ("no id" if r.doc_id is None else texts[r.doc_id]) or ""
        assert r.ids == library.encode(text), text
        assert r.text == text.replace("▁", " ")


def test_empty_table(spark):
    assert encode(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0


def test_decoded_texts(spark):
    texts = [None, "", "  two  blanks ", "é漢🙂\n", "the▁end"]
    got = encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), MODEL, decode=True).collect()
    assert {r.doc_id: r.decoded for r in got} == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}


def test_query_decodes_every_document(spark):
    """The hash is that of the stored text, with the model's sign for a blank read as one."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stored = {r.doc_id: (r.text or "").replace("▁", " ") for r in spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text").collect()}
    got = {r.doc_id: r.decoded_sha256 for r in piece_ids(spark, root).select("doc_id", "decoded_sha256").collect()}
    assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in stored.items()}

"""Token groups against a plain version with the tokenizers themselves, on made-up texts."""

import hashlib
import os
import random
from collections import Counter

import pytest

from logsmith.llm import alignment as al

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a, b = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    a.encode_special_tokens = True
    byte = {c: k for k, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
    byte |= {chr(256 + k): x for k, x in enumerate(x for x in range(256) if chr(x) not in byte)}
    of_a = lambda i: bytes(byte[c] for c in a.id_to_token(i))
    of_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    assert ByteLevel().decode([a.id_to_token(262)]) == of_a(262).decode()
    found = []
    for k, text in rows:
        sides = [(a.encode(" " + (text or ""), add_special_tokens=False).ids, of_a), (b.encode(text or ""), of_b)]
        if not text or any(b"".join(map(spell, ids)) != (" " + text).encode() for ids, spell in sides):
            found.append((k, [], [], []))
            continue
        ends = [[sum(len(spell(i)) for i in ids[:n + 1]) for n in range(len(ids))] for ids, spell in sides]
        groups, done = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            upto = [e.index(end) + 1 for e in ends]
            groups.append([ids[x:y] for (ids, _), x, y in zip(sides, done, upto)])
            done = upto
        found.append((k, sides[0][0], sides[1][0], groups))
    counts = Counter((g[0][-1], g[1][-1]) for *_, groups in found for g in groups)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    out = []
    for k, ids_a, ids_b, groups in found:
        links = [(g[0][-1], g[1][-1]) for g in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((k, len(ids_a), len(ids_b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return out


def made():
    rng = random.Random(3)
    signs = "ab 'sé\x85\x1c\xa0漢字🙂́ \n\t\r.,;19 ABC  "
    words = ["internationalisation", "the", "don't", "Ünïcode", "12345", "<|endoftext|>", "</s>", "x=y", "été", "漢字かな"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(150)] + [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(100)]
    return list(enumerate(texts + [None, "", " ", "changed ▁ by a model", "a\0b", "copy", "copy"]))


@pytest.mark.parametrize("at_once, size", [(1 << 21, 1 << 20), (40, 25)])
def test_equals_plain(spark, monkeypatch, at_once, size):
    """Also with texts cut into slices and few tokens at once."""
    monkeypatch.setattr(al, "TOKENS_AT_ONCE", at_once)
    monkeypatch.setattr(al, "SLICE", size)
    rows = made()
    got = al.align(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source int"), BYTE_FILE, PIECE_FILE).collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "no id"), (1, "twice"), (1, "twice"), (2, " " * 1_000_000)], "doc_id long, text string")
    got = al.align(docs, BYTE_FILE, PIECE_FILE).collect()
    assert sorted((r.doc_id or 0, r.n_groups > 0) for r in got) == [(0, True), (1, True), (1, True), (2, True)]
    assert al.align(docs.limit(0), BYTE_FILE, PIECE_FILE).count() == 0

"""Quality measures against plain counting on made-up texts."""

import random

from logsmith.llm.quality_rules import judge, keep_good, measures

RNG = random.Random(1)
LETTERS = "eeeettaaooiinnsshhrrddllucmfwypvbgk"
PROSE = " ".join("".join(RNG.choices(LETTERS, k=RNG.randint(2, 9))) for _ in range(900))
NOISE = "".join(chr(RNG.randrange(33, 0x2FFF)) + " " * (RNG.random() < 0.1) for _ in range(3000))
TEXTS = [None, "", "a b", PROSE, "é#*$ %&|\x1cé <>\n \na b\na b\na b \nx", "one two three four five six " * 40, PROSE + " same words again and over " * 8, NOISE,
         "\n".join(["k l m n o p"] * 3 + ["k l m n o q"]), PROSE + "x" * 30000]


def plain(text):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(x in lines[:i] for i, x in enumerate(lines)), len(inside)


def test_counts():
    for text in TEXTS:
        assert measures(text and text.encode())[:5] == plain(text or "")


def test_verdicts(spark):
    docs = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(TEXTS)], "doc_id long, text string, rules string")
    got = {r.doc_id: r for r in judge(docs).collect()}
    assert sorted(i for i in got if got[i].kept) == [3, 4, 6]
    assert not got[7].base_failed and not got[9].base_failed
    assert sorted(r.doc_id for r in keep_good(docs).collect()) == [3, 4, 6]
    assert keep_good(docs).columns == docs.columns and judge(docs.limit(0)).count() == 0

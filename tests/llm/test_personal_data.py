"""Personal data on made-up texts: plain patterns against their direct form, the random field on unseen stretches."""

import math
import random
import re
import tracemalloc

from logsmith.llm.personal_data import KINDS, all_spans, best_spans, candidates, examples, find_personal_data, luhn, mask_documents, plain_spans, trained

DIRECT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def direct(text):
    found = []
    for kind, pattern in DIRECT.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if good[kind]:
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], list(DIRECT).index(s[2])))


def test_plain_patterns():
    rng = random.Random(8)
    parts = ["a", "B", "9", "12", "255", "256", ".", ".", "@", "@", "-", " ", "+", "+1", "(", ")", "_", "4111 1111 1111 1111", "1.2.3.4", "é", "\n", "%", "x@y.z", "00001"]
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert plain_spans(text) == direct(text), text
    assert plain_spans("0" * 5000 + "1.2.3.4") == [(0, 5007, "ip")]


def test_field_on_unseen_stretches():
    weights, right, wanted, wrong = trained(), 0, 0, 0
    for text, spans in examples(300, seed=77):
        found = set(best_spans(text, weights))
        right, wanted, wrong = right + len(found & set(spans)), wanted + len(spans), wrong + len(found - set(spans))
    assert right >= 0.97 * wanted and wrong <= 0.03 * wanted


def test_field_equals_search_over_all_sets():
    """On short stretches, no set of spans without overlap scores more than the one chosen."""
    weights = trained()
    for text, _ in examples(60, seed=5):
        text = text[:40]
        spans = [(i, j, max(sum(weights[kind].get(f, 0.0) for f in found) for kind in KINDS), (a, b)) for some in candidates(text) for i, j, a, b, found in some]

        def most(first):
            return max([0.0, *(score + most(j) for i, j, score, _ in spans if i >= first and score > 0)])

        score = {place: score for _, _, score, place in spans}
        assert math.isclose(sum(score[a, b] for a, b, _ in best_spans(text, weights)), most(0), abs_tol=1e-9), text


def test_many_numbers_in_bounded_memory():
    """Made-up table of numbers in one stretch: the working memory doesn't grow with it."""
    weights, peaks = trained(), []
    for lines in (200, 2000):
        text = "12.5 7719 0.003 441\t9 " * lines
        tracemalloc.start()
        best_spans(text, weights)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 2 * peaks[0] + 500_000


def test_long_texts_and_neighbours():
    weights = trained()
    assert all_spans("x" * 200_000, weights) == ([], [])
    assert len(all_spans("a@b.c " * 5000, weights)[0]) == 5000
    text = "tel (659) 555-3949 or joe@mail.example.com"
    assert [text[a:b] for a, b, _ in all_spans(text, weights)[1]] == ["(659) 555-3949", "joe@mail.example.com"]


def test_tables(spark):
    rows = [(1, "mail joe@mail.example.com, now", 99, "a"), (2, None, None, "b"), (3, "", 0, "c"), (3, "", 0, "c"), (None, "é 8.8.8.8", 1, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, found string")
    got = [(r.doc_id, r.n_email, r.n_ip, r.spans) for r in find_personal_data(docs).collect()]
    assert got == [(1, 1, 0, "email:5:25"), (2, 0, 0, ""), (3, 0, 0, ""), (3, 0, 0, ""), (None, 0, 1, "ip:2:9")]
    clean = mask_documents(docs)
    assert clean.schema == docs.schema
    assert [tuple(r) for r in clean.collect()] == [(1, "mail [EMAIL], now", 17, "a"), (2, None, None, "b"), (3, "", 0, "c"), (3, "", 0, "c"), (None, "é [IP]", 6, "d")]
    assert find_personal_data(docs.limit(0)).count() == 0

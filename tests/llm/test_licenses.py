"""License notices against a plain search on made-up texts."""

import re

from logsmith.llm.licenses import NOTICES, find_notices
from logsmith.llm.license_texts import LICENSE_TEXTS

GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"
TEXTS = [
    None, "", "cc", "CC BY-NC 4.0", "x\x00Released Under the MIT License. and under the MIT License", "under the mit Kicense", "a b cc by nc cc by nc under the mit",
    "The Apache License, Version 2.0; Apache License Version 20", "GNU General Public License, version 3.", "GNU General Public License, version 4.",
    GRANT, GRANT.replace("free of charge", "quite free of any charge"), GRANT[:60], "filler é " * 30000 + "cc by nc",
]


def plain(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for label, wording, _, base in NOTICES if base for i in range(len(found)) if found[i:i + len(wording.split())] == wording.split()]
    starts = [i for i, _ in places]
    return len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_places_and_labels(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 1)], "doc_id long, text string, words string, notice int")
    got = {r.doc_id: r for r in find_notices(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(got[i])[1:6] == plain(text), text
        assert set(got[i].base_labels.split(",")) <= set(got[i].labels.split(",")) or not got[i].base_labels
        assert 0 <= got[i].score <= 1
    assert [got[i].labels for i in (3, 4, 7, 8, 9, 10, 11, 12)] == ["cc-by-nc", "mit", "apache-2", "gpl-3", "", "mit", "mit", ""]
    assert len(got) == len(TEXTS) and find_notices(docs.limit(0)).count() == 0


def test_quoted_clauses_and_whole_texts(spark):
    filler = "other words of the software stand here " * 50
    warranty = LICENSE_TEXTS[0][1].split("\n\n")[2]
    texts = [filler + text + filler for _, text in LICENSE_TEXTS] + [filler + warranty, filler, warranty[:60], warranty.replace("ANY KIND", "ANY KIND AT ALL")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = [r.labels for r in find_notices(docs).orderBy("doc_id").collect()]
    want = [label for label, _ in LICENSE_TEXTS] + ["mit", "", "", "mit"]
    assert got == want


def test_other_texts_with_one_id_stay_apart(spark):
    docs = spark.createDataFrame([(1, "under the mit"), (1, "word the mit license"), (None, "cc by nc"), (None, "cc by nc")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_base, r.labels) for r in find_notices(docs).collect()) == [(0, 1, "cc-by-nc"), (1, 0, ""), (1, 0, "")]


def test_long_notice_found_whole(spark):
    wording = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(1, "a b " + wording + " c " + wording), (2, wording[:-1])], "doc_id long, text string")
    got = {r.doc_id: r for r in find_notices(docs, [("long", wording, 1.0, True)]).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].score, got[2].n_base) == (2, 2, 303, 1.0, 0)

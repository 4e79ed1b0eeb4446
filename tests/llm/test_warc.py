"""Archives written and read back, on made-up pages."""

import base64
import hashlib
import random

import pytest

from logsmith.llm.warc import frames, read_archives, record, records, write_archives


def pages():
    rng = random.Random(2)
    html = [f"<html><body>{' '.join(rng.choices(['alpha', 'beta', 'gamma', 'é'], k=rng.randint(1, 300)))}</body></html>" for _ in range(200)]
    rows = [(i, f"http://a.example/{i}?q=ü b\r\nx", h) for i, h in enumerate(html)]
    rows += [(500 + i, None, "same page") for i in range(50)] + [(7000, "u", None), (7001, "u", ""), (None, "u", "same page"), (None, "u", "alone"), (8000, "u", "twice"), (8000, "u", "twice")]
    return rows + [(9000, "u", "\r\n\r\nContent-Length: 3\r\n\r\n"), (9001, "long", "x\x00y" * 700000)]


@pytest.mark.parametrize("least", [0, 9])
def test_round_trip(spark, tmp_path, least):
    rows = pages()
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).createOrReplaceTempView("made_up_pages")
    write_archives(spark.table("made_up_pages"), f"{tmp_path}/w", "2026-01-01T00:00:00Z", least)
    got = read_archives(spark, f"{tmp_path}/w").collect()
    latest = {}
    for i, _, h in rows:
        if len((h or "").encode()) >= least:
            latest[h or ""] = max(latest.get(h or "", -1), -1 if i is None else i)
    want = []
    for i, _, h in rows:
        to = latest.get(h or "", -1)
        to = None if to in (-1, i) else to
        data = (h or "").encode()
        want.append((i, "response" if to is None else "revisit", to, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), data if to is None else None))
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload != b"" else b"") for r in got), key=key) == sorted(want, key=key)


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string, payload int"), f"{tmp_path}/w", "2026-01-01T00:00:00Z")
    assert read_archives(spark, f"{tmp_path}/w").count() == 0


def test_dictionary_leads_and_helps():
    made = [record(i, "http://a.example", f"<html>{i} {'common words of every page ' * 3}</html>".encode(), None, "d") for i in range(2000)]
    whole = list(frames(iter(made)))
    assert whole[0][:4] == b"\x5d\x2a\x4d\x18" and len(whole) == 2001
    assert sum(map(len, whole[1:])) < 0.3 * sum(map(len, made))
    assert [b for _, b in records(b"".join(whole))] == [m.split(b"\r\n\r\n", 1)[1][:-4] for m in made]

"""Queries over clients' time lines and file starts, with blocks of a few rows, against plain versions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from logsmith.plans import activity as A
from logsmith.plans.overlap import repeated_starts

START = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("seconds", [3, 60, 100_000])
def test_next_event_equals_nested_loop(spark, seconds):
    """Equal times, and one client that holds most rows."""
    rng = random.Random(1)
    at = lambda: START + dt.timedelta(seconds=rng.randint(0, 400))
    who = lambda: rng.choice("aaaaaaabc")
    rows = [(k, who(), at()) for k in range(300)]
    events = [(k, rng.choice("aaab"), at()) for k in range(60)]
    got = A.next_event(spark.createDataFrame(rows, "id int, who string, ts timestamp_ntz"),
                       spark.createDataFrame(events, "id int, who string, ts timestamp_ntz").select("who", "ts", F.struct("id", "ts").alias("event")), seconds).collect()
    want = {k: min(((t, e) for e, w, t in events if w == own and t >= ts), default=(None, None))[1] for k, own, ts in rows}
    assert len(got) == len(rows) and {r.id: r.event and r.event.id for r in got} == want


def access(spark, tmp_path, rows):
    spark.createDataFrame(rows, "record_id long, ip string, user_agent string, ts timestamp_ntz, status int, bytes_sent long, path string").write.parquet(f"{tmp_path}/access_records.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("seconds", [600, 3600, 10**6])
def test_visits_end_after_thirty_minutes(spark, tmp_path, seconds):
    minutes = [0, 30, 60, 90, 121, 121, 151]
    rows = [(k, "10.0.0.1", None if k % 2 else "", START + dt.timedelta(minutes=m), 200 + 204 * (k == 2), None, f"/{k}" if k else None) for k, m in enumerate(minutes)]
    rows += [rows[3], (90, "", "x", START, 200, 1, "/"), (91, "10.0.0.2", "x", None, 200, 1, "/")]
    got = [tuple(r)[2:] for r in A.web_visits(spark, access(spark, tmp_path, rows), seconds).orderBy("start_ts").collect()]
    time = lambda m: START + dt.timedelta(minutes=m)
    assert got == [(time(0), time(90), 4, 1, 0, None, "/3"), (time(121), time(151), 3, 0, 0, "/4", "/6")]


@pytest.mark.parametrize("block_bytes", [1, 70, 1 << 20])
def test_interleaved_connections_do_not_mix(spark, block_bytes):
    """Made-up session lines of two processes; one connects twice."""
    line = lambda pid, text: f"Mon Mar  2 10:00:00 2026 [pid {pid}] {text}"
    lines = [line(7, '[early] OK DOWNLOAD: Client "10.0.0.9", "/a", 5 bytes'), line(1, 'CONNECT: Client "10.0.0.1"'), line(2, 'CONNECT: Client "10.0.0.2"'),
             line(1, '[ann] OK LOGIN: Client "10.0.0.1"'), line(2, '[bob] FAIL LOGIN: Client "10.0.0.2"'), "no process here",
             line(1, '[ann] OK UPLOAD: Client "10.0.0.1", "/b, 1 bytes", 20 bytes, 3.5Kbyte/sec'), line(1, 'CONNECT: Client "10.0.0.3"'), line(2, "[eve] QUIT")]
    rows = [(1, 40 * k, text) for k, text in enumerate(lines)]
    got = A.sessions_of(spark.createDataFrame(rows + rows[3:5], "file_id long, line_offset long, line string"), block_bytes).orderBy("start_offset").collect()
    assert [(r.pid, r.start_offset, r.ip, r.username, r.n_logins, r.n_failed_logins, r.n_uploads, r.bytes_up, r.bytes_down) for r in got] == [
        (7, 0, "10.0.0.9", "early", 0, 0, 0, 0, 5), (1, 40, "10.0.0.1", "ann", 1, 0, 1, 20, 0), (2, 80, "10.0.0.2", "eve", 0, 1, 0, 0, 0), (1, 280, "10.0.0.3", None, 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("lines_per_block", [1, 3, 1000])
def test_repeated_starts(spark, lines_per_block):
    files = {1: "abcde", 2: "abcde", 3: "abcdefg", 4: "abx", 5: "xbc", 6: "badce", 7: "abcdefgh"}
    uploaded = {7: 0, 1: 1, 2: 1, 3: 2, 4: 3, 5: 3, 6: 3}
    lines = spark.createDataFrame([(f, k, c) for f, text in files.items() for k, c in enumerate(text, 1)], "file_id long, seq long, line string")
    ages = spark.createDataFrame([(f, START + dt.timedelta(hours=h)) for f, h in uploaded.items()], "file_id long, uploaded_at timestamp")
    got = {r.file_id: tuple(r)[1:] for r in repeated_starts(lines, ages, lines_per_block).collect()}
    assert got == {7: (8, 0, None, 8), 1: (5, 5, 7, 0), 2: (5, 5, 7, 0), 3: (7, 7, 7, 0), 4: (3, 2, 7, 1), 5: (3, 0, None, 3), 6: (5, 0, None, 5)}

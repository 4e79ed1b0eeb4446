"""Time readings compared with Python's strptime on generated texts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logsmith.functions.timestamps import parse_error_time, parse_ftp_time

ERROR_LAYOUTS = ["%a %b %d %H:%M:%S.%f %Y", "%a %b %d %H:%M:%S %Y", "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S"]
FTP_LAYOUTS = ["%a %b %d %H:%M:%S %Y", "%Y-%m-%d %H:%M:%S", "%d/%b/%Y:%H:%M:%S"]


def _python(text, layouts, need_blank=False):
    if need_blank and " " not in text:
        return None
    for layout in layouts:
        try:
            return dt.datetime.strptime(text, layout)
        except ValueError:
            continue
    return None


def _case(rng, word):
    return "".join(c.upper() if rng.random() < 0.5 else c.lower() for c in word)


def _texts(seed, n=300):
    rng = random.Random(seed)
    days = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun", "Xyz"]
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "Foo"]
    out = []
    for _ in range(n):
        day = rng.choice([1, 3, 9, 10, 28, 29, 30, 31, 32, 0])
        d = str(day) if rng.random() < 0.5 else f"{day:02d}"
        h, m, s = rng.choice([0, 5, 23, 24]), rng.choice([0, 7, 59, 60]), rng.choice([0, 9, 59, 60])
        hms = f"{h:02d}:{m:02d}:{s:02d}" if rng.random() < 0.7 else f"{h}:{m}:{s}"
        frac = rng.choice(["", ".5", ".123", ".123456", ".1234567"])
        sp = rng.choice([" ", "  "])
        year = rng.choice(["2024", "2026", "1999", "202"])
        kind = rng.random()
        if kind < 0.5:
            out.append(f"{_case(rng, rng.choice(days))}{sp}{_case(rng, rng.choice(months))}{sp}{d} {hms}{frac} {year}")
        elif kind < 0.8:
            out.append(f"{year}-{rng.choice(['1', '02', '12', '13'])}-{d}{sp}{hms}{frac}")
        else:
            out.append(f"{d}/{_case(rng, rng.choice(months))}/{year}:{hms}")
    return out


def test_error_time_matches_strptime(spark):
    texts = _texts(7)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_error_time(F.col("t")).alias("ts")).collect()}
    for t in texts:
        assert got[t] == _python(t, ERROR_LAYOUTS, need_blank=True), t


def test_ftp_time_matches_strptime(spark):
    texts = [t.replace(".5", "").replace(".123456", "").replace(".1234567", "").replace(".123", "")
             for t in _texts(11)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_ftp_time(F.col("t")).alias("ts")).collect()}
    for t in texts:
        assert got[t] == _python(t, FTP_LAYOUTS), t


def test_clean_line_matches_python_strip(spark):
    from logsmith.functions.text import clean_line

    rng = random.Random(3)
    spaces = [chr(c) for c in range(0x110000) if chr(c).isspace()]
    # Look-alikes that are not white space to Python (zero-width space, word joiner, BOM, Mongolian separator).
    others = ["​", "⁠", "﻿", "᠎", "a", "é", "�", "x y"]
    texts = []
    for _ in range(400):
        parts = [rng.choice(spaces + others) for _ in range(rng.randint(0, 6))]
        texts.append("".join(parts))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_line(F.col("t")).alias("c")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == t.replace("�", "").strip(), repr(t)

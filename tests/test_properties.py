"""Laws and brute-force checks for queries without a SQL statement."""

import json
import os
import re

import pytest

from logsmith.plans import alerts, browse, bundles, listing, search
from tests.oracle import check, connect
from logsmith.sources.tables import RECORD_COLUMNS


def _ids(df):
    return {r[0] for r in df.select("record_id").collect()}


def test_windows_nest(spark, sf001):
    day, week = _ids(browse.win_day(spark, sf001)), _ids(browse.win_week(spark, sf001))
    month, year = _ids(browse.win_month_alert(spark, sf001)), _ids(browse.win_month_report(spark, sf001))
    assert day <= week <= month <= year <= _ids(browse.win_all(spark, sf001))


def test_text_search_ignores_case_and_narrows(spark, sf001):
    lower, upper = _ids(browse.text_access(spark, sf001, "get")), _ids(browse.text_access(spark, sf001, "GET"))
    assert lower == upper
    assert _ids(browse.text_access(spark, sf001, "get /")) <= lower
    assert _ids(browse.text_access(spark, sf001, "  ")) == _ids(browse.win_all(spark, sf001))


def test_two_term_search_laws(spark, sf001):
    a = _ids(search.search_basic(spark, sf001, "access", "get"))
    b = _ids(search.search_basic(spark, sf001, "access", "admin"))
    both = _ids(search.search_bool(spark, sf001, "access", "get", "admin", "AND"))
    either = _ids(search.search_bool(spark, sf001, "access", "get", "admin", "OR"))
    assert both == a & b and either == a | b
    assert _ids(search.search_bool(spark, sf001, "access", "", "admin", "AND")) == b


def test_pages_partition_records(spark, sf0001):
    total = listing.table_counts(spark, sf0001).filter("table_name = 'ftp'").first()["n"]
    seen = []
    for page in range(1, total // 50 + 2):
        seen += [r.record_id for r in listing.page_ftp(spark, sf0001, page, 50).collect()]
    assert len(seen) == len(set(seen)) == total


def _human(v, base, units):
    # Plain-Python reading of the size text: divide while large, two decimals.
    if v is None or v < 0:
        return "0 B"
    m = 0
    x = v
    while x >= base and m < len(units) - 1:
        x /= base
        m += 1
    return f"{x:.2f} {units[m]}"


def test_fmt_size_matches_python_formatting(spark, sf001):
    from logsmith.functions.display import BINARY_UNITS, DECIMAL_UNITS

    rows = browse.fmt_size(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.size_binary == _human(r.size_bytes, 1024, BINARY_UNITS)
        assert r.size_decimal == _human(r.size_bytes, 1000, DECIMAL_UNITS)


def test_fmt_size_ties_and_odd_values(spark):
    from logsmith.functions.display import size_binary, size_decimal

    values = [None, -5, 0, 512, 1023, 1024, 1152, 1135, 1125, 1536, 10 ** 12, 2 ** 62]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = df.select("v", size_binary("v").alias("b"), size_decimal("v").alias("d")).collect()
    from logsmith.functions.display import BINARY_UNITS, DECIMAL_UNITS
    for r in got:
        assert r.b == _human(r.v, 1024, BINARY_UNITS), r
        assert r.d == _human(r.v, 1000, DECIMAL_UNITS), r


def test_json_page_round_trip(spark, sf001):
    docs = listing.json_page(spark, sf001, "transfer", 2).collect()
    page = {r.record_id: r for r in listing.table_page(spark, sf001, "transfer", 2, 100, RECORD_COLUMNS["transfer"]).collect()}
    assert len(docs) == 100
    for d in docs:
        obj = json.loads(d.doc)
        row = page[obj["record_id"]]
        assert row.position == d.position
        for k in ("username", "size_bytes", "direction", "file_path", "duration_s"):
            assert obj.get(k) == getattr(row, k)
        if row.ts is not None:
            assert obj["ts"].startswith(row.ts.strftime("%Y-%m-%d %H:%M:%S"))


def test_highlight_matches_python_regex(spark, sf0001):
    term = "ge"
    got = {(r.record_id, r.column): r.marked for r in search.search_highlight(spark, sf0001, term).collect()}
    cells = search.records(spark, sf0001, "access", search.SHOWN["access"]).collect()
    pat = re.compile(term, re.IGNORECASE)
    for row in cells:
        for c in search.SHOWN["access"]:
            v = getattr(row, c)
            text = None if v is None else (v.strftime("%Y-%m-%d %H:%M:%S") if c == "ts" else str(v))
            want = None if text is None else pat.sub(lambda m: f"<mark>{m.group(0)}</mark>", text)
            assert got[(row.record_id, c)] == want


FILTERED = [
    ("access", "get", "week"), ("access", "", "day"), ("error", "refused", "all"), ("ftp", "login", "month"),
    ("transfer", "deploy", "range"),
]


@pytest.mark.parametrize("kind,text,mode", FILTERED)
def test_filtered_bundle_matches_sql(spark, sf001, kind, text, mode):
    from logsmith.plans.filters import TEXT_COLUMNS, window_bounds

    table = {"access": "access_records", "error": "error_records", "ftp": "ftp_records",
             "transfer": "transfer_records"}[kind]
    conds = ["TRUE"]
    if text:
        conds.append("(" + " OR ".join(f"CAST({c} AS VARCHAR) ILIKE '%{text}%'" for c in TEXT_COLUMNS[kind]) + ")")
    bounds = window_bounds(mode, "2026-04-15 12:00:00", "2026-04-01", "2026-04-07 23:59:59", "year")
    if bounds:
        conds.append(f"ts BETWEEN TIMESTAMP '{bounds[0]}' AND TIMESTAMP '{bounds[1]}'")
    sql = {"access": bundles.REPORT_BUNDLE_ACCESS_SQL, "error": bundles.REPORT_BUNDLE_ERROR_SQL,
           "ftp": bundles.REPORT_BUNDLE_FTP_SQL, "transfer": bundles.REPORT_BUNDLE_XFER_SQL}[kind]
    sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {' AND '.join(conds)})")
    if mode in ("day", "month"):
        unit = "hour" if mode == "day" else "month"
        hist = f"hist_{'xfer' if kind == 'transfer' else kind}"
        sql = sql.replace("strftime(d, '%Y-%m-%d') AS bucket", "CAST(d AS VARCHAR) AS bucket").replace(
            "SELECT CAST(ts AS DATE) AS d", f"SELECT {unit}(ts) AS d") if hist else sql
    df = bundles.report_bundle(spark, sf001, kind, text, mode, "2026-04-01", "2026-04-07 23:59:59",
                               "2026-04-15 12:00:00")
    check(df, connect(sf001), sql)


def test_filtered_alerts_match_sql(spark, sf001):
    df = alerts.alert_ftp(spark, sf001, text="ftp", mode="month", as_of="2026-04-15 12:00:00")
    text = " OR ".join(f"CAST({c} AS VARCHAR) ILIKE '%ftp%'" for c in ["username", "ip", "action", "file_path",
                                                                       "details"])
    sql = (alerts.ALERT_FTP_SQL + f" AND ({text}) AND ts BETWEEN TIMESTAMP '2026-04-01 00:00:00' "
           "AND TIMESTAMP '2026-04-30 23:59:59'")
    sql = sql.replace("WHERE coalesce(", "WHERE (coalesce(").replace(
        f" AND ({text})", f") AND ({text})")
    check(df, connect(sf001), sql)


def test_export_writes_csv_with_header(spark, sf0001):
    import tempfile

    from logsmith.plans import export

    out = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    panels = export.export_panels(spark, sf0001, "ftp", out=out)
    back = spark.read.option("header", True).csv(os.path.join(out, "panels"))
    assert back.columns == ["panel", "label", "n", "value"] and back.count() == panels.count()
    rows = spark.read.option("header", True).csv(os.path.join(out, "rows"))
    assert rows.columns == export.SHEET_COLUMNS["ftp"]
    assert rows.count() == export.export_ftp(spark, sf0001, out=os.path.join(out, "again")).count()

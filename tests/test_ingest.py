"""Ingest of raw log files and stored line tables: detection, load, reruns."""

import bz2
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logsmith.operators import detect as D
from logsmith.plans import bundles, listing
from logsmith.plans import ingest as I
from logsmith.sources.files import read_log_files
from logsmith.sources.tables import Warehouse, stored_events
from logsmith.streaming import ingest as S

# Made-up log lines: invented addresses, users and paths.
ACCESS = [
    '10.0.0.7 - - [03/Jan/2024:10:20:30 +0000] "GET /p/1.html HTTP/1.1" 200 512 "-" "agent/1" 12',
    '10.0.0.8 - - [03/Jan/2024:11:20:30 +0000] "POST /login HTTP/1.1" 302 0 "-" "agent/2"',
    '',
    '10.0.0.9 - - [04/Jan/2024:00:00:01 +0000] "GET /p/2.html HTTP/1.1" 404 99 "-" "agent/1" 7',
]
VSFTPD = [
    'Wed Jan  3 10:20:30 2024 [pid 5] CONNECT: Client "10.0.0.7"',
    'Wed Jan  3 10:20:31 2024 [pid 5] FTP command: Client "10.0.0.7", "USER bob"',
    'Wed Jan  3 10:20:32 2024 [pid 5] [bob] OK LOGIN: Client "10.0.0.7"',
    'Wed Jan  3 10:20:34 2024 [pid 5] [bob] OK UPLOAD: Client "10.0.0.7", "/home/bob/a.txt", 9 bytes',
]
XFER = [
    "Wed Jan 3 10:20:30 2024 1 10.0.0.7 9 /f.txt b _ i r bob ftp 0 * c",
    "Wed Jan 3 10:21:30 2024 2 10.0.0.8 90 /g.txt b _ o r ann ftp 0 * c",
]


def _write(folder, name, lines, gz=False, bz=False):
    data = ("\r\n".join(lines) + "\n").encode()
    path = os.path.join(folder, name)
    opener = gzip.open if gz else (bz2.open if bz else open)
    with opener(path, "wb") as f:
        f.write(data)


def test_ingest_files_detects_parses_and_is_idempotent(spark):
    src = tempfile.mkdtemp(prefix="logs-", dir="/tmp")
    _write(src, "site_access.log", ACCESS)
    _write(src, "vsftpd.log.gz", VSFTPD, gz=True)
    _write(src, "transfers.LOG", XFER)
    _write(src, "vsftpd.log.1", VSFTPD)
    _write(src, "more_access.log.bz2", ACCESS[:2], bz=True)
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    first = {r.file_id: r for r in I.ingest_files(spark, src, wh).collect()}
    by_type = sorted((r.log_type, r.n_lines, r.n_rows) for r in first.values())
    assert by_type == [("apache_access", 2, 2), ("apache_access", 3, 3), ("ftp_log", 4, 4), ("ftp_transfer", 2, 2)]
    events = stored_events(spark, wh, "ftp_event")
    users = [r.username for r in events.orderBy("line_offset").collect()]
    assert users == ["anonymous", 'bob"', "bob", "bob"]
    acc = stored_events(spark, wh, "access")
    assert sorted(r.path for r in acc.collect()) == ["/login", "/login", "/p/1.html", "/p/1.html", "/p/2.html"]
    assert acc.filter(F.col("event_date").isNull()).count() == 0

    loaded = Warehouse(wh)
    assert {r.table_name: r.n for r in listing.table_counts(spark, loaded).collect()} == {"access": 5, "error": 0, "ftp": 4, "transfer": 2}
    panels = {(r.panel, r.label): r.n for r in bundles.report_bundle_access(spark, loaded).collect()}
    assert panels["acc_status", "302"] == 2 and panels["acc_status", "404"] == 1 and panels["acc_total", None] == 5
    assert [r.username for r in listing.page_ftp(spark, loaded).collect()] == ["bob", "bob", 'bob"', "anonymous"]

    again = I.ingest_files(spark, src, wh).collect()
    assert sorted(r.n_rows for r in again) == [0, 0, 0, 0]
    assert stored_events(spark, wh, "access").count() == 5


def test_line_order_survives_many_splits(spark):
    src = tempfile.mkdtemp(prefix="logs-", dir="/tmp")
    lines = [f'Wed Jan  3 10:{i // 60:02d}:{i % 60:02d} 2024 [pid 1] [u{i // 10}] LIST' for i in range(60)]
    _write(src, "vsftpd.log", lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        got, _ = read_log_files(spark, src)
        ordered = [r.line for r in got.orderBy("line_offset").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert ordered == lines


def test_numbering_lines_shuffles_no_text(spark):
    src = tempfile.mkdtemp(prefix="logs-", dir="/tmp")
    _write(src, "site_access.log", ACCESS)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines, found = read_log_files(spark, src)
        lines, _ = read_log_files(spark, src, found.select("path", F.lit(7).cast("bigint").alias("file_id")))
        assert [(r.file_id, r.line_offset, r.line) for r in lines.orderBy("line_offset").collect()] == [(7, i, line) for i, line in enumerate(ACCESS)]
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin [path" in plan and "SortMergeJoin [path#" not in plan.split("BroadcastHashJoin [path")[0], plan


def test_stream_equals_batch_and_replays_cleanly(spark, sf0001):
    wh_batch = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    wh_stream = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    batch = sorted(tuple(r) for r in I.ingest_logs(spark, sf0001, wh_batch).collect())
    stream = sorted(tuple(r) for r in S.ingest_stream(spark, sf0001, wh_stream).collect())
    assert batch == stream
    # A resumed query finds nothing new; a replayed batch rewrites the same rows.
    again = sorted(tuple(r) for r in S.ingest_stream(spark, sf0001, wh_stream).collect())
    assert again == stream
    lines = I.raw_lines(spark, sf0001)
    S.batch_writer(spark, sf0001, wh_stream)(lines, 0)
    for table in ("access", "ftp_event", "ftp_transfer"):
        a = stored_events(spark, wh_batch, table).drop("ingest_ts")
        b = stored_events(spark, wh_stream, table).select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_stream_in_many_batches_equals_batch(spark, sf0001):
    wh_batch = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    wh_stream = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    batch = sorted(tuple(r) for r in I.ingest_logs(spark, sf0001, wh_batch).collect())
    query = S.run_stream(spark, sf0001, wh_stream, files_per_trigger=1)
    query.awaitTermination()
    assert query.exception() is None
    assert len(query.recentProgress) >= 4
    assert sorted(tuple(r) for r in S.stream_summary(spark, sf0001, wh_stream).collect()) == batch


def test_report_on_loaded_logs(spark, sf0001):
    """The total equals the rows that the access parser gives for the same lines."""
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    report = {r.panel: r.n for r in I.ingest_report(spark, sf0001, wh).collect() if r.label is None}
    assert report["acc_total"] == stored_events(spark, wh, "access").count() > 0


@pytest.mark.parametrize("load", [I.ingest_logs, I.clear_tables, I.ingest_report, I.report_ingested])
def test_load_with_tables_too_large_to_broadcast(spark, sf001, load):
    """Spark then plans sort-merge joins, and takes some of them back once it knows the sizes."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3k")
    spark.conf.set("spark.sql.unionOutputPartitioning", "true")
    try:
        assert load(spark, sf001).count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_cleared_tables_load_afresh(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    rows = {r.table_name: r for r in I.clear_tables(spark, sf0001, wh).collect()}
    assert set(rows) == {"access", "error", "ftp_event", "ftp_transfer"}
    assert all(r.n_left == 0 and r.n_loaded == r.n_removed for r in rows.values()) and rows["access"].n_loaded > 0
    loaded = Warehouse(wh)
    assert {r.table_name: r.n for r in listing.table_counts(spark, loaded).collect()}["access"] == rows["access"].n_loaded
    I.clear(spark, wh)
    assert {r.n for r in listing.table_counts(spark, loaded).collect()} == {0}
    assert listing.page_access(spark, loaded).columns == listing.page_access(spark, sf0001).columns


def test_every_panel_over_loaded_logs(spark, sf0001):
    """Totals equal the rows loaded, and loading the same files again changes no panel."""
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    per_type = {}
    for r in I.ingest_logs(spark, sf0001).collect():
        per_type[r.log_type] = per_type.get(r.log_type, 0) + r.n_rows
    first = sorted(map(str, I.report_ingested(spark, sf0001, wh).collect()))
    again = I.report_ingested(spark, sf0001, wh).collect()
    assert sorted(map(str, again)) == first
    totals = {r.panel: r.n for r in again if r.panel.endswith("_total")}
    assert totals == {"acc_total": per_type.get("apache_access", 0), "err_total": per_type.get("apache_error", 0), "ftp_total": per_type.get("ftp_log", 0), "xfer_total": per_type.get("ftp_transfer", 0)}


def test_late_lines_that_change_the_format(spark, tmp_path):
    """Made-up file whose first lines arrive last: rows stored under the former format no longer count."""
    root, wh = str(tmp_path / "tables"), str(tmp_path / "stream")
    when = "timestamp'2026-03-02 00:00:00'"
    spark.sql(f"SELECT 1L AS file_id, 'a.log' AS file_name, '/x/a.log' AS path, 'h' AS host, {when} AS uploaded_at, 'u' AS uploader").write.parquet(f"{root}/upload_files.parquet")
    late = spark.createDataFrame([(1, 10 * k, XFER[k % 2]) for k in range(20)], S.LINE_SCHEMA)
    early = spark.createDataFrame([(1, 1000 + 10 * k, ACCESS[0]) for k in range(5)], S.LINE_SCHEMA)
    write = S.batch_writer(spark, root, wh)
    write(early, 0)
    counts = lambda: {r.table_name: r.n for r in listing.table_counts(spark, Warehouse(wh)).collect() if r.n}
    assert counts() == {"access": 5}
    write(late, 1)
    assert set(counts()) == {"transfer"}
    got = S.stream_summary(spark, root, wh).first()
    both = early.unionByName(late)
    want = I.ingest_frames(spark, both, spark.read.parquet(f"{root}/upload_files.parquet"), str(tmp_path / "batch")).first()
    assert tuple(got) == tuple(want) and got.n_lines == 25


def test_rows_of_a_failed_run_do_not_count(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    want = sorted(map(tuple, I.ingest_logs(spark, sf0001, wh).collect()))
    rows = stored_events(spark, wh, "access")
    n = rows.count()
    assert n > 0 and {name.split("=")[0] for load in os.scandir(os.path.join(wh, "access")) if load.is_dir() for name in os.listdir(load) if "=" in name} == {"event_date"}
    I.write_events(rows, os.path.join(wh, "access", "load=stopped"))
    assert stored_events(spark, wh, "access").count() == n
    again = I.ingest_logs(spark, sf0001, wh).collect()
    assert [r.n_rows for r in again] == [0] * len(want) and stored_events(spark, wh, "access").count() == n

    # A warehouse whose only run failed is as good as empty.
    unfinished = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    I.write_events(rows, os.path.join(unfinished, "access", "load=stopped"))
    assert listing.page_access(spark, Warehouse(unfinished)).count() == 0
    assert sorted(map(tuple, I.ingest_logs(spark, sf0001, unfinished).collect())) == want


def test_stream_adds_new_lines_without_rewriting_files(spark, tmp_path):
    """Made-up logs that grow over batches: stored rows stay where they are, in folders by date, and equal a batch load's."""
    root, wh = str(tmp_path / "tables"), str(tmp_path / "stream")
    when = "timestamp'2026-03-02 00:00:00'"
    spark.sql(f"SELECT id AS file_id, concat(id, '.log') AS file_name, concat('/x/', id, '.log') AS path, 'h' AS host, {when} AS uploaded_at, 'u' AS uploader FROM range(1, 4)").write.parquet(f"{root}/upload_files.parquet")
    logs = {1: [ACCESS[0], ACCESS[1], ACCESS[3]] * 4, 2: VSFTPD * 3, 3: XFER * 6}
    rows = [(f, 10 * k, line) for f, lines in logs.items() for k, line in enumerate(lines)]
    write = S.batch_writer(spark, root, wh)
    lines = lambda keep: spark.createDataFrame([r for r in rows if keep(*r[:2])], S.LINE_SCHEMA)
    loads = lambda table: {r["load"]: r["count"] for r in spark.read.parquet(f"{wh}/{table}").groupBy("load").count().collect()}
    write(lines(lambda f, at: at < 60), 0)
    first = loads("access")
    write(lines(lambda f, at: 40 <= at < 90 and at != 70), 1)  # some lines come twice
    write(lines(lambda f, at: 40 <= at < 90 and at != 70), 1)  # the batch is tried again
    assert loads("access").items() >= first.items() and sorted(loads("access").values()) == [2, 2, 6]
    assert sorted(loads("ftp_event").values()) == [2, 2, 6]
    write(lines(lambda f, at: at >= 70), 2)  # one line comes late
    assert {name for load in os.scandir(f"{wh}/access") if load.is_dir() for name in os.listdir(load) if "=" in name} <= {"event_date=2024-01-03", "event_date=2024-01-04"}

    want = sorted(map(tuple, I.ingest_frames(spark, lines(lambda f, at: True), spark.read.parquet(f"{root}/upload_files.parquet"), str(tmp_path / "batch")).collect()))
    assert sorted(map(tuple, S.stream_summary(spark, root, wh).collect())) == want and [r[3] for r in want] == [12, 12, 12]
    for table in ("access", "ftp_event", "ftp_transfer"):
        a = stored_events(spark, str(tmp_path / "batch"), table).drop("ingest_ts")
        b = stored_events(spark, wh, table).select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_formats_are_found_in_one_pass(spark):
    """Made-up files: lines that come twice, a missing text, a file that no upload names, lines of no file."""
    rows = [(1, 10 * k, line) for k, line in enumerate(ACCESS)] * 2 + [(2, k, line) for k, line in enumerate([None, *XFER])]
    rows += [(3, k, "[x] a: b") for k in range(12)] + [(4, k, " " if k < 10 else XFER[0]) for k in range(11)] + [(None, 0, ACCESS[0])]
    lines = spark.createDataFrame(rows, S.LINE_SCHEMA).withColumn("_source", F.lit("made up"))
    files = spark.createDataFrame([(f, f"/x/{f}.log") for f in (1, 2, 4, 5)], "file_id bigint, path string")
    found = D.detect_formats(lines, files)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Scan ExistingRDD[file_id") == 2, plan  # lines and uploads
    assert sorted(map(tuple, found.collect())) == [(1, D.ACCESS, "made up"), (2, D.FTP_TRANSFER, "made up"), (3, D.ERROR, "made up"), (4, D.FTP_TRANSFER, "made up")]
    assert {r.file_id for r in D.detect_formats(lines.drop("_source"), files).collect()} == {None, 1, 2, 3, 4}


def test_lines_meet_their_formats_without_a_shuffle(spark, sf0001):
    types = I.keep_formats(spark, I.detect_format(spark, sf0001))
    mine = I.raw_lines(spark, sf0001).join(types.filter(F.col("log_type") == D.ACCESS).select("file_id"), "file_id", "left_semi")
    plan = mine._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan


def test_stream_parses_each_format_from_its_own_buckets(spark, tmp_path, monkeypatch):
    """Made-up logs of three formats, in two batches: no parser is given the lines of the other files."""
    root, wh, given = str(tmp_path / "tables"), str(tmp_path / "stream"), []
    when = "timestamp'2026-03-02 00:00:00'"
    spark.sql(f"SELECT id AS file_id, concat(id, '.log') AS file_name, concat('/x/', id, '.log') AS path, 'h' AS host, {when} AS uploaded_at, 'u' AS uploader FROM range(1, 4)").write.parquet(f"{root}/upload_files.parquet")

    def parse(lines, types, log_type):
        given.append((log_type, {r.file_id for r in lines.select("file_id").distinct().collect()}))
        return I.parse_by_type(lines, types, log_type)

    monkeypatch.setattr(S, "parse_by_type", parse)
    logs = {1: [ACCESS[0]] * 4, 2: VSFTPD, 3: XFER * 2}
    write = S.batch_writer(spark, root, wh)
    for batch in range(2):
        write(spark.createDataFrame([(f, k, line) for f, lines in logs.items() for k, line in enumerate(lines) if k // 2 == batch], S.LINE_SCHEMA), batch)
    assert sorted(given, key=str) == sorted([(D.ACCESS, {1}), (D.FTP_LOG, {2}), (D.FTP_TRANSFER, {3})] * 2, key=str)
    assert {r.table_name: r.n for r in listing.table_counts(spark, Warehouse(wh)).collect()} == {"access": 4, "error": 0, "ftp": 4, "transfer": 4}

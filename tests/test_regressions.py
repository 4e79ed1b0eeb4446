"""Hand-written cases: ranks over many partitions, deep pages, digits of other scripts, literal backslashes, exports read back, zones, blank files."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logsmith.functions.text import any_ilike
from logsmith.functions.timestamps import parse_ftp_time
from logsmith.operators import detect
from logsmith.operators.ordering import global_positions, newest_page
from logsmith.plans.export import CSV_OPTIONS, write_csv
from logsmith.streaming.ingest import line_stream


def with_settings(spark, settings, action):
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return action()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_ranks_over_many_partitions(spark):
    keys = random.Random(2).sample(range(10**6), 20000)
    table = spark.createDataFrame([(k, "x" * (k % 50)) for k in keys], "k long, pad string").repartition(7)
    for settings in ({"spark.sql.adaptive.coalescePartitions.enabled": "false"}, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        rows = with_settings(spark, settings, lambda: global_positions(table, [F.col("k").desc()], "rank").select("k", "rank").collect())
        assert sorted((r["rank"], r["k"]) for r in rows) == list(enumerate(sorted(keys, reverse=True), 1))


def test_backslash_is_literal(spark):
    table = spark.createDataFrame([(1, r"c:\temp\x"), (2, "c:temp"), (3, "end\\"), (4, None)], "id int, t string")
    found = lambda text: [r.id for r in table.filter(any_ilike(["t"], text)).collect()]
    assert found(r"C:\TEMP") == [1] and found("\\") == [1, 3] and found("d\\") == [3] and found("c%temp") == [1, 2]


def test_export_keeps_values(spark, tmp_path):
    rows = [(1, dt.datetime(2026, 3, 1, 2, 3, 4, 56), ' two\nlines, "quoted" '), (2, None, None), (3, dt.datetime(2026, 3, 1), ""), (4, None, "back\\slash\\")]
    table = spark.createDataFrame(rows, "id int, ts timestamp_ntz, t string")
    write_csv(table, f"{tmp_path}/out")
    back = spark.read.options(multiLine=True, **CSV_OPTIONS).schema(table.schema).csv(f"{tmp_path}/out")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_wall_times_in_any_zone(spark):
    table = spark.createDataFrame([("Sun Mar  9 02:30:00 2025",)], "t string")
    read = lambda: table.select(parse_ftp_time(F.col("t")).cast("string")).first()[0]
    assert with_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}, read) == "2025-03-09 02:30:00"


def test_blank_file_has_a_score_row(spark):
    head = spark.createDataFrame([(1, i, " ") for i in range(1, 11)], "file_id long, seq int, line string")
    assert [tuple(r) for r in detect.scores(head).collect()] == [(1, 0, 0, None)]


def test_stream_reads_tables_stored_as_folders(spark, tmp_path):
    rows = spark.createDataFrame([(1, i, f"line {i}") for i in range(50)], "file_id long, line_offset long, line string")
    rows.repartition(3).write.parquet(f"{tmp_path}/in/access_lines.parquet")
    stream = line_stream(spark, f"{tmp_path}/in", ["access_lines", "error_lines"])
    query = stream.writeStream.format("memory").queryName("made_up_lines").option("checkpointLocation", f"{tmp_path}/c").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("made_up_lines").count() == 50


def test_first_middle_and_last_page(spark):
    rng, start = random.Random(3), dt.datetime(2026, 3, 1)
    rows = [(i, None if i % 5 == 0 else start + dt.timedelta(seconds=rng.randrange(3000)), "x") for i in range(0, 400_000, 997)]
    ranked = sorted(rows, key=lambda r: (r[1] is not None, r[1] or start, r[0]), reverse=True)
    table = spark.createDataFrame(rows + rows[:50], "record_id long, ts timestamp_ntz, pad string")
    keys = table.select("record_id", "ts").distinct()
    for page in (1, 20, 35, len(rows) // 10 + 1, 1000):
        found = {r.position: r.record_id for r in newest_page(keys, table, page, 10).collect()}
        assert found == {i: r[0] for i, r in enumerate(ranked, 1) if (page - 1) * 10 < i <= page * 10}


def test_logins_are_exported_as_values(spark, sf0001):
    from logsmith.plans import export

    rows = {r.label: r for r in export.export_panels(spark, sf0001, "ftp").collect() if r.panel == "ftp_logins"}
    assert set(rows) == {"successful", "failed"} and all(r.n is None and r.value >= 0 for r in rows.values())


def test_numbers_in_digits_of_other_scripts(spark):
    """Made-up lines with Arabic digits where numbers stand."""
    from logsmith.operators import errorlog, xferlog

    error = "[Mon Mar 02 10:00:00 2026] [core:error] [pid \u0664\u0662] failed in /a.c:\u0661\u0667"
    moved = "Mon Mar 2 10:00:00 2026 \u0663 10.0.0.1 \u0669\u0660 /a b _ i r ann ftp 0 * c"
    lines = lambda text: spark.createDataFrame([(1, 0, text)], "file_id long, line_offset long, line string")
    found = errorlog.parse_error_lines(lines(error)).first()
    assert (found.pid, found.source_line) == (42, 17)
    found = xferlog.parse_xfer_lines(lines(moved)).first()
    assert (found.duration_s, found.size_bytes) == (3, 90)


def test_open_pid_tag_tells_an_error_log(spark):
    head = spark.createDataFrame([(1, 0, "x [pid 5 started", 1), (2, 0, "x [pid five] started", 1)], "file_id long, line_offset long, line string, seq int")
    assert sorted(map(tuple, detect.scores(head).collect())) == [(1, 0, 0, "apache_error"), (2, 0, 0, None)]

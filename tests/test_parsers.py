"""Parsers on small made-up log lines (addresses, users and paths are invented)."""

import datetime as dt
from logsmith.operators import errorlog as E
from logsmith.operators import vsftpd as V
from logsmith.operators import xferlog as X
from logsmith.operators.lines import cleaned


def _df(spark, lines, file_id=1):
    rows = [(file_id, i * 100, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, line_offset bigint, line string")


def _by_offset(df):
    return {r.line_offset: r.asDict() for r in df.collect()}


def test_error_lines(spark):
    lines = [
        "[Wed Jan 03 10:20:30.123456 2024] [core:error] [pid 11:tid 22] [client 10.0.0.7:5555] "
        "AH01000: failed in /srv/a.php:12",
        "[Sat May 10 00:02:52 2025] [ssl:warn] [pid 5] [client ::1:4444] login at /x/y:9 done",
        "AH01001: no brackets at all",
        "[2024-01-03 10:20:30] [php:notice] from 192.168.1.5 see '/var/www/index.php' x",
        "[x] oops /srv/app/main.py:77 failed",
        "[Wed Jan 03 10:20:30 2024] [core:info] [] [client fe80::1:80] hello",
        "[Wed Jan 03 10:20:30.5 2024] [core:info] [pid 1] fine",
    ]
    got = _by_offset(E.parse_error_lines(cleaned(_df(spark, lines))))
    assert len(got) == 7
    r = got[0]
    assert (r["ts"], r["module"], r["level"], r["pid"], r["tid"], r["error_code"], r["message"], r["source_file"],
            r["source_line"], r["client"], r["parse_path"]) == (
        dt.datetime(2024, 1, 3, 10, 20, 30, 123456), "core", "error", 11, "22", "AH01000",
        "AH01000: failed in /srv/a.php:12", "/srv/a.php", 12, "10.0.0.7", "pattern")
    r = got[100]
    # '::1' is cut at its first ':'; 'login ' satisfies 'in ' (no word border).
    assert (r["client"], r["message"], r["source_file"], r["source_line"], r["tid"], r["error_code"]) == (
        "", "login at /x/y:9 done", "at /x/y", 9, "", "")
    r = got[200]
    assert (r["ts"], r["module"], r["level"], r["client"], r["error_code"], r["parse_path"]) == (
        None, "", "unknown", "", "", "fallback")
    r = got[300]
    assert (r["ts"], r["module"], r["level"], r["client"], r["source_file"], r["source_line"]) == (
        dt.datetime(2024, 1, 3, 10, 20, 30), "php", "notice", "192.168.1.5", "/var/www/index.php", 0)
    r = got[400]
    assert (r["ts"], r["source_file"], r["source_line"]) == (None, "/srv/app/main.py", 77)
    r = got[500]
    assert (r["pid"], r["client"], r["message"], r["parse_path"]) == (0, "fe80", "hello", "pattern")
    assert got[600]["ts"] == dt.datetime(2024, 1, 3, 10, 20, 30, 500000)


def test_vsftpd_session(spark):
    lines = [
        'Wed Jan  3 10:20:30 2024 [pid 5] CONNECT: Client "10.0.0.7"',
        'Wed Jan  3 10:20:31 2024 [pid 5] FTP command: Client "10.0.0.7", "USER bob"',
        'Wed Jan  3 10:20:32 2024 [pid 5] [bob] OK LOGIN: Client "10.0.0.7"',
        'Wed Jan  3 10:20:33 2024 [pid 5] [bob] FTP command: Client "10.0.0.7", "STOR a.txt"',
        'Wed Jan  3 10:20:34 2024 [pid 5] [bob] OK UPLOAD: Client "10.0.0.7", "/home/bob/a.txt", 9 bytes',
        'Wed Jan  3 10:20:35 2024 [pid 6] [anonymous] OK LOGIN: Client "10.0.0.8"',
        '"',
        'Wed Jan  3 10:20:36 2024 [pid 6] [carol] RMD',
        'Wed Jan  3 10:20:37 2024 [pid 6] [carol] DELE old.txt now',
        'Wed Jan  3 10:20:38 2024 [pid 6] [carol] FTP command: Client "10.0.0.8", "DELE x.txt"',
    ]
    df = _df(spark, lines).unionByName(_df(spark, ['Wed Jan  3 11:00:00 2024 [pid 9] FTP response: '
                                                   'Client "10.0.0.9", "220 hi"'], file_id=2))
    rows = {(r.file_id, r.line_offset): r for r in V.parse_vsftpd_lines(cleaned(df)).collect()}
    def f(i):
        return rows[(1, i * 100)]

    assert (f(0).username, f(0).ip, f(0).action, f(0).details, f(0).ts) == (
        "anonymous", "10.0.0.7", "CONNECT", 'CONNECT: Client "10.0.0.7"', dt.datetime(2024, 1, 3, 10, 20, 30))
    assert (f(1).username, f(1).action) == ('bob"', "USER")
    assert (f(2).username, f(2).action, f(2).details) == ("bob", "LOGIN", 'OK LOGIN: Client "10.0.0.7"')
    assert (f(3).action, f(3).file_path) == ("STOR", "")
    assert (f(4).action, f(4).file_path) == ("UPLOAD", "/home/bob/a.txt")
    assert (f(5).username, f(5).ip, f(5).details) == ("bob", "10.0.0.8", '[anonymous] OK LOGIN: Client "10.0.0.8"')
    assert (f(6).username, f(6).ip, f(6).ts, f(6).action, f(6).details) == ("bob", "10.0.0.8", None, "unknown", '"')
    assert (f(7).username, f(7).action, f(7).details) == ("carol", "unknown", "RMD")
    assert (f(8).action, f(8).file_path) == ("DELETE", "old.txt")
    assert (f(9).action, f(9).file_path) == ("DELETE", "")  # one quote left after the verb
    other = rows[(2, 0)]
    assert (other.username, other.ip) == ("anonymous", "10.0.0.9")


def test_xferlog_readings(spark):
    lines = [
        "Wed Jan 3 10:20:30 2024 1 10.0.0.7 9 /f.txt b _ i r bob ftp 0 * c",
        "Wed Jan 3 10:20:30 2024 2 host.example 1048576 /g.bin a C o r alice ftp 0 * c",
        "Wed Jan 3 10:20:30 2024 3 srv 10.0.0.9 100 /path with space.txt b T o bob ftp pw bob",
        "Wed Jan  3 10:20:30 2024 1 10.0.0.7 9 /f.txt b _ i r bob ftp 0 * c",
        "too few tokens here",
    ]
    got = _by_offset(X.parse_xfer_lines(cleaned(_df(spark, lines))))
    assert sorted(got) == [0, 100, 200, 300]
    keys = ["ts", "duration_s", "server", "remote_host", "size_bytes", "file_path", "transfer_type",
            "special_action", "direction", "username", "service", "auth_method", "auth_user", "parse_path"]
    t = dt.datetime(2024, 1, 3, 10, 20, 30)
    assert [got[0][k] for k in keys] == [t, 1, "10.0.0.7", "10.0.0.7", 9, "/f.txt", "B", "_", "IN", "bob", "ftp",
                                         "0", "bob", "pattern"]
    assert [got[100][k] for k in keys] == [t, 2, "host.example", "host.example", 1048576, "/g.bin", "A", "C",
                                           "OUT", "r", "alice", "password", "r", "tokens"]
    assert [got[200][k] for k in keys] == [t, 3, "srv", "10.0.0.9", 100, "/path with space.txt", "b", "T", "o",
                                           "bob", "ftp", "pw", "bob", "alt"]
    assert [got[300][k] for k in keys] == [t, 1, "10.0.0.7", "10.0.0.7", 9, "/f.txt", "B", "_", "IN", "r", "bob",
                                           "password", "r", "tokens"]

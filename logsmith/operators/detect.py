"""Log format detection, one verdict per file.

A file's format is guessed from its first lines (20 for the main cascade,
10 for the secondary vote) and, as a last resort, from its path.  The first
lines are picked with a ``dense_rank`` limit per file that Spark applies
before the shuffle, so a huge file contributes only its first rows; the
cascade then runs on one short text per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsmith.functions.text import NWS, REPLACEMENT_CHAR, WS, strip_ws

ACCESS, ERROR, FTP_LOG, FTP_TRANSFER = "apache_access", "apache_error", "ftp_log", "ftp_transfer"
LOG_TYPES = [ACCESS, ERROR, FTP_LOG, FTP_TRANSFER]

# Extensions admitted for upload (last extension, any case).
ADMITTED_EXTENSIONS = ["log", "txt", "gz", "bz2"]

_W = r"[\p{L}\p{N}_]"
_D = r"\p{Nd}"
_S = WS + "+"
_NS = NWS + "+"
_IPV4 = rf"(?<!{_W})(?:{_D}{{1,3}}\.){{3}}{_D}{{1,3}}(?!{_W})"
# Standard xferlog line anywhere in the sample (multi-line).
XFERLOG_LINE = (rf"(?m)^{_W}{{3}}{_S}{_W}{{3}}{_S}{_D}{{1,2}}{_S}{_D}{{2}}:{_D}{{2}}:{_D}{{2}}{_S}{_D}{{4}}{_S}{_D}+"
                rf"{_S}{_NS}{_S}{_D}+{_S}{_NS}{_S}[abcABC]{_S}_{_S}[ioIO]{_S}{_NS}{_S}{_NS}{_S}{_NS}")
# Shorter transfer body, used when the path names a transfer log.
XFER_BODY = rf"{_D}{{4}}{_S}{_D}+{_S}{_NS}{_S}{_D}+{_S}/{_NS}{_S}[abcABC]{_S}_{_S}[ioIO]"
XFER_PATH = r"(xfer|transfer)\.log"
TRANSFER_WORDS = rf"bytes sent|bytes received|{_D}+{_S}bytes|transfer complete"
TRANSFER_COMMAND = rf"(STOR|RETR){_S}{_NS}[^\n]*{_D}+{_S}bytes"
FTP_VERBS = r"(STOR|RETR|DELE|MKD|RMD|CWD|USER|PASS|QUIT)"
HTTP_REQUEST = rf"\"(GET|POST|PUT|DELETE|HEAD|OPTIONS) [^\n]+? HTTP/{_D}"
ERROR_MODULE_HINTS = ["mpm_", "core:", "ssl:", "auth"]
LEVEL_WORDS = ["notice", "error", "warn", "info", "debug", "crit"]
SYSLOG_FTP = rf"(?i){_W}{{3}}{_S}{_D}{{1,2}}{_S}{_D}{{2}}:{_D}{{2}}:{_D}{{2}}[^\n]*?ftp"
SESSION_WORDS = ["login", "user", "session", "connection", "failed", "anonymous"]
ACCESS_MARKERS = ['"GET', '"POST', '"PUT', '"DELETE']
STATUS_MARKERS = [" 200 ", " 404 ", " 500 "]
_IPV4_LOOSE = rf"{_D}{{1,3}}\.{_D}{{1,3}}\.{_D}{{1,3}}\.{_D}{{1,3}}"


def _any_contains(text: Column, words: list[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | text.contains(w)
    return out


def admission(uploads: DataFrame) -> DataFrame:
    """``(file_id, admitted, extension)`` by the last extension of the name."""
    name = F.col("file_name")
    has_dot = name.contains(".")
    ext = F.when(has_dot, F.lower(F.substring_index(name, ".", -1)))
    return uploads.select("file_id", F.coalesce(ext.isin(*ADMITTED_EXTENSIONS), F.lit(False)).alias("admitted"),
                          ext.alias("extension"))


def guess_by_name(path: Column) -> Column:
    p = F.lower(path)
    return (F.when(p.contains("xferlog"), F.lit(FTP_TRANSFER))
            .when(p.contains("ftp") | p.contains("vsftpd"), F.lit(FTP_LOG)))


def first_lines(lines: DataFrame, n: int) -> DataFrame:
    """The first ``n`` physical lines of each file by offset (copies once).

    Lines keep their text as read, minus U+FFFD and a trailing CR; empty
    lines count.
    """
    rank = F.dense_rank().over(Window.partitionBy("file_id").orderBy("line_offset"))
    head = lines.withColumn("_r", rank).filter(F.col("_r") <= n)
    text = F.regexp_replace(F.regexp_replace(F.col("line"), REPLACEMENT_CHAR, ""), "\r$", "")
    extra = ["_source"] if "_source" in lines.columns else []
    return head.select("file_id", "line_offset", text.alias("line"), F.col("_r").alias("seq"), *extra).distinct()


def _joined(n: int) -> Column:
    """Text of a file's first ``n`` lines, each ended by a line feed: an aggregate over its rows of ``first_lines``."""
    items = F.array_sort(F.collect_list(F.when(F.col("seq") <= n, F.struct("seq", "line"))))
    return F.concat(F.array_join(F.transform(items, lambda x: x["line"]), "\n"), F.lit("\n"))


def scores(head: DataFrame, *others: Column) -> DataFrame:
    """Secondary vote over the first ten lines: error vs access weights.

    ``others`` are further aggregates over all rows of a file in ``head``,
    returned beside its vote, so that one pass over the lines gives them all.
    """
    # Blank lines score nothing, but keep their file in the result.
    line, voting = F.col("_stripped"), F.col("seq") <= 10
    bracketed = line.startswith("[") & line.contains("]")
    err = (F.when(~bracketed, 0)
           .when(line.rlike(r"\[[^\n]*?\] \[[^\n]*?:[^\n]*?\]"), 2)
           .when(_any_contains(F.lower(line), LEVEL_WORDS), 1)
           .when(line.contains("AH") & line.rlike(rf"AH{_D}"), 1)
           .otherwise(0))
    acc = (F.when(_any_contains(line, ACCESS_MARKERS), 2)
           .when(_any_contains(line, STATUS_MARKERS), 1)
           .when(line.rlike(_IPV4_LOOSE) & line.contains('"'), 1)
           .otherwise(0))
    hint = (line.rlike(rf"\[pid {_D}") | line.rlike(r"\[[^\n]*?:[^\n]*?\]")).cast("int")
    per_file = head.withColumn("_stripped", strip_ws(F.col("line"))).groupBy("file_id").agg(
        F.sum(F.when(voting, err)).cast("bigint").alias("error_score"),
        F.sum(F.when(voting, acc)).cast("bigint").alias("access_score"),
        F.max(F.when(voting, hint)).alias("_hint"), *others)
    e, a = F.col("error_score"), F.col("access_score")
    structural = F.col("_hint") == 1
    verdict = (F.when(e > a, F.lit(ERROR)).when(a > e, F.lit(ACCESS)).when(e > 0, F.lit(ERROR))
               .when(structural, F.lit(ERROR)))
    return per_file.withColumn("verdict", verdict).drop("_hint")


def cascade(sample: Column, path: Column) -> Column:
    """Main detection cascade over the 20-line sample text; NULL if no step fits."""
    low = F.lower(sample)
    p = F.lower(path)
    ftp_text = low.contains("vsftpd") | low.contains("ftp")
    transfer_ftp = low.rlike(TRANSFER_WORDS) & sample.rlike(TRANSFER_COMMAND)
    brackets = sample.contains("[") & sample.contains("]")
    error_hint = (_any_contains(sample, ERROR_MODULE_HINTS) | _any_contains(low, LEVEL_WORDS)
                  | (sample.contains("AH") & sample.rlike(rf"AH{_D}+")))
    lines_with_colon = sample.contains(":")
    return (F.when(sample.rlike(XFERLOG_LINE), F.lit(FTP_TRANSFER))
            .when((p.contains("xferlog") | p.rlike(XFER_PATH)) & sample.rlike(XFER_BODY), F.lit(FTP_TRANSFER))
            .when(ftp_text & transfer_ftp, F.lit(FTP_TRANSFER))
            .when(ftp_text, F.lit(FTP_LOG))
            .when(sample.rlike(FTP_VERBS), F.lit(FTP_LOG))
            .when(sample.rlike(HTTP_REQUEST), F.lit(ACCESS))
            .when(brackets & error_hint, F.lit(ERROR))
            .when(sample.rlike(SYSLOG_FTP), F.lit(FTP_LOG))
            .when(sample.rlike(_IPV4) & _any_contains(low, SESSION_WORDS), F.lit(FTP_LOG))
            .when(sample.startswith("[") & lines_with_colon, F.lit(ERROR)))


def detect_formats(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """``(file_id, log_type)`` per file with lines; NULL when undecided.

    ``lines`` holds raw ``file_id, line_offset, line`` (copies allowed);
    when it also has ``_source``, each file's source is returned too.
    """
    head = first_lines(lines, 20)
    extra = ["_source"] if "_source" in head.columns else []
    found = scores(head, _joined(20).alias("sample"), *[F.min(c).alias(c) for c in extra])
    if extra:
        found = found.filter(F.col("file_id").isNotNull())
    path = F.coalesce(F.col("path"), F.lit(""))
    # Lines without a file id have no vote.
    vote = F.when(F.col("file_id").isNotNull(), F.col("verdict"))
    return found.join(uploads.select("file_id", "path"), "file_id", "left").select(
        "file_id", F.coalesce(cascade(F.col("sample"), path), vote, guess_by_name(path)).alias("log_type"), *extra)

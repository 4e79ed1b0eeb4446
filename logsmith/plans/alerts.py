"""Alert feeds over the stored tables.

Alert lists are plain filters over de-duplicated records.  Lists that are
read newest first carry a ``rank``; it is computed by a distributed sort
(``global_positions``), never by a window over the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.functions.display import error_severity, http_severity
from logsmith.operators.ordering import global_positions, newest_first
from logsmith.plans.filters import report_condition
from logsmith.sources.tables import records

# Failure words looked for in FTP actions and details (lower-case substrings).
FTP_ALERT_WORDS = ["fail", "refused", "denied", "530", "incorrect", "error", "crit", "alert", "emerg"]


def _ranked(df: DataFrame, cols: list[str]) -> DataFrame:
    out = global_positions(df, newest_first(), "rank")
    return out.select(*cols, F.col("rank").cast("int"))


def alert_http(spark: SparkSession, root: str) -> DataFrame:
    """Failed HTTP requests (status 400 or higher), newest first."""
    cols = ["record_id", "ts", "ip", "method", "path", "status"]
    return _ranked(records(spark, root, "access", cols, where=F.col("status") >= 400), cols)


def alert_error_all(spark: SparkSession, root: str) -> DataFrame:
    """Every server error record as an alert, newest first."""
    cols = ["record_id", "ts", "level", "message", "source_file", "source_line", "client"]
    return _ranked(records(spark, root, "error", cols), cols)


def alert_ftp_v1(spark: SparkSession, root: str) -> DataFrame:
    """Older FTP alert list: details mention FAIL or ERROR (any case)."""
    det = F.col("details")
    cond = det.ilike("%fail%") | det.ilike("%error%")
    return records(spark, root, "ftp", ["ts", "username", "ip", "action", "details"], where=cond)


def alert_xfer(spark: SparkSession, root: str) -> DataFrame:
    """Transfers whose special action mentions an error or a failure."""
    sa = F.col("special_action")
    cond = sa.ilike("%error%") | sa.ilike("%fail%")
    return records(spark, root, "transfer",
                   ["ts", "username", "remote_host", "file_path", "special_action"], where=cond)


def _ftp_alert_condition():
    words = "|".join(FTP_ALERT_WORDS)

    def hit(c: str):
        return F.coalesce(F.lower(F.col(c)).rlike(words), F.lit(False))

    return hit("action") | hit("details")


def alert_ftp(spark: SparkSession, root: str, text: str = "", mode: str = "all", start=None, end=None,
              as_of=None) -> DataFrame:
    """FTP records whose action or details hold a failure word, filtered."""
    cond = _ftp_alert_condition()
    extra = report_condition("ftp", text, mode, start, end, as_of, month_scope="month")
    if extra is not None:
        cond = cond & extra
    return records(spark, root, "ftp", ["ts", "username", "ip", "action", "file_path", "details"], where=cond)


def alert_error(spark: SparkSession, root: str, text: str = "", mode: str = "all", start=None, end=None,
                as_of=None) -> DataFrame:
    """Error records passing the text filter and the alert window."""
    cond = report_condition("error", text, mode, start, end, as_of, month_scope="month")
    return records(spark, root, "error", ["ts", "level", "message", "source_file", "source_line", "client"],
                   where=cond)


def alert_feed(spark: SparkSession, root: str, text: str = "", mode: str = "all", start=None, end=None,
               as_of=None) -> DataFrame:
    """FTP and error alerts under one parameter set, in one table."""
    ftp = alert_ftp(spark, root, text, mode, start, end, as_of).select(
        F.lit("ftp").alias("source"), "record_id", "ts", F.col("username").alias("who"),
        F.col("action").alias("what"), F.col("details").alias("detail"),
        F.lit(None).cast("string").alias("severity"))
    err = alert_error(spark, root, text, mode, start, end, as_of).select(
        F.lit("error").alias("source"), "record_id", "ts", F.col("client").alias("who"),
        F.col("level").alias("what"), F.col("message").alias("detail"),
        error_severity(F.col("level")).alias("severity"))
    return ftp.unionByName(err)


def alert_severity(spark: SparkSession, root: str) -> DataFrame:
    """Severity class of each HTTP failure and each error record."""
    http = records(spark, root, "access", ["status"], where=F.col("status") >= 400).select(
        F.lit("access").alias("source"), "record_id", http_severity(F.col("status")).alias("severity"))
    err = records(spark, root, "error", ["level"]).select(
        F.lit("error").alias("source"), "record_id", error_severity(F.col("level")).alias("severity"))
    return reduce(DataFrame.unionByName, [http, err])


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements for the default parameters, used by tests.

_NEWEST = "ORDER BY ts DESC NULLS LAST, record_id DESC"
ALERT_HTTP_SQL = (
    f"SELECT record_id, ts, ip, method, path, status, (row_number() OVER ({_NEWEST}))::INTEGER AS rank "
    "FROM (SELECT DISTINCT record_id, ts, ip, method, path, status FROM access_records WHERE status >= 400)"
)
ALERT_ERROR_ALL_SQL = (
    "SELECT record_id, ts, level, message, source_file, source_line, client, "
    f"(row_number() OVER ({_NEWEST}))::INTEGER AS rank FROM (SELECT DISTINCT record_id, ts, level, message, "
    "source_file, source_line, client FROM error_records)"
)
ALERT_FTP_V1_SQL = (
    "SELECT DISTINCT record_id, ts, username, ip, action, details FROM ftp_records "
    "WHERE details ILIKE '%fail%' OR details ILIKE '%error%'"
)
ALERT_XFER_SQL = (
    "SELECT DISTINCT record_id, ts, username, remote_host, file_path, special_action FROM transfer_records "
    "WHERE special_action ILIKE '%error%' OR special_action ILIKE '%fail%'"
)
_FTP_WORDS_SQL = "'" + "|".join(FTP_ALERT_WORDS) + "'"
ALERT_FTP_SQL = (
    "SELECT DISTINCT record_id, ts, username, ip, action, file_path, details FROM ftp_records "
    f"WHERE coalesce(regexp_matches(lower(action), {_FTP_WORDS_SQL}), false) "
    f"OR coalesce(regexp_matches(lower(details), {_FTP_WORDS_SQL}), false)"
)
ALERT_ERROR_SQL = (
    "SELECT DISTINCT record_id, ts, level, message, source_file, source_line, client FROM error_records"
)
_ERROR_SEVERITY_SQL = "CASE WHEN level IN ('error', 'crit') THEN 'danger' ELSE 'warning' END"
ALERT_FEED_SQL = (
    "SELECT 'ftp' AS source, record_id, ts, username AS who, action AS what, details AS detail, "
    f"NULL::VARCHAR AS severity FROM ({ALERT_FTP_SQL}) UNION ALL "
    "SELECT 'error', record_id, ts, client, level, message, "
    f"{_ERROR_SEVERITY_SQL} FROM ({ALERT_ERROR_SQL})"
)
ALERT_SEVERITY_SQL = (
    "SELECT 'access' AS source, record_id, CASE WHEN status >= 500 THEN 'danger' ELSE 'warning' END AS severity "
    "FROM (SELECT DISTINCT record_id, status FROM access_records WHERE status >= 400) UNION ALL "
    f"SELECT 'error', record_id, {_ERROR_SEVERITY_SQL} FROM (SELECT DISTINCT record_id, level FROM error_records)"
)

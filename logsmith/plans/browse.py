"""Record-level queries: text filters, time windows and display columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.functions.display import direction_label, size_binary, size_decimal, status_class, ts_text
from logsmith.plans.filters import TEXT_COLUMNS, text_condition, window_condition
from logsmith.sources.tables import records


def _text(spark, root, kind, text) -> DataFrame:
    return records(spark, root, kind, [], where=text_condition(kind, text))


def text_access(spark: SparkSession, root: str, text: str = "admin") -> DataFrame:
    """Access records matching a free-text search over 7 columns."""
    return _text(spark, root, "access", text)


def text_error(spark: SparkSession, root: str, text: str = "refused") -> DataFrame:
    """Error records matching a free-text search over 5 columns."""
    return _text(spark, root, "error", text)


def text_ftp(spark: SparkSession, root: str, text: str = "fail") -> DataFrame:
    """FTP records matching a free-text search over 5 columns."""
    return _text(spark, root, "ftp", text)


def text_xfer(spark: SparkSession, root: str, text: str = "deploy") -> DataFrame:
    """Transfer records matching a free-text search over 10 columns."""
    return _text(spark, root, "transfer", text)


def _window(spark, root, mode, as_of=None, start=None, end=None, month_scope="year") -> DataFrame:
    cond = window_condition(mode, as_of, start, end, month_scope)
    return records(spark, root, "access", ["ts"], where=cond)


def win_day(spark: SparkSession, root: str, as_of="2026-04-15 12:00:00") -> DataFrame:
    """Access records of the calendar day of as_of."""
    return _window(spark, root, "day", as_of)


def win_week(spark: SparkSession, root: str, as_of="2026-04-15 12:00:00") -> DataFrame:
    """Access records of the Monday-to-Sunday week holding as_of."""
    return _window(spark, root, "week", as_of)


def win_month_report(spark: SparkSession, root: str, as_of="2026-04-15 12:00:00") -> DataFrame:
    """Report window 'month': the whole calendar year of as_of."""
    return _window(spark, root, "month", as_of, month_scope="year")


def win_month_alert(spark: SparkSession, root: str, as_of="2026-04-15 12:00:00") -> DataFrame:
    """Alert window 'month': the calendar month of as_of."""
    return _window(spark, root, "month", as_of, month_scope="month")


def win_range(spark: SparkSession, root: str, start="2026-04-01", end="2026-04-07 23:59:59") -> DataFrame:
    """Access records between two instants, both inclusive."""
    return _window(spark, root, "range", start=start, end=end)


def win_all(spark: SparkSession, root: str) -> DataFrame:
    """Every access record, NULL ts included."""
    return _window(spark, root, "all")


def fmt_size(spark: SparkSession, root: str) -> DataFrame:
    """Transfer sizes as binary and decimal human-readable text."""
    df = records(spark, root, "transfer", ["size_bytes"])
    return df.select("record_id", "size_bytes", size_binary("size_bytes").alias("size_binary"),
                     size_decimal("size_bytes").alias("size_decimal"))


def fmt_ts(spark: SparkSession, root: str) -> DataFrame:
    """Access times as display text, 'N/A' when missing."""
    return records(spark, root, "access", ["ts"]).select("record_id", ts_text(F.col("ts")).alias("ts_text"))


def status_classes(spark: SparkSession, root: str) -> DataFrame:
    """Display class of each access record's HTTP status."""
    df = records(spark, root, "access", ["status"])
    return df.select("record_id", "status", status_class(F.col("status")).alias("class"))


def xfer_direction_label(spark: SparkSession, root: str) -> DataFrame:
    """Upload / download label of each transfer."""
    df = records(spark, root, "transfer", ["direction"])
    return df.select("record_id", "direction", direction_label(F.col("direction")).alias("label"))


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements for the default parameters, used by tests.


def _text_sql(table: str, columns: list[str], text: str) -> str:
    conds = " OR ".join(f"CAST({c} AS VARCHAR) ILIKE '%{text}%'" for c in columns)
    return f"SELECT DISTINCT record_id FROM {table} WHERE {conds}"


def _window_sql(low: str, high: str) -> str:
    return (f"SELECT DISTINCT record_id, ts FROM access_records "
            f"WHERE ts BETWEEN TIMESTAMP '{low}' AND TIMESTAMP '{high}'")


TEXT_ACCESS_SQL = _text_sql("access_records", TEXT_COLUMNS["access"], "admin")
TEXT_ERROR_SQL = _text_sql("error_records", TEXT_COLUMNS["error"], "refused")
TEXT_FTP_SQL = _text_sql("ftp_records", TEXT_COLUMNS["ftp"], "fail")
TEXT_XFER_SQL = _text_sql("transfer_records", TEXT_COLUMNS["transfer"], "deploy")
WIN_DAY_SQL = _window_sql("2026-04-15 00:00:00", "2026-04-15 23:59:59")
WIN_WEEK_SQL = _window_sql("2026-04-13 00:00:00", "2026-04-19 23:59:59")
WIN_MONTH_REPORT_SQL = _window_sql("2026-01-01 00:00:00", "2026-12-31 23:59:59")
WIN_MONTH_ALERT_SQL = _window_sql("2026-04-01 00:00:00", "2026-04-30 23:59:59")
WIN_RANGE_SQL = _window_sql("2026-04-01 00:00:00", "2026-04-07 23:59:59")
WIN_ALL_SQL = "SELECT DISTINCT record_id, ts FROM access_records"
FMT_TS_SQL = (
    "SELECT record_id, coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S'), 'N/A') AS ts_text "
    "FROM (SELECT DISTINCT record_id, ts FROM access_records)"
)
STATUS_CLASS_SQL = (
    "SELECT record_id, status, CASE WHEN status IS NULL THEN NULL WHEN status < 300 THEN 'success' "
    "WHEN status < 400 THEN 'info' WHEN status < 500 THEN 'warning' ELSE 'danger' END AS class "
    "FROM (SELECT DISTINCT record_id, status FROM access_records)"
)
XFER_DIRECTION_LABEL_SQL = (
    "SELECT record_id, direction, CASE WHEN direction IS NULL THEN NULL WHEN direction = 'IN' THEN 'upload' "
    "ELSE 'download' END AS label FROM (SELECT DISTINCT record_id, direction FROM transfer_records)"
)


def _human_sql(base: int, units: list[str]) -> str:
    steps = ["CAST(size_bytes AS DOUBLE)"]
    for _ in units[1:]:
        steps.append(f"({steps[-1]} / {base})")
    whens = " ".join(f"WHEN {steps[i]} < {base} THEN printf('%.2f', {steps[i]}) || ' {units[i]}'"
                     for i in range(len(units) - 1))
    last = f"printf('%.2f', {steps[-1]}) || ' {units[-1]}'"
    return f"CASE WHEN size_bytes IS NULL OR size_bytes < 0 THEN '0 B' {whens} ELSE {last} END"


def _fmt_size_sql() -> str:
    from logsmith.functions.display import BINARY_UNITS, DECIMAL_UNITS

    return (f"SELECT record_id, size_bytes, {_human_sql(1024, BINARY_UNITS)} AS size_binary, "
            f"{_human_sql(1000, DECIMAL_UNITS)} AS size_decimal "
            "FROM (SELECT DISTINCT record_id, size_bytes FROM transfer_records)")


FMT_SIZE_SQL = _fmt_size_sql()

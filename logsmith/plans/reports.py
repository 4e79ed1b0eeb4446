"""Report panels of the four stored tables, one by one and as bundles.

Every panel counts *records*: rows repeated under one ``record_id`` count
once.  Single-panel queries read only the columns they need.  A bundle reads
the table once under one shared filter, de-duplicates it once, and computes
all label-count panels in a single hash aggregate over ``(panel, label)``
pairs (one partial aggregation per task, one shuffle), plus one global
aggregate for totals and statistics.  Top-k panels are cut per panel with a
``row_number`` limit that Spark pushes below the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.operators import panels as P
from logsmith.plans.filters import window_condition
from logsmith.sources.tables import records

# ---------------------------------------------------------------- access


def acc_total(spark: SparkSession, root: str) -> DataFrame:
    """Number of access records."""
    return P.total(records(spark, root, "access", []))


def acc_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Access records per calendar day (NULL ts forms one row)."""
    return P.by_day(records(spark, root, "access", ["ts"]))


def acc_top_paths(spark: SparkSession, root: str) -> DataFrame:
    """Ten most requested paths."""
    return P.top_k(records(spark, root, "access", ["path"]), "path")


def acc_methods(spark: SparkSession, root: str) -> DataFrame:
    """Access records per HTTP method with share of all records."""
    return P.with_share(P.count_by(records(spark, root, "access", ["method"]), "method"))


def acc_status(spark: SparkSession, root: str) -> DataFrame:
    """Access records per HTTP status code."""
    return P.count_by(records(spark, root, "access", ["status"]), "status")


def acc_top_referers(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent referers; NULL and '' are left out, '-' counts."""
    return P.top_k(records(spark, root, "access", ["referer"]), "referer", skip_empty=True)


def acc_top_agents(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent user agents."""
    return P.top_k(records(spark, root, "access", ["user_agent"]), "user_agent")


def acc_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of response sizes in five fixed buckets."""
    return P.size_histogram(records(spark, root, "access", ["bytes_sent"]), "bytes_sent",
                            P.ACCESS_SIZE_EDGES, P.ACCESS_SIZE_LABELS)


def acc_top_ips(spark: SparkSession, root: str) -> DataFrame:
    """Ten client addresses with most requests."""
    return P.top_k(records(spark, root, "access", ["ip"]), "ip")


def acc_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average, largest and smallest response time."""
    df = records(spark, root, "access", ["response_time"])
    return df.agg(F.avg("response_time").alias("avg_time"), F.max("response_time").alias("max_time"),
                  F.min("response_time").alias("min_time"))


# ---------------------------------------------------------------- error


def _message_head() -> Column:
    return F.substring("message", 1, 100)


def err_total(spark: SparkSession, root: str) -> DataFrame:
    """Number of server error records."""
    return P.total(records(spark, root, "error", []))


def err_levels(spark: SparkSession, root: str) -> DataFrame:
    """Error records per level with share."""
    return P.with_share(P.count_by(records(spark, root, "error", ["level"]), "level"))


def err_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Error records per calendar day."""
    return P.by_day(records(spark, root, "error", ["ts"]))


def err_top_messages(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent messages, compared on their first 100 characters."""
    return P.top_k(records(spark, root, "error", ["message"]), _message_head(), "message_head")


def err_top_files(spark: SparkSession, root: str) -> DataFrame:
    """Ten source files named most often (NULL and '' left out)."""
    return P.top_k(records(spark, root, "error", ["source_file"]), "source_file", skip_empty=True)


def err_top_clients(spark: SparkSession, root: str) -> DataFrame:
    """Ten clients with most error records (NULL and '' left out)."""
    return P.top_k(records(spark, root, "error", ["client"]), "client", skip_empty=True)


# ---------------------------------------------------------------- ftp


def _logins(df: DataFrame) -> DataFrame:
    """Successful / failed logins among LOGIN and LOGIN_FAILED records."""
    login = F.col("action").isin("LOGIN", "LOGIN_FAILED")
    det = F.lower(F.col("details"))
    return df.agg(
        F.count_if(login & det.startswith("ok")).alias("successful"),
        F.count_if(login & det.startswith("fail")).alias("failed"),
    )


def ftp_total(spark: SparkSession, root: str) -> DataFrame:
    """Number of FTP session records."""
    return P.total(records(spark, root, "ftp", []))


def ftp_actions(spark: SparkSession, root: str) -> DataFrame:
    """FTP records per action with share."""
    return P.with_share(P.count_by(records(spark, root, "ftp", ["action"]), "action"))


def ftp_by_day(spark: SparkSession, root: str) -> DataFrame:
    """FTP records per calendar day."""
    return P.by_day(records(spark, root, "ftp", ["ts"]))


def ftp_logins(spark: SparkSession, root: str) -> DataFrame:
    """Successful and failed logins (never NULL)."""
    return _logins(records(spark, root, "ftp", ["action", "details"]))


def ftp_logins_v1(spark: SparkSession, root: str) -> DataFrame:
    """Older login statistic over LOGIN records: 'success' / 'FAIL' in details.

    Both are NULL when no LOGIN record exists.
    """
    df = records(spark, root, "ftp", ["action", "details"], where=F.col("action") == "LOGIN")
    det = F.lower(F.col("details"))

    def hits(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return df.agg(hits(det.contains("success")).alias("successful"),
                  hits(det.contains("fail")).alias("failed"))


def ftp_top_users(spark: SparkSession, root: str) -> DataFrame:
    """Ten FTP users with most records."""
    return P.top_k(records(spark, root, "ftp", ["username"]), "username")


def ftp_top_ips(spark: SparkSession, root: str) -> DataFrame:
    """Ten client addresses with most FTP records ('' is a label)."""
    return P.top_k(records(spark, root, "ftp", ["ip"]), "ip")


def ftp_top_files(spark: SparkSession, root: str) -> DataFrame:
    """Ten file paths named most often (NULL and '' left out)."""
    return P.top_k(records(spark, root, "ftp", ["file_path"]), "file_path", skip_empty=True)


# ---------------------------------------------------------------- transfer


def _volume(df: DataFrame) -> DataFrame:
    size = F.col("size_bytes")
    return df.agg(
        F.sum(F.when(F.col("direction") == "IN", size).otherwise(0)).cast("bigint").alias("upload_bytes"),
        F.sum(F.when(F.col("direction") == "OUT", size).otherwise(0)).cast("bigint").alias("download_bytes"),
        F.sum(size).cast("bigint").alias("total_bytes"),
    )


def _duration(df: DataFrame) -> DataFrame:
    d = F.col("duration_s")
    return df.agg(F.avg(d).alias("avg_duration"), F.max(d).alias("max_duration"),
                  F.min(d).alias("min_duration"))


def xfer_total(spark: SparkSession, root: str) -> DataFrame:
    """Number of transfer records."""
    return P.total(records(spark, root, "transfer", []))


def xfer_directions(spark: SparkSession, root: str) -> DataFrame:
    """Transfers per direction with share."""
    return P.with_share(P.count_by(records(spark, root, "transfer", ["direction"]), "direction"))


def xfer_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Transfers per calendar day over the whole table."""
    return P.by_day(records(spark, root, "transfer", ["ts"]))


def xfer_services(spark: SparkSession, root: str) -> DataFrame:
    """Transfers per service with share."""
    return P.with_share(P.count_by(records(spark, root, "transfer", ["service"]), "service"))


def xfer_auth(spark: SparkSession, root: str) -> DataFrame:
    """Transfers per authentication method with share."""
    return P.with_share(P.count_by(records(spark, root, "transfer", ["auth_method"]), "auth_method"))


def xfer_top_users(spark: SparkSession, root: str) -> DataFrame:
    """Ten users with most transfers."""
    return P.top_k(records(spark, root, "transfer", ["username"]), "username")


def xfer_top_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Ten remote hosts with most transfers."""
    return P.top_k(records(spark, root, "transfer", ["remote_host"]), "remote_host")


def xfer_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of transfer sizes in five fixed buckets."""
    return P.size_histogram(records(spark, root, "transfer", ["size_bytes"]), "size_bytes",
                            P.TRANSFER_SIZE_EDGES, P.TRANSFER_SIZE_LABELS)


def xfer_volume(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded, downloaded and total bytes (NULL on an empty table)."""
    return _volume(records(spark, root, "transfer", ["direction", "size_bytes"]))


def xfer_duration(spark: SparkSession, root: str) -> DataFrame:
    """Average, longest and shortest transfer duration."""
    return _duration(records(spark, root, "transfer", ["duration_s"]))


# ---------------------------------------------------------------- histograms


def time_histogram(spark: SparkSession, root: str, kind: str, mode: str = "all", as_of=None,
                   start=None, end=None) -> DataFrame:
    """Records per hour / day / month bucket of a report window."""
    cond = window_condition(mode, as_of, start, end, month_scope="year")
    return P.time_histogram(records(spark, root, kind, ["ts"], where=cond), mode)


def hist_access(spark: SparkSession, root: str, mode: str = "all", as_of=None, start=None,
                end=None) -> DataFrame:
    """Time histogram of access records for a report window."""
    return time_histogram(spark, root, "access", mode, as_of, start, end)


def hist_error(spark: SparkSession, root: str, mode: str = "all", as_of=None, start=None,
               end=None) -> DataFrame:
    """Time histogram of error records for a report window."""
    return time_histogram(spark, root, "error", mode, as_of, start, end)


def hist_ftp(spark: SparkSession, root: str, mode: str = "all", as_of=None, start=None,
             end=None) -> DataFrame:
    """Time histogram of FTP records for a report window."""
    return time_histogram(spark, root, "ftp", mode, as_of, start, end)


def hist_xfer(spark: SparkSession, root: str, mode: str = "all", as_of=None, start=None,
              end=None) -> DataFrame:
    """Time histogram of transfer records for a report window."""
    return time_histogram(spark, root, "transfer", mode, as_of, start, end)


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements over the stored tables (registered as views
# under their own names), used by the tests to check the queries above.


def _records_sql(table: str, cols: str) -> str:
    return f"(SELECT DISTINCT record_id, {cols} FROM {table})"


def _total_sql(table: str) -> str:
    return f"SELECT count(*)::BIGINT AS n FROM {_records_sql(table, 'NULL AS x')}"


def _by_day_sql(table: str) -> str:
    return (f"SELECT CAST(ts AS DATE) AS day, count(*)::BIGINT AS n "
            f"FROM {_records_sql(table, 'ts')} GROUP BY 1")


def _top_sql(table: str, col: str, name: str | None = None, expr: str | None = None,
             skip_empty: bool = False) -> str:
    name = name or col
    expr = expr or col
    where = f"WHERE {col} IS NOT NULL AND {col} <> ''" if skip_empty else ""
    return (
        f"SELECT {name}, n, rk::INTEGER AS rank FROM ("
        f"SELECT {name}, n, row_number() OVER (ORDER BY n DESC, {name} ASC NULLS LAST) AS rk FROM ("
        f"SELECT {expr} AS {name}, count(*)::BIGINT AS n FROM {_records_sql(table, col)} {where} "
        f"GROUP BY 1)) WHERE rk <= 10"
    )


def _count_sql(table: str, col: str, share: bool) -> str:
    share_col = ", 100.0::DOUBLE * n / sum(n) OVER () AS share" if share else ""
    return (f"SELECT {col}, n{share_col} FROM (SELECT {col}, count(*)::BIGINT AS n "
            f"FROM {_records_sql(table, col)} GROUP BY 1)")


def _sizes_sql(table: str, col: str, edges: list[int], labels: list[str]) -> str:
    label = "CASE " + " ".join(f"WHEN {col} < {e} THEN '{lbl}'" for e, lbl in zip(edges, labels))
    label += f" ELSE '{labels[-1]}' END"
    ordinal = "CASE " + " ".join(f"WHEN {col} < {e} THEN {i + 1}" for i, e in enumerate(edges))
    ordinal += f" ELSE {len(labels)} END"
    return (f"SELECT size_range, n, ordinal::INTEGER AS ordinal, 100.0::DOUBLE * n / sum(n) OVER () AS share "
            f"FROM (SELECT {label} AS size_range, {ordinal} AS ordinal, count(*)::BIGINT AS n "
            f"FROM {_records_sql(table, col)} GROUP BY 1, 2)")


ACC_TOTAL_SQL = _total_sql("access_records")
ACC_BY_DAY_SQL = _by_day_sql("access_records")
ACC_TOP_PATHS_SQL = _top_sql("access_records", "path")
ACC_METHODS_SQL = _count_sql("access_records", "method", share=True)
ACC_STATUS_SQL = _count_sql("access_records", "status", share=False)
ACC_TOP_REFERERS_SQL = _top_sql("access_records", "referer", skip_empty=True)
ACC_TOP_AGENTS_SQL = _top_sql("access_records", "user_agent")
ACC_SIZES_SQL = _sizes_sql("access_records", "bytes_sent", P.ACCESS_SIZE_EDGES, P.ACCESS_SIZE_LABELS)
ACC_TOP_IPS_SQL = _top_sql("access_records", "ip")
ACC_TIME_STATS_SQL = (
    "SELECT avg(response_time)::DOUBLE AS avg_time, max(response_time) AS max_time, "
    "min(response_time) AS min_time FROM " + _records_sql("access_records", "response_time")
)

ERR_TOTAL_SQL = _total_sql("error_records")
ERR_LEVELS_SQL = _count_sql("error_records", "level", share=True)
ERR_BY_DAY_SQL = _by_day_sql("error_records")
ERR_TOP_MESSAGES_SQL = _top_sql("error_records", "message", "message_head", "substring(message, 1, 100)")
ERR_TOP_FILES_SQL = _top_sql("error_records", "source_file", skip_empty=True)
ERR_TOP_CLIENTS_SQL = _top_sql("error_records", "client", skip_empty=True)

FTP_TOTAL_SQL = _total_sql("ftp_records")
FTP_ACTIONS_SQL = _count_sql("ftp_records", "action", share=True)
FTP_BY_DAY_SQL = _by_day_sql("ftp_records")
FTP_LOGINS_SQL = (
    "SELECT count(*) FILTER (WHERE action IN ('LOGIN', 'LOGIN_FAILED') AND lower(details) LIKE 'ok%')::BIGINT "
    "AS successful, count(*) FILTER (WHERE action IN ('LOGIN', 'LOGIN_FAILED') AND lower(details) LIKE 'fail%')"
    "::BIGINT AS failed FROM " + _records_sql("ftp_records", "action, details")
)
FTP_LOGINS_V1_SQL = (
    "SELECT sum(CASE WHEN lower(details) LIKE '%success%' THEN 1 ELSE 0 END)::BIGINT AS successful, "
    "sum(CASE WHEN lower(details) LIKE '%fail%' THEN 1 ELSE 0 END)::BIGINT AS failed FROM "
    + _records_sql("ftp_records", "action, details") + " WHERE action = 'LOGIN'"
)
FTP_TOP_USERS_SQL = _top_sql("ftp_records", "username")
FTP_TOP_IPS_SQL = _top_sql("ftp_records", "ip")
FTP_TOP_FILES_SQL = _top_sql("ftp_records", "file_path", skip_empty=True)

XFER_TOTAL_SQL = _total_sql("transfer_records")
XFER_DIRECTIONS_SQL = _count_sql("transfer_records", "direction", share=True)
XFER_BY_DAY_SQL = _by_day_sql("transfer_records")
XFER_SERVICES_SQL = _count_sql("transfer_records", "service", share=True)
XFER_AUTH_SQL = _count_sql("transfer_records", "auth_method", share=True)
XFER_TOP_USERS_SQL = _top_sql("transfer_records", "username")
XFER_TOP_HOSTS_SQL = _top_sql("transfer_records", "remote_host")
XFER_SIZES_SQL = _sizes_sql("transfer_records", "size_bytes", P.TRANSFER_SIZE_EDGES, P.TRANSFER_SIZE_LABELS)
XFER_VOLUME_SQL = (
    "SELECT sum(CASE WHEN direction = 'IN' THEN size_bytes ELSE 0 END)::BIGINT AS upload_bytes, "
    "sum(CASE WHEN direction = 'OUT' THEN size_bytes ELSE 0 END)::BIGINT AS download_bytes, "
    "sum(size_bytes)::BIGINT AS total_bytes FROM " + _records_sql("transfer_records", "direction, size_bytes")
)
XFER_DURATION_SQL = (
    "SELECT avg(duration_s)::DOUBLE AS avg_duration, max(duration_s) AS max_duration, "
    "min(duration_s) AS min_duration FROM " + _records_sql("transfer_records", "duration_s")
)


def _hist_all_sql(table: str) -> str:
    """Histogram for window 'all': days ascending, NULL ts last."""
    return (
        "SELECT strftime(d, '%Y-%m-%d') AS bucket, n, "
        "(row_number() OVER (ORDER BY d ASC NULLS LAST))::INTEGER AS ord FROM ("
        f"SELECT CAST(ts AS DATE) AS d, count(*)::BIGINT AS n FROM {_records_sql(table, 'ts')} GROUP BY 1)"
    )


HIST_ACCESS_SQL = _hist_all_sql("access_records")
HIST_ERROR_SQL = _hist_all_sql("error_records")
HIST_FTP_SQL = _hist_all_sql("ftp_records")
HIST_XFER_SQL = _hist_all_sql("transfer_records")

"""Export of filtered rows and report panels, and the cross-table share panel.

Exports use the same report filter as the bundles.  When an output folder is
given the rows are written there as CSV with a header (one folder per
export, written by Spark's tasks in parallel).
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.operators import panels as P
from logsmith.plans.bundles import report_bundle
from logsmith.plans.filters import report_condition
from logsmith.session import checkpoint_dir
from logsmith.sources.tables import records

# Columns of the report sheet of each table, in sheet order.
SHEET_COLUMNS = {
    "access": ["record_id", "ip", "ts", "method", "path", "protocol", "bytes_sent", "referer",
               "user_agent", "response_time"],
    "error": ["record_id", "ts", "level", "client", "message", "source_file", "source_line"],
    "ftp": ["record_id", "ts", "username", "ip", "action", "file_path", "details"],
    "transfer": ["record_id", "ts", "duration_s", "server", "size_bytes", "file_path", "transfer_type",
                 "special_action", "direction", "username", "service", "auth_method", "auth_user"],
}

# For writing and reading back alike.
CSV_OPTIONS = {
    "header": True, "escape": '"', "quoteAll": True, "nullValue": "\\N", "emptyValue": "", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, out: str) -> None:
    """Write rows as CSV files with a header into the folder ``out``.

    Values survive: times keep their microseconds and texts their outer
    blanks, and a quote inside a text is doubled.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(out)


def export_folder(spark: SparkSession, out: str | None) -> str:
    """``out``, or a new folder under the session's shared checkpoint folder."""
    if out:
        return out
    return os.path.join(checkpoint_dir(spark), f"logsmith-export-{uuid.uuid4().hex}")


def export_rows(spark: SparkSession, root: str, kind: str, text: str = "", mode: str = "all", start=None,
                end=None, as_of=None, out: str | None = None) -> DataFrame:
    """Filtered rows of one table with its sheet columns, written as CSV.

    The rows go to ``out`` (a new folder under the checkpoint folder when not
    given) and the same rows are returned.
    """
    cond = report_condition(kind, text, mode, start, end, as_of, month_scope="year")
    df = records(spark, root, kind, SHEET_COLUMNS[kind], where=cond).select(*SHEET_COLUMNS[kind])
    write_csv(df, export_folder(spark, out))
    return df


def export_access(spark: SparkSession, root: str, text: str = "", mode: str = "all", start=None, end=None,
                  as_of=None, out: str | None = None) -> DataFrame:
    """Filtered access rows with the report-sheet columns (no status)."""
    return export_rows(spark, root, "access", text, mode, start, end, as_of, out)


def export_error(spark: SparkSession, root: str, text: str = "", mode: str = "all", start=None, end=None,
                 as_of=None, out: str | None = None) -> DataFrame:
    """Filtered error rows with the report-sheet columns."""
    return export_rows(spark, root, "error", text, mode, start, end, as_of, out)


def export_ftp(spark: SparkSession, root: str, text: str = "", mode: str = "all", start=None, end=None,
               as_of=None, out: str | None = None) -> DataFrame:
    """Filtered FTP rows with the report-sheet columns."""
    return export_rows(spark, root, "ftp", text, mode, start, end, as_of, out)


def export_xfer(spark: SparkSession, root: str, text: str = "", mode: str = "all", start=None, end=None,
                as_of=None, out: str | None = None) -> DataFrame:
    """Filtered transfer rows with the report-sheet columns."""
    return export_rows(spark, root, "transfer", text, mode, start, end, as_of, out)


def export_panels(spark: SparkSession, root: str, table: str = "access", text: str = "", mode: str = "all",
                  start=None, end=None, as_of=None, out: str | None = None) -> DataFrame:
    """All report panels of one table (counts and statistics) for export.

    Writes the filtered rows to ``<out>/rows`` and the panels beside them to
    ``<out>/panels``, both CSV with a header, and returns the panels.
    """
    folder = export_folder(spark, out)
    export_rows(spark, root, table, text, mode, start, end, as_of, os.path.join(folder, "rows"))
    is_value = F.col("panel") == "ftp_logins"  # a statistic, though a whole number
    df = report_bundle(spark, root, table, text, mode, start, end, as_of).select(
        "panel", "label", F.when(~is_value, F.col("n")).alias("n"), F.when(is_value, F.col("n").cast("double")).otherwise(F.col("value")).alias("value"))
    write_csv(df, os.path.join(folder, "panels"))
    return df


def panel_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each label in the pie panels of all four record tables."""
    acc = records(spark, root, "access", ["method", "bytes_sent"])
    err = records(spark, root, "error", ["level"])
    ftp = records(spark, root, "ftp", ["action", "details"])
    xfer = records(spark, root, "transfer", ["direction", "service", "auth_method", "size_bytes"])
    acc_size, _ = P.bucket_expr("bytes_sent", P.ACCESS_SIZE_EDGES, P.ACCESS_SIZE_LABELS)
    xfer_size, _ = P.bucket_expr("size_bytes", P.TRANSFER_SIZE_EDGES, P.TRANSFER_SIZE_LABELS)

    def pairs(df: DataFrame, items: list) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(p).alias("panel"), c.cast("string").alias("label")) for p, c in items])
        return df.select(F.explode(arr).alias("p")).select("p.*")

    login = F.col("action").isin("LOGIN", "LOGIN_FAILED")
    det = F.lower(F.col("details"))
    login_label = (F.when(login & det.startswith("ok"), "successful")
                   .when(login & det.startswith("fail"), "failed"))
    long = reduce(DataFrame.unionByName, [
        pairs(acc, [("access.method", F.col("method")), ("access.size_range", acc_size)]),
        pairs(err, [("error.level", F.col("level"))]),
        pairs(ftp, [("ftp.action", F.col("action"))]),
        pairs(ftp.filter(login_label.isNotNull()), [("ftp.login", login_label)]),
        pairs(xfer, [("transfer.direction", F.col("direction")), ("transfer.service", F.col("service")),
                     ("transfer.auth_method", F.col("auth_method")), ("transfer.size_range", xfer_size)]),
    ])
    counts = long.groupBy("panel", "label").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per panel: small by construction, so it is broadcast.
    dens = counts.groupBy("panel").agg(F.sum("n").alias("_den"))
    return (counts.join(F.broadcast(dens), "panel")
            .select("panel", "label", "n", (F.lit(100.0) * F.col("n") / F.col("_den")).alias("share")))


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements for the default parameters, used by tests.

_TABLE_SQL = {"access": "access_records", "error": "error_records", "ftp": "ftp_records",
              "transfer": "transfer_records"}


def _export_sql(kind: str) -> str:
    return f"SELECT DISTINCT {', '.join(SHEET_COLUMNS[kind])} FROM {_TABLE_SQL[kind]}"


EXPORT_ACCESS_SQL = _export_sql("access")
EXPORT_ERROR_SQL = _export_sql("error")
EXPORT_FTP_SQL = _export_sql("ftp")
EXPORT_XFER_SQL = _export_sql("transfer")


def _bucket_sql(col: str, edges: list[int], labels: list[str]) -> str:
    whens = " ".join(f"WHEN {col} < {e} THEN '{lbl}'" for e, lbl in zip(edges, labels))
    return f"CASE {whens} ELSE '{labels[-1]}' END"


PANEL_SHARE_SQL = (
    "WITH a AS (SELECT DISTINCT record_id, method, bytes_sent FROM access_records), "
    "e AS (SELECT DISTINCT record_id, level FROM error_records), "
    "f AS (SELECT DISTINCT record_id, action, details FROM ftp_records), "
    "x AS (SELECT DISTINCT record_id, direction, service, auth_method, size_bytes FROM transfer_records), "
    "pairs AS ("
    "SELECT 'access.method' AS panel, CAST(method AS VARCHAR) AS label FROM a UNION ALL "
    f"SELECT 'access.size_range', {_bucket_sql('bytes_sent', P.ACCESS_SIZE_EDGES, P.ACCESS_SIZE_LABELS)} FROM a "
    "UNION ALL SELECT 'error.level', level FROM e UNION ALL SELECT 'ftp.action', action FROM f UNION ALL "
    "SELECT 'ftp.login', CASE WHEN lower(details) LIKE 'ok%' THEN 'successful' ELSE 'failed' END FROM f "
    "WHERE action IN ('LOGIN', 'LOGIN_FAILED') AND (lower(details) LIKE 'ok%' OR lower(details) LIKE 'fail%') "
    "UNION ALL SELECT 'transfer.direction', direction FROM x UNION ALL SELECT 'transfer.service', service FROM x "
    "UNION ALL SELECT 'transfer.auth_method', auth_method FROM x UNION ALL "
    f"SELECT 'transfer.size_range', {_bucket_sql('size_bytes', P.TRANSFER_SIZE_EDGES, P.TRANSFER_SIZE_LABELS)} "
    "FROM x), counts AS (SELECT panel, label, count(*)::BIGINT AS n FROM pairs GROUP BY 1, 2) "
    "SELECT panel, label, n, 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY panel) AS share FROM counts"
)

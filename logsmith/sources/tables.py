"""Readers for the stored record tables, raw line tables and upload list.

Stored record tables may hold an extract loaded twice: rows with the same
``record_id`` are exact copies and count once.  Raw line tables may hold
batches delivered twice: rows equal in ``(file_id, line_offset)`` are one
line.  Readers project the needed columns first and apply row filters before
de-duplicating (copies are identical, so a filter cannot tell them apart);
the de-duplication is then one hash shuffle on a near-unique key, which
spreads evenly whatever the skew of the other columns.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Record table of each report type.
RECORD_TABLES = {
    "access": "access_records",
    "error": "error_records",
    "ftp": "ftp_records",
    "transfer": "transfer_records",
}
# Event table that the ingest writes for each report type.
EVENT_TABLES = {"access": "access", "error": "error", "ftp": "ftp_event", "transfer": "ftp_transfer"}
# Raw line table of each collector directory.
LINE_TABLES = {
    "access": "access_lines",
    "error": "error_lines",
    "ftp": "vsftpd_lines",
    "transfer": "xferlog_lines",
}
UPLOADS = "upload_files"
# Small tables beside the event tables: how often they were cleared, and each file's table and load by stream batch.
CLEARED = "_cleared"
VERDICTS = "_verdicts"
MANIFEST = "_loaded_files"

# Stored columns of each record table, in table order.
RECORD_COLUMNS = {
    "access": ["record_id", "ip", "ts", "method", "path", "protocol", "status", "bytes_sent",
               "referer", "user_agent", "response_time", "ingested_at"],
    "error": ["record_id", "ts", "module", "level", "pid", "tid", "error_code", "message",
              "source_file", "source_line", "client", "ingested_at"],
    "ftp": ["record_id", "ts", "username", "ip", "action", "file_path", "details", "ingested_at"],
    "transfer": ["record_id", "ts", "duration_s", "server", "remote_host", "size_bytes",
                 "file_path", "transfer_type", "special_action", "direction", "username",
                 "service", "auth_method", "auth_user", "ingested_at"],
}
# Types of the columns that aren't text.
COLUMN_TYPES = {"record_id": "decimal(38,0)", "ts": "timestamp_ntz", "ingested_at": "timestamp", "status": "int",
                "bytes_sent": "bigint", "response_time": "double", "pid": "bigint", "source_line": "int",
                "duration_s": "bigint", "size_bytes": "bigint"}
# Line offsets below this number keep the record numbers of two files apart.
FILE_SPAN = 1 << 48


class Warehouse(str):
    """Path of a folder of event tables written by the ingest.

    Reports, alerts, searches, pages and exports take it in place of a folder
    of stored records: ``reports.acc_total(spark, Warehouse(path))``.
    """


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def current_folder(spark: SparkSession, warehouse: str) -> str:
    """Folder of a warehouse's tables since they were last cleared."""
    cleared = read_if_written(spark, os.path.join(warehouse, CLEARED))
    times = 0 if cleared is None else cleared.agg(F.max("times")).first()[0] or 0
    return os.path.join(warehouse, f"cleared-{times}") if times else warehouse


def streamed_loads(verdicts: DataFrame) -> DataFrame:
    """Loads of a stream that hold the current rows of each file: ``file_id, event_table, load``.

    These are the last load that wrote the file as a whole and those that
    added lines to it since.  Of a batch that ran twice, the last run counts.
    """
    runs = verdicts.groupBy("file_id", "batch_id").agg(F.max_by(F.struct("event_table", "load", "whole"), "written_at").alias("last"))
    since = F.max(F.when(F.col("whole"), F.col("batch_id"))).over(Window.partitionBy("file_id"))
    return (runs.select("file_id", "batch_id", "last.*").withColumn("_since", since)
            .filter(F.col("batch_id") >= F.col("_since")).select("file_id", "event_table", "load"))


def stored_events(spark: SparkSession, warehouse: str, table: str, run: str | None = None) -> DataFrame | None:
    """Rows of an event table, or None if it was never written since the last clearing.

    Of batch loads, only runs that the manifest names count (or the one that
    ``run`` names); others failed on their way.  A stream may find late lines
    that change a file's format.  It keeps a verdict per file and batch; rows
    in loads or tables that the verdicts no longer name are not part of it.
    """
    folder = current_folder(spark, warehouse)
    events = read_if_written(spark, os.path.join(folder, table))
    if events is None:
        return None
    if run is not None:
        return events.filter(F.col("load") == run).drop("load")
    finished = read_if_written(spark, os.path.join(folder, MANIFEST))
    verdicts = read_if_written(spark, os.path.join(folder, VERDICTS))
    if verdicts is not None:
        current = streamed_loads(verdicts).filter(F.col("event_table") == table).select("file_id", "load")
        if finished is not None:
            current = current.unionByName(finished.select("file_id", "load"))
        return events.join(current, ["file_id", "load"], "left_semi").drop("load")
    if finished is None:
        return None
    return events.join(finished.select("load").distinct(), "load", "left_semi").drop("load")


def record_table(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Stored records as they are (copies included), or a warehouse's events in the same columns."""
    if not isinstance(root, Warehouse):
        return read_table(spark, root, RECORD_TABLES[kind])
    events = stored_events(spark, root, EVENT_TABLES[kind])
    columns = RECORD_COLUMNS[kind]
    if events is None:
        return spark.createDataFrame([], ", ".join(f"{c} {COLUMN_TYPES.get(c, 'string')}" for c in columns))
    number = F.col("file_id").cast("decimal(20,0)") * F.lit(Decimal(FILE_SPAN)) + F.col("line_offset")
    return (events.withColumn("record_id", number.cast("decimal(38,0)"))
            .withColumnRenamed("ingest_ts", "ingested_at").select(*columns))


def records(spark: SparkSession, root: str, kind: str, columns: list[str] | None = None,
            where: Column | None = None) -> DataFrame:
    """Records of one stored table, each ``record_id`` once.

    ``columns`` (besides ``record_id``) are projected before the shuffle so
    that only they travel; ``where`` is applied before de-duplicating.
    """
    df = record_table(spark, root, kind)
    if where is not None:
        df = df.filter(where)
    cols = RECORD_COLUMNS[kind] if columns is None else ["record_id"] + [c for c in columns if c != "record_id"]
    # Copies are exact, so DISTINCT over the projection equals one row per
    # record_id; it plans as a hash aggregate on the keys (no sort, no
    # string aggregation buffers).
    return df.select(*cols).distinct()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count (sized for the data by its owner)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def distinct_lines(df: DataFrame) -> DataFrame:
    """Each ``(file_id, line_offset)`` once, spread over the session's partitions.

    Parsing after this shuffle is regex-heavy CPU work, so the partition
    count is fixed to the session's setting rather than left to size-based
    coalescing, which would pack small inputs into one or two tasks.
    """
    n = shuffle_partitions(df.sparkSession)
    return df.repartition(n, "file_id", "line_offset").distinct()


def lines(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Raw lines of one line table, each ``(file_id, line_offset)`` once."""
    df = read_table(spark, root, LINE_TABLES[kind]).select("file_id", "line_offset", "line")
    return distinct_lines(df)


def all_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all four line tables with the table they came from.

    A file's lines sit in exactly one table, so the union needs no
    de-duplication across tables; copies within a table are removed here.
    """
    from functools import reduce

    parts = [
        read_table(spark, root, t).select("file_id", "line_offset", "line")
        for t in LINE_TABLES.values()
    ]
    return distinct_lines(reduce(DataFrame.unionByName, parts))


def uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, UPLOADS)

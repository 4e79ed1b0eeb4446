"""Raw log files read from storage as line rows.

``spark.read.text`` splits large files across tasks, inflates ``.gz`` and
``.bz2`` files by their extension, and splits lines at LF, CRLF and CR.
Lines are numbered by counting them per input split and adding up, so a
line's number depends on its file alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, paths: str | list[str], ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Lines and upload rows of the log files at ``paths`` (files or folders).

    Returns ``(lines, uploads)``: ``lines`` has ``file_id, line_offset,
    line`` and ``_source`` (the file's path); ``uploads`` has ``file_id, file_name, path, host, uploaded_at,
    uploader`` with the file's modification time as upload time.  The file
    id is a 64-bit hash of the full path, unless ``ids`` (``path``,
    ``file_id``) names it; files that ``ids`` leaves out then give no lines.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("path", "_start").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    splits = splits.withColumn("file_id", F.xxhash64("path")) if ids is None else splits.join(ids, "path")
    # One row per split, of which the driver keeps a list anyway: so the lines themselves aren't shuffled.
    keyed = raw.join(F.broadcast(splits), ["path", "_start"]).withColumn("line_offset", F.col("_before") + F.col("_row") - F.col("_first"))
    lines = keyed.select("file_id", "line_offset", "line", F.col("path").alias("_source"))
    uploads = raw.groupBy(F.xxhash64("path").alias("file_id"), "path", "file_name").agg(F.max("uploaded_at").alias("uploaded_at")).select(
        "file_id", "file_name", "path", F.lit(None).cast("string").alias("host"), "uploaded_at",
        F.lit(None).cast("string").alias("uploader"))
    return lines, uploads

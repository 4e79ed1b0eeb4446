"""Ingest of uploaded log files into four typed event tables.

Pipeline: admit files by extension, detect each file's format from its
first lines, parse every line with the parser of that format, and write the
rows (with load time and event date) into the event table of that type.

Event tables are Parquet.  Each run writes its rows into a folder of its own
per table, ``load=<id>``, partitioned by ``event_date`` alone, so the number of
folders follows the days and not the uploaded files.  A manifest names the
files of each run once all their rows are written.  Readers take only runs
that it names: what a failed run left behind never counts, and a rerun never
adds a line twice, as it skips the files that the manifest has.  The detection result (one row per file) is stored in
the session's shared checkpoint folder so that the four table writes reuse
it instead of recomputing it.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.operators import access as A
from logsmith.operators import detect as D
from logsmith.operators import errorlog as E
from logsmith.operators import vsftpd as V
from logsmith.operators import xferlog as X
from logsmith.functions.text import WS, clean_line
from logsmith.operators.lines import cleaned
from logsmith.plans import bundles
from logsmith.sources.tables import CLEARED, LINE_TABLES, MANIFEST, Warehouse, current_folder, distinct_lines, read_if_written, read_table, stored_events, uploads
from logsmith.session import checkpoint_dir, plain_unions

# Event table and parser of each log type.
EVENT_TABLES = {D.ACCESS: "access", D.ERROR: "error", D.FTP_LOG: "ftp_event", D.FTP_TRANSFER: "ftp_transfer"}
PARSERS = {
    D.ACCESS: (A.parse_access_lines, A.OUTPUT),
    D.ERROR: (E.parse_error_lines, E.OUTPUT),
    D.FTP_LOG: (V.parse_vsftpd_lines, V.OUTPUT),
    D.FTP_TRANSFER: (X.parse_xfer_lines, X.OUTPUT),
}


def raw_lines(spark: SparkSession, root: str, sources: list[str] | None = None) -> DataFrame:
    """Raw lines of the line tables (copies still present), tagged by table.

    ``_source`` names the table a line came from.  It is a literal per
    union branch, so a filter on it removes whole tables from the scan.
    """
    names = list(LINE_TABLES.values()) if sources is None else sources
    parts = [read_table(spark, root, t).select("file_id", "line_offset", "line", F.lit(t).alias("_source"))
             for t in names]
    return reduce(DataFrame.unionByName, parts)


def admit_files(spark: SparkSession, root: str) -> DataFrame:
    """Which uploaded files are admitted by their last extension."""
    return D.admission(uploads(spark, root))


def detect_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Last-resort format guess from each uploaded file's path."""
    return uploads(spark, root).select("file_id", D.guess_by_name(F.col("path")).alias("guess"))


def detect_score(spark: SparkSession, root: str) -> DataFrame:
    """Secondary error-vs-access vote over each file's first ten lines."""
    return D.scores(D.first_lines(raw_lines(spark, root), 10))


def detect_format(spark: SparkSession, root: str) -> DataFrame:
    """Detected log type of every file that has lines (NULL: undecided)."""
    return D.detect_formats(raw_lines(spark, root), uploads(spark, root)).select("file_id", "log_type")


def parse_by_type(lines: DataFrame, types: DataFrame, log_type: str) -> DataFrame:
    """Rows of the files detected as ``log_type``, parsed by its parser."""
    parse, cols = PARSERS[log_type]
    mine = lines.join(types.filter(F.col("log_type") == log_type).select("file_id"), "file_id", "left_semi")
    if log_type != D.FTP_LOG:
        # Stateless parsers read each line once; the vsftpd parser drops
        # copies inside its ordered pass.
        mine = distinct_lines(mine)
    return parse(cleaned(mine)).select(*cols)


def write_events(rows: DataFrame, path: str) -> None:
    """Write the event rows of one run, partitioned by date.

    The rebalance hint lets adaptive execution size the write tasks by data
    volume and split a busy date over several tasks, so one large day neither
    lands in one task nor leaves a small file per task and date.
    """
    rows.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)


def _event_columns(df: DataFrame) -> DataFrame:
    return (df.withColumn("ingest_ts", F.current_timestamp())
            .withColumn("event_date", F.to_date("ts")))


def keep_formats(spark: SparkSession, types: DataFrame) -> DataFrame:
    """Stores the format of each file in the shared checkpoint folder and reads it from there.

    As a Parquet table it has a known size: if it is small, lines need no shuffle to meet it.
    """
    path = os.path.join(checkpoint_dir(spark), f"logsmith-formats-{uuid.uuid4().hex}")
    types.write.parquet(path)
    return spark.read.schema(types.schema).parquet(path)


def ingest_frames(spark: SparkSession, lines: DataFrame, files: DataFrame, warehouse: str,
                  lines_of=None) -> DataFrame:
    """Load every admitted, not yet loaded file into ``warehouse``.

    ``lines`` holds raw ``file_id, line_offset, line`` rows (copies
    allowed) and ``files`` the upload rows (``file_id, file_name, path``).
    ``lines_of(sources)``, when given, returns the lines of only the named
    sources (``_source`` values of ``lines``), so each format's parse reads
    just the inputs that hold files of that format.  Returns one row per
    admitted file with lines: ``file_id, log_type, n_lines`` (non-empty
    lines) and ``n_rows`` (rows written by this run).
    """
    plain_unions(spark)
    warehouse = current_folder(spark, warehouse)
    admitted = D.admission(files).filter("admitted").select("file_id")
    # Files that aren't admitted leave after detection: their first lines cost less than a pass over all lines.
    detected = D.detect_formats(lines, files)
    if "_source" not in detected.columns:
        detected = detected.withColumn("_source", F.lit(None).cast("string"))
    types = keep_formats(spark, detected.join(admitted, "file_id", "left_semi"))
    done = read_if_written(spark, os.path.join(warehouse, MANIFEST))
    todo = types if done is None else types.join(done.select("file_id"), "file_id", "left_anti")

    # Which inputs hold files of each format: at most (formats x sources) rows.
    plan = {}
    for row in todo.filter(F.col("log_type").isNotNull()).select("log_type", "_source").distinct().collect():
        plan.setdefault(row["log_type"], set()).add(row["_source"])
    run = uuid.uuid4().hex

    def load(log_type: str) -> None:
        src = lines if lines_of is None or None in plan[log_type] else lines_of(sorted(plan[log_type]))
        write_events(_event_columns(parse_by_type(src, todo, log_type)),
                     os.path.join(warehouse, EVENT_TABLES[log_type], f"load={run}"))

    # The four formats are independent jobs; submitting them together lets
    # the scheduler fill the cluster while one format's job is small.
    with ThreadPoolExecutor(max_workers=len(EVENT_TABLES)) as pool:
        for done_job in [pool.submit(load, t) for t in EVENT_TABLES if t in plan]:
            done_job.result()

    (todo.filter(F.col("log_type").isNotNull()).select("file_id", "log_type")
     .withColumn("load", F.lit(run)).withColumn("loaded_at", F.current_timestamp())
     .write.mode("append").parquet(os.path.join(warehouse, MANIFEST)))
    return summary(spark, lines, warehouse, types, todo, run)


def ingest(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Load the line tables and upload list stored in ``root``."""
    return ingest_frames(spark, raw_lines(spark, root), uploads(spark, root), warehouse,
                         lines_of=lambda sources: raw_lines(spark, root, sources))


def ingest_files(spark: SparkSession, paths: str | list[str], warehouse: str, files: DataFrame | None = None) -> DataFrame:
    """Load raw log files (plain, .gz or .bz2) found at ``paths``.

    ``files``, if given, tells what each file was when it was uploaded:
    ``source`` (where it lies now), ``file_id``, ``file_name`` and ``path``.
    Otherwise all follows from where the file lies.
    """
    from logsmith.sources.files import read_log_files

    def read(sources: str | list[str]) -> tuple[DataFrame, DataFrame]:
        ids = None if files is None else files.select(F.col("source").alias("path"), "file_id")
        lines, found = read_log_files(spark, sources, ids)
        return lines, found if files is None else files

    lines, found = read(paths)
    # A format is parsed from its own files alone; their paths are metadata.
    return ingest_frames(spark, lines, found, warehouse, lines_of=lambda sources: read(sources)[0])


def summary(spark: SparkSession, lines: DataFrame, warehouse: str, files: DataFrame,
            loaded: DataFrame, run: str | None = None) -> DataFrame:
    """Per-file line counts for ``files`` and rows written for ``loaded``, by one run if ``run`` names it."""
    # Only ids travel: copies share their text, so the flag is the same.
    nonempty = clean_line(F.col("line")) != ""
    ids = (lines.filter(nonempty).select("file_id", "line_offset").distinct()
           .join(files.select("file_id"), "file_id", "left_semi"))
    n_lines = ids.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    written = None
    for table in EVENT_TABLES.values():
        part = stored_events(spark, warehouse, table, run)
        if part is not None:
            part = part.select("file_id")
            written = part if written is None else written.unionByName(part)
    out = files.select("file_id", "log_type").join(n_lines, "file_id", "left")
    if written is not None:
        n_rows = written.join(loaded.select("file_id"), "file_id", "left_semi").groupBy("file_id").agg(
            F.count(F.lit(1)).alias("n_rows"))
        out = out.join(n_rows, "file_id", "left")
    else:
        out = out.withColumn("n_rows", F.lit(None).cast("bigint"))
    return out.select("file_id", "log_type", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                      F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def ingest_logs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Admit, detect, parse and load the uploaded files of ``root``.

    Without ``warehouse`` the tables go to a new folder under the session's
    shared checkpoint folder.
    """
    return ingest(spark, root, warehouse or new_warehouse(spark))


def new_warehouse(spark: SparkSession) -> str:
    return os.path.join(checkpoint_dir(spark), f"logsmith-warehouse-{uuid.uuid4().hex}")


def ingest_report(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the uploaded files of ``root`` and report on the web accesses now in the warehouse."""
    warehouse = warehouse or new_warehouse(spark)
    ingest(spark, root, warehouse)
    return bundles.report_bundle_access(spark, Warehouse(warehouse))


def report_ingested(spark: SparkSession, root: str, warehouse: str | None = None, **conditions) -> DataFrame:
    """Load the uploaded files of ``root`` and give every report panel over the events now in the warehouse.

    ``conditions`` are those of the report bundles: ``text``, ``mode``, ``start``, ``end`` and ``as_of``.
    """
    warehouse = warehouse or new_warehouse(spark)
    ingest(spark, root, warehouse)
    every = (bundles.report_bundle_access, bundles.report_bundle_error, bundles.report_bundle_ftp, bundles.report_bundle_xfer)
    return reduce(DataFrame.unionByName, [bundle(spark, Warehouse(warehouse), **conditions) for bundle in every])


def clear(spark: SparkSession, warehouse: str) -> None:
    """Empties the event tables of ``warehouse`` and forgets which files were loaded.

    Nothing is deleted: from now on the tables lie in a new folder inside
    ``warehouse``, and their owner may remove the old ones.
    """
    cleared = read_if_written(spark, os.path.join(warehouse, CLEARED))
    times = 0 if cleared is None else cleared.agg(F.max("times")).first()[0]
    spark.range(1).select(F.lit(times + 1).alias("times"), F.current_timestamp().alias("cleared_at")).write.mode("append").parquet(os.path.join(warehouse, CLEARED))


def clear_tables(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Loads the uploaded files of ``root``, clears the event tables and loads all files again; rows of each table at each step."""
    warehouse = warehouse or new_warehouse(spark)

    def sizes() -> dict[str, int]:
        tables = {table: stored_events(spark, warehouse, table) for table in EVENT_TABLES.values()}
        return {name: 0 if rows is None else rows.count() for name, rows in tables.items()}

    counts = []
    ingest(spark, root, warehouse)
    counts.append(sizes())
    clear(spark, warehouse)
    counts.append(sizes())
    ingest(spark, root, warehouse)
    counts.append(sizes())
    return spark.createDataFrame([(name, *(c[name] for c in counts)) for name in EVENT_TABLES.values()], "table_name string, n_removed bigint, n_left bigint, n_loaded bigint")


def parse_preview(spark: SparkSession, root: str, file_id: int | None = None) -> DataFrame:
    """Detected type, entry count and first five entries of one file.

    Nothing is written.  Without ``file_id`` the smallest file id with lines
    is previewed.  The file's type is one value, decided first; only the
    parser of that type then runs.
    """
    from pyspark.sql import Window

    lines = raw_lines(spark, root)
    if file_id is None:
        file_id = _default_preview_file(spark, root)
    mine = lines.filter(F.col("file_id") == F.lit(file_id))
    found = D.detect_formats(mine, uploads(spark, root)).select("log_type").first()
    schema = "file_id bigint, log_type string, entries_count bigint, position int, line_offset bigint"
    if found is None or found[0] is None:
        return spark.createDataFrame([], schema)
    log_type = found[0]
    parsed = parse_by_type(mine, spark.createDataFrame([(file_id, log_type)], "file_id bigint, log_type string"),
                           log_type).select("file_id", "line_offset")
    count = parsed.select(F.count(F.lit(1))).scalar()
    first = parsed.orderBy("line_offset").limit(5)
    pos = F.row_number().over(Window.orderBy("line_offset")).cast("int")
    return first.select("file_id", F.lit(log_type).alias("log_type"), count.alias("entries_count"),
                        pos.alias("position"), "line_offset")


def _default_preview_file(spark: SparkSession, root: str) -> int:
    """Smallest file_id among files with lines (a cheap aggregate)."""
    row = raw_lines(spark, root).agg(F.min("file_id")).first()
    if row is None or row[0] is None:
        raise ValueError("no lines to preview")
    return int(row[0])


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements, used by tests.

ADMIT_FILES_SQL = (
    "SELECT file_id, coalesce(ext IN ('log', 'txt', 'gz', 'bz2'), false) AS admitted, ext AS extension FROM "
    "(SELECT file_id, CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '[^.]*$')) END "
    "AS ext FROM upload_files)"
)
DETECT_BY_NAME_SQL = (
    "SELECT file_id, CASE WHEN contains(lower(path), 'xferlog') THEN 'ftp_transfer' "
    "WHEN contains(lower(path), 'ftp') OR contains(lower(path), 'vsftpd') THEN 'ftp_log' END AS guess "
    "FROM upload_files"
)


def _any_sql(x: str, words: list[str]) -> str:
    return "(" + " OR ".join(f"contains({x}, '{w}')" for w in words) + ")"


_STRIP = "regexp_replace({x}, '^{ws}+|{ws}+$', '', 'g')"
_LINES_UNION = " UNION ALL ".join(f"SELECT file_id, line_offset, line FROM {t}" for t in LINE_TABLES.values())
_KEPT_LINE = _STRIP.format(x="replace(line, '�', '')", ws=WS)
DETECT_SCORE_SQL = (
    f"WITH l AS (SELECT DISTINCT file_id, line_offset, line FROM ({_LINES_UNION})), "
    "r AS (SELECT file_id, line_offset, line, dense_rank() OVER (PARTITION BY file_id ORDER BY line_offset) AS rk "
    "FROM l), "
    f"k AS (SELECT file_id, {_KEPT_LINE} AS line FROM r WHERE rk <= 10 AND {_KEPT_LINE} <> ''), "
    "s AS (SELECT file_id, CASE WHEN starts_with(line, '[') AND contains(line, ']') THEN "
    "CASE WHEN regexp_matches(line, '\\[[^\\n]*?\\] \\[[^\\n]*?:[^\\n]*?\\]') THEN 2 "
    f"WHEN {_any_sql('lower(line)', D.LEVEL_WORDS)} THEN 1 "
    "WHEN contains(line, 'AH') AND regexp_matches(line, 'AH\\p{Nd}') THEN 1 ELSE 0 END ELSE 0 END AS e, "
    f"CASE WHEN {_any_sql('line', D.ACCESS_MARKERS)} THEN 2 WHEN {_any_sql('line', D.STATUS_MARKERS)} THEN 1 "
    "WHEN regexp_matches(line, '\\p{Nd}{1,3}\\.\\p{Nd}{1,3}\\.\\p{Nd}{1,3}\\.\\p{Nd}{1,3}') AND contains(line, '\"') "
    "THEN 1 ELSE 0 END AS a, "
    "regexp_matches(line, '\\[pid \\p{Nd}') OR regexp_matches(line, '\\[[^\\n]*?:[^\\n]*?\\]') AS hint FROM k) "
    "SELECT file_id, sum(e)::BIGINT AS error_score, sum(a)::BIGINT AS access_score, "
    "CASE WHEN sum(e) > sum(a) THEN 'apache_error' WHEN sum(a) > sum(e) THEN 'apache_access' "
    "WHEN sum(e) > 0 THEN 'apache_error' WHEN bool_or(hint) THEN 'apache_error' "
    "END AS verdict FROM s GROUP BY file_id"
)

_NW_SQL = "[^\\p{L}\\p{N}_]"
_IPV4_EMULATED = f"(?:^|{_NW_SQL})(?:\\p{{Nd}}{{1,3}}\\.){{3}}\\p{{Nd}}{{1,3}}(?:$|{_NW_SQL})"
_FTP_TEXT = "(contains(lower(sample), 'vsftpd') OR contains(lower(sample), 'ftp'))"
_CASCADE_SQL = (
    f"CASE WHEN regexp_matches(sample, '{D.XFERLOG_LINE}') THEN 'ftp_transfer' "
    f"WHEN (contains(lower(path), 'xferlog') OR regexp_matches(lower(path), '{D.XFER_PATH}')) "
    f"AND regexp_matches(sample, '{D.XFER_BODY}') THEN 'ftp_transfer' "
    f"WHEN {_FTP_TEXT} AND regexp_matches(lower(sample), '{D.TRANSFER_WORDS}') "
    f"AND regexp_matches(sample, '{D.TRANSFER_COMMAND}') THEN 'ftp_transfer' "
    f"WHEN {_FTP_TEXT} THEN 'ftp_log' "
    f"WHEN regexp_matches(sample, '{D.FTP_VERBS}') THEN 'ftp_log' "
    f"WHEN regexp_matches(sample, '{D.HTTP_REQUEST}') THEN 'apache_access' "
    f"WHEN contains(sample, '[') AND contains(sample, ']') AND ({_any_sql('sample', D.ERROR_MODULE_HINTS)} "
    f"OR {_any_sql('lower(sample)', D.LEVEL_WORDS)} OR (contains(sample, 'AH') "
    "AND regexp_matches(sample, 'AH\\p{Nd}+'))) THEN 'apache_error' "
    f"WHEN regexp_matches(sample, '{D.SYSLOG_FTP}') THEN 'ftp_log' "
    f"WHEN regexp_matches(sample, '{_IPV4_EMULATED}') AND {_any_sql('lower(sample)', D.SESSION_WORDS)} "
    "THEN 'ftp_log' "
    "WHEN starts_with(sample, '[') AND contains(sample, ':') THEN 'apache_error' END"
)
DETECT_FORMAT_SQL = (
    f"WITH l AS (SELECT DISTINCT file_id, line_offset, line FROM ({_LINES_UNION})), "
    "r AS (SELECT file_id, regexp_replace(replace(line, '�', ''), '\\r$', '') AS line, "
    "dense_rank() OVER (PARTITION BY file_id ORDER BY line_offset) AS rk FROM l), "
    "s AS (SELECT file_id, string_agg(line, chr(10) ORDER BY rk) || chr(10) AS sample FROM r WHERE rk <= 20 "
    f"GROUP BY file_id), v AS ({DETECT_SCORE_SQL}), "
    "j AS (SELECT s.file_id, sample, coalesce(u.path, '') AS path, v.verdict FROM s "
    "LEFT JOIN upload_files u ON s.file_id = u.file_id LEFT JOIN v ON s.file_id = v.file_id) "
    f"SELECT file_id, coalesce({_CASCADE_SQL}, verdict, CASE WHEN contains(lower(path), 'xferlog') "
    "THEN 'ftp_transfer' WHEN contains(lower(path), 'ftp') OR contains(lower(path), 'vsftpd') THEN 'ftp_log' END) "
    "AS log_type FROM j"
)


def _parsed_sql() -> str:
    """Rows every parser yields over all line tables, tagged by format."""
    from logsmith.plans import parsing as PP

    every = PP._clean_lines_sql(list(LINE_TABLES.values()))

    def over_all(sql: str, table: str) -> str:
        return sql.replace(PP._clean_lines_sql([table]), every)

    return " UNION ALL ".join([
        f"SELECT file_id, line_offset, 'apache_access' AS log_type FROM ({over_all(PP.PARSE_ACCESS_SQL, 'access_lines')})",
        f"SELECT file_id, line_offset, 'apache_error' FROM ({over_all(PP.PARSE_ERROR_SQL, 'error_lines')})",
        f"SELECT file_id, line_offset, 'ftp_log' FROM ({over_all(PP.PARSE_FTP_SQL, 'vsftpd_lines')})",
        f"SELECT file_id, line_offset, 'ftp_transfer' FROM ({over_all(PP.PARSE_XFER_SQL, 'xferlog_lines')})",
    ])


def _preview_sql() -> str:
    return (
        f"WITH f AS (SELECT min(file_id) AS fid FROM ({_LINES_UNION})), "
        f"t AS (SELECT d.log_type FROM ({DETECT_FORMAT_SQL}) d, f WHERE d.file_id = f.fid), "
        f"p AS ({_parsed_sql()}), q AS (SELECT p.* FROM p, f, t WHERE p.file_id = f.fid AND p.log_type = t.log_type) "
        "SELECT file_id, log_type, (SELECT count(*) FROM q)::BIGINT AS entries_count, position::INTEGER AS position, "
        "line_offset FROM (SELECT *, row_number() OVER (ORDER BY line_offset) AS position FROM q) "
        "WHERE position <= 5"
    )


# Preview of the smallest file id that has lines (the query's default file).
PARSE_PREVIEW_SQL = _preview_sql()


def _ingest_sql() -> str:
    from logsmith.plans import parsing as PP

    every = PP._clean_lines_sql(list(LINE_TABLES.values()))
    return (
        f"WITH a AS ({ADMIT_FILES_SQL}), d AS ({DETECT_FORMAT_SQL}), p AS ({_parsed_sql()}), "
        f"c AS (SELECT file_id, count(*) AS n_lines FROM {every} GROUP BY file_id), "
        "files AS (SELECT d.file_id, d.log_type FROM d JOIN a ON d.file_id = a.file_id WHERE a.admitted), "
        "r AS (SELECT p.file_id, count(*) AS n FROM p JOIN files ON p.file_id = files.file_id "
        "AND p.log_type = files.log_type GROUP BY p.file_id) "
        "SELECT files.file_id, files.log_type, coalesce(c.n_lines, 0)::BIGINT AS n_lines, "
        "coalesce(r.n, 0)::BIGINT AS n_rows FROM files LEFT JOIN c ON files.file_id = c.file_id "
        "LEFT JOIN r ON files.file_id = r.file_id"
    )


# Per-file outcome of loading every admitted file once (batch or stream).
INGEST_LOGS_SQL = _ingest_sql()

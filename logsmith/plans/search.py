"""Row search over the cells a listing shows.

A term matches a record when some shown cell, lower-cased, contains the
lower-cased term as a literal substring (no wildcards, no regex); every cell
is tested alone.  Timestamps are matched in their display text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.functions.text import any_contains, like_pattern
from logsmith.operators.ordering import newest_page
from logsmith.plans.filters import to_datetime, ntz
from logsmith.plans.listing import SEARCH_PAGE
from logsmith.sources.tables import RECORD_COLUMNS, records

# Cells shown per table, in display order.
SHOWN = {
    "access": ["ip", "ts", "method", "path", "status", "bytes_sent", "referer", "user_agent"],
    "error": ["ts", "level", "message", "source_file", "source_line", "client"],
    "ftp": ["ts", "username", "ip", "action", "file_path", "details"],
    "transfer": ["ts", "username", "remote_host", "size_bytes", "file_path", "direction", "service",
                 "auth_method"],
}


def cell_text(name: str) -> Column:
    if name == "ts":
        return F.date_format(F.col("ts"), "yyyy-MM-dd HH:mm:ss")
    return F.col(name).cast("string")


def term_condition(table: str, term: str | None) -> Column | None:
    return any_contains([cell_text(c) for c in SHOWN[table]], term or "")


def _matching(spark: SparkSession, root: str, table: str, cond: Column | None) -> DataFrame:
    return records(spark, root, table, SHOWN[table], where=cond).select("record_id")


def search_basic(spark: SparkSession, root: str, table: str = "access", term: str = "admin") -> DataFrame:
    """Records where some shown cell contains the term (case ignored)."""
    return _matching(spark, root, table, term_condition(table, term))


def search_bool(spark: SparkSession, root: str, table: str = "access", term1: str = "get",
                term2: str = "admin", op: str = "AND") -> DataFrame:
    """Two terms joined by AND or OR; an empty term leaves the other alone."""
    a, b = term_condition(table, term1), term_condition(table, term2)
    if a is not None and b is not None:
        cond = (a & b) if op.upper() == "AND" else (a | b)
    else:
        cond = a if a is not None else b
    return _matching(spark, root, table, cond)


def search_dates(spark: SparkSession, root: str, table: str = "access", term: str = "get",
                 date_from="2026-04-01 00:00:00", date_to="2026-04-30 23:59:59") -> DataFrame:
    """Term search narrowed by optional inclusive time limits."""
    conds = [c for c in (term_condition(table, term),) if c is not None]
    lo, hi = to_datetime(date_from), to_datetime(date_to)
    if lo is not None:
        conds.append(F.col("ts") >= ntz(lo))
    if hi is not None:
        conds.append(F.col("ts") <= ntz(hi))
    cond = None
    for c in conds:
        cond = c if cond is None else cond & c
    return _matching(spark, root, table, cond)


def search_field(spark: SparkSession, root: str, table: str = "access", field: str = "path",
                 value: str = "login", page: int = 1) -> DataFrame:
    """Paged search on one named column (LIKE wildcards kept), newest first."""
    if field not in RECORD_COLUMNS[table]:
        raise ValueError(f"{field!r} is not a column of the {table} table")
    cond = None
    if value:
        cond = F.coalesce(F.col(field).cast("string").ilike(like_pattern(value)), F.lit(False))
    hits = records(spark, root, table, ["ts"], where=cond)
    total = hits.select(F.count(F.lit(1))).scalar()
    ranked = newest_page(hits, hits, page, SEARCH_PAGE)
    return ranked.select("record_id", "position", total.alias("total"))


def search_highlight(spark: SparkSession, root: str, term: str = "admin") -> DataFrame:
    """Every shown access cell with each hit of the term wrapped in <mark>."""
    if not term:
        raise ValueError("term must not be empty")
    df = records(spark, root, "access", SHOWN["access"])
    pattern = "(?iu)" + term
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.regexp_replace(cell_text(c), pattern, "<mark>$0</mark>").alias("marked"))
        for c in SHOWN["access"]
    ])
    return df.select("record_id", F.explode(cells).alias("c")).select("record_id", "c.column", "c.marked")


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements for the default parameters, used by tests.


def _cell_sql(name: str) -> str:
    return "strftime(ts, '%Y-%m-%d %H:%M:%S')" if name == "ts" else f"CAST({name} AS VARCHAR)"


def _term_sql(table: str, term: str) -> str:
    return "(" + " OR ".join(f"coalesce(contains(lower({_cell_sql(c)}), '{term.lower()}'), false)"
                             for c in SHOWN[table]) + ")"


SEARCH_BASIC_SQL = f"SELECT DISTINCT record_id FROM access_records WHERE {_term_sql('access', 'admin')}"
SEARCH_BOOL_SQL = (f"SELECT DISTINCT record_id FROM access_records WHERE {_term_sql('access', 'get')} "
                   f"AND {_term_sql('access', 'admin')}")
SEARCH_DATES_SQL = (f"SELECT DISTINCT record_id FROM access_records WHERE {_term_sql('access', 'get')} "
                    "AND ts >= TIMESTAMP '2026-04-01 00:00:00' AND ts <= TIMESTAMP '2026-04-30 23:59:59'")
SEARCH_FIELD_SQL = (
    "SELECT record_id, position, total FROM (SELECT record_id, row_number() OVER "
    "(ORDER BY ts DESC NULLS LAST, record_id DESC) AS position, count(*) OVER () AS total FROM "
    "(SELECT DISTINCT record_id, ts FROM access_records WHERE CAST(path AS VARCHAR) ILIKE '%login%')) "
    "WHERE position <= 50"
)
SEARCH_HIGHLIGHT_SQL = " UNION ALL ".join(
    f"SELECT record_id, '{c}' AS column, regexp_replace({_cell_sql(c)}, '(?i)admin', '<mark>\\0</mark>', 'g') "
    f"AS marked FROM (SELECT DISTINCT record_id, {c if c != 'ts' else 'ts'} FROM access_records)"
    for c in SHOWN["access"])

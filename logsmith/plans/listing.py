"""Paged listing, table counts and the landing-page report choice.

A page ranks only the records of the minutes that it overlaps, found from
counts per minute, so no page of a huge table needs a global sort.  Counts
de-duplicate records; emptiness checks need no count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.operators.ordering import newest_page
from logsmith.plans.bundles import SPECS
from logsmith.sources.tables import RECORD_COLUMNS, record_table, records

KINDS = ["access", "error", "ftp", "transfer"]
# Columns shown by the newest-first page of each table.
PAGE_COLUMNS = {
    "access": ["record_id", "ts", "ip", "method", "path", "status", "bytes_sent"],
    "error": ["record_id", "ts", "level", "message", "client"],
    "ftp": ["record_id", "ts", "username", "action", "details"],
    "transfer": ["record_id", "ts", "username", "size_bytes", "direction"],
}
LISTING_PAGE, SEARCH_PAGE, JSON_PAGE = 10, 50, 100


def table_page(spark: SparkSession, root: str, kind: str, page: int = 1, size: int = LISTING_PAGE,
               columns: list[str] | None = None) -> DataFrame:
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    cols = columns or PAGE_COLUMNS[kind]
    keys, rows = records(spark, root, kind, ["ts"]), record_table(spark, root, kind).select(*cols)
    return newest_page(keys, rows, page, size).select("position", *cols)


def page_access(spark: SparkSession, root: str, page: int = 1, size: int = LISTING_PAGE) -> DataFrame:
    """One page of access records, newest first."""
    return table_page(spark, root, "access", page, size)


def page_error(spark: SparkSession, root: str, page: int = 1, size: int = LISTING_PAGE) -> DataFrame:
    """One page of error records, newest first."""
    return table_page(spark, root, "error", page, size)


def page_ftp(spark: SparkSession, root: str, page: int = 1, size: int = LISTING_PAGE) -> DataFrame:
    """One page of FTP records, newest first."""
    return table_page(spark, root, "ftp", page, size)


def page_xfer(spark: SparkSession, root: str, page: int = 1, size: int = LISTING_PAGE) -> DataFrame:
    """One page of transfer records, newest first."""
    return table_page(spark, root, "transfer", page, size)


def _ts_text(c: Column) -> Column:
    """Timestamp text, with the fraction only when there is one."""
    whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(frac)


def json_page(spark: SparkSession, root: str, table: str = "access", page: int = 1) -> DataFrame:
    """One page of 100 records of a table, each as one JSON object."""
    cols = RECORD_COLUMNS[table]
    rows = table_page(spark, root, table, page, JSON_PAGE, cols)
    fields = [(_ts_text(F.col(c)) if c in ("ts", "ingested_at") else F.col(c)).alias(c) for c in cols]
    return rows.select("position", F.to_json(F.struct(*fields)).alias("doc"))


def _count_rows(spark: SparkSession, root: str) -> DataFrame:
    parts = [records(spark, root, k, []).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(k).alias("table_name"), F.lit(i).alias("_ord"), "n")
             for i, k in enumerate(KINDS)]
    return reduce(DataFrame.unionByName, parts)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records in each of the four stored tables."""
    return _count_rows(spark, root).select("table_name", "n")


def page_info(spark: SparkSession, root: str) -> DataFrame:
    """Page count per table for the listing, search and JSON page sizes."""
    sizes = F.explode(F.array(*[F.lit(s) for s in (LISTING_PAGE, SEARCH_PAGE, JSON_PAGE)]))
    c = _count_rows(spark, root).select("table_name", F.col("n").alias("total"), sizes.alias("page_size"))
    pages = F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("total") / F.col("page_size")).cast("bigint"))
    return c.select("table_name", F.col("page_size").cast("int"), "total", pages.alias("pages"))


def first_nonempty(spark: SparkSession, root: str) -> str | None:
    """First table (access, error, ftp, transfer) holding any row.

    Emptiness does not depend on copies, so this reads at most one row per
    table instead of counting.
    """
    for kind in KINDS:
        if not record_table(spark, root, kind).select("record_id").isEmpty():
            return kind
    return None


def active_table(spark: SparkSession, root: str) -> DataFrame:
    """First stored table that holds any record, with its record count."""
    kind = first_nonempty(spark, root)
    if kind is None:
        return spark.createDataFrame([(None, 0)], "table_name string, n bigint")
    return records(spark, root, kind, []).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(kind).alias("table_name"), "n")


# Label-count panels of the unfiltered automatic report, per table.
AUTO_PANELS = {
    "access": ["acc_methods", "acc_status", "acc_top_paths", "acc_top_referers", "acc_top_agents",
               "acc_top_ips", "acc_sizes", "acc_by_day"],
    "error": ["err_levels", "err_by_day", "err_top_messages", "err_top_files", "err_top_clients"],
    "ftp": ["ftp_actions", "ftp_by_day", "ftp_top_users", "ftp_top_ips", "ftp_top_files"],
    "transfer": ["xfer_directions", "xfer_by_day", "xfer_services", "xfer_auth", "xfer_top_users",
                 "xfer_top_hosts", "xfer_sizes"],
}
_BY_DAY = {"access": "acc_by_day", "error": "err_by_day", "ftp": "ftp_by_day", "transfer": "xfer_by_day"}


def auto_report(spark: SparkSession, root: str) -> DataFrame:
    """Unfiltered label-count panels of the first non-empty table."""
    from logsmith.plans.bundles import build_bundle

    kind = first_nonempty(spark, root)
    schema = "table_name string, panel string, label string, n bigint, rank int"
    if kind is None:
        return spark.createDataFrame([], schema)
    spec = SPECS[kind]
    bundle = build_bundle(records(spark, root, kind, spec.columns), spec, "all")
    keep = AUTO_PANELS[kind]
    panels = (bundle.filter(F.col("panel").isin(*keep))
              .select(F.lit(kind).alias("table_name"), "panel", "label", "n", "rank"))
    # The daily panel is the 'all' histogram under its own name, unranked.
    daily = (bundle.filter(F.col("panel") == spec.hist)
             .select(F.lit(kind).alias("table_name"), F.lit(_BY_DAY[kind]).alias("panel"), "label", "n",
                     F.lit(None).cast("int").alias("rank")))
    return panels.unionByName(daily)


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements for the default parameters, used by tests.

_TABLE_SQL = {"access": "access_records", "error": "error_records", "ftp": "ftp_records",
              "transfer": "transfer_records"}


def _page_sql(kind: str, size: int = LISTING_PAGE) -> str:
    cols = ", ".join(PAGE_COLUMNS[kind])
    return (f"SELECT position, {cols} FROM (SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, "
            f"record_id DESC) AS position, {cols} FROM (SELECT DISTINCT {cols} FROM {_TABLE_SQL[kind]})) "
            f"WHERE position <= {size}")


PAGE_ACCESS_SQL = _page_sql("access")
PAGE_ERROR_SQL = _page_sql("error")
PAGE_FTP_SQL = _page_sql("ftp")
PAGE_XFER_SQL = _page_sql("transfer")
_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS table_name, {i} AS ord, (SELECT count(DISTINCT record_id) FROM {t})::BIGINT AS n"
    for i, (k, t) in enumerate(_TABLE_SQL.items()))
TABLE_COUNTS_SQL = f"SELECT table_name, n FROM ({_COUNTS_SQL})"
PAGE_INFO_SQL = (
    "SELECT table_name, page_size::INTEGER AS page_size, n AS total, "
    "greatest(1, ceil(n / page_size))::BIGINT AS pages "
    f"FROM ({_COUNTS_SQL}), (SELECT unnest([10, 50, 100]) AS page_size)"
)
ACTIVE_TABLE_SQL = (
    f"SELECT table_name, n FROM ({_COUNTS_SQL}) WHERE n > 0 ORDER BY ord LIMIT 1"
)


def _auto_sql() -> str:
    from logsmith.plans import reports as R

    def part(panel, sql, label, rank="NULL::INTEGER"):
        return (f"SELECT 'access' AS table_name, '{panel}' AS panel, CAST({label} AS VARCHAR) AS label, n, "
                f"{rank} AS rank FROM ({sql})")

    parts = [
        part("acc_methods", R.ACC_METHODS_SQL, "method"), part("acc_status", R.ACC_STATUS_SQL, "status"),
        part("acc_top_paths", R.ACC_TOP_PATHS_SQL, "path", "rank"),
        part("acc_top_referers", R.ACC_TOP_REFERERS_SQL, "referer", "rank"),
        part("acc_top_agents", R.ACC_TOP_AGENTS_SQL, "user_agent", "rank"),
        part("acc_top_ips", R.ACC_TOP_IPS_SQL, "ip", "rank"),
        part("acc_sizes", R.ACC_SIZES_SQL, "size_range", "ordinal"),
        part("acc_by_day", R.ACC_BY_DAY_SQL, "strftime(day, '%Y-%m-%d')"),
    ]
    return " UNION ALL ".join(parts)


# The automatic report when the access table holds records (it comes first).
AUTO_REPORT_ACCESS_SQL = _auto_sql()


def _json_page_sql(kind: str = "access", page: int = 1) -> str:
    def text(c: str) -> str:
        return (f"CASE WHEN {c} IS NULL THEN NULL WHEN microsecond({c}) % 1000000 = 0 THEN "
                f"strftime({c}, '%Y-%m-%d %H:%M:%S') ELSE strftime({c}, '%Y-%m-%d %H:%M:%S.%f') END")

    fields = ", ".join(f"'{c}': {text(c) if c in ('ts', 'ingested_at') else c}" for c in RECORD_COLUMNS[kind])
    lo, hi = (page - 1) * JSON_PAGE, page * JSON_PAGE
    # Null members are dropped from the JSON text, as Spark's to_json does.
    return (
        f"SELECT position, regexp_replace(regexp_replace(to_json({{{fields}}})::VARCHAR, "
        "'\"[a-z_]+\":null,?', '', 'g'), ',}$', '}') AS doc FROM (SELECT row_number() OVER "
        f"(ORDER BY ts DESC NULLS LAST, record_id DESC) AS position, * FROM (SELECT DISTINCT * FROM "
        f"{_TABLE_SQL[kind]})) WHERE position > {lo} AND position <= {hi}"
    )


JSON_PAGE_SQL = _json_page_sql()

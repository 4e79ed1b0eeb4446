"""All report panels of one stored table under one filter, in one pass.

The filtered, de-duplicated records are turned into ``(panel, label, key)``
pairs with one ``explode`` (an in-memory expansion by the number of panels)
and counted by a single hash aggregate: each task pre-aggregates its pairs,
so the shuffle carries one row per task and distinct label, whatever the
skew of the data.  Totals, statistics and login counts come from one global
aggregate over the same records.  Per-panel denominators for shares are at
most one row per panel and are broadcast by that bound.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsmith.operators import panels as P
from logsmith.plans import reports as _R
from logsmith.plans.filters import report_condition
from logsmith.sources.tables import records

OUTPUT = ["panel", "label", "n", "rank", "share", "value"]


@dataclass
class BundleSpec:
    total: str
    hist: str
    shares: dict[str, str] = field(default_factory=dict)
    counts: dict[str, str] = field(default_factory=dict)
    # panel -> (label expression builder, skip NULL/'' labels)
    tops: dict[str, tuple] = field(default_factory=dict)
    # panel -> (value column, edges, labels)
    sizes: dict[str, tuple] = field(default_factory=dict)
    # (panel, label, aggregate) rows reported as values
    stats: list = field(default_factory=list)
    # (panel, label, aggregate) rows reported as counts
    stat_counts: list = field(default_factory=list)
    columns: list[str] = field(default_factory=list)


def _col(name: str):
    return lambda: F.col(name)


def _login(prefix: str) -> Column:
    login = F.col("action").isin("LOGIN", "LOGIN_FAILED")
    return F.count_if(login & F.lower(F.col("details")).startswith(prefix))


def _in_dir(direction: str) -> Column:
    return F.sum(F.when(F.col("direction") == direction, F.col("size_bytes")).otherwise(0))


SPECS = {
    "access": BundleSpec(
        total="acc_total", hist="hist_access",
        shares={"acc_methods": "method"},
        counts={"acc_status": "status"},
        tops={"acc_top_paths": (_col("path"), False), "acc_top_referers": (_col("referer"), True),
              "acc_top_agents": (_col("user_agent"), False), "acc_top_ips": (_col("ip"), False)},
        sizes={"acc_sizes": ("bytes_sent", P.ACCESS_SIZE_EDGES, P.ACCESS_SIZE_LABELS)},
        stats=[("acc_time_stats", "avg_time", lambda: F.avg("response_time")),
               ("acc_time_stats", "max_time", lambda: F.max("response_time")),
               ("acc_time_stats", "min_time", lambda: F.min("response_time"))],
        columns=["ts", "method", "status", "path", "referer", "user_agent", "ip", "bytes_sent",
                 "response_time"],
    ),
    "error": BundleSpec(
        total="err_total", hist="hist_error",
        shares={"err_levels": "level"},
        tops={"err_top_messages": (lambda: F.substring("message", 1, 100), False),
              "err_top_files": (_col("source_file"), True),
              "err_top_clients": (_col("client"), True)},
        columns=["ts", "level", "message", "source_file", "client"],
    ),
    "ftp": BundleSpec(
        total="ftp_total", hist="hist_ftp",
        shares={"ftp_actions": "action"},
        tops={"ftp_top_users": (_col("username"), False), "ftp_top_ips": (_col("ip"), False),
              "ftp_top_files": (_col("file_path"), True)},
        stat_counts=[("ftp_logins", "successful", lambda: _login("ok")),
                     ("ftp_logins", "failed", lambda: _login("fail"))],
        columns=["ts", "action", "username", "ip", "file_path", "details"],
    ),
    "transfer": BundleSpec(
        total="xfer_total", hist="hist_xfer",
        shares={"xfer_directions": "direction", "xfer_services": "service",
                "xfer_auth": "auth_method"},
        tops={"xfer_top_users": (_col("username"), False),
              "xfer_top_hosts": (_col("remote_host"), False)},
        sizes={"xfer_sizes": ("size_bytes", P.TRANSFER_SIZE_EDGES, P.TRANSFER_SIZE_LABELS)},
        stats=[("xfer_volume", "upload_bytes", lambda: _in_dir("IN")),
               ("xfer_volume", "download_bytes", lambda: _in_dir("OUT")),
               ("xfer_volume", "total_bytes", lambda: F.sum("size_bytes")),
               ("xfer_duration", "avg_duration", lambda: F.avg("duration_s")),
               ("xfer_duration", "max_duration", lambda: F.max("duration_s")),
               ("xfer_duration", "min_duration", lambda: F.min("duration_s"))],
        columns=["ts", "direction", "service", "auth_method", "username", "remote_host",
                 "size_bytes", "duration_s"],
    ),
}


# Kinds of panel; carried as numbers, so that the count over all pairs stays a hash aggregate.
KINDS = ["share", "plain", "top", "hist"]


def _pair(kind: str, panel: Column, label: Column, key: Column | None = None) -> Column:
    return F.struct(panel.alias("panel"), label.cast("string").alias("label"),
                    (key if key is not None else F.lit(None)).cast("bigint").alias("key"),
                    F.lit(KINDS.index(kind)).alias("kind"))


def _hist_key(mode: str) -> Column:
    key = P.time_key(mode)
    if (mode or "all").lower() in ("day", "month"):
        return key
    return F.unix_date(key)


def _hist_label(mode: str, key: Column) -> Column:
    if (mode or "all").lower() in ("day", "month"):
        return key.cast("string")
    return F.date_format(F.date_from_unix_date(key.cast("int")), "yyyy-MM-dd")


def label_counts(base: DataFrame, spec: BundleSpec, mode: str) -> DataFrame:
    """``(panel, label, key, n)`` for every label-count panel in one aggregate."""
    pairs = []
    for panel, col in spec.shares.items():
        pairs.append(_pair("share", F.lit(panel), F.col(col)))
    for panel, col in spec.counts.items():
        pairs.append(_pair("plain", F.lit(panel), F.col(col)))
    for panel, (build, skip_empty) in spec.tops.items():
        label = build()
        keep = F.lit(panel) if not skip_empty else F.when(label.isNotNull() & (label != ""), F.lit(panel))
        pairs.append(_pair("top", keep, label))
    for panel, (value, edges, labels) in spec.sizes.items():
        label, ordinal = P.bucket_expr(value, edges, labels)
        pairs.append(_pair("share", F.lit(panel), label, ordinal))
    pairs.append(_pair("hist", F.lit(spec.hist), F.lit(None), _hist_key(mode)))
    exploded = (base.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
                .filter(F.col("panel").isNotNull()))
    # The panel kind is carried as an aggregate value (constant per panel):
    # branches that filter on it cannot push that filter below the
    # aggregate, so they all share one aggregate shuffle.
    return exploded.groupBy("panel", "label", "key").agg(
        F.count(F.lit(1)).alias("n"), F.max("kind").alias("kind"))


def build_bundle(base: DataFrame, spec: BundleSpec, mode: str = "all") -> DataFrame:
    """All panels of ``spec`` over ``base`` (filtered, de-duplicated records)."""
    counts = label_counts(base, spec, mode)
    null_d, null_i = F.lit(None).cast("double"), F.lit(None).cast("int")

    # Top-k panels: rank within panel, k best only.
    top_order = Window.partitionBy("panel").orderBy(F.col("n").desc(), F.col("label").asc_nulls_last())
    tops = (counts.filter(F.col("kind") == KINDS.index("top"))
            .withColumn("rank", F.row_number().over(top_order))
            .filter(F.col("rank") <= P.TOP_K)
            .select("panel", "label", "n", F.col("rank").cast("int"), null_d.alias("share"),
                    null_d.alias("value")))

    # Time histogram: buckets ascending, NULL last.
    hist_order = Window.partitionBy("panel").orderBy(F.col("key").asc_nulls_last())
    hist = (counts.filter(F.col("kind") == KINDS.index("hist"))
            .select("panel", _hist_label(mode, F.col("key")).alias("label"), "n",
                    F.row_number().over(hist_order).cast("int").alias("rank"),
                    null_d.alias("share"), null_d.alias("value")))

    # Panels with shares (and size buckets, ranked by ordinal).
    shared = counts.filter(F.col("kind") == KINDS.index("share"))
    denominators = shared.groupBy("panel").agg(F.sum("n").alias("_den"))
    shares = (shared.join(F.broadcast(denominators), "panel")
              .select("panel", "label", "n", F.col("key").cast("int").alias("rank"),
                      (F.lit(100.0) * F.col("n") / F.col("_den")).alias("share"),
                      null_d.alias("value")))

    plain = (counts.filter(F.col("kind") == KINDS.index("plain"))
             .select("panel", "label", "n", null_i.alias("rank"), null_d.alias("share"),
                     null_d.alias("value")))

    # One global aggregate: total, statistics, login counts.
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [build().cast("double").alias(f"_v{i}") for i, (_, _, build) in enumerate(spec.stats)]
    aggs += [build().cast("bigint").alias(f"_c{i}") for i, (_, _, build) in enumerate(spec.stat_counts)]
    glob = base.agg(*aggs)
    rows = [F.struct(F.lit(spec.total).alias("panel"), F.lit(None).cast("string").alias("label"),
                     F.col("_total").alias("n"), null_d.alias("value"))]
    rows += [F.struct(F.lit(p).alias("panel"), F.lit(lbl).alias("label"),
                      F.lit(None).cast("bigint").alias("n"), F.col(f"_v{i}").alias("value"))
             for i, (p, lbl, _) in enumerate(spec.stats)]
    rows += [F.struct(F.lit(p).alias("panel"), F.lit(lbl).alias("label"),
                      F.col(f"_c{i}").alias("n"), null_d.alias("value"))
             for i, (p, lbl, _) in enumerate(spec.stat_counts)]
    scalars = (glob.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
               .select("panel", "label", "n", null_i.alias("rank"), null_d.alias("share"), "value"))

    return tops.unionByName(hist).unionByName(shares).unionByName(plain).unionByName(scalars)


def report_bundle(spark: SparkSession, root: str, kind: str, text: str = "", mode: str = "all",
                  start=None, end=None, as_of=None) -> DataFrame:
    """Every report panel of one table under one text filter and window."""
    spec = SPECS[kind]
    cond = report_condition(kind, text, mode, start, end, as_of, month_scope="year")
    base = records(spark, root, kind, spec.columns, where=cond)
    return build_bundle(base, spec, mode)


def report_bundle_access(spark: SparkSession, root: str, text: str = "", mode: str = "all",
                         start=None, end=None, as_of=None) -> DataFrame:
    """All access report panels under one filter."""
    return report_bundle(spark, root, "access", text, mode, start, end, as_of)


def report_bundle_error(spark: SparkSession, root: str, text: str = "", mode: str = "all",
                        start=None, end=None, as_of=None) -> DataFrame:
    """All error report panels under one filter."""
    return report_bundle(spark, root, "error", text, mode, start, end, as_of)


def report_bundle_ftp(spark: SparkSession, root: str, text: str = "", mode: str = "all",
                      start=None, end=None, as_of=None) -> DataFrame:
    """All FTP report panels under one filter."""
    return report_bundle(spark, root, "ftp", text, mode, start, end, as_of)


def report_bundle_xfer(spark: SparkSession, root: str, text: str = "", mode: str = "all",
                       start=None, end=None, as_of=None) -> DataFrame:
    """All transfer report panels under one filter."""
    return report_bundle(spark, root, "transfer", text, mode, start, end, as_of)


# ---------------------------------------------------------------- reference SQL
# The bundles for text '' and window 'all' are the single-panel statements
# put side by side; built here from those independent DuckDB statements.


def _bundle_sql(parts: list[str]) -> str:
    body = " UNION ALL ".join(f"({p})" for p in parts)
    return f"SELECT * FROM ({body}) AS t(panel, label, n, rank, share, value)"


def _as_count(panel: str, sql: str, label: str) -> str:
    return (f"SELECT '{panel}' AS panel, CAST({label} AS VARCHAR) AS label, n, NULL::INTEGER AS rank, "
            f"NULL::DOUBLE AS share, NULL::DOUBLE AS value FROM ({sql})")


def _as_share(panel: str, sql: str, label: str) -> str:
    return (f"SELECT '{panel}', CAST({label} AS VARCHAR), n, NULL::INTEGER, share, NULL::DOUBLE FROM ({sql})")


def _as_top(panel: str, sql: str, label: str) -> str:
    return f"SELECT '{panel}', CAST({label} AS VARCHAR), n, rank, NULL::DOUBLE, NULL::DOUBLE FROM ({sql})"


def _as_sizes(panel: str, sql: str) -> str:
    return f"SELECT '{panel}', size_range, n, ordinal, share, NULL::DOUBLE FROM ({sql})"


def _as_hist(panel: str, sql: str) -> str:
    return f"SELECT '{panel}', bucket, n, ord, NULL::DOUBLE, NULL::DOUBLE FROM ({sql})"


def _as_total(panel: str, sql: str) -> str:
    return f"SELECT '{panel}', NULL::VARCHAR, n, NULL::INTEGER, NULL::DOUBLE, NULL::DOUBLE FROM ({sql})"


def _as_values(panel: str, sql: str, names: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{panel}', '{n}', NULL::BIGINT, NULL::INTEGER, NULL::DOUBLE, CAST({n} AS DOUBLE) FROM ({sql})"
        for n in names)


def _as_counts(panel: str, sql: str, names: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{panel}', '{n}', {n}, NULL::INTEGER, NULL::DOUBLE, NULL::DOUBLE FROM ({sql})" for n in names)


REPORT_BUNDLE_ACCESS_SQL = _bundle_sql([
    _as_total("acc_total", _R.ACC_TOTAL_SQL), _as_share("acc_methods", _R.ACC_METHODS_SQL, "method"),
    _as_count("acc_status", _R.ACC_STATUS_SQL, "status"),
    _as_top("acc_top_paths", _R.ACC_TOP_PATHS_SQL, "path"),
    _as_top("acc_top_referers", _R.ACC_TOP_REFERERS_SQL, "referer"),
    _as_top("acc_top_agents", _R.ACC_TOP_AGENTS_SQL, "user_agent"),
    _as_top("acc_top_ips", _R.ACC_TOP_IPS_SQL, "ip"), _as_sizes("acc_sizes", _R.ACC_SIZES_SQL),
    _as_hist("hist_access", _R.HIST_ACCESS_SQL),
    _as_values("acc_time_stats", _R.ACC_TIME_STATS_SQL, ["avg_time", "max_time", "min_time"]),
])
REPORT_BUNDLE_ERROR_SQL = _bundle_sql([
    _as_total("err_total", _R.ERR_TOTAL_SQL), _as_share("err_levels", _R.ERR_LEVELS_SQL, "level"),
    _as_top("err_top_messages", _R.ERR_TOP_MESSAGES_SQL, "message_head"),
    _as_top("err_top_files", _R.ERR_TOP_FILES_SQL, "source_file"),
    _as_top("err_top_clients", _R.ERR_TOP_CLIENTS_SQL, "client"), _as_hist("hist_error", _R.HIST_ERROR_SQL),
])
REPORT_BUNDLE_FTP_SQL = _bundle_sql([
    _as_total("ftp_total", _R.FTP_TOTAL_SQL), _as_share("ftp_actions", _R.FTP_ACTIONS_SQL, "action"),
    _as_top("ftp_top_users", _R.FTP_TOP_USERS_SQL, "username"), _as_top("ftp_top_ips", _R.FTP_TOP_IPS_SQL, "ip"),
    _as_top("ftp_top_files", _R.FTP_TOP_FILES_SQL, "file_path"), _as_hist("hist_ftp", _R.HIST_FTP_SQL),
    _as_counts("ftp_logins", _R.FTP_LOGINS_SQL, ["successful", "failed"]),
])
REPORT_BUNDLE_XFER_SQL = _bundle_sql([
    _as_total("xfer_total", _R.XFER_TOTAL_SQL),
    _as_share("xfer_directions", _R.XFER_DIRECTIONS_SQL, "direction"),
    _as_share("xfer_services", _R.XFER_SERVICES_SQL, "service"),
    _as_share("xfer_auth", _R.XFER_AUTH_SQL, "auth_method"),
    _as_top("xfer_top_users", _R.XFER_TOP_USERS_SQL, "username"),
    _as_top("xfer_top_hosts", _R.XFER_TOP_HOSTS_SQL, "remote_host"), _as_sizes("xfer_sizes", _R.XFER_SIZES_SQL),
    _as_hist("hist_xfer", _R.HIST_XFER_SQL),
    _as_values("xfer_volume", _R.XFER_VOLUME_SQL, ["upload_bytes", "download_bytes", "total_bytes"]),
    _as_values("xfer_duration", _R.XFER_DURATION_SQL, ["avg_duration", "max_duration", "min_duration"]),
])
EXPORT_PANELS_SQL = f"SELECT panel, label, n, value FROM ({REPORT_BUNDLE_ACCESS_SQL})"

"""Parse queries over the raw line tables.

Every line is cleaned first (U+FFFD dropped, white space stripped, empty
lines left out) and each ``(file_id, line_offset)`` is read once.  Stateless
parsers de-duplicate with one hash shuffle; the vsftpd parser removes copies
inside its per-block ordering pass instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.operators import access as A
from logsmith.operators import errorlog as E
from logsmith.operators import vsftpd as V
from logsmith.operators import xferlog as X
from logsmith.operators.lines import cleaned, number_lines
from logsmith.sources.tables import LINE_TABLES, lines, read_table
from logsmith.functions.text import WS as _WS
from logsmith.functions.timestamps import parse_error_time


def clean_lines(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Cleaned, non-empty lines of one line table, each line once."""
    return cleaned(lines(spark, root, kind))


def raw_clean_lines(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Cleaned, non-empty lines; copies kept (removed by ordered passes)."""
    df = read_table(spark, root, LINE_TABLES[kind]).select("file_id", "line_offset", "line")
    return cleaned(df)


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines as every parser sees them, with their position in the file.

    The per-block ordering pass drops copies itself, so the raw union goes
    straight into it: one shuffle of the lines, not two.
    """
    from functools import reduce

    parts = [read_table(spark, root, t).select("file_id", "line_offset", "line") for t in LINE_TABLES.values()]
    raw = reduce(DataFrame.unionByName, parts)
    return number_lines(cleaned(raw)).select("file_id", "line_offset", "line", "seq")


# ---------------------------------------------------------------- access


def parse_access(spark: SparkSession, root: str) -> DataFrame:
    """Access lines to request rows (pattern and loose readings)."""
    return A.parse_access_lines(clean_lines(spark, root, "access")).select(*A.OUTPUT)


def parse_access_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Loose reading of access lines that miss the combined-log pattern."""
    return A.parse_loose(clean_lines(spark, root, "access")).select(*A.OUTPUT)


def ts_access(spark: SparkSession, root: str) -> DataFrame:
    """Request time of access lines matching the pattern."""
    return A.access_times(clean_lines(spark, root, "access"))


# ---------------------------------------------------------------- error


def parse_error(spark: SparkSession, root: str) -> DataFrame:
    """Error lines to error rows; lines missing the pattern are read loosely."""
    return E.parse_error_lines(clean_lines(spark, root, "error")).select(*E.OUTPUT)


def parse_error_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Loose reading of error lines that miss the bracketed pattern."""
    return E.parse_loose(clean_lines(spark, root, "error")).select(*E.OUTPUT)


def error_file_line(spark: SparkSession, root: str) -> DataFrame:
    """Source file and line cited in the message of matching error lines."""
    m = E.matching(clean_lines(spark, root, "error"))
    src, num = E.file_and_line(F.col("_msg"))
    return m.select("file_id", "line_offset", src.alias("source_file"), num.alias("source_line"))


def error_code(spark: SparkSession, root: str) -> DataFrame:
    """First 'AH<digits>' code of each error line ('' on loose lines)."""
    return parse_error(spark, root).select("file_id", "line_offset", "error_code")


def error_client(spark: SparkSession, root: str) -> DataFrame:
    """Client address and tag-free message of matching error lines."""
    m = E.matching(clean_lines(spark, root, "error"))
    client = E.client_of(F.col("_msg"))
    return m.select(
        "file_id", "line_offset", F.coalesce(client, F.lit("")).alias("client"),
        F.when(client.isNotNull(), E.without_client_tags(F.col("_msg"))).otherwise(F.col("_msg")).alias("message"),
    )


def ts_error(spark: SparkSession, root: str) -> DataFrame:
    """Event time of matching error lines from four accepted layouts."""
    m = E.matching(clean_lines(spark, root, "error"))
    return (m.select("file_id", "line_offset", parse_error_time(F.col("_date")).alias("ts"))
            .withColumn("ts_ok", F.col("ts").isNotNull()))


# ---------------------------------------------------------------- vsftpd


def parse_ftp(spark: SparkSession, root: str) -> DataFrame:
    """vsftpd lines to FTP event rows, user and address carried per file."""
    return V.parse_vsftpd_lines(raw_clean_lines(spark, root, "ftp")).select(*V.OUTPUT)


def ftp_sessionize(spark: SparkSession, root: str) -> DataFrame:
    """Session user and client address carried down each vsftpd file."""
    return parse_ftp(spark, root).select("file_id", "line_offset", "username", "ip")


def ftp_action(spark: SparkSession, root: str) -> DataFrame:
    """Action of each vsftpd line from the ordered marker list."""
    df = clean_lines(spark, root, "ftp")
    return df.select("file_id", "line_offset", V.action_of(V.marker_index(F.col("line"))).alias("action"))


def ftp_file(spark: SparkSession, root: str) -> DataFrame:
    """File argument of vsftpd command and transfer lines."""
    df = clean_lines(spark, root, "ftp")
    line = F.col("line")
    return df.select("file_id", "line_offset", V.file_of(line, V.marker_index(line)).alias("file_path"))


def ftp_details(spark: SparkSession, root: str) -> DataFrame:
    """Detail text of vsftpd lines without pid and carried-user tags."""
    return parse_ftp(spark, root).select("file_id", "line_offset", "details")


def ts_ftp(spark: SparkSession, root: str) -> DataFrame:
    """Event time of vsftpd lines (text before '[pid')."""
    df = clean_lines(spark, root, "ftp")
    return (df.select("file_id", "line_offset", V.event_time(F.col("line")).alias("ts"))
            .withColumn("ts_ok", F.col("ts").isNotNull()))


# ---------------------------------------------------------------- xferlog


def parse_xfer(spark: SparkSession, root: str) -> DataFrame:
    """xferlog lines to transfer rows (three readings in order)."""
    return X.parse_xfer_lines(clean_lines(spark, root, "transfer")).select(*X.OUTPUT)


def parse_xfer_alt(spark: SparkSession, root: str) -> DataFrame:
    """Second xferlog layout with a separate remote address."""
    return X.parse_layout2(clean_lines(spark, root, "transfer")).select(*X.OUTPUT)


def parse_xfer_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Positional reading of xferlog lines that fit neither layout."""
    return X.parse_tokens(clean_lines(spark, root, "transfer")).select(*X.OUTPUT)


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements, used by tests.

_CLEAN_SQL = f"regexp_replace(replace(line, '�', ''), '^{_WS}+|{_WS}+$', '', 'g')"


def _clean_lines_sql(tables: list[str]) -> str:
    union = " UNION ALL ".join(f"SELECT file_id, line_offset, line FROM {t}" for t in tables)
    return (f"(SELECT file_id, line_offset, {_CLEAN_SQL} AS line FROM (SELECT DISTINCT * FROM ({union})) "
            f"WHERE {_CLEAN_SQL} <> '')")


SCAN_LINES_SQL = (
    "SELECT file_id, line_offset, line, row_number() OVER (PARTITION BY file_id ORDER BY line_offset) AS seq "
    f"FROM {_clean_lines_sql(list(LINE_TABLES.values()))}"
)
_ACTION_CASE = "CASE " + " ".join(
    f"WHEN contains(line, '{m}') THEN '{a}'" for m, a in V.ACTION_MARKERS) + " ELSE 'unknown' END"
FTP_ACTION_SQL = f"SELECT file_id, line_offset, {_ACTION_CASE} AS action FROM {_clean_lines_sql(['vsftpd_lines'])}"
_TAGS = "list_filter(regexp_extract_all(line, '\\[([^\\]]+)\\]', 1), lambda x: NOT starts_with(x, 'pid'))"
_AFTER_USER = f"regexp_extract(substr(line, strpos(line, 'USER ') + 5), '^{_WS}*([^{_WS[1:-1]}]+)', 1)"
FTP_SESSIONIZE_SQL = (
    "WITH c AS (SELECT * FROM " + _clean_lines_sql(["vsftpd_lines"]) + "), "
    f"n AS (SELECT file_id, line_offset, CASE WHEN len({_TAGS}) > 0 THEN {_TAGS}[1] "
    f"WHEN contains(line, 'USER ') THEN {_AFTER_USER} ELSE 'anonymous' END AS name, "
    "regexp_extract(line, 'Client \"([^\"]+)\"', 1) AS client FROM c) "
    "SELECT file_id, line_offset, coalesce(last_value(CASE WHEN name <> 'anonymous' THEN name END IGNORE NULLS) "
    "OVER w, 'anonymous') AS username, coalesce(last_value(nullif(client, '') IGNORE NULLS) OVER w, '') AS ip "
    "FROM n WINDOW w AS (PARTITION BY file_id ORDER BY line_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)

_MONTHS_SQL = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_ACCESS_GROUPS = ", ".join(f"'g{i}'" for i in range(1, 13))


def _ts_sql(y: str, mo: str, d: str, h: str, mi: str, s: str, frac: str | None = None) -> str:
    base = (f"try_strptime({y} || '-' || {mo} || '-' || {d} || ' ' || {h} || ':' || {mi} || ':' || {s}, "
            "'%Y-%m-%d %H:%M:%S')")
    if frac is None:
        return base
    return f"({base} + to_microseconds(coalesce(TRY_CAST(rpad({frac}, 6, '0') AS BIGINT), 0)))"


_SLASH_SQL = ("^(?i)([0-9]{1,2})/(" + "|".join(["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep",
                                                 "oct", "nov", "dec"]) + ")/([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")


def _access_ts_sql(date: str, time: str) -> str:
    text = f"({date} || ':' || {time})"
    g = f"regexp_extract({text}, '{_SLASH_SQL}', ['d','mo','y','h','mi','s'])"
    strict = (f"CASE WHEN regexp_matches({text}, '{_SLASH_SQL}') THEN "
              + _ts_sql(f"{g}.y", f"list_position({_MONTHS_SQL}, lower({g}.mo))", f"{g}.d", f"{g}.h", f"{g}.mi",
                        f"{g}.s") + " END")
    loose_pat = "^([0-9]+)/([^/]*)/([0-9]+)$"
    lg = f"regexp_extract({date}, '{loose_pat}', ['d','mo','y'])"
    hms = f"string_split({time}, ':')"
    exact = "list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], " + lg + ".mo)"
    loose = (f"CASE WHEN regexp_matches({date}, '{loose_pat}') AND len({hms}) = 3 THEN "
             + _ts_sql(f"lpad(CAST(TRY_CAST({lg}.y AS INTEGER) AS VARCHAR), 4, '0')", f"coalesce({exact}, 1)",
                       f"CAST(TRY_CAST({lg}.d AS INTEGER) AS VARCHAR)",
                       f"CAST(TRY_CAST({hms}[1] AS INTEGER) AS VARCHAR)",
                       f"CAST(TRY_CAST({hms}[2] AS INTEGER) AS VARCHAR)",
                       f"CAST(TRY_CAST({hms}[3] AS INTEGER) AS VARCHAR)") + " END")
    return f"coalesce({strict}, {loose})"


_ACCESS_MATCH = (
    "WITH c AS (SELECT * FROM " + _clean_lines_sql(["access_lines"]) + "), "
    f"m AS (SELECT file_id, line_offset, line, regexp_matches(line, '^(?:{A.ACCESS_PATTERN})') AS hit, "
    f"regexp_extract(line, '^(?:{A.ACCESS_PATTERN})', [{_ACCESS_GROUPS}]) AS g, "
    f"regexp_split_to_array(line, '{_WS}+') AS t FROM c)"
)
_LOOSE_POS = ("list_min(list_filter([list_position(t, 'GET'), list_position(t, 'POST'), list_position(t, 'PUT'), "
              "list_position(t, 'DELETE'), list_position(t, 'HEAD')], lambda x: x IS NOT NULL))")
PARSE_ACCESS_SQL = (
    _ACCESS_MATCH + ", strict AS (SELECT file_id, line_offset, g.g1 AS ip, "
    + _access_ts_sql("g.g2", "g.g3") + " AS ts, g.g5 AS method, g.g6 AS path, g.g7 AS protocol, "
    "TRY_CAST(g.g8 AS INTEGER) AS status, CASE WHEN g.g9 = '-' THEN 0 ELSE TRY_CAST(g.g9 AS BIGINT) END AS bytes_sent, "
    "g.g10 AS referer, g.g11 AS user_agent, CASE WHEN g.g12 = '' THEN 0.0 ELSE TRY_CAST(g.g12 AS DOUBLE) END "
    "AS response_time, 'pattern' AS parse_path FROM m WHERE hit AND regexp_matches(g.g9, '^([0-9]+|-)$')), "
    f"loose AS (SELECT file_id, line_offset, t[1] AS ip, NULL::TIMESTAMP AS ts, {_LOOSE_POS} AS pos, "
    "coalesce(list_filter(t, lambda x: regexp_matches(x, '^[0-9]{3}$'))[1], '0') AS st, t FROM m "
    "WHERE NOT hit AND len(t) >= 10) "
    "SELECT * FROM strict UNION ALL SELECT file_id, line_offset, ip, ts, coalesce(t[pos], 'UNKNOWN'), "
    "coalesce(CASE WHEN pos IS NOT NULL THEN t[pos + 1] END, '/'), "
    "coalesce(CASE WHEN pos IS NOT NULL THEN t[pos + 2] END, 'HTTP/1.1'), TRY_CAST(st AS INTEGER), 0::BIGINT, '', '', "
    "0.0, 'fallback' FROM loose"
)
PARSE_ACCESS_FALLBACK_SQL = f"SELECT * FROM ({PARSE_ACCESS_SQL}) WHERE parse_path = 'fallback'"
TS_ACCESS_SQL = (
    _ACCESS_MATCH + ", r AS (SELECT file_id, line_offset, " + _access_ts_sql("g.g2", "g.g3")
    + " AS ts FROM m WHERE hit) SELECT file_id, line_offset, ts, ts IS NOT NULL AS ts_ok FROM r"
)

_ERROR_MATCH = (
    "WITH c AS (SELECT * FROM " + _clean_lines_sql(["error_lines"]) + "), "
    f"m AS (SELECT file_id, line_offset, regexp_extract(line, '^(?:{E.ERROR_PATTERN})', "
    "['d','mod','lvl','pid','tid','msg']) AS g FROM c "
    f"WHERE regexp_matches(line, '^(?:{E.ERROR_PATTERN})'))"
)
ERROR_CODE_SQL = (
    "WITH c AS (SELECT * FROM " + _clean_lines_sql(["error_lines"]) + ") "
    f"SELECT file_id, line_offset, CASE WHEN regexp_matches(line, '^(?:{E.ERROR_PATTERN})') THEN "
    f"regexp_extract(regexp_extract(line, '^(?:{E.ERROR_PATTERN})', 6), '{E.CODE_PATTERN}', 1) ELSE '' END "
    "AS error_code FROM c"
)
ERROR_CLIENT_SQL = (
    _ERROR_MATCH + " SELECT file_id, line_offset, CASE WHEN regexp_matches(g.msg, '\\[client ([^\\]]+)\\]') THEN "
    "split_part(regexp_extract(g.msg, '\\[client ([^\\]]+)\\]', 1), ':', 1) ELSE '' END AS client, "
    "CASE WHEN regexp_matches(g.msg, '\\[client ([^\\]]+)\\]') THEN regexp_replace(g.msg, "
    "'\\[client [^\\]]+\\] ', '', 'g') ELSE g.msg END AS message FROM m"
)
ERROR_FILE_LINE_SQL = (
    _ERROR_MATCH + f" SELECT file_id, line_offset, CASE WHEN regexp_matches(g.msg, '{E.FILE_LINE_PATTERN}') THEN "
    f"regexp_extract(g.msg, '{E.FILE_LINE_PATTERN}', 1) ELSE '' END AS source_file, "
    f"coalesce(CASE WHEN regexp_matches(g.msg, '{E.FILE_LINE_PATTERN}') THEN "
    f"TRY_CAST(regexp_extract(g.msg, '{E.FILE_LINE_PATTERN}', 2) AS INTEGER) END, 0) AS source_line FROM m"
)
_SYSLOG_SQL = ("^(?i)(?:mon|tue|wed|thu|fri|sat|sun)" + _WS + "+(" + "|".join(
    ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]) + ")" + _WS
    + "+([0-9]{1,2})" + _WS + "+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\\.[0-9]{1,6})?" + _WS + "+([0-9]{4})$")
_ISO_SQL = ("^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _WS
            + "+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\\.[0-9]{1,6})?$")


def _time_text_sql(text: str, fractions: bool) -> str:
    sg = f"regexp_extract({text}, '{_SYSLOG_SQL}', ['mo','d','h','mi','s','f','y'])"
    ig = f"regexp_extract({text}, '{_ISO_SQL}', ['y','mo','d','h','mi','s','f'])"
    sf = f"substr({sg}.f, 2)" if fractions else None
    isf = f"substr({ig}.f, 2)" if fractions else None
    syslog_ok = f"regexp_matches({text}, '{_SYSLOG_SQL}')" + ("" if fractions else f" AND {sg}.f = ''")
    iso_ok = f"regexp_matches({text}, '{_ISO_SQL}')" + ("" if fractions else f" AND {ig}.f = ''")
    syslog = (f"CASE WHEN {syslog_ok} THEN "
              + _ts_sql(f"{sg}.y", f"list_position({_MONTHS_SQL}, lower({sg}.mo))", f"{sg}.d", f"{sg}.h",
                        f"{sg}.mi", f"{sg}.s", sf) + " END")
    iso = (f"CASE WHEN {iso_ok} THEN "
           + _ts_sql(f"{ig}.y", f"{ig}.mo", f"{ig}.d", f"{ig}.h", f"{ig}.mi", f"{ig}.s", isf) + " END")
    return f"coalesce({syslog}, {iso})"


TS_ERROR_SQL = (
    _ERROR_MATCH + ", r AS (SELECT file_id, line_offset, CASE WHEN regexp_matches(g.d, '" + _WS + "') THEN "
    + _time_text_sql("g.d", True) + " END AS ts FROM m) SELECT file_id, line_offset, ts, ts IS NOT NULL AS ts_ok FROM r"
)
_SLASH_FTP_SQL = _SLASH_SQL
TS_FTP_SQL = (
    "WITH c AS (SELECT * FROM " + _clean_lines_sql(["vsftpd_lines"]) + "), "
    "b AS (SELECT file_id, line_offset, regexp_replace(CASE WHEN contains(line, '[pid') THEN "
    f"split_part(line, '[pid', 1) ELSE line END, '^{_WS}+|{_WS}+$', '', 'g') AS x FROM c), "
    "r AS (SELECT file_id, line_offset, coalesce(" + _time_text_sql("x", False)
    + f", CASE WHEN regexp_matches(x, '{_SLASH_FTP_SQL}') THEN "
    + _ts_sql(f"regexp_extract(x, '{_SLASH_FTP_SQL}', 3)",
              f"list_position({_MONTHS_SQL}, lower(regexp_extract(x, '{_SLASH_FTP_SQL}', 2)))",
              f"regexp_extract(x, '{_SLASH_FTP_SQL}', 1)", f"regexp_extract(x, '{_SLASH_FTP_SQL}', 4)",
              f"regexp_extract(x, '{_SLASH_FTP_SQL}', 5)", f"regexp_extract(x, '{_SLASH_FTP_SQL}', 6)")
    + " END) AS ts FROM b) SELECT file_id, line_offset, ts, ts IS NOT NULL AS ts_ok FROM r"
)

_XFER_KEYS = ["ts", "duration_s", "server", "remote_host", "size_bytes", "file_path", "transfer_type",
              "special_action", "direction", "username", "service", "auth_method", "auth_user", "parse_path"]
_G13 = ", ".join(f"'g{i}'" for i in range(1, 14))


def _int0(x: str) -> str:
    return f"coalesce(TRY_CAST({x} AS BIGINT), 0)"


_XFER_TIME = _time_text_sql("{t}", False)
PARSE_XFER_SQL = (
    "WITH c AS (SELECT * FROM " + _clean_lines_sql(["xferlog_lines"]) + "), "
    f"m AS (SELECT file_id, line_offset, line, regexp_matches(line, '^(?:{X.LAYOUT1})') AS one, "
    f"regexp_extract(line, '^(?:{X.LAYOUT1})', [{_G13}]) AS a, "
    f"regexp_matches(line, '^(?:{X.LAYOUT2})') AS two, regexp_extract(line, '^(?:{X.LAYOUT2})', [{_G13}]) AS b, "
    f"regexp_split_to_array(line, '{_WS}+') AS t FROM c) "
    "SELECT file_id, line_offset, " + _XFER_TIME.replace("{t}", "a.g1") + f", {_int0('a.g2')}, a.g3, a.g3, "
    f"{_int0('a.g4')}, a.g5, upper(a.g6), a.g7, CASE WHEN lower(a.g8) = 'i' THEN 'IN' ELSE 'OUT' END, a.g10, a.g11, "
    "a.g12, a.g10, 'pattern' FROM m WHERE one UNION ALL "
    "SELECT file_id, line_offset, " + _XFER_TIME.replace("{t}", "b.g1") + f", {_int0('b.g2')}, b.g3, b.g4, "
    f"{_int0('b.g5')}, b.g6, b.g7, b.g8, b.g9, b.g10, b.g11, b.g12, b.g13, 'alt' FROM m WHERE NOT one AND two "
    "UNION ALL SELECT file_id, line_offset, " + _XFER_TIME.replace("{t}", "array_to_string(t[1:5], ' ')")
    + f", {_int0('t[6]')}, t[7], t[7], {_int0('t[8]')}, t[9], upper(t[10]), t[11], "
    "CASE WHEN lower(t[12]) = 'i' THEN 'IN' ELSE 'OUT' END, coalesce(t[13], 'unknown'), coalesce(t[14], 'ftp'), "
    "'password', coalesce(t[13], 'unknown'), 'tokens' FROM m WHERE NOT one AND NOT two AND len(t) >= 12"
)
PARSE_XFER_SQL = f"SELECT * FROM ({PARSE_XFER_SQL}) AS x(file_id, line_offset, {', '.join(_XFER_KEYS)})"
PARSE_XFER_ALT_SQL = f"SELECT * FROM ({PARSE_XFER_SQL}) WHERE parse_path = 'alt'"
PARSE_XFER_TOKENS_SQL = f"SELECT * FROM ({PARSE_XFER_SQL}) WHERE parse_path = 'tokens'"

_WORD_SQL = "[\\p{L}\\p{N}_]"
_NONWORD_SQL = "[^\\p{L}\\p{N}_]"
_IPV4_SQL = f"(?:^|{_NONWORD_SQL})((?:\\p{{Nd}}{{1,3}}\\.){{3}}\\p{{Nd}}{{1,3}})(?:$|{_NONWORD_SQL})"
_NWC = _WS[:-1].replace("[", "[^", 1) + ":]"
_LOOSE_FILES_SQL = [
    ("'([^']+\\.(?:php|py|js|html))'", False),
    ('"([^"]+\\.(?:php|py|js|html))"', False),
    (f"(/{_NWC}+):(\\p{{Nd}}+)", True),
    (f"(/{_NWC}+\\.(?:php|py|js|html))", False),
]


def _sqlq(p: str) -> str:
    return p.replace("'", "''")


def _loose_file_sql(line: str) -> tuple[str, str]:
    src, num = "''", "0"
    for pat, has_line in reversed(_LOOSE_FILES_SQL):
        q = _sqlq(pat)
        hit = f"regexp_matches({line}, '{q}')"
        src = f"CASE WHEN {hit} THEN regexp_extract({line}, '{q}', 1) ELSE {src} END"
        val = f"coalesce(TRY_CAST(regexp_extract({line}, '{q}', 2) AS INTEGER), 0)" if has_line else "0"
        num = f"CASE WHEN {hit} THEN {val} ELSE {num} END"
    return src, num


_LSRC, _LNUM = _loose_file_sql("line")
_CLIENT_TAG_SQL = "\\[client ([^\\]]+)\\]"
PARSE_ERROR_SQL = (
    "WITH c AS (SELECT * FROM " + _clean_lines_sql(["error_lines"]) + "), "
    f"m AS (SELECT file_id, line_offset, line, regexp_matches(line, '^(?:{E.ERROR_PATTERN})') AS hit, "
    f"regexp_extract(line, '^(?:{E.ERROR_PATTERN})', ['d','mod','lvl','pid','tid','msg']) AS g, "
    "regexp_extract_all(line, '\\[([^\\n]*?)\\]', 1) AS br FROM c) "
    "SELECT file_id, line_offset, CASE WHEN regexp_matches(g.d, '" + _WS + "') THEN "
    + _time_text_sql("g.d", True) + " END AS ts, g.mod AS module, g.lvl AS level, "
    "coalesce(CASE WHEN g.pid <> '' THEN TRY_CAST(g.pid AS BIGINT) END, 0) AS pid, g.tid AS tid, "
    f"regexp_extract(g.msg, '{E.CODE_PATTERN}', 1) AS error_code, "
    f"CASE WHEN regexp_matches(g.msg, '{_CLIENT_TAG_SQL}') THEN regexp_replace(g.msg, '\\[client [^\\]]+\\] ', '', 'g') "
    "ELSE g.msg END AS message, "
    f"CASE WHEN regexp_matches(g.msg, '{E.FILE_LINE_PATTERN}') THEN regexp_extract(g.msg, '{E.FILE_LINE_PATTERN}', 1) "
    "ELSE '' END AS source_file, "
    f"coalesce(CASE WHEN regexp_matches(g.msg, '{E.FILE_LINE_PATTERN}') THEN "
    f"TRY_CAST(regexp_extract(g.msg, '{E.FILE_LINE_PATTERN}', 2) AS INTEGER) END, 0) AS source_line, "
    f"CASE WHEN regexp_matches(g.msg, '{_CLIENT_TAG_SQL}') THEN split_part(regexp_extract(g.msg, '{_CLIENT_TAG_SQL}', 1), "
    "':', 1) ELSE '' END AS client, 'pattern' AS parse_path FROM m WHERE hit UNION ALL "
    "SELECT file_id, line_offset, CASE WHEN regexp_matches(br[1], '" + _WS + "') THEN "
    + _time_text_sql("br[1]", True) + " END, CASE WHEN contains(br[2], ':') THEN split_part(br[2], ':', 1) ELSE '' END, "
    "CASE WHEN contains(br[2], ':') THEN substr(br[2], strpos(br[2], ':') + 1) ELSE 'unknown' END, 0, '', '', "
    f"CASE WHEN regexp_matches(line, '{_CLIENT_TAG_SQL}') THEN regexp_replace(line, '\\[client [^\\]]+\\] ', '', 'g') "
    f"ELSE line END, {_LSRC}, {_LNUM}, "
    f"CASE WHEN regexp_matches(line, '{_CLIENT_TAG_SQL}') THEN split_part(regexp_extract(line, '{_CLIENT_TAG_SQL}', 1), "
    f"':', 1) ELSE coalesce(nullif(regexp_extract(line, '{_IPV4_SQL}', 1), ''), '') END, 'fallback' FROM m "
    "WHERE NOT hit"
)
PARSE_ERROR_FALLBACK_SQL = f"SELECT * FROM ({PARSE_ERROR_SQL}) WHERE parse_path = 'fallback'"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _after_sql(x: str, marker: str) -> str:
    return f"substr({x}, strpos({x}, '{marker}') + {len(marker)})"


def _file_case_sql() -> str:
    parts = []
    for i, (marker, _) in enumerate(V.ACTION_MARKERS, start=1):
        if marker in V.COMMAND_MARKERS:
            arg = _strip_sql(_after_sql("line", marker))
            value = (f"CASE WHEN contains({arg}, '\"') THEN regexp_extract({arg}, '\"([^\"]+)\"', 1) "
                     f"ELSE regexp_split_to_array({arg}, '{_WS}+')[1] END")
        elif marker in V.TRANSFER_MARKERS:
            value = "regexp_extract(line, '\"[^\"]+\", \"([^\"]+)\"', 1)"
        else:
            continue
        parts.append(f"WHEN idx = {i} THEN {value}")
    return "CASE " + " ".join(parts) + " ELSE '' END"


_IDX_SQL = "CASE " + " ".join(
    f"WHEN contains(line, '{m}') THEN {i}" for i, (m, _) in enumerate(V.ACTION_MARKERS, start=1)) + " ELSE 0 END"
_ACTION_BY_IDX = "CASE " + " ".join(
    f"WHEN idx = {i} THEN '{a}'" for i, (_, a) in enumerate(V.ACTION_MARKERS, start=1)) + " ELSE 'unknown' END"
_RAW_DETAILS = (f"CASE WHEN contains(line, '[pid') THEN CASE WHEN contains({_after_sql('line', '[pid')}, ']') THEN "
                + _strip_sql(_after_sql(_after_sql('line', '[pid'), ']')) + f" ELSE {_after_sql('line', '[pid')} END "
                "ELSE line END")
PARSE_FTP_SQL = (
    "WITH c AS (SELECT * FROM " + _clean_lines_sql(["vsftpd_lines"]) + "), "
    f"n AS (SELECT file_id, line_offset, line, CASE WHEN len({_TAGS}) > 0 THEN {_TAGS}[1] "
    f"WHEN contains(line, 'USER ') THEN {_AFTER_USER} ELSE 'anonymous' END AS name, "
    "regexp_extract(line, 'Client \"([^\"]+)\"', 1) AS client FROM c), "
    "s AS (SELECT file_id, line_offset, line, last_value(CASE WHEN name <> 'anonymous' THEN name END IGNORE NULLS) "
    "OVER w AS carried, coalesce(last_value(nullif(client, '') IGNORE NULLS) OVER w, '') AS ip FROM n "
    "WINDOW w AS (PARTITION BY file_id ORDER BY line_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
    f"i AS (SELECT *, {_IDX_SQL} AS idx, {_RAW_DETAILS} AS raw FROM s), "
    "t AS (SELECT file_id, line_offset, ts FROM (" + TS_FTP_SQL + ")) "
    "SELECT i.file_id, i.line_offset, t.ts, coalesce(carried, 'anonymous') AS username, ip, "
    f"{_ACTION_BY_IDX} AS action, {_file_case_sql()} AS file_path, "
    + _strip_sql("CASE WHEN carried IS NOT NULL THEN replace(raw, '[' || carried || '] ', '') ELSE raw END")
    + " AS details FROM i JOIN t ON i.file_id = t.file_id AND i.line_offset = t.line_offset"
)
FTP_FILE_SQL = f"SELECT file_id, line_offset, file_path FROM ({PARSE_FTP_SQL})"
FTP_DETAILS_SQL = f"SELECT file_id, line_offset, details FROM ({PARSE_FTP_SQL})"

"""Web server error log lines to typed error rows.

Bracketed lines (``[date] [module:level] [pid N:tid M] message``) are read
by one pattern; the message then yields the message code, the client
address and the cited source file and line.  Other lines are never dropped:
a loose reading takes what the brackets and a few patterns give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.functions.text import WS, ascii_digits, evaluate_once, match_groups
from logsmith.functions.timestamps import parse_error_time

_WORD = r"[\p{L}\p{N}_]"
# [date] [module:level] [pid N(:tid M)] message
ERROR_PATTERN = (r"\[([^\n]*?)\] \[([^:]+):([^\]]+)\] \[(?:pid (\p{Nd}+)(?::tid (\p{Nd}+))?)?\] ([^\n]+)")
# Source file and line cited as 'in <file>:<line>' or 'at <file>:<line>'.
FILE_LINE_PATTERN = r"(?:in|at) ([^:]+):(\p{Nd}+)"
# First message code: 'AH' and digits.
CODE_PATTERN = r"(AH\p{Nd}+)"
CLIENT_TAG = r"\[client ([^\]]+)\]"
CLIENT_TAG_WITH_BLANK = r"\[client [^\]]+\] "
# Dotted IPv4-like address between word borders.
IPV4 = rf"(?<!{_WORD})(?:\p{{Nd}}{{1,3}}\.){{3}}\p{{Nd}}{{1,3}}(?!{_WORD})"
_NOT_WS_COLON = WS[:-1].replace("[", "[^", 1) + ":]"
# Source-file patterns of the loose reading, tried in this order.
LOOSE_FILE_PATTERNS = [
    r"'([^']+\.(?:php|py|js|html))'",
    r'"([^"]+\.(?:php|py|js|html))"',
    rf"(/{_NOT_WS_COLON}+):(\p{{Nd}}+)",
    rf"(/{_NOT_WS_COLON}+\.(?:php|py|js|html))",
]

OUTPUT = ["file_id", "line_offset", "ts", "module", "level", "pid", "tid", "error_code", "message",
          "source_file", "source_line", "client", "parse_path"]


def error_groups(line: Column) -> Column:
    return match_groups(line, ERROR_PATTERN, 6)


def file_and_line(message: Column) -> tuple[Column, Column]:
    """Leftmost 'in|at <file>:<digits>' of a message: ('', 0) when none."""
    hit = message.rlike(FILE_LINE_PATTERN)
    src = F.when(hit, F.regexp_extract(message, FILE_LINE_PATTERN, 1)).otherwise("")
    num = F.when(hit, ascii_digits(F.regexp_extract(message, FILE_LINE_PATTERN, 2)).try_cast("int"))
    return src, F.coalesce(num, F.lit(0))


def message_code(message: Column) -> Column:
    return F.regexp_extract(message, CODE_PATTERN, 1)


def client_of(text: Column) -> Column:
    """Address of the first '[client X]' tag cut at its first ':'; NULL if none."""
    tag = F.regexp_extract(text, CLIENT_TAG, 1)
    return F.when(text.rlike(CLIENT_TAG), F.substring_index(tag, ":", 1))


def without_client_tags(text: Column) -> Column:
    return F.regexp_replace(text, CLIENT_TAG_WITH_BLANK, "")


def _strict(g: Column) -> dict[str, Column]:
    def grp(i: int) -> Column:
        return g[i - 1]

    msg = grp(6)
    src, num = file_and_line(msg)
    client = client_of(msg)
    return {
        "ts": parse_error_time(grp(1)),
        "module": grp(2), "level": grp(3),
        "pid": F.coalesce(F.when(grp(4) != "", ascii_digits(grp(4)).try_cast("bigint")), F.lit(0).cast("bigint")),
        "tid": grp(5),
        "error_code": message_code(msg),
        "message": F.when(client.isNotNull(), without_client_tags(msg)).otherwise(msg),
        "source_file": src, "source_line": num,
        "client": F.coalesce(client, F.lit("")),
        "parse_path": F.lit("pattern"),
    }


def _loose_file(line: Column) -> tuple[Column, Column]:
    src = F.lit("")
    num = F.lit(0)
    for pat in reversed(LOOSE_FILE_PATTERNS):
        hit = line.rlike(pat)
        src = F.when(hit, F.regexp_extract(line, pat, 1)).otherwise(src)
        if "(\\p{Nd}+)" in pat:
            val = F.coalesce(F.regexp_extract(line, pat, 2).try_cast("int"), F.lit(0))
        else:
            val = F.lit(0)
        num = F.when(hit, val).otherwise(num)
    return src, num


def _loose(line: Column) -> dict[str, Column]:
    brackets = F.regexp_extract_all(line, F.lit(r"\[([^\n]*?)\]"), 1)
    second = F.try_element_at(brackets, F.lit(2))
    has_ml = second.contains(":")
    tag_client = client_of(line)
    ip = F.regexp_extract(line, IPV4, 0)
    src, num = _loose_file(line)
    return {
        "ts": parse_error_time(F.try_element_at(brackets, F.lit(1))),
        "module": F.when(has_ml, F.substring_index(second, ":", 1)).otherwise(""),
        "level": F.when(has_ml, F.substr(second, F.instr(second, ":") + 1)).otherwise("unknown"),
        "pid": F.lit(0).cast("bigint"),
        "tid": F.lit(""),
        "error_code": F.lit(""),
        "message": F.when(tag_client.isNotNull(), without_client_tags(line)).otherwise(line),
        "source_file": src, "source_line": num,
        "client": F.coalesce(tag_client, ip),
        "parse_path": F.lit("fallback"),
    }


def parse_error_lines(df: DataFrame) -> DataFrame:
    """Parsed rows of cleaned, de-duplicated error lines (none dropped)."""
    g = evaluate_once(df, "_g", error_groups(F.col("line")))
    hit = F.col("_g").isNotNull()
    strict, loose = _strict(F.col("_g")), _loose(F.col("line"))
    cols = [F.when(hit, strict[c]).otherwise(loose[c]).alias(c) for c in OUTPUT[2:]]
    return g.select("file_id", "line_offset", *cols)


def parse_loose(df: DataFrame) -> DataFrame:
    """Loose rows only: lines missing the bracketed pattern."""
    return parse_error_lines(df).filter(F.col("parse_path") == "fallback")


def matching(df: DataFrame) -> DataFrame:
    """Lines matching the bracketed pattern with their message group."""
    g = evaluate_once(df, "_g", error_groups(F.col("line"))).filter(F.col("_g").isNotNull())
    return g.select("file_id", "line_offset", F.col("_g")[0].alias("_date"), F.col("_g")[5].alias("_msg"))

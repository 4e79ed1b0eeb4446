"""vsftpd session log lines to FTP event rows.

Most fields come from the line alone (time, action, file, details).  The
session user and client address are carried down each file in offset order
— a line that names neither takes the last one seen before it in the same
file — which ``carry_forward`` computes per block so that one large log is
spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.functions.text import WS, evaluate_once, strip_ws, tokens
from logsmith.functions.timestamps import parse_ftp_time
from logsmith.operators.lines import carry_forward

# Action markers in the order they are tested, with the action they give.
ACTION_MARKERS = [
    ("CONNECT:", "CONNECT"), ("OK LOGIN:", "LOGIN"), ("FAIL LOGIN:", "LOGIN_FAILED"),
    ("OK UPLOAD:", "UPLOAD"), ("OK DOWNLOAD:", "DOWNLOAD"), ("STOR ", "STOR"), ("RETR ", "RETR"),
    ("DELE ", "DELETE"), ("MKD ", "MKDIR"), ("RMD ", "RMDIR"), ("CWD ", "CWD"), ("LIST", "LIST"),
    ("USER ", "USER"), ("PASS ", "PASS"), ("QUIT", "QUIT"),
]
# Markers whose argument is a file or directory.
COMMAND_MARKERS = ["STOR ", "RETR ", "DELE ", "MKD ", "RMD ", "CWD "]
# Markers whose path is the second quoted string.
TRANSFER_MARKERS = ["OK UPLOAD:", "OK DOWNLOAD:"]

USER_TAG = r"\[(?!pid)([^\]]+)\]"
CLIENT = r'Client "([^"]+)"'
TRANSFER_PATH = r'"[^"]+", "([^"]+)"'

OUTPUT = ["file_id", "line_offset", "ts", "username", "ip", "action", "file_path", "details"]


def _after_first(text: Column, marker: str) -> Column:
    return F.substr(text, F.instr(text, marker) + F.lit(len(marker)))


def named_user(line: Column) -> Column:
    """User the line names: first non-pid '[...]', else the token after 'USER '."""
    tag = F.regexp_extract(line, USER_TAG, 1)
    after_user = F.split(strip_ws(_after_first(line, "USER ")), f"{WS}+")[0]
    return (F.when(line.rlike(USER_TAG), tag)
            .when(line.contains("USER "), after_user)
            .otherwise(F.lit("anonymous")))


def marker_index(line: Column) -> Column:
    """1-based index of the first action marker the line holds, 0 if none."""
    idx = F.lit(0)
    for i, (marker, _) in reversed(list(enumerate(ACTION_MARKERS, start=1))):
        idx = F.when(line.contains(marker), F.lit(i)).otherwise(idx)
    return idx


def action_of(idx: Column) -> Column:
    out = F.lit("unknown")
    for i, (_, action) in reversed(list(enumerate(ACTION_MARKERS, start=1))):
        out = F.when(idx == i, F.lit(action)).otherwise(out)
    return out


def file_of(line: Column, idx: Column) -> Column:
    out = F.lit("")
    for i, (marker, _) in enumerate(ACTION_MARKERS, start=1):
        if marker in COMMAND_MARKERS:
            arg = strip_ws(_after_first(line, marker))
            quoted = F.regexp_extract(arg, r'"([^"]+)"', 1)
            first_token = tokens(arg)[0]
            value = F.when(arg.contains('"'), quoted).otherwise(first_token)
            out = F.when(idx == i, value).otherwise(out)
        elif marker in TRANSFER_MARKERS:
            out = F.when(idx == i, F.regexp_extract(line, TRANSFER_PATH, 1)).otherwise(out)
    return out


def raw_details(line: Column) -> Column:
    """Text after the first '[pid' and its closing ']', stripped."""
    after_pid = _after_first(line, "[pid")
    after_bracket = strip_ws(_after_first(after_pid, "]"))
    inner = F.when(after_pid.contains("]"), after_bracket).otherwise(after_pid)
    return F.when(line.contains("[pid"), inner).otherwise(line)


def event_time(line: Column) -> Column:
    before_pid = F.when(line.contains("[pid"), F.substring_index(line, "[pid", 1)).otherwise(line)
    return parse_ftp_time(strip_ws(before_pid))


def parse_vsftpd_lines(df: DataFrame) -> DataFrame:
    """FTP event rows of cleaned vsftpd lines (copies allowed).

    Only the two carried candidates (named user, client address) are
    computed before the per-file ordered pass; everything else a line gives
    on its own (time, action, file, details) is computed once, after the
    carry, in the parallel stage that joins the carried values back.
    """
    line = F.col("line")
    named = evaluate_once(df, "_name", named_user(line))
    name = F.col("_name")
    skip = ~line.rlike(USER_TAG) & line.contains("USER ") & ((name == "") | name.isNull())
    lines = named.filter(~skip)
    carried = carry_forward(lines, {
        "_user": F.when(name != "anonymous", name),
        "_ip": F.when(line.rlike(CLIENT), F.regexp_extract(line, CLIENT, 1)),
    })
    with_idx = evaluate_once(carried, "_idx", marker_index(line))
    idx = F.col("_idx")
    user = F.col("_user")
    details = raw_details(line)
    details = F.when(user.isNotNull(), F.replace(details, F.concat(F.lit("["), user, F.lit("] ")), F.lit("")))\
        .otherwise(details)
    return with_idx.select(
        "file_id", "line_offset", event_time(line).alias("ts"),
        F.coalesce(user, F.lit("anonymous")).alias("username"), F.coalesce(F.col("_ip"), F.lit("")).alias("ip"),
        action_of(idx).alias("action"), file_of(line, idx).alias("file_path"), strip_ws(details).alias("details"),
    )

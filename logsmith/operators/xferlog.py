"""FTP transfer log (xferlog) lines to typed transfer rows.

Three readings are tried in order: the standard layout (special action
``_``), a second layout with a separate remote address, and a positional
token reading for anything with at least twelve tokens.  Lines whose special
action is not ``_`` take the positional reading, where the access mode lands
in ``username`` and the user in ``service``; this is kept as the stored
tables have it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.functions.text import NWS, ascii_digits, evaluate_once, match_groups, tokens
from logsmith.functions.timestamps import parse_ftp_time

_W = r"[\p{L}\p{N}_]"
_S = NWS + "+"
_DATE = rf"({_W}{{3}} {_W}{{3}} \p{{Nd}}{{1,2}} \p{{Nd}}{{2}}:\p{{Nd}}{{2}}:\p{{Nd}}{{2}} \p{{Nd}}{{4}})"
# Standard layout: date secs host bytes path type _ direction mode user service auth rest.
LAYOUT1 = (rf"{_DATE} (\p{{Nd}}+) ({_S}) (\p{{Nd}}+) ({_S}) ([abcABC]) (_) ([ioIO]) ({_S}) ({_S}) "
           rf"({_S}) ({_S}) ([^\n]*)")
# Second layout: date secs server remote bytes path type special direction user service auth authuser.
LAYOUT2 = (rf"{_DATE} (\p{{Nd}}+) ({_S}) ({_S}) (\p{{Nd}}+) ([^\n]+) ({_W}+) ({_S}) ({_W}+) ({_S}) ({_S}) "
           rf"({_S}) ({_S})")

OUTPUT = ["file_id", "line_offset", "ts", "duration_s", "server", "remote_host", "size_bytes",
          "file_path", "transfer_type", "special_action", "direction", "username", "service",
          "auth_method", "auth_user", "parse_path"]


def _int_or_zero(c: Column) -> Column:
    return F.coalesce(c.try_cast("bigint"), F.lit(0).cast("bigint"))


def _direction(c: Column) -> Column:
    return F.when(F.lower(c) == "i", "IN").otherwise("OUT")


def _layout1(g: Column) -> dict[str, Column]:
    def grp(i: int) -> Column:
        return g[i - 1]

    return {
        "ts": parse_ftp_time(grp(1)), "duration_s": _int_or_zero(ascii_digits(grp(2))),
        "server": grp(3), "remote_host": grp(3), "size_bytes": _int_or_zero(ascii_digits(grp(4))),
        "file_path": grp(5), "transfer_type": F.upper(grp(6)), "special_action": grp(7),
        "direction": _direction(grp(8)), "username": grp(10), "service": grp(11),
        "auth_method": grp(12), "auth_user": grp(10), "parse_path": F.lit("pattern"),
    }


def _layout2(g: Column) -> dict[str, Column]:
    def grp(i: int) -> Column:
        return g[i - 1]

    return {
        "ts": parse_ftp_time(grp(1)), "duration_s": _int_or_zero(ascii_digits(grp(2))),
        "server": grp(3), "remote_host": grp(4), "size_bytes": _int_or_zero(ascii_digits(grp(5))),
        "file_path": grp(6), "transfer_type": grp(7), "special_action": grp(8),
        "direction": grp(9), "username": grp(10), "service": grp(11),
        "auth_method": grp(12), "auth_user": grp(13), "parse_path": F.lit("alt"),
    }


def _tokens(tok: Column) -> dict[str, Column]:
    user = F.coalesce(F.try_element_at(tok, F.lit(13)), F.lit("unknown"))
    return {
        "ts": parse_ftp_time(F.array_join(F.slice(tok, 1, 5), " ")), "duration_s": _int_or_zero(F.get(tok, 5)),
        "server": F.get(tok, 6), "remote_host": F.get(tok, 6), "size_bytes": _int_or_zero(F.get(tok, 7)),
        "file_path": F.get(tok, 8), "transfer_type": F.upper(F.get(tok, 9)), "special_action": F.get(tok, 10),
        "direction": _direction(F.get(tok, 11)), "username": user,
        "service": F.coalesce(F.try_element_at(tok, F.lit(14)), F.lit("ftp")),
        "auth_method": F.lit("password"), "auth_user": user, "parse_path": F.lit("tokens"),
    }


def parse_xfer_lines(df: DataFrame) -> DataFrame:
    """Parsed rows of cleaned, de-duplicated xferlog lines.

    Each layout's regex runs once per line and only where the earlier
    layouts missed; lines fitting no reading yield nothing.
    """
    line = F.col("line")
    g = evaluate_once(df, "_g1", match_groups(line, LAYOUT1, 13))
    one = F.col("_g1").isNotNull()
    g = evaluate_once(g, "_g2", F.when(~one, match_groups(line, LAYOUT2, 13)))
    two = F.col("_g2").isNotNull()
    g = g.withColumn("_t", F.when(~one & ~two, tokens(line)))
    keep = one | two | (F.size("_t") >= 12)
    a, b, c = _layout1(F.col("_g1")), _layout2(F.col("_g2")), _tokens(F.col("_t"))
    cols = [F.when(one, a[k]).when(two, b[k]).otherwise(c[k]).alias(k) for k in OUTPUT[2:]]
    return g.filter(keep).select("file_id", "line_offset", *cols)


def parse_layout2(df: DataFrame) -> DataFrame:
    """Rows of the second layout only."""
    return parse_xfer_lines(df).filter(F.col("parse_path") == "alt")


def parse_tokens(df: DataFrame) -> DataFrame:
    """Rows of the positional reading only."""
    return parse_xfer_lines(df).filter(F.col("parse_path") == "tokens")

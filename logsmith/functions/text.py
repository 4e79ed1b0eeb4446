"""Text helpers built from Spark's JVM string and regex functions.

Log lines are cleaned the way a lenient text reader sees them: an
undecodable byte shows up as U+FFFD and is dropped, and surrounding white
space is stripped.  White space here is the full Unicode set a Python
``str.strip()`` removes, written as one regex character class so that Spark
(Java regex) and DuckDB (RE2) agree on it.
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping and splitting lines:
# tab, LF, VT, FF, CR, the four information separators, space, NEL, NBSP,
# ogham space, the en-quad..hair-space range, line and paragraph separators,
# narrow NBSP, medium mathematical space and ideographic space.
WS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# Complement of WS: one non-white-space character.
NWS = WS.replace("[", "[^", 1)

REPLACEMENT_CHAR = "�"

# Separator used to return all groups of one regex match in a single string.
_SEP = "\u0001"

# Decimal digits of other scripts.
OTHER_DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if c.isdecimal())


def ascii_digits(col: Column) -> Column:
    """Text with the decimal digits of all scripts written as 0-9, as casts need them."""
    plain = F.translate(col, OTHER_DIGITS, "".join(str(int(c)) for c in OTHER_DIGITS))
    return F.when(F.octet_length(col) > F.char_length(col), plain).otherwise(col)


def evaluate_once(df, name: str, expr: Column):
    """Add ``expr`` as column ``name``, evaluated once per row.

    Catalyst inlines an aliased expression into every filter and projection
    that uses it; for a regex over a whole line that repeats the costliest
    work of a parse.  A one-element ``explode`` is a generator, which the
    optimizer neither inlines nor pushes filters through, so the value is
    computed once and then reused.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def clean_line(col: Column | str) -> Column:
    """Drop every U+FFFD, then strip surrounding white space."""
    c = F.col(col) if isinstance(col, str) else col
    no_bad = F.regexp_replace(c, REPLACEMENT_CHAR, "")
    return F.regexp_replace(no_bad, f"^{WS}+|{WS}+$", "")


def strip_ws(col: Column) -> Column:
    """Strip surrounding white space (Unicode set of ``WS``)."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+$", "")


def tokens(col: Column) -> Column:
    """White-space separated tokens of an already stripped text."""
    return F.split(col, f"{WS}+")


def match_groups(col: Column, pattern: str, n_groups: int) -> Column:
    """Groups 1..n of ``pattern`` matched at the start of ``col``.

    Returns ``array<string>`` (an unmatched optional group gives ``''``) or
    NULL when the text does not match.  The regex runs once per row: the
    whole text is rewritten into the separator-joined groups.  Rows that
    contain the separator themselves take the slower per-group extraction.
    """
    anchored = f"^(?:{pattern})[\\s\\S]*$"
    replacement = _SEP + _SEP.join(f"${i}" for i in range(1, n_groups + 1))
    rewritten = F.regexp_replace(col, anchored, replacement)
    fast = F.split(F.substr(rewritten, F.lit(2)), _SEP, -1)
    slow = F.array(*[F.regexp_extract(col, f"^(?:{pattern})", i) for i in range(1, n_groups + 1)])
    return (
        F.when(col.contains(_SEP), F.when(col.rlike(f"^(?:{pattern})"), slow))
        .when(rewritten.startswith(_SEP), fast)
    )


def like_pattern(text: str) -> str:
    """SQL LIKE pattern matching ``text`` anywhere; only % and _ are special."""
    return "%" + text.replace("\\", "\\\\") + "%"


def any_ilike(columns: list[str], text: str) -> Column | None:
    """OR of case-insensitive LIKE over columns read as text.

    ``text`` is stripped first; an empty text gives ``None`` (no condition).
    NULL cells never match.
    """
    t = (text or "").strip()
    if not t:
        return None
    pat = like_pattern(t)
    conds = [F.coalesce(F.col(c).cast("string").ilike(pat), F.lit(False)) for c in columns]
    return reduce(lambda a, b: a | b, conds)


def any_contains(cells: list[Column], term: str) -> Column | None:
    """OR over cells of: lower(cell) contains lower(term) as a literal.

    An empty term gives ``None`` (no condition); NULL cells never match.
    """
    if term is None or term == "":
        return None
    needle = F.lower(F.lit(term))
    conds = [F.coalesce(F.lower(c).contains(needle), F.lit(False)) for c in cells]
    return reduce(lambda a, b: a | b, conds)

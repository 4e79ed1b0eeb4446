"""The report filter: free text over a table's columns plus a time window.

Window bounds are computed once on the driver from ``as_of`` (or from the
given range) and enter the plan as ``timestamp_ntz`` literals, so Catalyst
folds them and the comparison runs inside whole-stage code generation.
Bounds are inclusive and written to the second: the last second of a window
is ``23:59:59`` and an event at ``23:59:59.4`` falls outside.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsmith.functions.text import any_ilike

DEFAULT_AS_OF = "2026-04-15 12:00:00"

# Columns each free-text search looks at, per record table.
TEXT_COLUMNS = {
    "access": ["ip", "method", "path", "protocol", "status", "referer", "user_agent"],
    "error": ["level", "client", "message", "source_file", "source_line"],
    "ftp": ["username", "ip", "action", "file_path", "details"],
    "transfer": ["username", "remote_host", "server", "file_path", "transfer_type",
                 "special_action", "direction", "service", "auth_method", "auth_user"],
}

MODES = ("all", "day", "week", "month", "range")


def to_datetime(value: str | datetime | date | None) -> datetime | None:
    """Parse 'yyyy-MM-dd[ HH:mm:ss]' (a bare date is its first instant)."""
    if value is None:
        return None
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if not text:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a date or timestamp: {value!r}")


def ntz(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S')}'")


def window_bounds(mode: str, as_of=None, start=None, end=None,
                  month_scope: str = "year") -> tuple[datetime, datetime] | None:
    """Inclusive ``(low, high)`` of a window, or ``None`` for no time condition.

    ``month_scope`` says what window 'month' covers: the whole calendar year
    of ``as_of`` (reports) or its calendar month (alerts).
    """
    mode = (mode or "all").lower()
    if mode not in MODES:
        raise ValueError(f"unknown window mode {mode!r}")
    if mode == "all":
        return None
    if mode == "range":
        lo, hi = to_datetime(start), to_datetime(end)
        if lo is None or hi is None:
            return None
        return lo, hi
    now = to_datetime(as_of if as_of is not None else DEFAULT_AS_OF)
    day0 = datetime(now.year, now.month, now.day)
    last = timedelta(hours=23, minutes=59, seconds=59)
    if mode == "day":
        return day0, day0 + last
    if mode == "week":
        monday = day0 - timedelta(days=day0.weekday())
        return monday, monday + timedelta(days=6) + last
    if month_scope == "year":
        return datetime(now.year, 1, 1), datetime(now.year, 12, 31) + last
    first = datetime(now.year, now.month, 1)
    nxt = datetime(now.year + (now.month == 12), now.month % 12 + 1, 1)
    return first, nxt - timedelta(days=1) + last


def window_condition(mode: str = "all", as_of=None, start=None, end=None,
                     month_scope: str = "year", ts: str = "ts") -> Column | None:
    bounds = window_bounds(mode, as_of, start, end, month_scope)
    if bounds is None:
        return None
    lo, hi = bounds
    return F.col(ts).between(ntz(lo), ntz(hi))


def text_condition(kind: str, text: str | None) -> Column | None:
    return any_ilike(TEXT_COLUMNS[kind], text or "")


def report_condition(kind: str, text: str = "", mode: str = "all", start=None, end=None,
                     as_of=None, month_scope: str = "year") -> Column | None:
    """Text filter AND time window, or ``None`` when neither applies."""
    conds = [c for c in (text_condition(kind, text),
                         window_condition(mode, as_of, start, end, month_scope)) if c is not None]
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def filter_columns(kind: str, text: str = "") -> list[str]:
    """Columns a report filter reads (to keep them in the projection)."""
    cols = ["ts"]
    if (text or "").strip():
        cols += TEXT_COLUMNS[kind]
    return cols

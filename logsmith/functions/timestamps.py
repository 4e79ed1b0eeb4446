"""Event-time parsing for the three log families.

Each accepted layout is one anchored regex over the whole text (English day
and month names in any case, one- or two-digit fields, repeated blanks).  A
fitting text is rewritten by that regex into a canonical form and read by
``try_to_timestamp``, whose strict resolver turns impossible dates (Feb 30,
hour 24, second 60) into NULL.  Weekday names are checked for shape only and
need not agree with the date.  The zone of an access line is ignored: the
result is the wall time as written, a ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsmith.functions.text import WS

# English three-letter month abbreviations, in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# English three-letter weekday abbreviations, Monday first.
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

_MON = "(" + "|".join(MONTHS) + ")"
_WDY = "(?:" + "|".join(WEEKDAYS) + ")"
_D2 = "([0-9]{1,2})"
_SP = f"{WS}+"
_FRAC = r"(\.[0-9]{1,6})"

# 'Wdy Mon d HH:MM:SS[.ffffff] yyyy'
_SYSLOG = f"^(?i){_WDY}{_SP}{_MON}{_SP}{_D2}{_SP}{_D2}:{_D2}:{_D2}{_FRAC}?{_SP}([0-9]{{4}})$"
_SYSLOG_NO_FRAC = f"^(?i){_WDY}{_SP}{_MON}{_SP}{_D2}{_SP}{_D2}:{_D2}:{_D2}{_SP}([0-9]{{4}})$"
# 'yyyy-mm-dd HH:MM:SS[.ffffff]'
_ISO = f"^([0-9]{{4}})-{_D2}-{_D2}{_SP}{_D2}:{_D2}:{_D2}{_FRAC}?$"
_ISO_NO_FRAC = f"^([0-9]{{4}})-{_D2}-{_D2}{_SP}{_D2}:{_D2}:{_D2}$"
# 'dd/Mon/yyyy:HH:MM:SS'
_SLASH = f"^(?i){_D2}/{_MON}/([0-9]{{4}}):{_D2}:{_D2}:{_D2}$"

_NAMED_FMT = "yyyy-MMM-d H:m:s[.SSSSSS]"
_NUMERIC_FMT = "yyyy-M-d H:m:s[.SSSSSS]"


def _read(text: Column, pattern: str, canonical: str, fmt: str) -> Column:
    rewritten = F.regexp_replace(text, pattern, canonical)
    # Read as UTC and counted from a fixed wall time, so the session's zone has no part in it.
    instant = F.try_to_timestamp(F.concat(rewritten, F.lit(" +00:00")), F.lit(f"{fmt} XXX"))
    since = F.make_dt_interval(secs=(F.unix_micros(instant) / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)"))
    return F.when(text.rlike(pattern), F.lit("1970-01-01").cast("timestamp_ntz") + since)


def _syslog(text: Column, fraction: bool = True) -> Column:
    if fraction:
        return _read(text, _SYSLOG, "$7-$1-$2 $3:$4:$5$6", _NAMED_FMT)
    return _read(text, _SYSLOG_NO_FRAC, "$6-$1-$2 $3:$4:$5", _NAMED_FMT)


def _iso(text: Column, fraction: bool = True) -> Column:
    if fraction:
        return _read(text, _ISO, "$1-$2-$3 $4:$5:$6$7", _NUMERIC_FMT)
    return _read(text, _ISO_NO_FRAC, "$1-$2-$3 $4:$5:$6", _NUMERIC_FMT)


def _slash(text: Column) -> Column:
    return _read(text, _SLASH, "$3-$2-$1 $4:$5:$6", _NAMED_FMT)


def parse_error_time(text: Column) -> Column:
    """Error-log time: 'Wdy Mon d H:M:S[.f] yyyy' or 'yyyy-mm-dd H:M:S[.f]'.

    A text without a blank gives NULL.
    """
    return F.when(text.rlike(WS), F.coalesce(_syslog(text), _iso(text)))


def parse_ftp_time(text: Column) -> Column:
    """vsftpd / xferlog time: three layouts, tried in order, no fractions."""
    return F.coalesce(_syslog(text, fraction=False), _iso(text, fraction=False), _slash(text))


# Access dates read leniently when the strict layout fails: 'd/<word>/yyyy'.
_LOOSE_DATE = "^([0-9]+)/([^/]*)/([0-9]+)$"


def parse_access_time(date_part: Column, time_part: Column) -> Column:
    """Access-log time from 'd/Mon/yyyy' and 'H:M:S' (zone ignored).

    When the strict reading fails, a month that is not exactly one of
    Jan..Dec is read as January; an invalid date still gives NULL.
    """
    strict = _slash(F.concat_ws(":", date_part, time_part))
    exact = F.create_map(*[x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m.capitalize()), F.lit(i))])
    day = F.regexp_extract(date_part, _LOOSE_DATE, 1).try_cast("int")
    month = F.coalesce(exact[F.regexp_extract(date_part, _LOOSE_DATE, 2)], F.lit(1))
    year = F.regexp_extract(date_part, _LOOSE_DATE, 3).try_cast("int")
    hms = F.split(time_part, ":", -1)
    loose = F.when(
        date_part.rlike(_LOOSE_DATE) & (F.size(hms) == 3),
        F.try_make_timestamp_ntz(year, month, day, F.get(hms, 0).try_cast("int"), F.get(hms, 1).try_cast("int"),
                                 F.get(hms, 2).try_cast("int")),
    )
    return F.coalesce(strict, loose)

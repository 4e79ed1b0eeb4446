"""Display helpers: size and time text, status and severity classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size units, binary (powers of 1024) and decimal (powers of 1000).
BINARY_UNITS = ["B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB", "ZiB", "YiB"]
DECIMAL_UNITS = ["B", "KB", "MB", "GB", "TB", "PB", "EB", "ZB", "YB"]


def two_decimals(value: Column) -> Column:
    return F.call_function("format_number", value, F.lit("0.00"))


def _human(size: Column, base: int, units: list[str]) -> Column:
    value = size.cast("double")
    text = F.concat(two_decimals(value / float(base ** (len(units) - 1))), F.lit(f" {units[-1]}"))
    for power in reversed(range(len(units) - 1)):
        scaled = F.concat(two_decimals(value / float(base**power)), F.lit(f" {units[power]}"))
        text = F.when(value < float(base ** (power + 1)), scaled).otherwise(text)
    return F.when(value >= 0, text).otherwise("0 B")


def size_binary(size: str) -> Column:
    """'1.50 KiB' style text; NULL or negative sizes give '0 B'."""
    return _human(F.col(size), 1024, BINARY_UNITS)


def size_decimal(size: str) -> Column:
    """'1.50 KB' style text; NULL or negative sizes give '0 B'."""
    return _human(F.col(size), 1000, DECIMAL_UNITS)


def ts_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (fraction dropped) or 'N/A' when NULL."""
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("N/A"))


def status_class(status: Column) -> Column:
    """success below 300, info below 400, warning below 500, else danger."""
    return (F.when(status.isNull(), F.lit(None).cast("string"))
            .when(status < 300, "success").when(status < 400, "info")
            .when(status < 500, "warning").otherwise("danger"))


def direction_label(direction: Column) -> Column:
    """'upload' for IN, 'download' for any other value, NULL stays NULL."""
    return F.when(direction.isNull(), F.lit(None).cast("string")).when(direction == "IN", "upload")\
        .otherwise("download")


def http_severity(status: Column) -> Column:
    return F.when(status >= 500, "danger").otherwise("warning")


def error_severity(level: Column) -> Column:
    return F.when(level.isin("error", "crit"), "danger").otherwise("warning")

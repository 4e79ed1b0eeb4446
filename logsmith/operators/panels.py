"""Generic report panels over a DataFrame of records.

All panels are hash aggregates (partial aggregation before the shuffle, so a
hot label such as a crawler address costs one partial row per task).  Top-k
panels use ``orderBy(...).limit(k)``, which Spark plans as a distributed
``TakeOrderedAndProject`` (each task keeps its own k best rows); only those
k rows are ranked.  Shares divide by the panel total taken as a scalar
subquery, so no panel ever funnels its labels through one task to sum them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 10

# Response-size buckets of the access report: upper bounds and labels.
ACCESS_SIZE_EDGES = [1024, 10240, 102400, 1048576]
ACCESS_SIZE_LABELS = ["< 1KB", "1KB - 10KB", "10KB - 100KB", "100KB - 1MB", "> 1MB"]
# Transfer-size buckets of the transfer report: upper bounds and labels.
TRANSFER_SIZE_EDGES = [1024, 102400, 1048576, 10485760]
TRANSFER_SIZE_LABELS = ["< 1KB", "1KB - 100KB", "100KB - 1MB", "1MB - 10MB", "> 10MB"]


def _label_order(label: str) -> list[Column]:
    return [F.col("n").desc(), F.col(label).asc_nulls_last()]


def count_by(df: DataFrame, label: Column | str, name: str | None = None) -> DataFrame:
    """One row per distinct label: ``(label, n)``; NULL is a label too."""
    c = F.col(label) if isinstance(label, str) else label
    name = name or (label if isinstance(label, str) else "label")
    return df.groupBy(c.alias(name)).agg(F.count(F.lit(1)).alias("n"))


def nonempty(label: str) -> Column:
    """Label is neither NULL nor the empty string."""
    return F.col(label).isNotNull() & (F.col(label) != "")


def top_k(df: DataFrame, label: Column | str, name: str | None = None, k: int = TOP_K,
          skip_empty: bool = False) -> DataFrame:
    """The k labels with most rows: ``(label, n, rank)``.

    Ties break by label ascending in code-point order, NULL last.
    """
    name = name or (label if isinstance(label, str) else "label")
    src = df
    if skip_empty:
        src = src.filter(nonempty(label if isinstance(label, str) else name))
    counts = count_by(src, label, name)
    best = counts.orderBy(*_label_order(name)).limit(k)
    rank = F.row_number().over(Window.orderBy(*_label_order(name))).cast("int")
    return best.select(name, "n", rank.alias("rank"))


def with_share(counts: DataFrame, total: Column | None = None) -> DataFrame:
    """Add ``share = 100 * n / total``; total defaults to the sum of ``n``."""
    if total is None:
        total = counts.select(F.sum("n")).scalar()
    return counts.withColumn("share", F.lit(100.0) * F.col("n") / total)


def bucket_expr(value: str, edges: list[int], labels: list[str]) -> tuple[Column, Column]:
    """Bucket label and 1-based ordinal of ``value``; NULL goes to the last."""
    label = F.lit(labels[-1])
    ordinal = F.lit(len(labels))
    for i in reversed(range(len(edges))):
        cond = F.col(value) < edges[i]
        label = F.when(cond, F.lit(labels[i])).otherwise(label)
        ordinal = F.when(cond, F.lit(i + 1)).otherwise(ordinal)
    return label, ordinal.cast("int")


def size_histogram(df: DataFrame, value: str, edges: list[int], labels: list[str]) -> DataFrame:
    """``(size_range, n, ordinal, share)`` for the non-empty buckets."""
    label, ordinal = bucket_expr(value, edges, labels)
    counts = df.groupBy(label.alias("size_range"), ordinal.alias("ordinal")).agg(
        F.count(F.lit(1)).alias("n"))
    return with_share(counts).select("size_range", "n", "ordinal", "share")


def by_day(df: DataFrame, ts: str = "ts") -> DataFrame:
    """``(day, n)``: records per calendar date; NULL ts forms its own row."""
    return df.groupBy(F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("n"))


def time_key(mode: str, ts: str = "ts") -> Column:
    """Histogram sort key for a window mode: hour, month number or date."""
    mode = (mode or "all").lower()
    if mode == "day":
        return F.hour(ts)
    if mode == "month":
        return F.month(ts)
    return F.to_date(ts)


def key_text(mode: str, key: Column) -> Column:
    """Bucket text of a histogram key: '0'..'23', '1'..'12' or yyyy-MM-dd."""
    if (mode or "all").lower() in ("day", "month"):
        return key.cast("string")
    return F.date_format(key, "yyyy-MM-dd")


def time_histogram(df: DataFrame, mode: str, ts: str = "ts") -> DataFrame:
    """``(bucket, n, ord)``: non-empty buckets ascending; NULL ts last."""
    counts = df.groupBy(time_key(mode, ts).alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    ord_ = F.row_number().over(Window.orderBy(F.col("_key").asc_nulls_last())).cast("int")
    return counts.select(key_text(mode, F.col("_key")).alias("bucket"), "n", ord_.alias("ord"))


def total(df: DataFrame) -> DataFrame:
    """One row ``n``: number of rows (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("n"))

"""Row positions in a total order, and pages of it, without funnelling rows into one task.

``orderBy`` range-partitions and sorts the rows across tasks.  Each sorted
partition then numbers its own rows, and a tiny table of per-partition
counts (one row per partition, so its size is bounded by the partition
count, not by the data) is turned into offsets and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsmith.session import checkpoint_dir

# Record numbers per slot of records without a time.
SLOT_RECORDS = 1 << 16


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` (a total order).

    The sorted rows are checkpointed once with their partition and row
    numbers.  Counts and rows both come from that one result: a second run of
    the sort could draw other partition borders.
    """
    checkpoint_dir(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mono", F.monotonically_increasing_id())
                 .checkpoint())
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    pos = F.col("_off") + (F.col("_mono") - F.col("_first")) + 1
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(name, pos.cast("bigint"))
            .drop("_pid", "_mono", "_first", "_off"))


def newest_first(ts: str = "ts", key: str = "record_id") -> list[Column]:
    """Newest event first, NULL times last, ties by key descending."""
    return [F.col(ts).desc_nulls_last(), F.col(key).desc()]


def newest_page(keys: DataFrame, rows: DataFrame, page: int, size: int) -> DataFrame:
    """The rows at ``position`` (page-1)*size+1 .. page*size, newest first.

    ``keys`` holds the ``record_id`` and ``ts`` of each record once; ``rows``
    holds the same records with the columns wanted, copies allowed.  Records
    are counted per minute, those without a time per range of record numbers.
    Only the slots that the page overlaps (no more than it has rows) are read
    in full and ranked, each by itself.  The last page costs what the first does.
    """
    minute = F.unix_date(F.to_date("ts")).cast("bigint") * 1440 + F.hour("ts") * 60 + F.minute("ts")
    numbers = F.floor(F.col("record_id").cast("decimal(38,0)") / SLOT_RECORDS)
    slot = {"_timed": F.col("ts").isNotNull(),
            "_slot": F.coalesce(*[c.cast("decimal(38,0)") for c in (minute, numbers, F.lit(-10.0**36))])}
    newest_slot = Window.orderBy(F.desc("_timed"), F.desc("_slot"))
    counts = keys.withColumns(slot).groupBy(*slot).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_before", F.sum("_n").over(newest_slot) - F.col("_n"))
    first, last = (page - 1) * size + 1, page * size
    wanted = counts.filter((F.col("_before") < last) & (F.col("_before") + F.col("_n") >= first)).drop("_n")
    near = rows.withColumns(slot).join(F.broadcast(wanted), list(slot)).distinct()
    rank = F.row_number().over(Window.partitionBy(*slot).orderBy(*newest_first()))
    return (near.withColumn("position", (F.col("_before") + rank).cast("bigint"))
            .filter(F.col("position").between(first, last)).drop("_before", *slot))

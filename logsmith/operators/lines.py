"""Line-level operators: cleaning, ordering within a file, carrying state.

A log file's lines are ordered by ``line_offset``.  Anything that depends on
that order (line numbers, values carried down a file) is computed per
*block* of a file — a fixed span of byte offsets — so that one huge file is
spread over many tasks instead of landing in one.  A small per-block summary
(one row per block, taken by partial aggregation) is scanned in block order
in two levels — inside groups of blocks, then over the groups of a file — to
give each block what precedes it, and joined back.  The summaries grow with
the data (bytes / block size rows) and are never broadcast by assumption:
the join strategy is left to Spark's size statistics and AQE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsmith.functions.text import clean_line, evaluate_once

# Bytes of a file covered by one block (offsets are byte positions).
BLOCK_BYTES = 16 * 1024 * 1024
# Blocks per group in the scan over a file's blocks (bounds each scan's size).
GROUP_BLOCKS = 1024

FILE = "file_id"
OFFSET = "line_offset"
BLOCK = "_block"


def cleaned(df: DataFrame) -> DataFrame:
    """Clean each line (drop U+FFFD, strip white space) and drop empty ones."""
    out = evaluate_once(df.withColumnRenamed("line", "_raw"), "line", clean_line(F.col("_raw")))
    return out.drop("_raw").filter(F.col("line") != "")


def _within_block() -> Window:
    return Window.partitionBy(FILE, BLOCK).orderBy(OFFSET)


def blocked(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign blocks and drop repeated ``(file_id, line_offset)`` rows.

    Copies of a line are identical, so keeping the first of each run of
    equal offsets inside the block's sorted order removes them without a
    separate de-duplication shuffle.
    """
    b = df.withColumn(BLOCK, F.floor(F.col(OFFSET) / F.lit(block_bytes)).cast("bigint"))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    b = b.repartition(n, FILE, BLOCK)
    prev = F.lag(OFFSET).over(_within_block())
    return (b.withColumn("_prev", prev)
            .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(OFFSET)))
            .drop("_prev"))


def _prefix_sum(per_block: DataFrame, col: str, group_blocks: int) -> DataFrame:
    """``_before``: sum of ``col`` over the earlier blocks of the same file.

    Two levels, so no task scans more than ``group_blocks`` blocks or the
    block groups of one file: inside each group of blocks, then over the
    groups of the file.
    """
    g = per_block.withColumn("_grp", F.floor(F.col(BLOCK) / F.lit(group_blocks)).cast("bigint"))
    inside = Window.partitionBy(FILE, "_grp").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    totals = g.groupBy(FILE, "_grp").agg(F.sum(col).alias("_gsum"))
    groups = Window.partitionBy(FILE).orderBy("_grp").rowsBetween(Window.unboundedPreceding, -1)
    entering = totals.select(FILE, "_grp", F.coalesce(F.sum("_gsum").over(groups), F.lit(0)).alias("_gbefore"))
    return (g.select(FILE, BLOCK, "_grp", F.coalesce(F.sum(col).over(inside), F.lit(0)).alias("_in"))
            .join(entering, [FILE, "_grp"])
            .select(FILE, BLOCK, (F.col("_in") + F.col("_gbefore")).alias("_before")))


def _final_values(df: DataFrame, keys: list[str], order: str, names: dict[str, str]) -> DataFrame:
    """One row per ``keys``: the last non-NULL value of each column by ``order``, under its new name."""
    whole = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(order)))
    out = df.select(*keys, newest.alias("_newest"), *[F.last(old, ignorenulls=True).over(whole).alias(new) for old, new in names.items()])
    return out.filter("_newest = 1").drop("_newest")


def _prefix_last(per_block: DataFrame, names: list[str], group_blocks: int) -> DataFrame:
    """``_e_<name>``: last non-NULL ``_b_<name>`` of the earlier blocks of a file.

    Same two levels as ``_prefix_sum``.
    """
    g = per_block.withColumn("_grp", F.floor(F.col(BLOCK) / F.lit(group_blocks)).cast("bigint"))
    inside = Window.partitionBy(FILE, "_grp").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    last_of_group = _final_values(g, [FILE, "_grp"], BLOCK, {f"_b_{n}": f"_g_{n}" for n in names})
    groups = Window.partitionBy(FILE).orderBy("_grp").rowsBetween(Window.unboundedPreceding, -1)
    entering = last_of_group.select(
        FILE, "_grp", *[F.last(f"_g_{n}", ignorenulls=True).over(groups).alias(f"_ge_{n}") for n in names])
    within = g.select(FILE, BLOCK, "_grp",
                      *[F.last(f"_b_{n}", ignorenulls=True).over(inside).alias(f"_ie_{n}") for n in names])
    return within.join(entering, [FILE, "_grp"], "left").select(
        FILE, BLOCK, *[F.coalesce(F.col(f"_ie_{n}"), F.col(f"_ge_{n}")).alias(f"_e_{n}") for n in names])


def number_lines(df: DataFrame, name: str = "seq", block_bytes: int = BLOCK_BYTES,
                 group_blocks: int = GROUP_BLOCKS) -> DataFrame:
    """Add the 1-based position of each line within its file by offset.

    ``df`` holds ``file_id, line_offset`` (copies allowed).  Positions are
    gap-free per file.
    """
    b = blocked(df, block_bytes).withColumn("_pos", F.row_number().over(_within_block()))
    per_block = b.groupBy(FILE, BLOCK).agg(F.count(F.lit(1)).alias("_cnt"))
    starts = _prefix_sum(per_block, "_cnt", group_blocks)
    return (b.join(starts, [FILE, BLOCK])
            .withColumn(name, (F.col("_before") + F.col("_pos")).cast("bigint"))
            .drop(BLOCK, "_pos", "_before"))


def carry_forward(df: DataFrame, values: dict[str, Column], block_bytes: int = BLOCK_BYTES,
                  group_blocks: int = GROUP_BLOCKS) -> DataFrame:
    """Carry the last non-NULL value of each expression down every file.

    ``values`` maps an output name to a per-line candidate (NULL where the
    line sets nothing).  Each output is the last candidate at or before the
    line in offset order within its file, NULL before the first one.  Files
    never pass values to each other.  ``df`` may hold copies of a line.

    Two passes over the input: the lines, shuffled by block and scanned in
    offset order, give the running value inside each block; a partial
    aggregate gives each block's last candidate (copies do not change a
    maximum, so this pass needs no de-duplication and its shuffle carries
    one row per task and block).  A two-level scan over the blocks of each
    file (inside groups of blocks, then over the groups) gives the value
    entering every block.
    """
    src = df.withColumn(BLOCK, F.floor(F.col(OFFSET) / F.lit(block_bytes)).cast("bigint"))
    for name, cand in values.items():
        src = src.withColumn(f"_c_{name}", cand)

    # Values are grouping keys here, not aggregates, so that lines are counted in by hash and never sorted.
    # Few rows remain per block: one for each combination of values that stands on a line.
    last_seen = src.groupBy(FILE, BLOCK, *[f"_c_{n}" for n in values]).agg(F.max(OFFSET).alias("_seen"))
    per_block = _final_values(last_seen, [FILE, BLOCK], "_seen", {f"_c_{n}": f"_b_{n}" for n in values})
    entering = _prefix_last(per_block, list(values), group_blocks)

    b = blocked(src.drop(BLOCK), block_bytes)
    upto = _within_block().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name in values:
        b = b.withColumn(f"_in_{name}", F.last(f"_c_{name}", ignorenulls=True).over(upto))
    out = b.join(entering, [FILE, BLOCK], "left")
    for name in values:
        out = out.withColumn(name, F.coalesce(F.col(f"_in_{name}"), F.col(f"_e_{name}")))
    drop = [BLOCK] + [f"_{p}_{n}" for n in values for p in ("c", "in", "e")]
    return out.drop(*drop)

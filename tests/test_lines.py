"""Ordered per-file operators: blocked results equal the plain per-file window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logsmith.operators.lines import carry_forward, number_lines


def _lines(spark):
    # Made-up lines: three files, offsets with gaps, a repeated row, values to carry.
    rows = []
    for f, n in ((1, 40), (2, 3), (3, 25)):
        for i in range(n):
            v = f"v{f}_{i}" if i % 7 == 3 else None
            rows.append((f, i * 37 + (i % 3), v))
    rows.append((1, 3 * 37, "v1_3"))  # delivered twice
    return spark.createDataFrame(rows, "file_id bigint, line_offset bigint, v string")


SIZES = [(50, 1), (50, 2), (37, 3), (500, 1024), (1 << 24, 1024)]


@pytest.mark.parametrize("block_bytes,group_blocks", SIZES)
def test_number_lines_across_tiny_blocks(spark, block_bytes, group_blocks):
    df = _lines(spark)
    got = {(r.file_id, r.line_offset): r.seq
           for r in number_lines(df, block_bytes=block_bytes, group_blocks=group_blocks).collect()}
    w = Window.partitionBy("file_id").orderBy("line_offset")
    want = {(r.file_id, r.line_offset): r.seq
            for r in df.distinct().withColumn("seq", F.row_number().over(w)).collect()}
    assert got == want


@pytest.mark.parametrize("block_bytes,group_blocks", SIZES)
def test_carry_forward_across_tiny_blocks(spark, block_bytes, group_blocks):
    df = _lines(spark)
    out = carry_forward(df, {"c": F.col("v")}, block_bytes=block_bytes, group_blocks=group_blocks)
    got = {(r.file_id, r.line_offset): r.c for r in out.collect()}
    w = Window.partitionBy("file_id").orderBy("line_offset").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.file_id, r.line_offset): r.c
            for r in df.distinct().withColumn("c", F.last("v", ignorenulls=True).over(w)).collect()}
    assert got == want
    assert len(out.collect()) == len(want)


def test_carry_never_crosses_files(spark):
    df = spark.createDataFrame([(1, 0, "a"), (2, 0, None), (2, 10, "b"), (1, 10, None)],
                               "file_id bigint, line_offset bigint, v string")
    got = {(r.file_id, r.line_offset): r.c for r in carry_forward(df, {"c": F.col("v")}, block_bytes=4, group_blocks=2).collect()}
    assert got == {(1, 0): "a", (1, 10): "a", (2, 0): None, (2, 10): "b"}

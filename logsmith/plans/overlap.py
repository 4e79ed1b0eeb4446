"""How much of each uploaded log repeats an earlier upload.

A line's hash includes its number in the file, so the combined hash of a
file's first k lines tells these lines and their order, and can be put
together from the hashes of blocks of lines.  Files whose first k lines are
equal then meet at (k, hash).  Only files that share their first line with
another are followed further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsmith.operators.lines import cleaned, number_lines
from logsmith.plans.parsing import _clean_lines_sql
from logsmith.session import checkpoint_dir
from logsmith.sources.tables import LINE_TABLES, read_table, shuffle_partitions, uploads

LINES_PER_BLOCK = 1 << 16
HASHES = ["one", "two"]  # 128 bits together


def start_hashes(hashed: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Turns the hashes ``one`` and ``two`` of each line into those of all lines of the file up to there.

    ``hashed`` has ``file_id``, ``seq`` (from 1, without gaps) and the hashes.
    """
    hashed = hashed.withColumn("block", F.floor(F.col("seq") / lines_per_block)).repartition(shuffle_partitions(hashed.sparkSession), "file_id", "block")
    blocks = hashed.groupBy("file_id", "block").agg(*[F.bit_xor(h).alias(h) for h in HASHES])
    earlier = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("file_id", "block", *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"{h}_before") for h in HASHES])
    upto = Window.partitionBy("file_id", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    inside = hashed.select("file_id", "block", "seq", *[F.bit_xor(h).over(upto).alias(h) for h in HASHES])
    return inside.join(before, ["file_id", "block"]).select("file_id", "seq", *[F.col(h).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in HASHES])


def repeated_starts(lines: DataFrame, files: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """For each file with lines, how many of its first lines an earlier file starts with, and the earliest such file.

    ``lines`` has ``file_id``, ``seq`` (from 1, without gaps) and ``line``;
    ``files`` has ``file_id`` (unique) and ``uploaded_at``.  Files uploaded
    at one time are ordered by file_id.  Lines are read once, as hashes.
    """
    # One number orders the files: upload time, then id.
    shift = F.lit("18446744073709551616").cast("decimal(20,0)")
    age = (F.unix_micros("uploaded_at").cast("decimal(17,0)") * shift + F.col("file_id").cast("decimal(20,0)")).cast("decimal(38,0)")
    aged = files.select("file_id", age.alias("age"))
    checkpoint_dir(lines.sparkSession)
    lines = lines.select("file_id", "seq", F.xxhash64("seq", "line").alias("one"), F.xxhash64("line", "seq", F.lit("two")).alias("two")).checkpoint()
    sizes = lines.groupBy("file_id").agg(F.max("seq").alias("n_lines")).join(aged, "file_id")

    first = lines.filter("seq = 1").select("file_id", F.col("one").alias("start")).join(aged.select("file_id"), "file_id", "left_semi")
    shared = first.groupBy("start").agg(F.count("*").alias("n")).filter("n > 1")
    followed = lines.join(first.join(shared, "start", "left_semi").select("file_id"), "file_id", "left_semi")
    starts = start_hashes(followed, lines_per_block).join(aged, "file_id")
    earliest = starts.groupBy("seq", *HASHES).agg(F.min("age").alias("earliest"))
    # If k lines are shared, so are fewer: the last shared line tells it all.
    repeated = starts.join(earliest, ["seq", *HASHES]).filter("earliest < age")
    last = repeated.groupBy("file_id").agg(F.max("seq").alias("n_repeated"))
    source = repeated.join(last.withColumnRenamed("n_repeated", "seq"), ["file_id", "seq"]).select("file_id", "seq", "earliest")
    named = source.join(aged.select(F.col("file_id").alias("earlier_file_id"), F.col("age").alias("earliest")), "earliest")
    n = F.coalesce("seq", F.lit(0)).cast("bigint")
    return sizes.join(named, "file_id", "left").select("file_id", F.col("n_lines").cast("bigint").alias("n_lines"), n.alias("n_repeated"), "earlier_file_id", (F.col("n_lines") - n).alias("n_new"))


def upload_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and new lines of every uploaded log, so that no line is counted twice."""
    parts = [read_table(spark, root, t).select("file_id", "line_offset", "line") for t in LINE_TABLES.values()]
    return repeated_starts(number_lines(cleaned(reduce(DataFrame.unionByName, parts))), uploads(spark, root))


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statement, used by tests: compares the lines themselves.

UPLOAD_OVERLAP_SQL = f"""
WITH l AS (SELECT file_id, line, row_number() OVER (PARTITION BY file_id ORDER BY line_offset) AS k FROM {_clean_lines_sql(list(LINE_TABLES.values()))}),
u AS (SELECT file_id, row_number() OVER (ORDER BY uploaded_at, file_id) AS age FROM upload_files),
s AS (SELECT file_id, age, count(*) AS n_lines, list(line ORDER BY k) AS lines FROM l JOIN u USING (file_id) GROUP BY ALL),
p AS (SELECT b.file_id, a.file_id AS earlier, a.age,
  coalesce(list_position(list_transform(range(1, least(a.n_lines, b.n_lines) + 1), lambda i: a.lines[i] <> b.lines[i]), true) - 1, least(a.n_lines, b.n_lines)) AS k
  FROM s a JOIN s b ON a.age < b.age AND a.lines[1] = b.lines[1]),
t AS (SELECT file_id, max(k) AS k, arg_min(earlier, age) FILTER (k = m) AS earlier FROM (SELECT *, max(k) OVER (PARTITION BY file_id) AS m FROM p) GROUP BY file_id)
SELECT file_id, n_lines, coalesce(k, 0)::BIGINT AS n_repeated, earlier AS earlier_file_id, (n_lines - coalesce(k, 0))::BIGINT AS n_new FROM s LEFT JOIN t USING (file_id)
"""

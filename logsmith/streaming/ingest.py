"""Streaming ingest of log lines into the four event tables.

Lines arrive as Parquet files of ``file_id, line_offset, line`` (in any
order, some twice).  Each micro-batch, inside ``foreachBatch``:

1. stages its lines under ``_staged/_bucket=<hash of file>/batch_id=<id>``; a
   batch replayed after a failure stages copies, which count once everywhere;
2. takes the admitted files it touched and decides each file's format on the
   first 20 of all its staged lines so far (only the buckets of those files
   are read, by partition pruning);
3. parses the lines that are new and adds their rows to the event tables, in a
   folder of its own, ``load=<id>``, partitioned by ``event_date`` alone.  A file
   is written anew from all its lines if it has another format than before, or
   if late lines may change the user or address that later lines carry;
4. notes a verdict per file: its event table, the load, and whether this holds
   the file as a whole.  Readers take only the rows that verdicts name.

Progress lives in the query's checkpoint folder; stopping and resuming any
number of times converges to what the batch ingest writes for the same
lines.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.operators import detect as D
from logsmith.plans.ingest import EVENT_TABLES, _event_columns, keep_formats, parse_by_type, summary, write_events
from logsmith.session import checkpoint_dir, plain_unions
from logsmith.sources.tables import LINE_TABLES, VERDICTS, current_folder, read_if_written, streamed_loads, uploads

LINE_SCHEMA = "file_id bigint, line_offset bigint, line string"
STAGED = "_staged"
# Hash buckets of file ids in the staging area (partition pruning per batch).
BUCKETS = 1024


def bucket_of(file_id: Column) -> Column:
    return F.pmod(F.xxhash64(file_id), F.lit(BUCKETS))


def line_stream(spark: SparkSession, folder: str, names: list[str], files_per_trigger: int = 1000) -> DataFrame:
    """File stream of raw lines: the tables ``names`` in ``folder``, each one Parquet file or a folder of them."""
    tables = "{" + ",".join(f"{n}.parquet" for n in names) + "}"
    return (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{folder.rstrip('/')}/{tables}"))


def batch_writer(spark: SparkSession, root: str, warehouse: str):
    """The ``foreachBatch`` function that stages and loads one micro-batch."""
    staged_path, verdicts_path = os.path.join(warehouse, STAGED), os.path.join(warehouse, VERDICTS)
    admitted = D.admission(uploads(spark, root)).filter("admitted").select("file_id")
    event_table = F.create_map(*[F.lit(x) for pair in EVENT_TABLES.items() for x in pair])[F.col("log_type")]

    def write(batch: DataFrame, batch_id: int) -> None:
        # Rows of one bucket meet before they are written: else every task would leave a file in each bucket.
        keyed = batch.withColumn("_bucket", bucket_of(F.col("file_id"))).withColumn("batch_id", F.lit(batch_id))
        keyed.hint("rebalance", "_bucket").write.mode("append").partitionBy("_bucket", "batch_id").parquet(staged_path)
        staged = read_if_written(spark, staged_path)
        if staged is None:
            return
        arrived = staged.filter(F.col("batch_id") == batch_id)
        # At most BUCKETS values: the staged lines of other buckets are pruned
        # by partition, so a batch reads its own files' lines, not all history.
        buckets = [r[0] for r in arrived.select("_bucket").distinct().collect()]
        if not buckets:
            return

        def lines_in(some: list[int]) -> DataFrame:
            return (staged.filter(F.col("_bucket").isin(some) & (F.col("batch_id") <= batch_id))
                    .select("file_id", "line_offset", "line", "batch_id"))

        lines = lines_in(buckets)
        touched = arrived.select("file_id").distinct().join(admitted, "file_id", "left_semi")
        # Other files leave after detection: their first lines cost less than a pass over all lines.
        types = (D.detect_formats(lines.drop("batch_id"), uploads(spark, root)).join(touched, "file_id", "left_semi")
                 .withColumn("event_table", event_table))
        earlier = lines.filter(F.col("batch_id") < batch_id).select("file_id", "line_offset")
        verdicts = read_if_written(spark, verdicts_path)
        if verdicts is None:
            types = types.withColumn("whole", F.lit(True))
        else:
            before = streamed_loads(verdicts.filter(F.col("batch_id") < batch_id)).select("file_id", F.col("event_table").alias("_before")).distinct()
            added = arrived.select("file_id", "line_offset").join(earlier, ["file_id", "line_offset"], "left_anti")
            first, last = added.groupBy("file_id").agg(F.min("line_offset").alias("_first")), earlier.groupBy("file_id").agg(F.max("line_offset").alias("_last"))
            late = (F.col("log_type") == D.FTP_LOG) & (F.col("_first") < F.col("_last"))
            grown = (F.col("event_table") == F.col("_before")) & ~F.coalesce(late, F.lit(False))
            types = (types.join(before, "file_id", "left").join(first, "file_id", "left").join(last, "file_id", "left")
                     .select("file_id", "log_type", "event_table", (~F.coalesce(grown, F.lit(False))).alias("whole")))
        run = uuid.uuid4().hex
        types = keep_formats(spark, types)
        # At most BUCKETS rows per format and value of whole.
        found = types.select("log_type", "whole", bucket_of(F.col("file_id")).alias("_bucket")).distinct().collect()
        present = {(r["log_type"], r["whole"]) for r in found}

        def load(log_type: str) -> None:
            # A format is parsed from the buckets that hold its files.
            source = lines_in(sorted({r["_bucket"] for r in found if r["log_type"] == log_type}))
            mine = types.filter(F.col("log_type") == log_type)
            if (log_type, False) not in present:
                rows = parse_by_type(source.drop("batch_id"), mine, log_type)
            else:
                stored = (source.filter(F.col("batch_id") < batch_id).select("file_id", "line_offset")
                          .join(mine.filter(~F.col("whole")), "file_id", "left_semi"))
                if log_type != D.FTP_LOG:
                    # Only vsftpd lines need the lines before them.
                    source = source.join(mine.select("file_id", "whole"), "file_id").filter(F.col("whole") | (F.col("batch_id") == batch_id))
                rows = parse_by_type(source.select("file_id", "line_offset", "line"), mine, log_type).join(stored, ["file_id", "line_offset"], "left_anti")
            write_events(_event_columns(rows), os.path.join(warehouse, EVENT_TABLES[log_type], f"load={run}"))

        with ThreadPoolExecutor(max_workers=len(EVENT_TABLES)) as pool:
            for job in [pool.submit(load, t) for t in EVENT_TABLES if {(t, True), (t, False)} & present]:
                job.result()
        # From here on, the new rows count, and those that a file has in another table no longer do.
        (types.select("file_id", "event_table", "whole", F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(run).alias("load"), F.current_timestamp().alias("written_at"))
         .write.mode("append").parquet(verdicts_path))

    return write


def run_stream(spark: SparkSession, root: str, warehouse: str, available_now: bool = True,
               files_per_trigger: int = 1000):
    """Start (or resume) the ingest stream; returns the StreamingQuery."""
    checkpoint_dir(spark)
    plain_unions(spark)
    warehouse = current_folder(spark, warehouse)
    writer = (line_stream(spark, root, list(LINE_TABLES.values()), files_per_trigger).writeStream
              .foreachBatch(batch_writer(spark, root, warehouse))
              .option("checkpointLocation", os.path.join(warehouse, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_summary(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Per admitted file with staged lines: type, line and row counts."""
    plain_unions(spark)
    warehouse = current_folder(spark, warehouse)
    staged = spark.read.parquet(os.path.join(warehouse, STAGED)).select("file_id", "line_offset", "line")
    admitted = D.admission(uploads(spark, root)).filter("admitted").select("file_id")
    files = staged.select("file_id").distinct().join(admitted, "file_id", "left_semi")
    verdicts = read_if_written(spark, os.path.join(warehouse, VERDICTS))
    if verdicts is None:
        types = files.withColumn("log_type", F.lit(None).cast("string"))
    else:
        log_type = F.create_map(*[F.lit(x) for pair in EVENT_TABLES.items() for x in reversed(pair)])[F.col("event_table")]
        types = files.join(streamed_loads(verdicts).select("file_id", log_type.alias("log_type")).distinct(), "file_id", "left")
    return summary(spark, staged, warehouse, types, types)


def ingest_stream(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run the line stream until all available lines are in, then summarise.

    Without ``warehouse`` a new folder under the session's shared checkpoint
    folder holds the tables, the staged lines and the stream checkpoint.
    """
    if warehouse is None:
        warehouse = os.path.join(checkpoint_dir(spark), f"logsmith-stream-{uuid.uuid4().hex}")
    query = run_stream(spark, root, warehouse)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream_summary(spark, root, warehouse)

"""Hard negatives for contrastive training: rows of another label that score a little below an anchor's positives.

Every anchor is scored against every row, block by block, and a block keeps
only what can be in the result.  Scores travel as keys (anchor, descending
score, kind, id), and the shuffle sorts each partition by them.  One pass over
a sorted partition then does the rest: a positive opens a window of scores, and
the rows of other labels that follow are given to the open windows.  No
anchor's rows are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.rdd import portable_hash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsmith.llm.common import stored
from logsmith.sources.tables import shuffle_partitions

ROWS_PER_BLOCK = 1 << 11
POSITIVE, NEGATIVE = 0, 1
BLOCK = "ids binary, labels binary, vectors binary, limits binary"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` (multiplied by ``scale`` and rounded down) of all rows that can take part, each id once."""
    usable = rows.filter("vec_id is not null and label is not null and embedding is not null")
    usable = usable.filter(F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("one")
    return usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(one).select("id", "one.label", "one.vector")


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in blocks, by id: ids, labels, vectors and the scores of an anchor's positives as flat arrays of longs."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by("id").combine_chunks()
        for start in range(0, len(table), ROWS_PER_BLOCK):
            some = table.slice(start, ROWS_PER_BLOCK)
            flat = lambda name: np.array([v for row in some[name].to_pylist() for v in row or []], np.int64)
            columns = [some["id"].to_numpy(), some["label"].to_numpy(), flat("vector"), flat("limits")]
            yield pa.record_batch([pa.array([c.tobytes()], pa.binary()) for c in columns], ["ids", "labels", "vectors", "limits"])


def in_blocks(rows: DataFrame) -> DataFrame:
    return rows.select("id", "label", "vector", "limits").mapInArrow(packed, BLOCK)


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; small numbers go through floating point, which is faster."""
    most = max(1, anchors.shape[1]) * float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0))
    if most >= 2.0**62:
        raise OverflowError("scores do not fit a long: use a smaller scale")
    return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64) if most < 2.0**53 else anchors @ rows.T


def best(found: np.ndarray, allowed: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and column numbers of each row's ``n`` largest allowed numbers; of equal ones the first."""
    least = np.iinfo(np.int64).min
    left = np.where(allowed, found, least)
    for _ in range(n):
        column = left.argmax(1)
        row = np.flatnonzero(left[np.arange(len(left)), column] > least)
        yield row, column[row]
        left[row, column[row]] = least


def candidates(positives: int, negatives: int, window: tuple[int, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a block that can be among an anchor's first ``positives`` or, once these are known, a window's first ``negatives``."""
    for batch in batches:
        for pair in batch.to_pylist():
            ids, labels, vectors, limits = (np.frombuffer(pair[c], np.int64) for c in ("ids", "labels", "vectors", "limits"))
            row_ids, row_labels, row_vectors = (np.frombuffer(pair[f"row_{c}"], np.int64) for c in ("ids", "labels", "vectors"))
            found = scores(vectors.reshape(len(ids), -1), row_vectors.reshape(len(row_ids), -1))
            alike = labels[:, None] == row_labels
            chosen = np.zeros(found.shape, bool)
            if len(limits):
                for limit in limits.reshape(len(ids), -1).T[:, :, None]:
                    inside = ~alike & (window[0] * limit <= 100 * found) & (100 * found <= window[1] * limit)
                    for row, column in best(found, inside, negatives):
                        chosen[row, column] = True
            else:
                for row, column in best(found, alike & (ids[:, None] != row_ids), positives):
                    chosen[row, column] = True
            row, column = np.nonzero(chosen)
            yield pa.record_batch([pa.array(ids[row]), pa.array(found[row, column]), pa.array(row_ids[column])], ["anchor_id", "score", "id"])


def opened(negatives: int, window: tuple[int, int], keys: Iterator[tuple]) -> Iterator[tuple]:
    """Result rows from sorted keys; holds one anchor's open windows at a time."""
    anchor, windows = None, []
    for (anchor_id, below, kind, row_id), _ in keys:
        if anchor_id != anchor:
            anchor, windows = anchor_id, []
        score = -below
        if kind == POSITIVE:
            windows.append([row_id, score, 0])
            continue
        for one in windows:
            if one[2] < negatives and window[0] * one[1] <= 100 * score <= window[1] * one[1]:
                one[2] += 1
                yield anchor, one[0], one[2], row_id, one[1], score


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels inside a window below the positive.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``, all of one length;
    other columns are ignored.  ``is_anchor`` tells which rows are anchors.
    Components are multiplied by ``scale`` and rounded down, so scores (inner
    products) are whole numbers and the same everywhere; if they don't fit a
    long, the job stops.  Higher scores come first, ties by smaller vec_id.
    An anchor's positives are its first ``positives`` other rows of the same
    label.  A negative's score is from ``window[0]`` to ``window[1]`` percent
    of the positive's.  Fewer rows are given where fewer exist.  Rows with a
    null, or a component that is null or not finite, take no part; of rows
    that repeat a vec_id, that with the smallest label and vector does.
    """
    spark = rows.sparkSession
    known = stored(whole_vectors(rows, scale), "vectors")
    anchor_ids = rows.filter(is_anchor).select(F.col("vec_id").cast("long").alias("id")).distinct()
    anchors = known.join(anchor_ids, "id", "left_semi")
    nothing = F.array().cast("array<long>")
    blocks = stored(in_blocks(known.withColumn("limits", nothing)).selectExpr("ids as row_ids", "labels as row_labels", "vectors as row_vectors"), "blocks")

    def against_all(some: DataFrame) -> DataFrame:
        # A stated set of anchors meets every block of rows.
        return in_blocks(some).crossJoin(blocks).mapInArrow(partial(candidates, positives, negatives, window), "anchor_id long, score long, id long")

    in_order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    first = against_all(anchors.withColumn("limits", nothing)).withColumn("place", F.row_number().over(in_order)).filter(F.col("place") <= positives)
    first = stored(first.drop("place"), "positives")
    # All anchors get as many limits; a repeated one changes nothing.
    limits = first.groupBy("anchor_id").agg(F.collect_list("score").alias("some"))
    limits = limits.select(F.col("anchor_id").alias("id"), F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda k: F.get("some", k % F.size("some"))).alias("limits"))
    others = against_all(anchors.join(limits, "id"))
    every = first.withColumn("kind", F.lit(POSITIVE)).union(others.withColumn("kind", F.lit(NEGATIVE)))
    keys = every.rdd.map(lambda r: ((r.anchor_id, -r.score, r.kind, r.id), None))
    in_partitions = keys.repartitionAndSortWithinPartitions(shuffle_partitions(spark), lambda key: portable_hash(key[0]))
    return spark.createDataFrame(in_partitions.mapPartitions(partial(opened, negatives, window)), MINED)

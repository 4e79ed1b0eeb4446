"""Near-duplicate documents by SimHash fingerprints and the anchors of a covering code.

Two fingerprints at most two bits apart have a point between them that is at
most one bit from either.  The anchors are the codewords of the Hamming code
over 63 bits: every point has exactly one within one bit (its covering
radius).  So a fingerprint goes to every anchor within the covering radius
plus its share of the threshold, one bit: 32 anchors at most.  Two linked
fingerprints then meet at an anchor, and only fingerprints at one anchor are
compared.  An anchor can hold no more than 4,034 different fingerprints, so
the work per fingerprint is bounded however many near copies a text has.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.llm.common import free_name, stored
from logsmith.llm.components import components
from logsmith.sources.tables import shuffle_partitions

SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, words: int = 3) -> int:
    """Signed 64-bit fingerprint of UTF-8 text.

    A-Z count as a-z, words are split at ASCII white space, and each run of
    ``words`` words (the whole text if it has fewer) votes with its XXH64
    hash, seed 42.  A bit is set if more than half of the hashes have it.
    Null and blank texts give 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    runs = zip(*(islice(found, i, None) for i in range(words))) if len(found) >= words else [found]
    n, votes = max(1, len(found) - words + 1), np.zeros(64, np.int64)
    hashes = (xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs)
    for start in range(0, n, SHINGLES_AT_ONCE):
        some = np.fromiter(islice(hashes, SHINGLES_AT_ONCE), np.uint64, min(SHINGLES_AT_ONCE, n - start))
        votes += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """SimHash of a text column, as a long."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), words) for t in texts], pa.int64())

    return hashed(text.cast("binary"))


def anchors(point: Column) -> Column:
    """Codewords within two bits of ``point`` (a long whose 64th bit is left out).

    Bit p - 1 has position p.  A codeword's set positions XOR to 0; those of
    ``point`` XOR to s.  Flipping two positions that XOR to s gives each
    codeword wanted; position 0 flips nothing, as it falls on the 64th bit.
    """
    parity = []
    for j in range(6):
        mask = sum(1 << (p - 1) for p in range(1, 64) if p >> j & 1)
        parity.append(F.shiftleft(F.bit_count(point.bitwiseAND(F.lit(mask))) % 2, j))
    s = sum(parity[1:], parity[0])
    one = lambda p: F.call_function("shiftleft", F.lit(1).cast("long"), p - 1)
    flipped = F.transform(F.sequence(F.lit(0), F.lit(63)),
                          lambda p: point.bitwiseXOR(one(p)).bitwiseXOR(one(p.bitwiseXOR(s))).bitwiseAND(F.lit((1 << 63) - 1)))
    return F.array_distinct(flipped)


def links(points: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of different longs of column ``point`` that differ in 1 to ``max_bits`` bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("anchors of this code serve distances of 0 to 2 bits")
    # A fixed number of partitions: each row becomes 32, so packing small ones together would leave few tasks.
    apart = points.select("point").repartition(shuffle_partitions(points.sparkSession), "point").distinct()
    at = apart.select("point", F.explode(anchors(F.col("point"))).alias("anchor"))
    left, right = at.withColumnRenamed("point", "a"), at.withColumnRenamed("point", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Spark's size estimate leaves out that each row became up to 32, and would send one side whole through the driver.
    return left.hint("merge").join(right, (left.anchor == right.anchor) & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def linked_points(prints: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Different fingerprints with their smallest doc_id (``point``, ``head``), and those with links with the ``root`` of their group."""
    points = prints.groupBy("point").agg(F.min("doc_id").alias("head"))
    roots = components(links(points, max_bits))
    return points, points.join(roots, points.point == roots.node).select("point", "root", "head")


def near_copies(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group of near copies of every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest doc_id reachable over links of
    at most ``max_bits`` differing bits.  Null and blank texts share
    fingerprint 0 and link like any other; rows with a null doc_id are kept
    and give no component its id.  An empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("point")), "fingerprints")
    points, linked = linked_points(prints, max_bits)
    lowest = linked.groupBy("root").agg(F.min("head").alias("lowest"))
    found = linked.join(lowest, "root").select("point", "lowest")
    groups = points.join(found, "point", "left").select("point", F.coalesce("lowest", "head").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("point")), 16, "0").alias("fingerprint")
    return prints.join(groups, "point").select("doc_id", digits, "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest doc_id.

    Of rows that repeat this doc_id, one stays in each group: different texts
    with one doc_id do not stand for each other.  Rows without a doc_id stay.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("point")), "fingerprints")
    points, linked = linked_points(prints, max_bits)
    firsts = linked.groupBy("root").agg(F.min(F.when(F.col("head").isNotNull(), F.struct("head", "point"))).alias("kept")).select("kept.head", "kept.point")
    kept = points.join(linked, "point", "left_anti").select("head", "point").unionByName(firsts)
    own = free_name(docs, "point")
    with_id = docs.filter("doc_id is not null").withColumn(own, fingerprint(F.col("text"), words))
    with_id = with_id.join(kept.toDF("doc_id", own), ["doc_id", own], "left_semi").dropDuplicates(["doc_id", own])
    return with_id.select(*docs.columns).unionByName(docs.filter("doc_id is null"))

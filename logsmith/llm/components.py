"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Root of every linked node: columns ``node`` and ``root`` (its smallest reachable node).

    ``links`` has two long columns ``a`` and ``b``, in any direction, repeats
    and self links allowed; rows with a null are no links.  Nodes without a
    link to another node have no row.  An empty table gives an empty table.

    Each round hangs every node's larger neighbours, then its smaller ones,
    on the smallest neighbour.  The table never grows beyond the links, and
    rounds grow with the logarithm of the longest path.  Every round is
    checkpointed to the cluster's shared folder.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.filter("a is not null and b is not null and u > v").distinct().checkpoint()
    before = _digest(edges)
    while before[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select("v", "v").distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    hung = edges.join(low, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return hung.union(low).distinct()

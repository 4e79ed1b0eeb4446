"""Training corpus from raw documents: cleaned, de-duplicated, masked and packed.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is
written as Parquet and read back as the next stage's ``docs``.  All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from logsmith.llm import personal_data, quality_rules, queries, resampling, simhash
from logsmith.llm.common import stored
from logsmith.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
ROWS_TO_PYTHON = "1000"


def in_small_batches(stage: Stage) -> Stage:
    """Has Spark hand fewer rows to Python at once: texts are long, and an executor holds several batches in memory."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_TO_PYTHON)
        return stage(spark, docs, root)

    return run_stage


@in_small_batches
def classify(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents drawn by likeness to those labelled good."""
    return resampling.keep_sampled(docs, read_table(spark, root, "labels"))


@in_small_batches
def apply_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


@in_small_batches
def mask(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Masks personal data in the texts."""
    return personal_data.mask_documents(docs)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near copies", drop_near_copies),
    ("personal data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

"""The document operators applied to stored tables: one function of (spark, folder) each."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.llm import alignment, decontamination, katz, licenses, packing, personal_data, pieces, quality_rules, resampling, simhash, warc
from logsmith.session import checkpoint_dir
from logsmith.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the setting TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document: fingerprint and smallest linked doc_id."""
    return simhash.near_copies(read_table(spark, root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document piece in training sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    cut = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.pack(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """All web pages written to WARC files (in ``path`` or a new shared folder) and read back, without their payloads."""
    path = path or f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, root, "pages"), path, dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License notices named or quoted in every document."""
    return licenses.find_notices(read_table(spark, root, "documents"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document by its likeness to those labelled good, and whether it was drawn."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.find_personal_data(read_table(spark, root, "documents"))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and the SHA-256 of the text that they decode to."""
    found = pieces.encode(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"), decode=True)
    return found.select("doc_id", "ids", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them, chosen by a checksum of doc_id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return katz.score(read_table(spark, root, "documents"), held_out)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of ten words that stand in every document."""
    return decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def token_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of tokens of a byte-level tokenizer and a SentencePiece model that cover the same bytes of every document."""
    return alignment.align(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))

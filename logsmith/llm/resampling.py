"""Quality classifier by importance resampling.

Two generative models of hashed word n-grams, one of known good documents and
one of the whole corpus, give each document a weight: how much likelier the
good model makes its text.  Gumbel noise on the logarithm of the weight turns
the largest k keys into a sample of k documents drawn by weight.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.llm.common import free_name, stored

BUCKETS = 1 << 14
TARGET_DOCUMENTS = 20_000
PRIOR = 1000.0  # n-grams of raw text that smooth the target model
CACHED_TOKENS = 1 << 16
STEPS = 4096
TOKEN = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")


class TokenHashes(dict):
    def __missing__(self, token: bytes) -> int:
        if len(self) >= CACHED_TOKENS:
            self.clear()
        value = self[token] = zlib.crc32(token)
        return value


HASHES = TokenHashes()


def ngrams(text: bytes | None) -> np.ndarray:
    """Buckets of all words, runs of signs, and pairs of them; A-Z count as a-z."""
    tokens = TOKEN.findall((text or b"").lower())
    ids = np.fromiter(map(HASHES.__getitem__, tokens), np.uint64, len(tokens))
    return np.concatenate([ids, ids[:-1] * np.uint64(0x9E3779B97F4A7C15) + ids[1:] >> np.uint64(20)]).astype(np.int64) % BUCKETS


def log_ratios(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Logarithm of target to raw probability of each bucket, and the share of target rows in ``labels``.

    The target model learns from up to ``TARGET_DOCUMENTS`` documents labelled
    good and not toxic, the raw model from all documents.  Without such labels
    all ratios are 0.
    """
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("int"))).first()[0] or 1.0
    target = labels.filter(good & F.col("doc_id").isNotNull()).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
    known = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(target.withColumn("target", F.lit(True))), "doc_id", "left")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, is_target in zip(*batch.columns):
                one = np.bincount(ngrams(text.as_py()), minlength=BUCKETS)
                counts[0] += one
                if is_target.as_py():
                    counts[1] += one
        used = np.flatnonzero(counts[0])
        yield pa.record_batch([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "n", "n_target"])

    totals = known.select("text", "target").mapInArrow(counted, "bucket long, n long, n_target long").groupBy("bucket").agg(F.sum("n"), F.sum("n_target"))
    raw, target_counts = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, n, n_target in totals.collect():  # one row per bucket at most
        raw[bucket], target_counts[bucket] = n, n_target
    raw /= max(1.0, raw.sum())
    smooth = (target_counts + PRIOR * raw) / (target_counts.sum() + PRIOR)
    return np.log(np.divide(smooth, raw, out=np.ones(BUCKETS), where=raw > 0)), share


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array([float(ratios[ngrams(t.as_py())].sum()) for t in texts], pa.float64())

    return weigh(text.cast("binary"))


def gumbel(key: Column) -> Column:
    """Standard Gumbel noise that depends on ``key`` alone, so a repeated task draws it again."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit("gumbel")), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int) -> float:
    """Exact k-th largest number of the one double column of ``values``; minus infinity if it has fewer.

    Counts in 4,096 equal steps between the ends, then again within the step that holds the k-th.
    """
    values = values.toDF("x").filter("x is not null")
    low, high, n = values.agg(F.min("x"), F.max("x"), F.count("x")).first()
    if n < k:
        return float("-inf")
    while low < high:
        step = F.least(F.floor((F.col("x") - low) / (high - low) * STEPS), F.lit(STEPS - 1))
        found = values.filter(F.col("x").between(low, high)).groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("x"), F.max("x"))
        for _, n, low, high in sorted(found.collect(), reverse=True):
            if n >= k:
                break
            k -= n
    return low


def sampled(docs: DataFrame, labels: DataFrame, k: int | None = None) -> tuple[DataFrame, np.ndarray, float]:
    """Weights and keys of all rows, with the log ratios and the smallest key that is kept."""
    ratios, share = log_ratios(docs, labels)
    weighed = docs.select("doc_id", log_weight(F.col("text"), ratios).alias("log_weight"))
    weighed = stored(weighed.withColumn("key", F.col("log_weight") + gumbel(F.col("doc_id"))), "weights")
    if k is None:
        likely = F.least(F.lit(1.0), share * F.exp(F.least(F.col("log_weight"), F.lit(50.0))))
        k = round(weighed.agg(F.sum(likely)).first()[0] or 0)
    return weighed, ratios, kth_largest(weighed.select("key"), k) if k else float("inf")


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None) -> DataFrame:
    """Draws ``k`` rows of ``docs`` (``doc_id``, ``text``) by their likeness to the documents labelled good.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1).  Left out,
    ``k`` is the number of documents expected to be of the good kind.
    Returns for every row ``doc_id``, ``log_weight``, ``key`` and ``kept``;
    rows whose key equals the k-th largest are all kept, so repeated rows
    stay or go together.  Null and empty texts weigh 0 (in logarithm).
    """
    weighed, _, least = sampled(docs, labels, k)
    return weighed.withColumn("kept", F.col("key") >= least)


def keep_sampled(docs: DataFrame, labels: DataFrame, k: int | None = None) -> DataFrame:
    """The rows of ``docs`` that ``resample`` keeps, with their columns unchanged."""
    _, ratios, least = sampled(docs, labels, k)
    weight = free_name(docs, "log_weight")
    return docs.withColumn(weight, log_weight(F.col("text"), ratios)).filter(F.col(weight) + gumbel(F.col("doc_id")) >= least).drop(weight)

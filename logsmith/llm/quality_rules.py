"""Rule-based quality verdicts: counts of bad signs, and bands of compression ratios.

Repetitive text compresses too well and random text too badly.  A document
is held against the band for its length, as a whole and in fixed chunks, so
that one bad part of a long document shows too.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.llm.common import free_name

SYMBOLS = b"#*$%&|<>"
# Smallest UTF-8 length of a text, and the lowest and highest ratio of its bytes to its compressed bytes.
BANDS = [(0, 0.0, 4.0), (256, 1.15, 4.0), (1024, 1.4, 4.5), (4096, 1.6, 5.5), (16384, 1.7, 7.0)]
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.5

FIELDS = [("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
          ("ratio", pa.float64()), ("usual", pa.bool_()), ("bad_chunks", pa.float64())]
SQL_TYPES = {pa.int64(): "bigint", pa.float64(): "double", pa.bool_(): "boolean"}


@lru_cache(1)
def compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)


def ratio(data: bytes) -> float:
    return len(data) / len(compressor().compress(data))


def in_band(size: int, value: float) -> bool:
    """Whether a compression ratio is usual for a text of ``size`` bytes."""
    low, high = next(band[1:] for band in reversed(BANDS) if size >= band[0])
    return low <= value <= high


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Number of words inside runs of ``size`` words that occur twice or more in the text."""
    first: dict[tuple, int] = {}
    starts = set()
    for at, run in enumerate(zip(*(islice(words, i, None) for i in range(size)))):
        seen = first.setdefault(run, at)
        if seen != at:
            starts.update((seen, at))
    total, covered = 0, 0
    for at in sorted(starts):
        total += at + size - max(at, covered)
        covered = at + size
    return total


def measures(text: bytes | None) -> tuple:
    """The values of ``FIELDS`` for one UTF-8 text; null counts as empty."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = b"".join(words)
    chunks = [text[i:i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    bad = sum(len(c) for c in chunks if not in_band(len(c), ratio(c)))
    whole = ratio(text) if text else 0.0
    return (len(words), len(letters.decode()), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            whole, in_band(len(text), whole), bad / max(1, len(text)))


def measured(text: Column) -> Column:
    """Struct of all measures of a text column."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:{SQL_TYPES[kind]}" for name, kind in FIELDS) + ">")
    def of(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(measures(t.as_py()) for t in texts))) or [[]] * len(FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, FIELDS)], [name for name, _ in FIELDS])

    return of(text.cast("binary"))


def verdict(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name``: all measures, ``base_failed`` and ``kept``.

    A text fails outright with fewer than 10 words, or with over a fifth of
    its words in repeated runs.  The others are kept if their compression
    ratio lies in the band for their length, and at most half of their bytes
    lie in chunks outside it.  Null and blank texts fail.
    """
    raw = free_name(docs, "measured")
    at = lambda field: F.col(f"{raw}.{field}")
    failed = (at("n_words") < 10) | (100 * at("n_repeat_words") > 20 * at("n_words"))
    kept = ~failed & at("usual") & (at("bad_chunks") <= MAX_BAD_CHUNKS)
    fields = [at(field).alias(field) for field, _ in FIELDS]
    out = docs.withColumn(raw, measured(F.col("text")))
    return out.withColumn(name, F.struct(*fields, failed.alias("base_failed"), kept.alias("kept"))).drop(raw)


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs``: ``doc_id`` and the fields of ``verdict``."""
    return verdict(docs.select("doc_id", "text"), "rules").select("doc_id", "rules.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    name = free_name(docs, "rules")
    return verdict(docs, name).filter(F.col(name)["kept"]).drop(name)

"""Token pieces of documents, packed into fixed-length training sequences.

A sequence is a bin with three capacities: tokens, documents, and attention
cost (the sum of squared piece lengths, as attention stays within a piece).
Pieces are placed longest first.  Each goes to the open sequence that has
room in every capacity and is left with the smallest weighted residual norm
(or has the largest weighted dot product of piece and residual).
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.llm.common import free_name, stored

PIECES = "piece int, start long, length long, ids binary"
CACHED_WORDS = 1 << 19
BYTES_AT_ONCE = 4 << 20
PIECES_PER_BLOCK = 1 << 15
END_SIGNS = b".,;:!?%&*$#()"  # of no contraction and no special token
FIRST_BEYOND_LATIN = "\u0250"  # letters before it are in normal form, and their case doesn't depend on their neighbours


class WordIds(dict):
    """Token ids of words, as packed little-endian 32-bit numbers, found on first use; forgets all when full.

    The tokenizer joins nothing across white space, or across the border of
    letters and other signs, and it folds case.  So words can be looked up
    one by one, and a plain word goes straight to the vocabulary's merges.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.merges, self.letters = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        low, head = word.lower(), word.rstrip(END_SIGNS)
        if word.isalpha():
            ids = self[low] if low != word else pack_ids([t.id for t in self.merges.tokenize(low.decode())])
        elif len(head) < len(word) and head.decode()[-1:].isalpha():
            ids = self[head] + self[word[len(head):]]
        else:
            text = word.decode()
            lower = text.lower()
            if lower.isalpha() and max(lower) < FIRST_BEYOND_LATIN:
                ids = pack_ids([t.id for t in self.merges.tokenize(self.letters.pre_tokenize_str(lower)[0][0])])
            else:
                ids = pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    """One cache for all tasks of a worker process."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every document, cut only where it is longer than ``size``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a ``tokenizers`` file whose pre-tokenizer
    splits at white space.  Each document ends with ``end_id``; a null or
    empty text is that one token.  Returns a row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).
    """
    end = struct.pack("<I", end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = word_ids(tokenizer)
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = vocabulary.of(text.as_py() or b"") + end
                for k, at in enumerate(range(0, len(found), 4 * size)):
                    part = found[at:at + 4 * size]
                    rows.append((doc_id.as_py(), k, at // 4, len(part) // 4, part))
                held += len(found)
                if held >= BYTES_AT_ONCE:
                    yield batch_of(rows, batch.schema)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows, batch.schema)
                rows, held = [], 0
        vocabulary.clear()  # what the worker does next needs the memory

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(cut, f"doc_id {doc_id}, {PIECES}")


def batch_of(rows: list[tuple], read: pa.Schema) -> pa.RecordBatch:
    types = [read.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids"])


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float] = (1.0, 0.1, 0.1),
             score: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length under (token, document, attention) capacities; a lone piece always gets a bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    limit = np.array(capacity, float)
    scale = np.array(weights) / limit**2
    smallest = lengths.min() if len(lengths) else 0
    left, number, n_open, made = np.zeros((3, 1024)), np.zeros(1024, np.int64), 0, 0
    for i in order:
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        rest = left[:, :n_open] - need[:, None]
        fits = np.flatnonzero((rest >= 0).all(0))
        if len(fits):
            of = rest[:, fits]
            best = fits[np.argmin(scale @ (of * of)) if score == "norm" else np.argmax((scale * need) @ left[:, fits])]
            offsets[i], bins[i] = limit[0] - left[0, best], number[best]
            left[:, best] -= need
        else:
            if n_open == len(number):
                left, number = np.concatenate([left, np.zeros_like(left)], 1), np.concatenate([number, np.zeros_like(number)])
            best, bins[i], made = n_open, made, made + 1
            left[:, best], number[best], n_open = limit - need, bins[i], n_open + 1
        if left[0, best] < smallest or left[1, best] < 1:  # full: the last open bin takes its place
            n_open -= 1
            left[:, best], number[best] = left[:, n_open], number[n_open]
    return bins, offsets


def pack(pieces: DataFrame, size: int = 2048, max_documents: int | None = None, max_attention: int | None = None,
         score: str = "norm") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``size``.

    Every row keeps its place in no more than one sequence, and offsets in a
    sequence have no gaps.  Columns of these two names are replaced.  Left
    out, the document and attention capacities are what ``size`` tokens can
    need at most.  Rows are dealt evenly into blocks of about 32,768, each
    packed by itself, so a block may leave one sequence part-filled.  Keep
    the rows narrow: a block is held in memory.
    """
    capacity = (size, max_documents or size, max_attention or size * size)
    pieces = pieces.drop("sequence_id", "offset")
    row, block = free_name(pieces, "row"), free_name(pieces, "block")
    pieces = stored(pieces.withColumn(row, F.monotonically_increasing_id()), "pieces")
    blocks = max(1, round(pieces.count() / PIECES_PER_BLOCK))
    columns = [c for c in pieces.columns if c != row]

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(row)
        bins, offsets = best_fit(frame["length"].to_numpy(np.int64), capacity, score=score)
        return frame[columns].assign(sequence_id=(int(frame[block].iloc[0]) << 32) + bins, offset=offsets)

    dealt = pieces.withColumn(block, F.pmod(F.xxhash64(row), F.lit(blocks)))
    schema = pieces.drop(row).schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy(block).applyInPandas(packed, schema)


def packed_ids(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """Sequences as ``sequence_id``, ``length`` and ``ids``, from pieces with their ids and their places.

    ``pieces`` comes from ``token_pieces``, ``placed`` from ``pack``; both by
    unique (``doc_id``, ``piece``).
    """
    parts = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces, ["doc_id", "piece"])
    whole = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (parts.groupBy("sequence_id").agg(F.sum("length").alias("length"), whole.alias("parts"))
            .select("sequence_id", "length", F.expr("aggregate(parts, x'', (a, p) -> a || p.ids)").alias("ids")))



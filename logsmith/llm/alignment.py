"""Alignment of two tokenizers: the shortest groups of tokens that cover the same bytes.

Every token points to the token of the other tokenizer that reaches farthest
right among those it overlaps.  Following pointers leads to the token where
both tokenizers next end together.  Pointers are doubled (each takes the
pointer of its target) for all tokens at once until none moves, so a chain of
n tokens takes about log2(n) steps.  Tokens with one last token are a group.

The last tokens of a group are linked.  How often each pair of ids is linked
is counted over all texts by Spark: a batch of texts names each of its pairs
once, and gets the total back.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.llm.common import squeezed, stored, unsqueezed
from logsmith.sources.tables import shuffle_partitions

TOKENS_AT_ONCE = 1 << 19
SLICE = 1 << 20
# Both tokenizers start a token at a blank between two of these letters.
BORDER = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")
LONG_BLANKS = re.compile(r"\s{1000}")
# Split pattern of byte-level tokenizers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string())]
BATCH = pa.schema([("source", pa.int64()), ("texts", pa.list_(pa.struct(TEXT))), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("links", pa.binary())])
BATCH_COLUMNS = "source long, texts array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, groups_sha256: string>>, pairs array<long>, counts array<long>, links binary"


class Tokenizers:
    """A byte-level tokenizer and a SentencePiece model; ``lengths`` has the length in bytes of each id, for either."""

    def __init__(self, byte_file: str, piece_file: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(byte_file, encoding="utf-8") as file:
            loaded = json.load(file)
        special = {t["content"] for t in loaded["added_tokens"]}
        # The file writes bytes that are no visible Latin-1 sign as the letters from U+0100 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in loaded["model"]["vocab"].items() if t not in special}
        self.byte_file = byte_file
        self.split = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.model = SentencePieceProcessor(model_file=piece_file)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        lengths[list(ranks.values())] = [len(t) for t in ranks]
        self.lengths = lengths, np.array([1 if self.model.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in enumerate(names)], np.int32)

    @cached_property
    def slower(self):
        """The byte-level file's own tokenizer, for runs of blanks too long for the faster one's split pattern."""
        from tokenizers import Tokenizer

        loaded = Tokenizer.from_file(self.byte_file)
        loaded.encode_special_tokens = True
        return loaded

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of the text after one blank; none if a tokenizer changes the text, which shows in its length."""
        spaced = " " + text
        a = self.slower.encode(spaced, add_special_tokens=False).ids if LONG_BLANKS.search(spaced) else self.split(spaced)
        found = np.array(a, np.uint16), np.array(self.model.encode(text), np.uint16)
        size = len(spaced.encode())
        return found if all(lengths[ids].sum() == size for lengths, ids in zip(self.lengths, found)) else None


@lru_cache(1)
def tokenizers(byte_file: str, piece_file: str) -> Tokenizers:
    """Loaded once for all tasks of a worker process."""
    return Tokenizers(byte_file, piece_file)


def slices(text: str) -> Iterator[str]:
    """The text cut at blanks where both tokenizers start a token, about every ``SLICE`` characters; these blanks are left out."""
    start = 0
    while start < len(text):
        cut = BORDER.search(text, start + SLICE)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end + 1


def tokens_before(ends: np.ndarray) -> np.ndarray:
    """How many tokens end at or before each byte."""
    marks = np.zeros(ends[-1] + 1, np.int32)
    marks[ends] = 1
    return np.cumsum(marks, dtype=np.int32)


def groups_of(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of each token, from the sorted end offsets of the tokens of two tokenizers over one text."""
    n, m = len(ends_a), len(ends_b)
    last_b = tokens_before(ends_b)[ends_a - 1]  # the token of B with a token of A's last byte
    last_a = tokens_before(ends_a)[ends_b - 1]
    terminal = ends_a[last_a] == ends_b
    points = np.concatenate([last_b + np.int32(n), np.where(terminal, np.arange(n, n + m, dtype=np.int32), last_a)])
    while True:
        farther = points[points]
        if np.array_equal(farther, points):
            break
        points = farther
    found = (np.cumsum(terminal, dtype=np.int32) - np.int32(1))[points - n]
    return found[:n], found[n:]


@lru_cache(1)
def digits() -> np.ndarray:
    """Decimal digits of all 16-bit numbers, as rows of six bytes: leading ones zero, the last a comma."""
    numbers = np.arange(1 << 16)[:, None] // [10000, 1000, 100, 10, 1]
    rows = np.where((numbers > 0) | (np.arange(5) == 4), numbers % 10 + ord("0"), 0)
    return np.pad(rows, ((0, 0), (0, 1)), constant_values=ord(",")).astype(np.uint8)


def written(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;``, and the place in it where each group ends."""
    order = np.empty(len(a) + len(b), np.uint16)
    at_a, at_b = np.arange(len(a)) + np.append(0, last_b + 1)[group_a], np.arange(len(b)) + (last_a + 1)[group_b]
    order[at_a], order[at_b] = a, b
    rows = digits()[order]
    rows[at_a[last_a], 5], rows[at_b[last_b], 5] = ord("|"), ord(";")
    size = (order > 9).astype(np.int8) + (order > 99) + (order > 999) + (order > 9999) + 2
    text = rows.ravel()
    return text[text != 0], np.cumsum(size, dtype=np.int64)[at_b[last_b]]


class Aligned:
    """Texts whose slices are aligned together, many tokens at once."""

    def __init__(self, lengths_a: np.ndarray, lengths_b: np.ndarray):
        self.lengths = lengths_a, lengths_b
        self.texts, self.hashes, self.links, self.waiting, self.tokens = [], [], [], [], 0

    def add(self, doc_id: int | None, parts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.texts.append([doc_id, 0, 0, 0])
        self.hashes.append(hashlib.sha256())
        for a, b in parts:
            self.waiting.append((len(self.texts) - 1, a, b))
            self.tokens += len(a) + len(b)
            if self.tokens >= TOKENS_AT_ONCE:
                self.align()

    def align(self) -> None:
        if not self.waiting:
            return
        of_text, parts_a, parts_b = zip(*self.waiting)
        self.waiting, self.tokens = [], 0
        a, b = np.concatenate(parts_a), np.concatenate(parts_b)
        ends_a, ends_b = (np.cumsum(lengths[ids], dtype=np.int32) for lengths, ids in zip(self.lengths, (a, b)))
        group_a, group_b = groups_of(ends_a, ends_b)
        last_a, last_b = (np.flatnonzero(np.append(np.diff(group), 1)) for group in (group_a, group_b))
        text, ends = written(a, b, group_a, group_b, last_a, last_b)
        self.links.append(a[last_a].astype(np.int64) << 16 | b[last_b])
        # A slice ends with a group.
        until = group_a[np.cumsum([len(p) for p in parts_a]) - 1] + 1
        start = 0
        for k, one_a, one_b, n, n_before in zip(of_text, parts_a, parts_b, until, [0, *until]):
            known = self.texts[k]
            # The separator after a slice's last group stands before the next slice.
            self.hashes[k].update((b";" if known[3] else b"") + text[start:ends[n - 1] - 1].tobytes())
            known[1:] = known[1] + len(one_a), known[2] + len(one_b), known[3] + int(n - n_before)
            start = ends[n - 1]

    def row(self, source: int) -> pa.RecordBatch:
        self.align()
        links = np.concatenate([np.zeros(0, np.int64), *self.links])
        pairs, counts = np.unique(links, return_counts=True)
        at = np.searchsorted(pairs, links)
        texts = [(*known, done.hexdigest() if known[3] else "") for known, done in zip(self.texts, self.hashes)]
        texts = pa.StructArray.from_arrays([pa.array(c, f[1]) for c, f in zip(zip(*texts), TEXT)], [f[0] for f in TEXT])
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.record_batch([pa.array([source]), whole(texts), whole(pa.array(pairs)), whole(pa.array(counts, pa.int64())), pa.array([squeezed(at.astype(np.uint32))])], schema=BATCH)


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Groups of tokens of every row of ``docs`` (``doc_id``, ``text``; others are ignored), after one leading blank.

    ``byte_file`` is a byte-level ``tokenizers`` file (A) and ``piece_file`` a
    SentencePiece model with single-byte pieces (B), both of up to 65,536
    ids.  Names of special tokens are plain text.  Returns ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose pair of ids is the most frequent of all pairs with that id
    of B), ``count_sum`` (how often the pairs of the text's links are linked
    in all texts, added up) and ``groups_sha256``, the hash of all groups
    written as ``a1,a2|b1;a3|b2,b3``.  Texts that are null, empty, or not
    spelt exactly by both tokenizers have zeros and an empty hash.  Repeated
    rows each give a row; an empty table gives none.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers(byte_file, piece_file)
        found, links = Aligned(*known.lengths), 0
        source = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                parts = [known.ids(part) for part in slices(text.as_py() or "")]
                found.add(doc_id.as_py(), parts if all(parts) else [])
                links += sum(len(b) for _, b in filter(None, parts))
                if links >= 2 * TOKENS_AT_ONCE:
                    yield found.row(source)
                    found, links, source = Aligned(*known.lengths), 0, source + 1
        if found.texts:
            yield found.row(source)

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, links, known in zip(batch["texts"], batch["links"], batch["known"]):
                texts, n = texts.values, 0
                sizes = texts.field("n_groups").to_numpy()
                at = unsqueezed(links.as_py(), "u4")
                best, counts = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
                if len(at):
                    facts = known.values
                    filled, starts = sizes > 0, (np.cumsum(sizes) - sizes)[sizes > 0]
                    best[filled] = np.add.reduceat(facts.field("best").to_numpy(zero_copy_only=False)[at].astype(np.int64), starts)
                    counts[filled] = np.add.reduceat(facts.field("n").to_numpy()[at], starts)
                columns = [texts.field(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")]
                yield pa.record_batch([*columns, pa.array(best), pa.array(counts), texts.field("groups_sha256")],
                                      ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    batches = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, BATCH_COLUMNS), "aligned")
    asked = batches.select("source", F.inline(F.arrays_zip("pairs", "counts"))).repartition(shuffle_partitions(docs.sparkSession), "pairs")
    totals = asked.groupBy("pairs").agg(F.sum("counts").alias("n"))
    highest = totals.groupBy(F.col("pairs").bitwiseAND(F.lit(0xFFFF)).alias("b")).agg(F.max("n").alias("highest"))
    facts = totals.join(highest, F.col("pairs").bitwiseAND(F.lit(0xFFFF)) == F.col("b")).select("pairs", "n", (F.col("n") == F.col("highest")).alias("best"))
    answers = asked.join(facts, "pairs").groupBy("source").agg(F.array_sort(F.collect_list(F.struct("pairs", "n", "best"))).alias("known"))
    both = batches.select("source", "texts", "links").join(answers, "source", "left").select("texts", "links", "known")
    return both.mapInArrow(rated, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")

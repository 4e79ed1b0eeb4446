"""SentencePiece encoding and decoding over a lattice of pieces kept in tables.

The different words of all documents are cut into all substrings of bounded
length.  Those that join to the piece table are the edges of the word's
lattice.  A fold over the edges, from the best score down and from left to
right, drops the border inside an edge whenever exactly one is left there:
these are the merges of a byte-pair model, whose pieces never score better
than their parts.  The documents are then put together from their words.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from logsmith.sources.tables import shuffle_partitions

SPACE = "▁"
WORDS_AT_ONCE = 1 << 16
TEXTS_AT_ONCE = 500
PARTITIONS_PER_GROUP = 2
# A word starts with the blanks before it.  Where no piece joins letters to other signs, these are words of their own.
WORD = " +[^ ]*"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"  # Latin ones
LONG_WORD = 64  # longer ones are cut wherever no piece joins two neighbouring characters; shorter ones aren't worth the look
FINE_WORD = f" *[{LETTERS}]+| *[^ {LETTERS}]+| +"


def piece_table(spark: SparkSession, model: str) -> DataFrame:
    """Pieces of a byte-pair model with blanks as they stand in text: ``piece``, ``id``, ``score``; one row per piece."""
    pieces, _ = vocabulary(model)
    return spark.createDataFrame([(p.replace(SPACE, " "), i, s) for p, i, s in pieces], "piece string, id int, score double")


def vocabulary(model: str) -> tuple[list[tuple[str, int, float]], int]:
    """Text pieces with id and score, and the id of byte 0; the other bytes follow it."""
    from sentencepiece import SentencePieceProcessor

    loaded = SentencePieceProcessor(model_file=model)
    byte = loaded.piece_to_id("<0x00>")
    if loaded.id_to_piece(byte + 255) != "<0xFF>":
        raise ValueError("the model has no pieces for single bytes")
    plain = [i for i in range(loaded.vocab_size()) if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) or loaded.is_unused(i))]
    pieces = [(loaded.id_to_piece(i), i, loaded.get_score(i)) for i in plain]
    if any(SPACE in p.lstrip(SPACE) for p, _, _ in pieces):
        raise ValueError("the model has pieces that reach across words")
    return pieces, byte


def word_pattern(pieces: list[tuple[str, int, float]]) -> re.Pattern:
    """The finest cut into words that no piece reaches across."""
    mixed = re.compile(f"[{LETTERS}][^ {LETTERS}]|[^ {LETTERS}][{LETTERS}]")
    return re.compile(WORD if any(mixed.search(p.replace(SPACE, " ")) for p, _, _ in pieces) else FINE_WORD)


def word_cutter(pieces: list[tuple[str, int, float]]) -> Callable[[str], list[str]]:
    """A function that cuts a text into words that no piece reaches across."""
    pattern = word_pattern(pieces)
    joined = {a + b for p, _, _ in pieces for a, b in pairwise(p.replace(SPACE, " "))}

    def parts(word: str) -> list[str]:
        if len(word) <= LONG_WORD:
            return [word]
        borders = [0, *(i for i in range(1, len(word)) if word[i - 1:i + 1] not in joined), len(word)]
        return [word[a:b] for a, b in pairwise(borders)]

    def words(text: str) -> list[str]:
        found = pattern.findall(text)
        return found if max(map(len, found), default=0) <= LONG_WORD else [part for word in found for part in parts(word)]

    return words


@lru_cache(1)
def coders() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()


@F.arrow_udf(BinaryType())
def squeezed(texts: pa.Array) -> pa.Array:
    """Compressed texts, each with a leading blank unless it is empty; the model's sign for a blank counts as one."""
    spaced = (" " + text.replace(SPACE, " ") if text else "" for text in (t.as_py() for t in texts))
    return pa.array([coders()[0].compress(text.encode()) for text in spaced], pa.binary())


def unsqueezed(text: pa.Scalar) -> str:
    return coders()[1].decompress(text.as_py()).decode()


def merged(word: Column, edges: Column) -> Column:
    """Borders of a word's pieces: places in the word from 0 to its length, after all merges along ``edges``."""

    def merge(borders: Column, edge: Column) -> Column:
        at = F.array_position(borders, -edge.back).cast("int")
        return F.when((at > 0) & (F.get(borders, at + 1) == edge.end), F.array_remove(borders, F.get(borders, at))).otherwise(borders)

    # Runs of blanks all have one score: the left one grows first, and a part of it comes before the whole.
    return F.aggregate(F.sort_array(edges), F.sequence(F.lit(0), F.char_length(word)), merge)


def packed_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def encode(docs: DataFrame, model: str, decode: bool = False) -> DataFrame:
    """Piece ids of every row of ``docs`` (``doc_id``, ``text``; others are ignored): ``doc_id`` and ``ids``.

    ``model`` is the path of a SentencePiece byte-pair model with single-byte
    pieces and no rewriting of text.  Null and empty texts have no ids;
    repeated rows each give a row.  Documents are dealt into groups, one per
    two shuffle partitions.  A word is encoded once, and its ids go to each group
    that has it.  With ``decode``, the ids are also turned back into text:
    ``decoded``.
    """
    spark = docs.sparkSession
    pieces, byte = vocabulary(model)
    longest, words_of, partitions = max(len(p) for p, _, _ in pieces), word_cutter(pieces), shuffle_partitions(spark)
    groups = -(-partitions // PARTITIONS_PER_GROUP)
    number = {p.replace(SPACE, " "): i for p, i, _ in pieces}
    text_of = decoder(pieces, byte)

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, set[str]] = {}
        for batch in batches:
            for group, text in zip(batch["group"].to_pylist(), batch["text"]):
                found.setdefault(group, set()).update(words_of(unsqueezed(text)))
        for group, words in found.items():
            every = pa.array(sorted(words), pa.string())  # neighbours compress well
            for start in range(0, len(every), WORDS_AT_ONCE):
                some = every.slice(start, WORDS_AT_ONCE)
                yield pa.record_batch([pa.array([group] * len(some), pa.int64()), some], ["of_group", "word"])

    def ids_of(word: str, borders: list[int]) -> bytes:
        ids = []
        for piece in (word[a:b] for a, b in pairwise(borders)):
            ids += [number[piece]] if piece in number else [byte + b for b in piece.encode()]
        return array("i", ids).tobytes()

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One compressed table of words and ids per group; rows of one word stand together, so its ids are made once."""
        parts: dict[int, list[pa.RecordBatch]] = {}
        for batch in filter(len, batches):
            words, group = batch["word"], batch["of_group"].to_numpy()
            new = np.append(True, pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)).astype(bool)
            first = batch.select(["word", "borders"]).filter(pa.array(new))
            ids = pa.array(map(ids_of, first["word"].to_pylist(), first["borders"].to_pylist()), pa.binary())
            both = pa.record_batch([words, ids.take(pa.array(np.cumsum(new) - 1))], ["word", "ids"])
            order = np.argsort(group, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                parts.setdefault(int(group[rows[0]]), []).append(both.take(pa.array(rows)))
        for group, some in parts.items():
            yield pa.record_batch([pa.array([group], pa.int64()), pa.array([packed_table(pa.Table.from_batches(some).combine_chunks())], pa.binary())], ["of_group", "words"])

    def assemble(texts: pa.Table, answers: pa.Table) -> pa.Table:
        ids = {}
        for packed in answers["words"]:
            words = pa.ipc.open_stream(packed.as_buffer()).read_all()
            ids.update(zip(words["word"].to_pylist(), words["ids"].to_pylist()))
        names = {"doc_id": texts.schema.field("doc_id").type, "ids": pa.list_(pa.int32())} | ({"decoded": pa.string()} if decode else {})
        made = []
        for some in texts.to_batches(max_chunksize=TEXTS_AT_ONCE):
            joined = [b"".join(map(ids.__getitem__, words_of(unsqueezed(text)))) for text in some["text"]]
            ends = np.cumsum([0, *(len(j) // 4 for j in joined)])
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(joined))])
            columns = [some["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)]
            if decode:
                columns.append(pa.array([text_of(np.frombuffer(j, np.int32)).decode() for j in joined], pa.string()))
            made.append(pa.record_batch(columns, list(names)))
        return pa.Table.from_batches(made, pa.schema(names))

    group = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(groups)).alias("group")
    dealt = docs.select("doc_id", squeezed("text").alias("text"), group).repartition(partitions, "group")
    asked = dealt.mapInArrow(distinct_words, "of_group long, word string").repartition(partitions, "word")
    # The smallest group keeps this branch's columns equal to those of the join below, so that the words are shuffled once.
    words = asked.groupBy("word").agg(F.min("of_group").alias("first_group"))
    starts = words.select("*", F.explode(F.sequence(F.lit(0), F.char_length("word") - 1)).alias("start"))
    # Single characters are pieces as they stand: edges have two or more.  One row without an edge keeps each word.
    ends = starts.select("*", F.explode(F.sequence(F.col("start") + 1, F.least(F.col("start") + longest, F.char_length("word")))).alias("end"))
    cut = ends.filter("end > start + 1 or end = 1").withColumn("piece", F.expr("substring(word, start + 1, end - start)"))
    known = F.broadcast(piece_table(spark, model).select(F.col("piece").alias("known"), "score", F.xxhash64("piece").alias("hash")))
    edges = cut.join(known, F.xxhash64("piece") == F.col("hash"), "left").filter("known is not null or end = 1")
    edge = F.when((F.col("piece") == F.col("known")) & (F.col("end") > F.col("start") + 1),
                  F.struct((-F.col("score").cast("float")).alias("rank"), F.col("end"), (-F.col("start")).alias("back")))
    # The edge is built before grouping, so that the sort there holds narrow rows.
    lattice = edges.select("word", "first_group", F.explode(F.array(edge)).alias("edge")).groupBy("word").agg(
        F.collect_list("edge").alias("edges"), F.min("first_group").alias("first_group"))
    encoded = lattice.filter("first_group is not null").select("word", merged(F.col("word"), F.col("edges")).alias("borders"))
    answers = asked.join(encoded, "word").select("of_group", "word", "borders").mapInArrow(answered, "of_group long, words binary")
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>" + (", decoded string" if decode else "")
    return dealt.groupBy("group").cogroup(answers.groupBy("of_group")).applyInArrow(assemble, columns)


def decoder(pieces: list[tuple[str, int, float]], byte: int) -> Callable[[np.ndarray], bytes]:
    """A function that joins the bytes of an array of ids, without the blank that encoding puts first."""
    parts = {i: p.replace(SPACE, " ").encode() for p, i, _ in pieces} | {byte + b: bytes([b]) for b in range(256)}
    table = pa.array([parts.get(i) for i in range(max(parts) + 1)], pa.binary())

    def text(ids: np.ndarray) -> bytes:
        found = table.take(pa.array(ids))
        if found.null_count:
            raise ValueError("an id stands for no text")
        return found.buffers()[2].to_pybytes().removeprefix(b" ") if len(found) else b""

    return text


def decoded(ids: Column, model: str) -> Column:
    """Text of a column of id arrays; bytes that are no UTF-8 become U+FFFD, null stays null."""
    text_of = decoder(*vocabulary(model))

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        return pa.array([text_of(row.values.to_numpy(zero_copy_only=False)).decode(errors="replace") if row.is_valid else None for row in rows], pa.string())

    return text(ids)

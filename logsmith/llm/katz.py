"""Word-pair language model with Katz backoff, trained and applied by Spark.

Every word and every pair of words counts as itself, however rare.  A pair
seen in training keeps its Good-Turing discounted frequency.  For other pairs
the model backs off to single words, with a weight per first word that makes
the probabilities add up to exactly 1.

Texts are held in batches.  A batch names each of its different words and
pairs once, by a 64-bit hash, with its own count.  The hashes are dealt into
parts by range; a part adds up the counts and answers every batch.  So a pair
costs one entry per batch, however often it occurs, and there are more parts
the more tokens there are.  The sums that a first
word's weight needs are gathered in the same way.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.llm.common import squeezed, stored, unsqueezed
from logsmith.sources.tables import shuffle_partitions

END = b"\n"  # no word holds a line feed; before a text's first word it stands for the start
ADDED = 0.1
MOST_DISCOUNTED = 5
TEXT_AT_ONCE = 12 << 20
TOKENS_PER_PART = 1 << 21
BATCH = pa.schema([("source", pa.int64()), ("docs", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("tokens", pa.binary())])
SHARE = pa.schema([("part", pa.int32()), ("source", pa.int64()), ("keys", pa.binary()), ("amounts", pa.binary()), ("wanted", pa.binary())])
ANSWER = pa.schema([("part", pa.int32()), ("source", pa.int64()), ("sums", pa.binary()), ("facts", pa.list_(pa.int64()))])
OPEN = pa.schema([("docs", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("known", pa.list_(pa.int64())), ("base", pa.list_(pa.float64())),
                  ("score", pa.list_(pa.float64())), ("open_docs", pa.binary()), ("open_words", pa.binary()), ("open_seen", pa.binary()), ("followed", pa.binary())])
SCORE = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def spark_columns(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double", pa.binary(): "binary"}
    return ", ".join(f"{f.name} " + (f"array<{names[f.type.value_type]}>" if pa.types.is_list(f.type) else names[f.type]) for f in schema)


def tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def discounts(of_count: list[int]) -> np.ndarray:
    """Factor of each count up to 5 (index 0 unused) and of all larger ones (last), from the numbers of pairs seen 1 to 6 times.

    Where these numbers allow no Good-Turing estimate, half a sighting is taken off.
    """
    out, k = np.ones(MOST_DISCOUNTED + 2), MOST_DISCOUNTED
    lost = (k + 1) * of_count[k] / of_count[0] if of_count[0] else 1.0
    for r in range(1, k + 1):
        good = lost < 1 and of_count[r - 1] > 0
        d = ((r + 1) * of_count[r] / of_count[r - 1] / r - lost) / (1 - lost) if good else 0.0
        out[r] = d if 0 < d < 1 else 1 - 0.5 / r
    return out


def backoff(mass: np.ndarray, lower: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per first word: the factor of its pairs' discounted counts, and the weight of single words after it.

    ``mass`` is the sum of discounted counts, ``lower`` the single-word
    probability of all words seen after it.  Without any discounted mass one
    unseen sighting is added; if every word was seen, their sum is made 1.
    """
    seen = np.maximum(totals, 1e-300)
    factor = np.where(mass < totals * (1 - 1e-9), 1 / seen, 1 / (seen + 1))
    rest = 1 - lower
    full = (rest < 1e-9) & (totals > 0)
    factor = np.where(full, 1 / np.maximum(mass, 1e-300), factor)
    weight = np.where(full, 0.0, (1 - mass * factor) / np.where(full, 1.0, rest))
    return np.where(totals > 0, factor, 0.0), np.where(totals > 0, weight, 1.0)


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``doc_id``, ``held_out`` and ``text`` as batches of word numbers, the most frequent words first."""
    made = 0

    def packed(rows: list[tuple], number: dict[bytes, int]) -> pa.RecordBatch:
        docs, held, found = zip(*rows)
        every = np.concatenate(found)
        order = np.argsort(-np.bincount(every), kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        # The lowest bit tells words (0) from pairs (1).
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in number), np.uint64, len(number)) & ~np.uint64(1)
        source = TaskContext.get().partitionId() << 32 | made
        return pa.RecordBatch.from_pylist([{"source": source, "docs": docs, "held_out": held, "sizes": [len(f) for f in found], "words": squeezed(hashes[order]), "tokens": squeezed(rank[every])}], BATCH)

    def fresh() -> dict[bytes, int]:
        number = defaultdict()
        number.default_factory = number.__len__
        return number

    rows, number, size = [], fresh(), 0
    for batch in batches:
        for doc_id, held, text in zip(*batch.columns):
            text = text.as_py()
            found = tokens(text)
            rows.append((doc_id.as_py(), held.as_py(), np.fromiter(map(number.__getitem__, found), np.uint32, len(found))))
            size += len(text or b"")
            if size >= TEXT_AT_ONCE:
                yield packed(rows, number)
                rows, number, size, made = [], fresh(), 0, made + 1
    if rows:
        yield packed(rows, number)


class Batch:
    """A batch's tokens, each with the one before it, and the sorted keys of its words and pairs."""

    def __init__(self, row: dict):
        self.words, self.second = unsqueezed(row["words"], "u8"), unsqueezed(row["tokens"], "u4")
        self.sizes = np.array(row["sizes"])
        self.first = np.concatenate([self.second[-1:], self.second[:-1]])  # each text's last token is the end sign
        self.trained = np.repeat(~np.array(row["held_out"]), self.sizes)
        pairs = self.words[self.first] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.second] | np.uint64(1)
        self.keys, at = np.unique(np.concatenate([self.words, pairs]), return_inverse=True)
        self.word_at, self.pair_at = at[:len(self.words)], at[len(self.words):]

    def counts(self) -> np.ndarray:
        """How often training texts of the batch have each key."""
        out = np.bincount(self.pair_at[self.trained], minlength=len(self.keys)).astype(float)
        out[self.word_at] = np.bincount(self.second[self.trained], minlength=len(self.words))
        return out


def shares(source: int, keys: np.ndarray, amounts: np.ndarray, wanted: np.ndarray, parts: int) -> Iterator[dict]:
    """A row per part with the sorted ``keys`` in its range, their ``amounts`` (a row per kind) and whether their sums are wanted."""
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
    for start, end in pairwise([*starts, len(keys)]):
        own = slice(start, end)
        yield {"part": int(part[start]), "source": source, "keys": squeezed(np.diff(keys[own], prepend=np.uint64(0))), "amounts": squeezed(amounts[:, own].ravel()), "wanted": squeezed(wanted[own])}


def summed(facts: Callable[[np.ndarray, np.ndarray], list[int]] | None = None) -> Callable[[pa.Table], pa.Table]:
    """Adds up one part's amounts by key and answers each batch; ``facts`` of all keys and first sums go into a row of their own."""

    def answered(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unsqueezed(k.as_py(), "u8"), dtype=np.uint64) for k in table["keys"]]
        amounts = np.concatenate([unsqueezed(a.as_py(), "f8").reshape(-1, len(k)) for a, k in zip(table["amounts"], keys)], axis=1)
        kinds, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.array([np.bincount(at, one) for one in amounts])
        rows, start = [{"facts": facts(kinds, sums[0])}] if facts else [], 0
        for part, source, wanted, own in zip(table["part"].to_pylist(), table["source"].to_pylist(), table["wanted"], keys):
            asked = at[start:start + len(own)][unsqueezed(wanted.as_py(), "?")]
            rows.append({"part": part, "source": source, "sums": squeezed(sums[:, asked].ravel())})
            start += len(own)
        return pa.Table.from_pylist(rows, ANSWER)

    return answered


def count_facts(keys: np.ndarray, counts: np.ndarray) -> list[int]:
    """Number of tokens, of different words, and of pairs seen 1 to 6 times."""
    is_pair = keys & np.uint64(1) == 1
    times = np.bincount(np.minimum(counts[is_pair], MOST_DISCOUNTED + 2).astype(int), minlength=MOST_DISCOUNTED + 3)
    return [int(counts[~is_pair].sum()), int(np.count_nonzero(counts[~is_pair])), *times[1:MOST_DISCOUNTED + 2].tolist()]


def in_order(answers: pa.Table, kinds: int = 1) -> np.ndarray:
    """All parts' answers to one batch, in the order of its keys."""
    found = [unsqueezed(s.as_py(), "f8").reshape(kinds, -1) for s in answers.sort_by("part")["sums"]]
    return np.concatenate([np.zeros((kinds, 0)), *found], axis=1)


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every document of ``docs`` (``doc_id``, ``text``; others are ignored).

    The model learns from the rows where ``held_out`` is false.  A-Z count as
    a-z; words are split at ASCII white space, and each text ends with one
    end sign, so null and empty texts are that one token.  Returns a row per
    doc_id (rows that repeat one, null included, are added up): ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words alone, each count raised by 0.1) and
    ``score``.  An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    batches = stored(texts.mapInArrow(numbered, spark_columns(BATCH)), "batches")
    n_tokens = batches.select(F.explode("sizes").alias("size")).agg(F.sum("size")).first()[0] or 0
    parts = max(shuffle_partitions(docs.sparkSession), n_tokens // TOKENS_PER_PART)

    def counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in rows:
            for k in range(some.num_rows):
                row = some.slice(k, 1).to_pylist()[0]
                batch = Batch(row)
                yield pa.RecordBatch.from_pylist(list(shares(row["source"], batch.keys, batch.counts()[None], np.ones(len(batch.keys), bool), parts)), SHARE)

    counts = stored(batches.mapInArrow(counted, spark_columns(SHARE)).groupBy("part").applyInArrow(summed(count_facts), spark_columns(ANSWER)), "counts")
    facts = dict(counts.select(F.posexplode("facts")).groupBy("pos").agg(F.sum("col")).collect())
    total, distinct, *of_count = (facts.get(i, 0) for i in range(MOST_DISCOUNTED + 3))
    discount, everything = discounts(of_count), total + ADDED * (distinct + 1)

    def weighed(batch_rows: pa.Table, answers: pa.Table) -> pa.Table:
        """Scores but for what hangs on sums over all batches, and this batch's share of these sums."""
        row = batch_rows.to_pylist()[0]
        batch, n = Batch(row), in_order(answers)[0]
        of_word, times = n[batch.word_at], n[batch.pair_at]
        single, kept = (of_word + ADDED) / everything, discount[np.minimum(times, MOST_DISCOUNTED + 1).astype(int)]
        first, second, trained, seen, width = batch.first, batch.second, batch.trained, times > 0, len(batch.words)
        # Each sighting of a pair brings its share, so that all sightings together count the pair once.
        mass = np.bincount(first[trained], kept[trained], width)
        lower = np.bincount(first[trained], single[second[trained]] / times[trained], width)
        # A first word with any discounted pair has mass to spare: its seen pairs need no sums.
        spare = np.bincount(first, seen & (kept < 1), width) > 0
        still = ~(seen & spare[first])
        logs = np.log10(np.where(seen, kept * times, single[second])) - np.where(still, 0, np.log10(np.maximum(of_word[first], 1)))
        wanted = np.bincount(first[still], minlength=width) > 0
        order = np.argsort(batch.words)
        place = np.cumsum(wanted[order]) - 1
        rank = np.empty(width, np.uint32)
        rank[order] = place
        starts = np.cumsum(batch.sizes) - batch.sizes
        opened = {name: row[name] for name in ("docs", "held_out", "sizes")} | {
            "source": row["source"], "known": np.add.reduceat((of_word[second] > 0).astype(int), starts), "base": np.add.reduceat(np.log10(single)[second], starts), "score": np.add.reduceat(logs, starts),
            "open_docs": squeezed(np.repeat(np.arange(len(starts), dtype=np.uint32), batch.sizes)[still]), "open_words": squeezed(rank[first[still]]), "open_seen": squeezed(seen[still]),
            "followed": squeezed(of_word[order][wanted[order]])}
        useful = wanted[order] | (mass[order] > 0)
        own = shares(row["source"], batch.words[order][useful], np.array([mass, lower])[:, order][:, useful], wanted[order][useful], parts)
        return pa.Table.from_pylist([opened, *own], pa.unify_schemas([SHARE, OPEN]))

    by_source = batches.groupBy("source").cogroup(counts.filter("source is not null").groupBy("source"))
    weights = stored(by_source.applyInArrow(weighed, f"{spark_columns(SHARE)}, {spark_columns(OPEN)}"), "weights")
    sums = weights.filter("part is not null").select(*SHARE.names).groupBy("part").applyInArrow(summed(), spark_columns(ANSWER))

    def closed(opened: pa.Table, answers: pa.Table) -> pa.Table:
        row = opened.to_pylist()[0]
        mass, lower = in_order(answers, 2)
        factor, weight = backoff(mass, lower, unsqueezed(row["followed"], "f8"))
        at, seen = unsqueezed(row["open_words"], "u4"), unsqueezed(row["open_seen"], "?")
        rest = np.bincount(unsqueezed(row["open_docs"], "u4"), np.log10(np.where(seen, factor[at], weight[at])), len(row["docs"]))
        return pa.table([row["docs"], row["held_out"], row["sizes"], row["known"], row["base"], row["score"] + rest], schema=SCORE)

    opened = weights.filter("part is null").select("source", *OPEN.names)
    scores = opened.groupBy("source").cogroup(sums.groupBy("source")).applyInArrow(closed, spark_columns(SCORE))
    found = scores.groupBy(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")).agg(
        F.max("held_out").alias("held_out"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")

"""Passages of a benchmark in training documents, found through suffix arrays.

The words of many documents make a shard.  Its suffix array lists all places
in the order of the words that follow them, so the places where a benchmark
suffix goes on stand next to each other.  A binary search per suffix narrows
them word by word, until no place in the shard goes on like it: that gives
the longest verbatim match and where it stands.

Words that no benchmark text has end every match, so they are not sorted.
The benchmark is taken in blocks of bounded size, and every document meets
every block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.llm.common import free_name, stored

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORDS_PER_SHARD = 1 << 20
WORDS_PER_BLOCK = 1 << 20
LONGEST = 1 << 16
RANK_BITS = 21  # two ranks and a place share 63 bits
FOUND = ("struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>, "
         "longest: struct<words: long, start: long, item_id: string, item_start: long>>")

PLACES = pa.struct([("start", pa.int64()), ("end", pa.int64())])
MATCH = pa.struct([("words", pa.int64()), ("start", pa.int64()), ("item_id", pa.string()), ("item_start", pa.int64())])
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(PLACES)), ("items", pa.list_(pa.string())), ("longest", MATCH)])


def words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text; A-Z count as a-z."""
    return WORD.findall((text or b"").lower())


def suffix_array(ids: np.ndarray, depth: int) -> np.ndarray:
    """Places of all numbers but 0, in the order of the ``depth`` numbers from there on; the last number is 0.

    Places sorted by some numbers are sorted by twice as many through the ranks of the places that follow.
    """
    places, rank, known = np.flatnonzero(ids), ids, 1
    while len(places):
        after = rank[np.minimum(places + known, len(ids) - 1)]
        keys = np.sort((rank[places] << RANK_BITS | after) << RANK_BITS | places)
        places, known = keys & (1 << RANK_BITS) - 1, 2 * known
        new = np.append(True, np.diff(keys >> RANK_BITS) != 0)
        if known >= depth or new.all():
            break
        rank = np.zeros(len(ids), np.int64)
        rank[places] = np.cumsum(new)
    return places


class Block:
    """Benchmark texts as word numbers from 1, with a 0 after each text."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        parts = [(name, found[k:k + LONGEST], min(window, len(found))) for name, found in items for k in range(0, max(1, len(found) - window + 1), LONGEST - window + 1)]
        self.numbers: dict[bytes, int] = {}
        self.names = [name for name, _, _ in parts]
        self.starts = np.cumsum([0, *(len(found) + 1 for _, found, _ in parts)])
        self.ids = np.array([i for _, found, _ in parts for i in [*(self.numbers.setdefault(w, len(self.numbers) + 1) for w in found), 0]], np.int64)
        self.part = np.repeat(np.arange(len(parts)), np.diff(self.starts))
        self.need = np.array([need for _, _, need in parts], np.int64)[self.part]  # a shorter text counts as a whole
        self.depth = int(np.diff(self.starts).max(initial=1))


def blocks(items: DataFrame, window: int) -> Iterator[Block]:
    """The benchmark's texts, about ``WORDS_PER_BLOCK`` words at a time."""
    some, size = [], 0
    for name, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        found = words(text)
        for k in range(0, len(found), WORDS_PER_BLOCK - window + 1):
            some.append((name, found[k:k + WORDS_PER_BLOCK]))
            size += len(some[-1][1])
            if size >= WORDS_PER_BLOCK // 2:
                yield Block(some, window)
                some, size = [], 0
    yield Block(some, window)


def first_not_below(ids: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, at: int, wanted: np.ndarray) -> np.ndarray:
    """Binary search in each range of ``order`` by the number ``at`` places on."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = low + high >> 1
        below = ids[np.minimum(order[np.minimum(middle, len(order) - 1)] + at, len(ids) - 1)] < wanted
        low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


def matches(ids: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """All benchmark suffixes searched in a shard.

    Returns per place the length of the longest match from there on (0 if
    too short to count) and a suffix that has it, and the places of each
    different window with the benchmark texts that have it.
    """
    longest, source, windows = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), []
    order, suffix = suffix_array(ids, block.depth), np.flatnonzero(block.ids)
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order))
    for size in range(1, block.depth + 1):
        wanted = block.ids[suffix + size - 1]
        low, high = (first_not_below(ids, order, low, high, size - 1, wanted + above) for above in (0, 1))
        going = (low < high) & (wanted > 0)
        suffix, low, high = suffix[going], low[going], high[going]
        if not len(suffix):
            break
        # Suffixes that are equal so far have the same places.
        need = block.need[suffix]
        due = np.flatnonzero(need == size)
        due = due[np.argsort(low[due], kind="stable")]
        for same in np.split(due, np.flatnonzero(np.diff(low[due])) + 1) if len(due) else []:
            windows.append((order[low[same[0]]:high[same[0]]], np.unique(block.part[suffix[same]])))
        long_enough = np.flatnonzero(need <= size)
        for k in long_enough[np.unique(low[long_enough], return_index=True)[1]]:
            places = order[low[k]:high[k]]
            longest[places], source[places] = size, suffix[k]
    return longest, source, windows


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def search_shard(parts: list[tuple[dict, int, np.ndarray, int]], block: Block) -> None:
    """Adds what is found to the documents of ``parts``: (document, first word, numbers, how many of them start matches)."""
    starts = np.cumsum([0, *(len(ids) for _, _, ids, _ in parts)])
    ids = np.concatenate([ids for _, _, ids, _ in parts])
    longest, source, windows = matches(ids, block)
    part_of = lambda places: np.searchsorted(starts, places, "right") - 1
    own = np.array([n for _, _, _, n in parts])
    for places, texts in windows:
        part = part_of(places)
        for k in np.unique(part[places - starts[part] < own[part]]):
            parts[k][0]["items"].update(block.names[t] for t in texts)
    hit = np.flatnonzero(longest)
    part = part_of(hit)
    for place, k in zip(hit.tolist(), part.tolist()):
        found, first, _, n = parts[k]
        start, size, suffix = first + place - int(starts[k]), int(longest[place]), int(source[place])
        if place - starts[k] >= n:
            continue
        if found["spans"] and start <= found["spans"][-1][1]:
            found["spans"][-1] = found["spans"][-1][0], max(start + size, found["spans"][-1][1])
        else:
            found["spans"].append((start, start + size))
        if size > found["longest"]["words"]:
            text = block.part[suffix]
            found["longest"] = {"words": size, "start": start, "item_id": block.names[text], "item_start": int(suffix - block.starts[text])}


def search(text: Column, before: Column, block: Block) -> Column:
    """What of the benchmark's block stands in each text, added to what was found ``before``."""

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out, parts, size = [], [], 0
        for text, known in zip(texts, earlier):
            numbers = [*map(block.numbers.get, words(text.as_py()), repeat(0)), 0]
            one = known.as_py() or {"n_words": len(numbers) - 1, "spans": [], "items": [], "longest": {"words": 0}}
            one |= {"items": set(one["items"]), "spans": [], "before": [(s["start"], s["end"]) for s in one["spans"]]}
            out.append(one)
            for k in range(0, len(numbers) - 1, WORDS_PER_SHARD):
                some = np.array([*numbers[k:k + WORDS_PER_SHARD + block.depth], 0], np.int64)
                parts.append((one, k, some, WORDS_PER_SHARD))
                size += len(some)
                if size >= WORDS_PER_SHARD // 2:
                    search_shard(parts, block)
                    parts, size = [], 0
        if parts:
            search_shard(parts, block)
        for one in out:
            one["items"] = sorted(name for name in one["items"] if name is not None)
            one["spans"] = [{"start": start, "end": end} for start, end in merged(one["spans"] + one.pop("before"))]
        return pa.array(out, FOUND_ARROW)

    return found(text.cast("binary"), before)


def with_passages(docs: DataFrame, items: DataFrame, column: str, window: int = 10) -> DataFrame:
    """``docs`` with a struct ``column`` that tells which passages of ``items`` stand in ``text``.

    ``items`` has ``item_id`` and ``text``.  A passage is ``window`` words in
    a row, or a whole item that has fewer; items without words have none.
    The struct has ``n_words``; ``spans``, the places of all words inside
    such passages (from 0, ends exclusive, without overlap); ``items``, the
    different item_ids (as strings, sorted) with a passage there; and
    ``longest``, the longest verbatim match (up to 65,536 words) with its
    places in document and item, 0 words if there is none.  Items without an
    item_id are searched for but not listed.  Null and empty texts have no words.
    Every row of ``docs`` stays, repeated ones and other columns included.
    """
    docs = docs.withColumn(column, F.lit(None).cast(FOUND))
    for k, block in enumerate(blocks(items, window)):
        docs = (stored(docs, "passages") if k else docs).withColumn(column, search(F.col("text"), F.col(column), block))
    return docs


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """A row per row of ``docs`` (``doc_id``, ``text``): ``n_words``, ``n_hit`` (words inside benchmark passages), ``n_items``,
    ``items_sha256`` (of the comma-joined item_ids), ``contaminated`` and ``longest_match`` (words).

    Details are as in ``with_passages``.
    """
    found = with_passages(docs.select("doc_id", "text"), items, "found", window).select("doc_id", "found")
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("found.spans") > 0).alias("contaminated"), F.col("found.longest.words").alias("longest_match"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` without any passage of ``items``, with their columns unchanged."""
    found = free_name(docs, "found")
    return with_passages(docs, items, found, window).filter(F.size(f"{found}.spans") == 0).drop(found)

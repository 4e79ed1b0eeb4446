"""Order MinHash: document fingerprints that react to edits, in built-in functions only.

The runs of words of a text are numbered by occurrence, so repeats count, and
hashed.  Hash function k flips the upper bits of that hash by k, which gives
every run the same chance to be smallest.  Each function picks the smallest
of all runs, puts them back into text order and hashes them as a tuple: two
texts agree under a function only if the same runs win and stand in the same
order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_BITS = 31  # a text has at most 2^31 bytes, so fewer than 2^30 words
BIN_BITS = 6
FUNCTIONS = 1 << BIN_BITS
TUPLE_BITS = 26


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def bin_of(run: Column) -> Column:
    return F.shiftrightunsigned(run, 64 - BIN_BITS)


def placed(hashed: Column, position: Column) -> Column:
    """A hash's upper bits with a place in the text below them, in one long."""
    return F.shiftleft(F.shiftrightunsigned(hashed, POSITION_BITS), POSITION_BITS).bitwiseOR(position)


def signature(text: Column, run_words: int = 2, picked: int = 2) -> Column:
    """Order MinHash of a text column: an array of a number per hash function.

    Words are split at ASCII white space.  A text with fewer than
    ``run_words`` words is one run; null counts as empty, which is one empty
    run.  A text with fewer than ``picked`` runs is described by those it has.
    """
    high = lambda run: F.shiftrightunsigned(run, POSITION_BITS)

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - run_words, F.lit(0)))
        return F.sort_array(F.transform(starts, lambda i: placed(F.xxhash64(F.slice(words, i + 1, run_words)), i.cast("long"))))

    def numbered(found: Column) -> Column:
        """Equal runs stand together in text order: each is hashed anew with its number among them."""
        firsts = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: (i == 0) | (high(F.get(found, i)) != high(F.get(found, i - 1))))
        again = lambda run, number: placed(F.xxhash64(high(run), number), run.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)))
        return let(firsts, lambda first: F.sort_array(F.flatten(F.transform(first, lambda at, k: F.transform(
            F.sequence(at, F.coalesce(F.get(first, k + 1), F.size(found)) - 1), lambda i: again(F.get(found, i), i - at))))))

    def smallest(found: Column) -> Column:
        """The smallest runs of each bin; no function picks any other, as all flip only the bits that name the bin."""
        return F.filter(found, lambda run, i: (i < picked) | (bin_of(F.get(found, i - picked)) != bin_of(run)))

    def hashed_in_order(function: Column, runs: Column) -> Column:
        in_order = F.sort_array(F.transform(runs, lambda run: F.shiftleft(run, 64 - POSITION_BITS).bitwiseOR(high(run))))
        tuple_hash = F.xxhash64(F.transform(in_order, lambda run: F.shiftleft(run, POSITION_BITS)))
        return F.shiftleft(function, TUPLE_BITS).bitwiseOR(F.shiftrightunsigned(tuple_hash, 64 - TUPLE_BITS))

    def tuples(kept: Column) -> Column:
        """Function k picks from bin k if that holds enough runs, else from the bins nearest to it."""
        own = lambda i: bin_of(F.get(kept, i))
        full = F.filter(F.sequence(F.lit(0), F.size(kept) - 1), lambda i: ((i == 0) | (own(i) != own(i - 1))) & F.coalesce(own(i) == own(i + picked - 1), F.lit(False)))
        from_own = lambda at: F.transform(at, lambda i: hashed_in_order(own(i), F.slice(kept, i + 1, picked)))
        # Longs sort with their sign, so the highest bit is flipped once more.
        flip = lambda run, k: run.bitwiseXOR(F.shiftleft(k.bitwiseXOR(F.lit(FUNCTIONS // 2)), 64 - BIN_BITS))
        nearest = lambda k: F.transform(F.slice(F.sort_array(F.transform(kept, lambda run: flip(run, k))), 1, picked), lambda run: flip(run, k))
        others = lambda at: F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(FUNCTIONS - 1).cast("long")), F.transform(at, own))
        return let(full, lambda at: F.sort_array(F.concat(from_own(at), F.transform(others(at), lambda k: hashed_in_order(k, nearest(k))))))

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return let(let(let(let(words, runs), numbered), smallest), tuples)


def digits(found: Column) -> Column:
    """A signature as text: eight hex digits per hash function."""
    return F.array_join(F.transform(found, lambda one: F.lpad(F.lower(F.hex(one)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of hash functions under which two signatures agree, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(a)

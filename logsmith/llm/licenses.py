"""License notices in documents, found by voting on diagonals.

Hashes of all runs of three words are joined to the places they have in
known notices.  A run at word i that stands at place j of a notice votes for
diagonal i - j.  A notice quoted word for word fills one diagonal; inserted or
dropped words move the rest to a neighbouring one, so neighbours within a few
words are merged.  A merged span counts if it covers enough of the notice and
is not much longer.  Of a long text, a quoted clause is enough: places are
kept as bits in blocks of 32, and two neighbouring blocks must hold as many
as a clause has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsmith.llm.license_texts import LICENSE_TEXTS

RUN = 3
DRIFT = 3
BLOCK = 32
CLAUSE = 30
# Label, wording, share of its runs that must be found, whether it is one of the plain phrases.
NOTICES = [
    ("mit", "under the mit license", 1.0, True),
    ("apache-2", "apache license version 2", 1.0, True),
    ("cc-by-nc", "cc by nc", 1.0, True),
    ("gpl-3", "gnu general public license version 3", 1.0, False),
    ("gpl-2", "gnu general public license version 2", 1.0, False),
    ("lgpl-3", "gnu lesser general public license version 3", 1.0, False),
    ("agpl-3", "gnu affero general public license version 3", 1.0, False),
    ("mpl-2", "mozilla public license version 2", 1.0, False),
    ("cc-by-sa", "cc by sa", 1.0, False),
    ("cc-by-nc", "creative commons attribution noncommercial", 1.0, False),
    ("cc-by-sa", "creative commons attribution sharealike", 1.0, False),
    *((label, text, 0.6, False) for label, text in LICENSE_TEXTS),
]


def words(text: Column) -> Column:
    """Words of a text, A-Z as a-z: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def run_at(i: Column) -> list[Column]:
    return [F.get("words", i + k) for k in range(RUN)]


def notice_runs(spark: SparkSession, notices: list[tuple[str, str, float, bool]]) -> DataFrame:
    """Every run of every notice with its hash and place."""
    rows = spark.createDataFrame([(i, *notice) for i, notice in enumerate(notices)], "notice int, label string, wording string, share double, plain boolean")
    rows = rows.withColumn("words", words(F.col("wording"))).withColumn("runs", F.size("words") - (RUN - 1))
    short = rows.filter("runs < 1").first()
    if short:
        raise ValueError(f"a notice needs at least {RUN} words: {short.wording}")
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("runs") - 1)).alias("place"))
    return rows.select("notice", "label", "share", "plain", "runs", "place", F.xxhash64(*run_at(F.col("place"))).alias("run"), F.concat_ws(" ", *run_at(F.col("place"))).alias("run_words"))


def find_notices(docs: DataFrame, notices: list[tuple[str, str, float, bool]] = NOTICES) -> DataFrame:
    """License labels of every document of ``docs`` (``doc_id``, ``text``; others are ignored).

    ``notices`` are rows of label, wording (of any length), the share of its
    runs that must be found (of a clause's runs, if the wording is longer
    than one), and whether it is a plain phrase.  Returns a row per doc_id
    and text (repeated rows are one document): ``n_words``; ``n_base``, the
    places of plain phrases; ``first_word`` and ``last_word``, the smallest
    and largest of them (null without any); ``base_labels`` and ``labels``,
    sorted and joined with commas; ``score``, the largest share of a notice
    found.  Null texts count as empty; an empty table gives no rows.
    """
    known = F.broadcast(notice_runs(docs.sparkSession, notices))
    split = docs.select("doc_id", F.xxhash64("text").alias("copy"), words(F.col("text")).alias("words"))
    at = split.select("doc_id", "copy", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - RUN, F.lit(0)))).alias("at"))
    hashed = at.select("doc_id", "copy", "words", "at", F.xxhash64(*run_at(F.col("at"))).alias("found"))
    # A distance of 0 compares the words themselves, but only where the hashes agree.
    same = (F.col("found") == F.col("run")) & (F.levenshtein(F.concat_ws(" ", *run_at(F.col("at"))), F.col("run_words")) == 0)
    votes = hashed.join(known, same, "left").filter("at = 0 or run is not null")
    votes = votes.select("doc_id", "copy", F.when(F.col("at") == 0, F.size("words")).alias("n_words"), "notice", "label", "share", "plain", "runs",
                         (F.col("at") - F.col("place")).alias("diagonal"), F.expr(f"place div {BLOCK}").alias("block"), F.expr(f"shiftleft(1L, place % {BLOCK})").alias("places"), F.col("at").alias("last"))
    document, notice = ["doc_id", "copy"], ["notice", "label", "share", "plain", "runs"]
    blocks = votes.repartition(*document).groupBy(*document, *notice, "diagonal", "block").agg(
        F.max("n_words").alias("n_words"), F.bit_or("places").alias("places"), F.min("last").alias("start"), F.max("last").alias("last"))
    own_diagonal = Window.partitionBy(*document, "notice", "diagonal")
    in_order = Window.partitionBy(*document, "notice").orderBy("diagonal", "block")
    apart = F.when(F.col("diagonal") - F.lag("diagonal").over(in_order) <= DRIFT, 0).otherwise(1)
    exact = (F.col("block") == 0) & (F.col("on_diagonal") == F.col("runs"))
    counted = blocks.withColumn("on_diagonal", F.sum(F.bit_count("places")).over(own_diagonal)).withColumn("new", apart).withColumn("span", F.sum("new").over(in_order))
    pieces = counted.groupBy(*document, *notice, "span", "block").agg(
        F.max("n_words").alias("n_words"), F.bit_count(F.bit_or("places")).alias("covered"), F.min("start").alias("start"), F.max("last").alias("last"),
        F.count_if(exact).alias("n_exact"), F.min(F.when(exact, F.col("diagonal"))).alias("first_exact"), F.max(F.when(exact, F.col("diagonal"))).alias("last_exact"))
    neighbours = Window.partitionBy(*document, "notice", "span").orderBy("block").rangeBetween(-1, 0)
    merged = pieces.withColumn("together", F.sum("covered").over(neighbours)).groupBy(*document, *notice, "span").agg(
        F.max("n_words").alias("n_words"), F.sum("covered").alias("covered"), F.max("together").alias("together"), (F.max("last") - F.min("start") + 1).alias("length"),
        F.sum("n_exact").alias("n_exact"), F.min("first_exact").alias("first"), F.max("last_exact").alias("last"))
    base = F.col("plain") & (F.col("n_exact") > 0)
    close = (F.col("together") >= F.col("share") * F.least("runs", F.lit(CLAUSE))) & (F.col("length") <= 1.5 * F.col("runs") + DRIFT)
    verified = base | (~F.col("plain") & F.when(F.col("share") == 1, F.col("n_exact") > 0).otherwise(close))
    joined = lambda on: F.array_join(F.array_sort(F.collect_set(F.when(on, F.col("label")))), ",")
    found = merged.groupBy(*document).agg(
        F.max("n_words").cast("long").alias("n_words"), F.coalesce(F.sum(F.when(base, F.col("n_exact"))), F.lit(0)).alias("n_base"),
        F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"), F.max(F.when(base, F.col("last"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(verified).alias("labels"), F.coalesce(F.max(F.col("covered") / F.col("runs")), F.lit(0.0)).alias("score"))
    return found.drop("copy")

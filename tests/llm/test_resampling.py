"""Importance resampling: exact selection, and held-out accuracy on made-up texts."""

import random

from logsmith.llm.resampling import keep_sampled, kth_largest, resample


def test_kth_largest(spark):
    rng = random.Random(3)
    values = [rng.gauss(0, 10**rng.randint(-3, 6)) for _ in range(3000)] + [1.5] * 40 + [-7.0] * 3
    table = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    for k in (1, 2, 700, 1500, 3000, 3043):
        assert kth_largest(table, k) == sorted(values, reverse=True)[k - 1]
    assert kth_largest(table, 3044) == float("-inf")
    assert kth_largest(spark.createDataFrame([(2.0,)] * 5, "x double"), 3) == 2.0


def corpus():
    rng = random.Random(6)
    good, bad = "tree river stone walks under bright morning light and the".split(), "buy ### now !!! cheap click &&& free the and".split()
    return [(i, " ".join(rng.choices(bad if i % 4 == 0 else good, k=rng.randint(12, 80))), i % 4 != 0) for i in range(1200)]


def test_held_out_documents(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows + [(None, None, None), (-1, "", None), (1, rows[1][1], True)], "doc_id long, text string, log_weight boolean")
    labels = spark.createDataFrame([(i, int(good), 0) for i, _, good in rows[:400]] + [(None, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    got = resample(docs, labels).collect()
    assert len(got) == len(rows) + 3
    kept = {r.doc_id for r in got if r.kept}
    held_out = rows[400:]
    assert sum((i in kept) == good for i, _, good in held_out) >= 0.98 * len(held_out)
    left = keep_sampled(docs, labels)
    assert left.schema == docs.schema and sorted(str(r.doc_id) for r in left.collect()) == sorted(str(r.doc_id) for r in got if r.kept)
    assert sum(r.kept for r in resample(docs, labels, 10).collect()) == 10
    assert resample(docs, labels.limit(0)).filter("kept").count() > 0
    assert resample(docs.limit(0), labels).count() == 0

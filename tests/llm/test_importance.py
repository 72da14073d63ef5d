from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from wordloom.llm import importance


def made_up_corpus(n: int):
    """Prose from one vocabulary, and unwanted texts that share half of it. All made up for the test."""
    rng = random.Random(6)
    common, junk = [f"word{i}" for i in range(300)], [f"buy{i}" for i in range(60)]
    rows = []
    for i in range(n):
        good = i % 4 != 0
        words = [rng.choice(common if good or rng.random() < 0.5 else junk) for _ in range(rng.randrange(40, 200))]
        rows.append((i, " ".join(words), good, "x"))
    return rows


def test_keeps_unseen_wanted_documents_and_rejects_others(spark):
    rows = made_up_corpus(1600)
    docs = spark.createDataFrame([(i, t, w) for i, t, _, w in rows], "doc_id long, text string, wanted string")
    labels = spark.createDataFrame([(i, g) for i, _, g, _ in rows[:800]] + [(10**6, True), (3, None)], "doc_id long, wanted boolean")
    ratio = importance.fit(docs, labels)
    got = {r.doc_id: r.kept for r in importance.resample(docs, ratio).collect()}
    unseen = rows[800:]
    good = [got[i] for i, _, g, _ in unseen if g]
    bad = [got[i] for i, _, g, _ in unseen if not g]
    assert sum(good) / len(good) > 0.95
    assert sum(bad) / len(bad) < 0.05


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "b c"), (4, "long " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, wanted boolean")
    ratio = importance.fit(docs, labels)
    assert importance.resample(docs, ratio).count() == len(rows)
    assert importance.resample(docs.limit(0), ratio).count() == 0


def _fixed_ratio(**weights: float) -> importance.Ratio:
    """One-word texts get the given weights."""
    log_ratio = np.zeros(importance.BUCKETS, np.float32)
    for word, weight in weights.items():
        log_ratio[importance.buckets_of(word.encode())] = np.log(weight)
    return importance.Ratio(log_ratio)


def test_inclusion_follows_the_weights(spark):
    """Of 1,500 texts of weight 4 and 1,500 of weight 1, 600 are drawn, one after the other."""
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "heavy").otherwise("light").alias("text"))
    drawn = [
        {r.doc_id for r in importance.resample(docs, _fixed_ratio(heavy=4.0), seed=seed, size=600).where("kept").collect()} for seed in (1, 1, 2)
    ]
    assert drawn[0] == drawn[1] != drawn[2]
    rng = np.random.default_rng(0)
    weights = np.where(np.arange(3000) % 2 == 0, 4.0, 1.0) / 7500
    expected = np.mean([(rng.choice(3000, 600, replace=False, p=weights) % 2 == 0).sum() for _ in range(20)])
    for chosen in drawn:
        assert len(chosen) == 600
        assert abs(sum(i % 2 == 0 for i in chosen) - expected) < 45


def test_rows_without_an_id_are_drawn_apart(spark):
    docs = spark.range(400).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
    kept = importance.resample(docs, _fixed_ratio(), carry=["text"], size=100).where("kept")
    assert kept.select("text").distinct().count() == 100
    # Not simply the first ones of any order of the texts.
    numbers = sorted(int(r.text[1:]) for r in kept.collect())
    assert numbers[0] < 40 and numbers[-1] > 360


def test_all_documents_of_weight_one_are_kept_by_default(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("w").alias("text"))
    assert importance.resample(docs, _fixed_ratio()).where("kept").count() == 2000

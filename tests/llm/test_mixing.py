from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordloom.llm import mixing


def _mix(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, key string")
    return mixing.mix(docs)


def test_targets_epochs_and_budgets(spark):
    # Source c is small and capped at three epochs; b and a missing source share the excess.
    rows = [(i, "w " * (5 + i % 7), "a", "x", None) for i in range(300)]
    rows += [(1000 + i, "w " * (3 + i % 5), "b", "x", None) for i in range(300)]
    rows += [(2000 + i, "w w", "c", "x", None) for i in range(10)]
    rows += [(3000 + i, "w " * 9, None, "x", None) for i in range(100)]
    rows += [(4000, None, "a", "x", None), (4001, "", "b", "x", None)]
    got = {r.doc_id: r for r in _mix(spark, rows).collect()}
    assert len(got) == len(rows)
    total = sum(r["size"] for r in got.values())
    by_source: dict = {}
    for doc_id, _, source, _, _ in rows:
        row = got[doc_id]
        by_source.setdefault(source, []).append(row)
        assert row.taken == row.copies * row["size"] <= 3 * row["size"]
    # Weights in code point order, the missing source last: a 1, b 2, c 3, null 1.
    left = total - 60
    expected = {"a": left / 4, "b": left / 2, "c": 60, None: left / 4}
    for source, members in by_source.items():
        assert members[0].target == pytest.approx(expected[source])
        assert abs(sum(r.taken for r in members) - expected[source]) <= max(r["size"] for r in members)
        counts = {r.copies for r in members if r["size"]}
        assert max(counts) - min(counts) <= 1


def test_heavier_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("s").alias("source"))
    weight = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    taken = mixing.mix(docs, weight=weight, share=0.25).where("taken > 0").groupBy((F.col("doc_id") % 2).alias("odd")).count()
    counts = {r.odd: r["count"] for r in taken.collect()}
    assert sum(counts.values()) == 1000
    assert counts[0] > 2.5 * counts[1]


def test_reruns_agree_and_empty_table(spark):
    rows = [(i % 50, "w " * (i % 9), "s" + str(i % 3), "x", None) for i in range(100)]
    first, again = (sorted(map(tuple, _mix(spark, rows).collect())) for _ in range(2))
    assert first == again
    assert _mix(spark, []).count() == 0


def test_which_documents_are_taken(spark):
    """Complete epochs, then documents in the order of their draws while more than half of one fits."""
    rows = [(None if i % 9 == 0 else i, "abc"[i % 3] if i % 7 else None, " ".join(["word"] * (1 + i * i % 40)) + f" {i}") for i in range(200)]
    rows.append((5000, "a", "long " * 30_000))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    draw = -F.log(mixing.uniform(F.col("doc_id"), F.col("text"), F.lit(0))) / mixing.text_weight("text")
    keys = {r.text: r.key for r in docs.select("text", draw.alias("key")).collect()}
    got = {r.text: r for r in mixing.mix(docs, carry=["text"]).collect()}
    assert len({r.copies for r in got.values()}) > 2
    for source in ("a", "b", "c", None):
        texts = sorted((t for _, s, t in rows if s == source), key=keys.get)
        target, whole = got[texts[0]].target, sum(len(t.split()) for t in texts)
        epochs, before = int(target // whole), 0
        for text in texts:
            n = len(text.split())
            assert got[text].copies == epochs + (before + n / 2 <= target - epochs * whole)
            before += n

"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import data_dir
from wordloom.operators.sketches import approx_frequent
from wordloom.plans import queries

ROOT = "sf0.01"


def test_distinct_words_within_five_percent(spark):
    root = data_dir(ROOT)
    est = queries.approx_distinct_words(spark, root).first()
    exact = queries.corpus_summary(spark, root).first()
    assert abs(est["n_distinct_est"] - exact["n_distinct"]) <= 0.05 * exact["n_distinct"]
    assert est["n_tokens"] == exact["n_tokens"]


def test_heavy_hitters_bounds(spark):
    root = data_dir(ROOT)
    exact = {r["word"]: r["n"] for r in queries.word_counts(spark, root).collect()}
    total = sum(exact.values())
    est = {r["word"]: r["n_est"] for r in queries.approx_top_words(spark, root).collect()}
    for word, n in exact.items():
        if n > 0.01 * total:
            assert word in est
        if n < 0.005 * total:
            assert word not in est
    for word, n_est in est.items():
        assert abs(n_est - exact[word]) <= 0.01 * exact[word]


def test_heavy_hitters_with_tiny_capacity_keep_guarantee(spark):
    from wordloom.operators.sketches import heavy_hitters

    # Made-up token stream: one word is 30% of all tokens, the rest are rare.
    rows = [("hot",)] * 3000 + [(f"w{i}",) for i in range(7000)]
    tokens = spark.createDataFrame(rows, "word string").repartition(4)
    got = {r["word"]: r["n_est"] for r in heavy_hitters(tokens, share=0.1, tracked=50).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 10000 / 50


def test_stop_word_estimates(spark):
    root = data_dir("sf0.1")
    exact = {r["word"]: r["n"] for r in queries.word_counts(spark, root).where("n > 3000").collect()}
    est = {r["word"]: r["n_est"] for r in queries.approx_stop_words(spark, root).collect()}
    for word, n in exact.items():
        if n > 4400:
            assert word in est
    for word, n_est in est.items():
        assert exact.get(word, 0) > 3600
        assert n_est == exact[word]


def test_doc_distinct_within_five_percent(spark):
    root = data_dir(ROOT)
    exact = {r["doc"]: r for r in queries.document_stats(spark, root).collect()}
    for r in queries.approx_doc_distinct_words(spark, root).collect():
        assert abs(r["n_distinct_est"] - exact[r["doc"]]["n_distinct"]) <= 0.05 * exact[r["doc"]]["n_distinct"]
        assert r["n_words"] == exact[r["doc"]]["n_words"]


def test_posting_quantiles_rank_fraction(spark):
    root = data_dir(ROOT)
    lengths = sorted(r["n_docs"] for r in queries.inverted_index(spark, root).collect())
    q = queries.approx_posting_length_quantiles(spark, root).first()
    for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        share = sum(1 for n in lengths if n <= q[name]) / len(lengths)
        lower = sum(1 for n in lengths if n < q[name]) / len(lengths)
        assert lower - 0.01 <= p <= share + 0.01
    assert q["max_docs"] == lengths[-1] and q["n_terms"] == len(lengths)


def test_lookup_terms_per_day(spark):
    root = data_dir(ROOT)
    from wordloom.operators.tokens import tokenize
    from wordloom.sources.tables import read_table

    asked = read_table(spark, root, "lookups")
    terms = tokenize(asked, text="terms", keep=("asked_at",)).select(F.to_date("asked_at").alias("day"), "word")
    exact = {r["day"]: r["n"] for r in terms.groupBy("day").agg(F.countDistinct("word").alias("n")).collect()}
    lookups = {r["day"]: r["n"] for r in asked.groupBy(F.to_date("asked_at").alias("day")).agg(F.count("*").alias("n")).collect()}
    for r in queries.approx_lookup_distinct_terms(spark, root).collect():
        assert r["n_lookups"] == lookups[r["day"]]
        n = exact.get(r["day"], 0)
        assert abs(r["n_terms_est"] - n) <= 0.05 * n


def test_tokens_stay_where_they_are_until_counted(spark):
    tokens = spark.createDataFrame([(w,) for w in "aaaabbc"], "word string")
    found = approx_frequent(tokens, 2)
    assert [tuple(r) for r in found.collect()] == [("a", 4.0)]
    assert "rightHint=(strategy=broadcast)" in found._jdf.queryExecution().optimizedPlan().toString()

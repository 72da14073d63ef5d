"""Comparing, weighting and pairing the words of small indexes, with rows worked out by hand."""

from __future__ import annotations

import math

from wordloom.operators.cooccurrence import shared_documents
from wordloom.operators.index import frequency_index, index_changes, number_postings, number_terms, posting_changes, tfidf
from wordloom.plans import jobs
from wordloom.session import checkpoint_root, list_dir
from wordloom.sources.tables import SCHEMAS


def _tf(spark, rows):
    return spark.createDataFrame(rows, "word string, doc string, tf long")


def _index(spark, rows):
    return number_terms(frequency_index(_tf(spark, rows))).select("term_id", "word", "postings")


def test_index_changes(spark):
    old = _index(spark, [("b", "x", 1), ("b", "y", 2), ("c", "x", 1)])
    new = _index(spark, [("a", "x", 1), ("b", "x", 1), ("b", "y", 3), ("b", "z", 1)])
    changes = sorted(map(tuple, index_changes(old, new).collect()))
    assert changes == [
        ("a", "x", None, 1, None, 1),
        ("b", "y", 1, 2, 2, 3),
        ("b", "z", 1, 2, None, 1),
        ("c", "x", 2, None, 1, None),
    ]
    swapped = sorted((w, d, n, o, nt, ot) for w, d, o, n, ot, nt in index_changes(new, old).collect())
    assert swapped == changes
    assert index_changes(old, old).count() == 0


def test_shared_documents_across_blocks(spark):
    """Two words share 70 of 100 documents; a third is with them in 9, one too few."""
    rows = [("a", f"d{i}", 2) for i in range(100)] + [("b", f"d{i}", 1) for i in range(30, 100)]
    rows += [("c", f"d{i}", 1) for i in range(91, 100)] + [("c", "", 1)]
    assert [tuple(r) for r in shared_documents(_tf(spark, rows)).collect()] == [("a", "b", 70)]
    assert shared_documents(_tf(spark, [("a", "x", 1), ("b", "x", 1)])).count() == 0
    assert shared_documents(_tf(spark, [])).count() == 0


def test_tfidf(spark):
    got = {(r.word, r.doc): (r.df, r.weight) for r in tfidf(_tf(spark, [("a", "x", 3), ("b", "x", 4), ("b", "y", 7)])).collect()}
    a, b = 3 * math.log(3), 4 * math.log(2)
    assert got["b", "y"] == (2, 1.0)
    assert got["a", "x"][0] == 1 and math.isclose(got["a", "x"][1], a / math.hypot(a, b))
    assert math.isclose(got["b", "x"][1], b / math.hypot(a, b))


def test_intermediate_tables_are_files_not_checkpoints(spark, scratch):
    corpus = spark.createDataFrame([(1, 0, "/data/corpus/x/a.txt", "a.txt", "red fox")], "file_id long, byte_offset long, path string, doc string, line string")
    stop = spark.createDataFrame([], "word string")
    shards = spark.createDataFrame([], SCHEMAS["index_shards"])
    kept = set(list_dir(spark, checkpoint_root(spark)))
    built = [
        jobs.merged_index_job(corpus, stop, f"{scratch}/parts", f"{scratch}/merged"), jobs.frequency_index_job(corpus, stop, f"{scratch}/tf"),
        jobs.inverted_index_job(corpus, stop, f"{scratch}/docs"), jobs.extend_index_job(corpus, shards, stop, f"{scratch}/new", f"{scratch}/bad"),
    ]
    assert [sorted(r.word for r in index.collect()) for index in built] == [["fox", "red"]] * 4
    # Checkpoints hold rows uncompressed.
    assert not [name for name in set(list_dir(spark, checkpoint_root(spark))) - kept if name.startswith("rdd-")]


def test_changes_between_stored_postings(spark):
    kind = "term_id long, word string, doc string, tf long"
    old = spark.createDataFrame([(1, "a", "x", 1), (1, "a", "y", 2), (2, "c", "x", 1)], kind)
    new = spark.createDataFrame([(1, "a", "x", 1), (1, "a", "y", 3), (2, "b", "x", 1), (3, "c", "x", 1), (3, "c", "y", 4)], kind)
    changes = sorted(map(tuple, posting_changes(old, new).collect()))
    assert changes == [("a", "y", 1, 1, 2, 3), ("b", "x", None, 2, None, 1), ("c", "y", 2, 3, None, 4)]


def test_postings_meet_stored_numbers(spark):
    numbered = number_postings(spark.createDataFrame([("b", "x", 1), ("a", "x", 2), ("a", "y", 1)], "word string, doc string, tf long"))
    assert sorted(map(tuple, numbered.collect())) == [(1, "a", "x", 2), (1, "a", "y", 1), (2, "b", "x", 1)]
    # Numbering the words is over by then.
    assert "Window" not in numbered._jdf.queryExecution().toString()

"""Distinct words of folders and days from stored summaries, and an index extended by a corpus."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import data_dir
from wordloom.operators.rollups import SUMMARY_SCHEMA, outdated_files
from wordloom.operators.tokens import tokenize
from wordloom.plans import queries
from wordloom.plans.jobs import extend_index_job, vocabulary_rollup_job
from wordloom.sinks.files import read_published
from wordloom.sources.listing import current_files
from wordloom.sources.word_lists import MissingWordList, read_skip_list

DAY = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)


def _lines(spark, rows):
    rows = [(f, at, line, DAY + dt.timedelta(hours=hour)) for f, at, line, hour in rows]
    return spark.createDataFrame(rows, "file_id long, byte_offset long, line string, read_at timestamp")


def test_later_runs_read_changed_files_only(spark, scratch):
    listing = spark.createDataFrame(
        [(1, "/c/m/a", DAY), (2, "/c/m/b", DAY + dt.timedelta(hours=1)), (3, "/c//d", DAY), (4, "top", DAY), (5, "/c/m/empty", DAY)],
        "file_id long, path string, listed_at timestamp",
    ).selectExpr("*", "listed_at as modified_at", "'write' as op")
    first = [(1, 0, "red fox red", 1), (2, 0, "red hen", 1), (3, 0, "owl", 1), (4, 0, "ant", 1), (5, 0, "42", 1)]
    found = {tuple(r) for r in vocabulary_rollup_job(listing, _lines(spark, first), scratch).collect()}
    assert found == {
        ("folder", "/c", 3, 6, 4.0), ("folder", "/c/m", 2, 5, 3.0), ("folder", "/c/", 1, 1, 1.0),
        ("day", "2026-03-01", 3, 5, 4.0), ("day", "2026-03-02", 1, 2, 2.0),
    }
    # File 1 gets a line, file 2 is replaced; the rest isn't read again.
    later = _lines(spark, [*first, (1, 20, "blue", 5), (6, 0, "new words here", 5)])
    rewritten = listing.union(listing.where("file_id = 2").selectExpr("6L", "path", "listed_at + interval 2 days", "modified_at", "op"))
    stored = read_published(spark, scratch, SUMMARY_SCHEMA)
    assert sorted(r.file_id for r in outdated_files(current_files(rewritten), later, stored).collect()) == [1, 6]
    found = {tuple(r) for r in vocabulary_rollup_job(rewritten, later, scratch).collect()}
    assert ("folder", "/c/m", 2, 7, 6.0) in found and ("day", "2026-03-04", 1, 3, 3.0) in found
    assert not [r for r in found if r[1] == "2026-03-02"]
    assert {tuple(r) for r in vocabulary_rollup_job(rewritten, later, scratch).collect()} == found


def test_estimates_are_near_exact_counts(spark):
    root = data_dir("sf0.01")
    corpus = queries.read_corpus(spark, root)
    words = tokenize(corpus, keep=("path",)).where("path like '/data/corpus/%'")
    n_words, n_distinct = words.selectExpr("count(*)", "count(distinct word)").first()
    whole = queries.vocabulary_rollup_job(spark, root).where("kind = 'folder' and name = '/data/corpus'").first()
    assert whole.n_words == n_words and abs(whole.n_distinct_est / n_distinct - 1) < 0.05


def test_extended_index(spark, scratch):
    corpus = spark.createDataFrame([("a", "Cat cat cat don"), ("b", "the Cat x")], "doc string, line string")
    rows = [(1, 1, "Cat\t a #2, c #1,  1"), (1, 2, "it's\t a #1,  2"), (2, 1, "Cat\t a #1,  1"), (2, 2, "the\t a #9,  2"), (2, 3, "no tab")]
    shards = spark.createDataFrame([(*r, "postings") for r in rows] + [(3, 1, "dog\t  a 1", "docs")], "shard_id long, line_no long, raw string, layout string")
    stop, skip = (spark.createDataFrame([(w,)], "word string") for w in ("the", "x"))

    def run(**options):
        index = extend_index_job(corpus, shards, stop, f"{scratch}/index", f"{scratch}/rejected", **options)
        return [(r.term_id, r.word, [tuple(p) for p in r.postings]) for r in index.orderBy("term_id").collect()]

    assert run(case_sensitive=True, skip=skip) == [
        (1, "Cat", [("a", 4), ("b", 1), ("c", 1)]), (2, "cat", [("a", 2)]), (3, "don", [("a", 1)]), (4, "it's", [("a", 1)]),
    ]
    # Run again with other options: the index is replaced.
    assert run() == [
        (1, "cat", [("a", 6), ("b", 1), ("c", 1)]), (2, "don", [("a", 1)]), (3, "it's", [("a", 1)]), (4, "x", [("b", 1)]),
    ]
    rejected = read_published(spark, f"{scratch}/rejected", "shard_id long, line_no long, raw string, layout string")
    assert [(r.shard_id, r.line_no) for r in rejected.collect()] == [(2, 3)]
    with pytest.raises(MissingWordList):
        read_skip_list(spark.createDataFrame([], "list_name string, entry string"))

"""How the corpus is dealt to tasks, and indexes that are counted block by block."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordloom.plans import jobs
from wordloom.sinks.files import read_published
from wordloom.sources import listing

STATS = "doc string, n_lines bigint, n_pieces bigint, n_words bigint, n_distinct bigint"


def tables(spark, scratch):
    """Two files named a.txt; the lines of the first lie in two blocks."""
    files = [(1, "/data/corpus/x/a.txt"), (2, "/data/corpus/y/a.txt"), (3, "/data/corpus/y/b c.txt")]
    lines = [(1, 0, "the red fox"), (1, listing.BLOCK_BYTES, "The fox 7"), (2, 0, "fox"), (3, 0, "red"), (3, 9, None)]
    at = F.lit("2026-03-01 00:00:00+00:00").cast("timestamp")
    versions = spark.createDataFrame(files, "file_id long, path string").select("*", F.lit("write").alias("op"), at.alias("modified_at"), at.alias("listed_at"))
    spark.createDataFrame(lines, "file_id long, byte_offset long, line string").withColumn("read_at", at).write.parquet(f"{scratch}/some lines")
    return versions, spark.read.parquet(f"{scratch}/some lines")


def test_more_input_gets_more_tasks(spark, scratch, monkeypatch):
    versions, lines = tables(spark, scratch)
    monkeypatch.setattr(listing, "TASK_INPUT_BYTES", 50)
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    corpus = listing.read_corpus(versions, lines)
    assert corpus.rdd.getNumPartitions() >= wanted
    assert corpus.count() == 5


def test_blocks_are_added_up_in_the_index(spark, scratch):
    corpus = listing.read_corpus(*tables(spark, scratch), blocks=True)
    stop = spark.createDataFrame([("the",)], "word string")
    index = jobs.frequency_index_job(corpus, stop, f"{scratch}/index")
    assert sorted((i, w, [tuple(p) for p in ps]) for i, w, ps in index.collect()) == [
        (1, "fox", [("a.txt", 3)]), (2, "red", [("a.txt", 1), ("b c.txt", 1)]),
    ]
    listed = jobs.inverted_index_job(corpus, stop, f"{scratch}/documents", f"{scratch}/stats")
    assert sorted(map(tuple, listed.collect())) == [(1, "fox", ["a.txt"]), (2, "red", ["a.txt", "b c.txt"])]
    stats = read_published(spark, f"{scratch}/stats", STATS)
    assert sorted(map(tuple, stats.collect())) == [("a.txt", 3, 7, 6, 3), ("b c.txt", 2, 1, 1, 1)]


def test_words_move_once_on_their_way_to_the_index(spark, scratch, monkeypatch):
    kept = {}
    store = jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda df, name: kept.setdefault(name, df) and store(df, name))
    stop = F.broadcast(spark.createDataFrame([], "word string"))
    jobs.frequency_index_job(listing.read_corpus(*tables(spark, scratch), blocks=True), stop, f"{scratch}/index")
    plan = kept["term-frequencies"]._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(word" not in plan


def test_stop_words_are_found_once(spark, scratch, monkeypatch):
    kept = {}
    store = jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    corpus = spark.createDataFrame([("a", "x x x y"), ("b", "x y")], "doc string, line string")
    index = jobs.index_corpus_job(corpus, f"{scratch}/index", f"{scratch}/stop", threshold=3)
    assert [(i, w, [tuple(p) for p in ps]) for i, w, ps in index.collect()] == [(1, "y", [("a", 1), ("b", 1)])]
    assert list(map(tuple, kept["stop-words"].collect())) == [("x", 4)]

"""Counting, stop words, indexes and term numbering on small built corpora."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import corpus_frame
from wordloom.operators import counts, index
from wordloom.operators.ordering import number_rows
from wordloom.operators.tokens import remove_words, tokenize
from wordloom.plans import jobs
from wordloom.sources.word_lists import MissingWordList, read_skip_list, read_stop_list, read_word_list

THREE_DOCS = {"a.txt": "The cat saw the dog.\nThe dog ran", "b.txt": "the cat, the CAT!", "c.txt": "A bird 42"}


def _stop(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def test_cat_cat_dog(spark):
    corpus = corpus_frame(spark, {"d": "1 cat cat dog"})
    assert sorted(tuple(r) for r in counts.word_counts(tokenize(corpus, keep=())).collect()) == [("cat", 2), ("dog", 1)]
    merged = counts.merge_counts(spark.createDataFrame([("cat", 1), ("cat", 1)], "word string, n bigint"))
    assert [tuple(r) for r in merged.collect()] == [("cat", 2)]


def test_three_documents_index(spark):
    corpus = corpus_frame(spark, THREE_DOCS)
    tokens = tokenize(corpus)
    word_counts = counts.word_counts(tokens)
    assert dict(tuple(r) for r in word_counts.collect()) == {
        "the": 5, "cat": 3, "dog": 2, "a": 1, "bird": 1, "ran": 1, "saw": 1
    }
    stop = counts.frequent(word_counts, threshold=3).select("word")
    assert [r["word"] for r in stop.collect()] == ["the"]
    tf = index.term_frequencies(remove_words(tokens, stop))
    numbered = index.number_terms(index.frequency_index(tf)).orderBy("term_id")
    rendered = [r["text"] for r in index.render_index(numbered).orderBy("term_id").collect()]
    assert rendered == [
        "a\tc.txt #1 1", "bird\tc.txt #1 2", "cat\ta.txt #1, b.txt #2 3",
        "dog\ta.txt #2 4", "ran\ta.txt #1 5", "saw\ta.txt #1 6",
    ]
    docs = {r["word"]: r["docs"] for r in index.inverted_index(tf).collect()}
    assert docs["cat"] == ["a.txt", "b.txt"]


def test_threshold_is_strict(spark):
    rows = spark.createDataFrame([("four", 4000), ("more", 4001)], "word string, n bigint")
    assert [r["word"] for r in counts.frequent(rows).collect()] == ["more"]


def test_rank_breaks_ties_by_word(spark):
    rows = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "word string, n bigint")
    ranked = [tuple(r) for r in counts.rank_words(rows).orderBy("rank").collect()]
    assert ranked == [(1, "c", 9), (2, "a", 5), (3, "b", 5), (4, "d", 1)]
    top = [tuple(r) for r in counts.top_words(rows, k=2).orderBy("rank").collect()]
    assert top == [(1, "c", 9), (2, "a", 5)]


def test_numbering_is_dense_and_global(spark):
    words = spark.range(0, 5000).select(F.format_string("w%05d", F.col("id")).alias("word")).repartition(13)
    numbered = number_rows(words, ["word"], name="term_id", partitions=7)
    got = sorted((r["term_id"], r["word"]) for r in numbered.collect())
    assert got == [(i + 1, f"w{i:05d}") for i in range(5000)]


def test_running_totals(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(100)], "k long, v long").repartition(5)
    got = sorted((r["row_no"], r["cum"]) for r in number_rows(df, ["k"], running={"cum": "v"}, partitions=4).collect())
    expected, total = [], 0
    for i in range(100):
        total += i % 3
        expected.append((i + 1, total))
    assert got == expected


def test_one_document_spread_over_partitions(spark):
    corpus = corpus_frame(spark, {"big.txt": "\n".join(["cat dog"] * 500)}).repartition(16)
    tf = index.term_frequencies(tokenize(corpus))
    assert sorted(tuple(r) for r in tf.collect()) == [("cat", "big.txt", 500), ("dog", "big.txt", 500)]
    postings = index.frequency_index(tf).where("word = 'cat'").first()["postings"]
    assert [tuple(p) for p in postings] == [("big.txt", 500)]


def test_case_sensitive_index_keeps_spellings(spark):
    corpus = corpus_frame(spark, {"d": "The the"})
    tf = index.term_frequencies(tokenize(corpus, case_sensitive=True))
    assert sorted(r["word"] for r in index.inverted_index(tf).collect()) == ["The", "the"]


def test_merge_postings_folds_case_and_sums(spark):
    entries = spark.createDataFrame(
        [("Cat", "a", 1), ("cat", "a", 2), ("cat", "b", 1)], "word string, doc string, tf bigint"
    )
    folded = sorted(tuple(r) for r in index.merge_postings(entries).collect())
    assert folded == [("cat", "a", 3), ("cat", "b", 1)]
    kept = sorted(tuple(r) for r in index.merge_postings(entries, fold_case=False).collect())
    assert kept == [("Cat", "a", 1), ("cat", "a", 2), ("cat", "b", 1)]


def test_skip_entries_are_literals(spark):
    # Made-up word lists for the test.
    lists = spark.createDataFrame(
        [("skip_editorial", 1, "The"), ("skip_editorial", 2, "c.t"), ("skip_editorial", 3, "")],
        "list_name string, line_no bigint, entry string",
    )
    skip = read_skip_list(lists)
    corpus = corpus_frame(spark, THREE_DOCS)
    before = counts.word_counts(tokenize(corpus, keep=())).collect()
    after = counts.word_counts(remove_words(tokenize(corpus, keep=()), skip)).collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    try:
        read_skip_list(lists, "skip_names")
    except MissingWordList:
        pass
    else:
        raise AssertionError("a missing skip list must be an error")


def test_missing_stop_list_removes_nothing(spark):
    lists = spark.createDataFrame([("other", 1, "the")], "list_name string, line_no bigint, entry string")
    assert read_stop_list(lists).count() == 0
    corpus = corpus_frame(spark, THREE_DOCS)
    assert remove_words(tokenize(corpus), read_stop_list(lists)).count() == tokenize(corpus).count()


def test_stop_list_round_trip_keeps_long_words(spark, scratch):
    words = ["the", "something", "extraordinary", "a" * 12, "b" * 9, "[", "x\\y"]
    ranked = spark.createDataFrame([(i + 1, w) for i, w in enumerate(words)], "rank bigint, word string")
    from wordloom.sources.word_lists import write_word_list

    write_word_list(ranked, f"{scratch}/list", order=["rank"])
    back = [tuple(r) for r in read_word_list(spark, f"{scratch}/list").orderBy("line_no").collect()]
    assert back == [(i + 1, w) for i, w in enumerate(words)]
    assert read_word_list(spark, f"{scratch}/absent", missing_ok=True).count() == 0


def test_index_corpus_job_excludes_stop_words(spark, scratch):
    corpus = corpus_frame(spark, THREE_DOCS)
    result = jobs.index_corpus_job(corpus, f"{scratch}/index", f"{scratch}/stop", threshold=3)
    assert [r["word"] for r in result.orderBy("term_id").collect()] == ["a", "bird", "cat", "dog", "ran", "saw"]
    assert [tuple(r) for r in read_word_list(spark, f"{scratch}/stop").collect()] == [(1, "the")]


def test_stop_words_job_writes_counts_once(spark, scratch):
    corpus = corpus_frame(spark, THREE_DOCS)
    ranked = jobs.stop_words_job(corpus, f"{scratch}/counts", f"{scratch}/stop", threshold=2)
    assert [tuple(r) for r in ranked.orderBy("rank").collect()] == [(1, "the", 5), (2, "cat", 3)]
    try:
        jobs.stop_words_job(corpus, f"{scratch}/counts", f"{scratch}/stop2", threshold=2)
    except Exception:
        pass
    else:
        raise AssertionError("writing counts over an existing output must fail")

"""Laws that tie the queries together, checked on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import data_dir
from wordloom.operators import counts, index
from wordloom.operators.tokens import remove_words, tokenize
from wordloom.plans import queries

ROOT = "sf0.01"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_term_frequencies_sum_to_word_counts(spark):
    root = data_dir(ROOT)
    tf = queries.term_frequencies(spark, root).groupBy("word").agg(F.sum("tf").alias("n"))
    stop = queries.read_stop_list(spark, root)
    wc = queries.word_counts(spark, root).join(stop, "word", "left_anti")
    assert _rows(tf) == _rows(wc.select("word", "n"))


def test_index_forms_agree_and_skip_stop_words(spark):
    root = data_dir(ROOT)
    inv = queries.inverted_index(spark, root).select("word", "docs")
    freq = queries.frequency_index(spark, root).select("word", F.transform("postings", lambda p: p["doc"]).alias("docs"))
    assert _rows(inv) == _rows(freq)
    stop = queries.read_stop_list(spark, root)
    assert inv.join(stop, "word").count() == 0


def test_term_ids_are_one_to_n_in_word_order(spark):
    root = data_dir(ROOT)
    numbered = queries.number_terms(spark, root).orderBy("term_id").collect()
    assert [r["term_id"] for r in numbered] == list(range(1, len(numbered) + 1))
    words = [r["word"] for r in numbered]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))


def test_results_do_not_depend_on_partitioning(spark):
    corpus = queries.read_corpus(spark, data_dir(ROOT))
    one = counts.word_counts(tokenize(corpus.coalesce(1), keep=()))
    many = counts.word_counts(tokenize(corpus.repartition(23), keep=()))
    assert _rows(one) == _rows(many)


def test_merging_halves_equals_whole(spark):
    root = data_dir(ROOT)
    corpus = queries.read_corpus(spark, root)
    stop = queries.read_stop_list(spark, root)
    first = corpus.where(F.col("file_id") % 2 == 0)
    second = corpus.where(F.col("file_id") % 2 == 1)

    def tf_of(part):
        return index.term_frequencies(remove_words(tokenize(part), stop))

    merged = index.merge_postings(tf_of(first).unionByName(tf_of(second)), fold_case=False)
    assert _rows(merged) == _rows(tf_of(corpus))


def test_case_counts_fold_to_word_counts(spark):
    root = data_dir(ROOT)
    folded = queries.word_counts_case_sensitive(spark, root).groupBy(F.lower("word").alias("word")).agg(
        F.sum("n").alias("n")
    )
    assert _rows(folded) == _rows(queries.word_counts(spark, root))


def test_collections_add_up(spark):
    root = data_dir(ROOT)
    summed = queries.collection_word_counts(spark, root).groupBy("word").agg(F.sum("n").alias("n"))
    assert _rows(summed) == _rows(queries.word_counts(spark, root))

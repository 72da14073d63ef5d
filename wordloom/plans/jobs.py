"""The whole indexing programs: each reads a corpus, writes its outputs, and
returns its main result.

* ``stop_words_job``: count every word, publish all counts as text, rank
  the words above the threshold and publish them as the stop list.
* ``inverted_index_job``: remove the stop list, list each word's documents,
  number the words, write the index and per-document statistics.
* ``frequency_index_job``: remove the stop list, count each word per
  document, gather postings, number the words, write the index.
* ``index_corpus_job``: derive the stop list from the corpus itself and
  build the frequency index without it, tokenizing the corpus only once.
* ``inverted_index_text_job``: the document-list index as text lines.
* ``merged_index_job``: one stored index per collection, merged into one.
* ``tfidf_index_job``: every posting with its TF-IDF weight.
* ``phrase_lookup_job``: an index with word positions, and phrases found in it.
* ``search_results_job``: the most relevant documents of every lookup.
* ``collocations_job``: word pairs that keep company.
* ``extend_index_job``: the corpus merged into the index that earlier runs left.
* ``lookups_as_of_job``: lookups answered from the index as it then stood.
* ``vocabulary_rollup_job``: distinct words of folders and days, from stored sketches.

Every write is an action; a failing stage raises, so a run either finishes
or reports the error.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import fold
from wordloom.operators.counts import STOP_WORD_THRESHOLD, TOP_K, frequent, rank_words, word_counts
from wordloom.operators.index import (
    frequency_index,
    inverted_index,
    merge_postings,
    number_postings,
    number_terms,
    render_documents,
    term_frequencies,
    tfidf,
)
from wordloom.operators.history import answers_as_of, word_periods
from wordloom.operators.lookups import RANKED_ANSWERS
from wordloom.operators.ordering import number_rows
from wordloom.operators.phrases import collocations, neighbours, phrase_matches, place_lines, word_places
from wordloom.operators.ranked import best_documents, best_lines, group_postings
from wordloom.operators.rollups import SUMMARY_SCHEMA, outdated_files, summarize_files, vocabulary_by_folder_and_day
from wordloom.operators.stats import document_stats, piece_frequencies
from wordloom.operators.tokens import remove_words, tokenize
from wordloom.session import checkpoint_root, stored
from wordloom.sinks.files import (
    POSTINGS_SCHEMA,
    publish_table,
    read_index_table,
    read_published,
    write_counts_text,
    write_index,
    write_postings,
)
from wordloom.sources.index_shards import index_quarantine, read_index
from wordloom.sources.listing import block_columns, current_files, read_corpus, with_collection
from wordloom.sources.word_lists import write_word_list

log = logging.getLogger(__name__)

# The collection of files outside the corpus's folder; no folder can have this name.
ELSEWHERE = "/"
PLACES_SCHEMA = "word string, following string, doc string, file_id bigint, place bigint"
GROUPED_SCHEMA = "word string, doc string, weight double, part bigint"
WEIGHTED_SCHEMA = "word string, doc string, tf bigint, df bigint, weight double"
PERIODS_SCHEMA = "word string, doc string, since timestamp, until timestamp"


def stop_words_job(
    corpus: DataFrame,
    output: str,
    stop_list: str,
    case_sensitive: bool = False,
    skip: DataFrame | None = None,
    threshold: int = STOP_WORD_THRESHOLD,
    top: int = TOP_K,
) -> DataFrame:
    """Count all words, publish the counts and the ranked stop list.

    Writes every word count to ``output`` as ``word TAB n`` text in word
    order (failing if ``output`` exists) and replaces the plain-text stop
    list at ``stop_list`` (most frequent first). Logs the ``top`` stop
    words. Returns the ranked stop words (rank, word, n).
    """
    tokens = tokenize(corpus, keep=(), case_sensitive=case_sensitive)
    if skip is not None:
        tokens = remove_words(tokens, skip)
    counts = word_counts(tokens).checkpoint(eager=True)
    write_counts_text(counts, output)
    ranked = rank_words(frequent(counts, threshold))
    write_word_list(ranked, stop_list, order=["rank"])
    for row in ranked.where(F.col("rank") <= top).orderBy("rank").collect():
        log.info("stop word %d: %s (%d)", row["rank"], row["word"], row["n"])
    return ranked


def inverted_index_job(
    corpus: DataFrame, stop: DataFrame, output: str, stats_output: str | None = None,
    case_sensitive: bool = False, skip: DataFrame | None = None,
) -> DataFrame:
    """Build, number and write the document-list index; returns it as read back.

    ``stop`` and ``skip`` hold words to leave out where they are spelled exactly
    as listed (an empty list removes nothing). Per-document statistics, which
    count all words, go to ``stats_output`` when given. Outputs are published as
    new versions under their paths; nothing is deleted.
    """
    # One split of every line serves both the index and the statistics.
    pf = stored(piece_frequencies(corpus, case_sensitive=case_sensitive, by=block_columns(corpus)), "piece-frequencies")
    indexable = F.col("word").isNotNull() & (F.coalesce("doc", F.lit("")) != "")
    tf = pf.where(indexable).select("word", "doc", F.col("n").alias("tf"))
    write_postings(number_postings(_without(tf, stop, skip)), output, add_up=True)
    index = read_published(corpus.sparkSession, output, POSTINGS_SCHEMA)
    if stats_output is not None:
        # The index has whole counts already; only what it leaves out is still to be added up.
        listed = stop.select("word") if skip is None else stop.select("word").union(skip.select("word"))
        left_out = pf.where(~indexable).unionByName(pf.where(indexable).join(listed, "word", "left_semi").select(pf.columns))
        whole = left_out.groupBy("doc", "word").agg(F.sum("n").alias("n"), F.sum("n_lines").alias("n_lines"))
        indexed = index.select("doc", "word", F.col("tf").alias("n"), F.lit(0).cast("bigint").alias("n_lines"))
        publish_table(document_stats(corpus, frequencies=whole.unionByName(indexed)), stats_output)
    return index.groupBy("term_id", "word").agg(F.sort_array(F.collect_list("doc")).alias("docs"))


def frequency_index_job(
    corpus: DataFrame, stop: DataFrame, output: str, fmt: str = "parquet",
    case_sensitive: bool = False, skip: DataFrame | None = None,
) -> DataFrame:
    """Build, number and write the frequency index; returns it as read back.

    Lists are applied as in ``inverted_index_job``; ``fmt`` is that of ``write_index``.
    """
    spark = corpus.sparkSession
    blocks = block_columns(corpus)
    tokens = _without(tokenize(corpus, keep=("doc", *blocks), case_sensitive=case_sensitive), stop, skip)
    tf = stored(term_frequencies(tokens, by=blocks), "term-frequencies")
    return _write_numbered(spark, tf, output, fmt)


def index_corpus_job(
    corpus: DataFrame, output: str, stop_list: str, threshold: int = STOP_WORD_THRESHOLD,
    case_sensitive: bool = False, skip: DataFrame | None = None,
) -> DataFrame:
    """Derive the stop list from the corpus and index the rest.

    The long-form term-frequency table is computed once and stored;
    word totals (for the stop list) and the index both read it. Words on the
    ``skip`` list count nowhere. Writes the stop list (most frequent first) and
    the numbered frequency index.
    """
    tf = stored(term_frequencies(_without(tokenize(corpus, case_sensitive=case_sensitive), skip)), "term-frequencies")
    # Stored, the few stop words are sent to the postings, which needn't move to meet them.
    stop = stored(frequent(tf.groupBy("word").agg(F.sum("tf").alias("n")), threshold), "stop-words")
    write_word_list(rank_words(stop), stop_list, order=["rank"])
    return _write_numbered(corpus.sparkSession, tf.join(stop.select("word"), "word", "left_anti"), output)


def _without(tokens: DataFrame, *lists: DataFrame | None) -> DataFrame:
    """The rows whose word is on none of the given lists."""
    for words in lists:
        tokens = tokens if words is None else remove_words(tokens, words)
    return tokens


def _write_numbered(spark: SparkSession, tf: DataFrame, output: str, fmt: str = "parquet") -> DataFrame:
    """Number and write an index in word order; returns (term_id, word, postings).

    ``tf`` may count a word of a document in several rows, one for each block.
    """
    if fmt == "parquet":
        write_postings(number_postings(tf), output, add_up=True)
        return read_index_table(spark, output)
    index = frequency_index(number_postings(merge_postings(tf, fold_case=False)), "term_id")
    write_index(index, output, fmt)
    return index


def inverted_index_text_job(
    corpus: DataFrame, stop: DataFrame, output: str, case_sensitive: bool = False, skip: DataFrame | None = None
) -> DataFrame:
    """Write the document-list index as text lines in word order; returns (term_id, text).

    Words on the ``stop`` and ``skip`` lists are left out where they are
    spelled exactly as listed.
    """
    tf = remove_words(term_frequencies(tokenize(corpus, case_sensitive=case_sensitive)), stop)
    if skip is not None:
        tf = remove_words(tf, skip)
    lines = render_documents(number_terms(inverted_index(tf))).checkpoint()
    publish_table(lines.orderBy("term_id").select(F.col("text").alias("value")), output, fmt="text")
    return lines


def merged_index_job(corpus: DataFrame, stop: DataFrame, parts: str, output: str) -> DataFrame:
    """Index every collection on its own, then merge the stored indexes.

    The collections' indexes, each numbered from 1, go to ``parts``, one
    folder per collection. The merged index in ``output`` is built from these
    alone and tells in how many of them a word is (``n_indexes``).
    """
    spark = corpus.sparkSession
    named = with_collection(corpus).fillna(ELSEWHERE, "collection")
    tokens = remove_words(tokenize(named, keep=("collection", "doc")), stop)
    tf = stored(tokens.groupBy("collection", "word", "doc").agg(F.count(F.lit(1)).alias("tf")), "term-frequencies")
    places = number_rows(tf.select("collection", "word").distinct(), ["collection", "word"], name="place")
    first = places.groupBy("collection").agg(F.min("place").alias("first"))
    ids = places.join(first, "collection").select("collection", "word", (F.col("place") - F.col("first") + 1).alias("term_id"))
    write_postings(tf.join(ids, ["collection", "word"]).select("term_id", "word", "doc", "tf", "collection"), parts, ["collection"])

    indexes = read_published(spark, parts, f"{POSTINGS_SCHEMA}, collection string")
    found_in = indexes.groupBy("word").agg(F.count_distinct("collection").alias("n_indexes"))
    write_postings(number_postings(merge_postings(indexes, fold_case=False)).join(found_in, "word"), output)
    merged = read_published(spark, output, f"{POSTINGS_SCHEMA}, n_indexes bigint")
    return frequency_index(merged, "term_id", "n_indexes").select("term_id", "word", "postings", "n_indexes")


def tfidf_index_job(corpus: DataFrame, stop: DataFrame, output: str) -> DataFrame:
    """Write every posting with its TF-IDF weight; returns the table as read back."""
    tf = term_frequencies(remove_words(tokenize(corpus), stop)).checkpoint()
    publish_table(tfidf(tf), output)
    return read_published(corpus.sparkSession, output, WEIGHTED_SCHEMA)


def phrase_lookup_job(corpus: DataFrame, lookups: DataFrame, output: str) -> DataFrame:
    """Store the index with word positions and answer every lookup as a phrase from it."""
    order = ["word", "following", "place"]
    places = word_places(corpus)
    publish_table(places.repartitionByRange(*order).sortWithinPartitions(*order), output)
    return phrase_matches(lookups, read_published(corpus.sparkSession, output, PLACES_SCHEMA))


def search_results_job(corpus: DataFrame, terms: DataFrame, stop: DataFrame, output: str, k: int = RANKED_ANSWERS) -> DataFrame:
    """Answer every lookup with its most relevant documents and a line of each.

    ``terms`` are the lookups' (lookup_id, term) rows. Postings with their
    TF-IDF weights are stored under ``output``, in word order, and read from
    there. Lookups of the same words are answered once.
    """
    spark = corpus.sparkSession
    corpus = stored(corpus.select("doc", "path", "byte_offset", "line"), "corpus-lines")
    grouped = group_postings(tfidf(stored(term_frequencies(remove_words(tokenize(corpus), stop)), "term-frequencies")))
    publish_table(grouped.repartitionByRange("word", "part").sortWithinPartitions("word", "part"), output)
    postings = read_published(spark, output, GROUPED_SCHEMA)
    by_lookup = terms.groupBy("lookup_id").agg(F.array_sort(F.collect_list("term")).alias("words"))
    asks = stored(by_lookup.groupBy("words").agg(F.min("lookup_id").alias("ask")), "asks")
    words = asks.select("ask", F.explode("words").alias("word"))
    answers = stored(best_documents(words, postings, k), "answers")
    pages = answers.join(best_lines(answers, words, corpus), ["ask", "doc"])
    asked = stored(by_lookup.join(asks, "words").select("lookup_id", "ask"), "lookup-asks")
    # The text comes last: many answers show the same long line, which moves only once.
    lines = corpus.select("path", "byte_offset", F.col("line").alias("snippet"))
    return stored(asked.join(pages, "ask"), "result-places").join(lines, ["path", "byte_offset"]).select(
        "lookup_id", "rank", "doc", "score", "path", "byte_offset", "snippet"
    )


def collocations_job(corpus: DataFrame) -> DataFrame:
    """Word pairs that stand side by side more often than chance explains."""
    checkpoint_root(corpus.sparkSession)
    return collocations(neighbours(place_lines(corpus)).checkpoint())


def extend_index_job(
    corpus: DataFrame, shards: DataFrame, stop: DataFrame, output: str, rejected: str, case_sensitive: bool = False,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Merge the corpus into the frequency index that earlier runs left as text lines.

    Counts of equally named documents are added up. Earlier words count as
    stored when case is kept, else lower-cased; the lists apply to both
    sides. Malformed lines of ``shards`` go to the table ``rejected``.
    Writes the merged index to ``output`` in word order and returns it as read back.
    """
    publish_table(index_quarantine(shards), rejected)
    blocks = block_columns(corpus)
    new = term_frequencies(_without(tokenize(corpus, keep=("doc", *blocks), case_sensitive=case_sensitive), stop, skip), by=blocks)
    earlier = read_index(shards).where(F.col("layout") == "postings").select(fold("word", case_sensitive).alias("word"), "doc", "tf")
    both = stored(new.unionByName(_without(earlier, stop, skip)), "term-frequencies")
    return _write_numbered(corpus.sparkSession, both, output)


def lookups_as_of_job(
    listing: DataFrame, lines: DataFrame, lookups: DataFrame, terms: DataFrame, stop: DataFrame, output: str
) -> DataFrame:
    """Answer every lookup from the index as it stood when it was asked: (lookup_id, doc).

    ``terms`` are the lookups' (lookup_id, term) rows. The index with the
    periods of its postings is stored under ``output`` in word order and
    read from there.
    """
    spark = listing.sparkSession
    checkpoint_root(spark)
    order = ["word", "doc", "since"]
    publish_table(word_periods(listing, lines, stop).repartitionByRange(*order).sortWithinPartitions(*order), output)
    words = terms.groupBy("lookup_id").agg(F.collect_list("term").alias("words"))
    answers = answers_as_of(words.join(lookups.select("lookup_id", "asked_at"), "lookup_id"), read_published(spark, output, PERIODS_SCHEMA))
    return answers.select("lookup_id", F.explode("docs").alias("doc"))


def vocabulary_rollup_job(listing: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Estimate the distinct words of every folder and day from a stored summary of each file.

    Summaries are kept under ``output``. A later run reads the text of those
    files only that are new or have new lines.
    """
    spark = listing.sparkSession
    current = current_files(listing)
    earlier = read_published(spark, output, SUMMARY_SCHEMA)
    due = outdated_files(current, lines, earlier).checkpoint()
    if not due.isEmpty():
        corpus = read_corpus(listing, lines.join(due.select("file_id"), "file_id", "left_semi"))
        kept = earlier.join(due, "file_id", "left_anti").join(current, "file_id", "left_semi")
        publish_table(kept.unionByName(summarize_files(corpus, due)), output)
    return vocabulary_by_folder_and_day(current, read_published(spark, output, SUMMARY_SCHEMA))


def run_stop_words(
    spark: SparkSession,
    inputs: list[str],
    output: str,
    stop_list: str,
    case_sensitive: bool = False,
    skip_list: str | None = None,
    threshold: int = STOP_WORD_THRESHOLD,
) -> DataFrame:
    """The stop-word program over text files: input paths in, counts and list out.

    ``skip_list`` names a plain-text list of literal words to leave out; it
    must exist when given.
    """
    from wordloom.sources.text_files import read_text_corpus
    from wordloom.sources.word_lists import read_word_list

    skip = read_word_list(spark, skip_list).select("word") if skip_list else None
    corpus = read_text_corpus(spark, inputs)
    return stop_words_job(corpus, output, stop_list, case_sensitive=case_sensitive, skip=skip, threshold=threshold)


def run_index(
    spark: SparkSession, inputs: list[str], output: str, stop_list: str | None = None, frequencies: bool = True,
    stats_output: str | None = None, case_sensitive: bool = False, skip_list: str | None = None,
) -> DataFrame:
    """The index programs over text files; a missing stop list removes nothing, a missing skip list is an error."""
    from wordloom.sources.text_files import read_text_corpus
    from wordloom.sources.word_lists import read_word_list

    corpus = read_text_corpus(spark, inputs)
    skip = read_word_list(spark, skip_list).select("word") if skip_list else None
    if stop_list:
        stop = read_word_list(spark, stop_list, missing_ok=True).select("word")
    else:
        stop = spark.createDataFrame([], "word string")
    options = {"case_sensitive": case_sensitive, "skip": skip}
    if frequencies:
        return frequency_index_job(corpus, stop, output, **options)
    return inverted_index_job(corpus, stop, output, stats_output, **options)


def run_index_corpus(
    spark: SparkSession, inputs: list[str], output: str, stop_list: str, case_sensitive: bool = False,
    skip_list: str | None = None, threshold: int = STOP_WORD_THRESHOLD,
) -> DataFrame:
    """The chained program over text files: write their stop list and their index without it."""
    from wordloom.sources.text_files import read_text_corpus
    from wordloom.sources.word_lists import read_word_list

    skip = read_word_list(spark, skip_list).select("word") if skip_list else None
    return index_corpus_job(read_text_corpus(spark, inputs), output, stop_list, threshold, case_sensitive, skip)

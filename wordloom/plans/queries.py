"""Ready-made queries over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables
(``source_files``, ``file_lines``, ``word_lists``, ``count_files``,
``index_shards``, ``lookups``) and returns a DataFrame. "The corpus" is
always ``read_corpus``: one row per line of every current, visible file
version. Queries that write (jobs, round trips) write under the session's
checkpoint folder, in a fresh folder per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import analysis, cooccurrence, counts, index, sketches, stats, tokens
from wordloom.plans import incremental, jobs
from wordloom.session import stored, work_path
from wordloom.sinks import files, text_corpus
from wordloom.sources import count_files, index_shards, listing, text_files, word_lists
from wordloom.sources.tables import read_table, table_path


# ---------------------------------------------------------------- inputs

def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_files")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_lines")


def _corpus(spark: SparkSession, root: str, **options) -> DataFrame:
    return listing.read_corpus(_listing(spark, root), _lines(spark, root), **options)


def _stop(spark: SparkSession, root: str) -> DataFrame:
    return word_lists.read_stop_list(read_table(spark, root, "word_lists"))


def _tokens(spark: SparkSession, root: str, **options) -> DataFrame:
    return tokens.tokenize(_corpus(spark, root), **options)


def _indexed_tf(spark: SparkSession, root: str) -> DataFrame:
    """Term frequencies of the corpus after removing the default stop list."""
    return index.term_frequencies(tokens.remove_words(_tokens(spark, root), _stop(spark, root)))


def _numbered_frequency_index(spark: SparkSession, root: str) -> DataFrame:
    tf = stored(_indexed_tf(spark, root), "term-frequencies")
    return index.number_terms(index.frequency_index(tf)).select("term_id", "word", "postings")


# ---------------------------------------------------------------- listing and corpus

def read_corpus(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of every current, visible file version."""
    return _corpus(spark, root)


def current_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per existing path: its newest version."""
    return listing.current_files(_listing(spark, root))


def line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw line rows the corpus does not use, with the reason."""
    return listing.line_quarantine(_listing(spark, root), _lines(spark, root))


def listing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per collection: current, rewritten, deleted and hidden paths."""
    return listing.listing_report(_listing(spark, root))


def late_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Per current file: lines delivered more than an hour after listing."""
    return analysis.late_lines_report(_corpus(spark, root), listing.current_files(_listing(spark, root)))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file id: how often lines were delivered more than once."""
    return analysis.duplicate_delivery_report(_lines(spark, root))


def base_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Document names shared by several current paths."""
    return analysis.base_name_collisions(listing.current_files(_listing(spark, root)))


# ---------------------------------------------------------------- tokens and counts

def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased tokens of the corpus: doc, word."""
    return _tokens(spark, root)


def tokenize_letters(spark: SparkSession, root: str) -> DataFrame:
    """Tokens made of ASCII letters only: doc, word."""
    return _tokens(spark, root, mode="letters")


def tokenize_case_sensitive(spark: SparkSession, root: str) -> DataFrame:
    """Tokens with case kept: doc, word."""
    return _tokens(spark, root, case_sensitive=True)


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word in the corpus."""
    return counts.word_counts(_tokens(spark, root, keep=()))


def word_counts_case_sensitive(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word with case kept."""
    return counts.word_counts(_tokens(spark, root, keep=(), case_sensitive=True))


def word_counts_letters(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word made of ASCII letters only."""
    return counts.word_counts(_tokens(spark, root, keep=(), mode="letters"))


def word_counts_skip(spark: SparkSession, root: str) -> DataFrame:
    """Word counts after removing the editorial skip list."""
    skip = word_lists.read_skip_list(read_table(spark, root, "word_lists"))
    return counts.word_counts(tokens.remove_words(_tokens(spark, root, keep=()), skip))


def frequent_words(spark: SparkSession, root: str) -> DataFrame:
    """Words with more than 4000 occurrences."""
    return counts.frequent(word_counts(spark, root))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent words."""
    return counts.top_words(word_counts(spark, root))


def collection_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per collection (top folder under the corpus root)."""
    tagged = listing.with_collection(_corpus(spark, root))
    return counts.word_counts(tokens.tokenize(tagged, keep=("collection",)), by=("collection",))


def union_corpora_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the letters and mail collections read as two corpora."""
    tagged = listing.with_collection(_corpus(spark, root))
    letters = tagged.where(F.col("collection") == "letters")
    mail = tagged.where(F.col("collection") == "mail")
    return counts.word_counts(tokens.tokenize(letters.unionByName(mail), keep=()))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per word: documents holding it and total occurrences."""
    return analysis.document_frequency(index.term_frequencies(_tokens(spark, root)))


def hapax_words(spark: SparkSession, root: str) -> DataFrame:
    """Words occurring once, with their document."""
    return analysis.hapax_words(_tokens(spark, root))


def word_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct words and tokens per word length."""
    return analysis.word_length_distribution(word_counts(spark, root))


def case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Words spelled with more than one case pattern."""
    return analysis.case_variants(word_counts_case_sensitive(spark, root))


def rejected_pieces_by_doc(spark: SparkSession, root: str) -> DataFrame:
    """Per document and cause: pieces the tokenizer drops."""
    rejected = tokens.rejected_pieces(_corpus(spark, root))
    return rejected.groupBy("doc", "cause").agg(F.count(F.lit(1)).alias("n_pieces"))


def document_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Documents binned by token count in powers of two."""
    return analysis.document_length_histogram(stats.document_stats(_corpus(spark, root)))


def vocabulary_growth(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative tokens and vocabulary as files are added in listing order."""
    file_tokens = _tokens(spark, root, keep=("file_id",))
    return analysis.vocabulary_growth(file_tokens, listing.current_files(_listing(spark, root)))


# ---------------------------------------------------------------- stop lists

def read_stop_list(spark: SparkSession, root: str) -> DataFrame:
    """The default stop list as distinct literal words."""
    return _stop(spark, root)


def read_skip_list(spark: SparkSession, root: str) -> DataFrame:
    """The editorial skip list as distinct literal entries."""
    return word_lists.read_skip_list(read_table(spark, root, "word_lists"))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Corpus tokens minus the default stop list: doc, word."""
    return tokens.remove_words(_tokens(spark, root), _stop(spark, root))


def stop_list_diff(spark: SparkSession, root: str) -> DataFrame:
    """Words on exactly one of the curated and the computed stop lists."""
    all_counts = word_counts(spark, root)
    return analysis.stop_list_diff(_stop(spark, root), counts.frequent(all_counts), all_counts)


def stop_word_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per document: share of tokens on the default stop list."""
    return analysis.stop_word_coverage(tokens.flag_words(_tokens(spark, root), _stop(spark, root)))


# ---------------------------------------------------------------- indexes

def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each non-stop word per document."""
    return _indexed_tf(spark, root)


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """Per non-stop word: the sorted documents holding it."""
    return index.inverted_index(_indexed_tf(spark, root))


def frequency_index(spark: SparkSession, root: str) -> DataFrame:
    """Per non-stop word: its (doc, tf) postings."""
    return index.frequency_index(_indexed_tf(spark, root))


def number_terms(spark: SparkSession, root: str) -> DataFrame:
    """Dense term ids 1..N in word order for the indexed words."""
    words = index.inverted_index(_indexed_tf(spark, root)).select("word")
    return index.number_terms(words).select("term_id", "word")


def render_index(spark: SparkSession, root: str) -> DataFrame:
    """The numbered frequency index as text lines."""
    return index.render_index(_numbered_frequency_index(spark, root))


def path_index(spark: SparkSession, root: str) -> DataFrame:
    """Inverted index naming documents by full path."""
    tf = index.term_frequencies(
        tokens.remove_words(_tokens(spark, root, keep=("path",)), _stop(spark, root)), doc="path"
    )
    return index.inverted_index(tf, doc="path", docs="paths").select("word", "paths")


def longest_posting_lists(spark: SparkSession, root: str) -> DataFrame:
    """The twenty indexed words found in the most documents."""
    return analysis.longest_posting_lists(_indexed_tf(spark, root))


def document_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent non-stop words of every document."""
    return analysis.document_top_words(_indexed_tf(spark, root))


# ---------------------------------------------------------------- statistics

def document_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines, pieces, tokens and distinct tokens."""
    return stats.document_stats(_corpus(spark, root))


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row totals of the corpus."""
    return stats.corpus_summary(_corpus(spark, root))


# ---------------------------------------------------------------- earlier outputs

def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed lines of earlier count outputs."""
    return count_files.read_counts(read_table(spark, root, "count_files"))


def counts_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines of earlier count outputs with their reason."""
    return count_files.counts_quarantine(read_table(spark, root, "count_files"))


def count_shard_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per earlier count shard: valid lines, total and word order."""
    return count_files.count_shard_summary(read_table(spark, root, "count_files"))


def merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Earlier counts summed per word, with the number of shards listing it."""
    return counts.merge_counts(read_counts(spark, root), source="shard_id")


def merged_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Ranked stop words of the merged earlier counts."""
    return counts.rank_words(counts.frequent(merge_counts(spark, root)))


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """Posting entries of well-formed earlier index lines."""
    entries = index_shards.read_index(read_table(spark, root, "index_shards"))
    return entries.select("shard_id", "line_no", "word", "doc", "tf", "ordinal")


def index_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed earlier index lines with the layout they claimed."""
    return index_shards.index_quarantine(read_table(spark, root, "index_shards"))


def _merged(spark: SparkSession, root: str, fold_case: bool) -> DataFrame:
    entries = index_shards.read_index(read_table(spark, root, "index_shards")).where(F.col("layout") == "postings")
    merged = index.frequency_index(index.merge_postings(entries, fold_case=fold_case))
    return index.number_terms(merged).select("term_id", "word", "postings")


def merge_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Earlier frequency-index shards merged, case folded and renumbered."""
    return _merged(spark, root, fold_case=True)


def merge_indexes_case_sensitive(spark: SparkSession, root: str) -> DataFrame:
    """Earlier frequency-index shards merged with word case kept."""
    return _merged(spark, root, fold_case=False)


def merge_doc_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Earlier document-list index shards merged and case folded."""
    entries = index_shards.read_index(read_table(spark, root, "index_shards")).where(F.col("layout") == "docs")
    tf = entries.select(F.lower("word").alias("word"), "doc")
    merged = index.inverted_index(tf).select("word", "docs")
    return index.number_terms(merged).select("term_id", "word", "docs")


# ---------------------------------------------------------------- lookups

def _lookups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lookups")


# ---------------------------------------------------------------- approximate

def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated vocabulary size, exact token count."""
    return sketches.approx_distinct_words(_tokens(spark, root, keep=()))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter words (above 1% of tokens) with estimated counts."""
    return sketches.heavy_hitters(_tokens(spark, root, keep=()))


def approx_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Stop words, counted by name only in hash buckets that hold enough tokens."""
    return sketches.approx_frequent(_tokens(spark, root, keep=()), counts.STOP_WORD_THRESHOLD)


def approx_doc_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Per document: estimated distinct words, exact token count."""
    return sketches.approx_doc_distinct_words(_tokens(spark, root))


def approx_posting_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of posting-list lengths."""
    return sketches.posting_length_quantiles(index.inverted_index(_indexed_tf(spark, root)))


def approx_lookup_distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per day: lookups asked and estimated distinct terms."""
    asked = _lookups(spark, root)
    terms = tokens.tokenize(asked, text="terms", keep=("asked_at",)).withColumnRenamed("word", "term")
    return sketches.approx_distinct_per_day(asked, terms)


# ---------------------------------------------------------------- timelines

def stream_stop_word_crossings(spark: SparkSession, root: str) -> DataFrame:
    """When each word's running count first passed 4000, in reading order."""
    line_tokens = _tokens(spark, root, keep=("file_id", "byte_offset", "read_at"))
    return analysis.threshold_crossings(line_tokens, counts.STOP_WORD_THRESHOLD)


def stream_first_seen_words(spark: SparkSession, root: str) -> DataFrame:
    """When each word was first read, and its lines in the hour after."""
    line_tokens = _tokens(spark, root, keep=("file_id", "byte_offset", "read_at"))
    return analysis.first_seen_words(line_tokens)


# ---------------------------------------------------------------- whole programs

def stop_words_job(spark: SparkSession, root: str) -> DataFrame:
    """Count words, publish counts and the ranked stop list; return the list."""
    out = work_path(spark, "stop_words_job")
    return jobs.stop_words_job(_corpus(spark, root), f"{out}/counts", f"{out}/stop_list")


def inverted_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the numbered document-list index and document stats."""
    out = work_path(spark, "inverted_index_job")
    return jobs.inverted_index_job(_corpus(spark, root, blocks=True), _stop(spark, root), f"{out}/index", f"{out}/doc_stats")


def frequency_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the numbered frequency index."""
    out = work_path(spark, "frequency_index_job")
    return jobs.frequency_index_job(_corpus(spark, root, blocks=True), _stop(spark, root), f"{out}/index")


def index_corpus_job(spark: SparkSession, root: str) -> DataFrame:
    """Stop list from the corpus itself, then the frequency index without it."""
    out = work_path(spark, "index_corpus_job")
    return jobs.index_corpus_job(_corpus(spark, root), f"{out}/index", f"{out}/stop_list")


def inverted_index_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the document-list index as text, with case kept and the editorial skip list."""
    skip = word_lists.read_skip_list(read_table(spark, root, "word_lists"))
    out = work_path(spark, "inverted_index_text_job")
    return jobs.inverted_index_text_job(_corpus(spark, root), _stop(spark, root), out, case_sensitive=True, skip=skip)


def index_text_files_job(spark: SparkSession, root: str) -> DataFrame:
    """The chained program over the corpus as text files, with case kept and the editorial skip list."""
    skip = word_lists.read_skip_list(read_table(spark, root, "word_lists"))
    out = work_path(spark, "index_text_files_job")
    lines = text_files.read_text_corpus(spark, text_corpus.write_text_corpus(_corpus(spark, root), f"{out}/files"))
    return jobs.index_corpus_job(lines, f"{out}/index", f"{out}/stop_list", case_sensitive=True, skip=skip)


def phrase_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a lookup's words side by side, from a stored index with positions."""
    return jobs.phrase_lookup_job(_corpus(spark, root), read_table(spark, root, "lookups"), work_path(spark, "phrase_lookup_job"))


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring words that chance doesn't explain."""
    return jobs.collocations_job(_corpus(spark, root))


def extend_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the corpus, with case kept and the editorial skip list, into the index of earlier runs."""
    skip = word_lists.read_skip_list(read_table(spark, root, "word_lists"))
    out, shards = work_path(spark, "extend_index_job"), read_table(spark, root, "index_shards")
    return jobs.extend_index_job(
        _corpus(spark, root, blocks=True), shards, _stop(spark, root), f"{out}/index", f"{out}/rejected", case_sensitive=True, skip=skip
    )


def vocabulary_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Files, words and estimated distinct words of every folder and day."""
    return jobs.vocabulary_rollup_job(_listing(spark, root), _lines(spark, root), work_path(spark, "vocabulary_rollup_job"))


def merge_stored_indexes_job(spark: SparkSession, root: str) -> DataFrame:
    """Index each collection on its own and merge the stored indexes."""
    out = work_path(spark, "merge_stored_indexes_job")
    return jobs.merged_index_job(_corpus(spark, root), _stop(spark, root), f"{out}/collections", f"{out}/index")


def tfidf_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Every posting with its TF-IDF weight."""
    return jobs.tfidf_index_job(_corpus(spark, root), _stop(spark, root), work_path(spark, "tfidf_index_job"))


def index_diff(spark: SparkSession, root: str, as_of: str = "2026-03-18 00:00:00+00:00") -> DataFrame:
    """What changed between the index as of a moment and the present one."""
    moment, out = F.lit(as_of).cast("timestamp"), work_path(spark, "index_diff")
    earlier = listing.read_corpus(
        _listing(spark, root).where(F.col("listed_at") < moment), _lines(spark, root).where(F.col("read_at") < moment), blocks=True
    )
    jobs.frequency_index_job(earlier, _stop(spark, root), f"{out}/old")
    jobs.frequency_index_job(_corpus(spark, root, blocks=True), _stop(spark, root), f"{out}/new")
    old, new = (files.read_published(spark, f"{out}/{build}", files.POSTINGS_SCHEMA) for build in ("old", "new"))
    return index.posting_changes(old, new)


def term_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of indexed words that at least a tenth of all documents share."""
    return cooccurrence.shared_documents(_indexed_tf(spark, root))


# ---------------------------------------------------------------- round trips

def counts_text_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Word counts written as text and read back."""
    out = work_path(spark, "counts_text")
    files.write_counts_text(word_counts(spark, root), out)
    return files.read_counts_text(spark, out)


def index_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The numbered frequency index written to Parquet and read back."""
    out = work_path(spark, "index")
    files.write_index(_numbered_frequency_index(spark, root), out)
    return files.read_index_table(spark, out)


def word_list_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The merged stop list published as plain text and read back."""
    out = work_path(spark, "stop_list")
    word_lists.write_word_list(merged_stop_words(spark, root), out, order=["rank"])
    return word_lists.read_word_list(spark, out, missing_ok=True)


def document_stats_export(spark: SparkSession, root: str) -> DataFrame:
    """Document statistics published as a replaceable table and read back."""
    out = work_path(spark, "doc_stats")
    files.publish_table(stats.document_stats(_corpus(spark, root)), out)
    return files.read_published(spark, out, "doc string, n_lines bigint, n_pieces bigint, n_words bigint, n_distinct bigint")



# ---------------------------------------------------------------- streams

def _current(spark: SparkSession, root: str) -> DataFrame:
    return listing.current_files(_listing(spark, root))


# ---------------------------------------------------------------- incremental maintenance

def incremental_index_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per-path term frequencies kept current by applying the listing week by week."""
    return incremental.incremental_path_tf(
        spark, _listing(spark, root), _lines(spark, root), work_path(spark, "incremental_index")
    )

"""Inverted indexes: long-form term frequencies, posting lists and term ids.

The long-form table ``tf(word, doc, tf)`` is the storage format that scales:
every other index form derives from it. Posting arrays are built on request
with one ``groupBy(word)`` whose partial aggregation runs before the shuffle.
Term ids are one global 1..N numbering in byte order of the words, computed
without a single-task sort (see ``ordering.number_rows``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.ordering import number_rows
from wordloom.session import stored


def term_frequencies(tokens: DataFrame, doc: str = "doc", by: Sequence[str] = ()) -> DataFrame:
    """One row per (word, doc) that occurs: tf, the word's occurrences in the doc.

    With ``by``, the columns of a corpus's blocks, each block is counted apart,
    where its lines are: no row moves, and the counts are still to be added up.
    """
    return tokens.groupBy(*by, "word", doc).agg(F.count(F.lit(1)).alias("tf")).select("word", doc, "tf")


def inverted_index(tf: DataFrame, doc: str = "doc", docs: str = "docs") -> DataFrame:
    """One row per word: the sorted set of documents holding it and its length.

    Empty document names are left out. Columns: word, docs, n_docs.
    """
    listed = tf.where(F.col(doc) != "").select("word", doc).distinct()
    grouped = listed.groupBy("word").agg(F.sort_array(F.collect_list(doc)).alias(docs))
    return grouped.withColumn(f"n_{docs}", F.size(docs).cast("bigint"))


def frequency_index(tf: DataFrame, *keep: str) -> DataFrame:
    """One row per word: postings, the (doc, tf) pairs sorted by doc.

    The ``keep`` columns come first; they must depend on the word alone.
    """
    entry = F.struct(F.col("doc"), F.col("tf").cast("bigint").alias("tf"))
    return tf.groupBy(*keep, "word").agg(F.sort_array(F.collect_list(entry)).alias("postings"))


def number_postings(tf: DataFrame) -> DataFrame:
    """The long form with the words numbered: term_id, word, doc, tf.

    ``tf`` is read twice. This is the form to store: no row grows with the
    number of documents, and a common word's postings can lie in many files.
    The numbers are stored first: postings, which are many more than words, then
    needn't move to meet a vocabulary that fits in memory.
    """
    ids = stored(number_rows(tf.select("word").distinct(), ["word"], name="term_id"), "term-ids")
    return tf.join(ids, "word").select("term_id", "word", "doc", F.col("tf").cast("bigint").alias("tf"))


def number_terms(index: DataFrame) -> DataFrame:
    """Add term_id = 1..N in byte order of the words, one global numbering.

    Only the words are numbered; the ids are then joined back on the word,
    so posting arrays never pass through the numbering shuffles.
    """
    ids = number_rows(index.select("word"), ["word"], name="term_id")
    return index.join(ids, "word")


def render_index(numbered: DataFrame) -> DataFrame:
    """Text lines of a numbered frequency index: term_id, text.

    ``text`` is the word, a tab, the postings as ``doc #tf`` joined by
    ``, ``, a blank and the term id, e.g. ``cat\\ta.txt #1, b.txt #2 3``.
    """
    postings = F.array_join(
        F.transform("postings", lambda p: F.concat(p["doc"], F.lit(" #"), p["tf"].cast("string"))), ", "
    )
    text = F.concat(F.col("word"), F.lit("\t"), postings, F.lit(" "), F.col("term_id").cast("string"))
    return numbered.select("term_id", text.alias("text"))


def render_documents(numbered: DataFrame) -> DataFrame:
    """Text lines of a numbered document-list index: term_id, text.

    ``text`` is the word, a tab, its documents and the term id, joined by
    blanks, e.g. ``cat\\ta.txt b.txt 3``.
    """
    text = F.concat(F.col("word"), F.lit("\t"), F.array_join("docs", " "), F.lit(" "), F.col("term_id").cast("string"))
    return numbered.select("term_id", text.alias("text"))


def postings(index: DataFrame, *keep: str) -> DataFrame:
    """The long form (word, doc, tf) of a frequency index, with the ``keep`` columns."""
    return index.select(*keep, "word", F.explode("postings").alias("p")).select(*keep, "word", "p.doc", "p.tf")


def index_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Postings that differ between two numbered frequency indexes.

    One row per (word, doc) that only one index has or counts differently,
    with each index's term id of the word and its count. A word that merely
    moved to another term id is no change.
    """
    return posting_changes(postings(old, "term_id"), postings(new, "term_id"))


def posting_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``index_changes`` of indexes in the form in which they are stored: term_id, word, doc, tf."""
    before = old.select("word", "doc", F.col("tf").alias("old_tf"))
    after = new.select("word", "doc", F.col("tf").alias("new_tf"))
    changed = before.join(after, ["word", "doc"], "full").where(~F.col("old_tf").eqNullSafe(F.col("new_tf")))
    for index, name in ((old, "old_term_id"), (new, "new_term_id")):
        ids = stored(index.select("word", F.col("term_id").alias(name)).distinct(), "term-ids")
        changed = changed.join(ids, "word", "left")
    return changed.select("word", "doc", "old_term_id", "new_term_id", "old_tf", "new_tf")


def tfidf(tf: DataFrame) -> DataFrame:
    """Term frequencies with df, the word's documents, and a weight.

    The weight is ``tf * ln(1 + N / df)`` for N documents, scaled so that the
    squared weights of each document sum to one. ``tf`` is read several times.
    What is known of words and of documents is stored, so that postings needn't
    move to meet it where it fits in memory.
    """
    n_docs = tf.select("doc").distinct().count()
    df = stored(tf.groupBy("word").agg(F.count(F.lit(1)).alias("df")), "word-documents")
    raw = tf.join(df, "word").withColumn("raw", F.col("tf") * F.log(1 + F.lit(n_docs) / F.col("df")))
    norms = stored(raw.groupBy("doc").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm")), "document-norms")
    return raw.join(norms, "doc").select("word", "doc", "tf", "df", (F.col("raw") / F.col("norm")).alias("weight"))


def merge_postings(entries: DataFrame, fold_case: bool = True) -> DataFrame:
    """Merge long-form posting entries (word, doc, tf) from several indexes.

    Words are lower-cased when ``fold_case``; documents are left as they
    are. tf is summed per (word, doc). Returns a long-form tf table.
    """
    word = F.lower("word") if fold_case else F.col("word")
    return (
        entries.select(word.alias("word"), "doc", F.col("tf").cast("bigint").alias("tf"))
        .groupBy("word", "doc")
        .agg(F.sum("tf").alias("tf"))
    )

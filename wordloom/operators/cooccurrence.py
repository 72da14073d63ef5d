"""Pairs of words that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.ordering import number_rows
from wordloom.session import checkpoint_root

# Documents whose presence one 64-bit number records.
BLOCK = 64


def shared_documents(tf: DataFrame, one_in: int = 10, at_least: int = 2) -> DataFrame:
    """(word_a, word_b, n_docs) for word pairs found together in enough documents.

    Enough is one in ``one_in`` of all documents, and no fewer than
    ``at_least``. Only words that are themselves in enough documents can form
    such a pair, and their number depends on the length of documents, not on
    how many there are. For these words, each block of 64 documents becomes
    one number with a bit per document, so a pair is compared once per block.
    Documents without a name are left out.
    """
    checkpoint_root(tf.sparkSession)
    listed = tf.where("doc <> ''").select("word", "doc").distinct().checkpoint()
    names = number_rows(listed.select("doc").distinct(), ["doc"], name="place")
    total = names.count()

    def enough(n: Column) -> Column:
        return (n * one_in >= total) & (n >= at_least)

    frequent = listed.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(enough(F.col("n")))
    blocks = (
        listed.join(frequent, "word", "left_semi")
        .join(names, "doc")
        .groupBy(F.floor(F.col("place") / BLOCK).alias("block"), "word")
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(place % {BLOCK} as int))")).alias("docs"))
        .checkpoint()
    )
    a = blocks.select("block", F.col("word").alias("word_a"), F.col("docs").alias("docs_a"))
    b = blocks.select("block", F.col("word").alias("word_b"), F.col("docs").alias("docs_b"))
    both = F.bit_count(F.col("docs_a").bitwiseAND(F.col("docs_b")))
    pairs = a.join(b, "block").where("word_a < word_b").groupBy("word_a", "word_b").agg(F.sum(both).alias("n_docs"))
    return pairs.where(enough(F.col("n_docs")))

"""Word counts, frequent (stop) words and their ranking.

Counting is a ``groupBy(word)`` with Spark's partial aggregation: each task
counts its own tokens before the shuffle, so a word holding a large share of
all tokens still moves as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.ordering import number_rows, rank_top

# Words with more occurrences than this are stop words.
STOP_WORD_THRESHOLD = 4000
# How many of the most frequent words a report lists.
TOP_K = 10


def word_counts(tokens: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct word (per ``by`` group): n, its number of occurrences."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def merge_counts(counts: DataFrame, source: str | None = None) -> DataFrame:
    """Add already-counted rows up into one total per word.

    With ``source`` set (for example a shard id), also gives ``n_shards``,
    the number of distinct sources listing the word. Totals are 64-bit.
    """
    if source is None:
        return counts.groupBy("word").agg(F.sum(F.col("n").cast("bigint")).alias("n"))
    per_source = counts.groupBy("word", source).agg(F.sum(F.col("n").cast("bigint")).alias("n"))
    return per_source.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_shards"))


def frequent(counts: DataFrame, threshold: int = STOP_WORD_THRESHOLD) -> DataFrame:
    """Words whose count is strictly greater than ``threshold``."""
    return counts.where(F.col("n") > threshold)


def rank_words(counts: DataFrame) -> DataFrame:
    """Number words 1..M by count descending, ties by word in byte order.

    Columns: rank, word, n. The numbering is distributed (no single-task sort).
    """
    ranked = number_rows(counts.select("word", "n"), [F.col("n").desc(), F.col("word")], name="rank")
    return ranked.select("rank", "word", "n")


def top_words(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent words (count descending, then word): rank, word, n."""
    return rank_top(counts.select("word", "n"), [F.col("n").desc(), F.col("word")], k).select("rank", "word", "n")


def stop_words(tokens: DataFrame, threshold: int = STOP_WORD_THRESHOLD) -> DataFrame:
    """Ranked stop words of a token table: rank, word, n."""
    return rank_words(frequent(word_counts(tokens), threshold))

"""Approximate counts for corpora too large to count every word exactly.

* Distinct words: HyperLogLog++ (``approx_count_distinct``), per corpus,
  per document or per day.
* Heavy hitters: Spark's frequent-items sketch (``approx_top_k``), which
  tracks a fixed number of words.
* Stop words: tokens are first counted by hash bucket, and words are counted
  one by one only in buckets that exceed the threshold as a whole. No token is
  left out, so the counts are exact.
* Posting-list quantiles: ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of HyperLogLog++ estimates.
DISTINCT_RSD = 0.01
# Words tracked by the heavy-hitter sketch.
HEAVY_HITTERS_TRACKED = 100_000
# Buckets in which the stop-word search first counts.
STOP_WORD_BUCKETS = 1 << 20


def approx_distinct_words(tokens: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: n_distinct_est (HyperLogLog++) and n_tokens (exact)."""
    return tokens.agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("n_distinct_est"),
        F.count(F.lit(1)).alias("n_tokens"),
    )


def approx_doc_distinct_words(tokens: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per document: n_distinct_est (HyperLogLog++) and n_words (exact)."""
    return tokens.groupBy("doc").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("n_distinct_est"),
        F.count(F.lit(1)).alias("n_words"),
    )


def approx_distinct_per_day(
    lookups: DataFrame, terms: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Per UTC day of asked_at: lookups (exact) and distinct terms (estimated)."""
    # The UTC calendar day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("asked_at") / 86400).cast("int"))
    per_day = lookups.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n_lookups"))
    distinct_terms = terms.groupBy(day.alias("day")).agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("n_terms_est")
    )
    return per_day.join(distinct_terms, "day", "left").select(
        "day", "n_lookups", F.coalesce("n_terms_est", F.lit(0.0)).alias("n_terms_est")
    )


def heavy_hitters(tokens: DataFrame, share: float = 0.01, tracked: int = HEAVY_HITTERS_TRACKED) -> DataFrame:
    """Words whose count may exceed ``share`` of all tokens, with estimates.

    One aggregate over the tokens yields the most frequent words and the number
    of tokens. Words estimated at over three quarters of the share are listed:
    the sketch's error is far below the remaining quarter.
    """
    most = int(2 / share)
    found = tokens.agg(F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    words = found.select("n", F.explode("top").alias("w"))
    return words.where(F.col("w.count") > F.col("n") * (0.75 * share)).select(
        F.col("w.item").alias("word"), F.col("w.count").cast("double").alias("n_est")
    )


def approx_frequent(tokens: DataFrame, threshold: int, buckets: int = STOP_WORD_BUCKETS) -> DataFrame:
    """Words counted more than ``threshold`` times: word, n_est.

    At most (tokens / threshold) buckets can exceed the threshold, so few words
    are left to be counted by name. The numbers of these buckets, never more than
    ``buckets``, go to the tokens, which don't move before they are counted.
    """
    hashed = tokens.select("word", F.pmod(F.xxhash64("word"), F.lit(buckets)).alias("bucket"))
    full = hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > threshold).select("bucket")
    counted = hashed.join(F.broadcast(full), "bucket", "left_semi").groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("n_est"))
    return counted.where(F.col("n_est") > threshold)


def posting_length_quantiles(index: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 of n_docs (approximate), with exact max_docs and n_terms."""
    q = F.percentile_approx("n_docs", [0.5, 0.9, 0.99], accuracy)
    return index.agg(q.alias("q"), F.max("n_docs").alias("max_docs"), F.count(F.lit(1)).alias("n_terms")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_docs").cast("bigint"),
        F.col("n_terms").cast("bigint"),
    )

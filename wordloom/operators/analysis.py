"""Reports over the corpus, its vocabulary and its deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.ordering import number_rows, rank_top, top_per_group
from wordloom.session import stored

# A line is late when it was read more than this many seconds after its
# file was listed.
LATE_AFTER_SECONDS = 3600
MICROS = 1_000_000


def hapax_words(tokens: DataFrame) -> DataFrame:
    """Words occurring exactly once, with the document of that occurrence."""
    per_word = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc"))
    return per_word.where(F.col("n") == 1).select("word", "doc")


def document_frequency(tf: DataFrame) -> DataFrame:
    """Per word: df (documents holding it) and n (total occurrences)."""
    return tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("n"))


def longest_posting_lists(tf: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words found in the most documents: rank, word, n_docs, n."""
    stats = tf.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("tf").cast("bigint").alias("n"))
    return rank_top(stats, [F.col("n_docs").desc(), F.col("word")], k).select("rank", "word", "n_docs", "n")


def document_top_words(tf: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of each document: doc, rank, word, tf."""
    best = top_per_group(tf, ["doc"], [F.col("tf").desc(), F.col("word")], k)
    return best.select("doc", "rank", "word", F.col("tf").cast("bigint"))


def word_length_distribution(counts: DataFrame) -> DataFrame:
    """Per word length: distinct words and tokens of that length."""
    return counts.groupBy(F.length("word").cast("bigint").alias("length")).agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("n").cast("bigint").alias("n_tokens")
    )


def case_variants(case_counts: DataFrame) -> DataFrame:
    """Lower-cased forms spelled in two or more ways: word, n_variants, variants, n."""
    grouped = case_counts.groupBy(F.lower("word").alias("word")).agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sort_array(F.collect_list("word")).alias("variants"),
        F.sum("n").cast("bigint").alias("n"),
    )
    return grouped.where(F.col("n_variants") >= 2)


def stop_list_diff(curated: DataFrame, computed: DataFrame, counts: DataFrame) -> DataFrame:
    """Words in exactly one of the curated and computed stop lists, with their count."""
    a = curated.select("word").distinct().withColumn("in_curated", F.lit(True))
    b = computed.select("word").distinct().withColumn("in_computed", F.lit(True))
    either = a.join(b, "word", "full_outer").select(
        "word",
        F.coalesce("in_curated", F.lit(False)).alias("in_curated"),
        F.coalesce("in_computed", F.lit(False)).alias("in_computed"),
    )
    only_one = either.where(F.col("in_curated") != F.col("in_computed"))
    return only_one.join(counts.select("word", "n"), "word", "left").select(
        "word", "in_curated", "in_computed", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def stop_word_coverage(flagged_tokens: DataFrame, flag: str = "listed") -> DataFrame:
    """Per document: tokens, stop-list tokens, and their share."""
    per_doc = flagged_tokens.groupBy("doc").agg(
        F.count(F.lit(1)).alias("n_words"), F.sum(F.col(flag).cast("bigint")).alias("n_stop")
    )
    return per_doc.select(
        "doc",
        F.col("n_words").cast("bigint"),
        F.col("n_stop").cast("bigint"),
        (F.col("n_stop") / F.col("n_words")).cast("double").alias("share"),
    )


def vocabulary_growth(file_tokens: DataFrame, files: DataFrame) -> DataFrame:
    """Cumulative tokens and vocabulary as files are added in listing order.

    ``file_tokens`` holds (file_id, word) per token; ``files`` holds
    (file_id, listed_at). Each word is credited to the first file (in order
    of listed_at, then file_id) that holds it, so the cumulative vocabulary
    is a running sum of new words per file. Columns: seq, file_id,
    cum_tokens, cum_distinct.
    """
    ordered = file_tokens.join(files.select("file_id", "listed_at"), "file_id")
    per_file_word = ordered.groupBy("file_id", "listed_at", "word").agg(F.count(F.lit(1)).alias("tf"))
    first_file = per_file_word.groupBy("word").agg(
        F.min(F.struct("listed_at", "file_id")).alias("first")
    ).select(F.col("first.file_id").alias("file_id"))
    new_words = first_file.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_new"))
    per_file = per_file_word.groupBy("file_id", "listed_at").agg(F.sum("tf").alias("n_tokens"))
    stats = per_file.join(new_words, "file_id", "left").select(
        "file_id", "listed_at", "n_tokens", F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new")
    )
    numbered = number_rows(
        stats, ["listed_at", "file_id"], name="seq", running={"cum_tokens": "n_tokens", "cum_distinct": "n_new"}
    )
    return numbered.select("seq", "file_id", "cum_tokens", "cum_distinct")


def base_name_collisions(current: DataFrame) -> DataFrame:
    """Document names shared by two or more current paths: doc, n_paths, paths."""
    grouped = current.groupBy("doc").agg(
        F.count(F.lit(1)).alias("n_paths"), F.sort_array(F.collect_list("path")).alias("paths")
    )
    return grouped.where(F.col("n_paths") >= 2)


def late_lines_report(corpus: DataFrame, current: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per current file: lines, late lines and the longest delay in whole seconds.

    delay = read_at - listed_at; rounded down, so negative when read before
    the listing saw the file.
    """
    delay = F.unix_micros("read_at") - F.unix_micros("listed_at")
    joined = corpus.select("file_id", "read_at").join(current.select("file_id", "listed_at"), "file_id")
    per_file = joined.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((delay > late_after * MICROS).cast("bigint")).alias("n_late"),
        F.max(delay).alias("max_delay_us"),
    )
    us = F.col("max_delay_us")
    seconds_down = (us - F.pmod(us, F.lit(MICROS))) / MICROS
    return per_file.select(
        "file_id", F.col("n_lines").cast("bigint"), F.col("n_late").cast("bigint"),
        seconds_down.cast("bigint").alias("max_delay_seconds"),
    )


def duplicate_delivery_report(lines: DataFrame) -> DataFrame:
    """Per file id: raw rows, distinct lines, exact copies and re-reads."""
    whole_rows = lines.groupBy("file_id", "byte_offset", "line", "read_at").agg(F.count(F.lit(1)).alias("copies"))
    per_line = whole_rows.groupBy("file_id", "byte_offset").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    per_file = per_line.groupBy("file_id").agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"), F.sum("distinct_rows").alias("n_distinct")
    )
    return per_file.select(
        "file_id",
        F.col("n_rows").cast("bigint"),
        F.col("n_lines").cast("bigint"),
        (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_exact_copies"),
        (F.col("n_distinct") - F.col("n_lines")).cast("bigint").alias("n_rereads"),
    )


def threshold_crossings(line_tokens: DataFrame, threshold: int, bucket_seconds: int = 3600) -> DataFrame:
    """When each word's running count first exceeds ``threshold``.

    Lines are taken in order of read_at, file_id, byte_offset. To keep a very
    frequent word from landing whole in one task, the counts of words that exceed
    it at all are first summed per (word, hour of read_at); the running total
    over those buckets finds the hour of the crossing, and only that hour's lines
    of the word are counted and ordered line by line. ``line_tokens`` is read
    three times. Columns: word, crossed_at, n.
    """
    from pyspark.sql import Window

    bucket = F.floor(F.unix_seconds("read_at") / bucket_seconds)
    totals = stored(line_tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > threshold), "frequent-words")
    per_bucket = line_tokens.join(totals.select("word"), "word", "left_semi").groupBy("word", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("c")
    )
    by_bucket = Window.partitionBy("word").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_bucket.withColumn("cum", F.sum("c").over(by_bucket))
    crossing = stored(
        running.where(F.col("cum") > threshold)
        .groupBy("word")
        .agg(F.min(F.struct("bucket", "cum", "c")).alias("first"))
        .select("word", F.col("first.bucket").alias("bucket"), (F.col("first.cum") - F.col("first.c")).alias("before")),
        "crossing-hours",
    )
    in_bucket = line_tokens.withColumn("bucket", bucket).join(crossing, ["word", "bucket"]).groupBy(
        "word", "before", "read_at", "file_id", "byte_offset"
    ).agg(F.count(F.lit(1)).alias("c"))
    by_line = (
        Window.partitionBy("word")
        .orderBy("read_at", "file_id", "byte_offset")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lines = in_bucket.withColumn("cum", F.col("before") + F.sum("c").over(by_line))
    first_line = lines.where(F.col("cum") > threshold).groupBy("word").agg(
        F.min(F.struct("read_at", "file_id", "byte_offset")).alias("first")
    )
    return first_line.join(totals, "word").select("word", F.col("first.read_at").alias("crossed_at"), F.col("n").cast("bigint"))


def first_seen_words(line_tokens: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Per word: the first read_at of a line holding it, and its lines in the next hour.

    Columns: word, first_seen, n_lines_first_hour (lines with read_at in
    [first_seen, first_seen + 1 hour)). ``line_tokens`` is read twice, so that
    only lines of a word's first hour need be told apart.
    """
    first = stored(line_tokens.groupBy("word").agg(F.min("read_at").alias("first_seen")), "first-seen")
    limit = F.col("first_seen") + F.make_dt_interval(secs=F.lit(window_seconds))
    in_hour = line_tokens.join(first, "word").where(F.col("read_at") < limit).select(
        "word", "first_seen", "file_id", "byte_offset", "read_at"
    ).distinct()
    return in_hour.groupBy("word", "first_seen").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines_first_hour"))


def document_length_histogram(doc_stats: DataFrame) -> DataFrame:
    """Documents binned by token count in powers of two.

    Bin b holds documents with 2^b <= n_words < 2^(b+1); documents without
    tokens form bin -1. Columns: bin, lower, upper (exclusive), n_docs,
    n_words (tokens in the bin), max_words. Sizes shuffle partitions and
    flags very large documents before an index build.
    """
    words = F.col("n_words")
    # floor(log2(n)) exactly: one less than the length of n written in binary.
    level = F.when(words > 0, (F.length(F.bin(words)) - 1).cast("bigint")).otherwise(F.lit(-1).cast("bigint"))
    binned = doc_stats.select(level.alias("bin"), words)
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_docs"),
        F.sum("n_words").cast("bigint").alias("n_words"),
        F.max("n_words").cast("bigint").alias("max_words"),
    ).select(
        "bin",
        F.when(F.col("bin") >= 0, F.pow(F.lit(2), F.col("bin")).cast("bigint")).otherwise(0).alias("lower"),
        F.when(F.col("bin") >= 0, F.pow(F.lit(2), F.col("bin") + 1).cast("bigint")).otherwise(1).alias("upper"),
        "n_docs", "n_words", "max_words",
    )

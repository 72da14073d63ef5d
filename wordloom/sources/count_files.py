"""Lines of earlier word-count outputs: ``word TAB count``.

A line is well formed when it holds exactly one tab, a non-empty word before
it, and 1 to 10 ASCII digits after it with a value of at most 2^31 - 1.
Nothing is trimmed, so blanks or a trailing CR make a line malformed.
Malformed lines are set aside with the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.ordering import number_rows

MAX_COUNT = 2147483647


def _tabs(raw: Column) -> Column:
    return F.length(raw) - F.length(F.regexp_replace(raw, "\t", ""))


def count_line_problem(raw: Column | str) -> Column:
    """The first rule a count line breaks, or null when it is well formed."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    tabs = _tabs(raw)
    word = F.substring_index(raw, "\t", 1)
    count = F.substring_index(raw, "\t", -1)
    return (
        F.when(raw == "", "empty")
        .when(tabs == 0, "no_tab")
        .when(tabs >= 2, "extra_field")
        .when(word == "", "empty_word")
        .when(~count.rlike(r"\A[0-9]+\z"), "bad_count")
        .when((F.length(count) > 10) | (count.try_cast("decimal(11,0)") > MAX_COUNT), "overflow")
    )


def classify_count_lines(count_files: DataFrame) -> DataFrame:
    """All count lines with ``reason`` (null when valid), ``word`` and ``n``."""
    reason = count_line_problem("raw")
    word = F.substring_index("raw", "\t", 1)
    n = F.substring_index("raw", "\t", -1)
    return count_files.select(
        "shard_id",
        "line_no",
        "raw",
        reason.alias("reason"),
        F.when(reason.isNull(), word).alias("word"),
        F.when(reason.isNull(), n.try_cast("bigint")).alias("n"),
    )


def read_counts(count_files: DataFrame) -> DataFrame:
    """Well-formed count lines as typed rows: shard_id, line_no, word, n."""
    return classify_count_lines(count_files).where(F.col("reason").isNull()).select("shard_id", "line_no", "word", "n")


def counts_quarantine(count_files: DataFrame) -> DataFrame:
    """Malformed count lines with their reason: shard_id, line_no, raw, reason."""
    return classify_count_lines(count_files).where(F.col("reason").isNotNull()).select(
        "shard_id", "line_no", "raw", "reason"
    )


def count_shard_summary(count_files: DataFrame) -> DataFrame:
    """Per shard: lines, valid and malformed lines, total count, word order.

    ``sorted`` is true when the valid words, taken by line number, are
    strictly increasing in byte order. Valid lines get one global sequence
    number in (shard_id, line_no) order, and each is joined to the line
    numbered just before it in the same shard, so no shard is ever sorted
    whole in one task.
    """
    lines = classify_count_lines(count_files)
    valid = lines.where(F.col("reason").isNull()).select("shard_id", "line_no", "word")
    numbered = number_rows(valid, ["shard_id", "line_no"], name="seq")
    previous = numbered.select("shard_id", (F.col("seq") + 1).alias("seq"), F.col("word").alias("prev_word"))
    order_breaks = (
        numbered.join(previous, ["shard_id", "seq"])
        .groupBy("shard_id")
        .agg(F.max((F.col("prev_word") >= F.col("word")).cast("int")).alias("any_break"))
    )
    totals = lines.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("word").alias("n_valid"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_n"),
    )
    return totals.join(order_breaks, "shard_id", "left").select(
        "shard_id",
        F.col("n_lines").cast("bigint"),
        F.col("n_valid").cast("bigint"),
        (F.col("n_lines") - F.col("n_valid")).cast("bigint").alias("n_malformed"),
        F.col("total_n").cast("bigint"),
        (F.coalesce(F.col("any_break"), F.lit(0)) == 0).alias("sorted"),
    )

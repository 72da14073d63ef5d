"""When words were first read and when they became frequent."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators import analysis
from wordloom.operators.analysis import first_seen_words, threshold_crossings


def line_tokens(spark) -> DataFrame:
    """Tokens of lines that are read every 25 minutes: "a" twice in each, "b" in each third, "c" in the last."""
    words = [(i, w) for i in range(12) for w in ["a", "a", *("b" if i % 3 == 1 else ""), *("c" if i == 11 else "")]]
    tokens = spark.createDataFrame(words, "i long, word string")
    start = F.unix_seconds(F.lit("2026-03-01 00:10:00+00:00").cast("timestamp"))
    return tokens.select("word", (F.col("i") % 2).alias("file_id"), F.col("i").alias("byte_offset"), F.timestamp_seconds(start + F.col("i") * 1500).alias("read_at"))


def minutes(found: DataFrame, column: str) -> dict[str, tuple[int, int]]:
    rows = found.select("word", F.unix_seconds(column), found.columns[-1]).collect()
    start = int((datetime(2026, 3, 1, 0, 10) - datetime(1970, 1, 1)) / timedelta(seconds=1))
    return {word: ((at - start) // 60, n) for word, at, n in rows}


def picked_before_counted_by_line(found: DataFrame) -> bool:
    """Whether the lowest grouping by line reads what a join has left."""
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    grouping = max(i for i, step in enumerate(plan) if "Aggregate" in step and "byte_offset" in step)
    return any("Join" in step for step in plan[grouping:])


def test_crossings_order_the_lines_of_one_hour(spark):
    found = threshold_crossings(line_tokens(spark), 3)
    assert minutes(found, "crossed_at") == {"a": (25, 24), "b": (250, 4)}
    assert picked_before_counted_by_line(found)


def test_first_hours_are_picked_before_lines_are_told_apart(spark):
    found = first_seen_words(line_tokens(spark))
    assert minutes(found, "first_seen") == {"a": (0, 3), "b": (25, 1), "c": (275, 1)}
    assert picked_before_counted_by_line(found)


def test_hours_are_counted_for_frequent_words_only(spark, monkeypatch):
    kept = {}

    def keep(df: DataFrame, name: str) -> DataFrame:
        kept[name] = df.localCheckpoint()
        return kept[name]

    monkeypatch.setattr(analysis, "stored", keep)
    threshold_crossings(line_tokens(spark), 3)
    assert "hourly-counts" not in kept
    assert sorted(map(tuple, kept["frequent-words"].collect())) == [("a", 24), ("b", 4)]

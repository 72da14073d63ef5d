"""Vocabulary sizes of many files together, from one small summary per file.

A summary holds a file's number of words and a sketch of its distinct words.
Sketches of any files can be merged, and a word that several of them hold then
counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.tokens import tokenize

# Sketches of 2^14 registers, at most 16 KB each, estimate within 1% (one standard error).
SKETCH_BITS = 14
SUMMARY_SCHEMA = "file_id bigint, n_rows bigint, last_read timestamp, n_words bigint, sketch binary"
# The path up to each of its slashes.
_FOLDERS = "filter(transform(sequence(0, size(split(path, '/')) - 1), i -> substring_index(path, '/', i)), f -> f <> '')"


def outdated_files(current: DataFrame, lines: DataFrame, summaries: DataFrame) -> DataFrame:
    """(file_id, n_rows, last_read) of current files whose line rows differ from those summarized; reads no text."""
    arrived = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"), F.max("read_at").alias("last_read"))
    return arrived.join(current, "file_id", "left_semi").join(summaries, ["file_id", "n_rows", "last_read"], "left_anti")


def summarize_files(corpus: DataFrame, files: DataFrame) -> DataFrame:
    """A summary of each of the ``files`` from its corpus lines; without a word the sketch is null."""
    words = tokenize(corpus, keep=("file_id",)).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_words"), F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch")
    )
    return files.join(words, "file_id", "left").fillna(0, "n_words").select("file_id", "n_rows", "last_read", "n_words", "sketch")


def vocabulary_by_folder_and_day(current: DataFrame, summaries: DataFrame) -> DataFrame:
    """Merged summaries of all files below each folder and of all files listed on each UTC day.

    Columns: kind ('folder' or 'day'), name, n_files, n_words, n_distinct_est.
    Files without words are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("listed_at") / 86400).cast("int")).cast("string")
    folders = F.transform(F.expr(_FOLDERS), lambda f: F.struct(F.lit("folder").alias("kind"), f.alias("name")))
    groups = F.array_append(folders, F.struct(F.lit("day").alias("kind"), day.alias("name")))
    files = summaries.where("n_words > 0").join(current.select("file_id", "path", "listed_at"), "file_id")
    return files.select(F.inline(groups), "n_words", "sketch").groupBy("kind", "name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_words").alias("n_words"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("n_distinct_est"),
    )

"""Word lists: curated skip and stop lists, and published plain-text lists.

Entries are literals used exactly as stored: no trimming, no case folding,
no pattern meaning, a trailing CR kept. A stop list that is missing means no
stop words; a skip list that was asked for by name must exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.session import path_exists
from wordloom.sinks.files import latest_version, publish_table

# Names of the curated lists in the word-list table.
DEFAULT_STOP_LIST = "stop_default"
EDITORIAL_SKIP_LIST = "skip_editorial"


class MissingWordList(RuntimeError):
    """A required word list does not exist or could not be read."""


def _entries(word_lists: DataFrame, list_name: str) -> DataFrame:
    return word_lists.where(F.col("list_name") == list_name)


def read_stop_list(word_lists: DataFrame, list_name: str = DEFAULT_STOP_LIST) -> DataFrame:
    """Distinct non-empty entries of a stop list; empty when the list is absent."""
    entries = _entries(word_lists, list_name).where(F.col("entry") != "")
    return entries.select(F.col("entry").alias("word")).distinct()


def read_skip_list(word_lists: DataFrame, list_name: str = EDITORIAL_SKIP_LIST) -> DataFrame:
    """Distinct non-empty entries of a skip list; raises if the list is absent.

    Checking presence runs one small job that stops at the first row found.
    """
    entries = _entries(word_lists, list_name)
    if not entries.limit(1).collect():
        raise MissingWordList(f"skip list {list_name!r} is missing")
    return entries.where(F.col("entry") != "").select(F.col("entry").alias("word")).distinct()


def write_word_list(words: DataFrame, path: str, order: list | None = None) -> str:
    """Publish a list as plain text, one word per line, replacing the earlier list.

    The list goes to a new version folder under ``path`` as one file in the
    given order (a word list is loaded whole by every task that uses it, so
    it is small by nature); readers take the newest complete version.
    """
    # Sorted after the move to one partition: merging sorted partitions keeps no order.
    single = words.repartition(1)
    ordered = single.sortWithinPartitions(*order) if order else single
    return publish_table(ordered.select(F.col("word").alias("value")), path, fmt="text")


def read_word_list(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read a plain-text word list back: line_no (1-based, in file order) and word.

    Reads the newest published version under ``path``, or, for a list
    written by other tools, the files directly in ``path`` (in name order,
    each file's lines in order). A missing list is empty when
    ``missing_ok``, else an error.
    """
    schema = "line_no bigint, word string"
    folder = latest_version(spark, path)
    if folder is None:
        if not path_exists(spark, path):
            if missing_ok:
                return spark.createDataFrame([], schema)
            raise MissingWordList(f"word list {path!r} is missing")
        folder = path
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .load(folder)
        .select(F.col("path"), F.decode("content", "UTF-8").alias("text"))
    )
    # A final line break leaves one empty piece at the end of each file.
    last = F.size(F.split(F.col("text"), "\n")) - 1
    lines = files.select(
        "path", F.posexplode(F.split("text", "\n")).alias("pos", "word"), last.alias("last")
    ).where(~((F.col("pos") == F.col("last")) & (F.col("word") == "")))
    # A word list is one small file set, so numbering it in one window is bounded by its size.
    return lines.select(F.row_number().over(Window.orderBy("path", "pos")).cast("bigint").alias("line_no"), "word")

"""Tokenizing a corpus and removing listed words.

``tokenize`` turns rows holding text into one row per token occurrence;
``remove_words`` drops occurrences equal to an entry of a word list. Both are
plain DataFrame plans: an ``explode`` followed by a row filter (cheaper than
filtering the array first), and a left anti join that Spark runs as a
broadcast hash join when the list is small and as a sort-merge join when it
is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import is_token, pieces


def tokenize(
    corpus: DataFrame,
    text: str = "line",
    keep: Sequence[str] = ("doc",),
    case_sensitive: bool = False,
    mode: str = "range",
) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``.

    Null text yields no tokens. ``mode`` is 'range' (ASCII A..z pieces)
    or 'letters' (ASCII letters only).
    """
    exploded = corpus.select(*keep, F.explode(pieces(text, case_sensitive)).alias("word"))
    return exploded.where(is_token("word", mode))


def rejected_pieces(corpus: DataFrame, text: str = "line", keep: Sequence[str] = ("doc",)) -> DataFrame:
    """The non-empty pieces that fail the token test, with the cause.

    Cause, first match: 'digit' (holds an ASCII digit), 'non_ascii' (holds a
    character above U+007F), 'other'.
    """
    exploded = corpus.select(*keep, F.explode(pieces(text)).alias("piece"))
    rejected = exploded.where((F.col("piece") != "") & ~is_token("piece"))
    cause = (
        F.when(F.col("piece").rlike("[0-9]"), "digit")
        .when(F.col("piece").rlike("[^\\x00-\\x7F]"), "non_ascii")
        .otherwise("other")
    )
    return rejected.select(*keep, cause.alias("cause"))


def remove_words(tokens: DataFrame, words: DataFrame, on: str = "word") -> DataFrame:
    """Drop token rows whose ``on`` value equals a listed word (exact, byte for byte).

    Repeated occurrences of the remaining words stay repeated.
    """
    listed = words.select(F.col("word").alias(on)).where(F.col(on).isNotNull())
    return tokens.join(listed, on, "left_anti").select(*tokens.columns)


def flag_words(tokens: DataFrame, words: DataFrame, flag: str = "listed", on: str = "word") -> DataFrame:
    """Add a boolean ``flag`` column telling whether each token is a listed word."""
    listed = words.select(F.col("word").alias(on)).distinct().withColumn(flag, F.lit(True))
    flagged = tokens.join(listed, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return flagged.select(*tokens.columns, flag)

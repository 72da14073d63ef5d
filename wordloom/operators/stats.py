"""Per-document and whole-corpus statistics, from one read of the lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import is_token, pieces

# Stands for the line itself among its pieces, none of which holds a line break.
LINE = "\n"


def _line_and_pieces(text: str, case_sensitive: bool = False) -> Column:
    """The pieces of a line after a mark for the line; a null line is only the mark."""
    return F.explode(F.concat(F.array(F.lit(LINE)), F.coalesce(pieces(text, case_sensitive), F.array().cast("array<string>"))))


def piece_frequencies(corpus: DataFrame, doc: str = "doc", text: str = "line", case_sensitive: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Per (doc, word): occurrences of each token; one more row per document, with a
    null word, counts its other pieces and its lines. Columns: doc, word, n, n_lines.

    The (doc, word) key spreads a very large document over many tasks. ``by`` is
    that of ``term_frequencies``.
    """
    exploded = corpus.select(*by, F.col(doc).alias("doc"), _line_and_pieces(text, case_sensitive).alias("piece"))
    is_line = F.col("piece") == LINE
    return (
        exploded.where(F.col("piece") != "")
        .groupBy(*by, "doc", F.when(is_token("piece"), F.col("piece")).alias("word"))
        .agg(F.count_if(~is_line).alias("n"), F.count_if(is_line).alias("n_lines"))
        .drop(*by)
    )


def document_stats(
    corpus: DataFrame, doc: str = "doc", text: str = "line", frequencies: DataFrame | None = None
) -> DataFrame:
    """Per document: lines, non-empty pieces, tokens and distinct tokens.

    Null lines count as lines and add nothing else; a document of only null
    lines has zeros. Stop words are not removed. ``frequencies`` may pass a
    ready ``piece_frequencies`` table of the same corpus.
    """
    pf = frequencies if frequencies is not None else piece_frequencies(corpus, doc, text)
    return pf.groupBy("doc").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n").alias("n_pieces"),
        F.sum(F.when(F.col("word").isNotNull(), F.col("n")).otherwise(0)).alias("n_words"),
        F.count("word").alias("n_distinct"),
    )


def corpus_summary(corpus: DataFrame, doc: str = "doc", text: str = "line") -> DataFrame:
    """One row: n_docs, n_lines, n_tokens and n_distinct (before stop-word removal).

    Lines are counted per document and tokens per word in one aggregation; the
    final single-row aggregate then reads one row per document plus one per word.
    """
    exploded = corpus.select(F.col(doc).alias("doc"), _line_and_pieces(text).alias("piece"))
    is_line = F.col("piece") == LINE
    counts = (
        exploded.where(is_line | is_token("piece"))
        .groupBy(is_line.alias("is_line"), F.when(is_line, F.col("doc")).otherwise(F.col("piece")).alias("name"))
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def total(rows: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, value)), F.lit(0)).cast("bigint")

    lines, words, one = F.col("is_line"), ~F.col("is_line"), F.lit(1)
    return counts.agg(
        total(lines, one).alias("n_docs"), total(lines, F.col("n")).alias("n_lines"),
        total(words, F.col("n")).alias("n_tokens"), total(words, one).alias("n_distinct"),
    )

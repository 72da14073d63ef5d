"""Tokenizer rule: pieces, token filters, case folding and line breaks."""

from __future__ import annotations

import pytest

from conftest import corpus_frame
from wordloom.operators.stats import document_stats
from wordloom.operators.tokens import rejected_pieces, tokenize

EDGE_CASES = [
    ("The THE the", "the the the", "the the the"),
    ("Don't stop-me", "don t stop me", "don t stop me"),
    ("abc123 x9 42 ok", "ok", "ok"),
    ("café naïve tea", "tea", "tea"),
    ("snake_case _it_", "snake_case _it_", ""),
    ("a [b] c", "a [ b ] c", "a b c"),
    ("  [a]", "a ]", "a"),
    ("end. [Exit]", "end exit ]", "end exit"),
    ("x ^ y", "x ^ y", "x y"),
    ("", "", ""),
    ("a\\b `q`", "a \\ b ` q `", "a b q"),
]


def _words(spark, line: str, **options) -> list[str]:
    df = spark.createDataFrame([("d", line)], "doc string, line string")
    return [r["word"] for r in tokenize(df, **options).collect()]


@pytest.mark.parametrize("line,reference,letters", EDGE_CASES)
def test_edge_cases(spark, line, reference, letters):
    assert _words(spark, line) == reference.split()
    assert _words(spark, line, mode="letters") == letters.split()


def test_case_kept(spark):
    assert _words(spark, "The THE the", case_sensitive=True) == ["The", "THE", "the"]


def test_line_breaks_give_the_same_tokens(spark):
    expected = _words(spark, "one [two]") + _words(spark, "three ]")
    for sep in ("\n", "\r\n", "\r"):
        assert _words(spark, f"one [two]{sep}three ]") == expected


def test_break_ends_a_stretch(spark):
    # The trailing "[" survives only because the sub-line ends right after it.
    assert _words(spark, "a [\r\nb") == ["a", "[", "b"]
    # A blank touching the line end (not a run) stays, so "[ " is no token.
    assert _words(spark, "a [ \r\nb") == ["a", "b"]


def test_null_line_gives_nothing(spark):
    df = spark.createDataFrame([("d", None)], "doc string, line string")
    assert tokenize(df).count() == 0


def test_unknown_mode_is_an_error(spark):
    with pytest.raises(ValueError):
        _words(spark, "a", mode="words")


def test_rejected_piece_causes(spark):
    df = spark.createDataFrame([("d", "abc123 café !! ok")], "doc string, line string")
    causes = sorted((r["cause"]) for r in rejected_pieces(df).collect())
    assert causes == ["digit", "non_ascii", "other"]


def test_document_stats_of_three_documents(spark):
    corpus = corpus_frame(
        spark, {"a.txt": "The cat saw the dog.\nThe dog ran", "b.txt": "the cat, the CAT!", "c.txt": "A bird 42"}
    )
    got = {r["doc"]: tuple(r)[1:] for r in document_stats(corpus).collect()}
    assert got == {"a.txt": (2, 9, 8, 5), "b.txt": (1, 6, 4, 2), "c.txt": (1, 3, 2, 2)}


def test_null_lines_count_as_lines_only(spark):
    df = spark.createDataFrame([("n", None), ("n", None), ("m", "x"), ("m", None)], "doc string, line string")
    got = {r["doc"]: tuple(r)[1:] for r in document_stats(df).collect()}
    assert got == {"n": (2, 0, 0, 0), "m": (2, 1, 1, 1)}

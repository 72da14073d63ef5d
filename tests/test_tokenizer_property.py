"""The Spark tokenizer agrees with a plain-Python statement of the rule."""

from __future__ import annotations

import unicodedata
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from wordloom.operators.stats import document_stats
from wordloom.operators.tokens import tokenize

BLANKS = " \t\x0b\x0c"
ALPHABET = "abcXYZ_019éÉñ́[]\\^`.,'- " + "\t\x0b\x0c\r\n" + "ωЖ"


def _is_word_char(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nd", "Mn")


def _pieces(line: str) -> list[str]:
    out = []
    for sub in line.lower().replace("\r", "\n").split("\n"):
        i, stretch_start, pieces = 0, 0, []
        while i < len(sub):
            if _is_word_char(sub[i]):
                j = i
                while j < len(sub) and _is_word_char(sub[j]):
                    j += 1
                pieces.append(("stretch", sub[stretch_start:i]))
                pieces.append(("run", sub[i:j]))
                i = stretch_start = j
            else:
                i += 1
        pieces.append(("stretch", sub[stretch_start:]))
        for k, (kind, text) in enumerate(pieces):
            if kind == "stretch":
                if k > 0:
                    text = text.lstrip(BLANKS)
                if k < len(pieces) - 1:
                    text = text.rstrip(BLANKS)
            out.append(text)
    return [p for p in out if p]


def _tokens(line: str) -> list[str]:
    return [p for p in _pieces(line) if all("A" <= ch <= "z" for ch in p)]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=30, max_size=60))
def test_tokens_match_plain_python(spark, lines):
    rows = [(str(i), line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "doc string, line string")
    got = Counter((r["doc"], r["word"]) for r in tokenize(df).collect())
    expected = Counter((doc, w) for doc, line in rows for w in _tokens(line))
    assert got == expected


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=30, max_size=60))
def test_piece_counts_match_plain_python(spark, lines):
    rows = [("d" + str(i % 3), line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "doc string, line string")
    got = {r["doc"]: (r["n_lines"], r["n_pieces"], r["n_words"], r["n_distinct"]) for r in document_stats(df).collect()}
    expected = {}
    for doc in {d for d, _ in rows}:
        texts = [line for d, line in rows if d == doc]
        tokens = [w for line in texts for w in _tokens(line)]
        expected[doc] = (len(texts), sum(len(_pieces(t)) for t in texts), len(tokens), len(set(tokens)))
    assert got == expected


def test_skewed_document_counts_match_plain_python(spark):
    # Made-up corpus: one document holds a third of all lines.
    hot = [f"alpha beta [x] {i % 7} gamma" for i in range(600)]
    cold = [(f"doc{i % 40}.txt", f"beta delta_{i % 5} e{i}") for i in range(1200)]
    rows = [("hot.txt", line) for line in hot] + cold
    df = spark.createDataFrame(rows, "doc string, line string").repartition(16)
    got = {r["doc"]: tuple(r)[1:] for r in document_stats(df).collect()}
    for doc in ("hot.txt", "doc0.txt", "doc39.txt"):
        texts = [line for d, line in rows if d == doc]
        tokens = [w for t in texts for w in _tokens(t)]
        assert got[doc] == (len(texts), sum(len(_pieces(t)) for t in texts), len(tokens), len(set(tokens)))

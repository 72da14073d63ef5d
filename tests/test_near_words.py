"""Patterns and misspellings against comparing every pair of words."""

from __future__ import annotations

import random
import re

from wordloom.operators.near_words import close_words, match_patterns, suggest


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _vocabulary(rng: random.Random) -> list[str]:
    words = {"".join(rng.choices("ab[\\_^", k=rng.randrange(1, 7))) for _ in range(150)}
    # Made-up long words and their near relatives, around the length where the method changes.
    for _ in range(25):
        word = "".join(rng.choices("abc", k=rng.randrange(13, 40)))
        words |= {word, word[1:], word[:9] + word[10:-1], "x" + word, word[:5] + "y" + word[6:]}
    return sorted(words)


def _frame(spark, words, name):
    return spark.createDataFrame([(w,) for w in words], f"{name} string")


def test_close_words_equal_all_pairs(spark):
    rng = random.Random(1)
    words = _vocabulary(rng)
    typed = sorted({w[:i] + w[i + 1 :] for w in rng.sample(words, 90) if (i := rng.randrange(len(w))) or len(w) > 1})
    for distance in (1, 2):
        found = {tuple(r) for r in close_words(_frame(spark, typed, "typed"), _frame(spark, words, "word"), distance).collect()}
        assert found == {(t, w, d) for t in typed for w in words if (d := _distance(t, w)) <= distance}


def test_suggestions_are_the_nearest_by_frequency(spark):
    counts = spark.createDataFrame([("cat", 5), ("cart", 9), ("coat", 9), ("the", 90), ("thumb", 2)], "word string, n long")
    typed = _frame(spark, ["cat", "caat", "thxxb", "zzzzzz", None, "ct"], "typed")
    assert sorted(map(tuple, suggest(typed, counts).collect())) == [
        ("caat", "cart", 1, 9, 1), ("caat", "cat", 1, 5, 3), ("caat", "coat", 1, 9, 2), ("ct", "cat", 1, 5, 1), ("thxxb", "thumb", 2, 2, 1),
    ]


def test_patterns_equal_regular_expressions(spark):
    rng = random.Random(2)
    words = _vocabulary(rng)
    patterns = ["*", "a*", "*b", "a*b", "**", "ab", "a*ab", "_*", "*\\*", "[*[", *(w[:2] + "*" + w[-2:] for w in words), "nothing*"]
    found = {tuple(r) for r in match_patterns(_frame(spark, [*patterns, None], "pattern"), _frame(spark, words, "word")).collect()}
    plain = {p: re.compile(".*".join(map(re.escape, p.split("*")))) for p in patterns}
    assert found == {(p, w) for p, pattern in plain.items() for w in words if pattern.fullmatch(w)}

from __future__ import annotations

import re
from collections import Counter

from wordloom.llm import quality_ledger

# Made-up texts for the test: plain, repeated, symbol-ridden, odd and missing ones.
TEXTS = {
    1: "The river ran past the old mill and nobody in the village minded the noise at all.",
    2: "one two three four five six one two three four five seven eight nine ten eleven",
    3: "same same same same same same same same same same same same",
    4: "a### b%%% c*** d&&& e$$$ f### g### h### i### j### k###",
    5: "line one is here today\nline one is here today\n\n \nline one is here today\nanother line ends",
    6: None,
    7: "",
    8: " \t\x0b\x0c\r\n ",
    9: "non breaking été \U0001f600 x y z a b c d e f g",
    10: "what an idiot and a moron he was to think that nobody would ever see it happen",
    11: "word " * 30_000,
}


def brute_force(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
    )


def test_measurements_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in TEXTS.items()] + [(2, TEXTS[2], 7)], "doc_id long, text string, n_words long")
    rows = quality_ledger.measure(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == brute_force(TEXTS[row.doc_id]), row.doc_id


def test_policies_and_ablations_read_the_ledger(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    ledger = quality_ledger.build_ledger(docs).cache()
    kept = lambda policy: {r.doc_id for r in ledger.where(quality_ledger.passes(policy)).collect()}
    assert kept("v2") == {1, 9}
    assert kept("v1") == {1, 9, 10}
    assert kept("base") == {1, 4, 9, 10}
    costs = {r.rule: (r.n_failed, r.n_failed_only_here) for r in quality_ledger.ablations(ledger).collect()}
    assert costs["insults"] == (1, 1)
    assert costs["symbols"] == (1, 1)
    assert costs["too_short"][0] == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_ledger.build_ledger(docs).count() == 0
    assert quality_ledger.ablations(quality_ledger.build_ledger(docs)).count() == 0

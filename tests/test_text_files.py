"""Reading corpora from text files on disk."""

from __future__ import annotations

import os

from wordloom.operators.counts import word_counts
from wordloom.operators.tokens import tokenize
from wordloom.sources.text_files import read_text_corpus, union_corpora


def _write(folder: str, name: str, data: bytes) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def _files(scratch: str) -> str:
    # Made-up files: odd names, hidden files, an empty file, mixed line ends.
    root = os.path.join(scratch, "corpus")
    _write(root, "a b.txt", b"one two\r\nthree [x]\rfour\n")
    _write(root, "x+y.txt", b"five")
    _write(root, "_marker.txt", b"hidden words")
    _write(root, ".tmp.txt", b"hidden words")
    _write(root, "empty.txt", b"")
    _write(root, "left/notes.txt", b"six")
    _write(root, "right/notes.txt", b"seven")
    return root


def test_names_lines_and_hidden_files(spark, scratch):
    corpus = read_text_corpus(spark, _files(scratch))
    rows = sorted((r["doc"], r["line"]) for r in corpus.collect())
    assert rows == [
        ("a b.txt", "four"), ("a b.txt", "one two"), ("a b.txt", "three [x]"),
        ("notes.txt", "seven"), ("notes.txt", "six"), ("x+y.txt", "five"),
    ]


def test_full_paths_tell_equal_names_apart(spark, scratch):
    corpus = read_text_corpus(spark, _files(scratch), doc="path")
    docs = {r["doc"].rsplit("/", 2)[-2] + "/" + r["doc"].rsplit("/", 1)[-1] for r in corpus.collect()}
    assert {"left/notes.txt", "right/notes.txt"} <= docs


def test_union_of_corpora_counts_both(spark, scratch):
    root = _files(scratch)
    left = read_text_corpus(spark, os.path.join(root, "left"))
    right = read_text_corpus(spark, os.path.join(root, "right"))
    counts = {r["word"]: r["n"] for r in word_counts(tokenize(union_corpora(left, right, left), keep=())).collect()}
    assert counts == {"six": 2, "seven": 1}


def test_programs_over_text_files(spark, scratch):
    from wordloom.plans.jobs import run_index, run_stop_words
    from wordloom.sources.word_lists import read_word_list

    root = os.path.join(scratch, "docs")
    _write(root, "a.txt", b"The cat saw the dog.\nThe dog ran")
    _write(root, "b.txt", b"the cat, the CAT!")
    _write(root, "c.txt", b"A bird 42")
    _write(scratch, "skip/part-00000", b"bird\n")
    ranked = run_stop_words(spark, [root], f"{scratch}/counts", f"{scratch}/stop", threshold=2,
                            skip_list=f"{scratch}/skip")
    assert [tuple(r) for r in ranked.orderBy("rank").collect()] == [(1, "the", 5), (2, "cat", 3)]
    assert [r["word"] for r in read_word_list(spark, f"{scratch}/stop").orderBy("line_no").collect()] == ["the", "cat"]
    index = run_index(spark, [root], f"{scratch}/index", stop_list=f"{scratch}/stop")
    assert [r["word"] for r in index.orderBy("term_id").collect()] == ["a", "bird", "dog", "ran", "saw"]
    plain = run_index(spark, [root], f"{scratch}/index2", stop_list=f"{scratch}/missing", frequencies=False,
                      stats_output=f"{scratch}/stats")
    assert plain.count() == 7


def test_read_index_text(spark, scratch):
    from wordloom.sources.text_files import read_index_text

    # Made-up index output file in the postings layout, one malformed line.
    _write(scratch, "idx/part-00000", b"cat\t a.txt #2, b c.txt #1,  1\ndog\t a.txt # 3,  2\n")
    entries, quarantine = read_index_text(spark, f"{scratch}/idx", "postings")
    assert sorted((r["word"], r["doc"], r["tf"], r["ordinal"]) for r in entries.collect()) == [
        ("cat", "a.txt", 2, 1), ("cat", "b c.txt", 1, 1)
    ]
    assert [r["raw"] for r in quarantine.collect()] == ["dog\t a.txt # 3,  2"]

"""The index programs over text files, with their options and what they leave on disk."""

from __future__ import annotations

import os

import pytest

from wordloom.plans.jobs import merged_index_job, run_index, run_index_corpus
from wordloom.sinks.files import latest_version
from wordloom.sinks.text_corpus import write_text_corpus
from wordloom.sources.text_files import read_text_corpus
from wordloom.sources.word_lists import MissingWordList, read_word_list

# Made-up names and lines that are easily spoilt on the way through a file system.
FILES = {
    "/data/corpus/mail/a b+c%20d.txt": ["The cat The", None, " the\tcat\r"],
    "/data/corpus/mail/tab\tname,é.txt": ["cat"],
    "/data/corpus/news/100%.txt": ["Dog", "dog * ? [x]"],
    "/data/corpus/_old/a b+c%20d.txt": ["bird"],
    "/elsewhere/[x]*?.txt": ["bird cat", "кот cat"],
}


def _corpus(spark):
    rows = [(path, i, path.rsplit("/", 1)[1], line) for path, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, byte_offset long, doc string, line string")


def _write(path: str, text: str) -> str:
    os.makedirs(path)
    with open(os.path.join(path, "part-00000"), "w", encoding="utf-8") as file:
        file.write(text)
    return path


def _rows(index) -> list[tuple]:
    return [(r["word"], *map(tuple, r["postings"])) for r in index.orderBy("term_id").collect()]


def test_names_and_lines_survive_text_files(spark, scratch):
    folders = write_text_corpus(_corpus(spark), f"{scratch}/corpus")
    lines = read_text_corpus(spark, folders)
    expected = sorted((path.rsplit("/", 1)[1], piece) for path, said in FILES.items() for line in said for piece in (line or "").split("\r")[:1])
    assert sorted((r.doc, r.line) for r in lines.collect() if r.line or "a b" in r.doc) == expected
    assert write_text_corpus(_corpus(spark).limit(0), f"{scratch}/none") == []
    assert read_text_corpus(spark, []).count() == 0


def test_chained_program_with_case_and_skip_list(spark, scratch):
    folders = write_text_corpus(_corpus(spark), f"{scratch}/corpus")
    skip = _write(f"{scratch}/skip", "dog\nCAT\n")
    index = run_index_corpus(spark, folders, f"{scratch}/index", f"{scratch}/stop", case_sensitive=True, skip_list=skip, threshold=3)
    name = "a b+c%20d.txt"
    assert _rows(index) == [
        ("Dog", ("100%.txt", 1)), ("The", (name, 2)), ("]", ("100%.txt", 1)),
        ("bird", ("[x]*?.txt", 1), (name, 1)), ("the", (name, 1)), ("x", ("100%.txt", 1)),
    ]
    assert [r.word for r in read_word_list(spark, f"{scratch}/stop").collect()] == ["cat"]
    with pytest.raises(MissingWordList):
        run_index_corpus(spark, folders, f"{scratch}/index", f"{scratch}/stop", skip_list=f"{scratch}/nowhere")


@pytest.mark.parametrize("frequencies", [True, False])
def test_index_programs_with_case_and_skip_list(spark, scratch, frequencies):
    folders = write_text_corpus(_corpus(spark).where("path like '%mail%'"), f"{scratch}/corpus")
    stop, skip = _write(f"{scratch}/stop", "the\n"), _write(f"{scratch}/skip", "cat\n")
    index = run_index(spark, folders, f"{scratch}/index", stop, frequencies, f"{scratch}/stats", case_sensitive=True, skip_list=skip)
    assert [r.word for r in index.collect()] == ["The"]
    folded = run_index(spark, folders, f"{scratch}/index", stop, frequencies)
    assert [r.word for r in folded.collect()] == ["cat"]


def test_stored_index_is_in_word_order(spark, scratch):
    corpus = spark.createDataFrame([(f"d{i % 50}", f"w{chr(97 + i % 26)}{chr(97 + i // 26)} common") for i in range(600)], "doc string, line string")
    from wordloom.plans.jobs import frequency_index_job

    frequency_index_job(corpus, spark.createDataFrame([], "word string"), f"{scratch}/index")
    folder = latest_version(spark, f"{scratch}/index")
    parts = sorted(name for name in os.listdir(folder) if name.startswith("part-"))
    rows = [(r.word, r.doc) for part in parts for r in spark.read.parquet(f"{folder}/{part}").coalesce(1).collect()]
    assert rows == sorted(rows) and len(rows) == 650


def test_files_outside_the_root_are_one_more_collection(spark, scratch):
    merged = merged_index_job(_corpus(spark), spark.createDataFrame([("x",)], "word string"), f"{scratch}/parts", f"{scratch}/index")
    rows = {r.word: (r.n_indexes, [tuple(p) for p in r.postings]) for r in merged.collect()}
    assert rows["bird"] == (2, [("[x]*?.txt", 1), ("a b+c%20d.txt", 1)])
    assert rows["cat"] == (2, [("[x]*?.txt", 2), ("a b+c%20d.txt", 2), ("tab\tname,é.txt", 1)])
    assert rows["dog"] == (1, [("100%.txt", 2)])


def test_files_of_different_names_share_a_folder(spark, scratch):
    rows = [(f"/{place}/{name}.txt", f"{name}.txt", 0, f"{place} {name}") for place in "ab" for name in range(20)]
    corpus = spark.createDataFrame(rows, "path string, doc string, byte_offset long, line string").coalesce(1)
    folders = write_text_corpus(corpus, f"{scratch}/corpus")
    inner = [names for folder in folders for _, _, names in os.walk(folder) if names]
    assert sum(map(len, inner)) == 40 and len(inner) <= 2 * len(folders)
    assert sorted(r.line for r in read_text_corpus(spark, folders).collect()) == sorted(row[3] for row in rows)

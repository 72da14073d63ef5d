"""Paths are looked up on the file system Spark writes them to."""

from __future__ import annotations

import time

from wordloom.functions.text import pieces
from wordloom.session import is_dir, list_dir, path_exists
from wordloom.sources.word_lists import read_word_list, write_word_list


def test_bare_paths_follow_the_default_file_system(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.lists.link./out", f"file://{scratch}")
    conf.set("fs.defaultFS", "viewfs://lists/")
    try:
        words = spark.createDataFrame([("the",), ("and",), ("of",)], "word string").repartition(3)
        write_word_list(words, "/out/stop", order=["word"])
        assert path_exists(spark, "/out/stop") and is_dir(spark, "/out/stop") and list_dir(spark, "/out/stop")
        assert [r.word for r in read_word_list(spark, "/out/stop").orderBy("line_no").collect()] == ["and", "of", "the"]
        assert not path_exists(spark, scratch)
    finally:
        conf.set("fs.defaultFS", before)


def test_long_stretches_of_blanks_are_read_once(spark):
    lines = spark.createDataFrame([("a" + " " * 200_000 + "-" + " " * 200_000 + "b",)], "line string")
    began = time.time()
    assert [p.strip() for p in lines.select(pieces("line").alias("p")).first().p if p.strip()] == ["a", "-", "b"]
    assert time.time() - began < 20

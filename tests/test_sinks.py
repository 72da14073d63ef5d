"""Writing results and reading them back."""

from __future__ import annotations

from helpers import data_dir, spark_rows
from wordloom.plans import incremental, queries
from wordloom.sinks import files
from wordloom.sources.tables import read_table


def test_counts_text_round_trip_keeps_odd_words(spark, scratch):
    rows = [("a\\b", 3), ("[", 1), ("x^y", 2), ("`q`", 5), ("_", 7)]
    counts = spark.createDataFrame(rows, "word string, n bigint")
    files.write_counts_text(counts, f"{scratch}/c")
    assert sorted(spark_rows(files.read_counts_text(spark, f"{scratch}/c"))) == sorted(rows)
    try:
        files.write_counts_text(counts, f"{scratch}/c")
    except Exception:
        pass
    else:
        raise AssertionError("writing over existing counts must fail")


def test_index_round_trip_keeps_document_names(spark, scratch):
    # Made-up document names holding blanks, commas, plus signs, tabs and accents.
    rows = [(1, "cat", [("a b.txt", 1), ("c,d+e.txt", 2), ("tab\tname", 3), ("é.txt", 4)])]
    index = spark.createDataFrame(rows, files.INDEX_SCHEMA)
    files.write_index(index, f"{scratch}/i")
    assert spark_rows(files.read_index_table(spark, f"{scratch}/i")) == spark_rows(index)


def test_published_table_is_replaced_not_appended(spark, scratch):
    schema = "doc string, n bigint"
    df = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    files.publish_table(df, f"{scratch}/t")
    files.publish_table(df, f"{scratch}/t")
    assert sorted(spark_rows(files.read_published(spark, f"{scratch}/t", schema))) == [("a", 1), ("b", 2)]
    assert files.read_published(spark, f"{scratch}/none", schema).count() == 0


def test_incremental_table_independent_of_cuts_and_reapply(spark, scratch):
    root = data_dir("sf0.001")
    listing = read_table(spark, root, "source_files")
    lines = read_table(spark, root, "file_lines")
    full = incremental.incremental_path_tf(spark, listing, lines, f"{scratch}/one", cut_points=[None])
    expected = sorted(spark_rows(full))
    points = [r["listed_at"] for r in listing.orderBy("listed_at").select("listed_at").collect()][::7][1:]
    cut = incremental.incremental_path_tf(spark, listing, lines, f"{scratch}/many", cut_points=points + [None])
    assert sorted(spark_rows(cut)) == expected
    # Re-applying an already applied batch leaves the table unchanged.
    assert not incremental.apply_batch(spark, listing, lines, f"{scratch}/many")
    assert sorted(spark_rows(incremental.read_path_tf(spark, f"{scratch}/many"))) == expected
    rebuilt = queries.tokenize(spark, root)
    assert rebuilt.count() == sum(r[2] for r in expected)

"""Physical plans: built-in expressions only, pruned scans, broadcast stop lists,
and no single-task sort of the vocabulary."""

from __future__ import annotations

from helpers import data_dir
from wordloom.operators.index import frequency_index, term_frequencies
from wordloom.operators.tokens import remove_words, tokenize
from wordloom.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_counts_run_without_python(spark):
    plan = _plan(queries.word_counts(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(queries.word_counts(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "file_lines" in line]
    assert scans and all("byte_offset" in s and "size_bytes" not in s for s in scans)
    listing = [line for line in plan.splitlines() if "FileScan parquet" in line and "source_files" in line]
    assert listing and all("size_bytes" not in s and "modified_at" not in s for s in listing)


def test_stop_list_is_a_broadcast_anti_join(spark):
    root = data_dir("sf0.001")
    tokens = tokenize(queries.read_corpus(spark, root))
    df = frequency_index(term_frequencies(remove_words(tokens, queries.read_stop_list(spark, root))))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final and "LeftAnti" in final


def test_term_numbering_has_no_single_partition_sort_of_words(spark):
    df = queries.number_terms(spark, data_dir("sf0.001"))
    df.collect()
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert single
    # Only the per-partition row counts (one row per range partition) are gathered.
    for i in single:
        assert "HashAggregate(keys=[__part" in lines[i + 1]
    assert any("Window [row_number()" in line and "[__part" in line for line in lines)


def test_per_document_top_words_are_cut_before_the_shuffle(spark):
    df = queries.document_top_words(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_word_counts_aggregate_before_the_shuffle(spark):
    df = queries.word_counts(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "partial_count" in plan

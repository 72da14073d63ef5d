"""Declared schemas of the raw input tables and a reader for them.

Inputs are read with these schemas rather than inferred ones, so a file with
an unexpected layout fails at the scan instead of producing wrong columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Listing of text files: one row per version of a path.
    "source_files": "file_id bigint, path string, op string, size_bytes bigint, "
    "modified_at timestamp, listed_at timestamp",
    # Lines read from the files, possibly delivered more than once.
    "file_lines": "file_id bigint, byte_offset bigint, line string, read_at timestamp",
    # Curated skip and stop lists.
    "word_lists": "list_name string, line_no bigint, entry string, kind string, updated_at timestamp",
    # Lines of earlier word-count outputs (word TAB count).
    "count_files": "shard_id bigint, line_no bigint, raw string, written_at timestamp",
    # Lines of earlier inverted-index outputs (word TAB postings ordinal).
    "index_shards": "shard_id bigint, line_no bigint, raw string, layout string, written_at timestamp",
    # Word lookups asked against the index.
    "lookups": "lookup_id bigint, asked_at timestamp, terms string",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the input tables from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))

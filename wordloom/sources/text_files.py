"""Corpora read straight from text files, and several corpora read as one.

``read_text_corpus`` gives one row per line of every file under the given
paths (files or folders). Lines end at LF, CR LF or CR. Files whose names
start with ``_`` or ``.`` are skipped, as are empty files (they have no
lines). Each line is tagged with its document: the file's base name by
default, so equal names in different folders are one document, or its full
path with ``doc="path"``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.sources.index_shards import index_quarantine, read_index


def _decoded(column: F.Column) -> F.Column:
    # File names in the scan metadata are URL-encoded; a literal plus sign
    # must survive decoding, so it is protected first.
    return F.url_decode(F.replace(column, F.lit("+"), F.lit("%2B")))


def read_text_corpus(spark: SparkSession, paths: str | Sequence[str], doc: str = "name") -> DataFrame:
    """Lines of text files: doc, path, line.

    ``doc`` is 'name' (base name) or 'path' (full path, as a URI).
    """
    if doc not in ("name", "path"):
        raise ValueError("doc must be 'name' or 'path'")
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return spark.createDataFrame([], "doc string, path string, line string")
    lines = spark.read.option("recursiveFileLookup", "true").text(paths)
    path = _decoded(F.col("_metadata.file_path"))
    name = _decoded(F.col("_metadata.file_name"))
    tagged = lines.select((name if doc == "name" else path).alias("doc"), path.alias("path"), F.col("value").alias("line"))
    return tagged.where(~(name.startswith("_") | name.startswith(".")))


def union_corpora(*corpora: DataFrame) -> DataFrame:
    """Several corpora as one, every row kept (UNION ALL by column name)."""
    if not corpora:
        raise ValueError("at least one corpus is needed")
    result = corpora[0]
    for other in corpora[1:]:
        result = result.unionByName(other)
    return result


def read_index_text(spark: SparkSession, path: str, layout: str) -> tuple[DataFrame, DataFrame]:
    """Parse text index files of one layout ('docs' or 'postings').

    Returns (entries, quarantine) as ``read_index`` and ``index_quarantine``
    do for the shard table; ``shard_id`` is replaced by the file path.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("raw"),
        F.lit(layout).alias("layout"),
    )
    shards = raw.withColumn("shard_id", F.xxhash64("file")).withColumn("written_at", F.current_timestamp())
    return read_index(shards), index_quarantine(shards)

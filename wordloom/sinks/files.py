"""Writing results and reading them back.

* Word counts as text: ``word TAB count`` lines in word byte order. Writing
  fails if the target exists; reading uses a fixed schema, treats no
  character as a quote or escape, and fails on a malformed line.
* Indexes in Parquet, the lossless default (document names may hold blanks,
  commas, tabs or plus signs, which a text layout cannot carry safely), or as
  rendered text lines on request.
* Published tables (indexes, statistics, word lists): each run writes a new
  version folder under the table's path; Spark's commit protocol marks a
  complete version with ``_SUCCESS``, and readers take the newest complete
  version. A failed run therefore never shows partial output, a rerun
  replaces the table instead of adding to it, and nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.session import list_dir, path_exists

COUNTS_SCHEMA = "word string, n bigint"
INDEX_SCHEMA = "term_id bigint, word string, postings array<struct<doc:string,tf:bigint>>"
POSTINGS_SCHEMA = "term_id bigint, word string, doc string, tf bigint"


def write_counts_text(counts: DataFrame, path: str) -> None:
    """Write ``word TAB n`` lines sorted by word; fails if ``path`` exists."""
    line = F.concat(F.col("word"), F.lit("\t"), F.col("n").cast("string"))
    counts.orderBy("word").select(line.alias("value")).write.mode("errorifexists").text(path)


def read_counts_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word TAB n`` text back with a fixed schema; fails on a malformed line."""
    return (
        spark.read.schema(COUNTS_SCHEMA)
        .option("sep", "\t")
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", None)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_postings(postings: DataFrame, path: str, partition_by: Sequence[str] = (), add_up: bool = False) -> str:
    """Write numbered postings (term_id, word, doc, tf) in word order as a new version.

    Part files follow each other in the order of words, and a word's documents
    in theirs, so that readers of a few words can skip most of them. ``add_up``
    makes one posting of all that a word has in a document.
    """
    order = [*partition_by, "term_id", "doc"]
    dealt = postings.repartitionByRange(*order)
    if add_up:
        # Equal ones are in one range already.
        dealt = dealt.groupBy(*[c for c in postings.columns if c != "tf"]).agg(F.sum("tf").alias("tf"))
    return publish_table(dealt.select(postings.columns).sortWithinPartitions(*order), path, partition_by=partition_by)


def write_index(index: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a numbered frequency index as a new version under ``path``.

    ``fmt='parquet'`` keeps the typed postings, one a row; ``fmt='text'`` writes
    rendered lines (``render_index``), one a word. Both are in word order.
    Earlier versions are left in place; readers take the newest complete one.
    Returns the version folder.
    """
    from wordloom.operators.index import postings, render_index

    if fmt == "parquet":
        return write_postings(postings(index, "term_id"), path)
    if fmt == "text":
        lines = render_index(index).orderBy("term_id").select(F.col("text").alias("value"))
        return publish_table(lines, path, fmt="text")
    raise ValueError(f"unknown index format {fmt!r}")


def read_index_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete index under ``path``: term_id, word, postings."""
    from wordloom.operators.index import frequency_index

    return frequency_index(read_published(spark, path, POSTINGS_SCHEMA), "term_id")


def _version_name() -> str:
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``path``; returns its folder.

    Nothing at ``path`` is removed: the new version goes to a fresh folder
    and becomes visible once Spark's commit has written its ``_SUCCESS``.
    """
    version = f"{path.rstrip('/')}/{_version_name()}"
    df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by).save(version)
    return version


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version folder of a published table, if any."""
    versions = [name for name in list_dir(spark, path) if name.startswith("v-")]
    for name in sorted(versions, reverse=True):
        candidate = f"{path.rstrip('/')}/{name}"
        if path_exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None


def read_published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete version of a published table (empty if none)."""
    version = latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version)

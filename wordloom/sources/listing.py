"""The file listing and the corpus of current lines.

A listing has one row per version of a path. The newest listing of a path
(latest ``listed_at``, ties to the larger ``file_id``) is its current version;
a path whose current version is a delete is gone, and names starting with
``_`` or ``.`` are marker or temporary files that never count. The corpus is
the set of lines of current versions, one row per ``(file_id, byte_offset)``
however often the reader delivered it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import base_name, collection, is_hidden
from wordloom.session import input_bytes

# Lines of a file that start in the same stretch of this many bytes stay together.
BLOCK_BYTES = 1 << 18
# A task takes the lines of about this many bytes of stored (compressed) files.
TASK_INPUT_BYTES = 8 << 20
CORPUS_COLUMNS = ["file_id", "byte_offset", "path", "doc", "line", "read_at"]


def file_versions(listing: DataFrame) -> DataFrame:
    """Every listing row with flags: is it the newest row of its path, is it hidden.

    Adds ``doc`` (base name as stored), ``is_latest``, ``hidden``,
    ``n_versions`` (rows of the path, deletes included) and ``n_writes``.
    """
    by_path = Window.partitionBy("path")
    newest_first = by_path.orderBy(F.col("listed_at").desc(), F.col("file_id").desc())
    return (
        listing.withColumn("doc", base_name("path"))
        .withColumn("hidden", is_hidden(F.col("doc")))
        .withColumn("is_latest", F.row_number().over(newest_first) == 1)
        .withColumn("n_versions", F.count(F.lit(1)).over(by_path))
        .withColumn("n_writes", F.sum(F.when(F.col("op") == "write", 1).otherwise(0)).over(by_path).cast("bigint"))
    )


def current_files(listing: DataFrame) -> DataFrame:
    """One row per path that exists now: its current version, visible names only.

    Columns: path, file_id, doc, modified_at, listed_at, n_versions.
    """
    return (
        file_versions(listing)
        .where(F.col("is_latest") & (F.col("op") == "write") & ~F.col("hidden"))
        .select("path", "file_id", "doc", "modified_at", "listed_at", F.col("n_versions").cast("bigint"))
    )


def file_status(listing: DataFrame) -> DataFrame:
    """The standing of every listed file version: 'current', 'hidden' or 'superseded'."""
    versions = file_versions(listing)
    status = (
        F.when(F.col("hidden"), "hidden")
        .when(F.col("is_latest") & (F.col("op") == "write"), "current")
        .otherwise("superseded")
    )
    return versions.select("file_id", "path", "doc", "listed_at", status.alias("status"))


def best_delivery(lines: DataFrame, keys: tuple[str, ...] = ("file_id", "byte_offset")) -> DataFrame:
    """One row per line key: the earliest delivery, ties to the smallest non-null line.

    Adds ``n_deliveries``, the number of raw rows of the key. Grouping on
    ``(file_id, byte_offset)`` spreads even a file holding a large share of
    all rows over every shuffle partition.
    """
    best = F.min(F.struct(F.col("read_at"), F.col("line").isNull().alias("no_line"), F.col("line")))
    return (
        lines.groupBy(*keys)
        .agg(best.alias("best"), F.count(F.lit(1)).alias("n_deliveries"))
        .select(*keys, F.col("best.line").alias("line"), F.col("best.read_at").alias("read_at"), "n_deliveries")
    )


def read_corpus(listing: DataFrame, lines: DataFrame, blocks: bool = False) -> DataFrame:
    """The current corpus: one row per distinct line of every current, visible file.

    Rows of superseded, deleted, hidden or unlisted versions are dropped
    before the shuffle that removes re-delivered rows. Null lines stay (they
    count as lines but hold no tokens).
    Columns: file_id, byte_offset, path, doc, line, read_at, and with ``blocks``
    the ``block`` of ``by_block``.
    """
    current = current_files(listing).select("file_id", "path", "doc")
    # path and doc depend on file_id alone, so they ride along in the grouping
    # key instead of needing a second join after de-duplication.
    kept = by_block(lines.select("file_id", "byte_offset", "line", "read_at").join(current, "file_id"))
    return best_delivery(kept, keys=("file_id", "block", "byte_offset", "path", "doc")).select(
        *CORPUS_COLUMNS, *(["block"] if blocks else [])
    )


def block_columns(corpus: DataFrame) -> list[str]:
    """The columns that name a block of lines, if the corpus tells its blocks."""
    return ["file_id", "block"] if "block" in corpus.columns else []


def by_block(lines: DataFrame) -> DataFrame:
    """Lines with their ``block`` of the file, each block in one task.

    A long file is spread over many tasks, yet what is counted by document or
    by word and document is mostly summed up before it moves again. Where the
    session's number of shuffle partitions is too small for the input, there are
    more tasks, so that what one holds in memory doesn't grow with the corpus.
    """
    blocks = lines.withColumn("block", F.floor(F.col("byte_offset") / BLOCK_BYTES))
    tasks = input_bytes(lines) // TASK_INPUT_BYTES
    if tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return blocks.repartition(tasks, "file_id", "block")
    return blocks.repartition("file_id", "block")


def line_quarantine(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """The raw line rows the corpus does not use, with the first reason that applies.

    Reasons: 'unlisted' (file id not in the listing), 'hidden', 'superseded'
    (not the current version or the path was deleted), 'duplicate' (rows of
    a current line beyond the one kept). One row per (file_id, byte_offset,
    reason) with the number of raw rows.
    """
    status = file_status(listing).select("file_id", "status")
    grouped = (
        lines.select("file_id", "byte_offset")
        .join(status, "file_id", "left")
        .repartition("file_id", "byte_offset")
        .withColumn("reason", F.coalesce(F.col("status"), F.lit("unlisted")))
        .groupBy("file_id", "byte_offset", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    n_rows = F.when(F.col("reason") == "current", F.col("n") - 1).otherwise(F.col("n"))
    reason = F.when(F.col("reason") == "current", F.lit("duplicate")).otherwise(F.col("reason"))
    return grouped.select("file_id", "byte_offset", reason.alias("reason"), n_rows.cast("bigint").alias("n_rows")).where(
        F.col("n_rows") > 0
    )


def listing_report(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Per collection: paths that are current, rewritten, deleted or hidden.

    Columns: collection, n_paths, n_current, n_rewritten, n_deleted, n_hidden.
    """
    coll = collection("path") if root is None else collection("path", root)
    per_path = (
        file_versions(listing)
        .where(F.col("is_latest"))
        .select(
            coll.alias("collection"),
            (F.col("op") == "write") & ~F.col("hidden"),
            (F.col("n_writes") >= 2).alias("rewritten"),
            (F.col("op") == "delete").alias("deleted"),
            F.col("hidden"),
        )
        .toDF("collection", "current", "rewritten", "deleted", "hidden")
    )

    def n(flag: str) -> Column:
        return F.sum(F.col(flag).cast("bigint")).alias(f"n_{flag}")

    return per_path.groupBy("collection").agg(
        F.count(F.lit(1)).alias("n_paths"), n("current"), n("rewritten"), n("deleted"), n("hidden")
    )


def with_collection(corpus: DataFrame, root: str | None = None) -> DataFrame:
    """Tag corpus rows with the collection of their path."""
    return corpus.withColumn("collection", collection("path") if root is None else collection("path", root))


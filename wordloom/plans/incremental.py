"""Keeping a per-path term-frequency table current as the listing grows.

The listing is applied in order of (listed_at, file_id), one batch at a
time. Within a batch the newest row of each path decides: a visible
``write`` replaces every row of the path with the token counts of that
version's lines; a ``delete`` (or a hidden name) removes them.

Storage: rows are partitioned into buckets by a hash of the path. A batch
rewrites only the buckets holding paths it touches, into a fresh folder
``tf/v=<batch>/attempt-<id>/bucket=<b>``; untouched buckets keep their
older folders, and nothing is overwritten or deleted. After the data, a
progress row (the last applied listing time and file id, and the folder
just written) goes to ``progress/v=<batch>/attempt-<id>``; a batch counts
as applied only once that row is complete. On restart the job resumes
after the recorded progress, and listing rows at or before it are
skipped, so re-applying a batch changes nothing. One job at a time may
apply batches to a table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import base_name, is_hidden
from wordloom.operators.index import term_frequencies
from wordloom.operators.tokens import tokenize
from wordloom.session import list_dir, path_exists
from wordloom.sources.listing import best_delivery

TF_SCHEMA = "path string, word string, tf bigint"
PROGRESS_SCHEMA = "batch bigint, listed_at timestamp, file_id bigint, folder string"
BUCKETS = 64


def _bucket(path: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(path), F.lit(buckets)).cast("int")


def _attempt() -> str:
    return f"attempt-{uuid.uuid4().hex}"


def _progress(spark: SparkSession, out: str) -> dict:
    """The progress row of every applied batch, by batch number."""
    folders = []
    for name in list_dir(spark, f"{out}/progress"):
        if not re.fullmatch(r"v=(\d+)", name):
            continue
        done = [
            a for a in list_dir(spark, f"{out}/progress/{name}")
            if a.startswith("attempt-") and path_exists(spark, f"{out}/progress/{name}/{a}/_SUCCESS")
        ]
        if done:
            folders.append(f"{out}/progress/{name}/{min(done)}")
    if not folders:
        return {}
    # One row per applied batch: small by construction.
    return {row["batch"]: row for row in spark.read.schema(PROGRESS_SCHEMA).parquet(*folders).collect()}


def _bucket_folders(spark: SparkSession, progress: dict, upto: int | None) -> dict[int, str]:
    """For every bucket, its folder in the newest applied batch at or below ``upto``."""
    latest: dict[int, str] = {}
    if upto is None:
        return latest
    for batch in sorted(b for b in progress if b <= upto):
        folder = progress[batch]["folder"]
        for sub in list_dir(spark, folder):
            match = re.fullmatch(r"bucket=(\d+)", sub)
            if match:
                latest[int(match.group(1))] = f"{folder}/{sub}"
    return latest


def read_path_tf(spark: SparkSession, out: str) -> DataFrame:
    """The table as of the last applied batch: path, word, tf."""
    progress = _progress(spark, out)
    folders = _bucket_folders(spark, progress, max(progress) if progress else None)
    if not folders:
        return spark.createDataFrame([], TF_SCHEMA)
    return spark.read.schema(TF_SCHEMA).parquet(*folders.values())


def last_progress(spark: SparkSession, out: str) -> tuple | None:
    """(listed_at, file_id) of the last applied listing row, if any."""
    progress = _progress(spark, out)
    if not progress:
        return None
    row = progress[max(progress)]
    return (row["listed_at"], row["file_id"])


def apply_batch(
    spark: SparkSession, listing_rows: DataFrame, lines: DataFrame, out: str, buckets: int = BUCKETS
) -> bool:
    """Apply one batch of listing rows; returns False when nothing was new."""
    progress = _progress(spark, out)
    batch_no = (max(progress) if progress else 0) + 1
    rows = listing_rows
    if progress:
        last = progress[max(progress)]
        after = (F.col("listed_at") > F.lit(last["listed_at"])) | (
            (F.col("listed_at") == F.lit(last["listed_at"])) & (F.col("file_id") > F.lit(last["file_id"]))
        )
        rows = rows.where(after)
    newest = rows.groupBy("path").agg(F.max(F.struct("listed_at", "file_id", "op")).alias("v")).select(
        "path", F.col("v.listed_at").alias("listed_at"), F.col("v.file_id").alias("file_id"), F.col("v.op").alias("op"),
        _bucket(F.col("path"), buckets).alias("bucket"),
    ).checkpoint(eager=True)
    end = newest.agg(F.max(F.struct("listed_at", "file_id")).alias("end")).first()["end"]
    if end is None:
        return False
    touched = sorted(r["bucket"] for r in newest.select("bucket").distinct().collect())

    writes = newest.where((F.col("op") == "write") & ~is_hidden(base_name("path"))).select("file_id", "path", "bucket")
    version_lines = best_delivery(
        lines.join(writes.select("file_id"), "file_id", "left_semi").repartition("file_id", "byte_offset")
    )
    fresh = term_frequencies(
        tokenize(version_lines.join(writes, "file_id"), keep=("path", "bucket")), doc="path"
    ).join(writes.select("path", "bucket").distinct(), "path")

    previous = _bucket_folders(spark, progress, batch_no - 1)
    kept_folders = [previous[b] for b in touched if b in previous]
    if kept_folders:
        old = spark.read.schema(TF_SCHEMA).parquet(*kept_folders).withColumn("bucket", _bucket(F.col("path"), buckets))
        old = old.join(newest.select("path"), "path", "left_anti")
    else:
        old = spark.createDataFrame([], TF_SCHEMA + ", bucket int")
    merged = old.select("path", "word", "tf", "bucket").unionByName(fresh.select("path", "word", "tf", "bucket"))
    target = f"{out}/tf/v={batch_no}/{_attempt()}"
    merged.write.mode("errorifexists").partitionBy("bucket").parquet(target)
    # Every touched bucket gets a folder, even when it ends up empty, so a
    # bucket emptied by deletes does not fall back to an older version.
    for b in touched:
        if not path_exists(spark, f"{target}/bucket={b}"):
            spark.createDataFrame([], TF_SCHEMA).write.mode("errorifexists").parquet(f"{target}/bucket={b}")
    marker = spark.createDataFrame([(batch_no, end["listed_at"], end["file_id"], target)], PROGRESS_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{out}/progress/v={batch_no}/{_attempt()}")
    return True


def incremental_path_tf(
    spark: SparkSession, listing: DataFrame, lines: DataFrame, out: str, cut_points: Sequence | None = None
) -> DataFrame:
    """Apply the listing batch by batch and return the resulting table.

    ``cut_points`` are listed_at values ending each batch (a batch takes the
    rows listed before its point; ``None`` takes the rest); by default the
    listing is cut at every calendar week of listed_at.
    """
    if cut_points is None:
        weeks = listing.select(F.date_trunc("week", "listed_at").alias("w")).distinct().orderBy("w").collect()
        cut_points = [r["w"] for r in weeks[1:]] + [None]
    for point in cut_points:
        batch = listing if point is None else listing.where(F.col("listed_at") < F.lit(point))
        apply_batch(spark, batch, lines, out)
    return read_path_tf(spark, out)

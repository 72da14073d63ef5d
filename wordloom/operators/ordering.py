"""Global row numbers and running totals without a single-partition window.

``Window.orderBy(...)`` with no partitioning moves every row to one task.
Instead the rows are range-partitioned on the ordering columns (Spark samples
the keys so partitions come out balanced), written to the work folder so
that every later read sees the same ranges, and numbered in two steps:
row numbers and running totals within each partition, plus the totals of all
earlier partitions. Only one row per partition is gathered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import stored


def _order_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_no",
    running: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N in the given (unique) order, plus running totals.

    ``running`` maps an output column to the column whose running sum (over
    all rows up to and including this one) it should hold. The order must
    be total: ties would make the numbering depend on task layout. Rows are
    spread over ``spark.sql.shuffle.partitions`` ranges unless ``partitions``
    is given.
    """
    spark = df.sparkSession
    running = dict(running or {})
    order_cols = [_order_column(c) for c in order]
    part = "__part"
    # Range partitioning samples its input before the shuffle; keeping the
    # input until the ranges are written avoids computing it more than once.
    # A frame the caller keeps is neither kept again nor released here.
    kept_here = df.storageLevel == StorageLevel.NONE
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if kept_here else df
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        ranged = stored(source.repartitionByRange(n_parts, *order_cols).withColumn(part, F.spark_partition_id()), "numbered-ranges")
    finally:
        if kept_here:
            source.unpersist()
    sums = [F.sum(src).alias(f"__total_{dst}") for dst, src in running.items()]
    per_part = ranged.groupBy(part).agg(F.count(F.lit(1)).alias("__rows"), *sums)
    # One row per partition, so this window holds at most `n_parts` rows.
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        part,
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__row_offset"),
        *[F.coalesce(F.sum(f"__total_{dst}").over(earlier), F.lit(0)).alias(f"__offset_{dst}") for dst in running],
    )
    within = Window.partitionBy(part).orderBy(*order_cols)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranged.join(F.broadcast(offsets), part).withColumn(
        name, (F.col("__row_offset") + F.row_number().over(within)).cast("bigint")
    )
    for dst, src in running.items():
        numbered = numbered.withColumn(dst, (F.col(f"__offset_{dst}") + F.sum(src).over(upto)).cast("bigint"))
    return numbered.drop(part, "__row_offset", *[f"__offset_{dst}" for dst in running])


def rank_top(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, numbered 1..k.

    Planned as a top-k (``TakeOrderedAndProject``); only ``k`` rows reach
    the final single-partition numbering.
    """
    order_cols = [_order_column(c) for c in order]
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("bigint"))


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k within the group.

    Spark plans ``row_number() <= k`` as a window group limit that is also
    applied before the shuffle, so a huge group is cut to ``k`` rows per
    input partition before it moves.
    """
    order_cols = [_order_column(c) for c in order]
    w = Window.partitionBy(*group).orderBy(*order_cols)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).where(F.col(name) <= k)

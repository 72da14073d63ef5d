"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by random sign flips and fast Hadamard transforms and hashed
to the signed axis it then lies closest to; a table's bucket joins the hashes of
a few such rotations. Queries also look into the buckets of the next closest
axes. What is found in any table is ranked by exact cosine, in double precision.

The number of buckets grows with the number of vectors, and that of the buckets
a query looks into with its square root, so the share of all vectors that a
query is compared with falls as the set grows.

Vectors and queries meet bucket by bucket in sorted partitions: a bucket's
queries come first and its vectors stream past them. Crowded buckets, as of many
vectors that nearly agree, are split over several tasks. Equal vectors are searched once. Queries for which the tables yield too
few neighbours, as in very small sets, are compared with all vectors, in blocks.

Vectors that are missing, zero, or hold missing or non-finite numbers take no
part, as queries or neighbours; only vectors of equal length are compared. A
repeated id counts once, an empty table gives an empty result, other columns are
ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import checkpoint_root

TABLES = 10
# Vectors a bucket holds on average, in sets that are large enough.
BUCKET_SIZE = 64
LEAST_BUCKETS = 512
# Buckets a query looks into in each table, over the square root of their number.
PROBED = 1.5
# Sets of this size take twice as many, as their nearest vectors lie far away.
SMALL_SET = 300
# Vectors of a bucket that one task compares.
CROWDED = 100_000
FLIPS = 3
# Neighbours a task gathers before it keeps only the nearest ones of each query.
GATHERED = 300_000
BLOCKS = 64
KEYED = "key bigint, is_vector boolean, id bigint, vector array<double>"


def _rotate(vectors: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Sign flips and Hadamard transforms of the rows, whose length is a power of two."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (FLIPS, vectors.shape[1]))
    for flip in signs:
        vectors = vectors * flip
        half = 1
        while half < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            a, b = pairs[:, :, 0], pairs[:, :, 1]
            vectors = np.stack([a + b, a - b], axis=2).reshape(len(vectors), -1)
            half *= 2
        vectors = vectors / np.sqrt(vectors.shape[1])
    return vectors


def hash_plan(n_vectors: int, length: int) -> tuple[list[int], int]:
    """How many axes each hash of a table tells apart, and how many buckets a query looks into.

    The last hash takes as few axes as will do.
    """
    size = 1 << max(0, length - 1).bit_length()
    wanted = max(LEAST_BUCKETS, n_vectors / BUCKET_SIZE)
    axes, buckets = [size], 2 * size
    while buckets < wanted:
        last = min(size, 2)
        while last < size and buckets * 2 * last < wanted:
            last *= 2
        axes.append(last)
        buckets *= 2 * last
    return axes, math.ceil(PROBED * math.sqrt(buckets) * (1 + SMALL_SET / max(n_vectors, SMALL_SET)))


def bucket_keys(vectors: np.ndarray, axes: list[int], probes: int) -> np.ndarray:
    """For each unit vector and table, the keys of its ``probes`` closest buckets."""
    padded = np.pad(vectors, ((0, 0), (0, axes[0] - vectors.shape[1])))
    keys = []
    for table in range(TABLES):
        code, lost = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
        for hashed, kept in enumerate(axes):
            turned = _rotate(padded, (table, hashed))[:, :kept]
            signed = np.concatenate([turned, -turned], axis=1)
            near = np.argsort(-signed, axis=1, kind="stable")[:, :probes]
            along = np.take_along_axis(signed, near, axis=1)
            code = (code[:, :, None] * (2 * kept) + near[:, None, :]).reshape(len(vectors), -1)
            # The further an axis lies behind the closest one, the less likely it is a neighbour's.
            lost = (lost[:, :, None] + ((along[:, :1] - along) ** 2)[:, None, :]).reshape(len(vectors), -1)
            best = np.argsort(lost, axis=1, kind="stable")[:, :probes]
            code, lost = np.take_along_axis(code, best, axis=1), np.take_along_axis(lost, best, axis=1)
        keys.append((code * TABLES + table) * 65_537 + vectors.shape[1])
    return np.concatenate(keys, axis=1)


def _by_length(batch: pa.RecordBatch, column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors of the rows, for each length of vector."""
    lists = batch.column(column)
    lengths = lists.value_lengths().to_numpy()
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        vectors = lists.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), n)
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _keyed(vectors: DataFrame, is_vector: bool, n_vectors: int) -> DataFrame:
    """A row for every bucket in which a vector is stored, or a query looks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, units in _by_length(batch, 1):
                axes, probes = hash_plan(n_vectors, units.shape[1])
                probes = 1 if is_vector else probes
                step = max(1, min(500, 20_000 // probes))
                for start in range(0, len(rows), step):
                    keys = bucket_keys(units[start : start + step], axes, probes)
                    taken = batch.take(pa.array(np.repeat(rows[start : start + step], keys.shape[1])))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.ravel()), pa.array(np.full(keys.size, is_vector)), taken.column(0), taken.column(1)],
                        names=["key", "is_vector", "id", "vector"],
                    )

    return vectors.select("id", "vector").mapInArrow(run, KEYED)


def _split_crowded(stored: DataFrame, looked_up: DataFrame, most: int = CROWDED) -> DataFrame:
    """Vectors and queries by bucket; buckets of over ``most`` vectors are cut into parts, all of which their queries visit."""
    n_parts = F.ceil(F.count(F.lit(1)) / most).alias("n_parts")
    crowded = stored.groupBy("key").agg(n_parts).where("n_parts > 1").checkpoint()
    if crowded.isEmpty():
        return stored.union(looked_up)

    def in_parts(keyed: DataFrame, parts: Column) -> DataFrame:
        whole = F.array(F.lit(-1).cast("bigint"))
        split = keyed.join(crowded, "key", "left").withColumn("part", F.explode(F.when(F.col("n_parts").isNull(), whole).otherwise(parts)))
        key = F.when(F.col("part") < 0, F.col("key")).otherwise(F.xxhash64("key", "part"))
        return split.select(key.alias("key"), "is_vector", "id", "vector")

    one = F.array(F.pmod(F.xxhash64("id"), F.col("n_parts")))
    return in_parts(stored, one).union(in_parts(looked_up, F.sequence(F.lit(0).cast("bigint"), F.col("n_parts") - 1)))


def _nearest(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best distinct neighbours of each query among (query, id, score) records."""
    found = found[np.lexsort((found["id"], -found["score"], found["query"]))]
    # Another table may find a neighbour again, with a score that differs in the last bit.
    _, first = np.unique(found[["query", "id"]], return_index=True)
    found = found[np.sort(first)]
    starts = np.flatnonzero(np.concatenate([[True], found["query"][1:] != found["query"][:-1]]))
    place = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    return found[place < k]


def _meet(keyed: DataFrame, k: int) -> DataFrame:
    """(query_id, id, score): each task's nearest vectors of the queries in its buckets."""
    n_parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    record = np.dtype([("query", np.int64), ("id", np.int64), ("score", np.float64)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        key, queries, units = None, np.zeros(0, np.int64), None

        def emit(found: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found[c]) for c in record.names], names=["query_id", "id", "score"])

        for batch in batches:
            keys, ids = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            is_vector = batch.column(1).to_numpy(zero_copy_only=False)
            borders = np.flatnonzero((np.diff(keys) != 0) | (np.diff(is_vector.astype(np.int8)) != 0)) + 1
            vectors = np.empty(batch.num_rows, object)
            for rows, values in _by_length(batch, 3):
                vectors[rows] = list(values)
            for start, end in zip([0, *borders], [*borders, batch.num_rows]):
                if start == end:
                    continue
                if keys[start] != key:
                    key, queries, units = keys[start], np.zeros(0, np.int64), None
                if not is_vector[start]:
                    block = np.stack(vectors[start:end])
                    queries = np.concatenate([queries, ids[start:end]])
                    units = block if units is None else np.concatenate([units, block])
                elif len(queries):
                    scores = units @ np.stack(vectors[start:end]).T
                    # All that tie with the k-th best stay; which of them count is settled by id.
                    least = np.partition(scores, -k, axis=1)[:, -k, None] if end - start > k else -np.inf
                    query, near = np.nonzero(scores >= least)
                    found = np.empty(len(query), record)
                    found["query"] = queries[query]
                    found["id"] = ids[start:end][near]
                    found["score"] = scores[query, near]
                    gathered.append(found)
                    n += len(found)
                    if n > GATHERED:
                        gathered = [_nearest(np.concatenate(gathered), k)]
                        n = len(gathered[0])
                        if n > GATHERED // 2:
                            yield emit(gathered.pop())
                            n = 0
        if gathered:
            yield emit(_nearest(np.concatenate(gathered), k))

    met = keyed.repartition(n_parts, "key").sortWithinPartitions("key", "is_vector").mapInArrow(run, "query_id bigint, id bigint, score double")
    return met.groupBy("query_id", "id").agg(F.max("score").alias("score"))


def usable(vector: Column | str) -> Column:
    """Whether a vector has a direction: finite numbers only, not all zero."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return column.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(column, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest vectors found for each query, itself left out."""
    checkpoint_root(vectors.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    valid = vectors.where(F.col(id_col).isNotNull() & usable(vector)).select(
        F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"), is_query.alias("is_query")
    )
    valid = valid.dropDuplicates(["id"])
    # Of equal vectors the k + 1 smallest ids can be among the nearest k of any query.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    members = valid.withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = members.groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("ids")).checkpoint()
    queries = valid.where("is_query").select("id", "vector")

    n_vectors = distinct.count()
    found = _meet(_split_crowded(_keyed(distinct, True, n_vectors), _keyed(queries, False, n_vectors)), k + 1).checkpoint()

    def ranked(pairs: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        top = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
        members_of = distinct.select(F.col("id").alias("first"), "ids")
        spread = top.join(members_of, F.col("id") == F.col("first")).select("query_id", "score", F.explode("ids").alias("id"))
        others = spread.where("id <> query_id").withColumn("rank", F.row_number().over(order))
        return others.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

    first = ranked(found).checkpoint()
    full = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    few = queries.join(full, "id", "left_anti")
    block = F.pmod(F.xxhash64("id"), F.lit(BLOCKS))
    blocks = few.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(BLOCKS - 1).cast("bigint"))).alias("block"), F.lit(False), "id", "vector")
    everywhere = distinct.select(block.alias("block"), F.lit(True).alias("is_vector"), "id", "vector")
    length = F.size("vector")
    in_blocks = everywhere.union(blocks).select((F.col("block") * 65_537 + length).alias("key"), "is_vector", "id", "vector")
    rest = ranked(_meet(in_blocks, k + 1))
    return first.join(few.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(rest)

"""A trie of conversations: which of them begin with the same turns.

A turn's id has a fixed width: 96 bits of a digest of its role and text, then
the length of its text, both big-endian. A conversation's key is the ids of its
turns in order. Sorted keys are put into adaptive radix trees; a node of the
trie is reported at each depth that falls between two turns, whether the tree
branches there or not.

Each task builds trees over ranges of the sorted keys, a bounded number of keys
at a time, so that a popular first turn is spread over many of them. Nodes that
lie in several trees are merged by the digest of their path. Sums over subtrees
are differences of running totals in key order, where a subtree is one range.

Turns are taken in the order of their number, role and text, missing values
first. Missing roles and texts count as empty. Turns without a conversation are
ignored, repeated rows are turns of their own, and other columns are ignored.
The ids of one conversation, 16 bytes a turn, must fit one row; texts needn't.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import text_or_empty
from wordloom.llm.radix_tree import RadixTree
from wordloom.operators.ordering import number_rows
from wordloom.session import checkpoint_root

DIGEST, LENGTH = 12, 4
WIDTH = DIGEST + LENGTH
# A tree takes at most so many keys and bytes of keys; results don't depend on it.
MOST_KEYS = 20_000
MOST_BYTES = 32 << 20
NODE = "node binary, parent binary, depth bigint, length bigint, n_convs bigint, least bigint, first bigint, last bigint, ends boolean"


class Trie(NamedTuple):
    """``nodes``: (node, parent, depth, length, n_convs, conversation, parent's conversation, n_children, n_leaves, saved);
    ``ends``: (conversation, node) where each conversation ends. ``length`` is that of the node's last text,
    ``saved`` the characters that sharing the nodes of a subtree saves."""

    nodes: DataFrame
    ends: DataFrame


def path_digest(node: bytes, turn: bytes) -> bytes:
    """The digest of a path that is one turn longer."""
    return hashlib.md5(node + turn).digest()


def conversation_keys(turns: DataFrame, conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(id, key, node): each conversation's turn ids, and the digest of its whole path."""
    role, text = text_or_empty(F.col(f"`{role_col}`")), text_or_empty(F.col(f"`{text_col}`"))
    digest = F.unhex(F.substring(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")), 1, 2 * DIGEST))
    turn = F.concat(digest, F.unhex(F.lpad(F.hex(F.length(text)), 2 * LENGTH, "0")))
    placed = turns.select(F.col(f"`{id_col}`").alias("id"), F.struct(F.col(f"`{turn_col}`").alias("turn"), role.alias("role"), turn.alias("name")).alias("at"))
    without = conversations.select(F.col(f"`{id_col}`").alias("id"), F.lit(None).cast(placed.schema["at"].dataType).alias("at"))
    names = F.sort_array(F.collect_list("at"))["name"]
    empty = F.lit(b"")
    return (
        placed.union(without).where("id is not null").groupBy("id").agg(names.alias("names"))
        .select(
            "id",
            F.aggregate("names", empty, lambda path, name: F.concat(path, name)).alias("key"),
            F.aggregate("names", empty, lambda path, name: F.unhex(F.md5(F.concat(path, name)))).alias("node"),
        )
    )


def tree_nodes(tree: RadixTree) -> Iterator[tuple]:
    """Rows of NODE for every depth between turns; values of the tree are (conversations, smallest, place)."""
    items = list(tree.items())
    # Per tree node: conversations, smallest of them, first and last place.
    totals = [[0, None, None, None] for _ in items]
    for at in range(len(items) - 1, -1, -1):
        above, node = items[at]
        mine = totals[at]
        if node.value is not None:
            n, least, place = node.value
            _add(mine, [n, least, place, place])
        if above is not None:
            _add(totals[above], mine)
    # The digest of the path down to the last whole turn, its depth, and the bytes after it.
    reached: list[tuple[bytes, int, bytes]] = []
    for (above, node), total in zip(items, totals):
        path, depth, rest = reached[above] if above is not None else (b"", 0, b"")
        if above is None and total[0]:
            yield b"", None, 0, 0, *total, node.value is not None
        rest += node.path
        for begin in range(0, len(rest) - WIDTH + 1, WIDTH):
            name = rest[begin : begin + WIDTH]
            parent, path, depth = path, path_digest(path, name), depth + 1
            yield path, parent, depth, int.from_bytes(name[DIGEST:], "big"), *total, begin + WIDTH == len(rest) and node.value is not None
        reached.append((path, depth, rest[len(rest) // WIDTH * WIDTH :]))


def _add(total: list, more: list) -> None:
    if total[0] == 0:
        total[:] = more
    elif more[0]:
        total[:] = total[0] + more[0], min(total[1], more[1]), min(total[2], more[2]), max(total[3], more[3])


def _range_nodes(keys: DataFrame) -> DataFrame:
    """The nodes of trees over ranges of (key, n, least, place) rows in key order."""
    names = [field.split()[0] for field in NODE.split(", ")]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.bool_()]

    def rows(tree: RadixTree) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for row in tree_nodes(tree):
            found.append(row)
            if len(found) == 50_000:
                yield to_batch(found)
                found = []
        if found:
            yield to_batch(found)

    def to_batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*found), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, n, size = RadixTree(), 0, 0
        for batch in batches:
            for key, *value in zip(*[column.to_pylist() for column in batch.columns]):
                if n == MOST_KEYS or size > MOST_BYTES:
                    yield from rows(tree)
                    tree, n, size = RadixTree(), 0, 0
                tree.insert(key, tuple(value))
                n, size = n + 1, size + len(key)
        yield from rows(tree)

    return keys.mapInArrow(run, NODE)


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> Trie:
    """The trie of all conversations that have turns or stand in ``conversations``; without any it is empty."""
    spark = turns.sparkSession
    checkpoint_root(spark)
    listed = turns.select(id_col).limit(0) if conversations is None else conversations
    ends = conversation_keys(turns, listed, id_col, turn_col, role_col, text_col).checkpoint()
    distinct = ends.groupBy("node", "key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
    keys = (
        distinct.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "key")
        .sortWithinPartitions("key")
        .select("key", "n", "least", F.monotonically_increasing_id().alias("place"))
        .checkpoint()
    )
    merged = (
        _range_nodes(keys).groupBy("node", "parent", "depth", "length")
        .agg(F.sum("n_convs").alias("n_convs"), F.min("least").alias("least"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("ends").alias("ends"))
        .checkpoint()
    )
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = merged.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = counted.select("*", (F.col("n_children") == 0).cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("length")).alias("saving"))
    # In this order a node comes right before its subtree, which ends where its last key ends.
    summed = number_rows(own, ["first", "depth"], running={"leaves_upto": "leaf", "saved_upto": "saving"}).checkpoint()
    subtree_ends = summed.where("ends").select(F.col("first").alias("last"), F.col("leaves_upto").alias("leaves_end"), F.col("saved_upto").alias("saved_end"))
    parents = merged.select(F.col("node").alias("parent"), F.col("least").alias(f"parent_{id_col}"))
    nodes = summed.join(subtree_ends, "last").join(parents, "parent", "left").select(
        "node", "parent", "depth", "length", "n_convs", F.col("least").alias(id_col), f"parent_{id_col}", "n_children",
        (F.col("leaves_end") - F.col("leaves_upto") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_end") - F.col("saved_upto") + F.col("saving")).alias("saved"),
    )
    return Trie(nodes, ends.select(F.col("id").alias(id_col), "node"))

"""Sharding by a hierarchical weighted hash tree.

Shards are the leaves of a tree of regions and racks. A row descends it: at
each level every child makes a draw from the hash of the row's key and the
child's name, scaled by the weight below the child, and the smallest draw wins.
A child's draw depends on nothing but its own weight, so a change of weights
moves rows only between the changed subtrees and the rest; rows inside an
unchanged subtree stay where they are. Capacity is added as a new region, which
takes rows only into itself.

A missing key is a key like any other, repeated rows go to the same shard, an
empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import text_or_empty, uniform
from wordloom.operators.ordering import number_rows

# region -> rack -> shard number -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def regular_tree(shards: int, racks: int = 5, shards_per_rack: int = 4) -> Tree:
    """A tree of equal shards; a last region holds what fills no whole one."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region-{rack // racks}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, name: str, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, name: {f"{name}/rack": {shard: weight}}}


def _children(tree: Tree) -> dict[str, list[tuple[str, float]]]:
    """The named children of every inner node with the weight below them."""
    below: dict[str, list[tuple[str, float]]] = {"": []}
    for region, racks in tree.items():
        below[""].append((region, sum(sum(shards.values()) for shards in racks.values())))
        below[region] = [(rack, sum(shards.values())) for rack, shards in racks.items()]
        for rack, shards in racks.items():
            below[rack] = [(str(shard), weight) for shard, weight in shards.items()]
    return below


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard a key belongs to; only the children on its way make draws."""
    children = F.create_map(
        *[
            part
            for parent, nodes in _children(tree).items()
            for part in (
                F.lit(parent),
                F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in nodes]),
            )
        ]
    )

    def draw(child: Column) -> Column:
        exponential = -F.log(uniform(key, child["name"])) / child["weight"]
        return F.struct(exponential.alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.element_at(children, node), draw))["name"]
    return node.cast("int")


def assign(docs: DataFrame, tree: Tree, grown: Tree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's size, checksum, shard, slot in the shard, and shard in the grown tree.

    Slots number a shard's documents from 0 in the order of their keys; they
    come from a distributed numbering, so a shard may be larger than a task.
    """
    text = F.encode(text_or_empty(text_col), "UTF-8")
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    placed = docs.select(
        F.col(id_col),
        (F.octet_length(text_or_empty(text_col)) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        shard_of(key, grown).alias("grown_shard"),
    )
    numbered = number_rows(placed, ["shard", id_col, "text_crc32", "size"], name="place")
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return numbered.join(first, "shard").select(
        id_col, "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"), "grown_shard"
    )

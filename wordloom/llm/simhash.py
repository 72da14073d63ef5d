"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority over the hashes of the text's word
shingles. Documents link when their fingerprints differ in at most a given
number of bits, and linked documents form groups.

To find the links, fingerprints are cut into so few segments that one of them
differs by at most one bit between any two linked fingerprints. Each segment is
indexed once per position with that bit struck out, so both sides of a link
share a key. Fingerprints that share a key are compared in full. A key shared
by very many fingerprints is handled without comparing them pair by pair: two
fingerprints are close exactly if some 64-bit value lies within half the
distance of both, so its members are linked through such values.

Missing and empty texts have fingerprint zero and are linked like any other,
copies of a text share one fingerprint and one group, an empty table gives an
empty result, and columns besides the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.graph import connected_components
from wordloom.session import checkpoint_root

BITS = 64
HASH_SEED = 42
# Fingerprints sharing a key are compared pair by pair up to this many.
PAIRWISE_BUCKET = 32


def fingerprint_of(text: bytes, shingle: int) -> int:
    """The fingerprint of a UTF-8 text, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8", count=n)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(n, BITS)
    # Blocks of 255 rows are summed in bytes, which is several times faster.
    whole = n - n % 255
    counts = bits[whole:].sum(axis=0, dtype=np.int64)
    if whole:
        counts += bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n).view(">i8")[0])


def fingerprint(text: Column | str, shingle: int) -> Column:
    """The SimHash fingerprint of a text's word shingles."""

    @F.pandas_udf("bigint")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t or b"", shingle) for t in texts], dtype="int64")

    column = F.col(text) if isinstance(text, str) else text
    return compute(column.cast("binary"))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the segments; one of them differs by at most one bit."""
    n = max_distance // 2 + 1
    edges = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _around(radius: int) -> list[int]:
    """Every mask of at most ``radius`` bits."""
    return [_signed(sum(1 << b for b in bits)) for r in range(radius + 1) for bits in combinations(range(BITS), r)]


def close_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints ``f`` at most ``max_distance`` bits apart."""
    if not 0 < max_distance <= 3:
        raise ValueError("max_distance must be 1, 2 or 3")
    segments = [(((1 << width) - 1) << first, first, width) for first, width in _segments(max_distance)]
    struck = [(segment, 1 << bit, bit == first) for segment, first, width in segments for bit in range(first, first + width)]
    variants = F.array(
        *[
            F.struct(
                F.lit(i).cast("short").alias("variant"), F.lit(_signed(segment & ~bit)).alias("mask")
            )
            for i, (segment, bit, _) in enumerate(struck)
        ]
    )
    keyed = fingerprints.select("f", F.explode(variants).alias("x")).select(
        "f", "x.variant", F.xxhash64("x.variant", F.col("f").bitwiseAND(F.col("x.mask"))).alias("key")
    )
    sharing = keyed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1")
    following = Window.partitionBy("key").orderBy("f").rowsBetween(1, PAIRWISE_BUCKET)
    segment, bit, lowest = (
        F.get(F.array(*[F.lit(value) for value in values]), F.col("variant").cast("int"))
        for values in ([_signed(s) for s, _, _ in struck], [_signed(b) for _, b, _ in struck], [low for _, _, low in struck])
    )

    def linked(other: Column) -> Column:
        """Close, and under the one key of the segment that stands for this pair."""
        differs = F.col("f").bitwiseXOR(other)
        inside = differs.bitwiseAND(F.col("segment"))
        return (F.bit_count(differs) <= max_distance) & ((inside == F.col("bit")) | (F.col("lowest") & (inside == 0)))

    compared = (
        sharing.where(F.col("n") <= PAIRWISE_BUCKET)
        .withColumn("others", F.collect_list("f").over(following))
        .where(F.size("others") > 0)
        .withColumns({"segment": segment, "bit": bit, "lowest": lowest})
        .select("f", F.explode(F.filter("others", linked)).alias("g"))
        .select(F.col("f").alias("a"), F.col("g").alias("b"))
    )
    near, far = max_distance // 2, max_distance - max_distance // 2
    masks = F.array(*[F.lit(m) for m in _around(far)])
    around = (
        sharing.where(F.col("n") > PAIRWISE_BUCKET)
        .select("f")
        .distinct()
        .select("f", F.explode(masks).alias("m"))
        .select("f", F.col("f").bitwiseXOR(F.col("m")).alias("value"), (F.bit_count("m") <= near).alias("near"))
    )
    centre = around.where("near").groupBy("value").agg(F.min("f").alias("centre"), F.count(F.lit(1)).alias("n"))
    if near == far:
        centre = centre.where("n > 1")
    through = around.join(centre, "value").where("f <> centre").select(F.col("centre").alias("a"), F.col("f").alias("b"))
    return compared.union(through).distinct()


def near_copies(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id): a group is named by its smallest id."""
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle).alias("f")).checkpoint()
    distinct = prints.groupBy("f").agg(F.min("id").alias("first")).checkpoint()
    components = connected_components(close_pairs(distinct.select("f"), max_distance)).withColumnRenamed("node", "f")
    grouped = distinct.join(components, "f", "left").select(
        "f", "first", F.coalesce("component", "f").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("f", "component_id")
    return prints.join(named, "f").select(F.col("id").alias(id_col), F.col("f").alias("fingerprint"), "component_id")

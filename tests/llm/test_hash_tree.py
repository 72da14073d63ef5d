from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from wordloom.llm import hash_tree


def test_slots_sizes_and_growth(spark):
    texts = ["", None, "café", "x" * 5000, "same", "same"]
    rows = [(i, texts[i % len(texts)], -1) for i in range(3000)] + [(None, "no key", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    tree = hash_tree.regular_tree(10)
    got = hash_tree.assign(docs, tree, hash_tree.with_new_region(tree, "new")).collect()
    assert len(got) == len(rows)
    by_shard: dict = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r.slot)
        text = ("no key" if r.doc_id is None else texts[r.doc_id % len(texts)] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert r.grown_shard in (r.shard, 10)
    assert set(by_shard) == set(range(10))
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert 150 < sum(r.grown_shard == 10 for r in got) < 400


def test_weights_hold_and_moves_stay_in_changed_subtrees(spark):
    before = {"r1": {"a": {0: 1.0, 1: 1.0}, "b": {2: 1.0}}, "r2": {"c": {3: 3.0}}}
    after = {"r1": {"a": {0: 1.0, 1: 1.0}, "b": {2: 3.0}}, "r2": {"c": {3: 3.0}}}
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("k"))
    rows = keys.select(hash_tree.shard_of(F.col("k"), before).alias("x"), hash_tree.shard_of(F.col("k"), after).alias("y")).collect()
    share = Counter(r.x for r in rows)
    assert all(abs(share[s] / 20_000 - w / 6) < 0.02 for s, w in enumerate((1, 1, 1, 3)))
    # Only the weight of shard 2 grew: nothing moves between the leaves of rack a, or out of region r1.
    moved = Counter((r.x, r.y) for r in rows if r.x != r.y)
    assert not {(0, 1), (1, 0), (2, 0), (2, 1), (0, 3), (1, 3), (2, 3)} & set(moved)


def test_empty_table(spark):
    tree = hash_tree.regular_tree(3)
    assert hash_tree.assign(spark.createDataFrame([], "doc_id long, text string"), tree, tree).count() == 0

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from wordloom.llm import prefix_trie
from wordloom.llm.radix_tree import RadixTree


def test_radix_tree_keeps_every_key_through_all_layouts():
    rng = random.Random(1)
    keys = {bytes(rng.choices(range(256), k=rng.randrange(0, 4))) for _ in range(3000)} | {b"", b"a" * 5000, b"a" * 4999 + b"b"}
    keys |= {b"some" + bytes([label]) for label in range(30)}
    tree = RadixTree()
    for key in rng.sample(sorted(keys), len(keys)):
        tree.insert(key, key)
    paths, layouts = [], set()
    for above, node in tree.items():
        paths.append((paths[above] if above is not None else b"") + node.path)
        layouts.add(node.layout)
    found = [node.value for _, node in tree.items()]
    assert {value for value in found if value is not None} == keys
    assert all(value in (None, path) for value, path in zip(found, paths))
    assert layouts == {4, 16, 48, 256}


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(convs), len(path), parent, len(convs), len(children), len(leaves), saved))
    return rows


@pytest.mark.parametrize("most_keys", [2, 20_000])
def test_trie_equals_comparing_all_prefixes(spark, monkeypatch, most_keys):
    monkeypatch.setattr(prefix_trie, "MOST_KEYS", most_keys)
    rng = random.Random(most_keys)
    # Made-up turns; a few texts make many conversations share their beginnings.
    turns = [(role, text) for role in ("user", "assistant") for text in ("", "yes", "no 😀", "x" * 3000)]
    conversations = {i: [turns[min(int(rng.expovariate(0.9)), 7)] for _ in range(rng.randrange(0, 7))] for i in range(-5, 150)}
    conversations |= {i: [turns[0], turns[1]] for i in range(200, 280)}
    rows = [(c, t, role or None, text or None, 1, 2) for c, said in conversations.items() for t, (role, text) in enumerate(said)]
    table = spark.createDataFrame(rows + [(None, 0, "user", "lost", 1, 2)], "conv_id long, turn long, role string, text string, key int, node int")
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = prefix_trie.build_trie(table, listed)
    got = trie.nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved").collect()
    assert {tuple(r) for r in got} == plain_trie(conversations)
    assert len(got) == len(plain_trie(conversations))
    ends = trie.ends.join(trie.nodes, "node").select(trie.ends.conv_id, "depth").collect()
    assert {r.conv_id: r.depth for r in ends} == {c: len(said) for c, said in conversations.items()}


def test_no_conversations(spark):
    trie = prefix_trie.build_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0

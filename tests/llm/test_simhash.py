from __future__ import annotations

import random

import xxhash

from wordloom.llm import graph, simhash


def plain_fingerprint(text: str, k: int) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(numbers: list[int], distance: int) -> list[int]:
    """Smallest index reachable from each number, by comparing all pairs."""
    group = list(range(len(numbers)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(numbers):
        for j in range(i):
            if bin(a ^ numbers[j]).count("1") <= distance:
                x, y = root(i), root(j)
                group[max(x, y)] = min(x, y)
    return [root(i) for i in range(len(numbers))]


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("red blue green one two three four".split(), k=rng.randrange(0, 12))) for _ in range(150)]
    texts += ["One word", "solo", "", " \n ", "x " * 40_000, texts[0], texts[0].upper()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(len(texts), None, 0)], "doc_id long, text string, f int")
    got = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    prints = [plain_fingerprint(t, 3) for t in [*texts, ""]]
    assert [got[i].fingerprint & (1 << 64) - 1 for i in range(len(prints))] == prints
    assert [got[i].component_id for i in range(len(prints))] == groups(prints, 2)


def test_dense_groups_lose_no_link(spark, monkeypatch):
    # Many fingerprints within a few bits of one value share every key.
    monkeypatch.setattr(simhash, "PAIRWISE_BUCKET", 3)
    rng = random.Random(5)
    numbers = {rng.getrandbits(64) for _ in range(30)}
    for centre in [rng.getrandbits(64) for _ in range(3)]:
        for _ in range(60):
            x = centre
            for b in rng.sample(range(64), rng.randrange(0, 4)):
                x ^= 1 << b
            numbers.add(x)
    numbers = sorted(numbers, key=signed)
    frame = spark.createDataFrame([(signed(x),) for x in numbers], "f long")
    for distance in (1, 2, 3):
        edges = simhash.close_pairs(frame, distance)
        for r in edges.collect():
            assert bin((r.a ^ r.b) & (1 << 64) - 1).count("1") <= distance
        found = {r.node: r.component for r in graph.connected_components(edges).collect()}
        expected = groups(numbers, distance)
        assert [found.get(signed(x), signed(x)) for x in numbers] == [signed(numbers[g]) for g in expected]


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_empty_table(spark):
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0

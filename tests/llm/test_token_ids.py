from __future__ import annotations

import os
import random
import sys
import tracemalloc
import unicodedata

import numpy as np
from tokenizers import Tokenizer

from wordloom.llm import id_store, trie_bpe

# Made-up fragments that stress word borders, blanks, accents and special tokens.
PARTS = [
    "a", "b", "the", "ing", " ", "  ", "\n", "\t", "\r\n", "'s", "'ll", "é", "ß", "Σ", "中文", "\xa0", " ", "\x1c", "\x85",
    "<|endoftext|>", "<|", "😀", "1", "½", "́", "!!!", "﻿", "ID",
]


def odd_texts() -> list[str]:
    rng = random.Random(2)
    made = ["".join(rng.choices(PARTS, k=rng.randrange(0, 40))) for _ in range(1500)]
    return [*made, "", "a" * 3000, " " * 3000, "word " * 20_000]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_trie_encoding_equals_the_library_and_decodes_back(spark):
    path = vocabulary("byte_bpe_50k.json")
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(-1, None, "x")], "doc_id long, text string, token_ids string")
    encoded = trie_bpe.encode(docs, path)
    rows = {r.doc_id: r for r in encoded.withColumn("back", trie_bpe.decode("token_ids", path, encoded)).collect()}
    library = Tokenizer.from_file(path)
    assert rows[-1].token_ids == b"" and rows[-1].back == ""
    for i, (text, expected) in enumerate(zip(texts, library.encode_batch(texts, add_special_tokens=False))):
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == expected.ids, repr(text[:50])
        assert rows[i].back == library.decode(expected.ids, skip_special_tokens=False)
    assert trie_bpe.encode(docs.limit(0), path).count() == 0


def test_very_long_words_need_memory_in_proportion():
    rng = random.Random(3)
    # Made-up words of random letters, as encoded files and gene sequences have them.
    short, long = ("".join(rng.choices("acgtACGT", k=n)) for n in (5_000, 1_000_000))
    path = vocabulary("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = trie_bpe.TrieEncoder(file.read())
    expected = Tokenizer.from_file(path).encode(short, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([short])[0], "<u4").tolist() == expected
    tracemalloc.start()
    ids = encoder.encode([long, long[:-1] + "x"])[0]
    assert tracemalloc.get_traced_memory()[1] < 300 * len(long)
    tracemalloc.stop()
    assert trie_bpe.decode_ids(ids, encoder.spelled) == long


def test_small_cache_changes_nothing(monkeypatch):
    monkeypatch.setattr(trie_bpe, "KNOWN_WORDS", 10)
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = trie_bpe.TrieEncoder(file.read())
    texts = odd_texts()[:300]
    assert encoder.encode(texts) == [encoder.encode([t])[0] for t in texts]


def test_stored_ids_equal_the_library(spark, scratch):
    path = vocabulary("word_bpe_49k.json")
    texts = odd_texts()
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, "a second text under one key"), (None, None)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = id_store.write_ids(docs, path, scratch, end_id=2)
    got = id_store.read_documents_ids(shards, docs.union(spark.createDataFrame([(10**9, "unknown")], docs.schema))).collect()
    assert len(got) == len(rows)
    library = Tokenizer.from_file(path)
    ordered = sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or ""))
    start = 0
    for row, (key, _), expected in zip(
        sorted(got, key=lambda r: r.start), ordered, library.encode_batch([t or "" for _, t in ordered], add_special_tokens=False)
    ):
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert (row.doc_id, row.start, ids) == (key, start, [*expected.ids, 2])
        start += len(ids)
    empty = docs.limit(0)
    assert id_store.read_documents_ids(id_store.write_ids(empty, path, scratch, end_id=2), empty).count() == 0


def test_a_shared_key_fills_several_shards_and_is_found_whole(spark, scratch):
    texts = [f"{i % 997} word {i}" for i in range(3000)]
    docs = spark.createDataFrame([(7 if i % 3 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    shards = id_store.write_ids(docs, vocabulary("word_bpe_49k.json"), scratch, end_id=2)
    assert shards.where("first_key <= 7 and last_key >= 7").count() > 2
    wanted = spark.createDataFrame([(7,), (9,), (10,)], "doc_id long")
    found = id_store.read_documents_ids(shards, wanted)
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    rows = found.collect()
    assert len(rows) == 2001 and {r.doc_id for r in rows} == {7, 9}
    every = {r.start: r.token_ids for r in id_store.read_documents_ids(shards, docs).collect()}
    assert len(every) == 3000 and all(every[r.start] == r.token_ids for r in rows)


def test_marks_after_letters_that_normalizing_takes_apart():
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    letters = [chr(i) for i in range(sys.maxunicode + 1) if chr(i).isalpha() and unicodedata.normalize("NFC", chr(i)).lower() != chr(i)]
    words = ["SİTESİ", "लड़", "ਸ਼", "שׁ", *letters]
    texts = [f"{word}{mark}" for word in words for mark in id_store.MARKS]
    found = id_store.WordCachingTokenizer(content).encode(texts)
    expected = Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(code, "<u2").tolist() for code in found] == [e.ids for e in expected]


def test_perfect_hash_numbers_keys_without_gaps_and_knows_strangers():
    keys = np.unique(np.random.default_rng(0).integers(-(2**62), 2**62, 50_000))
    assert sorted(id_store.PerfectHash.build(keys)(keys).tolist()) == list(range(len(keys)))
    index = id_store.ShardIndex.from_bytes(id_store.ShardIndex.build(keys, np.ones(len(keys), int)).to_bytes())
    first, count = index.find(keys)
    assert first.tolist() == list(range(len(keys))) and set(count.tolist()) == {1}
    assert index.find(keys[:2000] + 1)[1].sum() <= 1


def test_decoding_in_the_same_pass_takes_no_second_worker(spark):
    path = vocabulary("byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["", "two words", None, *odd_texts()[:300]])], "doc_id long, text string")
    both = trie_bpe.encode(docs, path, decoded=True)
    apart = trie_bpe.encode(docs, path)
    apart = apart.withColumn("decoded", trie_bpe.decode("token_ids", path, apart))
    assert both.orderBy("doc_id").collect() == apart.orderBy("doc_id").collect()
    assert "ArrowEvalPython" not in both._jdf.queryExecution().toString()

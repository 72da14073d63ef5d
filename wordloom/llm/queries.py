"""Ready-made queries of the corpus operators: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import (
    hash_tree, id_store, importance, log_bilinear, main_text, mixing, neighbours, quality_ledger, repeated_passages, simhash, trie_bpe,
)
from wordloom.llm.columns import words
from wordloom.session import work_path


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The table of documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = quality_ledger.build_ledger(read_documents(spark, root))
    base_failed = ~quality_ledger.passes("base")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & quality_ledger.passes()).alias("kept"),
        "failed_rules", "n_lines", "n_capitals", "n_insults",
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of sources weighted 1, 2, 3 in turn takes."""
    mixed = mixing.mix(read_documents(spark, root))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in 40 shards, and its shard once there is one more."""
    tree = hash_tree.regular_tree(40)
    placed = hash_tree.assign(read_documents(spark, root), tree, hash_tree.with_new_region(tree, "added"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to indexed shard files and describe what they hold."""
    docs = read_documents(spark, root)
    shards = id_store.write_ids(docs, vocabulary("word_bpe_49k.json"), work_path(spark, "token-ids"), end_id=2)
    stored = id_store.read_documents_ids(shards, docs)
    return stored.select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and group of every document: 3-word shingles, at most 2 bits apart."""
    found = simhash.near_copies(read_documents(spark, root), shingle=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    return trie_bpe.encode(read_documents(spark, root), vocabulary("byte_bpe_50k.json"), decoded=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages of 35 or more words found elsewhere."""
    cleaned = repeated_passages.remove_repeated_passages(read_documents(spark, root), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words("text"), " "), 256).alias("kept_sha256"))


def wanted_labels(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, wanted): labelled documents of good quality that are not toxic are wanted."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("wanted"))


def importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """Which documents importance resampling keeps, with their log weights."""
    docs = read_documents(spark, root)
    return importance.resample(docs, importance.fit(docs, wanted_labels(spark, root)))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    found = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    texts = main_text.extract_main_text(pages, main_text.train(spark))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each text is under a language model of the six sevenths of documents that it learns from."""
    docs = read_documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model, counts = log_bilinear.fit(docs.where(~held_out))
    return log_bilinear.score(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )

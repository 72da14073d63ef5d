"""Token ids in binary shard files with constant-time access by document key.

A shard is two files: ``.ids`` holds nothing but the ids of its documents, one
after the other in key order, and ``.index`` says where each document lies. The
index is a minimal perfect hash of the shard's distinct keys: keys are thrown
into a bit array, those that land alone keep their place, and the others go on
to the next, smaller array. Counting the bits before a key's place numbers the
keys without gaps, and under that number the index holds the key's fingerprint,
by which unknown keys are told apart, and its rows.

Shards are ranges of keys. A task writes its files under names of its own and
reports them when done, so a repeated or lost attempt leaves no trace in the
result. Missing texts are empty documents; a missing key is stored as the
smallest 64-bit number; rows with equal keys are all kept, under one index
entry; an empty table gives no shards; other columns are ignored.
"""

from __future__ import annotations

import io
import re
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MISSING_KEY = -(1 << 63)
# Bits per key in each array; more make fewer arrays and a larger index.
BITS_PER_KEY = 2.0
MARKS = (".", ",", ";", ":", "!", "?")
KNOWN_WORDS = 1_000_000
LONGEST_KNOWN = 64
# Ids read from a shard's file at once.
IDS_AT_ONCE = 1 << 21
TEXTS_AT_ONCE = 1_000
SHARDS = "shard bigint, n_docs bigint, n_ids bigint, first_key bigint, last_key bigint, path string"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit keys (the finalizer of splitmix64)."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(seed + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1."""

    def __init__(self, sizes: np.ndarray, taken: np.ndarray) -> None:
        self.sizes, self.taken = sizes, taken
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.unpackbits(taken)[: self.starts[-1]], dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, arrays, left = [], [], keys
        while len(left):
            size = int(len(left) * BITS_PER_KEY) + 1
            place = (_mix(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            arrays.append(alone)
            left = left[~alone[place]]
        return cls(np.array(sizes, dtype=np.int64), np.packbits(np.concatenate(arrays)) if arrays else np.zeros(0, np.uint8))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or that of another key, for unknown ones."""
        number = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            place = (_mix(keys[open_], level) % np.uint64(size)).astype(np.int64) + self.starts[level]
            here = (self.taken[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
            number[open_[here]] = self.before[place[here]]
            open_ = open_[~here]
        return number


class ShardIndex:
    """Where the documents of one shard lie in its ids."""

    def __init__(self, hashed: PerfectHash, fingerprints: np.ndarray, first: np.ndarray, count: np.ndarray, offsets: np.ndarray) -> None:
        self.hashed, self.fingerprints, self.first, self.count, self.offsets = hashed, fingerprints, first, count, offsets

    @classmethod
    def build(cls, keys: np.ndarray, lengths: np.ndarray) -> ShardIndex:
        """From the sorted keys of the documents and their numbers of ids."""
        distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
        hashed = PerfectHash.build(distinct)
        order = np.argsort(hashed(distinct))
        return cls(
            hashed,
            (_mix(distinct[order], -1 & 0xFFFF) >> np.uint64(32)).astype(np.uint32),
            first[order].astype(np.int64),
            count[order].astype(np.int64),
            np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64),
        )

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(
            out, sizes=self.hashed.sizes, taken=self.hashed.taken, fingerprints=self.fingerprints,
            first=self.first, count=self.count, offsets=self.offsets,
        )
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> ShardIndex:
        with np.load(io.BytesIO(data), allow_pickle=False) as f:
            return cls(PerfectHash(f["sizes"], f["taken"]), f["fingerprints"], f["first"], f["count"], f["offsets"])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; unknown keys have none."""
        if not len(self.fingerprints):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        number = self.hashed(keys)
        known = (number >= 0) & (self.fingerprints[number] == (_mix(keys, -1 & 0xFFFF) >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.first[number], 0), np.where(known, self.count[number], 0)


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    local = re.sub(r"^file:/+", "/", path)
    return (pyarrow.fs.LocalFileSystem(), local) if "://" not in local else pyarrow.fs.FileSystem.from_uri(local)


def _write(path: str, data: bytes) -> None:
    fs, name = _file_system(path)
    fs.create_dir(name.rpartition("/")[0], recursive=True)
    with fs.open_output_stream(name) as out:
        out.write(data)


def _read(path: str) -> bytes:
    fs, name = _file_system(path)
    with fs.open_input_file(name) as file:
        return file.read()


def _ends_in_letter(word: str) -> bool:
    """Whether a word of letters still ends in one once the tokenizer has normalized it.

    Some letters become a letter and a combining sign, which joins the mark after it.
    """
    return word.isascii() or unicodedata.normalize("NFC", word).lower()[-1:].isalpha()


class WordCachingTokenizer:
    """The tokenizers library for texts cut at spaces, each distinct piece encoded once.

    Only for tokenizers that ignore white space, so that a piece's ids do not
    depend on its neighbours.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        for start in range(0, len(words), 10_000):
            part = words[start : start + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, dtype=self.dtype).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.known
        new = {piece for piece in set().union(*cut) if piece not in known}
        # A word and the mark after it are encoded apart, so words with and without marks share their ids.
        marked = {piece for piece in new if piece[-1:] in MARKS and piece[:-1].isalpha() and _ends_in_letter(piece[:-1])}
        self._learn([word for word in {*(new - marked), *(piece[:-1] for piece in marked), *MARKS} if word not in known])
        known.update((piece, known[piece[:-1]] + known[piece[-1]]) for piece in marked)
        codes = [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
        for piece in new:
            if len(piece) > LONGEST_KNOWN:
                del known[piece]
        if len(known) > KNOWN_WORDS:
            known.clear()
        return codes


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> WordCachingTokenizer:
    """One tokenizer per worker process and vocabulary."""
    return WordCachingTokenizer(vocabulary)


def write_ids(
    docs: DataFrame, vocabulary_path: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts into shard files under ``folder``; returns the list of shards.

    Every document ends with ``end_id``. The shards, in key order, are the
    ranges into which Spark sorts the table.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    keyed = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(MISSING_KEY)).alias("key"), F.col(text_col).alias("text"))
    # Ranges are cut by the beginning of texts too, so documents that share a key can fill several shards.
    ranges = [F.col("key"), F.left(F.col("text"), F.lit(100))]
    ordered = keyed.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *ranges).sortWithinPartitions("key", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = _tokenizer(vocabulary.value)
        end = np.array([end_id], dtype=tokenizer.dtype).tobytes()
        path = f"{folder}/shard-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        keys, lengths = [], []
        fs, name = _file_system(path)
        fs.create_dir(name.rpartition("/")[0], recursive=True)
        out = None
        for batch in batches:
            if batch.num_rows:
                out = out or fs.open_output_stream(f"{name}.ids")
                keys.append(batch.column(0).to_numpy())
                texts = batch.column(1)
                for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    codes = tokenizer.encode([t or "" for t in texts.slice(start, TEXTS_AT_ONCE).to_pylist()])
                    lengths += [len(code) // tokenizer.dtype.itemsize + 1 for code in codes]
                    out.write(end.join([*codes, b""]))
        if out:
            out.close()
            key = np.concatenate(keys)
            _write(f"{path}.index", ShardIndex.build(key, np.array(lengths)).to_bytes())
            row = [TaskContext.get().partitionId(), len(key), sum(lengths), int(key[0]), int(key[-1]), f"{path}.{tokenizer.dtype.itemsize}"]
            yield pa.RecordBatch.from_pylist([dict(zip(("shard", "n_docs", "n_ids", "first_key", "last_key", "path"), row))])

    # Writing happens once; what follows reads the list of files.
    return ordered.mapInArrow(run, SHARDS).checkpoint()


def _runs(begin: np.ndarray, end: np.ndarray) -> Iterator[slice]:
    """Documents that follow each other in a shard, at most IDS_AT_ONCE ids of them together unless one has more."""
    first = 0
    for at in range(1, len(begin) + 1):
        if at == len(begin) or begin[at] != end[at - 1] or end[at] - begin[first] > IDS_AT_ONCE:
            yield slice(first, at)
            first = at


def read_documents_ids(shards: DataFrame, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, start, token_ids) of the stored documents with the given keys.

    ``start`` counts the ids of all documents before this one. A key's shards
    are found by binary search over their first and last keys, its documents in
    the shard's index, and only their ids are read from the shard's file.
    """
    # One short row per shard, whatever the number of documents.
    listed = shards.orderBy("shard").collect()
    first_keys, last_keys = (np.array([row[name] for row in listed], np.int64) for name in ("first_key", "last_key"))
    starts = np.cumsum([0, *(row["n_ids"] for row in listed)])
    paths = [row["path"] for row in listed]

    @F.pandas_udf("array<int>")
    def shards_of(key: pd.Series) -> pd.Series:
        begin, end = np.searchsorted(last_keys, key, "left"), np.searchsorted(first_keys, key, "right")
        return pd.Series([np.arange(a, b, dtype=np.int32) for a, b in zip(begin, end)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, index, file, width = -1, None, None, 0
        for batch in batches:
            numbers, wanted = (column.to_numpy() for column in batch.columns)
            for number in np.unique(numbers):
                if number != opened:
                    base, _, size = paths[number].rpartition(".")
                    index, width = ShardIndex.from_bytes(_read(f"{base}.index")), int(size)
                    fs, name = _file_system(f"{base}.ids")
                    file, opened = fs.open_input_file(name), number
                found = wanted[numbers == number]
                first, count = index.find(found)
                doc = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                key, begin, end = np.repeat(found, count), index.offsets[doc], index.offsets[doc + 1]
                for part in _runs(begin, end):
                    low, high = int(begin[part][0]), int(end[part][-1])
                    ids = np.frombuffer(file.read_at((high - low) * width, low * width), f"<u{width}").astype("<u4")
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([None if k == MISSING_KEY else k for k in key[part].tolist()], pa.int64()),
                            pa.array(starts[number] + begin[part]),
                            pa.array([ids[a - low : b - low].tobytes() for a, b in zip(begin[part], end[part])], pa.binary()),
                        ],
                        names=[id_col, "start", "token_ids"],
                    )

    wanted = keys.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(MISSING_KEY)).alias("key")).distinct()
    # A stated number of tasks, since keys are small and the ids that they lead to are not.
    placed = (
        wanted.select(F.explode(shards_of("key")).alias("shard"), "key")
        .repartition(max(1, len(paths)), "shard")
        .sortWithinPartitions("shard", "key")
    )
    return placed.mapInArrow(run, f"`{id_col}` bigint, start bigint, token_ids binary")

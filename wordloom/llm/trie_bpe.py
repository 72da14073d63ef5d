"""Byte-pair encoding of whole texts through a trie of their words, and decoding.

The last token of a prefix decides how the prefix is encoded: it is the one
vocabulary entry that ends the prefix and that merging would leave next to the
last token of what stands before it. So one token per trie node suffices, and a
prefix shared by many words is worked out once. Words are visited in sorted
order, which is the trie's depth-first order, with the states of the current
path on a stack; encodings of known words are kept up to a fixed number.

Missing and empty texts have no tokens, repeated rows are encoded each, an
empty table gives an empty result, and columns besides the id and the text are
ignored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level tokenizers cut a text before merging; blanks in the sense of Unicode.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
AT_SPACE = regex.compile(r" (?=\P{White_Space})").split
BLANK_AFTER_SPACE = re.compile(r" (?=\s)").search
TEXTS_AT_ONCE = 200
MARKS = (".", ",", ";", ":", "!", "?")
KNOWN_WORDS = 200_000
LONGEST_KNOWN = 64
NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in the vocabulary file: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _spelling(model: dict) -> list[bytes]:
    """The bytes of every token by id."""
    letters = _byte_letters()
    special = {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    spelled = {i: bytes(letters[c] for c in t) for t, i in model["model"]["vocab"].items() if i not in special} | special
    return [spelled.get(i, b"") for i in range(1 + max(spelled))]


def decode_ids(ids: bytes, spelled: list[bytes]) -> str:
    """The text of little-endian 32-bit ids; bytes that are not UTF-8 become replacement characters."""
    return b"".join(map(spelled.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _shared_prefix(a: bytes, b: bytes) -> int:
    """How many bytes two words begin with in common, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TrieEncoder:
    """Encodes texts as the vocabulary file of a byte-level tokenizer says."""

    def __init__(self, vocabulary: str) -> None:
        model = json.loads(vocabulary)
        vocab = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.spelled = _spelling(model)
        self.ids = {self.spelled[i]: i for t, i in vocab.items() if t not in self.special}
        self.longest = max(map(len, self.ids))
        self.codes = [i.to_bytes(4, "little") for i in range(len(self.spelled))]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.rank.setdefault((a, b), rank)
            self.parts.setdefault(whole, (rank, a, b))
        self.beside: dict[int, bool] = {}
        reachable = self._reachable()
        self.ids = {t: i for t, i in self.ids.items() if i in reachable}
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.passing: set[str] = set()
        special = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.cut_special = regex.compile(f"({special})").split if special else None
        self.cut = regex.compile(WORD_PATTERN).findall

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at a token's left (1) or right (2) edge while it is being merged, and until which merge."""
        edge, parts = [(token, NEVER)], self.parts
        while token in parts:
            until, token = parts[token][0], parts[token][side]
            edge.append((token, until))
        return edge

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The ids of each word as little-endian 32-bit numbers, by one walk over their trie.

        A prefix keeps its last token only; a whole word's tokens are read back
        from its end, so memory grows with the longest word, not its square.
        """
        found: dict[bytes, bytes] = {}
        token_of, beside, longest = self.ids.get, self.beside, self.longest
        spelled, code_of = self.spelled, self.codes
        path, last = b"", [-1]
        for word in sorted(words):
            shared = len(path) if word.startswith(path) else _shared_prefix(path, word)
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - 1 - longest), -1):
                    token = token_of(word[start:end])
                    if token is None:
                        continue
                    before = last[start]
                    if before < 0:
                        break
                    apart = beside.get(before << 32 | token)
                    if apart or apart is None and self.stay_apart(before, token):
                        break
                last.append(token)
            path = word
            codes, end = [], len(word)
            while end:
                token = last[end]
                codes.append(code_of[token])
                end -= len(spelled[token])
            codes.reverse()
            found[word] = b"".join(codes)
        return found

    def _joins(self, a: int, b: int, into: float) -> bool:
        """Whether no merge ranked below ``into`` crosses the border between neighbours.

        A merge across the border happens if both edges are still there by
        then; of equal merges the left one goes first.
        """
        rank, left_edge = self.rank.get, self._edge(b, 1)
        return not any(
            (r := rank((x, y), NEVER)) < into and r < until_x and r <= until_y
            for x, until_x in self._edge(a, 2)
            for y, until_y in left_edge
        )

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether merging leaves the border between neighbours ``a`` and ``b``."""
        if len(self.beside) >= KNOWN_WORDS:
            self.beside.clear()
        found = self.beside[a << 32 | b] = self._joins(a, b, NEVER)
        return found

    def _reachable(self) -> set[int]:
        """Tokens that merging makes from their own bytes, by the order of merges."""
        made = {i for t, i in self.ids.items() if len(t) == 1}
        for (a, b), rank in self.rank.items():
            if a in made and b in made and self._joins(a, b, rank):
                made.add(self.ids[self.spelled[a] + self.spelled[b]])
        return made

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        codes: list[bytes] = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            cut = [self._parts(t) for t in texts[start : start + TEXTS_AT_ONCE]]
            self._learn(cut)
            word, known = self.words.__getitem__, self.known.__getitem__
            for parts in cut:
                code = []
                for special, first, others in parts:
                    if special:
                        code.append(self.codes[self.special[special]])
                    code += map(word, first)
                    code += map(known, others)
                codes.append(b"".join(code))
            self._forget()
        return codes

    def _parts(self, text: str) -> list[tuple[str, list[str], list[str]]]:
        """The text cut at special tokens, each part as (token before it, words of its first chunk, other chunks).

        A space before anything but another blank always starts a word, so
        what stands between two such spaces is encoded as a whole.
        """
        pieces = self.cut_special(text) if self.cut_special and "<" in text else [text]
        parts = []
        for i in range(0, len(pieces), 2):
            piece = pieces[i]
            first, *others = AT_SPACE(piece) if BLANK_AFTER_SPACE(piece) else piece.split(" ")
            parts.append((pieces[i - 1] if i else "", self.cut(first), others))
        return parts

    def _learn(self, texts: list[list[tuple[str, list[str], list[str]]]]) -> None:
        """Work out all new words of the texts in one walk."""
        new: set[str] = set()
        others: set[str] = set()
        for parts in texts:
            for _, first, chunks in parts:
                others.update(first)
                new.update(chunks)
        new = {chunk for chunk in new if chunk not in self.known}
        # Most chunks are a word, or a word and a mark; those share the word's ids.
        plain = {chunk for chunk in new if chunk.isalpha()}
        marked = {chunk for chunk in new if chunk[-1:] in MARKS and chunk[:-1].isalpha()}
        plain.update(core for chunk in marked if (core := chunk[:-1]) not in self.known)
        pieces = {chunk: self.cut(" " + chunk) for chunk in new - plain - marked}
        others.update(MARKS, *pieces.values())
        others = {word for word in others if word not in self.words}
        found = self.encode_words({*(f" {word}".encode() for word in plain), *(word.encode() for word in others)})
        self.words.update((word, found[word.encode()]) for word in others)
        self.known.update((word, found[f" {word}".encode()]) for word in plain)
        word, known = self.words.__getitem__, self.known
        known.update((chunk, known[chunk[:-1]] + word(chunk[-1])) for chunk in marked)
        known.update((chunk, b"".join(map(word, cut))) for chunk, cut in pieces.items())
        self.passing.update(chunk for chunk in pieces if "\n" in chunk)
        self.passing.update(chunk for chunk in new if len(chunk) > LONGEST_KNOWN)

    def _forget(self) -> None:
        """Keep what is known within fixed bounds."""
        for chunk in self.passing:
            self.known.pop(chunk, None)
        self.passing.clear()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> TrieEncoder:
    """One encoder per worker process and vocabulary."""
    return TrieEncoder(vocabulary)


def encode(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """(id, token_ids): the ids as little-endian 32-bit numbers; with ``decoded``, also the text that they stand for.

    Decoding in the same pass saves the workers, and the copies of all ids, that
    ``decode`` needs beside those of the encoder.

    ``vocabulary_path`` names a byte-level tokenizer's JSON file on the
    driver; its content, of fixed size, travels with the tasks.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                codes = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                columns = {id_col: part.column(0), "token_ids": pa.array(codes, pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array([decode_ids(c, encoder.spelled) for c in codes], pa.string())
                yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])

    kept = docs.select(id_col, text_col)
    schema = f"`{id_col}` {kept.schema[id_col].dataType.simpleString()}, token_ids binary"
    return kept.mapInArrow(run, f"{schema}, decoded string" if decoded else schema)


def decode(token_ids: Column | str, vocabulary_path: str, docs: DataFrame) -> Column:
    """The text that a column of token ids stands for."""
    with open(vocabulary_path, encoding="utf-8") as file:
        spelled = docs.sparkSession.sparkContext.broadcast(_spelling(json.load(file)))

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([decode_ids(i or b"", spelled.value) for i in ids], dtype=object)

    return run(token_ids)

"""Removing passages that occur more than once in a corpus.

A window is a fixed number of consecutive words of one document. Windows are
the edges of a de Bruijn graph over the corpus; an edge that occurs more than
once is a repeated passage, and edges that follow each other in a document and
occur equally often form a path of the graph without branches. Such paths, with
their place in their source, are what is found; every word on one is removed.

Most windows are never sent anywhere. A shorter window inside each one, chosen
by the smallest hash, must repeat if the window does; only windows whose chosen
part repeats become edges. Edges are matched by 96 bits of hash, of which 32
come from an independent function. Texts that are equal as a whole are settled
by their digest and enter the graph once.

Missing texts have no words, repeated rows count as copies, an empty table gives
an empty result, and columns besides the id and the text are ignored. Words are
cut at ASCII blanks and compared unchanged. Rows are told apart by their id and
text together, so ids may be missing or shared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from wordloom.llm.columns import row_key, text_or_empty
from wordloom.llm.word_hashes import window_hashes, word_hashes
from wordloom.session import checkpoint_root

# Words of the part that stands for a window; at most the window's width.
PART = 12
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
ROWS_AT_ONCE = 200
ROW = ["row", "row_check"]


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours, by doubling."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def _chosen_parts(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The chosen part of every window, and the parts chosen by any window, one per place."""
    part = min(PART, window)
    parts = window_hashes(hashes, part)
    parts = parts ^ (parts >> np.uint64(29))
    width = window - part + 1
    chosen = _sliding(parts, width, np.minimum)
    padding = np.zeros(width - 1, np.uint64)
    places = parts == _sliding(np.concatenate([padding, chosen, padding]), width, np.maximum)
    return chosen, parts[places]


def _parts(texts: DataFrame, window: int) -> DataFrame:
    """(part, row, row_check, n): the parts chosen in each document and in how many places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                parts, counts, owners = [], [], []
                for i, text in enumerate(rows.column(2).field("text").to_pylist()):
                    words = text.split()
                    if len(words) >= window:
                        part, n = np.unique(_chosen_parts(word_hashes(words), window)[1], return_counts=True)
                        parts.append(part.view(np.int64))
                        counts.append(n)
                        owners.append(np.full(len(part), i))
                if parts:
                    owner = pa.array(np.concatenate(owners))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.concatenate(parts)), rows.column(0).take(owner), rows.column(1).take(owner),
                            pa.array(np.concatenate(counts).astype(np.int64)),
                        ],
                        names=["part", *ROW, "n"],
                    )

    return texts.mapInArrow(run, "part bigint, row bigint, row_check int, n bigint")


def _edges(texts: DataFrame, window: int) -> DataFrame:
    """(edge, check, row, row_check, at) for the windows whose chosen part is among the row's ``parts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                edges, checks, places, owners = [], [], [], []
                lists = rows.column(3)
                for i, text in enumerate(rows.column(2).field("text").to_pylist()):
                    hashes = word_hashes(text.split())
                    repeated = lists[i].values.to_numpy(zero_copy_only=False).view(np.uint64)
                    place = np.nonzero(np.isin(_chosen_parts(hashes, window)[0], repeated))[0]
                    edges.append(window_hashes(hashes, window)[place].view(np.int64))
                    checks.append((window_hashes(hashes, window, which=1)[place] >> np.uint64(32)).astype(np.uint32).view(np.int32))
                    places.append(place.astype(np.int32))
                    owners.append(np.full(len(place), i))
                owner = pa.array(np.concatenate(owners))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(edges)), pa.array(np.concatenate(checks)),
                        rows.column(0).take(owner), rows.column(1).take(owner), pa.array(np.concatenate(places)),
                    ],
                    names=["edge", "check", *ROW, "at"],
                )

    return texts.mapInArrow(run, "edge bigint, check int, row bigint, row_check int, at int")


def _paths(at: np.ndarray, n: np.ndarray, window: int) -> list[dict[str, int]]:
    """Runs of neighbouring edges that occur equally often, as word spans."""
    order = np.argsort(at)
    at, n = at[order], n[order]
    starts = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(n) != 0)])
    first = np.nonzero(starts)[0]
    last = np.concatenate([first[1:], [len(at)]]) - 1
    return [
        {"start": int(a), "end": int(b) + window, "occurrences": int(c)} for a, b, c in zip(at[first], at[last], n[first])
    ]


def _without(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the marked words; the blanks before a removed run stay."""
    begins = [m.start() for m in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at = [], 0
    for a, b in zip(edges[::2], edges[1::2]):
        kept.append(text[at : begins[a]])
        at = begins[b]
    return b"".join([*kept, text[at:]])


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, paths, text, rest) for every document.

    ``paths`` are the repeated passages as word positions with their number of
    occurrences; ``text`` is what remains, with its layout; ``rest`` holds the
    document's other columns.
    """
    checkpoint_root(docs.sparkSession)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    key = row_key(F.col(id_col), text_or_empty(text_col))
    # Every step that joins documents takes them whole, so that Spark moves
    # them once and uses the exchange again.
    texts = docs.select(
        *key,
        F.struct(
            F.col(id_col).alias("id"),
            text_or_empty(text_col).cast("binary").alias("text"),
            F.struct(*others or [F.lit(None).cast("int").alias("none")]).alias("rest"),
        ).alias("doc"),
    )
    digests = docs.select(*key, F.sha2(text_or_empty(text_col), 256).alias("digest"))
    shared = digests.groupBy("digest").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = (
        digests.join(shared, "digest")
        .groupBy(*ROW)
        .agg(F.max("copies").alias("copies"), F.min(F.col("row") != F.col("first")).alias("later"), F.count(F.lit(1)).alias("equal"))
        .checkpoint()
    )
    distinct = [texts.join(copies.where("later or equal > 1").select(*ROW), ROW, "left_anti")]
    equal = copies.where("not later and equal > 1").select(*ROW)
    if not equal.isEmpty():
        distinct.append(texts.join(equal, ROW, "left_semi").dropDuplicates(ROW))

    parts = _parts(reduce(DataFrame.union, distinct), window)
    repeated = parts.groupBy("part").agg(F.sum("n").alias("n")).where("n > 1").select("part")
    marked = parts.join(repeated, "part").groupBy(*ROW).agg(F.collect_set("part").alias("parts"))
    edges = _edges(reduce(DataFrame.union, [d.join(marked, ROW).select(*ROW, "doc", "parts") for d in distinct]), window)
    counts = edges.groupBy("edge", "check").agg(F.count(F.lit(1)).cast("int").alias("n")).where("n > 1")
    found = (
        edges.join(counts, ["edge", "check"]).groupBy(*ROW).agg(F.collect_list(F.struct("at", "n")).alias("found"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(begin, ROWS_AT_ONCE)
                columns: list[list] = [[], [], [], []]
                doc, found, copies = rows.column(0), rows.column(1), rows.column(2).to_pylist()
                for i, text in enumerate(doc.field("text").to_pylist()):
                    n_words = len(text.split())
                    gone = np.zeros(n_words, bool)
                    paths: list[dict[str, int]] = []
                    if copies[i] and n_words >= window:
                        paths = [{"start": 0, "end": n_words, "occurrences": copies[i]}]
                    elif found[i].is_valid:
                        at, n = (c.to_numpy(zero_copy_only=False) for c in found[i].values.flatten())
                        paths = _paths(at, n, window)
                    for path in paths:
                        gone[path["start"] : path["end"]] = True
                    kept = _without(text, gone) if paths else text
                    for column, value in zip(columns, (n_words, int(gone.sum()), paths, kept.decode("utf-8", "replace"))):
                        column.append(value)
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), path_type, pa.string()))]
                yield pa.RecordBatch.from_arrays([doc.field("id"), *arrays, doc.field("rest")], names=result.names)

    path_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("occurrences", pa.int64())]))
    joined = texts.join(found, ROW, "left").join(copies.select(*ROW, "copies"), ROW, "left")
    spans = StructType().add("start", IntegerType()).add("end", IntegerType()).add("occurrences", LongType())
    result = (
        StructType([texts.schema["doc"].dataType["id"]])
        .add("n_words", LongType())
        .add("n_removed", LongType())
        .add("paths", ArrayType(spans))
        .add("text", StringType())
        .add("rest", texts.schema["doc"].dataType["rest"].dataType)
    )
    return joined.select("doc", "found", "copies").mapInArrow(run, result).withColumnRenamed("id", id_col)

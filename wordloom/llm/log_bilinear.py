"""A log-bilinear language model: how likely each text is, given the corpus.

Every word belongs to a class. The most frequent words have one each, the rest
share classes by their ending. Each class has a vector as context and one as
target; the vectors of the last few classes, weighted by distance, predict the
next class by their product with its target vector. A word's probability is
that of its class, normalised over all classes, times its share of the class by
counts over the whole training text, where one further word stands for all that
were never seen.

The vectors are trained by noise-contrastive estimation: telling the class that
follows from classes drawn by frequency. Each task trains on stretches of its
own texts, all of them, and the results are averaged. Counts of the most
frequent words go to every task; others are joined.

Texts are lower-cased (A-Z), cut at ASCII blanks and closed by an end token.
Missing texts count as empty. Rows with missing or repeated ids are scored each
for itself, an empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import text_or_empty
from wordloom.session import work_path

END = b""
# Words with a class of their own, and classes for all others.
ALONE, SHARED = 192, 64
CLASSES = ALONE + SHARED
ENDING = 2
WIDTH, CONTEXT = 16, 8
# The most words whose counts every task keeps in memory.
KNOWN = 100_000
# Distinct words that a task counts before it hands them on.
MOST_COUNTED = 500_000

STRETCH, NOISE, RATE = 1024, 64, 0.1
# Before a text there is nothing, which has a context vector too.
NOTHING = CLASSES
# Bounds on vectors keep every score in the range of 32-bit exponentials.
LONGEST, HEAVIEST = 4.0, 2.0


def tokens(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a text and its end."""
    return [*(text or b"").lower().split(), END]


def shared_class(word: bytes) -> int:
    """The class of a word that has none of its own."""
    return ALONE + zlib.crc32(word[-ENDING:]) % SHARED


@dataclass
class Vectors:
    """Context and target vectors of the classes, the targets' biases and the weights of distances."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    weights: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray) -> Vectors:
        """Small random vectors; the biases alone give each class its share."""
        rng = np.random.default_rng(0)
        context, target = rng.normal(0, 0.1, (CLASSES + 1, WIDTH)), rng.normal(0, 0.1, (CLASSES, WIDTH))
        return cls(*(a.astype(np.float32) for a in (context, target, np.log(shares), np.full((CONTEXT, WIDTH), 1 / CONTEXT))))

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.target, self.bias, self.weights]

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts()])

    def filled(self, flat: np.ndarray) -> Vectors:
        """Vectors of the same shapes with other values."""
        cuts = np.cumsum([part.size for part in self.parts()])[:-1]
        return Vectors(*(values.reshape(part.shape).astype(np.float32) for values, part in zip(np.split(flat, cuts), self.parts())))

    def bounded(self) -> Vectors:
        def shorten(rows: np.ndarray) -> np.ndarray:
            return rows * np.minimum(1, LONGEST / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9))

        weight = np.abs(self.weights).max(axis=1).sum()
        return Vectors(shorten(self.context), shorten(self.target), np.clip(self.bias, -40, 20), self.weights * min(1, HEAVIEST / weight))

    def predict(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Context vectors of ``classes``, and what the CONTEXT before each later one predict for it.

        Each place has a column.
        """
        seen = np.take(self.context.T, classes, axis=1)
        n = len(classes) - CONTEXT
        return seen, sum(self.weights[j][:, None] * seen[:, CONTEXT - 1 - j : CONTEXT - 1 - j + n] for j in range(CONTEXT))


def train(vectors: Vectors, shares: np.ndarray, stretches: Iterator[np.ndarray]) -> tuple[Vectors, int]:
    """Noise-contrastive estimation over stretches of classes; the vectors and the number of targets."""
    rng = np.random.default_rng(1)
    log_noise = np.log(NOISE * shares).astype(np.float32)
    parts = [part.copy() for part in vectors.parts()]
    vectors = Vectors(*parts)
    squares = [np.full_like(part, 1e-2) for part in parts]
    n = 0
    for classes in stretches:
        size = len(classes) - CONTEXT
        real = (classes[CONTEXT:] != NOTHING).astype(np.float32)
        target = np.where(real, classes[CONTEXT:], 0)
        noise = rng.choice(CLASSES, NOISE, p=shares)
        seen, predicted = vectors.predict(classes)
        of_class, of_others = np.take(vectors.target.T, target, axis=1), vectors.target[noise]
        bias = vectors.bias - log_noise
        # How far the odds of being real are from the truth, for real and for noise classes.
        short = real / (1 + np.exp((predicted * of_class).sum(axis=0) + bias[target]))
        over = -real / (1 + np.exp(-(of_others @ predicted + bias[noise][:, None])))

        back = short * of_class + of_others.T @ over
        adds, to_weights = np.zeros((2 * WIDTH + 1, len(classes)), np.float32), np.empty_like(vectors.weights)
        for j in range(CONTEXT):
            place = slice(CONTEXT - 1 - j, CONTEXT - 1 - j + size)
            adds[:WIDTH, place] += vectors.weights[j][:, None] * back
            to_weights[j] = (back * seen[:, place]).sum(axis=1)
        with_bias = np.vstack([predicted, np.ones(size, np.float32)])
        adds[WIDTH:, CONTEXT:] = short * with_bias
        # What all places of a class add to it, as context and as target.
        order = np.argsort(classes, kind="stable")
        present, first = np.unique(classes[order], return_index=True)
        sums = np.zeros((CLASSES + 1, len(adds)), np.float32)
        sums[present] = np.add.reduceat(adds.T[order], first)
        to_target = sums[:CLASSES, WIDTH:]
        np.add.at(to_target, noise, over @ with_bias.T)
        for part, square, slope in zip(parts, squares, (sums[:, :WIDTH], to_target[:, :-1], to_target[:, -1], to_weights)):
            slope = slope * np.float32(100 / STRETCH)
            square += slope**2
            part += RATE * slope / np.sqrt(square)
        n += int(real.sum())
    return vectors, n


def class_scores(vectors: Vectors, classes: np.ndarray) -> np.ndarray:
    """Natural log probability of each class after the first CONTEXT, normalised over all classes."""
    scores = np.empty(len(classes) - CONTEXT, np.float32)
    table = np.vstack([vectors.target.T, vectors.bias])
    ones = np.ones(CLASSES, np.float32)
    for begin in range(0, len(scores), STRETCH):
        stretch = classes[begin : begin + STRETCH + CONTEXT]
        _, predicted = vectors.predict(stretch)
        products = np.vstack([predicted, np.ones(predicted.shape[1], np.float32)]).T @ table
        of_target = products[np.arange(len(products)), np.minimum(stretch[CONTEXT:], CLASSES - 1)]
        scores[begin : begin + STRETCH] = of_target - np.log(np.exp(products, out=products) @ ones)
    return scores


@dataclass
class Model:
    """What every task needs to score texts."""

    # Position of each known word; the first ALONE have their own class.
    known: dict[bytes, int]
    counts: np.ndarray
    class_words: np.ndarray
    class_tokens: np.ndarray
    n_tokens: int
    n_words: int
    vectors: Vectors | None = None
    classes: np.ndarray = field(init=False)
    log_share: np.ndarray = field(init=False)
    log_class: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.classes = np.array([i if i < ALONE else shared_class(word) for word, i in self.known.items()], np.int32)
        # A class of one word has no share to divide.
        self.log_class = np.log10(self.class_tokens + self.class_words + 1)
        self.log_class[:ALONE] = 0
        self.log_share = np.where(self.classes < ALONE, 0, np.log10(self.counts + 1) - self.log_class[self.classes])

    def shares(self) -> np.ndarray:
        """Each class's share of the training tokens, never zero."""
        return (self.class_tokens + 1) / (self.class_tokens.sum() + CLASSES)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Classes of the words, positions of known ones, and the unknown words."""
        found = np.fromiter(map(self.known.get, words, repeat(-1)), np.int32, len(words))
        missing = np.flatnonzero(found < 0)
        classes = self.classes[found]
        others = [words[i] for i in missing]
        classes[missing] = [shared_class(word) for word in others]
        return classes, found[found >= 0], others


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all tokens of the texts in the only column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > MOST_COUNTED:
                    yield _columns(word=(list(counts), pa.binary()), n=(list(counts.values()), pa.int64()))
                    counts.clear()
        yield _columns(word=(list(counts), pa.binary()), n=(list(counts.values()), pa.int64()))

    return texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame) -> pa.Table:
    """At most KNOWN words, all of them more frequent than any other word, and the end token."""
    level = F.floor(F.log("n") * 16)
    left, least = KNOWN, None
    # A few hundred levels, whatever the size of the corpus.
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        least = row["level"]
    return counts.where((F.col("word") == F.lit(END)) | F.coalesce(level >= F.lit(least), F.lit(False))).toArrow()


def _columns(**columns: tuple[list, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns.values()], names=list(columns))


def _stretches(texts: Iterator[pa.RecordBatch], model: Model, share: float) -> Iterator[np.ndarray]:
    """Stretches of classes from texts set one after the other, of which ``share`` is drawn."""
    rng = np.random.default_rng(2)
    waiting, n = [], 0
    for batch in texts:
        for text in batch.column(0):
            classes = model.look_up(tokens(text.as_py()))[0]
            waiting += [np.full(CONTEXT, NOTHING, np.int32), classes]
            n += CONTEXT + len(classes)
            if n >= 64 * STRETCH:
                yield from _cut(np.concatenate(waiting), rng, share)
                waiting, n = [], 0
    if waiting:
        yield from _cut(np.concatenate(waiting), rng, share)


def _cut(classes: np.ndarray, rng: np.random.Generator, share: float) -> Iterator[np.ndarray]:
    for begin in range(0, len(classes) - CONTEXT, STRETCH):
        if rng.random() < share:
            yield classes[begin : begin + STRETCH + CONTEXT]


def fit(docs: DataFrame, text_col: str = "text", share: float = 1.0) -> tuple[Model, DataFrame]:
    """The model of all texts, and the (word, n) counts that scoring joins for rare words.

    Every text is counted, and the vectors learn from every text. A smaller ``share``
    of all stretches of text gives a rougher model sooner.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty(F.col(f"`{text_col}`")).cast("binary").alias("text"))
    path = work_path(spark, "word-counts")
    count_words(texts).write.parquet(path)
    counts = spark.read.parquet(path)

    common = _most_frequent(counts)
    numbers = dict(zip(common["word"].to_pylist(), common["n"].to_pylist()))
    numbers.setdefault(END, 0)
    words = [END, *sorted(numbers.keys() - {END}, key=lambda word: (-numbers[word], word))]
    ending = F.crc32(F.substring("word", -ENDING, ENDING)) % SHARED
    totals = counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in totals:
        class_tokens[ALONE + row.ending], class_words[ALONE + row.ending] = row.n, row.words
    n_tokens, n_words = int(class_tokens.sum()), int(class_words.sum())
    for i, word in enumerate(words[:ALONE]):
        class_tokens[i], class_words[i] = numbers[word], numbers[word] > 0
        class_tokens[shared_class(word)] -= class_tokens[i]
        class_words[shared_class(word)] -= class_words[i]
    model = Model({word: i for i, word in enumerate(words)}, np.array([numbers[w] for w in words]), class_words, class_tokens, n_tokens, n_words)
    model.vectors = _average(texts, model, share)
    return model, counts


def _average(texts: DataFrame, model: Model, share: float) -> Vectors:
    """Vectors trained by each task on its own texts, averaged by how much they saw."""
    start, shares = Vectors.start(model.shares()), model.shares()
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, n = train(start, shares, _stretches(batches, shared.value, share))
        if n:
            values = trained.flat().astype(float)
            yield _columns(at=(np.arange(len(values)), pa.int64()), total=(values * n, pa.float64()), n=(np.full(len(values), n), pa.int64()))

    trained = texts.mapInArrow(run, "at bigint, total double, n bigint").groupBy("at").agg(F.sum("total") / F.sum("n"))
    rows = sorted(map(tuple, trained.collect()))
    return (start.filled(np.array([value for _, value in rows])) if rows else start).bounded()


def score(docs: DataFrame, model: Model, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of every text, as log10 probabilities.

    ``n_known`` tokens occur in the training text; ``base_score`` is that of a
    model that only counts words, each once more than it occurs.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    rest = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        log_counts = np.log10(model.counts + 1)
        for batch in batches:
            begin, waiting, size = 0, [], 0
            rows: list[tuple] = []
            for i, text in enumerate(batch.column(1)):
                classes, found, others = model.look_up(tokens(text.as_py()))
                waiting += [np.full(CONTEXT, NOTHING, np.int32), classes]
                size += CONTEXT + len(classes)
                shares = model.log_share[found].sum() - model.log_class[[shared_class(w) for w in others]].sum()
                rows.append((len(classes), int((model.counts[found] > 0).sum()), log_counts[found].sum(), shares, [{"word": w, "n": n} for w, n in Counter(others).items()]))
                if size >= 64 * STRETCH or i == batch.num_rows - 1:
                    lengths = np.array([row[0] for row in rows])
                    every = class_scores(model.vectors, np.concatenate(waiting))
                    starts = np.concatenate([[0], np.cumsum(lengths + CONTEXT)[:-1]])
                    # The places between texts follow each text's own.
                    spans = np.column_stack([starts, starts + lengths]).ravel()
                    sums = np.add.reduceat(np.append(every.astype(float), 0), spans)[::2] / math.log(10)
                    n_tokens, n_known, logs, shares_, others_ = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(begin, len(rows)), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()),
                            pa.array(logs, pa.float64()), pa.array(sums + np.array(shares_)), pa.array(others_, rest),
                        ],
                        names=["id", "n_tokens", "n_known", "logs", "score", "others"],
                    )
                    begin, waiting, size, rows = i + 1, [], 0, []

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(F.col(f"`{text_col}`")).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    path = work_path(spark, "scored-texts")
    texts.mapInArrow(run, f"id {kind}, n_tokens bigint, n_known bigint, logs double, score double, others array<struct<word: binary, n: bigint>>").withColumn(
        "row", F.monotonically_increasing_id()
    ).write.parquet(path)
    scored = spark.read.parquet(path)
    others = scored.select("row", F.explode("others").alias("other")).select("row", "other.word", F.col("other.n").alias("times"))
    joined = others.join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")
    )
    more: Column = F.coalesce("more_logs", F.lit(0.0))
    each = math.log10(model.n_tokens + model.n_words + 1)
    return scored.join(joined, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("logs") + more - F.col("n_tokens") * each).alias("base_score"), (F.col("score") + more).alias("score"),
    )

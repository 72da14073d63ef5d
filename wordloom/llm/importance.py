"""Importance resampling: keep the documents that look like the wanted ones.

Two generative models over hashed word n-grams are counted, one from labelled
wanted documents and one from the whole corpus. A document's log weight is the
sum, over its n-grams, of the log ratio of the two, less a constant cost per
n-gram. The documents with the largest weights after adding Gumbel noise are
kept, which draws them without replacement in proportion to their weights.

The cost is set on labelled documents that the models have not seen, so that it
separates wanted from unwanted ones best. The caller says how many documents to
draw; else it is as many as have a weight of one or more. Labelled documents are
used up to a fixed number; the corpus is counted whole.

Missing and empty texts have no n-grams and weight one. Rows that share an id, or
have none, are drawn apart if their texts differ; equal rows share one draw. An id
with several labels is wanted only if all of them say so. An empty table gives an
empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import uniform
from wordloom.llm.word_hashes import word_hashes
from wordloom.operators.ordering import number_rows

BUCKETS = 1 << 18
# Labelled documents used at most; half of them count, half set the cost.
MOST_LABELLED = 50_000
# Imagined occurrences that pull the ratio of rare n-grams to one.
PRIOR = 3.0
# Standard deviations by which counts must differ to count as different.
CHANCE = 5.0
GOOD_LOST = 5.0
REPEATED_WORD = np.uint64(0x5851F42D4C957F2D)


def buckets_of(text: bytes) -> np.ndarray:
    """The buckets of a text's words and word pairs; all pairs of a word with itself share one."""
    words = word_hashes(text.split())
    with np.errstate(over="ignore"):
        pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ words[1:]
    pairs = np.where(words[:-1] == words[1:], REPEATED_WORD, pairs)
    both = np.concatenate([words, pairs])
    return ((both ^ (both >> np.uint64(31))) & np.uint64(BUCKETS - 1)).astype(np.int64)


@dataclass(frozen=True)
class Ratio:
    """Log ratio of wanted to raw text per bucket, and the cost of an n-gram."""

    log_ratio: np.ndarray
    cost: float = 0.0


def count_ngrams(docs: DataFrame) -> DataFrame:
    """(bucket, raw, wanted) occurrences from rows of (text, wanted)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, wanted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, good in zip(batch.column(0), batch.column(1)):
                buckets = buckets_of(text.as_py() or b"")
                np.add.at(raw, buckets, 1)
                if good.as_py():
                    np.add.at(wanted, buckets, 1)
        seen = np.nonzero(raw)[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(raw[seen]), pa.array(wanted[seen])], names=["bucket", "raw", "wanted"]
        )

    counted = docs.mapInArrow(run, "bucket bigint, raw bigint, wanted bigint")
    return counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("wanted").alias("wanted"))


def log_weight(text: Column, ratio: Ratio, docs: DataFrame) -> Column:
    """(log weight, number of n-grams) of a text in binary form."""
    shared = docs.sparkSession.sparkContext.broadcast(ratio.log_ratio)
    cost = ratio.cost

    @F.pandas_udf("weight double, n bigint")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            scored = [(float(shared.value[b].sum()) - cost * len(b), len(b)) for b in (buckets_of(t or b"") for t in texts)]
            yield pd.DataFrame(scored, columns=["weight", "n"])

    return run(text)


def log_ratios(raw: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Log ratio of the two models per bucket, from their counts.

    The raw model is scaled so that the ratio is one for the n-gram in the
    middle of the wanted text: what unwanted text adds to the corpus then
    doesn't favour everything else. Differences within chance count as none.
    """
    common = np.nonzero(wanted)[0]
    if not len(common):
        return np.zeros(len(raw), np.float32)
    share = wanted[common] / raw[common]
    order = np.argsort(share)
    middle = share[order][np.searchsorted(np.cumsum(wanted[common][order]), wanted.sum() / 2)]
    expected = raw * middle
    surprising = np.abs(wanted - expected) > CHANCE * np.sqrt(expected + PRIOR)
    return np.where(surprising, np.log((wanted + PRIOR) / (expected + PRIOR)), 0.0).astype(np.float32)


def best_cost(means: np.ndarray, good: np.ndarray) -> float:
    """The mean log ratio that best separates good from other documents; losing a good one weighs GOOD_LOST times as much."""
    if not good.any() or good.all():
        return float(means.min() - 1e-9) if len(means) else 0.0
    order = np.argsort(means)
    means, good = means[order], good[order]
    # Cutting before i rejects the first i documents.
    rejected_bad = np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    rejected_good = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    cut = int(np.argmax(rejected_bad - GOOD_LOST * rejected_good))
    return float((means[max(cut - 1, 0)] + means[min(cut, len(means) - 1)]) / 2)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Ratio:
    """Models of wanted and raw text from ``labels`` (id, wanted) and all of ``docs``."""
    chance = F.xxhash64(F.col(id_col), F.lit("importance"))
    sample = labels.where(F.col("wanted").isNotNull()).orderBy(chance, id_col).limit(MOST_LABELLED)
    sample = sample.groupBy(id_col).agg(F.min("wanted").alias("wanted")).withColumn("counts", chance % 2 == 0)
    # At most MOST_LABELLED rows of three small values.
    known = docs.select(id_col, F.col(text_col).cast("binary").alias("text")).join(F.broadcast(sample), id_col, "left")
    counts = count_ngrams(known.select("text", (F.col("wanted") & F.col("counts")).alias("good"))).toPandas()
    raw, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], wanted[counts["bucket"]] = counts["raw"], counts["wanted"]
    ratio = Ratio(log_ratios(raw, wanted))
    held_out = known.where(~F.col("counts")).select("wanted", log_weight(F.col("text"), ratio, docs).alias("w"))
    scored = held_out.where("w.n > 0").select("wanted", (F.col("w.weight") / F.col("w.n")).alias("mean")).toPandas()
    return Ratio(ratio.log_ratio, best_cost(scored["mean"].to_numpy(float), scored["wanted"].to_numpy(bool)))


def resample(
    docs: DataFrame, ratio: Ratio, id_col: str = "doc_id", text_col: str = "text", seed: int = 0, carry: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """(id, log_weight, n_ngrams, kept) for every document, and its columns named in ``carry``.

    ``size`` documents are kept: those with the largest log weights after adding
    Gumbel noise. Without it, as many are as have a log weight of zero or more.
    """
    gumbel = -F.log(-F.log(uniform(F.col(id_col), F.col(text_col), F.lit(seed))))
    scored = docs.select(
        F.col(id_col), *carry, gumbel.alias("gumbel"), log_weight(F.col(text_col).cast("binary"), ratio, docs).alias("w")
    )
    ranked = number_rows(
        scored.select(id_col, *carry, F.col("w.weight").alias("log_weight"), F.col("w.n").alias("n_ngrams"), "gumbel")
        .withColumn("drawn", -(F.col("log_weight") + F.col("gumbel"))).drop("gumbel"),
        ["drawn", id_col, "n_ngrams"],
        name="place",
    )
    wanted = ranked.where("log_weight >= 0").count() if size is None else size
    return ranked.select(id_col, "log_weight", "n_ngrams", (F.col("place") <= wanted).alias("kept"), *carry)

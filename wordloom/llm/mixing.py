"""Mixing sources to target weights.

Each source gets a target: its share, by weight, of a total budget of words,
but no more than ``most_epochs`` times what it has; what a capped source cannot
use goes to the others by weight. A source then contributes whole documents:
first every document once for each complete epoch that fits in the target, and
for the rest a weighted sample without replacement (Efraimidis-Spirakis:
documents in the order of exponential draws divided by their quality weight)
up to the remaining budget of words.

Running totals come from a distributed numbering, so a source may hold any
share of the rows. Documents without words are never taken, a missing source is a source of
its own, repeated rows are separate documents, an empty table gives an empty
mix, and columns besides those named are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import text_or_empty, uniform, words
from wordloom.operators.ordering import number_rows
from wordloom.session import checkpoint_root

MOST_EPOCHS = 3.0
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)


def text_weight(text: Column | str) -> Column:
    """Quality weight of a text: 1 for plain prose, less the more symbols it holds."""
    symbols = F.regexp_count(text_or_empty(text), F.lit(r"[#*$%&|<>{}\\~^=]"))
    return F.lit(1.0) / (F.lit(1.0) + F.lit(20.0) * symbols / (F.length(text_or_empty(text)) + F.lit(1)))


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = 1.0, most_epochs: float = MOST_EPOCHS
) -> DataFrame:
    """(source, source_size, target) from documents' (source, size).

    Sources take the weights in turn, in code point order with a missing
    source last. The budget is ``share`` of all words.
    """
    totals = number_rows(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        [F.col("source").isNull(), "source"],
        name="place",
    ).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    )
    cap = F.col("source_size") * F.lit(most_epochs)
    total = totals.agg(F.sum("source_size")).first()[0] or 0
    # Words per unit of weight. Capping a source raises it, which may cap
    # more sources; each pass reads one aggregate row and ends when none is added.
    level, capped_before = 0.0, -1
    while True:
        capped = F.lit(level) * F.col("weight") >= cap
        row = totals.agg(
            F.count(F.when(capped, 1)).alias("n"),
            F.coalesce(F.sum(F.when(capped, cap)), F.lit(0.0)).alias("used"),
            F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0)).alias("weight"),
        ).first()
        if row["n"] == capped_before or not row["weight"]:
            break
        capped_before = row["n"]
        level = (total * share - row["used"]) / row["weight"]
    return totals.select("source", "source_size", F.least(cap, F.lit(level) * F.col("weight")).alias("target"))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weight: Column | None = None,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = 1.0,
    most_epochs: float = MOST_EPOCHS,
    seed: int = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """(id, size, source_size, target, copies, taken) for every document, and its columns named in ``carry``.

    ``copies`` says how often the mix repeats the document, ``taken`` how many
    words that is. Reruns with the same seed agree.
    """
    checkpoint_root(docs.sparkSession)
    draw = -F.log(uniform(F.col(id_col), F.col(text_col), F.lit(seed)))
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.size(words(text_col)).cast("long").alias("size"),
        (draw / (weight if weight is not None else text_weight(text_col))).alias("key"),
        *carry,
    ).checkpoint()
    targets = source_targets(sized, weights, share, most_epochs)
    ordered = number_rows(
        sized.withColumn("missing", F.col("source").isNull()),
        ["missing", "source", "key", "id", "size"],
        name="place",
        running={"upto": "size"},
    )
    # Rows are ordered by source, so words before a source are those of the sources before it.
    starts = ordered.groupBy(F.col("source").alias("of")).agg(F.min(F.col("upto") - F.col("size")).alias("start"))
    per_source = targets.join(starts, F.col("source").eqNullSafe(F.col("of"))).select("of", "source_size", "target", "start")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    # The document on the border is taken when more than half of it fits.
    fits = F.col("upto") - F.col("start") - F.col("size") / 2 <= rest
    copies = F.when(F.col("size") > 0, epochs + fits.cast("long")).otherwise(0).cast("long")
    return (
        ordered.join(per_source, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", copies)
        .select(
            F.col("id").alias(id_col), "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"), *carry,
        )
    )

"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so a policy (a named, versioned choice of rules)
is a bit mask: applying another policy, or asking what each rule costs, reads
the ledger and never the text again. Everything is built from Spark
expressions.

Missing texts count as empty, repeated rows are judged one by one, an empty
table gives an empty ledger, and columns besides the id and the text are
ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import text_or_empty, words

WINDOW = 5

# Common English insults. A text is judged by how densely it uses them.
INSULTS = (
    "bastard", "clown", "creep", "crap", "disgusting", "dumb", "freak", "idiot", "jerk", "loser",
    "moron", "pathetic", "scum", "shit", "stupid", "trash", "ugly", "worthless",
)


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements; ``bit`` is its place in the ledger."""

    bit: int
    name: str
    fails: str


# Bits are never reused: a ledger written earlier keeps its meaning.
RULES = (
    Rule(0, "too_short", "n_words < 10"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "shouting", "100 * n_capitals > 40 * word_chars"),
    Rule(5, "insults", "1000 * n_insults > n_words"),
    Rule(6, "word_length", "word_chars < 2 * n_words OR word_chars > 25 * n_words"),
)

# Each policy version lists the rules it enforces.
POLICIES = {
    "base": ("too_short", "repeated_passages"),
    "v1": ("too_short", "repeated_passages", "symbols", "repeated_lines", "shouting"),
    "v2": tuple(rule.name for rule in RULES),
}
CURRENT_POLICY = "v2"


def policy_mask(policy: str) -> int:
    """The bits of the rules a policy enforces."""
    return sum(1 << rule.bit for rule in RULES if rule.name in POLICIES[policy])


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur at least twice, from the windows' hashes in order."""

    def covered(placed: Column) -> Column:
        def shared(item: Column, i: Column) -> Column:
            same = lambda other: F.coalesce(other["hash"] == item["hash"], F.lit(False))
            return same(F.get(placed, i - 1)) | same(F.get(placed, i + 1))

        starts = F.sort_array(F.transform(F.filter(placed, shared), lambda item: item["at"]))
        # A window adds its words up to the start of the next repeated one.
        return F.transform(
            F.array(starts),
            lambda s: F.aggregate(
                F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )[0]

    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    # Binding the sorted array to a lambda variable computes it once.
    by_sorting = F.transform(F.array(placed), covered)[0]
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(by_sorting).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with every measurement the rules use."""
    split = docs.select(
        F.col(id_col),
        text_or_empty(text_col).alias("text"),
        words(text_col).alias("words"),
        F.filter(F.split(text_or_empty(text_col), "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    n_windows = F.size("words") - (WINDOW - 1)
    window_hashes = F.when(
        n_windows > 0,
        F.transform(
            F.sequence(F.lit(0), n_windows - 1),
            lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = split.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(rf"(?i)\b(?:{'|'.join(INSULTS)})\b")).cast("long").alias("n_insults"),
        window_hashes.alias("hashes"),
    )
    return hashed.withColumn("n_repeat_words", _repeated_words(F.col("hashes"))).drop("hashes")


def build_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of every document and ``failed_rules``, one bit per failed rule."""
    bits = F.lit(0).cast("long")
    for rule in RULES:
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long"))
    return measure(docs, id_col, text_col).withColumn("failed_rules", bits)


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those only it rejects.

    The ledger is first counted by failure pattern, of which there are at
    most two to the number of rules, whatever the size of the corpus.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rules = F.array(
        *[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in RULES if r.name in POLICIES[policy]]
    )
    broken = patterns.select("bits", "n", F.explode(rules).alias("r")).select("bits", "n", "r.rule", "r.bit")
    counted = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    return broken.groupBy("rule").agg(
        counted(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        counted(F.col("bits") == F.col("bit")).alias("n_failed_only_here"),
    )

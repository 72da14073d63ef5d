"""Repairing conversations with lost, repeated, cut off or mislabelled turns.

A conversation should be empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. The cheapest edits that make it so are found
by weighted interval parsing. The symbols of the repair grammar say where a
conversation stands before and after a span of turns:

    from-to  ->  from-between between-to      (a span is cut in two)
    from-to  ->  one kept, relabelled or deleted turn, or an inserted one

A cell holds the least (cost, audit) of a symbol over a span, where the audit
spells the edits in order. Cells are combined bottom-up by span length. As the
symbols carry all that one half needs to know of the other, every way to cut a
span gives the same cells, so one cut is enough and the work grows with the
number of turns. For the same reason parts of one conversation can be parsed in
different tasks.

Turns are taken in the order of their number, role and text, missing values
first. Missing texts count as empty and missing roles as unknown. Turns without
a conversation are ignored, repeated rows count as duplicates, and other columns
are ignored. Texts stay spread over tasks; only a conversation's edits, some
bytes a turn, must fit one row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import BLANKS, row_key, text_or_empty
from wordloom.session import checkpoint_root

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
IMPOSSIBLE = 1 << 60

# Where a conversation stands: at its start or after a system, user or assistant turn.
STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SYMBOLS = [("", ""), ("", "s"), ("", "u"), ("", "a"), ("s", "s"), ("s", "u"), ("s", "a"), ("u", "u"), ("u", "a"), ("a", "a"), ("a", "u")]
# For each symbol the pairs of symbols that it can be cut into.
CUTS = [
    [(SYMBOLS.index((start, middle)), SYMBOLS.index((middle, end))) for middle in ("", "s", "u", "a")
     if (start, middle) in SYMBOLS and (middle, end) in SYMBOLS]
    for start, end in SYMBOLS
]
Cells = list[tuple[int, str]]


def combine(left: Cells, right: Cells) -> Cells:
    """The cells of a span from those of its two halves."""
    return [min((left[a][0] + right[b][0], left[a][1] + right[b][1]) for a, b in cuts) for cuts in CUTS]


def _cells(edits: dict[tuple[str, str], tuple[int, str]]) -> Cells:
    return [edits.get(symbol, (IMPOSSIBLE, "")) for symbol in SYMBOLS]


@cache
def no_turns() -> Cells:
    """The cells of an empty span: nothing, or inserted turns."""
    inserts = {(start, end): (INSERT, "I") for (start, role), end in STEPS.items() if role != "s"}
    cells = _cells(inserts | {(state, state): (0, "") for state in ("", "s", "u", "a")})
    while (longer := combine(cells, cells)) != cells:
        cells = longer
    return cells


@cache
def one_turn(role: str, fault: str) -> Cells:
    """The cells of a turn by the first letter of its role and of its fault, with turns inserted around it."""
    edits = {(state, state): (DELETE, "D") for state in ("", "s", "u", "a")}
    if fault not in ("b", "d"):
        more = CUT_OFF if fault == "t" else 0
        for (start, wanted), end in STEPS.items():
            if wanted == role:
                edits[start, end] = (more, "K")
            elif wanted != "s":
                edits[start, end] = (RELABEL + more, "R")
    return combine(combine(no_turns(), _cells(edits)), no_turns())


def parse(spans: Iterable[Cells]) -> Cells:
    """The cells of neighbouring spans taken together, doubling the length of spans."""
    spans = list(spans) or [no_turns()]
    while len(spans) > 1:
        odd = spans[len(spans) & ~1 :]
        spans = [combine(*halves) for halves in zip(spans[::2], spans[1::2])] + odd
    return spans[0]


def best(cells: Cells) -> tuple[int, str]:
    """The least (cost, audit) that leaves a whole conversation, or an empty one."""
    return min(cells[SYMBOLS.index(("", ""))], cells[SYMBOLS.index(("", "a"))])


def steps(audit: str, places: Iterable[int]) -> list[tuple[str, str | None, int | None]]:
    """(edit, new role, place of the turn) of every turn that the edits leave."""
    left = sum(edit != "D" for edit in audit)
    taken, places = [], iter(places)
    for edit in audit:
        place = None if edit == "I" else int(next(places))
        if edit != "D":
            # Counted from the end, assistant and user take turns.
            taken.append((edit, None if edit == "K" else ("user", "assistant")[left % 2], place))
            left -= 1
    return taken


class Repairs(NamedTuple):
    """``conversations``: (conversation, gaps, blank, duplicate, truncated, illegal, cost, audit);
    ``turns``: (conversation, number, edit, role, text) of the repaired ones, without deleted turns."""

    conversations: DataFrame
    turns: DataFrame


def _fault(text: Column, seen: Column) -> Column:
    """The first letter of a turn's first fault, or a dash."""
    last = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    return F.when(last == "", "b").when(seen, "d").when(~last.isin(".", "!", "?"), "t").otherwise("-")


def _parse_parts(roles: Column, faults: Column) -> Column:
    @F.pandas_udf("struct<costs: array<bigint>, audits: array<string>>")
    def run(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
        cells = [zip(*parse(map(one_turn, r, f))) for r, f in zip(roles, faults)]
        return pd.DataFrame([tuple(map(list, c)) for c in cells], columns=["costs", "audits"])

    return run(roles, faults)


def _join_parts(parts: Column) -> Column:
    """Cost, audit, illegal neighbours and remaining turns of a conversation from its parts in order."""

    @F.pandas_udf("struct<cost: bigint, audit: string, illegal: bigint, turns: array<struct<edit: string, role: string, place: bigint>>>")
    def run(initials: pd.Series, costs: pd.Series, audits: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for roles, cost, audit, place in zip(initials, costs, audits, places):
            least, edits = best(parse([list(zip(c.tolist(), a)) for c, a in zip(cost, audit)]))
            illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))
            rows.append((least, edits, illegal, [dict(zip(("edit", "role", "place"), step)) for step in steps(edits, place)]))
        return pd.DataFrame(rows, columns=["cost", "audit", "illegal", "turns"])

    return run(F.array_join(parts["initials"], ""), parts["cells"]["costs"], parts["cells"]["audits"], F.flatten(parts["places"]))


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repairs:
    """The cheapest repair of every conversation that has turns; an empty table gives empty results."""
    spark = turns.sparkSession
    checkpoint_root(spark)
    order = ["id", "turn", "role", "text"]
    given = turns.select(*[F.col(f"`{c}`").alias(name) for c, name in zip((id_col, turn_col, role_col, text_col), order)])
    # Ranges keep a conversation's turns in order and spread a very long one over tasks.
    placed = (
        given.where("id is not null")
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .checkpoint()
    )
    text = text_or_empty("text")
    keyed = placed.select("id", "turn", "place", F.left(F.col("role"), F.lit(1)).alias("initial"), text.alias("text"), *row_key(F.col("id"), F.col("role"), text))
    blank = F.btrim("text", F.lit(BLANKS)) == ""
    first = keyed.where(~blank).groupBy("row", "row_check").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    judged = keyed.join(first, ["row", "row_check"], "left").select(
        "id", "turn", "place",
        F.when(F.length("initial") == 1, F.col("initial")).otherwise("-").alias("initial"),
        _fault(F.col("text"), F.coalesce(F.col("place") > F.col("first"), F.lit(False))).alias("fault"),
    )

    part = F.shiftright("place", 33).alias("part")
    rows = F.sort_array(F.collect_list(F.struct("place", "initial", "fault")))
    counts = [F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")]
    parts = judged.groupBy("id", part).agg(rows.alias("rows"), *counts).select(
        "id", "part", F.col("rows.place").alias("places"), F.array_join("rows.initial", "").alias("initials"),
        _parse_parts(F.array_join("rows.initial", ""), F.array_join("rows.fault", "")).alias("cells"),
        "blank", "duplicate", "truncated",
    )
    numbers = judged.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    whole = (
        parts.groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("part", "places", "initials", "cells"))).alias("parts"),
            *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")],
        )
        .withColumn("edits", _join_parts(F.col("parts")))
        .drop("parts")
        .join(numbers, "id")
        .checkpoint()
    )
    conversations = whole.select(
        F.col("id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "edits.illegal", "edits.cost", "edits.audit"
    )
    return Repairs(conversations, _repaired_turns(placed, whole, id_col, role_col, text_col))


def _repaired_turns(placed: DataFrame, whole: DataFrame, id_col: str, role_col: str, text_col: str) -> DataFrame:
    """What the edits of ``whole`` leave of the turns."""
    left = whole.select("id", F.posexplode("edits.turns").alias("number", "step")).select("id", "number", "step.*")
    given = placed.select("place", F.col("role").alias("own_role"), "text")
    return left.join(given, "place", "left").select(
        F.col("id").alias(id_col), "number", "edit",
        F.coalesce("role", "own_role", F.lit("")).alias(role_col), text_or_empty("text").alias(text_col),
    )

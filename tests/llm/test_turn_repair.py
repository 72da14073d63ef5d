from __future__ import annotations

import itertools
import random
import re

from wordloom.llm import turn_repair

INITIALS = {"s": "system", "u": "user", "a": "assistant"}


def cheapest(roles: str, faults: str) -> tuple[int, str]:
    """The least (cost, audit) over all edits with at most as many insertions as turns, plus two."""
    found = []

    def extend(at: int, cost: int, audit: str, result: str):
        if found and cost > min(found)[0]:
            return
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", result):
            found.append((cost, audit))
        if audit.count("I") < 2:
            for role in "ua":
                extend(at, cost + 5, audit + "I", result + role)
        if at < len(roles):
            extend(at + 1, cost + 2, audit + "D", result)
            if faults[at] not in "bd":
                more = 5 * (faults[at] == "t")
                extend(at + 1, cost + more, audit + "K", result + roles[at])
                for role in "ua":
                    extend(at + 1, cost + more + 1, audit + "R", result + role)

    extend(0, 0, "", "")
    return min(found)


def test_parse_equals_all_edits():
    rng = random.Random(1)
    cases = [("".join(r), "-" * n) for n in range(4) for r in itertools.product("sua-", repeat=n)]
    cases += [("".join(rng.choices("suuaa-", k=n)), "".join(rng.choices("----tbd", k=n))) for n in (2, 3, 4, 5) for _ in range(60)]
    for roles, faults in cases:
        cells = turn_repair.parse(turn_repair.one_turn(*t) for t in zip(roles, faults))
        assert turn_repair.best(cells) == cheapest(roles, faults), (roles, faults)


def test_every_cut_gives_the_same_cells():
    rng = random.Random(2)
    turns = [turn_repair.one_turn(rng.choice("sua-"), rng.choice("---tbd")) for _ in range(12)]
    whole = turn_repair.parse(turns)
    for cut in range(13):
        assert turn_repair.combine(turn_repair.parse(turns[:cut]), turn_repair.parse(turns[cut:])) == whole


def test_repaired_turns_and_faults(spark):
    # Made-up turns with faults put in for the test.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 3, "user", "Bye."),
        (2, 0, "system", "Be kind."), (2, 1, "user", None), (2, 2, "user", "So?"), (2, 3, "user", "Yes."),
        (3, None, None, ""), (None, 0, "user", "Lost."), (4, 0, "user", "One."), (4, 1, "assistant", "and then"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as place", "2 as id")
    found = turn_repair.repair(turns)
    assert {tuple(r) for r in found.conversations.collect()} == {
        (1, 1, 0, 1, 0, 1, 4, "KKDD"), (2, 0, 1, 0, 0, 2, 3, "KDKR"), (3, 0, 1, 0, 0, 0, 2, "D"), (4, 0, 0, 0, 1, 0, 4, "DD"),
    }
    assert sorted(tuple(r) for r in found.turns.collect()) == [
        (1, 0, "K", "user", "Hi."), (1, 1, "K", "assistant", "Hello!"),
        (2, 0, "K", "system", "Be kind."), (2, 1, "K", "user", "So?"), (2, 2, "R", "assistant", "Yes."),
    ]


def test_a_conversation_spread_over_tasks(spark):
    rng = random.Random(4)
    roles = [rng.choice(["user", "assistant", "system"]) for _ in range(3000)]
    turns = spark.createDataFrame([(7, i, r, f"{i}." * (1 + 5000 * (i == 9))) for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    found = turn_repair.repair(turns)
    row = found.conversations.first()
    cells = turn_repair.parse(turn_repair.one_turn(r[0], "-") for r in roles)
    assert (row.cost, row.audit) == turn_repair.best(cells)
    kept = [r.role for r in found.turns.orderBy("number").collect()]
    assert re.fullmatch("s?(ua)+", "".join(r[0] for r in kept)) and set(kept) <= set(INITIALS.values())


def test_empty_table(spark):
    found = turn_repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.conversations.count() == 0 and found.turns.count() == 0

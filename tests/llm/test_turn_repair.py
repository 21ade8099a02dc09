"""Conversation repair against all possible edits. All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from featurestream.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
GOOD = re.compile("(s?(ua)+)?")


def all_edits(codes: str) -> tuple[int, str]:
    """The cheapest repair, found by trying every series of edits with few inserted turns."""
    best = (10**9, "")
    for inserts in range(4):
        for where in itertools.combinations_with_replacement(range(len(codes) + 1), inserts):
            for edits in itertools.product("DKR", repeat=len(codes)):
                audit, said, cost = "", [], 3 * inserts
                for k in range(len(codes) + 1):
                    audit += "I" * where.count(k)
                    said += ["ua"] * where.count(k)
                    if k < len(codes):
                        audit += edits[k]
                        if edits[k] == "D":
                            cost += 4
                        elif codes[k] == "-":
                            cost += 10**6
                        else:
                            cost += 3 * codes[k].isupper() + 3 * (edits[k] == "R")
                            said.append(codes[k].lower() if edits[k] == "K" else "ua")
                if (cost, audit) < best and any(GOOD.fullmatch("".join(roles)) for roles in itertools.product(*said)):
                    best = (cost, audit)
    return best


def test_the_cheapest_and_least_edits_are_found():
    rng = random.Random(2)
    cases = ["".join(rng.choices("suaSUAxX-", k=rng.randint(1, 4))) for _ in range(150)] + ["uauau", "suauu", "aaaaa", "--"]
    assert [turn_repair.search(codes, turn_repair.START, turn_repair.FINAL) for codes in cases] == [all_edits(codes) for codes in cases]


def test_long_conversations_are_repaired_piece_by_piece(monkeypatch):
    rng = random.Random(4)
    cases = ["".join(rng.choices("suaSUAx-", [1, 6, 6, 1, 2, 2, 1, 2], k=rng.randint(5, 60))) for _ in range(60)]
    whole = [turn_repair.search(codes, turn_repair.START, turn_repair.FINAL) for codes in cases]
    monkeypatch.setattr(turn_repair, "PIECE", 3)
    assert [turn_repair.cheapest(codes) for codes in cases] == whole


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", " \t"), (1, 5, "assistant", "Yes"),
        (2, None, "assistant", "So?"), (2, 3, None, "What. \n"),
        (3, 7, "user", None), (3, 7, None, None),
        (4, 0, "user", "é."), (4, 1, "assistant", "Good."), (4, 2, "user", "Bye."),
    ]
    found = {r.conv_id: r for r in turn_repair.repair(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}
    assert tuple(found[1])[1:8] == (2, 1, 1, 1, 2, 11, "KKDDK")
    assert [tuple(t) for t in found[1].turns] == [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Yes")]
    assert tuple(found[2])[1:8] == (0, 0, 0, 0, 1, 6, "RR")
    assert tuple(found[3])[1:] == (0, 2, 0, 0, 1, 8, "DD", [])
    assert (found[4].cost, found[4].audit, found[4].turns[-1].text) == (3, "KKKI", "")
    assert turn_repair.repair(spark.createDataFrame([], SCHEMA)).count() == 0

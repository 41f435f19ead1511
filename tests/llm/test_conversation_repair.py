"""Conversation repair against a search through all edit lists.  All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from rxingest.llm import conversation_repair as R

TURNS = "conv_id long, turn long, role string, text string, cost string"


def all_repairs(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The least (cost, letters) over every list of edits; ``rows`` holds each turn's initial and fault."""
    found = []

    def go(i: int, roles: str, cost: int, letters: str) -> None:
        if cost > limit:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, letters))
        for role in "ua":
            go(i, roles + role, cost + 5, letters + "I")
        if i < len(rows):
            initial, fault = rows[i]
            go(i + 1, roles, cost + 2, letters + "D")
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                go(i + 1, roles + initial, cost + more, letters + "K")
                for role in "ua":
                    go(i + 1, roles + role, cost + 1 + more, letters + "R")

    limit = 2 * len(rows)  # deleting all turns is always possible
    go(0, "", 0, "")
    return min(found)


@pytest.mark.parametrize("modulus, settle", [((1 << 61) - 1, 1 << 16), (3, 1 << 16), ((1 << 61) - 1, 12)])
def test_cheapest_edits(modulus, settle):
    """Also with hashes that often collide, and with beginnings settled early."""
    draw = random.Random(5)
    for _ in range(300):
        rows = [(draw.choice("uuaast"), draw.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(draw.randrange(7))]
        repair = R.Repair(modulus, settle)
        edits = [e for initial, fault in rows for e in repair.add(R.Turn(None, initial, "x", fault, False))]
        edits += repair.finish()
        assert (sum(e[2] for e in edits), "".join(e[1] for e in edits)) == all_repairs(rows)
        assert re.fullmatch("(s?(ua)+)?", "".join(e[5][0] for e in edits if e[5] is not None))
        assert [e[0] for e in edits] == list(range(len(edits)))


def test_a_very_long_conversation_is_settled_on_the_way():
    draw, repair, whole = random.Random(6), R.Repair(settle=2000), R.Repair(settle=1 << 40)
    edits, expected, most = [], [], 0
    for i in range(20_000):
        turn = R.Turn(i, draw.choice("uas"), "x", draw.choice([None, None, "blank", "truncated"]), False)
        edits += repair.add(turn)
        expected += whole.add(turn)
        most = max(most, len(repair._open))
    assert edits + list(repair.finish()) == expected + list(whole.finish())
    assert most < 1000


def test_reports(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 5, "assistant", "Hi."), (1, 6, "user", "So"),
        (2, None, "user", "First!"), (2, 3, None, "No role."), (2, 3, "assistant", None),
        (3, 1, "user", " \t"), (None, 7, "user", "Lost."), (None, 7, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], TURNS)
    found = {r.conv_id: tuple(r)[1:] for r in R.reports(R.repairs(turns)).collect()}

    def digest(*lines: str) -> str:
        return sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKKDD", digest("system:Be kind.", "user:Hello?", "assistant:Hi.")),
        # The turns numbered 3 follow by role: the one without any comes first.
        2: (0, 1, 0, 0, 2, 3, "KRD", digest("user:First!", "assistant:No role.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest()),
        None: (0, 0, 1, 0, 1, 4, "DD", digest()),
    }
    assert R.reports(R.repairs(turns.limit(0))).count() == 0


def test_equal_however_rows_are_stored(spark):
    draw = random.Random(8)
    rows = [(draw.randrange(40), draw.randrange(12), draw.choice(["user", "assistant", "system"]), draw.choice(["A.", "B?", "C", ""]), None) for _ in range(600)]
    first, second = (sorted(map(str, R.reports(R.repairs(spark.createDataFrame(rows, TURNS).repartition(n))).collect())) for n in (1, 7))
    assert first == second and len(first) == 40

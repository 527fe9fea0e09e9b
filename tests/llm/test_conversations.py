"""Repair of conversations against a search over all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from itertools import product

from turnstile.llm import conversations

ROLES = {"u": "user", "a": "assistant"}


def fault(role: str, text: str, seen: set) -> str | None:
    core = text.strip(" \t\n\v\f\r")
    if not core:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if core[-1] in ".!?" else "truncated"


def every_repair(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """The cheapest of all edits, tried one by one with up to two insertions between turns."""
    seen, faults = set(), []
    for turn in turns:
        faults.append(fault(*turn, seen))
        seen.add(turn)
    paths = [(0, "", ())]
    for k in range(len(turns) + 1):
        paths = [
            (cost + 2 * len(added), edits + "I" * len(added), (*lines, *((r, "") for r in added)))
            for cost, edits, lines in paths
            for added in ("", "u", "a", "ua", "au")
        ]
        if k < len(turns):
            role, text = turns[k]
            late = faults[k] == "truncated"
            grown = [(cost + 3, edits + "D", lines) for cost, edits, lines in paths]
            if faults[k] in (None, "truncated"):
                grown += [(cost + late, edits + "K", (*lines, (role[:1], text))) for cost, edits, lines in paths]
                grown += [(cost + 2 + late, edits + "R", (*lines, (r, text))) for (cost, edits, lines), r in product(paths, "ua")]
            # Of the paths that end alike, only the best can be part of the answer.
            paths = [min(p for p in grown if state(p[2]) == s) for s in {state(p[2]) for p in grown} - {None}]
    cost, edits, lines = min(p for p in paths if state(p[2]) in ("", "a"))
    return cost, edits, "\n".join(f"{ROLES.get(r, 'system')}:{t}" for r, t in lines)


def state(lines: tuple) -> str | None:
    roles = "".join(r for r, _ in lines)
    body = roles.removeprefix("s")
    return None if body != ("ua" * len(body))[: len(body)] else roles[-1:]


def conversation(draw: random.Random) -> list[tuple[str, str]]:
    texts = ["", " \n", "Fine.", "So?", "cut off", "Yes! ", "Well,"]
    return [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool"]), draw.choice(texts)) for _ in range(draw.randrange(1, 8))]


def test_repairs_match_a_search_over_all_edits(spark):
    draw = random.Random(7)
    chats = {i: conversation(draw) for i in range(120)}
    rows = [(i, k, role, text, "other") for i, turns in chats.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rank string").repartition(5)
    repaired, report = conversations.repaired_conversations(table)
    digests = dict(conversations.conversation_digests(repaired).collect())
    found = {r.conv_id: r for r in report.collect()}
    assert set(found) == set(chats)
    for i, turns in chats.items():
        cost, edits, text = every_repair(turns)
        assert (found[i].cost, found[i].audit) == (cost, edits), turns
        assert digests.get(i, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
        roles = [r[:1] for r, _ in turns]
        assert found[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
        assert found[i].gaps == 0


def test_blocks_of_a_long_conversation_are_repaired_as_one():
    draw = random.Random(3)
    for _ in range(200):
        letters = "".join(draw.choice("suaaauuSUAo1234") for _ in range(draw.randrange(1, 30)))
        whole = conversations.plan_repair([letters])
        for size in (1, 4, 7):
            parts = conversations.plan_repair([letters[k : k + size] for k in range(0, len(letters), size)])
            assert parts[:2] == whole[:2]
            assert ",".join(parts[2]).replace(",", "") == whole[2][0].replace(",", "")


def test_odd_turns(spark):
    """Nulls in every column, repeated rows, a gap and one conversation that spans several blocks."""
    long = [(9, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(2 * conversations.BLOCK + 10)]
    rows = [(1, 0, "user", "Hi?"), (1, 0, "user", "Hi?"), (1, 4, "assistant", "Yes."), (2, None, None, None), (None, 1, "user", "Who?"), *long]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired, report = conversations.repaired_conversations(table)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found[1] == (3, 0, 1, 0, 1, 3, "KDK")
    assert found[2] == (0, 1, 0, 0, 0, 3, "D")
    assert found[None] == (0, 0, 0, 0, 0, 2, "KI")
    assert found[9] == (0, 0, 0, 0, 0, 0, "K" * len(long))
    assert [(r.role, r.text) for r in repaired.where("conv_id is null").orderBy("rank", "step").collect()] == [("user", "Who?"), ("assistant", "")]
    assert repaired.where("conv_id = 9").count() == len(long)

    repaired, report = conversations.repaired_conversations(table.where("false"))
    assert repaired.count() == report.count() == conversations.conversation_digests(repaired).count() == 0

"""Repair of transcripts against a plain search. All chat turns, and the faults in them, are made up for the tests."""

import hashlib
import random
import re

import pytest

from tillwright.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string, seen int, edit string"
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def table(spark, rows):
    """The further columns have names that the repair uses itself."""
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows, found):
    """(cost, edits, lines) of the best repair, with the whole text of edits kept for every state."""
    def offer(to, end, way):
        if end not in to or way < to[end]:
            to[end] = way

    def insert(ways):
        for _ in range(4):
            for end, (cost, edits, out) in list(ways.items()):
                offer(ways, NEXT[end][0], (cost + 5, edits + "I", out + [f"{NEXT[end]}:"]))
        return ways

    ways = {"": (0, "", [])}
    for (_, role, text), fault in zip(rows, found, strict=True):
        after = {}
        for end, (cost, edits, out) in insert(ways).items():
            offer(after, end, (cost + 2, edits + "D", out))
            if fault not in ("blank", "duplicate"):
                price = cost + 5 * (fault == "truncated")
                offer(after, NEXT[end][0], (price + 1, edits + "R", out + [f"{NEXT[end]}:{text}"]))
                if role[:1] == NEXT[end][0] or (end == "" and role[:1] == "s"):
                    offer(after, role[:1], (price, edits + "K", out + [f"{role}:{text}"]))
        ways = after
    return min(way for end, way in insert(ways).items() if end in ("", "a"))


def made_up(rng, length):
    roles = rng.choice([["user"], ["user", "assistant"], ["user", "assistant", "system"], ["user", "assistant", "tool", ""]])
    texts = ["", " \t\n", "Fine.", "And then", "Why?\n", "é!", "x\xa0"]
    return [(i, rng.choice(roles), rng.choice(texts) if rng.random() < 0.3 else f"t{i}{rng.choice(['.', ''])}") for i in range(length)]


def test_reports_equal_a_plain_search(spark):
    rng = random.Random(7)
    talks = {i: made_up(rng, rng.choice([1, 2, 3, 5, 9, 60])) for i in range(300)}
    got = {r.conv_id: r for r in conversations.repair_report(table(spark, [(c, *r) for c, t in talks.items() for r in t])).collect()}
    assert got.keys() == talks.keys()
    for c, rows in talks.items():
        found = faults(rows)
        cost, edits, out = cheapest(rows, found)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
        assert tuple(got[c]) == (c, 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
                                 sum(p not in ("su", "ua", "au") for p in pairs), cost, edits,
                                 hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_repaired_turns_with_nulls_ties_and_gaps(spark):
    rows = [(1, 5, "assistant", "Hello."), (1, None, "user", "Hi."), (1, 7, None, "What now?"), (1, 7, "user", None),
            (1, 9, "assistant", "Go."), (1, 9, "assistant", "Go."), (None, 0, "user", "Alone."), (2, 0, "system", "Only this.")]
    got = conversations.repair(table(spark, rows)).orderBy("conv_id", "place", "turn").collect()
    assert [tuple(r)[1:] for r in got if r.conv_id == 1 and r.place is not None] == [
        (0, None, "K", "user", "Hi."), (1, 5, "K", "assistant", "Hello."), (2, 7, "R", "user", "What now?"), (3, 9, "K", "assistant", "Go.")]
    assert sorted((r.turn, r.text) for r in got if r.conv_id == 1 and r.place is None) == [(7, " "), (9, "Go.")]
    assert [(r.conv_id, r.edit) for r in got if r.conv_id != 1] == [(None, "D"), (2, "D")]
    report = {r.conv_id: r for r in conversations.repair_report(table(spark, rows)).collect()}
    assert (report[1].gaps, report[1].blank, report[1].duplicate, report[1].cost) == (2, 1, 1, 5)


def test_no_conversations_and_a_very_long_turn(spark):
    assert conversations.repair_report(table(spark, [])).count() == 0
    assert conversations.repair(table(spark, [])).count() == 0
    long = "word " * 400_000 + "."
    row = conversations.repair_report(table(spark, [(1, 0, "user", long), (1, 1, "assistant", long)])).first()
    assert row.audit == "KK" and row.repaired_sha256 == hashlib.sha256(f"user:{long}\nassistant:{long}".encode()).hexdigest()


@pytest.mark.parametrize("roles", ["ua", "uaa", "suaua"])
def test_edits_leave_memory_once_they_are_final(roles):
    repair, waiting = conversations.Repair(), 0
    for i in range(3000):
        waiting += 1 - sum(1 for _ in repair.add(roles[i % len(roles)], "blank" if i % 11 == 5 else None))
        assert waiting < 30
    rest, _ = repair.finish()
    assert len(rest) == waiting

"""Conversation repair against a search over all edits; every chat turn here is made up for the tests."""

import hashlib
import heapq
import random
import re

from tickbars.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, print string, audit string"


def faults(rows):
    seen = set()
    for role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        yield "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))


def best_repair(rows):
    """Cost, edits and repaired lines by trying edits in order of cost and letters."""
    marks = list(faults(rows))
    queue = [(0, "", 0, ())]
    while queue:
        cost, edits, at, kept = heapq.heappop(queue)
        initials = "".join(r[0][:1] or "?" for r in kept)
        if not re.fullmatch(r"(s?(ua)*u?)?", initials):
            continue
        if at == len(rows) and re.fullmatch(r"(s?(ua)+)?", initials):
            return cost, edits, [f"{r}:{t}" for r, t in kept]
        for role in ("user", "assistant"):
            if len(kept) <= len(rows) + 2:
                heapq.heappush(queue, (cost + 2, edits + "I", at, (*kept, (role, ""))))
        if at == len(rows):
            continue
        heapq.heappush(queue, (cost + 3, edits + "D", at + 1, kept))
        if marks[at] in ("", "truncated"):
            extra, (own, text) = marks[at] == "truncated", rows[at]
            heapq.heappush(queue, (cost + extra, edits + "K", at + 1, (*kept, (own, text))))
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + extra + 2, edits + "R", at + 1, (*kept, (role, text))))


def test_repairs_equal_a_search_over_all_edits(spark):
    r = random.Random(3)
    talks = {i: [(r.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                  r.choice(["Fine.", "And\nthen? ", "cut of", " \t", "", "Yes!", f"Row {r.random()}."]))
                 for _ in range(r.randint(1, 6))] for i in range(150)}
    talks |= {1000 + i: [("user", "Why?"), ("assistant", "So.")] for i in range(40)}
    rows = [(c, 2 * t, role, text, "x", "y") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    r.shuffle(rows)
    found = {x.conv_id: x for x in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == set(talks)
    for conv_id, talk in talks.items():
        row, marks = found[conv_id], list(faults(talk))
        cost, edits, lines = best_repair(talk)
        assert (row.cost, row.audit) == (cost, edits), talk
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(marks.count, ["blank", "duplicate", "truncated"]))
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert row.gaps == len(talk) - 1


def test_odd_rows_and_long_conversations(spark):
    rows = [(1, None, "user", "Hello?", None, None), (1, 5, "assistant", "Yes.", None, None), (2, None, None, None, None, None),
            *[(3, i, "ua"[i % 2], f"Row {i}.", None, None) for i in range(30_000)]]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert (found[1].gaps, found[1].audit, found[1].cost) == (0, "KK", 0)
    assert (found[2].gaps, found[2].blank, found[2].audit) == (0, 1, "D")
    assert found[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[3].audit == "K" * 30_000
    assert repair_conversations(table.limit(0)).collect() == []

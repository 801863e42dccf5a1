"""Conversation repair against a search over all edits.  The chat turns are made up for the tests."""

import heapq
import random
from hashlib import sha256

from tributary.llm.conversations import cheapest_edits, repair_report

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(rows):
    """Cheapest edits of marked rows, and the repaired turns, by trying every edit in order of cost."""
    queue, seen = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit, out
        for name in ("user", "assistant"):
            if name[0] in NEXT[last]:
                heapq.heappush(queue, (cost + 3, audit + "I", at, name[0], [*out, f"{name}:"]))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, last, out))
            if fault in (None, "truncated"):
                extra = 3 * (fault is not None)
                if role[:1] and role[:1] in NEXT[last]:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role[0], [*out, f"{role}:{text}"]))
                for name in ("user", "assistant"):
                    if name[0] in NEXT[last]:
                        heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, name[0], [*out, f"{name}:{text}"]))


def expected(turns):
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, *(x or 0 for x in t[:1]), *t[1:]))
    seen, rows = set(), []
    for _, role, text in turns:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        rows.append((role, text, "blank" if not shown else "duplicate" if (role, text) in seen
                     else None if shown[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = {t for t, *_ in turns if t is not None}
    cost, audit, out = search(rows)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(r[2] == fault for r in rows) for fault in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False)),
            cost, audit, sha256("\n".join(out).encode()).hexdigest())


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(3)
    texts = ["Hello there.", "Why?", "and then", "", " \n", None, "Ünï!\n", "ok\x00.", "so"]
    chats = {i: [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                  rng.choice(texts)) for _ in range(rng.randint(1, 9))] for i in range(300)}
    chats[300] = [(i, "user" if i % 3 else "assistant", f"turn {i}{'.' if i % 5 else ''}") for i in range(3_000)]
    rows = [(i, *turn, "clash") for i, turns in chats.items() for turn in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "Hi.", "clash")], "conv_id long, turn long, role string, text string, audit string")
    ids = table.select("conv_id").unionByName(spark.createDataFrame([(999,)], "conv_id long"))
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(table, ids).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert found == {i: expected(turns) for i, turns in chats.items()}
    assert repair_report(table.limit(0), table.limit(0)).count() == 0


def test_shared_endings_are_worked_out_once(monkeypatch):
    from tributary.llm import conversations
    made = []
    step = conversations.node_before
    monkeypatch.setattr(conversations, "node_before", lambda mark, node: made.append(mark) or step(mark, node))
    signatures = sorted(["uaua", "xaua", "suaua", "ua", "aua", "Uaua"], key=lambda s: s[::-1])
    assert {s: cost for s, cost, _ in cheapest_edits(signatures)} == {
        "uaua": 0, "xaua": 7, "suaua": 0, "ua": 0, "aua": 3, "Uaua": 3}
    assert len(made) == len({s[i:] for s in signatures for i in range(len(s))})

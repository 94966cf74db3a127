"""Repaired conversations against a search of all edits; all turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from touchline.llm import conversations


def slow(turns):
    """The cheapest edits, found by always extending the cheapest and then the first in order."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        last = roles[-1:]
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        after = "a" if last == "u" else "u"
        found = [("I", 2, 0, after)]
        if at < len(turns):
            role, extra = turns[at].lower(), turns[at].isupper()
            found.append(("D", 3, 1, ""))
            if role != "-":
                found.append(("R", 2 + extra, 1, after))
                if role == after or role == "s" and not last:
                    found.append(("K", extra, 1, role))
        for name, price, used, more in found:
            heapq.heappush(heap, (cost + price, edits + name, at + used, roles + more))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(4)
    for _ in range(3000):
        turns = "".join(rng.choices("suaxSUAX-", weights=[1, 5, 5, 1, 1, 1, 1, 1, 2], k=rng.randint(0, 9)))
        assert conversations.cheapest_edits(turns) == slow(turns), turns


def test_bounds_never_exceed_the_cost():
    rng = random.Random(5)
    for _ in range(500):
        turns = "".join(rng.choices("suaxSUAX-", k=rng.randint(0, 8)))
        assert conversations.least_costs(turns)[conversations.START] <= slow(turns)[0]


def test_long_damaged_conversations_are_mended():
    rng = random.Random(6)
    turns = "s" + "".join(rng.choice("uaUA-s") if rng.random() < 0.2 else "ua"[k % 2] for k in range(20_000))
    cost, edits = conversations.cheapest_edits(turns)
    assert cost > 0 and len(edits) >= len(turns)
    assert conversations.cheapest_edits("a" * 3000)[0] == 3000


def test_audits_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!  \n"),
        (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, 5, "user", " \t"), (2, 9, "user", "And then"), (2, None, None, "x."),
        (3, None, "assistant", None), (3, None, "assistant", ""),
        (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
        (5, 0, "", "No role."), (5, 1, "System", "Odd."),
    ]
    table = spark.createDataFrame([(*r, "z", 0) for r in rows],
                                  "conv_id long, turn long, role string, text string, conv string, part int")
    audits = conversations.audit(table)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (4, 1, 1, 1, 4, found[2][5], found[2][6]),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        5: (0, 0, 0, 0, 1, 4, "RR"),
    }
    assert found[2][5:] == slow("xu--U")
    repaired = conversations.repair(table, audits)
    by_conv: dict = {}
    for r in repaired.collect():
        by_conv.setdefault(r.conv_id, []).append((r.turn, f"{r.role}:{r.text}"))
    assert by_conv[1] == [(0, "system:Be kind."), (1, "user:Hello?"), (2, "assistant:Hi!  \n")]
    assert by_conv[5] == [(0, "user:No role."), (1, "assistant:Odd.")]
    assert 3 not in by_conv
    for turns in by_conv.values():
        assert re.fullmatch("s?(ua)+", "".join(t[0] for _, t in turns)) and [k for k, _ in turns] == list(range(len(turns)))
    assert {r.conv_id: r.sha256 for r in conversations.digests(repaired).collect()} == {
        c: hashlib.sha256("\n".join(t for _, t in turns).encode()).hexdigest() for c, turns in by_conv.items()}
    nothing = table.where("false")
    assert conversations.repair(nothing, conversations.audit(nothing)).count() == 0

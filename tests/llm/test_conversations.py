"""Repair of conversations against a uniform-cost search over all edits, and hand-written cases."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

from skymart.llm import conversations as conv


def least(codes: str) -> tuple[int, str]:
    """The cheapest edits, ties by alphabet, from the rules alone."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(heap)
        if at == len(codes) and last in ("", "a"):
            return cost, letters
        if (at, last) in done:
            continue
        done.add((at, last))
        follows = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, letters + "I", at, follows))
        if at < len(codes):
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, last))
            if codes[at] not in "bd":
                extra, kind = int(codes[at].isupper()), codes[at].lower()
                heapq.heappush(heap, (cost + 2 + extra, letters + "R", at + 1, follows))
                if kind == follows or (kind == "s" and last == ""):
                    heapq.heappush(heap, (cost + extra, letters + "K", at + 1, kind))


def test_search_finds_the_first_of_the_cheapest_repairs():
    for length in range(4):
        for codes in map("".join, itertools.product("suaxSUAXbd", repeat=length)):
            assert conv.repair(codes) == least(codes), codes
    rng = random.Random(3)
    for _ in range(600):
        damage = rng.choice([0.02, 0.1, 0.4])
        codes = "".join(rng.choice("suaxSUAXbd") if rng.random() < damage else c for c in "ua" * rng.randint(3, 60))
        assert conv.repair(codes) == least(codes), codes


def sha(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repairs_of_small_conversations(spark):
    # Made-up chat turns for the test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One?"), (2, 3, "user", "Two?"), (2, 4, "assistant", "It breaks off"), (2, 4, "assistant", "It breaks off"),
        (3, None, "user", " \t\n"), (3, None, None, None),
        (4, 7, "assistant", "Alone."), (4, 8, "tool", "Data."),
        (None, 1, "user", "No id?"), (None, 2, "assistant", "None."),
    ]
    turns = spark.createDataFrame([(*r, "x", 5) for r in rows], "conv_id long, turn long, role string, text string, code string, phase int").repartition(4)
    listed = spark.createDataFrame([(1,), (6,), (6,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conv.repair_conversations(turns, listed).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hello?", "assistant:Hi.")),
        2: (2, 0, 1, 1, 2, 6, "KIKKD", sha("user:One?", "assistant:", "user:Two?", "assistant:It breaks off")),
        3: (0, 2, 0, 0, 1, 6, "DD", sha("")),
        4: (0, 0, 0, 0, 1, 4, "RR", sha("user:Alone.", "assistant:Data.")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:No id?", "assistant:None.")),
        6: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_one_very_long_conversation(spark):
    turns = spark.range(60_000).selectExpr(
        "1 as conv_id", "id as turn", "if(id % 2 = 0 or id % 1000 = 501, 'user', 'assistant') as role", "concat('turn ', id, '.') as text")
    row = conv.repair_conversations(turns).first()
    assert (row.cost, row.illegal, len(row.audit), row.audit.count("R")) == (120, 120, 60_000, 60)


def test_no_turns(spark):
    assert conv.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

"""Conversation repair against a plain shortest path over all lists of edits.

All turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

from tallyspark.llm.dialogue import MUST_GO, block_tables, cheapest_edits, plan_repairs, repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"
SOUND = re.compile(r"(s?(ua)+)?")


def plain_edits(symbols):
    """Cheapest edits by Dijkstra's algorithm; among equal costs the least text comes off the heap first."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(symbols) and SOUND.fullmatch(roles):
            return cost, edits
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        if edits.count("I") <= len(symbols) + 2:
            for role in "ua":
                heapq.heappush(heap, (cost + 3, edits + "I", at, roles + role))
        if at < len(symbols):
            symbol = symbols[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles))
            if symbol != MUST_GO:
                extra = 3 * (symbol >= 4)
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + "sua?"[symbol % 4]))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 3, edits + "R", at + 1, roles + role))
    raise AssertionError("no edits found")


def test_cheapest_edits_equal_plain_search():
    for length in range(4):
        for symbols in itertools.product(range(9), repeat=length):
            assert cheapest_edits(bytes(symbols)) == plain_edits(symbols), symbols
    rng = random.Random(1)
    for _ in range(300):
        symbols = [rng.choice([0, 1, 1, 2, 2, 3, 5, 6, 8]) for _ in range(rng.randint(4, 8))]
        assert cheapest_edits(bytes(symbols)) == plain_edits(symbols), symbols


def test_few_vectors_occur():
    assert len(block_tables()[0]) < 200


def test_faults_edits_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi! "), (1, 5, "user", "More"), (1, 5, "user", "More"), (1, 6, "assistant", " \n"),
        (2, None, "tool", "Result."), (2, 3, None, None),
        (3, 1, "assistant", "Yes."), (3, 2, "user", "Yes."),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    turns = spark.createDataFrame([(*r, "kept", 7) for r in rows], SCHEMA)
    plans = {r.conv_id: tuple(r)[1:] for r in plan_repairs(turns).collect()}
    assert plans == {
        1: (2, 1, 1, 1, 1, 12, "KKKDDD"),
        2: (0, 1, 0, 0, 1, 8, "DD"),
        3: (0, 0, 0, 0, 0, 6, "IKKI"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = repair_turns(turns, plan_repairs(turns)).collect()
    by_conv = {key: [(r.role, r.text) for r in sorted(repaired, key=lambda r: r.place) if r.conv_id == key] for key in plans}
    assert by_conv[None] == [("user", "Who?"), ("assistant", "Me.")] and by_conv[2] == []
    for r in repair_report(turns).collect():
        assert SOUND.fullmatch("".join(role[0] for role, _ in by_conv[r.conv_id]))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in by_conv[r.conv_id]).encode()).hexdigest()


def test_long_conversation_and_empty_table(spark):
    rows = [(1, n, "user" if n % 3 else "assistant", f"Turn {n}." + "x" * (n % 7 == 0), "kept", 7) for n in range(5_000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    report = repair_report(turns).collect()
    assert len(report) == 1 and len(report[0].audit) >= 5_000
    assert repair_report(turns.where("false")).count() == 0

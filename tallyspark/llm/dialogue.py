"""Repairing the structure of conversations with the fewest edits.

A sound conversation is an optional system turn followed by pairs of user and
assistant turns. Turns are kept (K), given the other role (R), deleted (D), or
inserted without text (I); ``COSTS`` prices the edits. Of all cheapest lists of edits
the alphabetically least one is taken.

What a conversation's end costs, seen from each of the four states of that pattern,
is a small vector. Its differences take few distinct values, so the vectors are
numbered, and a table tells for each vector and each possible block of four turns
which vector precedes the block and what the block adds to the cost. Conversations
are read through that table from their end; then the blocks are opened one by one to
write down the edits. Each vector also ranks the edit lists of its states, which is
what makes ties come out right.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyspark.llm.common import send_small_batches
from tallyspark.operators.lineage import cut_lineage

COSTS = {"rerole": 3, "delete": 4, "insert": 3, "truncated": 3}
BLOCK = 4
BLANKS = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EXPECTED = ("user", "user", "assistant", "user")
FOLLOWING = (2, 2, 3, 2)
AT_END = ("", "II", "I", "")

# Symbols of a turn: its role, plus 4 if its text is cut short; turns that must go; padding.
ROLES = "sua"
MUST_GO, PADDING, SYMBOLS = 8, 9, 10


def _options(symbol: int, state: int) -> Iterator[tuple[int, str, int]]:
    """Cost, edit and next state of each way to treat a turn."""
    yield COSTS["delete"], "D", state
    if symbol == MUST_GO:
        return
    role, extra = symbol % 4, COSTS["truncated"] * (symbol >= 4)
    if role < 3 and ROLES[role] == EXPECTED[state][0]:
        yield extra, "K", FOLLOWING[state]
    elif role == 0 and state == 0:
        yield extra, "K", 1
    yield extra + COSTS["rerole"], "R", FOLLOWING[state]


def _numbered(costs: list[int], texts: list) -> tuple[tuple, int]:
    """Costs above the least, ranks of the edit lists, and that least cost."""
    least, order = min(costs), sorted(set(texts))
    return (tuple(c - least for c in costs), tuple(map(order.index, texts))), least


@functools.cache
def block_tables() -> tuple[list, list, list, np.ndarray, np.ndarray]:
    """Vectors, their decisions per symbol and state, the vector before each symbol,
    and the two block tables: the vector before a block and the cost it adds."""
    end, _ = _numbered([COSTS["insert"] * len(t) for t in AT_END], list(AT_END))
    vectors, number, decisions, steps = [end], {end: 0}, [], []
    for costs, ranks in vectors:  # grows while new vectors turn up
        decisions.append([])
        steps.append([])
        for symbol in range(PADDING):
            best = []
            for state in range(4):
                ways = []
                for inserts in range(3):
                    ways += [
                        (inserts * COSTS["insert"] + cost + costs[after], "I" * inserts + edit, ranks[after], after)
                        for cost, edit, after in _options(symbol, state)
                    ]
                    state = FOLLOWING[state]
                best.append(min(ways))
            before, added = _numbered([b[0] for b in best], [b[1:3] for b in best])
            if before not in number:
                number[before] = len(vectors)
                vectors.append(before)
            decisions[-1].append([(edits, after) for _, edits, _, after in best])
            steps[-1].append((number[before], added))
        steps[-1].append((len(steps) - 1, 0))
    step = np.array(steps)
    preceding, added = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), dtype=int)
    for _ in range(BLOCK):  # puts one more turn in front
        added = (added[:, :, None] + step[preceding, :, 1]).reshape(len(vectors), -1)
        preceding = step[preceding, :, 0].reshape(len(vectors), -1)
    return vectors, decisions, step[:, :, 0].tolist(), preceding, added


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and edits of one conversation, given the symbols of its turns."""
    vectors, decisions, one_before, preceding, added = block_tables()
    symbols = bytes([PADDING]) * (-len(symbols) % BLOCK) + symbols
    vector, cost, ends = 0, 0, []
    for start in range(len(symbols) - BLOCK, -1, -BLOCK):
        block = 0
        for symbol in reversed(symbols[start : start + BLOCK]):
            block = block * SYMBOLS + symbol
        ends.append(vector)
        cost += int(added[vector, block])
        vector = int(preceding[vector, block])
    cost += vectors[vector][0][0]

    state, edits = 0, []
    for start in range(0, len(symbols), BLOCK):
        # Open the block from its end to learn the vector after each of its turns.
        after, vector = [], ends.pop()
        for symbol in reversed(symbols[start : start + BLOCK]):
            after.append(vector)
            vector = one_before[vector][symbol]
        for symbol in symbols[start : start + BLOCK]:
            vector = after.pop()
            if symbol != PADDING:
                edit, state = decisions[vector][symbol][state]
                edits.append(edit)
    return cost, "".join(edits) + AT_END[state]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _task(make: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> Callable:
    """A ``mapInArrow`` function from ``make``, which turns the rows of a sorted
    partition, conversation by conversation, into rows of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = make(_rows(batches))
        while rows := list(islice(made, 1_000)):
            columns = zip(zip(*rows, strict=True), arrow_schema.types, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], schema=arrow_schema)

    return run


def _plans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        seen, symbols, before = set(), bytearray(), None
        faults, illegal, numbers = [0, 0, 0], 0, [None, None, 0]
        for _, turn, role, fault, mark in turns:
            if turn is not None and turn != numbers[1]:
                numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
            illegal += before is not None and before + role not in ("su", "ua", "au")
            before = role
            kind = 0 if fault == "blank" else 1 if mark in seen else 2 if fault == "truncated" else None
            seen.add(mark)
            if kind is not None:
                faults[kind] += 1
            place = ROLES.find(role) if role else -1
            symbols.append(MUST_GO if kind in (0, 1) else place % 4 + 4 * (kind == 2))
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers[2] else 0
        yield conv_id, gaps, *faults, illegal, *cheapest_edits(bytes(symbols))


def _repairs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply each conversation's edits, which come before its turns."""
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        edits, state, place, at = next(turns)[3], 0, 0, 0

        def inserted() -> Iterator[tuple]:
            nonlocal state, place, at
            while edits[at : at + 1] == "I":
                yield conv_id, place, None, EXPECTED[state], ""
                state, place, at = FOLLOWING[state], place + 1, at + 1

        for _, turn, role, text in turns:
            yield from inserted()
            edit, at = edits[at], at + 1
            if edit != "D":
                yield conv_id, place, turn, role if edit == "K" else EXPECTED[state], text
                state = 1 if edit == "K" and role[0] == "s" else FOLLOWING[state]
                place += 1
        yield from inserted()


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        digest = hashlib.sha256()
        for _, place, _, role, text in turns:
            digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
        yield conv_id, digest.hexdigest()


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, and a mark that equal turns share."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    mark = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), mark.alias("mark"))


ORDER = ["conv_id", "turn", "role", "mark"]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it.

    ``turns`` has ``conv_id, turn, role, text``. A turn is *blank* (nothing but white
    space), a *duplicate* of an earlier one, or *truncated* (its last character is no
    ``.``, ``!`` or ``?``); the first that applies counts. Blank turns and duplicates
    must go, truncated ones cost extra if they stay. ``gaps`` counts missing turn
    numbers and ``illegal`` neighbours whose roles don't follow each other. Turns are
    read by number, missing numbers first, and equal numbers by role. Missing roles and
    texts count as a blank. Conversations without an id are one conversation.

    Only roles, faults and marks are shuffled, not the texts.
    """
    send_small_batches()
    id_type = turns.schema["conv_id"].dataType.simpleString()
    body = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(body == "", "blank").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    slim = _prepared(turns).select("conv_id", F.col("turn").cast("long"), F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"), "mark", "role")
    schema = f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    placed = slim.repartition("conv_id").sortWithinPartitions(*ORDER).drop("role")
    return placed.mapInArrow(_task(_plans, schema), schema)


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, turn, role, text``.

    ``place`` numbers the turns that are left from 0; inserted ones have no ``turn``.
    The rows of a conversation lie in one partition, in order. Its turns pass through
    their task one by one, so a conversation may be larger than memory.
    """
    id_type, turn_type = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    schema = f"conv_id {id_type}, place long, turn {turn_type}, role string, text string"
    edits = plans.select("conv_id", F.lit(0).alias("part"), F.col("audit").alias("text"))
    rows = _prepared(turns).withColumn("part", F.lit(1)).unionByName(edits, allowMissingColumns=True)
    placed = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", *ORDER[1:])
    return placed.select("conv_id", "turn", "role", "text").mapInArrow(_task(_repairs, schema), schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``, a digest of the repaired conversation:
    ``role:text`` of each turn, joined by line ends."""
    plans = cut_lineage(plan_repairs(turns))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    digests = repair_turns(turns, plans).mapInArrow(_task(_digests, schema), schema).withColumnRenamed("conv_id", "_id")
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(*plans.columns, digest)

"""Repair of the structure of conversations: an optional system message, then user and assistant in turns.

Blank and repeated messages are deleted. The other edits are chosen so that they cost least together:
keep a message, give it the role that fits, delete it, or insert an empty one. Among the cheapest
lists of edits, the first in alphabetical order counts.

Where a conversation stands is one of four states, so the costs of all ways to a message are four
numbers. Hirschberg's method needs no more: costs from the start and from the end meet at the middle
message and show the state there, and both halves are solved in the same way. A task holds one byte for
each message of a conversation, and its texts only while they pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: States: nothing yet, after the system's message, after the user's, after the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Cost and edits of what must still be inserted at the end.
ENDINGS = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}
INITIALS = "sua"
LEGAL = {"su", "ua", "au"}
FINE, CUT_OFF, GONE = range(3)


def fitting(state: int) -> int:
    """The state after a user's or assistant's message that fits."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def moves(code: int) -> dict[tuple[int, int], tuple[int, str]]:
    """(state before, state after) to the least cost and edits of a message, with what is inserted before
    it. ``code`` is 4 * fault + place of the role's initial in INITIALS, or 3."""
    fault, initial = divmod(code, 4)
    least: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        state, inserted = before, 0
        while inserted < 3:
            options = [(state, DELETE, "D")]
            if fault != GONE:
                more = TRUNCATED if fault == CUT_OFF else 0
                options.append((fitting(state), REROLE + more, "R"))
                if initial == 0 and state == START:
                    options.append((SYSTEM, KEEP + more, "K"))
                if initial in (1, 2) and fitting(state) == initial + 1:
                    options.append((fitting(state), KEEP + more, "K"))
            for after, cost, edit in options:
                way = (cost + INSERT * inserted, "I" * inserted + edit)
                least[before, after] = min(way, least.get((before, after), way))
            state, inserted = fitting(state), inserted + 1
    return least


@lru_cache(maxsize=1 << 16)
def forward(ways: tuple, code: int) -> tuple[tuple, int]:
    """The best ways to each state after one more message, and what all of them cost more.

    A way is (cost above the cheapest, rank of its edits in alphabetical order), or None. No list of
    edits up to a message is the start of another one, so ranks are all that later ties need.
    """
    best: dict[int, tuple] = {}
    for (before, after), (cost, edits) in moves(code).items():
        if ways[before] is not None:
            way = (ways[before][0] + cost, ways[before][1], edits)
            best[after] = min(way, best.get(after, way))
    base = min(way[0] for way in best.values())
    ranks = {way[1:]: k for k, way in enumerate(sorted(best.values(), key=lambda way: way[1:]))}
    return tuple((best[s][0] - base, ranks[best[s][1:]]) if s in best else None
                 for s in range(4)), base


@lru_cache(maxsize=1 << 16)
def backward(costs: tuple, code: int) -> tuple:
    """Least costs from each state before a message to the end, above the cheapest."""
    found = [min((cost + costs[after] for (before, after), (cost, _) in moves(code).items()
                  if before == state and costs[after] is not None), default=None) for state in range(4)]
    base = min(x for x in found if x is not None)
    return tuple(None if x is None else x - base for x in found)


def only(state: int, value: object) -> tuple:
    return tuple(value if s == state else None for s in range(4))


def crossing(ways: tuple, costs: tuple) -> int:
    """The state that the cheapest way passes, the alphabetically first one of several."""
    return min((way[0] + cost, way[1], state) for state, (way, cost) in enumerate(zip(ways, costs))
               if way is not None and cost is not None)[2]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and edits of a conversation: K, R, D and I for messages kept, given a role, deleted and
    inserted."""
    total, ways = 0, only(START, (0, 0))
    for code in codes:
        ways, more = forward(ways, code)
        total += more
    last = crossing(ways, tuple(ENDINGS[s][0] for s in range(4)))
    edits: list[str] = []
    todo = [(0, len(codes), START, last)] if codes else []
    while todo:
        start, stop, before, after = todo.pop()
        if stop - start == 1:
            edits.append(moves(codes[start])[before, after][1])
            continue
        middle = (start + stop) // 2
        there, back = only(before, (0, 0)), only(after, 0)
        for k in range(start, middle):
            there = forward(there, codes[k])[0]
        for k in range(stop - 1, middle - 1, -1):
            back = backward(back, codes[k])
        state = crossing(there, back)
        todo += [(middle, stop, state, after), (start, middle, before, state)]
    return total + ways[last][0] + ENDINGS[last][0], "".join(edits) + ENDINGS[last][1]


class Conversation:
    """What is known of the conversation whose messages pass."""

    def __init__(self, conv_id: int):
        self.conv_id, self.codes, self.faults = conv_id, bytearray(), [0, 0, 0]
        self.turns = self.illegal = 0
        self.first = self.turn = self.initial = self.edits = None
        self.digest, self.state, self.place, self.cost, self.at = hashlib.sha256(), START, 0, 0, 0

    def see(self, turn: int | None, initial: str, fault: int) -> None:
        """Note a message's fault: 0 for none, 1 blank, 2 cut off, 3 repeated."""
        if fault:
            self.faults[fault - 1] += 1
        if self.initial is not None and self.initial + initial not in LEGAL:
            self.illegal += 1
        self.initial = initial
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        place = INITIALS.find(initial) if initial else -1
        self.codes.append(4 * (FINE, GONE, CUT_OFF, GONE)[fault] + (3 if place < 0 else place))

    def settle(self) -> None:
        if self.edits is None:
            self.cost, self.edits = cheapest_edits(bytes(self.codes))

    def add(self, role: str, text: str) -> tuple:
        self.digest.update(("\n" * (self.place > 0) + f"{role}:{text}").encode())
        self.place += 1
        return self.conv_id, self.place - 1, role, text

    def inserted(self) -> Iterator[tuple]:
        """Messages that the next edits insert."""
        while self.edits[self.at:self.at + 1] == "I":
            self.at, self.state = self.at + 1, fitting(self.state)
            yield self.add(ROLES[self.state], "")

    def repair(self, role: str, text: str) -> Iterator[tuple]:
        """The next message as it is left, after those inserted before it."""
        self.settle()
        yield from self.inserted()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit != "D":
            self.state = SYSTEM if edit == "K" and role[0] == "s" else fitting(self.state)
            yield self.add(role if edit == "K" else ROLES[self.state], text)

    def report(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        blank, cut_off, repeated = self.faults
        return (self.conv_id, gaps, blank, repeated, cut_off, self.illegal, self.cost, self.edits,
                self.digest.hexdigest())


MESSAGES = "conv_id long, place long, role string, text string"
REPORTS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
           "cost long, audit string, repaired_sha256 string")


def _repaired(messages: DataFrame, known: DataFrame | None, reports: bool) -> DataFrame:
    own = messages.select(F.col("conv_id").cast("long").alias("conv_id"),
                          F.col("turn").cast("long").alias("turn"),
                          *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    own = own.withColumns({"head": F.left("text", F.lit(40)),
                           "same": F.unhex(F.sha2(F.col("text").cast("binary"), 256))})
    end = F.rtrim("text", F.lit(WHITE))
    light = own.select(
        "conv_id", "turn", "role", "head", "same", (end == "").alias("blank"),
        F.right(end, F.lit(1)).isin(".", "!", "?").alias("ended"))
    # The faults of all messages of a conversation pass before its texts.
    faults = light.selectExpr(
        "conv_id", "1 AS step", "turn", "role", "head", "same", "CAST(NULL AS STRING) AS text",
        "CASE WHEN blank THEN 1 WHEN row_number() OVER (PARTITION BY conv_id, role, same "
        "ORDER BY turn NULLS FIRST) > 1 THEN 3 WHEN NOT ended THEN 2 ELSE 0 END AS fault")
    texts = own.selectExpr("conv_id", "2 AS step", "turn", "role", "head", "same", "text",
                           "0 AS fault")
    both = faults.unionAll(texts)
    if known is not None:
        both = both.unionAll(known.selectExpr(
            "CAST(conv_id AS LONG)", "0", "CAST(NULL AS LONG)", "''", "''", "CAST('' AS BINARY)", "''",
            "0").distinct())
    ordered = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", "step", F.asc_nulls_first("turn"), "role", "head", "same", "fault")
    names = [f.split()[0] for f in (REPORTS if reports else MESSAGES).split(", ")]

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def closed() -> Iterator[tuple]:
            if now is not None:
                now.settle()
                rest = list(now.inserted())
                yield from [now.report()] if reports else rest

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

        schema = pa.schema([(n, pa.string() if n in ("role", "text", "audit", "repaired_sha256")
                             else pa.int64()) for n in names])
        for batch in batches:
            rows = []
            for conv_id, step, turn, role, text, fault in zip(
                    *(batch[c].to_pylist() for c in ("conv_id", "step", "turn", "role", "text", "fault"))):
                if now is None or now.conv_id != conv_id:
                    rows += closed()
                    now = Conversation(conv_id)
                if step == 1:
                    now.see(turn, role[:1], fault)
                elif step == 2:
                    left = list(now.repair(role, text))
                    rows += [] if reports else left
            yield packed(rows)
        yield packed(list(closed()))

    return ordered.drop("head", "same").mapInArrow(stream, REPORTS if reports else MESSAGES)


def repair_messages(messages: DataFrame) -> DataFrame:
    """The repaired conversations, one row for each message with its ``place`` from 0.

    Messages are taken by turn, those without one first, and by role and start of the text within a turn. A
    null role or text is empty. Repeated rows are repeated messages, so all but the first go.
    """
    return _repaired(messages, None, reports=False)


def repair_reports(messages: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    gaps (turns missing between the first and the last), blank, duplicate, truncated (messages by
    their first fault), illegal (neighbours whose roles don't follow each other), cost, audit (the
    edits) and repaired_sha256 (of the repaired ``role:text`` lines). A conversation that only stands
    in ``known`` has no messages: all counts are 0. Order, nulls and repeated rows: see
    ``repair_messages``.
    """
    return _repaired(messages, known, reports=True)

"""Least-cost repair of conversations whose turns are out of order, missing or damaged.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
turn and an assistant turn.  Each turn is kept, given the other role or deleted, and
empty turns can be inserted.  A depth-first branch and bound finds the cheapest edits, and
among equally cheap ones the first in the order of their initials.  It keeps its open
branches on an explicit stack, leaves those whose cost so far and least cost to
come exceed the best whole solution, and at every node (a turn and the role before it)
drops those that a better branch has reached.

Conversations are streamed in the order of their turns.  Long ones are solved piece by
piece: for each role that a piece can end with, the best edits are carried on, and
turns go out as soon as all of these agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presence.llm.common import bounded_batches

DELETE, INSERT, KEEP, REROLE = "DIKR"
#: What an edit costs.  A truncated turn that isn't deleted costs ``TRUNCATED`` more.
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: Role initial that must follow each state; the empty state is the start.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
PIECE_TURNS = 500

#: Whole numbers of a report; the edits' initials (``audit``) follow them.
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

Best = dict[str, tuple[int, str]]


def cheapest_edits(turns: list[tuple[str, str]], starts: Best, last: bool) -> Best:
    """The least (cost, edits) with which ``turns`` can be left in each state.

    A turn is (role initial, fault): ``blank``, ``duplicate``, ``truncated`` or nothing.
    ``starts`` has what earlier turns cost for each state they can end in.  With ``last``
    only whole conversations count and the result has the best one alone.
    """
    # What the turns from here on cost at least, whatever comes before them.
    least = [0]
    for initial, fault in reversed(turns):
        least.append(least[-1] + (DELETE_COST if fault else 0 if initial in "sua" else REROLE_COST))
    least.reverse()

    # A first solution.  From any state two insertions lead to every other one, so a
    # piece may end that much above its best end, but no more.
    closing = {"": 0, "a": 0, "u": INSERT_COST, "s": 2 * INSERT_COST}
    slack = 0 if last else 2 * INSERT_COST
    limit = min(_plain_cost(turns, state, cost, closing if last else None) for state, (cost, _) in starts.items()) + slack

    nodes: dict[tuple[int, str], tuple[int, str]] = {}
    stack: list[tuple[int, str, int, str]] = []

    def reach(place: int, state: str, cost: int, edits: str) -> None:
        node = place, state
        if cost + least[place] <= limit and (node not in nodes or (cost, edits) < nodes[node]):
            nodes[node] = cost, edits
            stack.append((place, state, cost, edits))

    for state, (cost, edits) in starts.items():
        reach(0, state, cost, edits)
    while stack:
        place, state, cost, edits = stack.pop()
        if nodes[place, state] != (cost, edits) or cost + least[place] > limit:
            continue
        if place == len(turns):
            limit = min(limit, cost + (closing[state] if last else slack))
            if last and closing[state]:
                reach(place, FOLLOWS[state], cost + INSERT_COST, edits + INSERT)
            continue
        initial, fault = turns[place]
        extra = TRUNCATED_COST if fault == "truncated" else 0
        follows = FOLLOWS[state]
        if fault not in ("blank", "duplicate"):  # the last pushed comes first: D, I, K, R
            if initial != follows:
                reach(place + 1, follows, cost + extra + REROLE_COST, edits + REROLE)
            if initial == follows or initial == "s" and not state:
                reach(place + 1, initial, cost + extra, edits + KEEP)
        reach(place, follows, cost + INSERT_COST, edits + INSERT)
        reach(place + 1, state, cost + DELETE_COST, edits + DELETE)
    ends = {state: nodes[len(turns), state] for state in FOLLOWS if (len(turns), state) in nodes}
    if not last:
        return ends
    best = min((s for s in ends if not closing[s]), key=ends.__getitem__)
    return {best: ends[best]}


def _plain_cost(turns: list[tuple[str, str]], state: str, cost: int, closing: dict[str, int] | None) -> int:
    """What it costs to delete every faulty turn and give the others the role that fits."""
    for initial, fault in turns:
        if fault:
            cost += DELETE_COST
        elif initial == FOLLOWS[state] or initial == "s" and not state:
            state = initial
        else:
            cost, state = cost + REROLE_COST, FOLLOWS[state]
    return cost + (closing[state] if closing else 0)


@dataclass
class _Conversation:
    """One conversation as its turns arrive."""

    name: object
    waiting: list[tuple[str, str]] = field(default_factory=list)  # role and text of turns without a final edit
    piece: list[tuple[str, str]] = field(default_factory=list)  # turns not yet searched
    best: Best = field(default_factory=lambda: {"": (0, "")})  # edits of the waiting turns before the piece
    edits: list[str] = field(default_factory=list)  # final ones
    state: str = ""  # after the final edits
    placed: int = 0
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0))
    before: str | None = None
    turn: int | None = None
    first: int | None = None
    turns: int = 0

    def add(self, turn: int | None, role: str, text: str, fault: str) -> list[tuple]:
        initial = role[:1]
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + initial not in LEGAL:
            self.counts["illegal"] += 1
        self.before = initial
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        self.waiting.append((role, text))
        self.piece.append((initial or " ", fault))
        return self.settle(False) if len(self.piece) >= PIECE_TURNS else []

    def settle(self, last: bool) -> list[tuple]:
        """Search the piece; returns the repaired turns that no longer depend on what follows."""
        self.best = cheapest_edits(self.piece, self.best, last)
        self.piece = []
        final = commonprefix([edits for _, edits in self.best.values()])
        self.best = {state: (cost, edits[len(final):]) for state, (cost, edits) in self.best.items()}
        self.edits.append(final)
        out, used = [], 0
        for edit in final:
            role, text = (None, "") if edit == INSERT else self.waiting[used]
            used += edit != INSERT
            if edit == DELETE:
                continue
            self.state = role[:1] if edit == KEEP else FOLLOWS[self.state]
            out.append((self.name, self.placed, role if edit == KEEP else ROLES[self.state], text, None))
            self.placed += 1
        del self.waiting[:used]
        return out

    def close(self) -> list[tuple]:
        out = self.settle(True)
        (cost, _), = self.best.values()
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.turns
        return [*out, (self.name, None, None, None, {"gaps": gaps, **self.counts, "cost": cost, "audit": "".join(self.edits)})]


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """(``id_col``, place, role, text, report): repaired conversations, each with a closing report.

    A conversation's rows lie together in one partition: its repaired turns in order, with
    ``place`` from 0, then a row with ``report`` alone (:data:`COUNTS` and ``audit``).  It counts
    missing turn numbers (gaps), faulty turns and neighbours whose roles may not meet
    (illegal), and has the edits' cost and initials in order: Delete, Insert, Keep, Rerole.

    Turns are ordered by number (nulls first), then role and text.  A turn's first fault
    counts: blank (only white space), duplicate (role and text came earlier) or truncated
    (doesn't end in ``.``, ``!`` or ``?``).  Null roles and texts are one space, and rows
    without an id are one conversation.  An empty role fits nowhere.
    """
    bounded_batches(turns.sparkSession)
    space = " \t\n\x0b\f\r"
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("bigint").alias("turn"),
                        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    # One shuffle: equal turns of a conversation meet where the conversation does.
    earlier = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    ending = F.rtrim("text", F.lit(space))
    fault = (F.when(ending == "", "blank").when(F.col("earlier"), "duplicate")
             .when(~F.substring(ending, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))
    rows = (rows.repartition("id").withColumn("earlier", earlier).withColumn("fault", fault)
            .sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text", "earlier").drop("earlier"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "place", "role", "text", "report"]
    report = pa.struct([*((n, pa.int64()) for n in COUNTS), ("audit", pa.string())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, id_type = None, None

        def table(out: list[tuple]) -> pa.RecordBatch:
            kinds = [id_type, pa.int64(), pa.string(), pa.string(), report]
            columns = zip(*out) if out else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            id_type, out = batch.schema.field("id").type, []
            columns = (batch.column(c).to_pylist() for c in ("id", "turn", "role", "text", "fault"))
            for name, turn, role, text, fault in zip(*columns):
                if open_ is None or open_.name != name:
                    out += open_.close() if open_ else []
                    open_ = _Conversation(name)
                out += open_.add(turn, role, text, fault)
            yield table(out)
        if open_:
            yield table(open_.close())

    counts = ", ".join(f"{name}: bigint" for name in COUNTS)
    return rows.mapInArrow(each, f"id {kind}, place bigint, role string, text string, "
                                 f"report struct<{counts}, audit: string>").withColumnRenamed("id", id_col)

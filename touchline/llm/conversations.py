"""Repairing conversations whose turns are missing, repeated, blank or under the wrong role.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn.  Rows may be kept, given another role or deleted, and empty
turns may be inserted, each at a price.  The cheapest edits are found by
iterative-deepening A*: a depth-first search tries edits in the order of their
initials under a bound on the cost, which rises until a search succeeds, so the
first sequence found is the cheapest and, among equals, the first in order.
States that failed are remembered with the cost that they would need at least.

A conversation's turns pass through one task in order, because each edit depends on
those before it.  No text is held there: a turn takes a few numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from touchline.session import ship_library
from touchline.sources.store import materialize

BLANK = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1  # prices; CUT_OFF is for each truncated turn that stays
START, SYSTEM, USER, ASSISTANT = range(4)  # states: the last turn so far
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEVER = 1 << 60
BATCH = 2048


def wanted(state: int) -> int:
    """The role that an inserted or renamed turn gets."""
    return ASSISTANT if state == USER else USER


def _edits(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """Possible edits in the order of their initials: initial, price, turns used up, next state.

    A turn is its role's initial, upper case if truncated; ``-`` must be deleted and ``$`` is the end.
    """
    role, extra = ROLES.get(turn.lower()), CUT_OFF if turn.isupper() else 0
    after = wanted(state)
    found = [("D", DELETE, 1, state)] if turn != "$" else []
    found.append(("I", INSERT, 0, after))
    if turn not in "$-":
        if role == after or role == SYSTEM and state == START:
            found.append(("K", KEEP + extra, 1, role))
        found.append(("R", REROLE + extra, 1, after))
    return found


EDITS = {turn: [_edits(turn, state) for state in range(4)] for turn in "suaxSUAX-$"}


def least_costs(turns: str) -> list[int]:
    """For each turn and state, a cost that all edits from there on reach at least.

    Turns that must go cost a deletion, and roles that fit nowhere a new role.  Two
    turns of one role in a row need an edit that touches one of them or the gap
    between them, so such pairs that share no turn add up.
    """
    end = len(turns)
    out = [0] * (4 * end + 4)
    out[-4:] = 0, 2 * INSERT, INSERT, 0
    free, after_user, after_assistant = 0, INSERT, 0  # free: nothing is known about the turn before
    system = 0
    for i in range(end - 1, -1, -1):
        turn = turns[i]
        extra = CUT_OFF if turn.isupper() else 0
        if turn == "-":
            free, after_user, after_assistant = free + DELETE, after_user + DELETE, after_assistant + DELETE
        elif turn in "uU":
            free, after_user, after_assistant = after_user + extra, free + INSERT + extra, after_user + extra
        elif turn in "aA":
            free, after_user, after_assistant = after_assistant + extra, after_assistant + extra, free + INSERT + extra
        else:
            free = after_user = after_assistant = free + REROLE + extra
            system = system or REROLE * (turn in "sS")
        out[4 * i:4 * i + 4] = max(0, after_assistant - system), after_assistant, after_user, after_assistant
    return out


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the edits that make a sound conversation of ``turns``."""
    least = least_costs(turns)
    turns += "$"
    accepted = (4 * len(turns) - 4 + START, 4 * len(turns) - 4 + ASSISTANT)
    while True:
        bound = least[START]
        # One entry for each edit made: state, cost left, next edit to try, cheapest way beyond the bound.
        path, initials = [[START, bound, 0, NEVER]], []
        while path:
            node, left, tried, beyond = path[-1]
            if node in accepted:
                return bound - left, "".join(initials)
            edits = EDITS[turns[node >> 2]][node & 3]
            for k in range(tried, len(edits)):
                initial, price, used, state = edits[k]
                following = (node >> 2) + used << 2 | state
                needed = price + least[following]
                if needed <= left:
                    path[-1][2] = k  # looked at again if it fails, for its new least cost
                    path[-1][3] = beyond
                    path.append([following, left - price, 0, NEVER])
                    initials.append(initial)
                    break
                beyond = min(beyond, needed)
            else:
                least[node] = beyond
                path.pop()
                if initials:
                    initials.pop()


def _turns(table: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit(" ")) for c in (role_col, text_col))
    return table.select(F.col(f"`{conv_col}`").alias("conv"), F.col(f"`{turn_col}`").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"))


def _in_order(table: DataFrame, *first: str) -> DataFrame:
    order: list[Column] = [F.col(c) for c in ("conv", *first, "turn", "role", "text")]
    return table.repartition("conv").sortWithinPartitions(*order)


class Judgement:
    """What has been seen of one conversation."""

    def __init__(self) -> None:
        self.codes: list[str] = []
        self.seen: set[bytes] = set()
        self.low = self.last = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before: str | None = None

    def add(self, turn: int | None, initial: str, blank: bool, cut_off: bool, content: bytes) -> None:
        if turn is not None and turn != self.last:
            self.low = turn if self.low is None else self.low
            self.last = turn
            self.distinct += 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = initial
        repeated = content in self.seen
        self.seen.add(content)
        if blank or repeated:
            self.codes.append("-")
            self.blank += blank
            self.duplicate += not blank
        else:
            code = initial if initial in ROLES else "x"
            self.codes.append(code.upper() if cut_off else code)
            self.truncated += cut_off

    def result(self) -> tuple:
        cost, edits = cheapest_edits("".join(self.codes))
        gaps = 0 if self.low is None else self.last - self.low + 1 - self.distinct
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, edits


def audit(table: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
          text_col: str = "text") -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it.

    Returns one row for each ``conv_col``: ``gaps`` (turn numbers missing between the first
    and the last), ``blank``, ``duplicate`` and ``truncated`` turns (the first fault of each counts),
    ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and ``audit`` (initials of
    Delete, Insert, Keep and Rerole).

    Turns are taken by number, nulls first, then by role and text.  Null roles and texts count as one
    space; such a role fits nowhere.  Other columns are ignored, rows with a null id are one
    conversation, and an empty table gives no rows.
    """
    ship_library(table.sparkSession)
    end = F.rtrim(F.col("text"), F.lit(BLANK))
    rows = _in_order(_turns(table, conv_col, turn_col, role_col, text_col)).select(
        "conv", "turn", F.substring("role", 1, 1).alias("initial"), (end == "").alias("blank"),
        (~F.substring(end, -1, 1).isin(*".!?")).alias("cut_off"),
        F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)).alias("content"))
    schema = StructType([StructField(conv_col, rows.schema["conv"].dataType), *StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        form = to_arrow_schema(schema)
        held: list[tuple] = []
        conv, found = None, None

        def out() -> pa.RecordBatch:
            columns = zip(*held) if held else [()] * len(form)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, form)], schema=form)

        for b in batches:
            for key, *turn in zip(*(c.to_pylist() for c in b.columns)):
                if found is None or key != conv:
                    if found:
                        held.append((conv, *found.result()))
                    conv, found = key, Judgement()
                    if len(held) >= BATCH:
                        yield out()
                        held.clear()
                found.add(*turn)
        if found:
            held.append((conv, *found.result()))
        yield out()

    return materialize(rows.mapInArrow(judge, schema), "conversation-audits")


def repair(table: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of all conversations after the edits that ``audit`` found.

    Returns ``conv_col``, ``turn`` (from 0, without gaps), ``role`` and ``text``; inserted turns have
    empty text.  A conversation whose turns all go has no rows.  Each conversation's rows lie together
    and in order.
    """
    ship_library(table.sparkSession)
    edits = audits.select(F.col(f"`{conv_col}`").alias("conv"), F.lit(None).cast("long").alias("turn"),
                          F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("part"))
    turns = _turns(table, conv_col, turn_col, role_col, text_col).withColumn("part", F.lit(1))
    rows = _in_order(edits.unionByName(turns), "part").select("conv", "part", "role", "text")
    schema = StructType([StructField(conv_col, rows.schema["conv"].dataType),
                         *StructType.fromDDL("turn long, role string, text string")])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        form = to_arrow_schema(schema)
        held: list[tuple] = []
        conv, edits, at, state, place = None, "", 0, START, 0
        size = 0

        def put(role: str, text: str, after: int) -> None:
            nonlocal place, state, size
            held.append((conv, place, role, text))
            place, state, size = place + 1, after, size + len(text) + 16

        def insert() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                put("assistant" if wanted(state) == ASSISTANT else "user", "", wanted(state))
                at += 1

        for b in batches:
            for key, part, role, text in zip(*(c.to_pylist() for c in b.columns)):
                if part == 0:
                    insert()  # what the last conversation still lacks
                    conv, edits, at, state, place = key, text, 0, START, 0
                    continue
                insert()
                if edits[at] == "K":
                    put(role, text, ROLES[role[0]])
                elif edits[at] == "R":
                    put("assistant" if wanted(state) == ASSISTANT else "user", text, wanted(state))
                at += 1
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), form)], schema=form)
                    held.clear()
                    size = 0
        insert()
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), form)], schema=form)

    return rows.mapInArrow(apply, schema)


def digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation that ``repair`` returns, as lines of ``role:text``.

    Reads the rows in the order in which ``repair`` leaves them, so nothing may be shuffled in between.
    """
    key = repaired.schema[0]
    schema = StructType([key, *StructType.fromDDL("sha256 string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        form = to_arrow_schema(schema)
        conv, total = None, None
        for b in batches:
            done = []
            for key, turn, role, text in zip(*(c.to_pylist() for c in b.columns)):
                if turn == 0:
                    if total:
                        done.append((conv, total.hexdigest()))
                    conv, total = key, hashlib.sha256()
                else:
                    total.update(b"\n")
                total.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), form)], schema=form)
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([conv], form[0].type), pa.array([total.hexdigest()])], schema=form)

    return repaired.mapInArrow(run, schema)

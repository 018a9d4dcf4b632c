"""Cheapest repair of conversations whose turns are missing, doubled, cut off or out of turn.

A repaired conversation is empty, or alternates between user and assistant, after one system turn at most.
Turns may be kept, given to the other speaker, deleted or inserted, each at a cost.  The cheapest way to
finish from each state is a vector of a few values; up to a constant, few different vectors occur.  So
tables say what every block of turns does to every vector, and long conversations are solved block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Costs of edits, and of a turn that stays although it is cut off.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns in a block of the tables.
BLOCK = 4
SPACE = " \t\n\x0b\f\r"

#: Kinds of turns: the speaker (system, user, assistant, other), plus 4 if cut off; the last must go.
MUST_GO = 8
#: States: nothing yet (0), after the system turn (1), after a user's, after an assistant's.
USER, ASSISTANT = 2, 3
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The next state, by state and speaker, if a turn is kept, and that after an inserted or changed turn.
_KEPT = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (2, 2): 3, (3, 1): 2}
_WANTED = (USER, USER, ASSISTANT, USER)


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in costs:
        costs = [min(cost, INSERT + costs[_WANTED[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _choices(state: int, kind: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn as (name, cost, next state), by name."""
    yield "D", DELETE, state
    if kind != MUST_GO:
        cut = TRUNCATED * (kind >> 2)
        if (state, kind & 3) in _KEPT:
            yield "K", cut, _KEPT[state, kind & 3]
        yield "R", cut + REROLE, _WANTED[state]


class RepairTables:
    """What each turn and each block of ``BLOCK`` turns does to each vector of costs."""

    def __init__(self) -> None:
        end = _with_inserts([0, 99, 99, 0])
        self.vectors, numbers, steps = [end], {end: 0}, []
        for after in self.vectors:  # grows until no new vector turns up
            for kind in range(MUST_GO + 1):
                costs = _with_inserts([min(cost + after[to] for _, cost, to in _choices(state, kind)) for state in range(4)])
                least = min(costs)
                costs = tuple(cost - least for cost in costs)
                if costs not in numbers:
                    numbers[costs] = len(self.vectors)
                    self.vectors.append(costs)
                steps.append((numbers[costs], least))
        self.step = np.array(steps).reshape(len(self.vectors), MUST_GO + 1, 2)
        self.traced: dict[tuple[bytes, int, int], tuple[str, int]] = {}
        self.block = self.step
        for _ in range(BLOCK - 1):  # one turn more in front; the first turn is the highest digit
            last = self.block[:, None]
            first = self.step[last[..., 0], np.arange(MUST_GO + 1)[None, :, None]]
            first[..., 1] += last[..., 1]
            self.block = first.reshape(len(self.vectors), -1, 2)

    def trace(self, kinds: bytes, after: int, state: int) -> tuple[str, int]:
        """The first of the cheapest edits of some turns, by name, and the state that they lead to.

        The vectors within the block are found again, from the one behind it to the front.
        """
        found = self.traced.get((kinds, after, state))
        if found is None:
            found = self.traced[kinds, after, state] = self._trace(kinds, after, state)
        return found

    def _trace(self, kinds: bytes, after: int, state: int) -> tuple[str, int]:
        vectors = [after]
        for kind in reversed(kinds):
            vectors.append(int(self.step[vectors[-1], kind, 0]))
        vectors.reverse()
        edits = []
        for place, kind in enumerate(kinds):
            before, behind = self.vectors[vectors[place]], self.vectors[vectors[place + 1]]
            constant = int(self.step[vectors[place + 1], kind, 1])
            edit = ""
            while edit in ("", "I"):
                options = [(name, to) for name, cost, to in _choices(state, kind) if cost + behind[to] == before[state] + constant]
                if INSERT + before[_WANTED[state]] == before[state]:
                    options.append(("I", _WANTED[state]))
                edit, state = min(options)
                edits.append(edit)
        return "".join(edits), state

    def repair(self, kinds: bytes) -> tuple[int, str]:
        """The least cost of a conversation, and the edits that reach it: Delete, Insert, Keep, Rerole.

        Of equally cheap edits those are chosen whose initials come first in the alphabet.
        """
        first = len(kinds) % BLOCK
        ends, cost = [0], 0
        digits = np.frombuffer(kinds[first:], np.uint8).reshape(-1, BLOCK) @ (MUST_GO + 1) ** np.arange(BLOCK)[::-1]
        for block in digits[::-1].tolist():
            vector, constant = self.block[ends[-1], block].tolist()
            ends.append(vector)
            cost += constant
        vector = ends[-1]
        for kind in reversed(kinds[:first]):
            vector, constant = self.step[vector, kind].tolist()
            cost += constant
        cost += self.vectors[vector][0]
        edits, state = self.trace(kinds[:first], ends.pop(), 0)
        parts = [edits]
        for at in range(first, len(kinds), BLOCK):
            edits, state = self.trace(kinds[at : at + BLOCK], ends.pop(), state)
            parts.append(edits)
        parts.append("I" * (self.vectors[0][state] // INSERT))
        return cost, "".join(parts)


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with their kind; null roles and texts are a space."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    read = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    kind = F.when(F.startswith("role", F.lit("s")), 0).when(F.startswith("role", F.lit("u")), 1)
    kind = kind.when(F.startswith("role", F.lit("a")), 2).otherwise(3)
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(last == "", 8).when(last.isin(".", "!", "?"), 0).otherwise(4)
    # names the pair of role and text, and orders turns of the same number
    content = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    return read.select("*", (kind + fault).alias("kind"), content.alias("content"))


def _in_order(rows: DataFrame, *before: str) -> DataFrame:
    """Whole conversations in a task, their rows in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *before, F.asc_nulls_first("turn"), "content")


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Record batches of rows whose first column holds Arrow values of any type."""
    for some in batched(rows, 1000):
        first, *rest = zip(*some)
        columns = [pa.array([x.as_py() for x in first], first[0].type), *map(pa.array, rest, types)]
        yield pa.record_batch(columns, names)


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """A row for each conversation, as of ``repair_plans``.  Of each turn only its kind is held."""
    tables, kinds = RepairTables(), bytearray()
    conversation = speaker = least = turn = content = None
    blank = duplicate = truncated = illegal = numbers = 0

    def planned() -> tuple:
        gaps = turn - least + 1 - numbers if numbers else 0
        return conversation, gaps, blank, duplicate, truncated, illegal, *tables.repair(bytes(kinds))

    for batch in batches:
        for of, *row in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[1:])):
            at, kind, own, again = row
            if speaker is None or of != conversation:
                if speaker is not None:
                    yield planned()
                conversation, kinds = of, bytearray()
                speaker = least = turn = content = None
                blank = duplicate = truncated = illegal = numbers = 0
            again = again or (own == content and at == turn)
            if at is not None and at != turn:
                numbers += 1
                least = at if numbers == 1 else least
            illegal += speaker is not None and (speaker, kind & 3) not in ((0, 1), (1, 2), (2, 1))
            blank += kind >= MUST_GO
            duplicate += kind < MUST_GO and again
            truncated += 4 <= kind < MUST_GO and not again
            kinds.append(MUST_GO if again or kind >= MUST_GO else kind)
            speaker, turn, content = kind & 3, at, own
    if speaker is not None:
        yield planned()


def _plans(prepared: DataFrame) -> DataFrame:
    kinds = prepared.select("conv_id", "turn", "kind", "content")
    first = F.min(F.struct(F.col("turn").isNotNull(), "turn"))["turn"].alias("first")
    said = kinds.groupBy(F.col("conv_id").alias("of"), F.col("content").alias("same")).agg(first, F.count("*").alias("n"))
    marked = kinds.join(said.where("n > 1"), F.expr("conv_id <=> of AND content = same"), "left")
    again = F.col("n").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first"))
    marked = _in_order(marked.select("conv_id", "turn", "kind", "content", again.alias("again")))
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = [*[pa.int64()] * 6, pa.string()]
    schema = f"conv_id {_type(prepared)}, {', '.join(f'{name} long' for name in names[1:-1])}, audit string"
    return marked.mapInArrow(lambda batches: _batches(_planned(batches), names, types), schema)


def _type(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, place, role, text) of all turns after repair; place 0 stands before each conversation.

    Each conversation's rows follow one with its edits, so nothing but these is held.
    """
    conversation, edits, at, state, place = None, "", 0, 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, state, place
        while edits[at : at + 1] == "I":
            at, state, place = at + 1, _WANTED[state], place + 1
            yield conversation, place, _ROLES[state], ""

    for batch in batches:
        for of, audit, kind, role, text in zip(*batch.columns):
            if audit.is_valid:
                yield from inserted()
                conversation, edits, at, state, place = of, audit.as_py(), 0, 0, 0
                yield conversation, 0, None, None
                continue
            yield from inserted()
            edit, at = edits[at], at + 1
            if edit != "D":
                state = _WANTED[state] if edit == "R" else _KEPT[state, kind.as_py() & 3]
                place += 1
                yield conversation, place, _ROLES[state] if edit == "R" else role.as_py(), text.as_py()
    yield from inserted()


def _with_edits(prepared: DataFrame, plans: DataFrame) -> DataFrame:
    edits = plans.select("conv_id", "audit").withColumns({c: F.lit(None).cast(t) for c, t in prepared.dtypes if c != "conv_id"})
    rows = prepared.withColumn("audit", F.lit(None).cast("string")).unionByName(edits)
    rows = _in_order(rows.withColumn("is_turn", F.isnull("audit")), "is_turn")
    return rows.select("conv_id", "audit", "kind", "role", "text")


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``(conv_id, turn, role, text)``.

    Returns ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``: missing turn numbers, turns
    without text, repeated turns, turns that don't end a sentence, neighbours that may not follow each other,
    the cost of the repair, and the initials of its edits in order.  Turns count in order of ``turn``, nulls
    first.  Null roles and texts are a space.  Other columns are ignored; an empty table gives no rows.
    """
    return _plans(_prepared(turns))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after repair: ``(conv_id, place, role, text)``, place from 1."""
    prepared, names = _prepared(turns), ["conv_id", "place", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((row for row in _repaired(batches) if row[1]), names, [pa.int64(), pa.string(), pa.string()])

    schema = f"conv_id {_type(prepared)}, place long, role string, text string"
    return _with_edits(prepared, cut_lineage(_plans(prepared))).mapInArrow(run, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """``repair_plans`` with the SHA-256 of the repaired conversation, a line ``role:text`` for each turn."""
    prepared = _prepared(turns)
    plans = cut_lineage(_plans(prepared))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation = digest = None
        for of, place, role, text in _repaired(batches):
            if place:
                digest.update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
                continue
            if digest:
                yield conversation, digest.hexdigest()
            conversation, digest = of, hashlib.sha256()
        if digest:
            yield conversation, digest.hexdigest()

    found = _with_edits(prepared, plans).mapInArrow(
        lambda batches: _batches(digests(batches), ["of", "repaired_sha256"], [pa.string()]),
        f"of {_type(prepared)}, repaired_sha256 string",
    )
    return plans.join(found, F.expr("conv_id <=> of")).drop("of")

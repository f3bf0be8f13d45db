"""Repairs conversations whose turns are missing, repeated, empty or out of order.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in alternation. Keeping a turn is free; giving it another role or
inserting an empty one costs 2, deleting one costs 3, and keeping a turn that
breaks off adds 1. The cheapest repair is found by dynamic programming over
streamed turns, so a conversation of any length needs constant memory:

1. Conversations are shuffled once. Within a partition, turns are sorted from the
   last to the first. One pass carries the cost of finishing the conversation
   across Arrow batches and notes each turn's best edits in four letters.
2. Sorted from the first to the last, a second pass follows these notes. Spark's
   sort spills them, with the turns, to disk when they don't fit into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
# Edits by letter. Among equally cheap repairs, the one whose letters come first
# in the alphabet wins.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
# What a repaired conversation has so far: nothing, a system turn, or a last turn
# of the user or assistant. The next turn's role follows from it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
AFTER = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# Cost of finishing after the last turn: a user's turn needs an answer, a lone
# system turn both.
END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)


def _edits(later: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], str]:
    """The cost of finishing from before a turn, given that from after it, and the
    first edit to make there, both by what the conversation has so far."""
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    options = []
    for state in range(4):
        found = {DELETE: COSTS[DELETE] + later[state]}
        if fault not in (BLANK, DUPLICATE):
            found[REROLE] = COSTS[REROLE] + extra + later[NEXT[state]]
            if state in AFTER.get(initial, {}):
                found[KEEP] = extra + later[AFTER[initial][state]]
        options.append(found)
    costs = [min(found.values()) for found in options]
    # Inserting leads to another state before the same turn; two in a row are
    # the most that can help.
    for _ in range(2):
        costs = [min(cost, COSTS[INSERT] + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    for state, found in enumerate(options):
        found[INSERT] = COSTS[INSERT] + costs[NEXT[state]]
    return tuple(costs), "".join(min(e for e, c in found.items() if c == cost) for found, cost in zip(options, costs))


def _changes(ids: list, last: object) -> list[bool]:
    """Where a conversation begins, given the one before."""
    return [a != b for a, b in zip(ids, [last, *ids])]


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to turns that arrive from the last to the first what to do at each."""
    known: dict[tuple, tuple] = {}
    costs, last = END, object()
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        plans = []
        for new, initial, fault in zip(_changes(ids, last), batch.column("initial").to_pylist(), batch.column("fault").to_pylist()):
            if new:
                costs = END
            # Only differences of costs matter, and few of them occur.
            least = min(costs)
            key = (tuple(c - least for c in costs), initial, fault)
            step = known.get(key)
            if step is None:
                step = known[key] = _edits(*key)
            costs = step[0]
            plans.append(step[1])
        last = ids[-1] if ids else last
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plans, pa.string())], names=[*batch.schema.names, "plan"])


OUTPUT = ["conv_id", "turn", "original_role", "fault", "edit", "role", "text"]


def _follow(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, last = NOTHING, None
        rows: list[tuple] = []

        def insert() -> None:
            nonlocal state
            state = NEXT[state]
            rows.append((last, None, None, None, INSERT, ROLES[state], ""))

        def finish() -> None:
            while state in (SYSTEM, USER):
                insert()

        def written() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(OUTPUT)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        begun = False
        for batch in batches:
            for conv_id, turn, role, text, fault, initial, plan in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "turn", "role", "text", "fault", "initial", "plan"))):
                if not begun or conv_id != last:
                    finish()
                    state, last, begun = NOTHING, conv_id, True
                while plan[state] == INSERT:
                    insert()
                edit = plan[state]
                new_role = role
                if edit == KEEP:
                    state = AFTER[initial][state]
                elif edit == REROLE:
                    state = NEXT[state]
                    new_role = ROLES[state]
                rows.append((conv_id, turn, role, fault, edit, new_role, text))
            yield written()
        finish()
        yield written()
    return run


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation (``conv_id``, ``turn``, ``role``, ``text``)
    with the cheapest repair: ``conv_id``, ``turn``, ``original_role``, ``fault``,
    ``edit``, ``role`` and ``text``. Without the deleted turns (edit ``D``), the
    rows are the repaired conversation.

    Turns follow their number (NULL first), then role and text. A turn is blank
    without a visible character, else a duplicate if role and text occurred
    before, else truncated if it doesn't end in a full stop, exclamation or
    question mark. Blank and duplicate turns are always deleted. NULL roles and
    texts are empty, a NULL ``conv_id`` is a conversation of its own, and other
    columns are ignored. The rows of a partition are in order, by conversation."""
    empty = F.lit("")
    rows = turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    rows = rows.repartition("conv_id").withColumn("mark", F.xxhash64("text"))
    # The conversation is already in one partition; this window only sorts it.
    alike = Window.partitionBy("conv_id", "role", "mark", "text").orderBy("turn")
    seen = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = rows.withColumn("copy", F.row_number().over(alike)).withColumns({
        "fault": F.when(seen == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(
            ~F.right(seen, F.lit(1)).isin(".", "!", "?"), TRUNCATED),
        "initial": F.left("role", F.lit(1))}).drop("mark")
    order = ["turn", "role", "text", "copy"]
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    planned = rows.sortWithinPartitions("conv_id", *[F.desc(c) for c in order]).mapInArrow(
        _plan, ", ".join(f"{n} {t}" for n, t in types.items()) + ", plan string")
    schema = pa.schema([(n, to_arrow_type(turns.schema[n].dataType) if n in ("conv_id", "turn") else pa.string()) for n in OUTPUT])
    return planned.sortWithinPartitions("conv_id", *order).mapInArrow(
        _follow(schema), ", ".join(f"{n} {types[n] if n in ('conv_id', 'turn') else 'string'}" for n in OUTPUT))


COUNTS = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]


class _Report:
    """Figures of one conversation, gathered as its turns stream by."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(COUNTS, 0)
        self.first = self.last_turn = self.initial = None
        self.distinct = 0
        self.edits: list[str] = []
        self.digest = hashlib.sha256()
        self.begun = False

    def add(self, turn: int | None, original: str | None, fault: str | None, edit: str, role: str, text: str) -> None:
        self.edits.append(edit)
        self.counts["cost"] += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                self.counts[fault] += 1
            initial = original[:1]
            if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.initial = initial
            if turn is not None and turn != self.last_turn:
                self.first = turn if self.first is None else self.first
                self.last_turn = turn
                self.distinct += 1
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        if self.distinct:
            self.counts["gaps"] = self.last_turn - self.first + 1 - self.distinct
        return self.conv_id, *self.counts.values(), "".join(self.edits), self.digest.hexdigest()


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``' result, taken as it
    comes: missing turn numbers, faults, pairs of roles that can't follow each
    other, the repair's cost and edits, and a hash of the repaired turns."""
    kind = repaired.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [()] * len(schema), schema)], schema=schema)

        report = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in OUTPUT)):
                if report is None or report.conv_id != conv_id:
                    if report:
                        done.append(report.row())
                    report = _Report(conv_id)
                report.add(*turn)
            yield written(done)
        if report:
            yield written([report.row()])

    return repaired.mapInArrow(run, f"conv_id {kind.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
                               + ", audit string, repaired_sha256 string")


def conversation_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair report of every conversation in ``conversations``, with zeros
    and an empty repair for those that have no turns left."""
    nothing = hashlib.sha256().hexdigest()
    reports = repair_reports(repair_conversations(turns)).withColumnRenamed("conv_id", "_id")
    every = conversations.select("conv_id").distinct()
    return every.join(reports, every["conv_id"].eqNullSafe(reports["_id"]), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"))

"""Conversation repair against a search through all edits. All turns are made up
for the test."""

import hashlib
import itertools
import random
import re
import string

import pytest

from isotherm.llm.turns import _edits, END, conversation_reports, repair_conversations

INSERTS = [("", 0, "")] + [("I", 2, r) for r in "ua"] + [("II", 4, "ua"), ("II", 4, "au")]


def _faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        body = text.rstrip(string.whitespace)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def _cheapest(turns):
    """The least (cost, edits) of every way to keep, change, delete and insert."""
    faults, best = _faults(turns), None
    options = []
    for (role, _), fault in zip(turns, faults):
        cost = fault == "truncated"
        options.append([("D", 3, "")] + ([] if fault in ("blank", "duplicate") else [
            ("K", cost, role[:1] or "?"), ("R", 2 + cost, "u"), ("R", 2 + cost, "a")]))
    slots = [INSERTS]
    for option in options:
        slots += [option, INSERTS]
    for choice in itertools.product(*slots):
        if re.fullmatch("(s?(ua)+)?", "".join(c[2] for c in choice)):
            found = (sum(c[1] for c in choice), "".join(c[0] for c in choice))
            best = found if best is None else min(best, found)
    return best


def _conversations():
    rng = random.Random(5)
    texts = ["One.", "Two!", "cut", " ", "", "Three? \n", "One."]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    return [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))] for _ in range(150)]


def test_cheapest_repair(spark):
    conversations = _conversations()
    rows = [(c, t, role, text) for c, turns in enumerate(conversations) for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        reports = {r.conv_id: r for r in conversation_reports(df, df).collect()}
        repaired = repair_conversations(df).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    for c, turns in enumerate(conversations):
        r = reports[c]
        assert (r.cost, r.audit) == _cheapest(turns), turns
        kept = [(x.role, x.text) for x in repaired if x.conv_id == c and x.edit != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in kept))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in kept).encode()).hexdigest()
        faults = _faults(turns)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        initials = [role[:1] for role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_gaps_missing_values_and_lost_conversations(spark):
    rows = [(1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 7, "assistant", "Yes."), (1, None, None, None),
            (None, None, "user", "Alone."), (3, None, "assistant", "x.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    every = spark.createDataFrame([(1, "x"), (None, "y"), (3, "z"), (9, "z"), (9, "z")], "conv_id long, role string")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_reports(df, every).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert got[9] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert got[1][:7] == (4, 1, 1, 0, 2, 6, "DKDK")
    assert got[None][:7] == (0, 0, 0, 0, 0, 2, "KI")
    assert got[3][:7] == (0, 0, 0, 0, 0, 2, "IK")
    assert conversation_reports(df.limit(0), every.limit(0)).count() == 0


def test_a_giant_conversation_streams(spark):
    """A conversation far longer than an Arrow batch keeps its order and needs
    one edit where two turns of the user meet."""
    n = 60_000
    df = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", f"if(id % 2 = 0 OR id = {n // 2 + 1}, 'user', 'assistant') AS role",
                                   "concat('Turn ', id, '.') AS text")
    report = conversation_reports(df, df).collect()[0]
    assert report.cost == 2 and report.audit == "K" * (n // 2 + 1) + "R" + "K" * (n // 2 - 2)
    assert report.illegal == 2 and report.gaps == 0


@pytest.mark.parametrize("fault", ["blank", "duplicate"])
def test_faulty_turns_are_always_deleted(fault):
    for initial in "sua":
        costs, plan = _edits(END, initial, fault)
        assert set(plan) <= {"D", "I"} and min(costs) == 3

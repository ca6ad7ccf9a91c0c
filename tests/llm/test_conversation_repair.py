"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from paycanon.llm.conversation_repair import repair_conversations, repair_reports

SCHEMA = "conv_id long, turn int, role string, text string, edit string"
NAMES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
WHITE = " \t\n\x0b\x0c\r"


def _faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        bare = (text or "").rstrip(WHITE)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _searched(rows):
    """Cost, audit and repaired lines of the best of all edits of a few ordered turns."""
    added = [[("I", NAMES[r], "", 2) for r in x] for x in ("", "u", "a", "ua", "au")]
    choices = [added]
    for (_, role, text), fault in zip(rows, _faults(rows)):
        own = [[("D", None, None, 3)]]
        if fault not in ("blank", "duplicate"):
            own += [[("K", role or "", text, fault is not None)]] + [[("R", r, text, 2 + (fault is not None))] for r in ("user", "assistant")]
        choices += [own, added]
    best = None
    for parts in itertools.product(*choices):
        edits = [e for part in parts for e in part]
        kept = [e for e in edits if e[0] != "D"]
        if re.fullmatch("(s?(ua)+)?", "".join(e[1][:1] or "-" for e in kept)):
            new = sum(e[3] for e in edits), "".join(e[0] for e in edits), [f"{e[1]}:{e[2]}" for e in kept]
            best = new if best is None or new[:2] < best[:2] else best
    return best


def _conversation(rng, n):
    texts = ["Yes.", "No?", "cut off", " ", "Well!\n"]
    return [(k, NAMES[rng.choice("uuaast")], f"{rng.choice(texts)}" if rng.random() < 0.6 else f"Turn {k}.") for k in range(n)]


def test_reports_equal_a_search_through_all_edits(spark):
    rng = random.Random(3)
    conversations = {c: _conversation(rng, c % 4) for c in range(1, 60)}
    rows = [(c, *turn, "clash") for c, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in repair_reports(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert set(found) == {c for c, turns in conversations.items() if turns}
    for c, row in found.items():
        cost, audit, lines = _searched(conversations[c])
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()), conversations[c]
        faults, initials = _faults(conversations[c]), [t[1][0] for t in conversations[c]]
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row.illegal == sum(x + y not in ("su", "ua", "au") for x, y in itertools.pairwise(initials)) and row.gaps == 0


def test_edits_in_reading_order(spark):
    rows = [(7, 5, "assistant", "Answer.", ""), (7, 1, "system", "Be brief.", ""), (7, None, "user", "\t", ""),
            (7, 2, "assistant", "no end", ""), (7, 5, "assistant", "Answer.", "")]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(r.edit, r.turn, r.role, r.text, r.fault, r.illegal, r.cost) for r in found] == [
        ("D", None, "user", "\t", "blank", False, 3), ("K", 1, "system", "Be brief.", None, True, 0),
        ("R", 2, "user", "no end", "truncated", True, 3), ("K", 5, "assistant", "Answer.", None, True, 0),
        ("D", 5, "assistant", "Answer.", "duplicate", True, 3)]
    report = repair_reports(spark.createDataFrame(rows, SCHEMA)).first()
    assert (report.gaps, report.illegal, report.audit) == (2, 4, "DKRKD")


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)], [(None, 1, None, "x.", None), (3, 1, "user", None, None)]])
def test_empty_tables_and_nulls(spark, rows):
    found = {r.conv_id: r.audit for r in repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == dict.fromkeys((c for c, *_ in rows), "D")


def test_one_long_conversation(spark):
    turns = spark.range(60_000).selectExpr("1L conv_id", "int(id) turn", "'assistant' role", "concat('Made up ', id, '.') text", "'' edit")
    found = repair_reports(turns).first()
    assert (found.cost, found.audit) == (60_000, "RK" * 30_000)

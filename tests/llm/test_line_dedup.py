"""Repeated lines against every pair compared by brute force."""

import random
import re

from paycanon.llm import line_dedup, tables
from paycanon.llm.line_dedup import drop_repeated_lines, groups_of_copies, without_equal_texts

SCHEMA = "doc_id long, text string, removed string, key int"


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _changed(rng, line, edits):
    chars = list(line)
    for _ in range(edits):
        at = rng.randrange(len(chars) + 1)
        chars[at:at + rng.randint(0, 1)] = rng.choice(["", "é", "x"])
    return "".join(chars)


def _expected(rows, max_edits, min_chars):
    seen, out = [], {}
    for doc, text, *_ in sorted((r for r in rows if r[1] is not None), key=lambda r: r[0]):
        kept = []
        for line in text.split("\n"):
            if len(line) >= min_chars:
                if any(_edits(line, s) <= max_edits for s in seen):
                    seen.append(line)
                    continue
                seen.append(line)
            kept.append(line)
        out[doc] = "\n".join(kept)
    return out


def test_removes_what_brute_force_finds(spark):
    """Made-up lines: copies, near copies in chains, short ones, one very common one."""
    rng = random.Random(9)
    base = ["".join(rng.choice("abcdefgh éß") for _ in range(rng.randint(8, 40))) for _ in range(40)]
    rows = [(k, "\n".join(["the very common line"] * (k % 3 > 0) + [_changed(rng, rng.choice(base), rng.choice([0, 0, 1, 2, 3, 6]))
                                                                   for _ in range(rng.randint(0, 6))]), "clash", 1) for k in range(60)]
    rows += [(100, None, "", 1), (101, "", "", 1), (102, "\n\n", "", 1), (103, "long " * 20_000, "", 1), (104, "long " * 20_000 + "x", "", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = drop_repeated_lines(df, 2, 12)
    assert found.columns == [*df.columns, "removed_lines"]
    rows = rows[:-2]
    expected = _expected(rows, 2, 12) | {100: None, 103: "long " * 20_000, 104: ""}
    got = {r.doc_id: r.text for r in found.collect()}
    assert got == expected


def test_equal_short_lines_go_but_not_near_ones_or_single_words(spark):
    """Made-up texts with a common closing line."""
    rows = [(1, "All rights reserved.\nAnd.", "", 0), (2, "And.\nAll rights reserved.\nnew", "", 0), (3, "All rights reserved!\n" + " " * 20, "", 0), (4, " " * 20, "", 0)]
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == {
        1: (rows[0][1], 0), 2: ("And.\nnew", 1), 3: (rows[2][1], 0), 4: (rows[3][1], 0)}


def test_copies_of_whole_texts_go(spark):
    rows = [(3, "And.\nThe.", "", 0), (1, "And.\nThe.", "", 0), (2, "And.", "", 0), (4, None, "", 0), (5, None, "", 0), (None, "And.", "", 0)]
    found = without_equal_texts(spark.createDataFrame(rows, "doc_id long, text string, n_chars string, key int"))
    assert found.columns == ["doc_id", "text", "n_chars", "key"]
    assert sorted((r.doc_id or 0, r.key) for r in found.collect()) == [(0, 0), (1, 0), (2, 0), (4, 0), (5, 0)]


def test_no_rows_null_ids_and_repeated_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    line = "a line that is long enough to be compared"
    rows = [(None, line, "", 0), (None, line, "", 0), (1, line, "", 0), (1, line, "", 0), (2, f"{line}\nx", "", 0)]
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text, r.removed_lines) for r in found) == [
        (0, line, 0), (0, line, 0), (1, line, 0), (1, line, 0), (2, "x", 1)]


def test_columns_keep_their_values(spark):
    line = "a line that is long enough to be compared with others"
    rows = [(1, line, "own", "mark"), (2, f"{line}\nnew", "own", "mark")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, removed string, marks string")).orderBy("doc_id")
    assert [tuple(r) for r in found.collect()] == [(1, line, "own", "mark", 0), (2, "new", "own", "mark", 1)]


def test_texts_are_not_sent_along_with_segments(spark, monkeypatch):
    """Without broadcasts, as on large tables, a text would travel once for each of its line's segments."""
    plans, write = [], line_dedup.write_shared

    def recorded(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, label)

    monkeypatch.setattr(line_dedup, "write_shared", recorded)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)
    line = "a line that is long enough to be compared with others"
    rows = [(1, line, "", 0), (2, f"{line}!\nnew", "", 0), (3, "another line that is like no other one in here", "", 0)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r.doc_id: r.text for r in found} == {1: line, 2: "new", 3: rows[2][1]}
    sent = [s for p in plans if "explode([" in p for s in re.findall(r"Exchange hashpartitioning\(segment#.*\n.*", p)]
    assert sent and not [s for s in sent if re.search(r"[\[ ]line#\d+[,\]]", s)]


def test_copies_are_grouped_with_the_first_and_long_texts_take_no_longer_per_word(spark):
    rng = random.Random(15)
    words = ["".join(rng.choices("abdegiklmnorstu", k=6)) for _ in range(50_000)]
    long, short = " ".join(words), " ".join(words[:200])
    texts = {3: long, 7: f"{long} end", 8: short, 9: short.upper().replace(" ", "\n", 50), 10: " ".join(words[300:500]), 11: " ", 12: None, 13: ""}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert sorted(map(tuple, groups_of_copies(documents).collect())) == [(7, 3), (9, 8)]

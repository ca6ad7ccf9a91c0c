"""Damage made on purpose to a copied archive is found, and only that."""

from paycanon.llm.fixity import audit, hash_tree

SCHEMA = "archive string, offset long, content binary, digest string"


def _archives():
    """Made-up records: spread over several range sizes, one archive hot, some odd rows."""
    rows = [("hot", k * 700_000, f"record {k}".encode(), "clash") for k in range(300)]
    rows += [(f"small{k}", 0, b"only", "") for k in range(20)] + [("far", 1 << 50, b"end", ""), ("far", 3, b"", ""), ("far", 9, None, "")]
    return rows + [(None, 5, b"no archive", ""), ("hot", None, b"no offset", ""), ("small1", 0, b"only", "")]


def _faults(spark, rows, copy):
    a, b = (hash_tree(spark.createDataFrame(r, SCHEMA)) for r in (rows, copy))
    return {(r.archive, r.offset, r.fault) for r in audit(a, b).collect()}


def test_finds_changed_missing_and_extra_records(spark):
    rows = _archives()
    copy = [("hot", 700_000, b"flipped", "") if r[:2] == ("hot", 700_000) else r for r in rows if r[:2] != ("far", 1 << 50)]
    copy = [r for r in copy if r[0] != "small3"] + [("new", 1, b"x", ""), ("small5", 0, b"only", "")]
    copy = [(None, 5, b"other", "") if r[0] is None else r for r in copy]
    assert _faults(spark, rows, list(reversed(copy))) == {
        ("hot", 700_000, "changed"), ("far", 1 << 50, "missing"), ("small3", 0, "missing"), ("new", 1, "extra"),
        ("small5", 0, "changed"), (None, 5, "changed")}


def test_equal_and_empty_archives_have_no_faults(spark):
    rows = _archives()
    assert _faults(spark, rows, rows[::-1]) == set()
    assert _faults(spark, [], []) == set()
    assert _faults(spark, [("a", 0, b"", "")], []) == {("a", 0, "missing")}

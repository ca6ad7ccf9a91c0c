"""Near-duplicate groups against every pair compared by brute force."""

import random

from pyspark.sql import functions as F

from paycanon.llm.near_duplicates import keep_one_of_each, near_duplicates

SCHEMA = "doc_id long, text string, n_shingles string"


def _shingles(text):
    words = [w for w in (text or "").encode().lower().split()]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    """Smallest reachable id per document, from all pairs."""
    sets = {i: _shingles(t) for i, t, _ in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * len(sets[i] | sets[j]) and label[j] < label[i]:
                    label[i], changed = label[j], True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def _corpus():
    """Made-up word salads: originals, copies with a few changed words, chains of edits, odd texts."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(rng.choice(["  ", "\n", "\t"]).join(base).upper())
    texts += ["one two three", "One\ttwo  three", "one two", "é É", "É é", "", "   ", None, "x " * 30_000, "x " * 29_000]
    rng.shuffle(texts)
    return [(3 * k + 1, t, "clash") for k, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = _corpus()
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == _expected(rows)


def test_short_texts_around_an_unlinked_original(spark):
    """Made-up texts of 8 words, each with a copy that lacks the first; all resemble an original that links none."""
    texts = []
    for group in range(8):
        words = [f"g{group}w{k}" for k in range(9)]
        texts.append(" ".join(words))
        for k in range(12):
            changed = [*words[:7], f"g{group}x{k}"]
            texts += [" ".join(changed), " ".join(changed[1:])]
    random.Random(4).shuffle(texts)
    rows = [(k, t, None) for k, t in enumerate(texts)]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == _expected(rows)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    rows = _corpus()
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "n_shingles"]
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, _, k) in _expected(rows).items() if k}


def test_no_rows_null_ids_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", None), (2, "a b c", None), (2, "a b c", None), (5, "A b c", None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.component_id, r.kept) for r in found] == [
        (None, None, True), (2, 2, True), (2, 2, True), (5, 2, False)]


def test_members_linked_only_through_each_other_join_up(spark):
    """A long chain of single edits: its ends are far apart but reach the same smallest id."""
    words = [f"c{k}" for k in range(60)]
    rows = []
    for k in range(40):
        rows.append((k, " ".join(words), None))
        words[k] = f"d{k}"
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert found.select(F.max("component_id")).first()[0] == 0

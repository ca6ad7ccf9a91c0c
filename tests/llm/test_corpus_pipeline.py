"""Each stage of the corpus pipeline on made-up documents."""

import random

import corpus_pipeline
from paycanon.llm.tables import write_shared

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, removed string, removed_lines int, `group` string"


def _text(rng, lines):
    return "\n".join(" ".join("".join(rng.choices("abdegiklmnorstu", k=rng.randint(3, 9))) for _ in range(12)) + "." for _ in range(lines))


def _documents(spark, texts):
    rows = [(k, t, "en", f"s{k}", len(t or ""), "own", 7, "own") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_copies_go_and_shared_lines_stay_once(spark):
    rng = random.Random(9)
    notice = _text(rng, 1)
    texts = {k: f"{_text(rng, 8)}\n{notice}" for k in range(1, 13)}
    for k in range(1, 11):  # one word changed in every third line
        lines = texts[k].split("\n")
        texts[100 + k] = "\n".join(line.replace(" ", " changed ", 1) if n % 3 == 0 else line for n, line in enumerate(lines))
    texts |= {200: texts[1], 201: notice, 202: None, 203: ""}
    kept = write_shared(corpus_pipeline.lines(spark, _documents(spark, texts), ""), "kept")
    assert kept.columns == _documents(spark, texts).columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == set(texts) - {200, 201}
    assert all((r.removed, r.removed_lines, r.group) == ("own", 7, "own") and r.n_chars == len(r.text or "") for r in rows.values())
    assert notice in rows[1].text and all(notice not in rows[k].text for k in range(2, 13))
    left = {r.doc_id for r in corpus_pipeline.near_duplicates(spark, kept, "").collect()}
    assert left == set(range(1, 13)) | {202, 203}


def test_the_line_stage_runs_without_python_workers(spark, monkeypatch):
    rng = random.Random(12)
    text = _text(rng, 8)
    documents = _documents(spark, {1: text, 2: text.replace(" ", " changed ", 1), 3: _text(rng, 4), 4: text})

    def refuse(*_):
        raise AssertionError("texts are sent to Python")

    monkeypatch.setattr(type(documents), "mapInArrow", refuse)
    kept = {r.doc_id: r.text for r in corpus_pipeline.lines(spark, documents, "").collect()}
    assert set(kept) == {1, 2, 3} and kept[2] == text.replace(" ", " changed ", 1)


def test_decontamination_and_packing(spark, scratch):
    rng = random.Random(10)
    item = _text(rng, 2)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    documents = _documents(spark, {1: _text(rng, 5), 2: f"{item}\n{_text(rng, 1)}", 3: None})
    clean = corpus_pipeline.decontamination(spark, documents, scratch)
    assert {r.doc_id for r in clean.collect()} == {1, 3} and clean.columns == documents.columns
    assert {r.doc_id for r in corpus_pipeline.packing(spark, clean, scratch).collect()} == {1, 3}


def test_quality_keeps_good_documents(spark, scratch):
    rng = random.Random(11)
    good = {k: _text(rng, 6) for k in range(150)}
    bad = {k: "!!! $$$ " * rng.randint(20, 60) for k in range(200, 350)}
    documents = _documents(spark, good | bad)
    labels = [(k, int(k < 200), 0) for k in good | bad]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.quality(spark, documents, scratch).collect()} == set(good)

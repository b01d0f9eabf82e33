"""The corpus pipeline, stage by stage, on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

CLASHING = ("score", "lines_removed", "row", "key", "kept", "node", "class_id")
SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiourstlnmd", k=rng.randint(2, 8))) for _ in range(words)) + "."


def table(spark, texts):
    return spark.createDataFrame([(i, t, None if t is None else len(t), *CLASHING) for i, t in texts], SCHEMA)


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def texts_of(rows):
    assert rows.schema.fieldNames() == [f.split()[0] for f in SCHEMA.split(", ")]
    got = rows.collect()
    assert all(tuple(r)[3:] == CLASHING for r in got)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got)
    return sorted(((r.doc_id, r.text) for r in got), key=str)


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_quality_stage_drops_junk_and_keeps_good_texts(spark, labelled):
    docs = [(i, prose(i) if i % 2 else "$$$ 123 ### " * 30) for i in range(200)] + [(500, None), (501, "")]
    kept = dict(texts_of(stage("quality classifier")(spark, table(spark, docs), labelled)))
    assert sum(i % 2 for i in kept if i < 200) >= 90 and sum(1 - i % 2 for i in kept if i < 200) <= 5


def test_line_stage_cuts_later_repeats(spark):
    lines = "one line\nanother line\nthird line"
    docs = [(1, lines), (2, f"start\n{lines}\nend"), (3, None), (4, ""), (5, "short")]
    got = texts_of(stage("line dedup")(spark, table(spark, docs), ""))
    assert got == [(1, lines), (2, "start\nend"), (3, None), (4, ""), (5, "short")]


def test_duplicate_stage_keeps_one_of_each(spark):
    near = prose(1, 300)
    docs = [(1, near), (2, near), (3, near + " more"), (4, prose(2)), (4, prose(2)), (5, None), (6, "")]
    got = texts_of(stage("near-duplicate removal")(spark, table(spark, docs), ""))
    assert [sum(i in group for i, _ in got) for group in ((1, 2, 3), (4,))] == [1, 1]


def test_passage_stage_cuts_what_an_earlier_document_holds(spark):
    shared = prose(9, 30)
    docs = [(1, f"first {shared}"), (2, f"second\n{shared}"), (3, None), (4, "")]
    got = dict(texts_of(stage("passage dedup")(spark, table(spark, docs), "")))
    assert got[1] == f"first {shared}" and got[2].startswith("second") and len(got[2]) < 10
    assert (got[3], got[4]) == (None, "")


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_packing_stage_holds_every_document(spark):
    packed = stage("packing")(spark, table(spark, [(1, prose(1)), (2, None), (3, "")]), "")
    assert {r.doc_id for r in packed.collect()} == {1, 2, 3}


@pytest.mark.parametrize("name", [n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, labelled, name):
    assert stage(name)(spark, table(spark, []), labelled).count() == 0

"""Language identification on made-up sentences: accuracy on unseen texts and odd rows."""

from __future__ import annotations

import random

import pytest

from airtrace.llm import languages

WORDS = {
    "en": "the and house with green water running under bridge morning light friend which would",
    "de": "der und haus mit grünem wasser läuft unter brücke morgen licht freund welche würde nicht",
    "fr": "le et maison avec verte eau coule sous pont matin lumière ami lequel serait être où",
}


def sentence(lang, seed, words=12):
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang].split(), k=words))


@pytest.fixture(scope="module")
def learned(spark):
    rows = [(i * 3 + k, sentence(lang, i), lang) for i in range(120) for k, lang in enumerate(WORDS)]
    odd = [(None, "the green water", "en"), (900, None, "en"), (901, "12 34", "en"), (902, "der und", None)]
    return languages.fit_languages(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string"))


def named(spark, model, texts):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, name string")
    got = languages.identify_languages(rows, model).orderBy("doc_id").select("name", "language.*").collect()
    return [(r[1], r.score, r.accepted) for r in got]


def test_unseen_sentences_are_named(spark, learned):
    langs = list(WORDS) * 40
    got = named(spark, learned, [sentence(lang, 10_000 + i) for i, lang in enumerate(langs)])
    assert sum(g[0] == lang for g, lang in zip(got, langs)) >= 118
    assert all(0 <= g[1] <= 1 for g in got)
    assert sum(g[2] for g in got) >= 100


def test_texts_without_letters_are_unknown(spark, learned):
    got = named(spark, learned, [None, "", "  \n", "12,5 %", "a", "ß"])
    assert got[:4] == [("und", 0.0, False)] * 4
    assert all(g[0] in WORDS for g in got[4:])


def test_scores_do_not_depend_on_neighbours_or_length_of_batch(spark, learned, monkeypatch):
    texts = [sentence("de", 1), sentence("fr", 2, 3000), "x", sentence("de", 1)]
    lang, score = learned.predict(texts)
    assert score[0] == pytest.approx(score[3], abs=1e-12)
    monkeypatch.setattr(languages, "AT_ONCE", 64)
    again, small = learned.predict(texts)
    assert (lang == again).all() and small == pytest.approx(score, abs=1e-9)
    alone = [learned.predict([t])[1][0] for t in texts]
    assert alone == pytest.approx(list(score), abs=1e-9)


def test_calibration_rejects_mixed_texts(learned):
    _, clear = learned.predict([sentence("en", 5, 40)])
    _, mixed = learned.predict([sentence("en", 5, 20) + " " + sentence("fr", 5, 20)])
    assert mixed[0] < clear[0]


def test_held_out_documents_and_empty_tables_teach_nothing(spark):
    docs = spark.createDataFrame([(i, "the house", "en") for i in range(60)], "doc_id long, text string, lang string")
    kept = docs.where(languages.held_out(docs["doc_id"]))
    assert 0 < kept.count() < 60
    for rows in (kept, docs.limit(0)):
        model = languages.fit_languages(rows)
        assert model.names == []
        assert named(spark, model, ["the house"]) == [("und", 0.0, False)]

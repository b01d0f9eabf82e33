"""Passage, line and near-duplicate removal against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from airtrace.llm import near_duplicates
from airtrace.llm.line_windows import drop_repeated_windows
from airtrace.llm.near_duplicates import marked, near_duplicate_classes, one_of_each

WORDS = ["alpha", "beta", "gamma", "delta", "über", "naïve", "zeta", "eta", "theta", "iota", "kappa", "日本"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


def cut_by_hand(rows, length=50):
    first = {}
    key = lambda i: -1 if i is None else i
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            w = data[i:i + length]
            first[w] = min(key(doc), first.get(w, key(doc)))
    out = Counter()
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < key(doc):
                gone[i:i + length] = True
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(data) else 0
        out[doc, bytes(b for b, g in zip(data, gone) if not g), int(gone.sum()), spans] += 1
    return out


def odd_documents():
    rng = random.Random(3)
    shared = [sentence(rng, 30) for _ in range(4)]
    rows = [(i, sentence(rng, 10) + rng.choice(shared) + sentence(rng, 5) + rng.choice(shared)[7:150]) for i in range(40)]
    long = sentence(rng, 40_000)
    return rows + [(50, long), (51, long[1000:200_000]), (52, "-" * 5000), (53, "-" * 70 + "x"), (54, None), (55, ""),
                   (55, ""), (None, shared[0]), (7, shared[1]), (3, rows[3][1]), (56, "a" * 49)]


def test_line_windows_by_hand(documents):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "a\nb"), (4, None), (5, ""), (6, "q\nq\nq\nq\nq"),
            (2, "x\na\nb\nc\nd\ny"), (None, "d\ny\nz")]
    got = drop_repeated_windows(documents(rows)).collect()
    assert Counter((r.doc_id, r.text, r.lines_removed) for r in got) == Counter([
        (1, "a\nb\nc\nd", 0), (2, "x\ny", 4), (2, "x\ny", 4), (3, "a\nb", 0), (4, None, 0), (5, "", 0),
        (6, "q", 4), (None, "d\ny\nz", 0)])
    assert drop_repeated_windows(documents([])).count() == 0


def near_copies():
    rng = random.Random(5)
    base = [sentence(rng, 200) for _ in range(6)]
    rows = []
    for i, text in enumerate(base):
        words = text.split()
        for j in range(4):
            copy = list(words)
            copy[50 * j] = "changed"
            rows.append((10 * i + j, " ".join(copy)))
    return rows + [(100, base[0]), (101, base[0]), (102, None), (103, ""), (104, sentence(rng, 200)), (105, "one"),
                   (None, base[1]), (100, base[0])]


def test_near_copies_share_a_class(documents):
    got = Counter((r.doc_id, r.class_id) for r in near_duplicate_classes(documents(near_copies())).collect())
    want = Counter((10 * i + j, 10 * i) for i in range(6) for j in range(4))
    want += Counter([(100, 0), (100, 0), (101, 0), (102, 102), (103, 102), (104, 104), (105, 105), (None, 10)])
    assert got == want
    assert near_duplicate_classes(documents([])).count() == 0


def test_copies_alike_only_through_their_original_share_a_class(documents, monkeypatch):
    rng = random.Random(11)
    original = [f"w{i}" for i in range(400)]
    rows = [(0, " ".join(original))]
    for i in range(1, 61):
        copy = list(original)
        for at in rng.sample(range(40), 6):
            copy[10 * at + 5] = f"c{i}x{at}"
        rows.append((i, " ".join(copy)))
    rows += [(i + 100, sentence(rng, 100)) for i in range(5)]
    for part_texts in (2000, 7):
        monkeypatch.setattr(near_duplicates, "PART_TEXTS", part_texts)
        got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(rows)).collect()}
        assert got == {i: 0 if i < 100 else i for i, _ in rows}


def test_one_document_of_each_class_stays(documents):
    kept = one_of_each(documents(near_copies()))
    assert kept.columns == ["doc_id", "text", "node"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 10, 20, 30, 40, 50, 102, 104, 105]


def test_samples_agree_as_often_as_weighted_jaccard():
    rng = random.Random(9)
    words = [str(i) for i in range(600)]
    other = words[:540] + [f"n{rng.random()}" for _ in range(60)]
    texts = [" ".join(words), " ".join(other)]
    sampler = near_duplicates.WeightedSampler(np.ones(near_duplicates.SLOTS, np.float32), 5, 600, 1)
    _, keys = sampler.keys(texts)
    true = sampler.similarity(texts[:1], texts[1:])[0]
    assert abs((keys[0] == keys[1]).mean() - true) < 0.06


def test_marks_keep_every_wanted_row_and_few_others(spark):
    rows = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("node"), "id")
    kept = {r.id for r in marked(rows, rows.where("id % 10 = 0").select("node")).collect()}
    assert {i for i in range(0, 20_000, 10)} <= kept and len(kept) < 2_100
    assert marked(rows, rows.limit(0).select("node")).count() == 0

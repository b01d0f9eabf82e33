"""Packing, subwords, digests, quality, search, URL rules and preferences against plain versions.

All texts, conversations, URLs and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtrace.llm import subwords
from airtrace.llm.digests import compare_digests, digest
from airtrace.llm.packing import Packer, pack_documents
from airtrace.llm.preferences import preference_examples
from airtrace.llm.quality import PositiveUnlabelledModel, fit_quality, held_out, score_quality
from airtrace.llm.subwords import DropoutEncoder, encode_documents
from airtrace.llm.url_rules import DEFAULT_RULES, judge_urls
from airtrace.llm.vector_search import _meetings, top_products
from airtrace.sources.tables import read_table

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
TEXTS = ["plain text", "", None, " two  spaces\n\nand lines ", "▁mark", "日本語 naïve 🙂", "word " * 3000, "x" * 5000,
         "<|endoftext|> is text", "plain text", "a" + " " * 1_500_000 + "b"]


@needs_tokenizers
def test_packing_holds_every_id_once(documents):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    rows = pack_documents(documents(list(enumerate(TEXTS))), TOKENIZERS).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert sorted(pieces) == list(range(len(TEXTS)))
    for doc_id, parts in pieces.items():
        ids = np.array(tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in sorted(parts, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= parts[0].window <= 1024
    assert pack_documents(documents([]), TOKENIZERS).count() == 0


def test_tiers_pack_their_own_windows_and_groups_weigh_the_same():
    rng, packer = random.Random(2), Packer((128, 256, 512, 1024), 0, 8192)
    lengths = [rng.choice((rng.randint(1, 128), *[rng.randint(129, 256)] * 3, rng.randint(257, 512), rng.randint(600, 3000))) for _ in range(2000)]
    for doc_id, n in enumerate(lengths):
        packer.add(doc_id, np.arange(n, dtype=np.uint32))
        packer.drain(64 * 1024)
    packer.finish()
    rows = packer.taken()
    assert rows.groupby("doc_id")["length"].sum().tolist() == lengths
    sequences = rows.groupby("sequence_id").agg({"length": "sum", "window": "first", "step_group": "first", "doc_id": "count"})
    assert (sequences["length"] < sequences["window"]).sum() <= 1
    assert {128, 256, 512, 1024} <= set(sequences["window"])
    weights = sequences.groupby("step_group")["window"].sum()
    assert (weights == 8192).sum() >= len(weights) - 2
    # A sequence cuts one document at most, to fill its gap exactly.
    assert len(rows) <= len(lengths) + len(sequences)


@needs_tokenizers
def test_subwords_decode_to_the_text_and_vary(documents):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    docs = documents(list(enumerate(TEXTS)))
    a, b, again = ({r.doc_id: list(r.ids) for r in encode_documents(docs, model, seed=s).where("lossless").collect()}
                   for s in (1, 2, 1))
    assert len(a) == len(TEXTS) and a == again and a != b
    import sentencepiece
    plain, own = sentencepiece.SentencePieceProcessor(model_file=model), DropoutEncoder(model, 0, 1)
    for text in ("plain text, with 3 numbers", "naïve 日本", "many   spaces  here"):
        assert own.encode([text])[0].tolist() == plain.encode(text)
    assert encode_documents(documents([]), model).count() == 0


@needs_tokenizers
def test_every_occurrence_of_a_word_is_cut_anew():
    import sentencepiece
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    own, plain = DropoutEncoder(model, 0.1, 1), sentencepiece.SentencePieceProcessor(model_file=model)

    def ids(text):
        return own.encode([text])[0].tolist()

    text = "\n".join(["of"] * 5000)
    assert own.decode(ids(text)) == text and ids(text) == ids(text)
    whole = ids(text).count(plain.piece_to_id("of")) / 4999
    assert 0.87 < whole < 0.93
    long = "internationalization" * 10
    assert own.decode(ids(long)) == long and ids(long + " a") != ids(long + " b")


@needs_tokenizers
def test_units_cut_together_equal_units_cut_alone(monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choices("etaoinshr dlu,é語", k=rng.randint(1, 40))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(40)]
    own = DropoutEncoder(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), 0.3, 5)
    together = [i.tolist() for i in own.encode(texts)]
    assert [own.encode([t])[0].tolist() for t in texts] == together
    monkeypatch.setattr(subwords, "LONG_UNIT", 4)  # nearly all units take the way of long ones
    monkeypatch.setattr(subwords, "WIDTHS", (4,))
    assert [i.tolist() for i in own.encode(texts)] == together


def test_a_digest_does_not_depend_on_neighbours():
    rng = random.Random(4)
    texts = [bytes(rng.choices(b"abcdefgh ,.XYZ019", k=rng.randint(1, 900))) for _ in range(60)]
    alone = [digest([text])[0].tobytes() for text in texts]
    assert [d.tobytes() for d in digest(texts)] == alone
    assert [d.tobytes() for d in digest(texts[::-1])] == alone[::-1]


def test_short_texts_that_repeat_each_other_differ():
    digests = [d.tobytes() for d in digest([b"ab", b"abab", b"ababab", b"ab", b"a" * 300])]
    assert digests[0] == digests[3] and len(set(digests)) == 4


def test_digests_follow_the_next_document(documents):
    rng = random.Random(1)
    words = ["north", "south", "river", "stone", "light", "paper", "über"]
    rows = [(i, " ".join(rng.choice(words) + str(rng.randint(0, 999)) for _ in range(300))) for i in range(12)]
    rows += [(20, None), (21, ""), (22, "short"), (23, rows[0][1])]
    got = {r.doc_id: r for r in compare_digests(documents(rows), block_chars=3000).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    assert len(got) == len(rows)
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        if 0 < doc_id < 12:
            assert r.near_edited > 0.35 > r.near_next
    assert got[0].fingerprint == got[23].fingerprint
    assert compare_digests(documents([])).count() == 0


def test_quality_on_held_out_labels(spark, data_dir):
    docs, labels = (read_table(spark, f"{data_dir}/sf0.1", n) for n in ("documents", "labels"))
    scored = score_quality(docs, fit_quality(docs, labels)).join(labels, "doc_id")
    good, bad = ([r.score for r in scored.where(held_out(F.col("doc_id")) & (F.col("quality") == q)).collect()] for q in (1, 0))
    assert np.mean([s >= 0.7 for s in good]) > 0.97
    assert np.mean([s >= 0.7 for s in bad]) < 0.05


def test_quality_fit_reads_only_texts_that_take_part(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        read.add(1)
        return f"text {i}"

    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), text("id").alias("text"))
    fit_quality(docs, spark.range(4_000).selectExpr("id AS doc_id", "1 AS quality"), sample=200)
    assert 0 < read.value < 1_000


def test_quality_of_odd_rows(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents([(1, None), (1, ""), (None, "text")])
    assert all(0 <= r.score <= 1 for r in score_quality(docs, fit_quality(docs, none)).collect())


def test_unbiased_risk_finds_positives_among_unlabelled():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(1, 1, (600, 4)), rng.normal(-1, 1, (600, 4))
    model = PositiveUnlabelledModel(good[:200], np.vstack([good[200:400], bad[:200]]), 0.5, 0.7)
    assert (model.score(good[400:]) >= 0.7).mean() > 0.9 > 0.1 > (model.score(bad[200:]) >= 0.7).mean()


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=6) * rng.choice([0.1, 1, 9])).tolist()) for i in range(400)]
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, [float("inf")]), (404, []), (405, rows[0][1]), (7, rows[7][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows[:400] + [(405, rows[0][1]), (404, [0.0] * 6)]}
    got = defaultdict(list)
    found = top_products(vectors, vectors.where("vec_id % 9 = 0"), rows_per_block=100, queries_per_block=16, bucket=16)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    want = {q: sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:5]
            for q in whole if q % 9 == 0}
    assert dict(got) == want


def test_short_vectors_are_not_sent_to_satisfied_queries(spark):
    blocks = spark.createDataFrame([(0, 9.0), (0, 7.0), (1, 6.0), (2, 2.0)], "r int, length double")
    needs = spark.createDataFrame([(0, 6.5), (1, 6.0), (2, 0.0)], "q int, reach double")
    met = _meetings(blocks, needs).collect()
    assert {r.r: r.first_q for r in met if r.r is not None} == {0: 0, 1: 1, 2: 2}
    assert {r.q: r.last_r for r in met if r.q is not None} == {0: 0, 1: 1, 2: 2}


def test_search_without_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    one = spark.createDataFrame([(1, [1.0])], none.schema)
    assert top_products(none, none).count() == top_products(one, one).count() == top_products(none, one).count() == 0


def test_url_rules_equal_plain_matching(spark):
    urls = ["https://a.example.org/es/1", "http://EXAMPLE.org/en/12?x", "https://notexample.org/es/1", "ftp://x.com/fr/a",
            "http://x.com/de/", "http://x.net/", "nothing", None, "http://org", "http://com/fr/", "https://a.b.x.com/de/1#f",
            "http://x.com?/fr/", "http://example.org:80/es/", "http://x.com/fr/a"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")

    def plain(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in DEFAULT_RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_preference_prompt_is_the_common_prefix(spark):
    schema = "conv_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "a"), (1, 2, "user", "more"), (1, 3, "assistant", "good"),
                                    (2, 0, "user", "same"), (None, 0, "user", None), (3, None, None, "x")], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "a"), (1, 2, "user", "more"), (1, 3, "assistant", "bad"),
                                      (2, 0, "user", "same"), (None, 0, "user", "")], schema)
    got = {(r.conv_id, r.part, r.turn, r.in_loss) for r in preference_examples(chosen, rejected).collect()}
    assert got == {(1, "prompt", 0, False), (1, "prompt", 1, False), (1, "prompt", 2, False), (1, "chosen", 3, True),
                   (1, "rejected", 3, True), (2, "prompt", 0, False), (None, "prompt", 0, False), (3, "chosen", None, False)}
    assert preference_examples(chosen.limit(0), rejected.limit(0)).count() == 0

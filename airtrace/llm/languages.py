"""Language identification by averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.shingles import mix
from airtrace.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 14
SIZES = (2, 3, 4)
DIMENSIONS = 8
# Bytes looked up at once, so that a very long text needs no more memory than others.
AT_ONCE = 1 << 17

# ASCII letters count as lower case, every other ASCII byte as a gap between words.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[128:] = np.arange(128, 256)
LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def subwords(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Owner and bucket of every run of 2 to 4 bytes inside a text, gaps between words included."""
    coded = [b" " + (t or "").encode("utf-8", "replace") + b" " for t in texts]
    data = LETTERS[np.frombuffer(b"".join(coded), np.uint8)]
    owner = np.repeat(np.arange(len(coded), dtype=np.int32), [len(c) for c in coded])
    gap = data == 32
    keep = ~gap
    keep[1:] |= ~gap[:-1] | (owner[1:] != owner[:-1])
    keep[:1] = True
    data, owner = data[keep], owner[keep]
    for start in range(0, len(data), AT_ONCE):
        for n in SIZES:
            part, of = data[start:start + AT_ONCE + n - 1], owner[start:start + AT_ONCE + n - 1]
            m = len(part) - n + 1
            if m < 1:
                continue
            value = np.full(m, n, np.uint64)
            for i in range(n):
                value = value << np.uint64(8) | part[i:i + m]
            inside = of[:m] == of[n - 1:]
            yield of[:m][inside], (mix(value[inside]) % np.uint64(BUCKETS)).astype(np.int32)


def counted(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's subwords and how many fall into each."""
    total = sum((np.bincount(bucket, minlength=BUCKETS) for _, bucket in subwords([text])), np.zeros(BUCKETS, int))
    ids = np.flatnonzero(total).astype(np.int32)
    return ids, total[ids].astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


class LanguageModel:
    """Text vectors are the mean embedding of their subwords; a linear softmax reads the language.

    ``samples`` holds (buckets, counts, language) of each text to learn from. A fifth of
    them is not learned from: it sets the temperature of the scores, and the least score
    from which on at most ``errors`` of its texts are named wrongly.
    """

    def __init__(self, samples: list[tuple[np.ndarray, np.ndarray, str]], errors: float = 0.01,
                 passes: int = 6, rate: float = 0.5, seed: int = 7):
        self.names = sorted({lang for *_, lang in samples})
        rng = np.random.default_rng(seed)
        self.embeddings = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
        self.weights = np.zeros((DIMENSIONS, len(self.names)), np.float32)
        self.bias = np.zeros(len(self.names), np.float32)
        self.temperature, self.least = 1.0, 0.0
        self.columns = self.embeddings.T.astype(np.float64)
        if not samples:
            return
        place = {lang: i for i, lang in enumerate(self.names)}
        rows = [(ids, (counts / counts.sum()).astype(np.float32), place[lang])
                for ids, counts, lang in samples if len(ids)]
        order = rng.permutation(len(rows))
        kept_back, learned = order[:len(rows) // 5], order[len(rows) // 5:]
        steps = passes * len(learned)
        for t in range(steps):
            if t % len(learned) == 0:
                rng.shuffle(learned)
            ids, share, lang = rows[learned[t % len(learned)]]
            picked = self.embeddings[ids]
            mean = share @ picked
            slope = _softmax(mean @ self.weights + self.bias)
            slope[lang] -= 1
            step = np.float32(rate * (1 - t / steps))
            # The embeddings of a text share one slope; it is not thinned out by the text's length.
            back = self.weights @ slope
            self.embeddings[ids] = picked - step * np.outer(share / share.max(), back)
            self.weights -= step * np.outer(mean, slope)
            self.bias -= step * np.float32(0.1) * slope
        self.columns = np.ascontiguousarray(self.embeddings.T, np.float64)
        if len(kept_back):
            self._calibrate([rows[i] for i in kept_back], errors)

    def _calibrate(self, rows: list, errors: float) -> None:
        logits = np.stack([share @ self.embeddings[ids] for ids, share, _ in rows]) @ self.weights + self.bias
        lang = np.array([r[2] for r in rows])
        at = np.arange(len(rows))

        def loss(temperature: float) -> float:
            return -np.log(_softmax(logits / temperature)[at, lang] + 1e-12).mean()

        self.temperature = min(np.geomspace(1, 20, 60), key=loss)
        score = _softmax(logits / self.temperature)
        best = score.max(1)
        order = np.argsort(-best)
        wrong = np.cumsum(score.argmax(1)[order] != lang[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(wrong <= errors)
        self.least = float(best[order[good[-1]]]) if len(good) else 1.0

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language number and score of each text."""
        n, total = np.zeros(len(texts)), np.zeros((DIMENSIONS, len(texts)))
        for owner, bucket in subwords(texts):
            n += np.bincount(owner, minlength=len(texts))
            for i, column in enumerate(self.columns):
                total[i] += np.bincount(owner, column[bucket], len(texts))
        mean = (total / np.maximum(n, 1)).T
        score = _softmax((mean @ self.weights + self.bias) / self.temperature)
        return score.argmax(1), score.max(1)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a hash of their id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_languages(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most about ``per_language`` documents of each language.

    Texts that are null or hold no letter and null languages are left out, as are
    held-out documents. The choice falls on a hash of doc_id and text, so it does
    not depend on the order of rows.
    """
    known = (docs.select("doc_id", "text", "lang")
             .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id"))))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel([])
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)).cast("long")
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, int(min(1.0, per_language / n) * (1 << 30)))])

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [counted(t) for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "place": batch["place"],
                                "ids": [i.tobytes() for i, _ in rows],
                                "counts": [c.tobytes() for _, c in rows]})

    rows = (known.withColumn("place", place).where(F.col("place") < F.try_element_at(share, F.col("lang")))
            .select("text", "lang", "place")
            .mapInPandas(measured, "lang string, place long, ids binary, counts binary").toPandas()
            .sort_values(["place", "lang", "ids"]))
    return LanguageModel([(np.frombuffer(r.ids, np.int32), np.frombuffer(r.counts, np.float32), r.lang)
                          for r in rows.itertuples()])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a struct ``language`` of every whole text: ``name``, ``score`` and ``accepted``.

    ``name`` is a learned language, or ``und`` with score 0 if the text is null or
    holds no letter, or if no language was learned. ``accepted`` is false where the
    score is below the calibrated least score, so the name had better not be relied
    on. Every row is read alone, repeated rows alike; only the text is read.
    """
    @F.pandas_udf("name string, score double, accepted boolean")
    def named(texts: pd.Series) -> pd.DataFrame:
        lang, score = [], []
        for start in range(0, len(texts), 128):
            a, b = model.predict(list(texts[start:start + 128]))
            lang.append(a)
            score.append(b)
        score = np.concatenate(score) if score else np.zeros(0)
        names = np.array(model.names, object)[np.concatenate(lang)] if len(score) else []
        return pd.DataFrame({"name": names, "score": score, "accepted": score >= model.least})

    unknown = F.struct(F.lit(UNKNOWN).alias("name"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not model.names:
        return docs.withColumn("language", unknown)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("language", F.when(lettered, named("text")).otherwise(unknown))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and score of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"),
                        F.col("language.accepted").alias("accepted"))

"""Quality classifier learned from trusted positives and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.sources.tables import read_table

# Byte classes: letters and digits by kind, each mark on its own, bytes above 127 together.
CLASSES = np.full(256, 5, np.int64)
CLASSES[:33], CLASSES[32], CLASSES[10] = 0, 1, 2
CLASSES[127:] = 3
CLASSES[ord("A"):ord("Z") + 1] = 4
CLASSES[ord("0"):ord("9") + 1] = 6
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CLASSES[list(MARKS)] = np.arange(7, 7 + len(MARKS))
N_CLASSES = 7 + len(MARKS)
N_FEATURES = N_CLASSES ** 2 + 6


def features(text: str | None) -> np.ndarray:
    """Shares of neighbouring byte classes over the whole text, and how much it repeats itself."""
    data = (text or "").encode()
    out = np.zeros(N_FEATURES, np.float32)
    kinds = CLASSES[np.frombuffer(data, np.uint8)]
    if len(kinds) > 1:
        pairs = np.bincount(kinds[:-1] * N_CLASSES + kinds[1:], minlength=N_CLASSES ** 2)
        out[:N_CLASSES ** 2] = np.sqrt(pairs / (len(kinds) - 1))
    words = data.split()
    lines = data.split(b"\n")
    n = max(1, len(words))
    again = sum(map(bytes.__eq__, words, words[1:]))
    out[-6:] = (np.log1p(len(words)) / 10, len(set(words)) / n, again / n,
                len(set(lines)) / len(lines), min(1.0, sum(map(len, words)) / n / 20),
                len(set(words)) / n * np.log1p(len(words)) / 10)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _refusal(weights: np.ndarray) -> float:
    """Mean logistic loss of calling texts of these weighted sums bad."""
    return float(np.logaddexp(0, weights).mean())


class PositiveUnlabelledModel:
    """A linear scorer that minimises the non-negative unbiased risk."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, cut: float,
                 steps: int = 200, rate: float = 0.05, decay: float = 1e-4):
        both = np.vstack([positive, unlabelled])
        self.mean, self.scale = both.mean(0), both.std(0) + 1e-2
        p, u = (((x - self.mean) / self.scale).astype(np.float32) for x in (positive, unlabelled))
        w, b = np.zeros(p.shape[1], np.float32), np.float32(0)
        m, v = np.zeros(len(w) + 1, np.float32), np.zeros(len(w) + 1, np.float32)
        for t in range(1, steps + 1):
            sum_p, sum_u = p @ w + b, u @ w + b
            at_p, at_u = _sigmoid(sum_p), _sigmoid(sum_u)
            # Slopes of the logistic loss; the share of positives is taken out of the unlabelled risk.
            negative = _refusal(sum_u) - prior * _refusal(sum_p)
            grad_negative = np.append(u.T @ at_u / len(u) - prior * (p.T @ at_p) / len(p),
                                      at_u.mean() - prior * at_p.mean())
            grad_positive = prior * np.append(p.T @ (at_p - 1) / len(p), (at_p - 1).mean())
            grad = grad_positive + grad_negative if negative >= 0 else -grad_negative
            grad[:-1] += decay * w
            m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
            step = rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
            w, b = (w - step[:-1]).astype(np.float32), np.float32(b - step[-1])
        self.w = w / self.scale
        self.b = b - self.mean @ self.w
        # A text as likely good as not scores ``cut``.
        self.b += np.log(cut / (1 - cut))

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(x @ self.w + self.b)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a hash of their id, never lend their labels."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray, doubt: float = 0.05) -> float:
    """Share of good texts among the unlabelled ones.

    Above a high score nearly all unlabelled texts are good, so there the share of
    unlabelled texts, divided by that of trusted ones, comes near the prior; further
    down bad texts raise it. The least quotient counts, with room for chance where
    few texts are left. Each half is scored by a model of the other half.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    found = []
    for half in (0, 1):
        model = PositiveUnlabelledModel(positive[half::2], unlabelled[half::2], 0.5, 0.5)
        good, mixed = (np.sort(model.score(x[1 - half::2])) for x in (positive, unlabelled))
        above_good = 1 - np.searchsorted(good, mixed) / len(good)
        above = 1 - np.searchsorted(mixed, mixed) / len(mixed)
        chance = sum(np.sqrt(np.log(2 / doubt) / 2 / len(x)) for x in (good, mixed))
        some = above_good > 0
        if some.any():
            best = np.argmin((above[some] + chance) / above_good[some])
            found.append(above[some][best] / above_good[some][best])
    return float(np.clip(np.mean(found), 0.01, 0.99)) if found else 0.5


def fit_quality(docs: DataFrame, labels: DataFrame, cut: float = 0.7, sample: int = 8_000) -> PositiveUnlabelledModel:
    """Fit on at most about ``sample`` documents outside the held-out quarter.

    A hash of the doc_id halves the documents. In one half those labelled good are
    the trusted positives; texts of the other half, labelled or not, are the
    unlabelled web text. The labels of bad documents are not used: the share of
    good text is estimated from scores.

    Documents without doc_id lend nothing, rows that share one lend their smallest
    text. Without trusted or unlabelled texts every text scores ``cut``.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("quality")).where("quality = 1").select("doc_id"))
    half = 1 << 30
    place = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(2 * half))
    reach = [int(min(1.0, sample / max(1, df.count())) * half) for df in (known, docs)]
    trusted = known.where(place < reach[0]).withColumn("good", F.lit(True))
    lent = (place >= half) & (place < half + reach[1]) & ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"place": batch["place"], "x": [features(t).tobytes() for t in batch["text"]]})

    # Only texts that may take part meet the few trusted ids, so no other text is moved.
    rows = (docs.select("doc_id", "text").where((place < reach[0]) | lent)
            .join(F.broadcast(trusted), "doc_id", "left").where(F.col("good") | lent)
            .groupBy("doc_id", place.alias("place")).agg(F.min("text").alias("text")).select("place", "text")
            .mapInPandas(measured, "place long, x binary").toPandas().sort_values(["place", "x"]))
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), N_FEATURES)
    good = rows["place"].to_numpy() < half
    if good.all() or not good.any():
        blank = np.zeros((2, N_FEATURES), np.float32)
        return PositiveUnlabelledModel(blank, blank, 0.5, cut)
    return PositiveUnlabelledModel(x[good], x[~good], estimated_prior(x[good], x[~good]), cut)


def score_quality(docs: DataFrame, model: PositiveUnlabelledModel, into: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1) of every whole text; a null text is scored as an empty one.

    The score goes to the column ``into``, in place of one that is there.

    Every row is scored, repeated rows alike. The model reads the text only.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [np.stack([features(t) for t in texts[i:i + 256]]) for i in range(0, len(texts), 256)]
        return pd.Series(np.concatenate([model.score(p) for p in parts]) if parts else [], dtype="float64")

    return docs.withColumn(into, score("text"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))

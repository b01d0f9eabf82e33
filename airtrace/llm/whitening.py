"""Whitening of embeddings by exactly known principal components."""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.polynomials import (combined, largest_roots, null_vectors, polynomial_mod, primes_below,
                                      primes_needed)
from airtrace.llm.vectors import longest, usable, whole_numbers
from airtrace.sources.tables import read_table

EXACT = 1 << 53


class Whitening:
    """What the fitted vectors share: their number, component sums and scatter, all exact.

    ``scatter`` is their covariance times the squared number of vectors. ``roots`` are its
    eigenvalues, falling, and the columns of ``axes`` the unit eigenvectors.
    """

    def __init__(self, n: int, sums: list[int], scatter: list[list[int]], roots: list[Fraction], axes: np.ndarray):
        self.n, self.sums, self.scatter, self.roots, self.axes = n, sums, scatter, roots, axes
        self.explained = [float(r / sum(scatter[i][i] for i in range(len(sums)))) for r in roots]


def _second_moments(vectors: DataFrame, width: int, scale: int) -> tuple[int, np.ndarray]:
    """Number of vectors, and the exact sums of all products of two components.

    A component of ones is put in front, so that its row holds the plain sums. Each task
    sums up its rows; Spark adds the sums of all tasks.
    """
    upper = np.triu_indices(width + 1)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(upper[0]), object)
        for batch in batches:
            for start in range(0, len(batch), 4096):
                y = whole_numbers(batch["embedding"].iloc[start:start + 4096], width, scale)
                y = np.column_stack([np.ones(len(y), np.int64), y])
                exact = int(np.abs(y).max(initial=0)) ** 2 * len(y) < EXACT
                y = y.astype(np.float64 if exact else object)
                products = (y.T @ y)[upper]
                total += (products.astype(np.int64) if exact else products).astype(object)
        yield pd.DataFrame({"i": upper[0], "j": upper[1], "total": [decimal.Decimal(int(t)) for t in total]})

    rows = (vectors.select("embedding").mapInPandas(summed, "i int, j int, total decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    out = np.zeros((width + 1, width + 1), object)
    for i, j, total in rows:
        out[i, j] = out[j, i] = int(total)
    return int(out[0, 0]), out


def fit_whitening(vectors: DataFrame, components: int = 32, scale: int = 64) -> Whitening:
    """The strongest components of all usable vectors; a component x counts as floor(scale * x).

    The characteristic polynomial of the integer scatter matrix is computed modulo many
    primes, spread over tasks, and put together exactly. Its largest roots are isolated
    and refined, and inverse iteration on long decimals gives each one's vectors. Only
    tables of the vectors' dimension come to the driver. Directions without any variance
    are no components, so fewer than ``components`` may be found.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors)
    width = longest(vectors)
    n, moments = _second_moments(vectors, width, scale)
    sums = [int(x) for x in moments[0, 1:]]
    scatter = [[n * int(moments[i + 1, j + 1]) - sums[i] * sums[j] for j in range(width)] for i in range(width)]
    if not any(scatter[i][i] for i in range(width)):
        return Whitening(n, sums, scatter, [], np.zeros((width, 0)))
    primes = primes_below(1 << 31, primes_needed(scatter))

    def modulo(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ps = [primes[i] for i in batch["id"]]
            values = [polynomial_mod(np.array([[x % p for x in row] for row in scatter], np.int64), p) for p in ps]
            yield pd.DataFrame({"p": ps, "values": values})

    parts = spark.range(0, len(primes), 1, min(len(primes), 64)).mapInPandas(modulo, "p long, values array<long>")
    roots, places = largest_roots(combined([(r["p"], r["values"]) for r in parts.collect()]), components)

    def vectors_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "axes": [
                np.concatenate(null_vectors(scatter, roots[i][0], places, roots[i][1])) for i in batch["id"]]})

    found = spark.range(0, len(roots), 1, len(roots)).mapInPandas(vectors_of, "id long, axes array<double>").collect()
    axes = np.concatenate([np.reshape(r["axes"], (-1, width)) for r in sorted(found, key=lambda r: r["id"])])
    each = [Fraction(root, 1 << places) for root, times in roots for _ in range(times)]
    return Whitening(n, sums, scatter, each[:components], axes[:components].T)


def whiten(vectors: DataFrame, model: Whitening, scale: int = 64) -> DataFrame:
    """The usable rows of ``vectors`` with a struct ``white``.

    ``white.whitened`` holds the centred vector's length along each component over the
    component's standard deviation, ``white.deviation`` the exact squared distance from
    the mean times the squared number of fitted vectors. Rows whose vector is null or
    holds null or non-finite components are left out; repeated rows stay. Vectors shorter
    than the fitted ones count as ended by zeros, longer ones are cut.
    """
    n, width = model.n, len(model.sums)
    sums = np.array(model.sums, object)
    turn = model.axes / np.array([math.sqrt(r) for r in model.roots])

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def turned(batch: pd.Series) -> pd.DataFrame:
        y = whole_numbers(batch.map(lambda v: v[:width]), width, scale)
        most = n * int(np.abs(y).max(initial=0)) + max(map(abs, model.sums), default=0)
        kind = np.int64 if most ** 2 * max(width, 1) < 1 << 63 else object
        away = y.astype(kind) * n - sums.astype(kind)
        return pd.DataFrame({"deviation": [decimal.Decimal(int(d)) for d in (away * away).sum(1)],
                             "whitened": list(away.astype(np.float64) @ turn)})

    return usable(vectors).withColumn("white", turned("embedding"))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest absolute entry of the column's covariance minus the identity."""
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            if len(batch):
                w = np.column_stack([np.ones(len(batch)), np.stack(batch[column])])
                total = total + w.T @ w
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "total": total.ravel()})

    rows = (whitened.select(column).mapInPandas(summed, "i int, j int, total double")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    if not rows:
        return 0.0
    size = max(r["i"] for r in rows) + 1
    moments = np.zeros((size, size))
    for i, j, total in rows:
        moments[i, j] = total
    moments /= moments[0, 0]
    return float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(size - 1)).max(initial=0))


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 32 strongest components of all, one row for each."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    white = whiten(vectors, model).select("vec_id", "white.*")
    explained = F.array(*[F.lit(x) for x in model.explained]).cast("array<double>")
    error = identity_error(white)
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))

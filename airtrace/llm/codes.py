"""Short codes for vectors: each part is named by its nearest codebook entry, found in a search tree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.common import written
from airtrace.llm.vectors import longest, usable, whole_numbers
from airtrace.operators.dimension import sized_broadcast
from airtrace.sources.tables import read_table

SCALE = 256
SPLITS = 6
LEAF = 8


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number points."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(-1)


class NearestEntry:
    """A tree over codebook entries that finds each query's nearest one.

    A node holds a few entries as split points; every other entry belongs to the
    split point nearest to it. For each pair of a split point and a child the node
    keeps the least and greatest distance from the point to the child's entries. A
    query whose own distance to the point is further outside that range than its
    best distance so far skips the whole child.

    Distances are compared as whole numbers. Roots are rounded apart, so rounding can
    only keep a child, and a child at exactly the best distance is searched too: an
    equally near entry of smaller index wins.
    """

    def __init__(self, entries: np.ndarray, index: np.ndarray | None = None):
        self.index = np.arange(len(entries)) if index is None else index
        self.entries = entries
        self.children: list[NearestEntry] = []
        if len(self.index) <= LEAF:
            self.splits = self.index
            return
        # Split points far from one another: each is the entry furthest from those before it.
        points = entries[self.index]
        chosen = [0]
        away = _squares(points, points[:1])[:, 0]
        while len(chosen) < SPLITS and away.max() > 0:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, _squares(points, points[chosen[-1:]])[:, 0])
        self.splits = self.index[chosen]
        rest = np.delete(np.arange(len(points)), chosen)
        to_split = _squares(points[rest], points[chosen])
        owner = to_split.argmin(1)
        lows, highs = [], []
        for s in range(len(chosen)):
            mine = owner == s
            if mine.any():
                self.children.append(NearestEntry(entries, self.index[rest[mine]]))
                lows.append(np.sqrt(to_split[mine].min(0)) * (1 - 1e-12))
                highs.append(np.sqrt(to_split[mine].max(0)) * (1 + 1e-12))
        self.low, self.high = np.array(lows), np.array(highs)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to each query's nearest entry, ties to the lower index."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        index = np.full(len(queries), len(self.entries))
        self._visit(queries, np.arange(len(queries)), best, index)
        return index, best

    def _visit(self, queries: np.ndarray, at: np.ndarray, best: np.ndarray, index: np.ndarray) -> None:
        to_split = _squares(queries[at], self.entries[self.splits])
        order = np.argsort(self.splits)
        nearest = order[to_split[:, order].argmin(1)]
        found, name = to_split[np.arange(len(at)), nearest], self.splits[nearest]
        better = (found < best[at]) | ((found == best[at]) & (name < index[at]))
        best[at[better]], index[at[better]] = found[better], name[better]
        if not self.children:
            return
        far = np.sqrt(to_split)
        # How far outside each range a query lies at least: no entry of the child is nearer.
        gaps = np.stack([np.maximum(far * (1 - 1e-12) - high, low - far * (1 + 1e-12)).max(1)
                         for low, high in zip(self.low, self.high)], 1)
        turns = np.argsort(gaps, 1, kind="stable")
        for turn in range(len(self.children)):
            for c, child in enumerate(self.children):
                # Only queries strictly beyond reach drop out.
                live = (turns[:, turn] == c) & (gaps[:, c] <= np.sqrt(best[at]) * (1 + 1e-12))
                if live.any():
                    child._visit(queries, at[live], best, index)


def _assigned(rows: np.ndarray, trees: list[NearestEntry]) -> tuple[np.ndarray, np.ndarray]:
    """Entry of every part of every row, and the squared distances summed over the parts."""
    wide = rows.shape[1] // len(trees)
    found = [tree.search(rows[:, i * wide:(i + 1) * wide]) for i, tree in enumerate(trees)]
    return np.stack([index for index, _ in found], 1), sum(error for _, error in found)


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks of shape (part, entry, component) for the usable vectors.

    Every vector is cut into equal parts; one whose length is no multiple of ``parts``,
    or shorter than the longest, counts as ended by zeros. Entries start as the parts of
    the vectors of smallest ``vec_id`` (ties: smallest vector), so fewer vectors than
    ``entries`` make smaller codebooks. Each round assigns every part to its nearest
    entry and moves each entry to the mean of its parts, rounded down; entries that
    nothing was assigned to stay.
    """
    vectors = usable(vectors)
    wide = max(1, -(-longest(vectors) // parts))
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toPandas()
    books = whole_numbers(first["embedding"], parts * wide, SCALE).reshape(-1, parts, wide).transpose(1, 0, 2).copy()
    if not len(first):
        return books

    def step(books: np.ndarray) -> DataFrame:
        def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            trees = [NearestEntry(book) for book in books]
            total = np.zeros((*books.shape[:2], wide + 1), np.int64)
            for batch in batches:
                rows = whole_numbers(batch["embedding"], parts * wide, SCALE)
                index, _ = _assigned(rows, trees)
                for part in range(parts):
                    np.add.at(total[part], index[:, part], np.column_stack(
                        [rows[:, part * wide:(part + 1) * wide], np.ones(len(rows), np.int64)]))
            part, entry = np.nonzero(total[:, :, -1])
            if len(part):
                yield pd.DataFrame({"part": part, "entry": entry, "total": list(total[part, entry])})

        cells = (vectors.select("embedding").mapInPandas(summed, "part int, entry int, total array<long>")
                 .select("part", "entry", F.posexplode("total").alias("place", "total")))
        return cells.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"))

    for _ in range(rounds):
        total = np.zeros((*books.shape[:2], wide + 1), np.int64)
        for part, entry, place, value in step(books).collect():
            total[part, entry, place] = value
        used = total[:, :, -1] > 0
        books[used] = total[used][:, :-1] // total[used][:, -1:]
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The usable rows of ``vectors`` with a struct ``coded``: the entries' numbers as ``code``
    (two hex digits a part) and the squared distances summed over the parts as ``error``.

    Rows whose vector is null or holds null or non-finite components are left out;
    repeated rows stay.
    """
    parts, _, wide = books.shape

    @F.pandas_udf("code string, error long")
    def coded(batch: pd.Series) -> pd.DataFrame:
        rows = whole_numbers(batch.map(lambda v: v[:parts * wide]), parts * wide, SCALE)
        index, error = _assigned(rows, [NearestEntry(book) for book in books])
        return pd.DataFrame({"code": [bytes(r).hex() for r in index.astype(np.uint8)], "error": error})

    return usable(vectors).withColumn("coded", coded("embedding"))


def run_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, with the errors summed over its label."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = written(encode(vectors, books).select("vec_id", "label", "coded.*"), "vector-codes")
    sums = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (rows.join(sized_broadcast(sums), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))

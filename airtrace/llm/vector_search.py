"""Exact top-k search by inner product, with vectors grouped by length."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrace.llm.common import written
from airtrace.sources.tables import read_table

EXACT = 2.0 ** 53
NONE = np.iinfo(np.int64).min


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of integers; shorter vectors count as ended by zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray, bound: float) -> np.ndarray:
    """Integer inner products; floating point is used only where it is exact."""
    if bound < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int, bucket: int) -> pd.DataFrame:
    """The k best rows of one block for each query, by length buckets in falling order.

    A bucket's longest vector turns a query's k-th score so far into a cosine
    that a row must reach. Above 1 the bucket is skipped. A high cosine narrows
    the query's largest coordinate to an interval, and only rows inside it are
    multiplied; where that interval keeps much of the bucket, all its rows are.
    A column ``floor`` of the queries holds scores that k other rows are known to
    reach; rows below it are left out.
    """
    width = max(max(map(len, queries["v"]), default=0), max(map(len, rows["v"]), default=0), 1)
    q, p = _matrix(queries["v"], width), _matrix(rows["v"], width)
    q_id, p_id = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    q_len, p_len = (np.sqrt((m.astype(np.float64) ** 2).sum(1)) for m in (q, p))
    bound = (q_len.max(initial=0) + 1) * (p_len.max(initial=0) + 1)
    lead = np.abs(q).argmax(1)
    lead_cos = q[np.arange(len(q)), lead] / np.maximum(q_len, 1e-300)
    order = np.argsort(-p_len, kind="stable")
    floor = queries["floor"].to_numpy(np.int64, copy=True) if "floor" in queries else np.full(len(q), NONE)
    best = np.zeros((0, 3), np.int64)
    for start in range(0, len(order), bucket):
        at = order[start:start + bucket]
        longest, shortest = p_len[at[0]], p_len[at[-1]]
        with np.errstate(divide="ignore", invalid="ignore"):
            need = np.where(floor > 0, floor / np.maximum(q_len * longest, 1e-300), -1.0) - 1e-9
        live = np.flatnonzero(need <= 1)
        whole, found = live, []
        if shortest > 0 and (need[live] > 0).any():
            cos = p[at] / p_len[at][:, None]
            by = {int(c): np.argsort(cos[:, c], kind="stable") for c in np.unique(lead[live[need[live] > 0]])}
            slack = np.sqrt(np.maximum(0, 1 - np.clip(need, 0, 1) ** 2) * np.maximum(0, 1 - lead_cos ** 2)) + 1e-9
            low, high = lead_cos * np.clip(need, 0, 1) - slack, lead_cos * np.clip(need, 0, 1) + slack
            # Beyond these points the bound is the plain end of the range.
            low = np.where(lead_cos <= -np.clip(need, 0, 1), -1.0, low)
            high = np.where(lead_cos >= np.clip(need, 0, 1), 1.0, high)
            rest = []
            for i in live:
                if need[i] <= 0:
                    rest.append(i)
                    continue
                ranked = by[int(lead[i])]
                column = cos[ranked, lead[i]]
                a, b = np.searchsorted(column, low[i], "left"), np.searchsorted(column, high[i], "right")
                if b - a > len(at) // 8:
                    rest.append(i)
                elif b > a:
                    some = at[ranked[a:b]]
                    got = _products(q[i:i + 1], p[some], bound)[0]
                    ok = (got >= floor[i]) & (p_id[some] != q_id[i])
                    found.append(np.column_stack([np.full(ok.sum(), i), got[ok], p_id[some][ok]]))
            whole = np.array(rest, np.int64)
        if len(whole):
            scores = _products(q[whole], p[at], bound)
            scores[q_id[whole][:, None] == p_id[at][None, :]] = NONE
            least = np.partition(scores, len(at) - k, axis=1)[:, len(at) - k] if len(at) > k else scores.min(1)
            i, j = np.nonzero((scores >= np.maximum(least, floor[whole])[:, None]) & (scores > NONE))
            found.append(np.column_stack([whole[i], scores[i, j], p_id[at[j]]]))
        best = np.concatenate([best, *found])
        best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
        first = np.searchsorted(best[:, 0], best[:, 0])
        rank = np.arange(len(best)) - first
        best = best[rank < k]
        full = best[rank[rank < k] == k - 1]
        floor[full[:, 0]] = full[:, 1]
    return pd.DataFrame({"query_id": q_id[best[:, 0]], "vec_id": best[:, 2], "score": best[:, 1]})


def _with_floor(queries: pd.DataFrame, longest: pd.DataFrame, k: int, bucket: int) -> pd.DataFrame:
    """Queries with the k-th best score among the longest rows, and the length a better row must have."""
    found = search_block(queries, longest, k, bucket).groupby("query_id")["score"].agg(["size", "min"])
    known = found["min"][found["size"] == k].to_dict()
    floor = np.array([known.get(i, NONE) for i in queries["vec_id"]], np.int64)
    length = np.array([np.sqrt((np.asarray(v, np.float64) ** 2).sum()) for v in queries["v"]])
    # A little less than the bound, which is rounded.
    return queries.assign(floor=floor, reach=np.maximum(floor, 0) / np.maximum(length, 1e-300) * (1 - 1e-9))


def _meetings(rows: DataFrame, queries: DataFrame) -> DataFrame:
    """For each block of rows the first block of queries it can serve, for each block of queries the last one of rows.

    Lengths fall with the number of a block of rows, and needed lengths with that
    of a block of queries, so one sweep over the blocks' bounds finds both.
    """
    bounds = (rows.groupBy("r").agg(F.max("length").alias("bound")).select("r", F.lit(None).cast("int").alias("q"), "bound")
              .union(queries.groupBy("q").agg(F.min("reach").alias("bound")).select(F.lit(None).cast("int"), "q", "bound")))
    so_far = (Window.orderBy(F.desc("bound"), F.col("q").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return bounds.select("r", "q", F.max("r").over(so_far).alias("last_r"),
                         (F.coalesce(F.max("q").over(so_far), F.lit(-1)) + 1).alias("first_q"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, rows_per_block: int = 32_768,
                 queries_per_block: int = 4_096, bucket: int = 2_048) -> DataFrame:
    """Each query's k rows of highest integer inner product, ties to the smaller vec_id.

    Both inputs have ``vec_id`` and ``embedding``; each component x counts as
    floor(256 x). A row with the query's own vec_id is no candidate. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Rows are dealt into blocks by length. Every query first meets the ``bucket``
    longest rows; its k-th score there gives the length that a better row must
    have. Queries that need like lengths share a block, and a block of rows goes
    only to the blocks of queries that it is long enough for. Where all vectors
    are about equally long, every pair of blocks meets.

    Vectors that are null or hold null or non-finite components, and null
    vec_ids, take no part. A query repeated with one vec_id counts once, with
    its smallest vector; a repeated row is a candidate once. Shorter vectors
    count as ended by zeros. Extra columns are dropped.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))

    def usable(df: DataFrame) -> DataFrame:
        return (df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd)
                .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v")))

    n_vectors = vectors.count()
    n_rows = max(1, math.ceil(n_vectors / rows_per_block), min(64, math.ceil(n_vectors / bucket)))
    n_queries = max(1, math.ceil(queries.count() / queries_per_block))
    # The hash deals rows of one length evenly.
    rows = written(usable(vectors).distinct().withColumn("length", length)
                   .repartitionByRange(n_rows, F.desc("length"), F.xxhash64("vec_id", "v"))
                   .withColumn("r", F.spark_partition_id()), "vectors-by-length")
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(bucket).select("vec_id", "v").toPandas()

    def with_floors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _with_floor(batch, longest, k, bucket)

    asked = written(usable(queries).groupBy("vec_id").agg(F.min("v").alias("v"))
                    .mapInPandas(with_floors, "vec_id long, v array<long>, floor long, reach double")
                    .repartitionByRange(n_queries, F.desc("reach"), F.xxhash64("vec_id"))
                    .withColumn("q", F.spark_partition_id()), "queries-by-length")
    meetings = written(_meetings(rows, asked), "vector-blocks")
    sent = (rows.join(meetings.where(F.col("first_q") < n_queries).select("r", "first_q"), "r")
            .select("r", F.explode(F.sequence("first_q", F.lit(n_queries - 1))).alias("q"), "vec_id", "v"))
    asking = (asked.join(meetings.select("q", "last_r"), "q")
              .select(F.explode(F.sequence(F.lit(0), "last_r")).alias("r"), "q", "vec_id", "v", "floor"))

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return search_block(a, b, k, bucket)

    found = (asking.groupBy("r", "q").cogroup(sent.groupBy("r", "q"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest rows of every vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))

"""Joins of fact rows to small dimensions, broadcast only behind a size check.

A dimension here is usually an aggregate over a large table (the last AP
name per MAC, the resolved OIDs, the latest agent per IP). Counting it and
then joining it would compute it twice. Instead it is written once to the
shared checkpoint folder while an observation counts the rows written: the
size check needs no other pass, the join reads the written copy, and the
lineage behind it is cut, so a lost executor does not recompute the aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airtrace.session import scratch_dir

# Dimensions at or below this many rows are broadcast; larger ones take a
# shuffle join, which adaptive execution may still turn into a broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def materialise(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    The read-back keeps the schema (also when there are no rows) and is a
    plain Parquet scan, so later jobs prune its columns and push filters.
    """
    return materialise_counted(df, label)[0]


def materialise_counted(df: DataFrame, label: str = "table") -> tuple[DataFrame, int]:
    """:func:`materialise`, also returning the exact number of rows written.

    The count is observed while the write runs, so it costs no extra pass.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(written.get["rows"])


def sized_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The dimension, written once, with a broadcast hint if it has at most ``max_rows`` rows.

    The row count is that of the written rows, so it proves the bound instead
    of trusting an estimate; above it the caller's join shuffles.
    """
    written, rows = materialise_counted(dim, "dimension")
    return F.broadcast(written) if rows <= max_rows else written


def join_dimension(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left",
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``on``, broadcasting ``dim`` when it is small."""
    return fact.join(sized_broadcast(dim, max_rows), list(on), how)

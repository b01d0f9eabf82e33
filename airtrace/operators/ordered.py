"""Ordered scans over one key's history, split into time blocks.

A per-key window (``partitionBy(client).orderBy(ts)``) sends all of a key's
rows to one task, and a single very active client can hold a large share of
a table. Every scan here therefore runs in two levels:

1. a window per (key, block), where the block is a coarse, monotone function
   of the order (for example the hour of ``ts``), so a hot key is spread over
   many tasks;
2. a small per-key table with one row per block, whose window carries the
   state across block boundaries (last row, running total); it is joined
   back on (key, block).

The results equal the single-window form for any block size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_MS = 3_600_000

# Rows that one task sorts or groups where their number is known.
ROWS_PER_TASK = 250_000


def time_block(ts_col: str, block_ms: int = DEFAULT_BLOCK_MS) -> Column:
    """Block number of an epoch-millisecond time: ``floor(ts / block_ms)``."""
    return F.floor(F.col(ts_col) / F.lit(block_ms)).cast("long")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as an ordinary key value.

    The right side's key columns are renamed first, so the join also works
    when both sides come from the same DataFrame.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def deal_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` to as many tasks as keep each of them small.

    With a fixed number of tasks each would need memory in proportion to the table.
    """
    return df.repartition(rows // ROWS_PER_TASK + 1, *keys)


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])


def _keyed(df: DataFrame, partition: Sequence[str], block: str) -> DataFrame:
    """Add ``__k``, the partition columns and the block as one struct.

    It is never NULL itself and NULL fields compare as equal, so windows and joins can
    both use it: rows are shuffled once for the window and stay there for the join.
    """
    return df.withColumn("__k", F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(partition)],
                                         F.col(block).alias("blk")))


def _blocks_in_order(partition: Sequence[str]):
    """Window over the blocks of one partition, on a table with one row per ``__k``."""
    return Window.partitionBy(*[F.col("__k")[f"k{i}"] for i in range(len(partition))]).orderBy(F.col("__k")["blk"])


def neighbour_values(df: DataFrame, partition: Sequence[str], block: str,
                     order: Sequence[str], values: Sequence[str], out: str,
                     direction: str = "previous") -> DataFrame:
    """Add struct ``out`` with ``values`` of the previous (or next) row.

    Rows are ordered by ``order`` within ``partition``; ``block`` must not
    decrease along that order. ``out`` is NULL only on the first (or last)
    row of a partition; the struct's fields may themselves be NULL.
    """
    if direction not in ("previous", "next"):
        raise ValueError(f"direction must be previous or next, not {direction!r}")
    beside, edge_by = (F.lag, F.max_by) if direction == "previous" else (F.lead, F.min_by)
    packed = _keyed(df, partition, block).withColumn("__v", F.struct(*[F.col(v) for v in values]))
    edges = packed.groupBy("__k").agg(edge_by("__v", _order_struct(order)).alias("__edge"))
    carry = edges.select("__k", beside("__edge").over(_blocks_in_order(partition)).alias("__carry"))
    packed = packed.withColumn(out, beside("__v").over(Window.partitionBy("__k").orderBy(*order)))
    return (packed.join(carry, "__k", "left").withColumn(out, F.coalesce(F.col(out), F.col("__carry")))
            .drop("__k", "__carry", "__v"))


def running_sum(df: DataFrame, partition: Sequence[str], block: str,
                order: Sequence[str], value: str | Column, out: str, rows: int | None = None) -> DataFrame:
    """Add ``out``: the running sum of ``value`` over rows up to and including this one.

    Where the number of ``rows`` is given, the number of tasks follows from it.
    """
    val = F.col(value) if isinstance(value, str) else value
    staged = _keyed(df, partition, block).withColumn("__x", F.coalesce(val.cast("long"), F.lit(0)))
    totals = staged.groupBy("__k").agg(F.sum("__x").alias("__block_total"))
    earlier = _blocks_in_order(partition).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__k", F.coalesce(F.sum("__block_total").over(earlier), F.lit(0)).alias("__offset"))
    upto = Window.partitionBy("__k").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if rows is not None:
        staged = deal_rows(staged, rows, "__k")
    return (staged.withColumn("__in_block", F.sum("__x").over(upto)).join(offsets, "__k", "left")
            .withColumn(out, F.col("__offset") + F.col("__in_block"))
            .drop("__k", "__x", "__in_block", "__offset"))


def row_ordinal(df: DataFrame, partition: Sequence[str], block: str,
                order: Sequence[str], out: str, rows: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` within ``partition``."""
    return running_sum(df, partition, block, order, F.lit(1), out, rows)


def change_runs(df: DataFrame, partition: Sequence[str], block: str,
                order: Sequence[str], value: str, out: str) -> DataFrame:
    """Number consecutive runs of equal ``value`` from 1 in ``order``.

    A run starts on the first row and wherever ``value`` differs from the
    previous row's. NULL equals nothing, so every NULL row is its own run.

    One window pass per (key, block) gives each row its in-block change
    count; a table with one row per block settles whether the block's first
    row starts a run (against the previous block's last value) and how many
    runs started in earlier blocks.
    """
    w = Window.partitionBy("__k").orderBy(*order)
    packed = F.struct(F.col(value).alias("v"))
    staged = _keyed(df, partition, block).withColumn("__p", F.lag(packed).over(w))
    change = F.coalesce(F.col("__p")["v"] != F.col(value), F.lit(True)).cast("long")
    staged = staged.withColumn("__f", F.when(F.col("__p").isNull(), F.lit(0).cast("long"))
                               .otherwise(change))
    staged = staged.withColumn("__in", F.sum("__f").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ordering = _order_struct(order)
    edges = staged.groupBy("__k").agg(F.min_by(packed, ordering).alias("__first"),
                                      F.max_by(packed, ordering).alias("__last"),
                                      F.sum("__f").alias("__inner"))
    wb = _blocks_in_order(partition)
    starts = F.coalesce(F.lag("__last").over(wb)["v"] != F.col("__first")["v"], F.lit(True))
    edges = edges.withColumn("__start", starts.cast("long"))
    edges = edges.withColumn("__offset", F.coalesce(
        F.sum(F.col("__start") + F.col("__inner")).over(
            wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long")))
    joined = staged.join(edges.select("__k", "__start", "__offset"), "__k", "left")
    return (joined.withColumn(out, F.col("__offset") + F.col("__start") + F.col("__in"))
            .drop("__k", "__p", "__f", "__in", "__start", "__offset"))

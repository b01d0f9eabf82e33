"""Backward as-of join: each left row takes the latest right row at or before it.

Spark has no public as-of join. This one is a union of both sides followed by
a ``last(ignorenulls)`` window, run per (key, time block) so a hot key is
spread over many tasks. Left rows whose block holds no earlier right row take
the last right row of an earlier block, carried over a small per-key table of
blocks. No range join, no pairs: one sort per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrace.operators.ordered import DEFAULT_BLOCK_MS


def asof_backward(left: DataFrame, right: DataFrame, by: Sequence[str],
                  left_time: str, right_time: str, values: Sequence[str],
                  right_order: Sequence[str] = (), block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Add ``values`` from the latest right row with the same ``by`` keys and
    ``right_time <= left_time``.

    Among right rows with equal time, the one greatest in ``right_order`` wins.
    The values come together from one right row, or are all NULL when the
    key has no earlier right row. The left row count is kept, and rows are
    matched by exact key equality (NULL keys match nothing).
    """
    by = list(by)
    blk = "__blk"
    lcols = left.columns
    clash = [v for v in values if v in lcols]
    if clash:
        raise ValueError(f"left side already has columns {clash}")
    order_struct = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(right_order)]) \
        if right_order else F.lit(None).cast("struct<o0:long>")
    lhs = left.withColumn("__t", F.col(left_time).cast("long")).withColumn("__side", F.lit(1))
    right_ok = F.col(right_time).isNotNull()
    for k in by:
        right_ok = right_ok & F.col(k).isNotNull()
    rhs = (right.where(right_ok)
           .select(*[F.col(k) for k in by],
                   F.col(right_time).cast("long").alias("__t"),
                   F.lit(0).alias("__side"),
                   order_struct.alias("__o"),
                   F.struct(*[F.col(v) for v in values]).alias("__v")))
    lhs = lhs.withColumn(blk, F.floor(F.col("__t") / F.lit(block_ms)).cast("long"))
    rhs = rhs.withColumn(blk, F.floor(F.col("__t") / F.lit(block_ms)).cast("long"))
    both = lhs.unionByName(rhs, allowMissingColumns=True)
    keys = by + [blk]
    w = (Window.partitionBy(*keys).orderBy("__t", "__side", "__o")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (both.withColumn("__hit", F.last("__v", ignorenulls=True).over(w))
               .where(F.col("__side") == 1))

    # Last right row of every block, carried forward to later blocks.
    right_last = rhs.groupBy(*keys).agg(
        F.max_by("__v", F.struct("__t", "__o")).alias("__last"))
    left_blocks = lhs.select(*keys).distinct()
    blocks = left_blocks.join(right_last, keys, "full")
    wb = (Window.partitionBy(*by).orderBy(blk)
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = blocks.select(*keys, F.last("__last", ignorenulls=True).over(wb).alias("__carry"))
    out = matched.join(carry, keys, "left")  # a null key never matches
    hit = F.coalesce(F.col("__hit"), F.col("__carry"))
    out = out.select(*[F.col(c) for c in lcols], *[hit[v].alias(v) for v in values])
    return out

"""Exact quantiles of many keys at once.

Values are first counted, then ranked in value blocks: the running count inside a
block runs over that block's distinct values only, and a table with one row per block
carries the count across. A key with very many different values is thus ranked by many
tasks, where a plain percentile keeps all of a key's values in one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrace.operators.ordered import null_safe_join, running_sum


def value_block(value: Column) -> Column:
    """A coarse number that never falls as ``value`` rises: some sixty blocks for every doubling
    near 1, on either side of zero."""
    x = value.cast("double")
    return F.floor(F.signum(x) * F.log1p(F.abs(x) * 1000) * 90).cast("long")


def _ranked(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct values with ``__upto``, how many values are no greater, and the key's number ``n``."""
    counts = (values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
              .withColumn("__blk", value_block(F.col(value))))
    ranked = running_sum(counts, keys, "__blk", [value], "__c", "__upto")
    totals = counts.groupBy(*keys).agg(F.sum("__c").alias("n"))
    return null_safe_join(ranked, totals, keys)


def interpolated_quantiles(values: DataFrame, keys: Sequence[str], value: str,
                           fractions: Mapping[str, float]) -> DataFrame:
    """One row per key with ``n`` non-null values and a column for each named fraction.

    A quantile ``p`` lies at position ``p * (n - 1)`` of the sorted values, counted from
    0, and is interpolated between its neighbours.
    """
    ranked = _ranked(values, keys, value)

    def quantile(p: float) -> Column:
        place = F.col("n").cast("double") * p - p
        low = F.min(F.when(F.col("__upto") > F.floor(place), F.col(value)))
        high = F.min(F.when(F.col("__upto") > F.ceil(place), F.col(value)))
        share = F.max(place - F.floor(place))
        return low + (high - low) * share

    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), *[quantile(p).alias(c) for c, p in fractions.items()])


def least_covering(values: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]) -> DataFrame:
    """One row per key with ``n`` and, for each named percentage, the smallest value that at
    least that share of the key's values does not exceed. It is always one of the values."""
    ranked = _ranked(values, keys, value)
    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), *[
        F.min(F.when(F.col("__upto") * 100 >= F.col("n") * p, F.col(value))).alias(c) for c, p in percents.items()])

"""Helpers shared by the training-data operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrace.session import scratch_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written to the shared checkpoint folder and read back.

    Used where several steps read one result, and before a join on a key that
    may be very frequent: Spark can split a skewed join side only when both
    sides are plain exchanges, not when one of them is an aggregate.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_key(*cols: Column) -> Column:
    """A 128-bit key of column values, as a struct of two longs."""
    return F.struct(F.xxhash64(*cols).alias("a"), F.xxhash64(F.lit(1), *cols).alias("b"))


def parts_for(df: DataFrame, size: Column, most: int) -> int:
    """How many parts of about ``most`` units hold the rows, at least one per shuffle partition."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return max(math.ceil(total / most), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once.

    Spark computes an expression that stands inside an array function's lambda
    again for every element, unless a lambda's own argument carries it in.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_text(docs: DataFrame, text: Column, text_col: str = "text") -> DataFrame:
    """``docs.*`` of a frame whose struct column ``row`` holds a document, with its text replaced.

    A column ``n_chars``, if the documents have one, follows the new text.
    """
    fields = docs.schema["row"].dataType.fieldNames()
    out = []
    for name in fields:
        if name == text_col:
            out.append(text.alias(name))
        elif name == "n_chars":
            out.append(F.length(text).cast("long").alias(name))
        else:
            out.append(F.col("row").getField(name).alias(name))
    return docs.select(*out)

"""Vectors of numbers as rows of whole numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components from here on are far outside what embeddings hold and would overflow sums of squares.
TOO_LARGE = float(1 << 18)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null and holds no null, non-finite or absurdly large component."""
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= TOO_LARGE))
    return vectors.where(F.col(column).isNotNull() & ~odd)


def longest(vectors: DataFrame, column: str = "embedding") -> int:
    """Components of the longest vector, 0 without rows."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def whole_numbers(vectors: pd.Series, width: int, scale: int) -> np.ndarray:
    """Each component times ``scale``, rounded down; shorter vectors count as ended by zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return np.floor(out * scale).astype(np.int64)

